"""Two-level prefix sums for groups of any size.

The caller partitions each group into numbered buckets using a ``cell`` column. Running totals are
computed over the rows of each cell and over the cell totals of each group, so no window partition
has to hold all of a group's rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_cell_sizes(df: DataFrame, group_col: str) -> DataFrame:
    """Sum ``size`` by group and cell."""
    return df.groupBy(group_col, "cell").agg(F.sum("size").alias("size"))


def with_offsets(
    df: DataFrame, cell_totals: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each group.

    Rows are ordered by ``cell``, then by ``order_cols``.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_cells = (
        Window.partitionBy(group_col).orderBy("cell").rowsBetween(*preceding_frame)
    )
    # Prepend each cell's starting offset as a synthetic row to avoid a join.
    cell_offsets = cell_totals.withColumns(
        {
            "size": coalesce(F.sum("size").over(preceding_cells), lit(0)),
            "is_row": lit(False),
        }
    )
    preceding_rows = (
        Window.partitionBy(group_col, "cell")
        .orderBy("is_row", *order_cols)
        .rowsBetween(*preceding_frame)
    )
    return (
        df.withColumn("is_row", lit(True))
        .unionByName(cell_offsets, allowMissingColumns=True)
        .withColumn("offset", F.sum("size").over(preceding_rows))
        .filter("is_row")
        .drop("is_row", "cell")
    )
