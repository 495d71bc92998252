"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from msgledger.llm.runtime import Store, adaptive_join


def connected_components(
    edges: DataFrame, store: Store, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Return ``node, root`` for every non-root node. A component's root is its smallest node.

    ``edges`` has columns ``node`` and ``other``. Pass a previous result as ``initial_roots`` to
    extend it incrementally. Each iteration attaches nodes to their smallest neighbour and contracts
    the resulting trees, so the number of iterations is logarithmic. The edges of a high-degree node
    are reduced by partial aggregation rather than collected.
    """
    roots = initial_roots or store(
        edges.select("node", col("other").alias("root")).limit(0)
    )
    while not (edges := store(_cross_component_edges(edges, roots))).isEmpty():
        new_roots = _compress_paths(
            store(edges.groupBy("node").agg(F.min("other").alias("root"))), store
        )
        roots = store(map_to_roots(roots, "root", new_roots).unionByName(new_roots))
    return roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    joined = adaptive_join(df, roots.toDF(column, "its_root"), [column])
    return joined.withColumn(column, coalesce("its_root", column)).drop("its_root")


def _cross_component_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the edges between different components, directed from larger root to smaller."""
    root_edges = map_to_roots(map_to_roots(edges, "node", roots), "other", roots)
    return root_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )


def _compress_paths(parents: DataFrame, store: Store) -> DataFrame:
    """Map every node of a forest to its root by pointer jumping, halving the depth in each step."""
    while not adaptive_join(
        parents, parents.toDF("root", "above"), ["root"], "left_semi"
    ).isEmpty():
        parents = store(map_to_roots(parents, "root", parents))
    return parents
