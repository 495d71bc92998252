"""Partitioning, join and ranking utilities for skewed data."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from msgledger.functions.columns import ColumnOrName, array_literal
from msgledger.session import materialize, create_local_dataframe

SMALL_INPUT_BYTES_PER_CORE = 32 << 20
MAX_BROADCAST_BYTES = 16 << 20
MAX_SALTS = 32
MAX_TASK_BYTES = 32 << 20

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33
# Approximate shuffle size of a field, excluding string contents.
_FIELD_BYTES = 16
# A key is hot if its rows exceed this fraction of MAX_TASK_BYTES.
_HOT_SHARE = 0.25


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (on-disk size for files) without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to process with one task per core."""
    return estimated_bytes(df) < core_count(df) * SMALL_INPUT_BYTES_PER_CORE


def core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def task_count(df: DataFrame, total_bytes: int) -> int:
    """Return the tasks needed at ``MAX_TASK_BYTES`` each, as a multiple of the core count."""
    cores = core_count(df)
    return cores * max(math.ceil(total_bytes / (cores * MAX_TASK_BYTES)), 1)


def row_index_in_partition() -> Column:
    """Return the zero-based row index within each partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Scan parallelism is limited by the number of row groups. An input that is large, or has at
    least one file per core, already has enough and is returned unchanged to avoid a shuffle.
    """
    cores = core_count(df)
    if is_small(df) and len(df.inputFiles()) < cores:
        return df.repartition(cores, *keys)
    return df


def coalesce_if_small(df: DataFrame, source: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition per core for repeated passes if ``source`` is small."""
    return df.coalesce(core_count(source)) if is_small(source) else df


def repartition_if_oversized(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Repartition ``df`` if any partition's total ``row_bytes`` exceeds ``MAX_TASK_BYTES``.

    Spark splits scans by compressed size, which is a poor predictor of in-memory size.
    Measuring the partitions takes one pass over the data.
    """
    partition_sizes = df.groupBy(spark_partition_id()).agg(
        F.sum(row_bytes).alias("bytes")
    )
    max_bytes, total_bytes = partition_sizes.agg(F.max("bytes"), F.sum("bytes")).first()
    if (max_bytes or 0) <= MAX_TASK_BYTES:
        return df
    return repartition_by_size(df, total_bytes)


def repartition_by_size(df: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition ``df`` evenly, targeting at most ``MAX_TASK_BYTES`` per partition.

    Partitions are sorted so that seeded sampling does not depend on the order in which shuffled
    rows arrive.
    """
    repartitioned = df.repartition(task_count(df, total_bytes))
    return repartitioned.sortWithinPartitions(xxhash64(*df.columns))


def find_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the ``key`` values that would skew a shuffle, and the byte size of all other rows.

    Takes one pass over the data. There are only a few hot keys per ``MAX_TASK_BYTES`` of input,
    so they can be broadcast.
    """
    lengths = [
        octet_length(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    row_bytes = sum(map(zeroifnull, lengths), lit(_FIELD_BYTES * len(df.columns)))
    key_sizes = df.groupBy(key).agg(F.sum(row_bytes).alias("_bytes"))
    is_hot = col("_bytes") > MAX_TASK_BYTES * _HOT_SHARE
    hot_keys, other_bytes = key_sizes.agg(
        collect_list(when(is_hot, struct(key))), F.sum(when(~is_hot, col("_bytes")))
    ).first()
    return (
        create_local_dataframe(
            df.sparkSession, hot_keys, df.select(key).schema.toDDL()
        ),
        other_bytes or 0,
    )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, using null-safe equality.

    Spark broadcasts the table only if it is below the broadcast threshold. Otherwise it shuffles,
    and adaptive query execution (AQE) splits skewed partitions. AQE skips the split when an
    adjacent aggregation shares the join's partitioning. That cannot happen here, because
    null-safe join keys hash differently from plain ones.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined = df.join(table.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop(*key_aliases.values())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored ``table`` if its files are small, to avoid a shuffle."""
    return broadcast(table) if estimated_bytes(table) <= MAX_BROADCAST_BYTES else table


def salted_lookup_join(
    df: DataFrame, table: DataFrame, key: str, salt: str | None, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a narrow lookup table on a key known to be skewed, such as the user ID.

    If either side is small, it is broadcast and the other is never shuffled. Otherwise, if a
    ``salt`` column is given, the table is replicated and each key's rows are distributed across
    the replicas by that column's hash. The replication factor keeps the table well below the size
    of ``df``. Any remaining skew is handled as in ``lookup_join``.
    """
    table_bytes = estimated_bytes(table)
    if table_bytes <= MAX_BROADCAST_BYTES:
        return lookup_join(df, broadcast(table), [key], how)
    df_bytes = estimated_bytes(df)
    if df_bytes <= MAX_BROADCAST_BYTES:
        distinct_keys = broadcast(df.select(key).distinct())
        return lookup_join(
            df,
            broadcast(lookup_join(table, distinct_keys, [key], "left_semi")),
            [key],
            how,
        )
    if salt is None:
        return lookup_join(df, table, [key], how)
    n_salts = min(MAX_SALTS, 1 + df_bytes // (4 * table_bytes + 1))
    salted = df.withColumn("_salt", pmod(F.hash(salt), lit(n_salts)))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))
    return lookup_join(salted, replicated, [key, "_salt"], how).drop("_salt")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies the limit within each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def add_global_index(
    df: DataFrame, order: Sequence[ColumnOrName], name: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based index, and its row count. ``order`` must have no ties."""
    sorted_df = _sort_into_partitions(df, order)
    row_counts = dict(sorted_df.groupBy("_block").count().collect())
    sizes = [
        row_counts.get(partition, 0)
        for partition in range(max(row_counts, default=0) + 1)
    ]
    offsets = array_literal([0, *accumulate(sizes)], "array<bigint>")
    indexed = sorted_df.withColumn(name, offsets[col("_block")] + col("_row"))
    return indexed.drop("_block", "_row"), sum(sizes)


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a one-based row number within each group. ``order`` must have no ties.

    A large group spans many range partitions. Rows are numbered within each partition, then
    offset by the group's row count in preceding partitions. Only a partition's first group can
    have an offset, so the broadcast contains at most one row per partition.
    """
    sorted_df = _sort_into_partitions(df, [*keys, *order])
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(*keys, "_block")
        .count()
        .select(*keys, "_block", F.sum("count").over(preceding).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy("_row")
    )
    return (
        lookup_join(
            sorted_df.withColumn(name, local_row_number),
            broadcast(offsets),
            [*keys, "_block"],
        )
        .withColumn(name, col(name) + coalesce("_carried", lit(0)))
        .drop("_block", "_row", "_carried")
    )


def _sort_into_partitions(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_block`` and its zero-based ``_row``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        "_block": spark_partition_id(),
        "_row": row_index_in_partition(),
    }
    return materialize(sorted_df.withColumns(position_columns))
