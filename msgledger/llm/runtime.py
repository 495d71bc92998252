"""Cluster utilities for corpus jobs: shipping code to executors and materializing results."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from msgledger.operators.partitioning import (
    broadcast_if_small,
    core_count,
    estimated_bytes,
    lookup_join,
)
from msgledger.session import setting, get_shared_folder, create_work_folder
from msgledger.session import ship_library as ship_library
from msgledger.sources.locations import Location

MAX_PARTS = 1 << 20

Store = Callable[[DataFrame], DataFrame]

_FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder for the lifetime of the application."""
    return _written(rows, f"{create_work_folder(rows.sparkSession)}/rows")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like ``keep``, and delete its output on exit."""
    temp_location = (
        Location(spark, get_shared_folder(spark)) / f"msgledger-{uuid.uuid4().hex}"
    )
    with temp_location.temporary_folder() as folder:
        yield lambda rows: _written(rows, (folder / uuid.uuid4().hex).path)


def adaptive_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized ``table``, using a broadcast if small or a skew-aware shuffle otherwise.

    Join keys are compared with null-safe equality.
    """
    return lookup_join(rows, broadcast_if_small(table), keys, how)


def estimate_partition_count(rows: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count that gives about ``partition_bytes`` of input per partition.

    Falls back to the shuffle partition count when there is no usable size estimate, e.g. after a join.
    """
    n_partitions = estimated_bytes(rows) // partition_bytes
    if n_partitions > MAX_PARTS * MAX_PARTS:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(MAX_PARTS, max(n_partitions, core_count(rows)))


def _written(rows: DataFrame, path: str) -> DataFrame:
    # Upstream shuffle files are no longer needed once the result is written.
    with setting(rows.sparkSession, _FREE_SHUFFLES_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
