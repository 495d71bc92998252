"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from msgledger.operators.partitioning import core_count, is_small
from msgledger.session import setting, create_work_folder
from msgledger.sources.locations import Location

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_foreach_batch(
    stream: DataFrame,
    progress_path: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in ``progress_path``.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running. Without one it stops
    after processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{progress_path}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .start()
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[str], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Backfill ``df`` through a stream in similarly sized deliveries, ordered by ``arrival_col``.

    After each delivery, ``start_query`` is called with the landing folder and its query processes
    all available data. Rows with the same ``arrival_col`` value are delivered together.
    """
    spark = df.sparkSession
    work_dir = Location(spark, create_work_folder(spark))
    staging_dir = work_dir / "staged"
    landing_dir = work_dir / "landing"
    _assign_delivery_numbers(df, arrival_col, deliveries).write.partitionBy(
        "delivery"
    ).parquet(staging_dir.path)
    # Streaming keeps one state store per shuffle partition and does not coalesce small partitions.
    n_partitions = (
        core_count(df) if is_small(df) else spark.conf.get(_SHUFFLE_PARTITIONS)
    )
    for number in range(deliveries):
        delivery_dir = staging_dir / f"delivery={number}"
        if delivery_dir.exists():
            delivery_dir.move_to(landing_dir / str(number))
            with setting(spark, _SHUFFLE_PARTITIONS, n_partitions):
                query = start_query(landing_dir.path)
            query.awaitTermination()


def _assign_delivery_numbers(
    df: DataFrame, arrival_col: str, deliveries: int
) -> DataFrame:
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    bounds = df.agg(percentile_approx(arrival_col, quantiles)).scalar()
    delivery_number = size(F.filter("_cuts", lambda bound: col(arrival_col) > bound))
    return (
        df.withColumn("_cuts", bounds)
        .withColumn("delivery", delivery_number)
        .drop("_cuts")
    )
