"""Readers that load the Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from msgledger import schemas

MAX_BATCH_BYTES = 16 << 30


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` as the named table. Raise on missing columns, which Spark would read as null."""
    missing = set(StructType.fromDDL(schemas.TABLES[table]).names)
    missing -= set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(
            f"{path} is no {table} table: it lacks {', '.join(sorted(missing))}"
        )
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories.

    Files beyond ``max_batch_bytes`` are deferred to a later batch; each batch reads at least one.
    """
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(schemas.TABLES[table]).parquet(table_path(data_dir, table))
