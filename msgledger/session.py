"""Spark session configuration, the shared working folder, and caching of intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import msgledger
from msgledger.sources.locations import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

LOW_OVERHEAD_SETTINGS = {
    # Spark caches generated code per class loader, and isolation gives each stream a new loader.
    # A single loader and a cache that fits all of a job's code avoid recompiling in later batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing each expression's Python call site takes several JVM calls, repeated in every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no Parquet statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Running totals grow with the number of users, so keep that state off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    **LOW_OVERHEAD_SETTINGS,
}

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()
_PACKAGE_ARCHIVE_NAME = f"msgledger-{msgledger.__version__}.zip"
_SHIPPING_LOCK = threading.Lock()


def build_session(app_name: str) -> SparkSession:
    """Build a session with the library's settings. Master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="msgledger-"))
    return spark.sparkContext.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create a temporary subfolder of the shared folder, deleted on application exit."""
    folder = Location(spark, get_shared_folder(spark)) / f"msgledger-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder.path


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    with _SHIPPING_LOCK:
        if any(
            path.endswith(_PACKAGE_ARCHIVE_NAME)
            for path in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(msgledger.__file__).parent
        if not package_dir.is_dir():
            # Imported from an archive passed to spark-submit, which the executors already have.
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        target = Location(spark, create_work_folder(spark)) / _PACKAGE_ARCHIVE_NAME
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.qualified())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they survive executor loss."""
    path = f"{create_work_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for several actions. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        # Populate the cache eagerly, or concurrent actions would each compute the rows.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one task per core, avoiding the overhead of one task per folder."""
    n_cores = spark.sparkContext.defaultParallelism
    with _LISTING_LOCK, setting(spark, _LISTING_TASKS_SETTING, n_cores):
        yield


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
