"""Read and write CSV with headers, using a single dialect so that data round-trips intact.

Embedded quotes are doubled, backslashes are literal, fields may span lines and whitespace is
preserved. Empty strings are read as null unless ``KEEP_EMPTY_STRING_OPTIONS`` is used.
"""

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    format_string,
    from_csv,
    inline,
    listagg,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from msgledger.functions.money import AMOUNT_TYPE
from msgledger.functions.times import UTC
from msgledger.operators.partitioning import row_index_in_partition
from msgledger.session import run_in_parallel, listing_in_bulk
from msgledger.sources.versions import VersionedFolder

EXPORT_HEADER = ("timestamp", "sender", "content")
RECORD_COLUMNS = ("time_text", "sender", "content")

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": UTC,
}

# A null sentinel that never occurs in the data distinguishes quoted empty fields from missing ones.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0null"}

# Multiline CSV is not splittable, so cap output files at a size suitable for a single task.
# During schema inference, a task can exceed its split size by up to one file.
RECORDS_PER_FILE = 100_000

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path)"

_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
# Group 1 captures a non-empty record. The leading newline excludes the header.
_RECORD_PATTERN = rf'\n((?:{_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++)'


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write a new folder of CSV files; fails if ``path`` exists."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE, **options).csv(
        path
    )


def publish_csv(df: DataFrame, path: str, overwrite: bool = False, **notes) -> str:
    """Write CSV to a versioned folder and return the new version's path.

    Fails if ``path`` exists, unless ``overwrite`` is set to supersede the current version.
    """
    versions = VersionedFolder(df.sparkSession, path)
    if not overwrite:
        versions.root.require_absent()
    with versions.publish() as version:
        write_csv(df, version.folder.path)
        version.notes.update(notes)
    return version.folder.path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None, **options
) -> DataFrame:
    """Read a CSV file, a folder of CSV files, or the current version of a published folder."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, **options)
    with listing_in_bulk(spark):
        return reader.csv(_resolve_current_path(spark, path), schema)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    string_columns: tuple[str, ...] = ("sender", "content"),
) -> DataFrame:
    """Read CSV, inferring the schema from the header and all values.

    ``string_columns`` remain strings even if every value looks numeric, such as phone numbers.
    Integers are widened to bigint, so that a column's type stays stable as its IDs grow.
    """
    schema = StructType()
    for field in read_csv(spark, path, None, inferSchema=True).schema:
        inferred_type = (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        schema.add(
            field.name, StringType() if field.name in string_columns else inferred_type
        )
    return read_csv(spark, path, schema)


def read_message_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read exported messages as ``file_id, time_text, sender, content``.

    All files must have the same header, containing ``timestamp``, ``sender`` and ``content``.
    Missing fields are null and extra ones are dropped. ``file_id`` comes from a column of that
    name or a ``file_id=<id>`` partition folder, and is null otherwise.

    Spark's line ending auto-detection would convert a quoted CRLF to LF. Files are therefore
    grouped by their header's line ending, and each group is read with an explicit ``lineSep``.
    """
    files = _read_headers(spark, path)
    stats = files.groupBy("ending").agg(
        count("*").alias("n"), F.min("header").alias("header")
    )
    groups = sorted(stats.collect(), key=lambda group: -group.n)
    header = (
        next(csv.reader([groups[0].header], delimiter=sep)) if groups else EXPORT_HEADER
    )
    schema = StructType([StructField(name, StringType()) for name in header])

    # Select the largest group by exclusion, so a folder with one line ending needs no file list.
    main_eol, *other_eols = [group.ending for group in groups] or ["\n"]
    filters = {
        eol: _build_file_filter(files.filter(col("ending") == eol))
        for eol in other_eols
    }
    filters[main_eol] = f"NOT ({' OR '.join(filters.values()) or 'false'})"
    dfs = (
        read_csv(spark, path, schema, enforceSchema=False, sep=sep, lineSep=eol).filter(
            condition
        )
        for eol, condition in filters.items()
    )
    records = reduce(DataFrame.union, dfs)
    file_id = col("file_id") if "file_id" in records.columns else lit(None)
    return records.select(file_id.try_cast("long"), *EXPORT_HEADER).toDF(
        "file_id", *RECORD_COLUMNS
    )


def read_representatives(spark: SparkSession, path: str) -> DataFrame:
    """Read saved cluster representatives. Those from exported records have no ``msg_id``."""
    df = read_csv(spark, path, None, **KEEP_EMPTY_STRING_OPTIONS)
    types = {"cluster": "int", "msg_id": "bigint", "amount": AMOUNT_TYPE}
    return df.select(
        *(col(name).cast(types.get(name, "string")) for name in df.columns)
    )


def read_csv_in_order(
    spark: SparkSession, path: str, schema: str, order_col: str
) -> DataFrame:
    """Read a manually maintained CSV file, adding ``order_col`` as a sort key for line order.

    The columns of ``schema`` are matched to the header by name, and all are required.
    """
    lines = read_csv(
        spark, path, None, enforceSchema=False, **KEEP_EMPTY_STRING_OPTIONS
    )
    fields = StructType.fromDDL(schema)
    if missing := set(fields.names) - set(map(str.lower, lines.columns)):
        raise ValueError(f"the header of {path} lacks {', '.join(sorted(missing))}")
    columns = (
        col(field.name).try_cast(field.dataType).alias(field.name) for field in fields
    )
    sort_key = struct("_metadata.file_path", monotonically_increasing_id())
    return lines.select(*columns, sort_key.alias(order_col))


def parse_message_files(archive: DataFrame) -> DataFrame:
    """Parse archived ``file_id, body`` rows like ``read_message_files``, without writing files."""
    record = explode(regexp_extract_all("body", lit(_RECORD_PATTERN), 1)).alias(
        "record"
    )
    schema = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
    fields = from_csv("record", schema, {k: str(v) for k, v in _CSV_OPTIONS.items()})
    records = archive.select("file_id", record)
    return records.select("file_id", inline(array(fields)))


def restore_message_files(archive: DataFrame, path: str) -> None:
    """Write archived ``file_id, body`` rows to a new folder, one CSV file per task and line ending.

    ``file_id`` is prepended to each record, whose bytes and line ending are otherwise preserved.
    """
    tagged = regexp_replace(
        "body", lit(_RECORD_PATTERN), format_string("\n%d,$1", "file_id")
    )
    headerless = regexp_replace(tagged, r"\A[^\n]*\n?", "")
    text = when(col("row") == 0, concat(lit("file_id,"), tagged)).otherwise(headerless)
    has_crlf = substring_index("body", "\n", 1).endswith("\r")

    def write_partition(name: str, eol: str, condition: Column) -> None:
        bodies = (
            archive.filter(condition)
            .withColumn("row", row_index_in_partition())
            .select(text)
        )
        bodies.write.option("maxRecordsPerFile", 0).text(
            f"{path}/ending={name}", lineSep=eol
        )

    run_in_parallel(
        archive.sparkSession,
        lambda: write_partition("lf", "\n", ~has_crlf),
        lambda: write_partition("crlf", "\r\n", has_crlf),
    )


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    current_version = VersionedFolder(spark, path).current
    return current_version.folder.path if current_version else path


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, header, ending`` for each file with a header; ``file`` is its path hash."""
    with listing_in_bulk(spark):
        lines = spark.read.text(_resolve_current_path(spark, path), lineSep="\n")
    # Only a file's first split is read, by a single task, so ``first`` sees its lines in order.
    has_column_name = col("value").rlike(f"(?i){EXPORT_HEADER[0]}")
    headers = lines.filter((col("_metadata.file_block_start") == 0) & has_column_name)
    header_line = concat(first("value"), lit("\n"))
    return headers.groupBy(expr(_FILE_HASH_EXPR).alias("file")).agg(
        regexp_extract(header_line, r"[^\r\n]*", 0).alias("header"),
        regexp_extract(header_line, r"\r\n|\r|\n", 0).alias("ending"),
    )


def _build_file_filter(files: DataFrame) -> str:
    """Build a predicate matching ``files``, so Spark can prune the rest without opening them."""
    hashes = files.agg(listagg(col("file").cast("string"), ",")).first()[0]
    return f"{_FILE_HASH_EXPR} IN ({hashes})"
