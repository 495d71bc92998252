"""Initial end-to-end setup of the pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from msgledger.functions.periods import Period
from msgledger.operators.labels import LabelledModel, label_last_wins
from msgledger.operators.ledger import filter_period
from msgledger.operators.summary import summarize
from msgledger.plans.sync import LedgerSync
from msgledger.plans.training import train_from_files
from msgledger.sources.locations import Location
from msgledger.sources.models import load_release, publish_release
from msgledger.sources.stored_tables import CURSORS, LEDGER


def set_up(
    spark: SparkSession,
    exports_path: str,
    label_lines: DataFrame,
    messages: DataFrame,
    output_path: str,
    as_of: date,
) -> DataFrame:
    """Train on exports, attach labels, sync every inbox and return each user's yearly summary.

    ``output_path`` must not exist. The job writes ``training``, ``releases``, ``ledger`` and
    ``cursors`` there for later syncs to resume from, and all summaries as Parquet in ``report``.
    """
    Location(spark, output_path).require_absent()
    model = train_from_files(spark, exports_path, f"{output_path}/training").model
    publish_release(
        LabelledModel(model, label_last_wins(label_lines)), f"{output_path}/releases"
    )
    _, labelled_model = load_release(spark, f"{output_path}/releases")
    sync = LedgerSync(spark, f"{output_path}/ledger", f"{output_path}/cursors")
    sync.run(messages, labelled_model)
    year = Period.trailing("year", as_of)
    report = _build_report(
        sync.ledger.read(LEDGER), year, users=sync.cursors.read(CURSORS)
    )
    report.write.parquet(f"{output_path}/report")
    return spark.read.parquet(f"{output_path}/report")


def _build_report(entries: DataFrame, period: Period, users: DataFrame) -> DataFrame:
    """Build summaries with ``n_instants``, a model-independent count of distinct timestamps."""
    timestamp_counts = (
        filter_period(entries, period)
        .groupBy("user_id")
        .agg(count_distinct("ts").alias("n_instants"))
    )
    return (
        summarize(entries, [period], users)
        .join(timestamp_counts, "user_id", "left")
        .fillna(0, "n_instants")
        .select(
            "user_id", "n_instants", "total_amount", "total_sms", "category_amounts"
        )
    )
