"""Queries that score messages with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from msgledger.functions.periods import Period
from msgledger.operators import labels
from msgledger.operators.clustering import assign_clusters, assign_with_distance
from msgledger.operators.ledger import aggregate_message_totals
from msgledger.operators.prepare import normalize_timestamp
from msgledger.plans.scoring import categorize_files
from msgledger.queries.inputs import REPORT_DAY, Inputs, Workspace
from msgledger.session import run_in_parallel


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's cluster and centroid distance using the candidate model."""
    inputs = Inputs(spark, data_dir)
    assigned = assign_with_distance(inputs.messages(), inputs.model("candidate"))
    return assigned.select("msg_id", "cluster", "distance")


def project_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with their amount and live model cluster, excluding feature columns."""
    inputs = Inputs(spark, data_dir)
    assigned = assign_clusters(
        normalize_timestamp(inputs.transactions()), inputs.live.model
    )
    return labels.project_results(assigned, "msg_id")


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction's category from its cluster in the live model."""
    inputs = Inputs(spark, data_dir)
    assigned = assign_clusters(inputs.transactions(), inputs.live.model)
    return labels.label_lookup(assigned.select("msg_id", "cluster"), inputs.live)


def categorize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored message with its amount, cluster and category."""
    inputs = Inputs(spark, data_dir)
    categorized = labels.categorize(normalize_timestamp(inputs.messages()), inputs.live)
    return labels.project_results(categorized, "msg_id", "user_id")


def categorize_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exported record with its amount, cluster and category."""
    workspace = Workspace(spark, data_dir)
    paths = run_in_parallel(
        spark, workspace.store_exports, workspace.store_model, workspace.store_labels
    )
    return categorize_files(spark, *paths, output_path=workspace.path("categorized"))


def transaction_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trailing-year transactions by user and category without using the ledger."""
    inputs = Inputs(spark, data_dir)
    year_transactions = inputs.transactions().filter(
        Period.trailing("year", REPORT_DAY).holds_ms("ts_ms")
    )
    return aggregate_message_totals(
        labels.categorize(normalize_timestamp(year_transactions), inputs.live)
    )
