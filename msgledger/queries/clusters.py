"""Queries that profile clusters and manage their labels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from msgledger.operators import cluster_quality, cluster_reports, labels
from msgledger.operators.clustering import assign_clusters
from msgledger.operators.prepare import union_with_source
from msgledger.plans.labelling import (
    apply_answers,
    export_representatives,
    propose_labels,
)
from msgledger.queries.inputs import Inputs, Workspace
from msgledger.session import run_in_parallel

MODEL_NAMES = ("live", "candidate")


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one representative transaction per live cluster as CSV for manual labelling."""
    workspace = Workspace(spark, data_dir)
    return export_representatives(
        workspace.messages(), workspace.live.model, workspace.path("representatives")
    )


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a labelling session's answers and return the labels with their representatives."""
    workspace = Workspace(spark, data_dir)
    model = workspace.live.model
    representatives_path = workspace.path("representatives")
    export = partial(
        export_representatives, workspace.messages(), model, representatives_path
    )
    labels_path, _ = run_in_parallel(spark, workspace.store_labels, export)
    return apply_answers(
        workspace.table("label_answers"), model, representatives_path, labels_path
    )


def label_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest label and the message count for each cluster in the label file."""
    inputs = Inputs(spark, data_dir)
    latest_labels = labels.label_last_wins(
        inputs.table("cluster_labels").dropna(subset="cluster")
    )
    cluster_sizes = (
        assign_clusters(inputs.messages(), inputs.live.model).groupBy("cluster").count()
    )
    n_messages = coalesce("count", lit(0)).alias("n_messages")
    return latest_labels.join(cluster_sizes, "cluster", "left").select(
        "cluster", "label", n_messages
    )


def carry_labels_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a label for each candidate cluster from its transactions' most common category."""
    workspace = Workspace(spark, data_dir)
    return propose_labels(
        workspace.messages(),
        workspace.live,
        workspace.model("candidate"),
        workspace.path("labels"),
    )


def relabel_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts per user that the new labelling session would recategorize."""
    inputs = Inputs(spark, data_dir)
    return labels.relabel_impact(
        inputs.messages(), inputs.live, inputs.table("label_answers")
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live cluster's label, size, amount statistics and most frequent sender."""
    inputs = Inputs(spark, data_dir)
    return cluster_reports.profile_clusters(inputs.messages(), inputs.live)


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms in each candidate cluster by document frequency."""
    inputs = Inputs(spark, data_dir)
    return cluster_reports.cluster_top_terms(
        inputs.transactions(), inputs.model("candidate")
    )


def cluster_review_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest and five farthest transactions for each candidate centroid."""
    inputs = Inputs(spark, data_dir)
    return cluster_reports.find_nearest_and_farthest(
        inputs.transactions(), inputs.model("candidate")
    )


def sample_for_labelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 transactions from each live cluster."""
    inputs = Inputs(spark, data_dir)
    return cluster_reports.sample_for_labelling(inputs.transactions(), inputs.live)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the clusters of the live and candidate models."""
    inputs = Inputs(spark, data_dir)

    def evaluate_model(name: str) -> DataFrame:
        return cluster_quality.cluster_silhouette(
            inputs.transactions(), inputs.model(name)
        )

    scores = run_in_parallel(
        spark, *(partial(evaluate_model, name) for name in MODEL_NAMES)
    )
    return union_with_source("model_name", dict(zip(MODEL_NAMES, scores)))


def model_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly live model drift: unseen senders, unknown tokens and unlabelled messages."""
    inputs = Inputs(spark, data_dir)
    return cluster_reports.model_drift_by_month(inputs.messages(), inputs.live)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and candidate cluster assignments by message count and total amount."""
    inputs = Inputs(spark, data_dir)
    return cluster_reports.compare_models(
        inputs.messages(), *map(inputs.model, MODEL_NAMES)
    )
