"""Model training queries. None has a SQL equivalent, as optima and cluster IDs vary by fit."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from msgledger.operators import cluster_quality
from msgledger.operators.clustering import (
    WORD_KMEANS,
    assign_clusters,
    assign_with_distance,
    fit_model,
    refine_model,
)
from msgledger.operators.features import WORD_FEATURES
from msgledger.plans import training
from msgledger.plans.first_run import set_up
from msgledger.queries.inputs import REPORT_DAY, Inputs, Workspace
from msgledger.session import materialize, create_local_dataframe
from msgledger.sources.models import load_model, save_model

CLUSTER_COUNTS = (5, 10, 15, 20)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the CSV exports and return their transactions with amount and cluster."""
    ws = Workspace(spark, data_dir)
    return training.train_from_files(
        spark, ws.store_exports(), ws.path("training")
    ).clustered


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all stored transactions with the default features, and save the model."""
    ws = Workspace(spark, data_dir)
    transactions = ws.transactions()
    model = fit_model(transactions)
    save_model(model, ws.path("model"))
    assigned = assign_with_distance(transactions, model)
    return assigned.select("msg_id", "amount", "cluster", "distance")


def train_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transactions by content, using word tokens, grouped amounts and scaled features."""
    ws = Workspace(spark, data_dir)
    output_path = ws.path("training")
    result = training.train_from_messages(
        ws.messages(), output_path, WORD_FEATURES, WORD_KMEANS
    )
    return result.clustered.select(
        "msg_id", "amount", "cluster", "distance", "representative"
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each message's cluster assignment before and after a model save/load round trip."""
    ws = Workspace(spark, data_dir)
    model = fit_model(ws.transactions())
    save_model(model, ws.path("model"))
    scored = assign_clusters(ws.messages(), model).withColumnRenamed(
        "cluster", "cluster_before"
    )
    if model.space.senders.needs_shuffle:
        # The rare-sender lookup scans its input three times, so materialize to avoid rescoring.
        scored = materialize(
            scored.select("msg_id", "sender", "content", "cluster_before")
        )
    return assign_clusters(scored, load_model(spark, ws.path("model"))).select(
        "msg_id",
        "amount",
        "cluster_before",
        col("cluster").alias("cluster_after"),
        (col("cluster_before") == col("cluster")).alias("same"),
    )


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the live model's centroids on current transactions and save it as a separate model."""
    ws = Workspace(spark, data_dir)
    live_model = ws.live.model
    refined = refine_model(ws.transactions(), live_model)
    save_model(refined.model, f"{ws.store_model()}-refined")
    centres = refined.model.centres
    moments = refined.moments
    shifts = np.linalg.norm(centres - live_model.centres, axis=1)
    stats = zip(
        centres.tolist(),
        shifts.tolist(),
        moments.sizes.tolist(),
        moments.costs.tolist(),
    )
    return create_local_dataframe(
        spark,
        [
            (cluster, *values, refined.iterations)
            for cluster, values in enumerate(stats)
        ],
        "cluster int, centre array<double>, shift double, n_messages bigint, cost double, "
        "n_rounds int",
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate word models for several values of k, to choose how many clusters to label."""
    transactions = Inputs(spark, data_dir).transactions()
    return cluster_quality.choose_cluster_count(
        transactions, CLUSTER_COUNTS, WORD_FEATURES, WORD_KMEANS
    )


def recluster_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster transactions that have no usable category, using word features."""
    ws = Workspace(spark, data_dir)
    feature_space = ws.model("candidate").space
    output_path = ws.path("regrouped")
    return training.recluster_unlabelled(
        ws.messages(), ws.live, feature_space, output_path
    )


def files_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: train, label, sync into an empty ledger and build yearly user summaries."""
    ws = Workspace(spark, data_dir)
    label_lines = ws.table("cluster_labels")
    system_path = ws.path("system")
    return set_up(
        spark, ws.store_exports(), label_lines, ws.messages(), system_path, REPORT_DAY
    )
