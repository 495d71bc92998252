"""Jobs that train a clustering model and write the artifacts needed for manual labelling."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from msgledger.functions.money import extract_amount
from msgledger.operators.clustering import (
    DEFAULT_KMEANS,
    KMeansOptions,
    Model,
    assign_with_distance,
    select_cluster_representatives,
    fit_in_space,
    fit_model,
    mark_representatives,
)
from msgledger.operators.features import DEFAULT_FEATURES, FeatureOptions, FeatureSpace
from msgledger.operators.labels import LabelledModel, categorize, is_unlabelled
from msgledger.operators.prepare import profile_nulls, filter_transactions
from msgledger.session import cached, run_in_parallel, materialize
from msgledger.sources.csv_files import read_message_files, write_csv
from msgledger.sources.locations import Location
from msgledger.sources.models import save_model

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class TrainingResult:
    """A fitted model and its training transactions, with amounts and cluster assignments."""

    model: Model
    clustered: DataFrame


def train_from_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    feature_options: FeatureOptions = DEFAULT_FEATURES,
    kmeans_options: KMeansOptions = DEFAULT_KMEANS,
) -> TrainingResult:
    """Train a model on the transactions in a directory of CSV exports.

    ``output_path`` must not exist. The job writes ``model`` and the CSV directories
    ``null_profile``, ``transactions``, ``clustered`` and ``representatives`` under it.
    """
    Location(spark, output_path).require_absent()
    # Multiline CSV is not splittable, so parse it once and materialize as Parquet for later passes.
    records = materialize(read_message_files(spark, input_path))
    transactions = filter_transactions(records)
    with_amounts = transactions.withColumn(
        "amount", extract_amount(grammar=feature_options.grammar)
    )
    model, *_ = run_in_parallel(
        spark,
        lambda: fit_model(transactions, feature_options, kmeans_options),
        lambda: _report_nulls(records, with_amounts, f"{output_path}/null_profile"),
        lambda: write_csv(transactions, f"{output_path}/transactions"),
    )
    with_distances = materialize(assign_with_distance(transactions, model))
    clustered = with_distances.drop("distance")
    # Exported records have no ID, so use the record nearest the centroid as the representative.
    representatives = select_cluster_representatives(
        with_distances, order="distance"
    ).drop("distance")
    run_in_parallel(
        spark,
        lambda: write_csv(clustered, f"{output_path}/clustered"),
        lambda: write_csv(representatives, f"{output_path}/representatives"),
        lambda: save_model(model, f"{output_path}/model"),
    )
    logger.info(
        "trained model %s with %d clusters", model.fingerprint, model.n_clusters
    )
    return TrainingResult(model, clustered)


def train_from_messages(
    messages: DataFrame,
    output_path: str,
    feature_options: FeatureOptions = DEFAULT_FEATURES,
    kmeans_options: KMeansOptions = DEFAULT_KMEANS,
) -> TrainingResult:
    """Train on stored transactions; write ``model`` and ``representatives`` to a new directory."""
    Location(messages.sparkSession, output_path).require_absent()
    transactions = filter_transactions(messages).select("msg_id", "sender", "content")
    return _save_for_labelling(
        transactions,
        fit_model(transactions, feature_options, kmeans_options),
        output_path,
    )


def recluster_unlabelled(
    messages: DataFrame,
    live_model: LabelledModel,
    feature_space: FeatureSpace,
    output_path: str,
    kmeans_options: KMeansOptions = DEFAULT_KMEANS,
) -> DataFrame:
    """Recluster the transactions that have no usable category, using ``feature_space``.

    Returns ``msg_id, live_cluster, new_cluster, representative``. Nothing is written if every
    transaction has a category.
    """
    unlabelled = materialize(
        categorize(messages, live_model, transactions_only=True)
        .filter(is_unlabelled())
        .select("msg_id", "sender", "content", col("cluster").alias("live_cluster"))
    )
    if unlabelled.isEmpty():
        reclustered = unlabelled.withColumns(
            {"cluster": lit(0), "representative": lit(False)}
        )
    else:
        model = fit_in_space(unlabelled, feature_space, kmeans_options)
        reclustered = _save_for_labelling(unlabelled, model, output_path).clustered
    new_cluster = col("cluster").alias("new_cluster")
    return reclustered.select("msg_id", "live_cluster", new_cluster, "representative")


def _report_nulls(records: DataFrame, transactions: DataFrame, path: str) -> None:
    with cached(profile_nulls(records, transactions)) as profile:
        write_csv(profile, path)
        for stage, column, n_rows, n_nulls in profile.collect():
            logger.info("%s %s: %d nulls in %d rows", stage, column, n_nulls, n_rows)


def _save_for_labelling(
    messages: DataFrame, model: Model, output_path: str
) -> TrainingResult:
    clustered = materialize(assign_with_distance(messages, model))
    representatives = select_cluster_representatives(clustered)
    run_in_parallel(
        messages.sparkSession,
        lambda: write_csv(representatives, f"{output_path}/representatives"),
        lambda: save_model(model, f"{output_path}/model"),
    )
    return TrainingResult(model, mark_representatives(clustered))
