"""Manual cluster labels, and the message categories derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from msgledger.functions.money import total
from msgledger.functions.text import is_transaction
from msgledger.operators.clustering import Model, assign_clusters
from msgledger.operators.prepare import fill_null_content, filter_transactions
from msgledger.session import materialize

UNKNOWN = "Unknown"
QUIT_ANSWERS = ("q", "Q")
RESULT_COLUMNS = ("ts", "sender", "content", "amount", "cluster", "category")


@dataclass(frozen=True, eq=False)
class LabelledModel:
    """A model and its ``cluster, label`` table, which has at most one row per cluster."""

    model: Model
    labels: DataFrame


def label_last_wins(labels: DataFrame, order: str = "line_no") -> DataFrame:
    """Deduplicate to the last label per cluster by ``order``, even if that label is null."""
    return labels.groupBy("cluster").agg(max_by("label", order).alias("label"))


def label_lookup(
    assigned: DataFrame, labelled: LabelledModel, name: str = "category"
) -> DataFrame:
    """Add each cluster's label. Null labels stay null; clusters with no label row get ``Unknown``.

    The broadcast table has at most one row for each of the model's clusters.
    """
    valid_labels = labelled.labels.filter(labelled.model.has_cluster())
    labels = valid_labels.select("cluster", struct("label").alias("_found"))
    category = when(col("_found").isNull(), UNKNOWN).otherwise(col("_found.label"))
    joined = assigned.join(broadcast(labels), "cluster", "left")
    return joined.select(*assigned.columns, category.alias(name))


def is_unlabelled() -> Column:
    """Return whether a message's ``category`` is null or ``Unknown``."""
    return coalesce("category", lit(UNKNOWN)) == UNKNOWN


def categorize(
    messages: DataFrame, labelled: LabelledModel, transactions_only: bool = False
) -> DataFrame:
    """Add ``amount``, ``cluster`` and ``category``; null content becomes an empty string."""
    if transactions_only:
        messages = filter_transactions(messages)
    return label_lookup(
        assign_clusters(fill_null_content(messages), labelled.model), labelled
    )


def project_results(scored: DataFrame, *keys: str) -> DataFrame:
    """Select ``keys`` and any result columns present, dropping all intermediate columns."""
    return scored.select(
        *keys, *(name for name in RESULT_COLUMNS if name in scored.columns)
    )


def label_clusters(representatives: DataFrame, answers: DataFrame) -> DataFrame:
    """Add each representative's ``label`` from a labelling session, dropping unanswered ones.

    The session ends at the first quit command. Each cluster's last answer before that is used,
    and an empty answer becomes a null label.
    """
    quit_at = (
        answers.filter(col("answer").isin(*QUIT_ANSWERS))
        .agg(F.min("answer_no"))
        .scalar()
    )
    valid_answers = answers.filter(coalesce(col("answer_no") < quit_at, lit(True)))
    labels = label_last_wins(
        valid_answers.withColumn("label", nullif("answer", lit(""))), "answer_no"
    )
    return labels.join(representatives, "cluster")


def carry_labels_forward(
    messages: DataFrame, current: LabelledModel, new_model: Model
) -> DataFrame:
    """Propose each new cluster's label by plurality vote of its messages' current categories."""
    categorized = categorize(messages, current).select("sender", "content", "category")
    vote_counts = (
        assign_clusters(categorized, new_model).groupBy("cluster", "category").count()
    )
    sort_key = struct(
        (-col("count")).alias("minus_votes"), col("category").alias("label")
    )
    vote_summary = vote_counts.groupBy("cluster").agg(
        F.sum("count").alias("n_messages"),
        F.min(when(~is_unlabelled(), sort_key)).alias("winner"),
    )
    n_votes = coalesce(-col("winner.minus_votes"), lit(0))
    return (
        new_model.clusters(messages.sparkSession)
        .join(vote_summary, "cluster", "left")
        .select(
            "cluster",
            "winner.label",
            coalesce("n_messages", lit(0)).alias("n_messages"),
            n_votes.alias("n_votes"),
            (n_votes / col("n_messages")).alias("agreement"),
        )
    )


def relabel_impact(
    messages: DataFrame, current: LabelledModel, answers: DataFrame
) -> DataFrame:
    """Return per-user message counts and amounts recategorized if ``answers`` replaced labels."""
    cluster_totals = materialize(
        assign_clusters(messages, current.model)
        .groupBy("user_id", "cluster")
        .agg(
            count("*").alias("n_messages"),
            total().alias("amount"),
            bool_or(is_transaction()).alias("has_transaction"),
        )
    )
    # A labelling session only shows clusters that have a transaction to use as a representative.
    eligible_clusters = (
        cluster_totals.filter("has_transaction").select("cluster").distinct()
    )
    proposed = LabelledModel(current.model, label_clusters(eligible_clusters, answers))
    return (
        cluster_totals.transform(label_lookup, current, "old_category")
        .transform(label_lookup, proposed, "new_category")
        .filter(~col("old_category").eqNullSafe(col("new_category")))
        .groupBy("user_id", "old_category", "new_category")
        .agg(F.sum("n_messages").alias("n_messages"), total().alias("moved_amount"))
    )
