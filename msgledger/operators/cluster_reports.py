"""Reports for labelling clusters manually and deciding when to retrain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    shiftright,
    size,
    unwrap_udt,
    when,
    xxhash64,
)

from msgledger.functions.money import AMOUNT_TYPE, total
from msgledger.functions.text import remove_stop_words, tokenize
from msgledger.functions.times import utc_month_start
from msgledger.operators.clustering import (
    Model,
    assign_clusters,
    assign_with_distance,
    with_nearest_centre,
)
from msgledger.operators.labels import LabelledModel, is_unlabelled, label_lookup
from msgledger.operators.partitioning import top_n_per_group
from msgledger.session import materialize

# An amount in cents fits in 60 bits; each step of the median search resolves 20 of them.
_MEDIAN_SHIFTS = (40, 20, 0)


def profile_clusters(messages: DataFrame, labelled: LabelledModel) -> DataFrame:
    """Return each cluster's label, size, amounts and top sender, including empty clusters."""
    assigned = assign_clusters(messages, labelled.model)
    members = materialize(assigned.select("cluster", "user_id", "sender", "amount"))
    stats = members.groupBy("cluster").agg(
        count("*").alias("n_messages"),
        count_distinct("user_id").alias("n_users"),
        total().alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    per_sender = (
        members.filter(col("sender").isNotNull()).groupBy("cluster", "sender").count()
    )
    top_senders = top_n_per_group(per_sender, ["cluster"], [desc("count"), "sender"], 1)
    return (
        label_lookup(labelled.model.clusters(messages.sparkSession), labelled)
        .join(stats, "cluster", "left")
        .join(compute_median_amounts(members), "cluster", "left")
        .join(top_senders, "cluster", "left")
        .fillna(0, ["n_messages", "n_users", "total_amount"])
        .select(
            "cluster",
            "category",
            "n_messages",
            "n_users",
            "total_amount",
            "min_amount",
            "median_amount",
            "max_amount",
            col("sender").alias("top_sender"),
        )
    )


def compute_median_amounts(members: DataFrame) -> DataFrame:
    """Compute each cluster's exact lower median without sorting a cluster in a single task.

    Uses radix selection: each step buckets amounts by their leading bits and keeps the bucket with
    the median, so a window holds at most 2**20 counts and only one row per cluster is broadcast.
    """
    cents = members.select("cluster", (col("amount") * 100).cast("long").alias("cents"))
    counts = cents.groupBy("cluster", "cents").agg(count("*").alias("n"))
    bounds = counts.groupBy("cluster").agg(
        shiftright(F.sum("n") + 1, 1).alias("place"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )
    for shift in _MEDIAN_SHIFTS:
        n_preceding = F.sum("n").over(
            Window.partitionBy("cluster").orderBy("low")
        ) - col("n")
        bounds = (
            counts.join(broadcast(bounds), "cluster")
            .filter(col("cents").between(col("low"), col("high")))
            .groupBy("cluster", "place", shiftright("cents", shift))
            .agg(
                F.sum("n").alias("n"),
                F.min("cents").alias("low"),
                F.max("cents").alias("high"),
            )
            .withColumn("place", col("place") - n_preceding)
            .filter(col("place").between(1, col("n")))
            .select("cluster", "place", "low", "high")
        )
    median = (col("low").cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)
    return bounds.select("cluster", median.alias("median_amount"))


def cluster_top_terms(messages: DataFrame, model: Model, n: int = 10) -> DataFrame:
    """Return each cluster's ``n`` most frequent words. ``lift`` is cluster over overall share."""
    # Append a null sentinel term to each message so the same pass counts cluster sizes.
    words = array_distinct(remove_stop_words(tokenize("content", "words")))
    terms = explode(array_append(words, None)).alias("term")
    counts = materialize(
        assign_clusters(messages, model)
        .select("cluster", terms)
        .groupBy("cluster", "term")
        .agg(count("*").alias("n_messages"))
    )
    sizes = counts.filter("term IS NULL").select(
        "cluster", col("n_messages").alias("size")
    )
    overall_count = F.sum("n_messages").over(Window.partitionBy("term"))
    term_counts = counts.filter("term IS NOT NULL").withColumn("overall", overall_count)
    overall_share = col("overall") / sizes.agg(F.sum("size")).scalar()
    lift = col("n_messages") / col("size") / overall_share
    return (
        top_n_per_group(term_counts, ["cluster"], [desc("n_messages"), "term"], n)
        .join(broadcast(sizes), "cluster")
        .select("cluster", "place", "term", "n_messages", lift.alias("lift"))
    )


def find_nearest_and_farthest(
    messages: DataFrame, model: Model, n: int = 5
) -> DataFrame:
    """Return the ``n`` distinct messages nearest to each centre, and the ``n`` farthest from it."""
    distinct = messages.groupBy("sender", "content").agg(
        F.min("msg_id").alias("msg_id")
    )
    kinds = explode(lit(["nearest", "farthest"]))
    candidates = assign_with_distance(distinct, model).withColumn("kind", kinds)
    # Round to six decimals so floating-point noise does not break ties between equal distances.
    distance = F.round("distance", 6)
    sort_key = when(col("kind") == "nearest", distance).otherwise(-distance)
    examples = top_n_per_group(candidates, ["cluster", "kind"], [sort_key, "msg_id"], n)
    return examples.select(
        "cluster", "kind", "place", "msg_id", "sender", "content", "distance"
    )


def sample_for_labelling(
    messages: DataFrame, labelled: LabelledModel, n: int = 20, seed: int = 1
) -> DataFrame:
    """Sample ``n`` messages per cluster, using a seeded hash so that partitioning has no effect."""
    members = materialize(
        assign_clusters(messages, labelled.model).select("cluster", "msg_id")
    )
    sizes = members.groupBy("cluster").agg(count("*").alias("cluster_size"))
    sample_key = xxhash64(lit(seed), "msg_id")
    sampled = (
        top_n_per_group(members, ["cluster"], [sample_key, "msg_id"], n)
        .withColumn(
            "draw_no",
            row_number().over(Window.partitionBy("cluster").orderBy("msg_id")),
        )
        .join(broadcast(label_lookup(sizes, labelled)), "cluster")
    )
    return messages.join(broadcast(sampled), "msg_id").select(
        "cluster", "draw_no", "category", "cluster_size", "msg_id", "sender", "content"
    )


def model_drift_by_month(messages: DataFrame, labelled: LabelledModel) -> DataFrame:
    """Report drift per arrival month: unseen senders, unknown tokens and unlabelled messages."""
    space = labelled.model.space
    scored = label_lookup(
        with_nearest_centre(space.encode(messages), labelled.model), labelled
    )
    n_known = aggregate(
        unwrap_udt("term_counts")["values"], lit(0.0), lambda acc, x: acc + x
    )
    return scored.groupBy(utc_month_start("seen_at").alias("month")).agg(
        count("*").alias("n_messages"),
        count_if(col("sender_index") == space.senders.size).alias("n_unseen_sender"),
        F.sum(size("tokens")).alias("n_tokens"),
        F.sum(size("tokens") - n_known.cast("int")).alias("n_unknown_tokens"),
        count_if(is_unlabelled()).alias("n_unlabelled"),
        avg("distance").alias("mean_distance"),
    )


def compare_models(messages: DataFrame, live: Model, candidate: Model) -> DataFrame:
    """Cross-tabulate two models' clusters, using the amounts extracted by the live model."""
    live_assignments = assign_clusters(messages, live).withColumnsRenamed(
        {"cluster": "live_cluster", "amount": "live_amount"}
    )
    live_cluster_size = F.sum("n_messages").over(Window.partitionBy("live_cluster"))
    return (
        assign_clusters(live_assignments, candidate)
        .groupBy("live_cluster", col("cluster").alias("candidate_cluster"))
        .agg(count("*").alias("n_messages"), total("live_amount").alias("total_amount"))
        .withColumn("share", col("n_messages") / live_cluster_size)
    )
