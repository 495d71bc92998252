"""Approximate aggregations across all users, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from msgledger.functions.money import total
from msgledger.functions.times import utc_month_start
from msgledger.operators.summary import fill_null_category

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# Tracking this many senders limits each count's error to 0.05% of the month's messages.
TRACKED_SENDERS = 6_000
_COUNT_ERROR = 0.0005


def estimate_active_users(entries: DataFrame) -> DataFrame:
    """Compute exact totals and approximate distinct users by month and category, with subtotals.

    Subtotals merge the finest-grained sketches, so the entries are read and hashed only once.
    """
    base_aggregates = (
        fill_null_category(entries.filter(col("ts").isNotNull()))
        .groupBy(utc_month_start("ts").alias("month"), "category")
        .agg(
            count("*").alias("n_entries"),
            total().alias("amount"),
            # Hash first, because the sketch would skip an empty user ID.
            hll_sketch_agg(
                when(col("user_id").isNotNull(), xxhash64("user_id")), HLL_LOG_REGISTERS
            ).alias("users"),
        )
    )
    measures = (
        coalesce(F.sum("n_entries"), lit(0)).alias("n_entries"),
        total().alias("total_amount"),
        hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
    )
    grouping_sets = [("month", "category"), ("month",), ("category",)]
    subtotals = base_aggregates.groupingSets(grouping_sets, "month", "category").agg(
        *measures
    )
    # Compute the grand total separately, because a cube would omit its row for empty input.
    return subtotals.unionByName(
        base_aggregates.agg(*measures), allowMissingColumns=True
    )


def estimate_amount_quantiles(
    entries: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive amounts per category. Each is an observed value."""
    estimates = percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        entries.filter("amount > 0")
        .groupBy("category")
        .agg(count("*").alias("n_entries"), estimates.alias("estimates"))
        .select(
            "category",
            "n_entries",
            *(col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_frequent_senders(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all senders with at least ``min_share`` of the messages in each arrival month.

    Uses a frequent-items sketch to avoid shuffling the long tail of senders, so senders slightly
    below ``min_share`` may also be included.
    """
    threshold = min_share - 2 * _COUNT_ERROR
    if threshold <= _COUNT_ERROR:
        raise ValueError(f"the sketch cannot tell shares as small as {min_share} apart")
    top_k = call_function(
        "approx_top_k", "sender", lit(int(1 / threshold) + 1), lit(TRACKED_SENDERS)
    )
    frequent = F.filter(
        "top", lambda item: item["count"] >= col("month_messages") * threshold
    )
    senders = frequent.cast("array<struct<sender: string, n_messages: bigint>>")
    return (
        messages.filter(col("sender").isNotNull())
        .groupBy(utc_month_start("seen_at").alias("month"))
        .agg(count("*").alias("month_messages"), top_k.alias("top"))
        .select("month", "month_messages", sort_array(senders).alias("senders"))
    )
