"""Spending patterns over time.

All windows run over daily or monthly aggregates, so their size is bounded by the date range.
A user with a large share of the rows therefore costs no more than any other active user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    regexp_extract,
    row_number,
    timestamp_millis,
    try_divide,
    unix_date,
    when,
)

from msgledger.functions.columns import with_pushdown_barrier
from msgledger.functions.money import TOTAL_TYPE, extract_amount, total
from msgledger.functions.periods import PERIODS, Period, first_day
from msgledger.functions.text import TRANSACTION_KEYWORDS
from msgledger.functions.times import to_local_date, month_index, utc_month_start
from msgledger.operators.ledger import aggregate_category_totals, filter_period
from msgledger.operators.partitioning import lookup_join, top_n_per_group

INCOMING_KEYWORDS = ("credited", "received")

# Possible offsets, in days, from a period's last day back to its first.
_LOOKBACK_DAYS = {"week": (7,), "month": (28, 29, 30, 31), "year": (365, 366)}


def monthly_category_trend(entries: DataFrame) -> DataFrame:
    """Compute monthly category totals with their share of the month and month-over-month change."""
    dated_entries = entries.dropna(subset=["user_id", "ts"]).withColumn(
        "month", utc_month_start("ts")
    )
    amount = col("total_amount")
    month_total = F.sum(amount).over(Window.partitionBy("user_id", "month"))
    month_window = Window.partitionBy("user_id", "category").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    change = when(is_consecutive, amount - lag(amount).over(month_window)).otherwise(
        amount
    )
    # Repartition by user so both windows share one shuffle.
    return (
        aggregate_category_totals(dated_entries, "month")
        .repartition("user_id")
        .select(
            "user_id",
            "month",
            "category",
            "n_entries",
            amount,
            try_divide(amount.cast("double"), month_total.cast("double")).alias(
                "share"
            ),
            change.cast(TOTAL_TYPE).alias("change_amount"),
        )
    )


def trailing_totals_history(entries: DataFrame) -> DataFrame:
    """Compute trailing week, month and year totals for each day on which a category has entries.

    Each total is the difference of two cumulative sums. Spark computes those in one pass, whereas
    it would recompute a sliding window frame for every row.
    """
    dated_entries = entries.dropna(subset=["user_id", "ts"]).withColumn(
        "as_of", to_local_date("ts")
    )
    daily = aggregate_category_totals(dated_entries, "as_of").withColumn(
        "day_no", unix_date("as_of")
    )
    day_window = Window.partitionBy("user_id", "category").orderBy("day_no")

    def cumulative_sum(column: str, days_back: int) -> Column:
        return F.sum(column).over(
            day_window.rangeBetween(Window.unboundedPreceding, -days_back)
        )

    def trailing_sum(column: str, period: str) -> Column:
        lookback_days = datediff("as_of", first_day(lit(period), "as_of"))
        prior_sums = (
            when(lookback_days == n, cumulative_sum(column, n + 1))
            for n in _LOOKBACK_DAYS[period]
        )
        return cumulative_sum(column, 0) - coalesce(*prior_sums, lit(0))

    return daily.select(
        "user_id",
        "category",
        "as_of",
        *(
            trailing_sum("total_amount", p).cast(TOTAL_TYPE).alias(f"{p}_amount")
            for p in PERIODS
        ),
        *(trailing_sum("n_entries", p).alias(f"{p}_entries") for p in PERIODS),
    )


def largest_entries(entries: DataFrame, period: Period, n: int = 5) -> DataFrame:
    """Return each user's ``n`` largest entries in a period, with their rank in ``place``."""
    largest_first = [desc("amount"), "entry_id"]
    return top_n_per_group(
        filter_period(entries, period), ["user_id"], largest_first, n
    )


def recurring_payments(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months with the same user, sender and amount."""
    series_keys = ("user_id", "sender", "amount")
    monthly = (
        transactions.filter(col("sender").isNotNull())
        .withColumn("amount", with_pushdown_barrier(extract_amount()))
        .filter("amount > 0")
        .groupBy(
            *series_keys, utc_month_start(timestamp_millis("ts_ms")).alias("month")
        )
        .count()
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = month_index("month") - row_number().over(
        Window.partitionBy(*series_keys).orderBy("month")
    )
    return (
        monthly.withColumn("run", run_id)
        .groupBy(*series_keys, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.sum("count").alias("n_messages"),
        )
        .filter(col("n_months") >= min_months)
        .drop("run")
    )


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute monthly inflow and outflow per user. A message's first keyword sets its direction."""
    keyword = regexp_extract("content", "|".join(TRANSACTION_KEYWORDS), 0)
    cash_flows = transactions.withColumns(
        {"incoming": keyword.isin(*INCOMING_KEYWORDS), "amount": extract_amount()}
    )
    is_incoming = col("incoming")
    amount = col("amount")
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    return (
        cash_flows.groupBy(
            "user_id", utc_month_start(timestamp_millis("ts_ms")).alias("month")
        )
        .agg(
            count_if(is_incoming).alias("n_in"),
            count_if(~is_incoming).alias("n_out"),
            total(when(is_incoming, amount)).alias("amount_in"),
            total(when(~is_incoming, amount)).alias("amount_out"),
            total(when(is_incoming, amount).otherwise(-amount)).alias("net_amount"),
        )
        .withColumn("running_net", F.sum("net_amount").over(cumulative_window))
    )


def unusual_entries(
    entries: DataFrame, history_days: int = 365, min_history: int = 5, factor: int = 3
) -> DataFrame:
    """Return entries above ``factor`` times the historical mean for their user and category.

    Only positive amounts count. The mean requires at least ``min_history`` of them in the
    preceding ``history_days`` days, excluding the entry's own day.
    """
    positive_entries = entries.dropna(subset=["user_id", "ts"]).filter(
        col("amount") > 0
    )
    positive_entries = positive_entries.withColumn(
        "day_no", unix_date(to_local_date("ts"))
    )
    keys = ["user_id", "category", "day_no"]
    day_window = Window.partitionBy("user_id", "category").orderBy("day_no")

    def history_sum(column: str) -> Column:
        prior_sum, expired_sum = (
            F.sum(column).over(
                day_window.rangeBetween(Window.unboundedPreceding, -days_back)
            )
            for days_back in (1, history_days + 1)
        )
        return prior_sum - coalesce(expired_sum, lit(0))

    # Use whole cents to keep multiplication exact; Spark rounds products of wide decimals.
    cents = (col("amount") * 100).cast("decimal(20,0)")
    daily = positive_entries.groupBy(*keys).agg(
        count("*").alias("n"), F.sum(cents).alias("cents")
    )
    baselines = daily.select(
        *keys, history_sum("n").alias("n_history"), history_sum("cents").alias("cents")
    )
    return (
        lookup_join(
            positive_entries,
            baselines.filter(col("n_history") >= min_history),
            keys,
            "inner",
        )
        .filter(cents * col("n_history") > col("cents") * factor)
        .select(
            *entries.columns, "n_history", (col("cents") / 100).alias("history_amount")
        )
        .withColumn("history_amount", col("history_amount").cast(TOTAL_TYPE))
    )


def daily_totals(categorized: DataFrame) -> DataFrame:
    """Compute totals across users by category and UTC message date. Supports streaming input."""
    return categorized.groupBy(to_local_date("ts").alias("day"), "category").agg(
        count("*").alias("n_messages"),
        total().alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )
