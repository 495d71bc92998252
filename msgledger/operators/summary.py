"""Spending summaries: a user's entry count and amounts by category over a trailing period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
)

from msgledger.functions.money import TOTAL_TYPE, format_amount, total
from msgledger.functions.periods import (
    Period,
    first_day,
    period_bounds,
    timeframe_to_period,
)
from msgledger.functions.times import UTC, to_local_date, month_index, start_of_day
from msgledger.operators.ledger import aggregate_category_totals, filter_period
from msgledger.operators.partitioning import lookup_join

# JSON keys cannot be null, so summaries use this placeholder for a null category.
NULL_CATEGORY = "null"

_RESPONSE_JSON_OPTIONS = {
    "timeZone": UTC,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
_REQUEST_KEYS = ("user_id", "period", "last_day")


def fill_null_category(entries: DataFrame) -> DataFrame:
    """Replace null categories with ``NULL_CATEGORY``, merging with any category of that name."""
    return entries.withColumn("category", coalesce("category", lit(NULL_CATEGORY)))


def compute_period_totals(entries: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compute category totals per user and period in a single scan. Supports streaming input."""
    overall_period = Period(
        "span",
        array_min(array(*(period.start for period in periods))),
        array_max(array(*(period.end for period in periods))),
    )
    matching_periods = array(
        *(when(period.holds("ts"), period.name) for period in periods)
    )
    period_entries = (
        fill_null_category(filter_period(entries, overall_period))
        .withColumn("period", explode(matching_periods))
        .filter(col("period").isNotNull())
    )
    return aggregate_category_totals(period_entries, "period")


def summarize(
    entries: DataFrame, periods: Sequence[Period], users: DataFrame | None = None
) -> DataFrame:
    """Return ``user_id, period, total_sms, total_amount, category_amounts`` per user and period.

    If ``users`` is given, each of them gets a summary, even if it is empty. Otherwise only users
    with entries in a period are included. ``total_sms`` counts ledger rows, not messages.
    """
    keys = ["user_id", "period"]
    summaries = _collect_category_totals(compute_period_totals(entries, periods), keys)
    if users is None:
        return summaries
    period_names = lit([period.name for period in periods])
    user_periods = (
        users.select("user_id")
        .dropna()
        .distinct()
        .withColumn("period", explode(period_names))
    )
    return _fill_summary_defaults(user_periods.join(summaries, keys, "left"))


def category_amount_map() -> Column:
    """Convert ``category_amounts`` to a map from category to amount."""
    return map_from_entries("category_amounts")


def summary_json(generated_at: Column) -> Column:
    """Build a summary's JSON response. ``lastUpdated`` is generation time, not data freshness."""
    count = col("total_sms").alias("totalSMS")
    aggregate = struct("period", count, category_amount_map().alias("categoryAmounts"))
    response = struct(
        count, generated_at.alias("lastUpdated"), aggregate.alias("aggregate")
    )
    return to_json(response, _RESPONSE_JSON_OPTIONS)


def summary_rows(entries: DataFrame, period: Period) -> DataFrame:
    """Return a period's summaries as report rows: ``user_id, category, amount, amount_text``."""
    totals = compute_period_totals(entries, [period]).withColumnRenamed(
        "total_amount", "amount"
    )
    return totals.select(
        "user_id", "category", "amount", format_amount().alias("amount_text")
    )


def resolve_timeframes(requests: DataFrame, zone: str = UTC) -> DataFrame:
    """Add ``valid``, ``period``, ``start_ts`` and the exclusive ``end_ts`` to summary requests."""
    is_valid = col("period").isNotNull()
    start, end = period_bounds("period", to_local_date("requested_at", zone), zone)
    return requests.withColumn("period", timeframe_to_period("timeframe")).withColumns(
        {"valid": is_valid, "start_ts": start, "end_ts": when(is_valid, end)}
    )


def summarize_requests(
    requests: DataFrame, entries: DataFrame, zone: str = UTC
) -> DataFrame:
    """Build a summary for each request's user, timeframe and date.

    An invalid request gets an error status without affecting the others.

    Requests are deduplicated and entries pre-aggregated by day before joining on user and month.
    The number of days therefore bounds the rows per join key on both sides, even for a hot key.
    Entries are first filtered to the requesting users and the overall requested date range.
    """
    resolved = requests.withColumns(
        {
            "period": timeframe_to_period("timeframe"),
            "last_day": to_local_date("requested_at", zone),
        }
    )
    is_valid = col("period").isNotNull()
    months = sequence(month_index("first_day"), month_index("last_day"))
    request_months = (
        resolved.filter(is_valid)
        .select(*_REQUEST_KEYS)
        .distinct()
        .withColumn("first_day", first_day("period", "last_day"))
        .withColumn("month_no", explode(months))
    )
    matching_entries = filter_period(
        entries, _get_requested_period(resolved.filter(is_valid), zone), requests
    )
    dated_entries = fill_null_category(matching_entries).withColumn(
        "day", to_local_date("ts", zone)
    )
    daily = aggregate_category_totals(dated_entries, "day").withColumn(
        "month_no", month_index("day")
    )
    totals = (
        request_months.join(daily, ["user_id", "month_no"])
        .filter(col("day").between(col("first_day"), col("last_day")))
        .groupBy(*_REQUEST_KEYS, "category")
        .agg(
            total("total_amount").alias("total_amount"),
            F.sum("n_entries").alias("n_entries"),
        )
    )
    summaries = _fill_summary_defaults(
        lookup_join(
            resolved, _collect_category_totals(totals, _REQUEST_KEYS), _REQUEST_KEYS
        )
    )
    response_columns = {
        "total_sms": col("total_sms"),
        "n_categories": size("category_amounts").cast("long"),
        "total_amount": col("total_amount"),
        "reply": summary_json(col("requested_at")),
    }
    return summaries.select(
        "request_id",
        "user_id",
        when(is_valid, "ok").otherwise("error").alias("status"),
        "period",
        *(
            when(is_valid, value).alias(name)
            for name, value in response_columns.items()
        ),
    )


def _get_requested_period(requests: DataFrame, zone: str) -> Period:
    """Return the period covering all requests, with literal bounds for predicate pushdown."""
    earliest = F.min(first_day("period", "last_day"))
    date_range = requests.agg(unix_date(earliest), unix_date(F.max("last_day")) + 1)
    bounds = (
        start_of_day(date_from_unix_date(lit(day or 0)), zone)
        for day in date_range.first()
    )
    return Period("asked", *bounds)


def _collect_category_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate category totals into one row per key, with one array element per category."""
    category_amount = struct("category", col("total_amount").alias("amount"))
    return totals.groupBy(*keys).agg(
        F.sum("n_entries").alias("total_sms"),
        total("total_amount").alias("total_amount"),
        sort_array(collect_list(category_amount)).alias("category_amounts"),
    )


def _fill_summary_defaults(summaries: DataFrame) -> DataFrame:
    defaults = {
        "total_sms": lit(0),
        "total_amount": lit(0).cast(TOTAL_TYPE),
        "category_amounts": array(),
    }
    return summaries.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )
