"""Trailing periods that look back one week, month or year from an inclusive end date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    create_map,
    date_add,
    date_sub,
    lit,
    lower,
    timestamp_millis,
    try_element_at,
    unix_millis,
    when,
)

from msgledger.functions.columns import ColumnOrName, as_column
from msgledger.functions.times import UTC, utc_month_start, start_of_day

PERIODS = ("week", "month", "year")

# Maps each accepted lowercase timeframe to its canonical period name.
TIMEFRAMES = {
    "week": "week",
    "weekly": "week",
    "month": "month",
    "monthly": "month",
    "year": "year",
    "yearly": "year",
}


def timeframe_to_period(timeframe: ColumnOrName) -> Column:
    """Map a case-insensitive timeframe to its period name, or null if it is unrecognized."""
    period_map = create_map(
        *(lit(text) for pair in TIMEFRAMES.items() for text in pair)
    )
    return try_element_at(period_map, lower(timeframe))


def first_day(period: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the period's start date. Both ends are inclusive, so a week spans eight dates.

    If the day does not exist in the earlier month, it is clamped to that month's last day.
    """
    period_name = as_column(period)
    return (
        when(period_name == "week", date_sub(end_date, 7))
        .when(period_name == "month", add_months(end_date, -1))
        .when(period_name == "year", add_months(end_date, -12))
    )


def period_bounds(
    period: ColumnOrName, end_date: Column, zone: str
) -> tuple[Column, Column]:
    """Return the period's inclusive start and exclusive end timestamps."""
    start = start_of_day(first_day(period, end_date), zone)
    return start, start_of_day(date_add(end_date, 1), zone)


@dataclass(frozen=True, eq=False)
class Period:
    """A named range ``[start, end)``. Bounds are constant-folded, allowing predicate pushdown."""

    name: str
    start: Column
    end: Column

    @classmethod
    def trailing(cls, timeframe: str, as_of: date, zone: str = UTC) -> "Period":
        name = TIMEFRAMES.get(timeframe.lower())
        if name is None:
            raise ValueError(
                f"unknown timeframe {timeframe!r}; use {', '.join(TIMEFRAMES)}"
            )
        return cls(name, *period_bounds(lit(name), lit(as_of), zone))

    @classmethod
    def calendar_year(cls, year: int) -> "Period":
        start, end = (start_of_day(lit(date(y, 1, 1))) for y in (year, year + 1))
        return cls(str(year), start, end)

    @property
    def first_month(self) -> Column:
        return utc_month_start(self.start)

    @property
    def last_month(self) -> Column:
        return utc_month_start(timestamp_millis(unix_millis(self.end) - 1))

    def holds(self, ts: ColumnOrName) -> Column:
        ts_col = as_column(ts)
        return (ts_col >= self.start) & (ts_col < self.end)

    def holds_ms(self, epoch_ms: ColumnOrName) -> Column:
        ms_col = as_column(epoch_ms)
        return (ms_col >= unix_millis(self.start)) & (ms_col < unix_millis(self.end))
