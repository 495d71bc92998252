"""Summary reports built from the stored ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from msgledger.functions.periods import Period
from msgledger.functions.times import UTC
from msgledger.operators.summary import summarize
from msgledger.plans.ledger import read_ledger
from msgledger.plans.sync import read_cursors
from msgledger.session import create_local_dataframe


def report(
    entries: DataFrame,
    timeframes: Sequence[str],
    as_of: date,
    zone: str = UTC,
    users: Sequence[str] | None = None,
    cursors: DataFrame | None = None,
) -> DataFrame:
    """Summarize entries over the trailing timeframes ending on ``as_of`` in time zone ``zone``.

    ``users`` defaults to all users with an entry or a cursor. A user without entries in a
    period gets an empty summary. Raises ``ValueError`` for an unknown timeframe.
    """
    periods = [Period.trailing(timeframe, as_of, zone) for timeframe in timeframes]
    if users is not None:
        requested_users = create_local_dataframe(
            entries.sparkSession, [(user,) for user in users], "user_id string"
        )
        return summarize(
            entries.filter(col("user_id").isin(*users)), periods, requested_users
        )
    known_users = entries.select("user_id")
    if cursors is not None:
        known_users = known_users.union(cursors.select("user_id"))
    return summarize(entries, periods, known_users)


def report_summary(
    spark: SparkSession,
    ledger_path: str,
    timeframe: str,
    as_of: date,
    zone: str = UTC,
    users: Sequence[str] | None = None,
    cursors_path: str | None = None,
) -> DataFrame:
    """Run ``report`` on the stored ledger.

    At most the ``user_id`` column is read from monthly partitions outside the period.
    """
    cursors = read_cursors(spark, cursors_path, ledger_path) if cursors_path else None
    return report(
        read_ledger(spark, ledger_path), [timeframe], as_of, zone, users, cursors
    )
