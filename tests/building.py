"""Helpers for building test data. All message texts in the tests are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from msgledger import schemas
from msgledger.operators.labels import LabelledModel
from msgledger.session import create_local_dataframe
from msgledger.sources.models import load_model_from_table


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type="string"
) -> list:
    """Evaluate ``expression`` over ``values``, supplied in a column named ``value``."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def create_inbox_df(
    spark: SparkSession, *messages: tuple, first_id: int = 0
) -> DataFrame:
    """Create inbox messages from ``(user_id, ts_ms, rupees, seen_at minute offset)`` tuples."""
    rows = [
        (
            msg_id,
            user,
            ts_ms,
            "BANK",
            f"Rs {rupees} debited",
            utc(2024, 1, 1, *divmod(minute, 60)),
        )
        for msg_id, (user, ts_ms, rupees, minute) in enumerate(messages, first_id)
    ]
    return create_local_dataframe(spark, rows, schemas.INBOX_MESSAGES)


def texts(spark: SparkSession, messages: list[tuple]) -> DataFrame:
    """Create a DataFrame of messages from ``(sender, content)`` tuples."""
    rows = [(msg_id, *message) for msg_id, message in enumerate(messages)]
    return create_local_dataframe(
        spark, rows, "msg_id bigint, sender string, content string"
    )


def make_amount_model_row(name: str, *amounts: float) -> tuple:
    """Build a saved-model row that assigns clusters by the nearest value in ``amounts``."""
    centres = [[0.0, 0.0, float(amount)] for amount in amounts]
    return (
        name,
        "words",
        ["BANK"],
        [{"term": "rs", "idf": 0.0}],
        [0.0, 1.0, 1.0],
        centres,
    )


def make_amount_model(spark: SparkSession, **amount_by_label: float) -> LabelledModel:
    row = make_amount_model_row("banded", *amount_by_label.values())
    model = load_model_from_table(
        create_local_dataframe(spark, [row], schemas.SAVED_MODELS), "banded"
    )
    labels = create_local_dataframe(
        spark, list(enumerate(amount_by_label)), "cluster int, label string"
    )
    return LabelledModel(model, labels)


def build_paths(folder: Path, *names: str) -> list[str]:
    return [str(folder / name) for name in names]
