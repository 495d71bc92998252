"""Tests that only well-formed JSON is accepted. Bodies are synthetic; most are deliberately invalid."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from msgledger import schemas
from msgledger.functions.strict_json import parse_strict_json
from msgledger.plans.intake import ingest_jobs, ingest_uploads
from msgledger.session import create_local_dataframe
from msgledger.sources.store import Store
from msgledger.sources.stored_tables import REJECTED_JOBS, REJECTED_UPLOADS
from tests.building import evaluate_expression, utc
from tests.comparing import collect_sorted_rows

BODY = '{"userId":"a","smsData":[{"timestamp":5,"content":"Rs 9"}]}'
FRAGMENTS = [
    *'{}[],:" \n1',
    "null",
    '"x":',
    '"frame":',
    '"corrupt":',
    '"closed":true',
    "}}",
    BODY,
]
EXTRAS = st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join)
TRUNCATED_BODIES = st.just(BODY) | st.integers(0, len(BODY)).map(lambda end: BODY[:end])


def uploads(spark, *bodies: str):
    rows = [(upload_id, utc(2024, 1, 1), body) for upload_id, body in enumerate(bodies)]
    return create_local_dataframe(spark, rows, schemas.SYNC_UPLOADS)


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.tuples(TRUNCATED_BODIES, EXTRAS).map("".join), min_size=100))
def test_validation_matches_stdlib_json_for_truncated_and_extended_bodies(spark, texts):
    accepted = evaluate_expression(
        spark, parse_strict_json("value", "struct<userId: string>").isNotNull(), texts
    )
    assert dict(zip(texts, accepted)) == {text: is_json_object(text) for text in texts}


def test_rejects_json_injection_in_upload_body(spark, tmp_path):
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        ',"x":null',
        '},"frame":{"x":' + BODY,
        "}}",
    ]
    assert ingest_uploads(
        uploads(spark, *(BODY + suffix for suffix in suffixes)), str(tmp_path)
    ).isEmpty()
    rejected_df = Store(spark, str(tmp_path)).read(REJECTED_UPLOADS)
    assert collect_sorted_rows(rejected_df, "body", "reason") == sorted(
        (BODY + suffix, "malformed_body") for suffix in suffixes
    )


def test_rejects_json_injection_in_job_payload(spark, tmp_path):
    job = (1, "a", utc(2024, 1, 1), None, 0, '[{"timestamp":5,"amount":3}]],"x":[1')
    assert ingest_jobs(
        create_local_dataframe(spark, [job], schemas.SCORING_JOBS), str(tmp_path)
    ).isEmpty()
    assert collect_sorted_rows(
        Store(spark, str(tmp_path)).read(REJECTED_JOBS), "reason"
    ) == [("payload",)]


def test_object_timestamp_becomes_null_without_affecting_other_messages(
    spark, tmp_path
):
    body = '{"smsData":[{"timestamp":{"a":1,"a":2}},{"timestamp":5}]}'
    messages_df = ingest_uploads(uploads(spark, body), str(tmp_path))
    assert collect_sorted_rows(messages_df.selectExpr("pos", "unix_millis(ts)")) == [
        (0, None),
        (1, 5),
    ]
