"""Build small input tables of edge-case values.

All messages, uploads and jobs are synthetic, and many are intentionally malformed.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from msgledger.sources.tables import table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

USERS = ["busy"] * 4 + ["ann", "Ann", "ann ", "", "उपयोगकर्ता", "no cursor"]
SENDERS = ["BANK"] * 4 + [
    "bank",
    " BANK",
    "SHOP",
    "+99912",
    "0042",
    "",
    None,
    "null",
    "ﬁ",
    "😀",
]
CATEGORIES = ["food"] * 3 + [
    "Food",
    "food ",
    "",
    None,
    "null",
    'a "b", c\\',
    "दवा",
    "😀",
    "ﬁ",
]

TEXTS = [
    None,
    "",
    " ",
    "null",
    "Rs 1,299.50 debited from a/c 12",
    "INR 1,00,000 credited. Balance: Rs 5",
    "You spent rs.75.25 then INR 900",
    "Paid Rs. 50, thanks",
    "PAID RS 7",
    "prepaid plan, open hours 10 to 4",
    "INR. 500 transferred",
    "500 INR received, INR -20",
    "received Rs\u00a0250.005 today",
    "खाता Rs १२३.४५ debited 🙂",
    "paid Rs 123456789012345678901234 or Rs 5",
    "paid Rs 0000000000000000000000000000000000000000012.5",
    'paid Rs 3 to "A, B"\r\nsee C:\\new\\',
    "  paid Rs 12,50 \t\x0b\x0c ",
    "paid, then a bare return\r",
    '"paid"',
    "paid paid paid the the THE İstanbul's",
    "# spent Rs 4\n\n\nmore",
    "ſpent Rs 2 a - b",
    "received " + "word, and more words. " * 700 + "Rs 31",
]

# Timestamps on and around reporting period boundaries, plus values from misconfigured clocks.
BOUNDARY_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC) + timedelta(milliseconds=offset)
    for day in [
        (1970, 1, 1),
        (2023, 1, 1),
        (2023, 2, 28),
        (2023, 3, 31),
        (2023, 7, 1),
        (2024, 1, 1),
        (2024, 2, 29),
        (2024, 3, 24),
        (2024, 3, 31),
        (2024, 4, 1),
    ]
    for offset in (-1, 0, 1)
]

AMOUNTS = [None, 0.0, 0.005, 1.005, -2.675, 130.75999450683594, 50.0, 50.0, 9e15, 1e16]
AMOUNTS += [float("nan"), float("inf"), float("-inf")]

EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<p>not JSON</p>",
    '{"userId": "ann"}',
    '{"userId": "ann", "smsData": null}',
    '{"userId": "ann", "smsData": []}',
    '{"userId": "ann", "smsData": ""}',
    '{"userId": "ann", "smsData": {"timestamp": 1}}',
    '{"userId": "ann", "smsData": [{"timestamp": 1}, 7]}',
    '{"userId": "ann", "smsData": [{"timestamp": 1}, null]}',
    '{"userId": "ann", "smsData": [{"timestamp": 1}, ""]}',
    '{"userId": "ann", "smsData": [[{"timestamp": 1}]]}',
    '{"userId": "ann", "smsData": [{"timestamp": 1}]',
    '{"userId": "ann", "smsData": [{"timestamp": 1}]} and more',
    '{"userId": "ann", "smsData": [{"timestamp": 1}]}]}',
    '{"smsData": [{"timestamp": 1}]}, {"smsData": [{"timestamp": 2}]}',
    '[{"userId": "ann", "smsData": [{"timestamp": 1}]}]',
    "{'userId': 'ann', 'smsData': [{'timestamp': 1}]}",
    '{"USERID": "ann", "SMSDATA": [{"timestamp": 1}]}',
    '\n {"smsData": [{}], "extra": {"smsData": 1}, "lastTimestamp": "x"} \n',
    '{"userId": 12, "smsData": [{"sender": true, "content": [1,{"a":2}], "timestamp": 5}]}',
    '{"userId": "\\u0061nn", "smsData": [{"content": "a\\/b\\n\\ud83d\\ude00", "timestamp": -1}]}',
    '{"smsData": [{"timestamp": "17"}, {"timestamp": 1.5}]}',
    '{"smsData": [{"timestamp": [1]}, {"timestamp": true}]}',
    '{"smsData": [{"timestamp": 253402300799999}, {"timestamp": 253402300800000}]}',
    '{"smsData": [{"timestamp": -62135596800000}, {"timestamp": -62135596800001}]}',
    '{"smsData": [{"timestamp": 9223372036854775807}, {"timestamp": 99999999999999999999999}]}',
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " [] ",
    "null",
    '{"timestamp": 1, "amount": 1}',
    '[{"timestamp": 1, "amount": 1}',
    '[{"timestamp": 1, "amount": 1}] done',
    '[{"timestamp": 1, "amount": 1}, null]',
    '[{"timestamp": 1, "amount": 1}, 5]',
    '[{"timestamp": 1, "amount": 1}, {"amount": 2}]',
    '[{"timestamp": null}]',
    '[{"timestamp": "1700000000000"}]',
    '[{"timestamp": 1700000000000.5}]',
    '[{"timestamp": 253402300800000}]',
    '[{"timestamp": "2023-02-30 10:00:00"}]',
    '[{"timestamp": "2023-02-03T10:00:00"}]',
    '[{"timestamp": "2023-02-03"}]',
    '[{"timestamp": "2023-02-03T10:00:00.123999Z", "category": 7, "amount": 1.005}]',
    '[{"timestamp": "1969-12-31T23:59:59.9995-08:00", "category": {"a":1}, "amount": -0.005}]',
    '[{"timestamp": 5, "amount": "12"}, {"timestamp": 5, "amount": true}]',
    '[{"timestamp": 5, "amount": 1e2}, {"timestamp": 5, "amount": 1e16}]',
    '[{"timestamp": 5, "amount": [3]}, {"timestamp": 5, "amount": null, "note": "x"}]',
]

FILE_TIMES = [
    "2023-03-12 02:30:00",
    "2024-02-29 23:59:59",
    "2023-02-29 10:00:00",
    "",
    "########",
]
FILE_TIMES += [
    "2023-3-1 1:00:00",
    " 2023-03-01 01:00:00",
    "2023-03-01 24:00:00",
    "2023-03-01",
]

TIMEFRAMES = [
    "week",
    "month",
    "year",
    "Weekly",
    "MONTHLY",
    "yearly",
    " week",
    "day",
    "",
    None,
]


def to_epoch_ms(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(milliseconds=1)


def write_edge_case_tables(output_dir: str, seed: int = 7) -> None:
    rng = random.Random(seed)
    inbox = _build_inbox(rng)
    tables = {
        "inbox_messages": inbox,
        "sync_cursors": _build_cursors(),
        "sync_uploads": _build_uploads(rng),
        "scoring_jobs": _build_jobs(rng),
        "ledger_entries": _entries(rng, inbox),
        "message_files": _build_files(rng),
        "summary_requests": _build_requests(rng),
        "saved_models": _build_models(rng),
        "cluster_labels": _build_labels(),
        "label_answers": _build_answers(),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(output_dir, name))


def _build_table(rows: list[tuple], **types: pa.DataType | str) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return rng.choice(BOUNDARY_TIMESTAMPS)
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(hours=rng.randrange(11_000))


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.6:
        return rng.choice(TEXTS)
    return f"Rs {rng.lognormvariate(4, 2):.2f} {rng.choice(['debited.', 'paid, thanks', 'due'])}"


def _build_inbox(rng: random.Random) -> pa.Table:
    seen_times = [
        _random_timestamp(rng) + timedelta(minutes=m)
        for _ in range(25)
        for m in (0, 0, 20)
    ]
    rows = []
    for msg_id in rng.sample(range(-1_000, 1 << 40), 600):
        seen_at = rng.choice(seen_times)
        sent_at = seen_at - timedelta(
            milliseconds=rng.choice([0, 0, 1, 60_000, 10**9, 10**10])
        )
        message = (rng.choice(SENDERS), _random_text(rng))
        rows.append(
            (msg_id, rng.choice(USERS), to_epoch_ms(sent_at), *message, seen_at)
        )
    rows.append(
        (
            -2_000,
            "Ann",
            to_epoch_ms(datetime(2034, 1, 1, tzinfo=UTC)),
            None,
            "paid",
            BOUNDARY_TIMESTAMPS[13],
        )
    )
    for month in (1, 2, 3, 5, 6, 8, 9, 10, 11):
        due_at = datetime(2023, month, 1, tzinfo=UTC)
        rows.append(
            (
                -3_000 - month,
                "ann",
                to_epoch_ms(due_at),
                "LOAN",
                "Rs 99 debited",
                due_at,
            )
        )
    types = {
        "msg_id": "int64",
        "user_id": "string",
        "ts_ms": "int64",
        "sender": "string",
    }
    return _build_table(rows, **types, content="string", seen_at=TIMESTAMP_TYPE)


def _build_cursors() -> pa.Table:
    rows = [
        ("busy", to_epoch_ms(BOUNDARY_TIMESTAMPS[13])),
        ("ann", 0),
        ("ann ", -5),
        ("", 1 << 62),
        ("silent", 9),
    ]
    return _build_table(rows, user_id="string", cursor_ms="int64")


def _build_uploads(rng: random.Random) -> pa.Table:
    bodies = list(EDGE_CASE_BODIES)
    for _ in range(20):
        messages = [
            {
                "sender": rng.choice(SENDERS),
                "timestamp": to_epoch_ms(_random_timestamp(rng)),
                "content": text,
            }
            for text in (_random_text(rng) for _ in range(rng.randrange(6)))
        ]
        envelope = {"userId": rng.choice(USERS), "smsData": messages + messages[:1]}
        bodies.append(json.dumps(envelope, ensure_ascii=rng.random() < 0.5))
    bodies_with_retries = bodies + rng.sample(bodies, 25)
    rows = [
        (upload_id, rng.choice(BOUNDARY_TIMESTAMPS), body)
        for upload_id, body in enumerate(bodies_with_retries)
    ]
    return _build_table(
        rows + rows[::3], upload_id="int64", received_at=TIMESTAMP_TYPE, body="string"
    )


def _build_jobs(rng: random.Random) -> pa.Table:
    def build_record() -> dict:
        ts = _random_timestamp(rng)
        ts_variants = [
            to_epoch_ms(ts),
            ts.isoformat(),
            ts.strftime("%Y-%m-%d %H:%M:%S"),
        ]
        return {
            "amount": round(rng.uniform(-5, 500), 3),
            "timestamp": rng.choice(ts_variants),
            "category": rng.choice(CATEGORIES),
        }

    outcomes = [(0, payload) for payload in EDGE_CASE_PAYLOADS]
    for _ in range(30):
        payload = json.dumps([build_record() for _ in range(rng.randrange(8))])
        outcomes.append((rng.choice([0, 0, 0, 1, -9, None]), payload))
    rows = []
    for job_id, (exit_code, payload) in enumerate(outcomes):
        start = _random_timestamp(rng)
        end = (
            None
            if exit_code is None
            else start + timedelta(milliseconds=rng.randrange(9_999))
        )
        rows.append(
            (job_id, rng.choice([*USERS, None]), start, end, exit_code, payload)
        )
    types = {
        "job_id": "int64",
        "user_id": "string",
        "started_at": TIMESTAMP_TYPE,
        "ended_at": TIMESTAMP_TYPE,
    }
    return _build_table(rows + rows[::3], **types, exit_code="int32", payload="string")


def _entries(rng: random.Random, inbox: pa.Table) -> pa.Table:
    keys = [
        (message["user_id"], EPOCH + timedelta(milliseconds=message["ts_ms"]))
        for message in rng.sample(inbox.to_pylist(), 100)
    ]
    for _ in range(400):
        ts = _random_timestamp(rng) + timedelta(microseconds=rng.choice([0, 0, 0, 999]))
        keys.append(
            (rng.choice([*USERS, None, "only here"]), rng.choice([ts] * 9 + [None]))
        )
    rows = [
        (i, *key, rng.choice(CATEGORIES), rng.choice(AMOUNTS))
        for i, key in enumerate(keys)
    ]
    types = {
        "entry_id": "int64",
        "user_id": "string",
        "ts": TIMESTAMP_TYPE,
        "category": "string",
    }
    return _build_table(rows, **types, amount="float64")


def _build_files(rng: random.Random) -> pa.Table:
    bodies = ["timestamp,sender,content", "timestamp,sender,content\r\n"]
    for line_ending in ("\n", "\r\n"):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            lines = ["timestamp,sender,content"]
            for _ in range(60):
                fields = [
                    rng.choice(FILE_TIMES),
                    rng.choice(SENDERS),
                    _random_text(rng),
                    "extra",
                ]
                buffer = io.StringIO()
                n_fields = rng.choice([0, 2, 3, 3, 3, 4])
                csv.writer(buffer, quoting=quoting).writerow(fields[:n_fields])
                lines.append(buffer.getvalue().removesuffix("\r\n"))
            bodies.append(line_ending.join(lines) + rng.choice(["", line_ending]))
    rows = list(zip([3, -4, 5, 1 << 40, 7, 8], bodies))
    return _build_table(rows, file_id="int64", body="string")


def _build_requests(rng: random.Random) -> pa.Table:
    rows = [
        (
            i,
            rng.choice([*USERS, "stranger"]),
            rng.choice(TIMEFRAMES),
            _random_timestamp(rng),
        )
        for i in range(200)
    ]
    types = {"request_id": "int64", "user_id": "string", "timeframe": "string"}
    return _build_table(rows, **types, requested_at=TIMESTAMP_TYPE)


def _build_models(rng: random.Random) -> pa.Table:
    def build_model(
        name: str,
        token_mode: str,
        terms: list[str],
        amounts: list[float],
        scales: list[float],
    ):
        centres = [
            [rng.uniform(0, 3) for _ in range(len(terms) + 1)] + [a] for a in amounts
        ]
        return {
            "model_name": name,
            "token_mode": token_mode,
            "senders": ["SHOP", "", "BANK", "never seen"],
            "terms": [{"term": term, "idf": rng.uniform(0.1, 3)} for term in terms],
            "scales": scales,
            # The last centre duplicates an earlier one, so distances tie and its cluster stays empty.
            "centres": [*centres, centres[1]],
        }

    separators = [" ", ".", ", ", ". ", ",", "🙂", "\r\n", "~~"]
    words = ["paid", "debited", "rs", "the", "thanks", "received", "absent"]
    live_amounts = [0.0, 1.0, 4.0, 9.0, 50.0, 52.0, 300.0, 2_000.0, 1e9]
    word_scales = [rng.uniform(0.2, 1.5) for _ in range(len(words) + 1)] + [0.01]
    return pa.Table.from_pylist(
        [
            build_model(
                "live",
                "separators",
                separators,
                live_amounts,
                [1.0] * (len(separators) + 2),
            ),
            build_model(
                "candidate", "words", words, [i / 2 for i in range(9)], word_scales
            ),
        ]
    )


def _build_labels() -> pa.Table:
    rows = [
        (9, 0, "food"),
        (1, 0, "draft"),
        (2, 1, 'a "b", c'),
        (3, 2, "named"),
        (4, 2, None),
    ]
    rows += [
        (5, 3, ""),
        (6, 4, "food"),
        (7, None, "stray"),
        (8, 44, "far"),
        (10, 5, "Unknown"),
    ]
    return _build_table(
        [*rows, (11, 7, "null")], line_no="int64", cluster="int32", label="string"
    )


def _build_answers() -> pa.Table:
    rows = [
        (7, 0, "food"),
        (1, 0, "first try"),
        (2, 1, "q "),
        (3, 2, ""),
        (4, None, "oops"),
    ]
    rows += [
        (5, 9, "empty cluster"),
        (6, 4, None),
        (8, None, "Q"),
        (9, 6, "late"),
        (10, 0, "q"),
    ]
    return _build_table(rows, answer_no="int64", cluster="int32", answer="string")
