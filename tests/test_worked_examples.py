"""Tests for report queries on a small synthetic dataset, with hand-calculated expected values.

The live model has centroids at Rs 10 (snacks) and Rs 100 (rent), the candidate at Rs 0 and Rs 40.
"""

import json
from datetime import date

import pytest

from msgledger import schemas
from msgledger.queries.catalog import discover_queries
from msgledger.session import create_local_dataframe
from msgledger.sources.tables import table_path
from tests.building import make_amount_model_row, utc
from tests.comparing import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
DAY_MS = 86_400_000


def make_message_row(
    msg_id: int, user_id: str, sent_month_day: tuple, sender, content, seen_month: int
) -> tuple:
    sent_ms = int(utc(2024, *sent_month_day).timestamp()) * 1000
    return msg_id, user_id, sent_ms, sender, content, utc(2024, seen_month, 20)


def make_upload_row(upload_id: int, day: int, *amounts: int) -> tuple:
    messages = [
        {"timestamp": n, "sender": "BANK", "content": f"Rs {n}"} for n in amounts
    ]
    return (
        upload_id,
        utc(2024, 1, day),
        json.dumps({"userId": "ann", "smsData": messages}),
    )


TABLES = {
    "inbox_messages": [
        make_message_row(1, "ann", (1, 5), "BANK", "paid Rs 100", 1),
        make_message_row(2, "ann", (2, 5), "BANK", "paid Rs 100", 2),
        make_message_row(3, "ann", (3, 5), "BANK", "paid Rs 100", 3),
        make_message_row(4, "ann", (2, 3), "SHOP", "spent Rs 12", 3),
        make_message_row(5, "bob", (1, 9), "BANK", "received Rs 30, paid back", 1),
        make_message_row(6, "bob", (1, 10), "SHOP", "Paid Rs 8", 1),
        make_message_row(7, "bob", (1, 1), None, None, 1),
    ],
    "ledger_entries": [
        *((n, "ann", utc(2024, 2, 24 + n), "food", 10.0) for n in range(1, 6)),
        (6, "ann", utc(2024, 3, 6), "food", 31.0),
        (7, "ann", utc(2024, 3, 6), None, 93.0),
    ],
    "summary_requests": [
        (1, "ann", "Weekly", utc(2024, 3, 6, 9)),
        (2, "bob", "year", utc(2024, 3, 6)),
        (3, "ann", "day", utc(2024, 3, 6)),
    ],
    "sync_uploads": [
        make_upload_row(1, 9, 5, 5, 7),
        make_upload_row(2, 8, 5),
        make_upload_row(2, 8, 5),
    ],
    "saved_models": [
        make_amount_model_row("live", 10, 100),
        make_amount_model_row("candidate", 0, 40),
    ],
    "cluster_labels": [(1, 0, "snacks"), (2, 1, "rent")],
    "label_answers": [(1, 0, "snacks"), (2, 1, "home")],
}

EXPECTED = {
    "answer_summary_requests: request_id status total_sms n_categories total_amount": [
        (1, "ok", 4, 2, 144),
        (2, "ok", 0, 0, 0),
        (3, "error", None, None, None),
    ],
    "recurring_payments: user_id amount first_month last_month n_months": [
        ("ann", 100, JANUARY, MARCH, 3)
    ],
    "monthly_category_trend: month category total_amount share change_amount": [
        (FEBRUARY, "food", 50, 1.0, 50),
        (MARCH, None, 93, 0.75, 93),
        (MARCH, "food", 31, 0.25, -19),
    ],
    "trailing_totals_history: month_amount week_amount week_entries": [
        *((10 * n, 10 * n, n) for n in range(1, 6)),
        (81, 51, 3),
        (93, 93, 1),
    ],
    "largest_entries: place entry_id": [(1, 7), (2, 6), (3, 1), (4, 2), (5, 3)],
    "unusual_entries: entry_id n_history history_amount": [(6, 5, 50)],
    "monthly_cash_flow: user_id month amount_in amount_out running_net": [
        ("ann", JANUARY, 0, 100, -100),
        ("ann", FEBRUARY, 0, 112, -212),
        ("ann", MARCH, 0, 100, -312),
        ("bob", JANUARY, 30, 0, 30),
    ],
    "late_message_audit: msg_id behind_ms amount": [(4, 2 * DAY_MS, 12)],
    "repeated_upload_audit: content n_uploads first_upload_id extra_copies extra_amount": [
        ("Rs 5", 2, 2, 2, 10)
    ],
    "sender_extraction_audit: sender n_messages n_transactions n_case_missed n_no_keyword": [
        (None, 1, 0, 0, 0),
        ("BANK", 4, 4, 0, 0),
        ("SHOP", 2, 1, 1, 1),
    ],
    "relabel_impact: user_id old_category new_category n_messages moved_amount": [
        ("ann", "rent", "home", 3, 300)
    ],
    "carry_labels_forward: cluster label n_messages n_votes agreement": [
        (0, "snacks", 1, 1, 1.0),
        (1, "rent", 4, 3, 0.75),
    ],
    "compare_models: live_cluster candidate_cluster n_messages total_amount share": [
        (0, 0, 3, 20, 0.75),
        (0, 1, 1, 30, 0.25),
        (1, 1, 3, 300, 1.0),
    ],
    "model_drift_by_month: month n_messages n_unseen_sender n_unknown_tokens mean_distance": [
        (JANUARY, 4, 2, 8, 8.0),
        (FEBRUARY, 1, 0, 2, 0.0),
        (MARCH, 2, 1, 4, 1.0),
    ],
    "cluster_top_terms: cluster place term n_messages": [
        *((0, rank, term, 1) for rank, term in enumerate(["12", "rs", "spent"], 1)),
        (1, 1, "paid", 4),
        (1, 2, "rs", 4),
        (1, 3, "100", 3),
        *(
            (1, rank, term, 1)
            for rank, term in enumerate(["30", "back", "received"], 4)
        ),
    ],
    "cluster_review_examples: cluster kind place msg_id distance": [
        (0, "farthest", 1, 4, 12.0),
        (0, "nearest", 1, 4, 12.0),
        (1, "farthest", 1, 1, 60.0),
        (1, "farthest", 2, 5, 10.0),
        (1, "nearest", 1, 5, 10.0),
        (1, "nearest", 2, 1, 60.0),
    ],
    "preview_rows: stage seq msg_id": [
        *(
            ("scoring", seq, msg_id)
            for seq, msg_id in enumerate([7, 1, 5, 6, 4, 2, 3], 1)
        ),
        *(("training", seq, msg_id) for seq, msg_id in enumerate([1, 5, 4, 2, 3], 1)),
    ],
    "null_profile: stage n_nulls column_name n_rows": [
        *(("clean", 0, name, 5) for name in ("amount", "content", "sender")),
        *(("raw", 0, name, 7) for name in ("msg_id", "seen_at", "ts_ms", "user_id")),
        *(("raw", 1, name, 7) for name in ("content", "sender")),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("example"))
    for name, rows in TABLES.items():
        create_local_dataframe(spark, rows, schemas.TABLES[name]).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_query_returns_expected_rows(spark, example_dir, case):
    query_name, columns = case.split(": ")
    assert (
        collect_sorted_rows(
            discover_queries()[query_name](spark, example_dir), *columns.split()
        )
        == EXPECTED[case]
    )
