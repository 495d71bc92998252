"""Tests for stream restarts, batch replays and late-arriving rows. All messages are synthetic."""

import itertools
import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from msgledger import schemas
from msgledger.operators.labels import categorize, is_unlabelled
from msgledger.operators.retraining import RetrainingPolicy
from msgledger.plans.sync import LedgerSync
from msgledger.queries import streams, streams_sql
from msgledger.queries.inputs import Inputs
from msgledger.queries.shared_sql import AMOUNT
from msgledger.queries.streams_sql import ACCEPTED_MESSAGES
from msgledger.session import create_local_dataframe
from msgledger.sources.models import load_release, publish_release
from msgledger.sources.store import Store
from msgledger.sources.stored_tables import LEDGER, REJECTED_UPLOADS
from msgledger.streaming import intake, model_swap, runner, sync, totals
from tests.building import make_amount_model, create_inbox_df, build_paths, utc
from tests.comparing import assert_matches_sql, collect_sorted_rows

DAY_MS = 86_400_000


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a batch to the source directory and returns that directory."""
    batch_ids = itertools.count()

    def write_batch(df) -> str:
        df.write.parquet(str(tmp_path / "source" / str(next(batch_ids))))
        return str(tmp_path / "source")

    return write_batch


@pytest.fixture
def stop_after_every_batch(monkeypatch):
    """Fail each micro-batch once, right after its first commit, and restart the stream."""
    original_commit = Store.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    def replay_with_failures(table, arrival, start):
        def fail_and_restart(source_dir: str):
            with monkeypatch.context() as patch:
                patch.setattr(Store, "commit", commit_then_fail)
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    start(source_dir).awaitTermination()
            return start(source_dir)

        runner.replay(table, arrival, fail_and_restart, deliveries=2)

    monkeypatch.setattr(streams, "replay", replay_with_failures)


@pytest.mark.parametrize(
    "name", [n.lower() for n in vars(streams_sql) if n.startswith("STREAM_")]
)
def test_batch_replay_is_idempotent(spark, odd_dir, stop_after_every_batch, name):
    result_df = getattr(streams, name)(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))


def test_per_user_cursors_persist_across_restarts(spark, deliver, tmp_path):
    output_dir, checkpoint_dir = build_paths(tmp_path, "output", "progress")
    first_df = create_inbox_df(
        spark, ("ann", 900, 1, 0), ("ann", 900, 1, 0), ("ann", 900, 1, 1)
    )
    second_df = create_inbox_df(
        spark, ("ann", 899, 1, 2), ("ann", 901, 1, 2), ("bob", 1, 1, 2), first_id=3
    )
    for batch_df in (first_df, second_df):
        sync.stream_new_messages(
            spark, deliver(batch_df), output_dir, checkpoint_dir
        ).awaitTermination()
    accepted_df = Store(spark, output_dir).read(sync.NEW_MESSAGES)
    assert collect_sorted_rows(accepted_df, "msg_id") == [(0,), (1,), (4,), (5,)]


def create_uploads_df(spark, *upload_ids: int):
    """Create uploads that each contain the same two messages. Upload 0 has a truncated body."""
    body = json.dumps(
        {"userId": "ann", "smsData": [{"timestamp": 5, "content": "Rs 1"}, {}]}
    )
    rows = [(i, utc(2024, 1, 1), body if i else body[:-1]) for i in upload_ids]
    return create_local_dataframe(spark, rows, schemas.SYNC_UPLOADS)


def test_deduplicates_uploads_by_id_but_keeps_retries_with_new_ids(
    spark, odd, deliver, tmp_path
):
    output_dir, archive_dir, *checkpoint_dirs = build_paths(
        tmp_path, "output", "archive", "first", "second"
    )
    for batch_df in (create_uploads_df(spark, 0, 1), create_uploads_df(spark, 0, 1, 2)):
        source_dir = deliver(batch_df)
        intake.stream_categorize(
            spark, source_dir, odd.live, output_dir, checkpoint_dirs[0]
        ).awaitTermination()
        intake.stream_distinct_messages(
            spark, source_dir, archive_dir, checkpoint_dirs[1]
        ).awaitTermination()
    categorized_df = Store(spark, output_dir).read(intake.CATEGORIZED_MESSAGES)
    assert collect_sorted_rows(categorized_df, "upload_id", "pos") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    archived_df = Store(spark, archive_dir).read(intake.MESSAGE_ARCHIVE)
    assert collect_sorted_rows(archived_df, "content") == [(None,), ("Rs 1",)]
    assert collect_sorted_rows(
        Store(spark, archive_dir).read(REJECTED_UPLOADS), "upload_id"
    ) == [(0,)]


def test_running_stream_aggregates_late_messages_by_event_date(
    spark, odd, deliver, tmp_path
):
    output_dir, checkpoint_dir = build_paths(tmp_path, "output", "progress")

    def read_first_day_totals() -> list[tuple]:
        totals_df = Store(spark, output_dir).read(totals.DAILY_TOTALS)
        return collect_sorted_rows(totals_df, "day", "n_messages", "total_amount")[0]

    source_dir = deliver(
        create_inbox_df(spark, ("ann", 1, 300, 0), ("ann", 30_000 * DAY_MS, 300, 0))
    )
    query = totals.stream_daily_totals(
        spark, source_dir, odd.live, output_dir, checkpoint_dir, "1 second"
    )
    try:
        query.processAllAvailable()
        assert read_first_day_totals() == (date(1970, 1, 1), 1, 300)
        deliver(create_inbox_df(spark, ("bob", 2, 301, 1)))
        query.processAllAvailable()
        assert read_first_day_totals() == (date(1970, 1, 1), 2, 601)
    finally:
        query.stop()


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_model_swap_books_each_accepted_message_exactly_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    booked_df = streams.stream_model_swap(spark, data_dir)
    accepted_sql = (
        f"SELECT msg_id, user_id, ts, {AMOUNT} AS amount FROM {ACCEPTED_MESSAGES}"
    )
    assert_matches_sql(
        booked_df.select("msg_id", "user_id", "ts", "amount"), data_dir, accepted_sql
    )
    label_rows = set(collect_sorted_rows(booked_df, "release", "cluster", "category"))
    assert len(label_rows) == len({row[:2] for row in label_rows})
    old_labels, new_labels = (
        {row[2] for row in label_rows if row[0] == release} for release in (1, 2)
    )
    assert len(new_labels) > 1 and new_labels <= old_labels | {"Unknown"}


def test_model_swap_preserves_all_labels_and_most_category_assignments(
    spark, medium_dir
):
    inputs = Inputs(spark, medium_dir)
    post_swap_df = streams.stream_model_swap(spark, medium_dir).filter("release = 2")
    labelled_df = categorize(inputs.messages(), inputs.live).filter(~is_unlabelled())
    joined_df = labelled_df.selectExpr("msg_id", "category AS before").join(
        post_swap_df, "msg_id"
    )
    pairs = collect_sorted_rows(joined_df, "before", "category")
    assert {before for before, _ in pairs} <= {after for _, after in pairs}
    assert 0.9 <= sum(before == after for before, after in pairs) / len(pairs) < 1


def test_retraining_uses_full_history_and_rejects_low_agreement_models(
    spark, deliver, tmp_path
):
    releases_dir, ledger_dir, *state_dirs = build_paths(
        tmp_path, "releases", "ledger", "cursors", "progress"
    )
    publish_release(make_amount_model(spark, small=0, large=100), releases_dir)
    # The "large" centroid would move to 360, reassigning two of its three members to "small".
    for batch_id, amounts in enumerate([(10, 60, 60, 960), (10,), (10,)]):
        batch_rows = [("ann", batch_id + 1, amount, batch_id) for amount in amounts]
        source_dir = deliver(
            create_inbox_df(spark, *batch_rows, first_id=10 * batch_id)
        )
        model_swap.stream_sync_with_retraining(
            spark,
            source_dir,
            releases_dir,
            ledger_dir,
            *state_dirs,
            1,
            RetrainingPolicy(steps=(1.0,)),
        ).awaitTermination()
    assert load_release(spark, releases_dir)[0] == 1
    runs_df = Store(spark, ledger_dir).read(model_swap.RETRAINING_RUNS)
    assert collect_sorted_rows(
        runs_df, "served", "n_transactions", "agreement", "reason"
    ) == [
        (1, 4, 0.5, "low_agreement"),
        (2, 5, 0.6, "low_agreement"),
    ]


def test_batch_size_limit_defers_files_without_data_loss(spark, odd, deliver, tmp_path):
    output_dir, checkpoint_dir = build_paths(tmp_path, "output", "progress")
    (source_dir,) = {
        deliver(create_uploads_df(spark, upload_id).coalesce(1)) for upload_id in (1, 2)
    }
    query = intake.stream_categorize(
        spark, source_dir, odd.live, output_dir, checkpoint_dir, max_batch_bytes=1
    )
    query.awaitTermination()
    store = Store(spark, output_dir)
    assert store.version == 2 and store.read(intake.CATEGORIZED_MESSAGES).count() == 4


def test_restart_after_model_swap_does_not_retrain_or_duplicate_entries(
    spark, deliver, tmp_path, monkeypatch
):
    releases_dir, ledger_dir, *state_dirs = build_paths(
        tmp_path, "releases", "ledger", "cursors", "progress"
    )
    publish_release(make_amount_model(spark, small=20, large=70), releases_dir)

    def run_stream(source_dir: str) -> None:
        model_swap.stream_sync_with_retraining(
            spark,
            source_dir,
            releases_dir,
            ledger_dir,
            *state_dirs,
            batches_per_release=1,
        ).awaitTermination()

    run_stream(
        deliver(create_inbox_df(spark, *(("ann", i, i, 0) for i in range(1, 101))))
    )
    source_dir = deliver(create_inbox_df(spark, ("ann", 200, 1_000, 1), first_id=100))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(LedgerSync, "write_ledger")
        run_stream(source_dir)
    run_stream(source_dir)
    assert load_release(spark, releases_dir)[0] == 2
    store = Store(spark, ledger_dir)
    release_counts_df = (
        store.read(model_swap.BOOKED_MESSAGES).groupBy("release").count()
    )
    assert collect_sorted_rows(release_counts_df) == [(1, 100), (2, 1)]
    assert collect_sorted_rows(store.read(LEDGER).groupBy().sum("amount")) == [(6_050,)]
