"""Check that physical plans scale to large inputs: shuffles, pushdown, pruning and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from msgledger.operators import features
from msgledger.operators.clustering import assign_with_distance
from msgledger.operators.cursors import (
    furthest_cursors,
    read_new_messages,
    sync_read_by_read,
)
from msgledger.operators.prepare import normalize_timestamp
from msgledger.plans.ledger import import_ledger
from msgledger.plans.reporting import report_summary
from msgledger.queries.catalog import discover_queries
from msgledger.session import materialize
from msgledger.sources.envelopes import pack_envelopes
from msgledger.sources.store import Store
from msgledger.streaming.intake import MESSAGE_ARCHIVE, deduplicate_against_archive
from tests.building import create_inbox_df
from tests.comparing import get_physical_plan

QUERIES = discover_queries()


@pytest.fixture
def large_input_plan(spark, small_dir, nothing_is_small):
    return lambda name, mode="simple": get_physical_plan(
        QUERIES[name](spark, small_dir), mode
    )


def extract_shuffle_keys(plan: str) -> list[str]:
    exchanges = re.findall(r"Exchange \w+ing\((.*)\),", plan)
    return [re.sub(r"#\d+L?|, \d+$", "", keys) for keys in exchanges]


def find_file_scan(plan: str, table: str) -> str:
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table in line
    )


def test_scoring_shuffles_only_the_label_table(large_input_plan):
    assert extract_shuffle_keys(large_input_plan("categorize_messages")) == ["cluster"]


@pytest.mark.parametrize(
    "name", ["term_counts", "tfidf", "assemble_features", "kmeans_assign"]
)
def test_features_are_applied_without_a_shuffle(large_input_plan, name):
    assert extract_shuffle_keys(large_input_plan(name)) == []


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("categorize_messages", "regexp_extract("),
        ("transaction_year_totals", "regexp_extract_all("),
        ("kmeans_assign", "regexp_extract("),
        ("label_last_wins", "regexp_extract_all("),
        ("recurring_payments", "regexp_extract("),
        ("model_drift_by_month", "regexp_extract_all("),
        ("cluster_review_examples", "regexp_extract_all("),
        ("term_counts", "regexp_extract_all("),
        ("scale_features", "regexp_extract_all("),
        ("scoring_job_outcomes", "from_json("),
        ("repeated_upload_audit", "StructField(smsData"),
    ],
)
def test_costly_expressions_are_evaluated_once(large_input_plan, name, costly):
    assert large_input_plan(name, "formatted").count(costly) == 1


@pytest.mark.parametrize(
    ("name", "table", "pushed", "unread"),
    [
        (
            "transaction_year_totals",
            "inbox_messages",
            "GreaterThanOrEqual(ts_ms",
            "seen_at",
        ),
        ("summary_rows", "ledger_entries", "GreaterThanOrEqual(ts,", "entry_id"),
        (
            "answer_summary_requests",
            "ledger_entries",
            "GreaterThanOrEqual(ts,",
            "entry_id",
        ),
        ("answer_summary_requests", "ledger_entries", "LessThan(ts,", "entry_id"),
        ("approx_frequent_senders", "inbox_messages", "IsNotNull(sender)", "content"),
    ],
)
def test_filters_and_projections_are_pushed_down(
    large_input_plan, name, table, pushed, unread
):
    scan = find_file_scan(large_input_plan(name), table)
    assert pushed in scan and unread not in scan


@pytest.mark.parametrize(
    "name", ["largest_entries", "cluster_review_examples", "cluster_top_terms"]
)
def test_top_n_limit_is_applied_before_the_shuffle(large_input_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", large_input_plan(name))


def test_summary_prunes_month_partitions_and_pushes_down_user_filter(
    spark, odd, tmp_path
):
    import_ledger(odd.table("ledger_entries"), str(tmp_path))
    report = report_summary(
        spark, str(tmp_path), "week", date(2024, 3, 3), users=["ann"]
    )
    scan = find_file_scan(get_physical_plan(report), "ledger")
    assert re.search(r"PartitionFilters: .*>= 2024-02-01.*<= 2024-03-01", scan)
    assert "EqualTo(user_id,ann)" in scan


@pytest.mark.parametrize(
    "job", [pack_envelopes, lambda *args: sync_read_by_read(*args).messages]
)
def test_synced_messages_are_filtered_out_before_content_is_shuffled(
    odd, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_lines = get_physical_plan(
        job(odd.table("inbox_messages"), odd.table("sync_cursors"))
    ).splitlines()
    (scan_index,) = (
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "content" in line
    )
    shuffle_index = max(
        i for i, line in enumerate(plan_lines[:scan_index]) if "Exchange hash" in line
    )
    assert re.search(
        r"Filter .*ts_ms#\d+L > .*cursor_ms",
        "\n".join(plan_lines[shuffle_index:scan_index]),
    )


def test_inbox_is_scanned_once_after_sync_reads_are_computed(odd):
    batch = sync_read_by_read(odd.table("inbox_messages"), odd.table("sync_cursors"))
    assert (get_physical_plan(batch.messages) + get_physical_plan(batch.moved)).count(
        "inbox_messages.parquet"
    ) == 1


def test_archive_scan_is_limited_to_batch_time_range(spark, tmp_path):
    archive = Store(spark, str(tmp_path))
    batch = normalize_timestamp(
        create_inbox_df(spark, ("ann", 1_000, 1, 0), ("ann", 5_000, 1, 0))
    )
    archive.commit(MESSAGE_ARCHIVE.append(deduplicate_against_archive(batch, archive)))
    scan = find_file_scan(
        get_physical_plan(deduplicate_against_archive(batch, archive)),
        "message_archive",
    )
    assert "GreaterThanOrEqual(ts," in scan and "LessThanOrEqual(ts," in scan


@pytest.mark.parametrize("condition", ["cluster = 3", "distance > 1"])
def test_filtering_on_scores_does_not_recompute_them(odd, condition):
    filtered_df = assign_with_distance(odd.messages(), odd.live.model).filter(condition)
    assert get_physical_plan(filtered_df, "formatted").count("regexp_extract_all(") == 1


def test_large_sender_table_broadcasts_only_top_senders(
    odd, nothing_is_small, monkeypatch
):
    senders = odd.live.model.space.senders
    assert "SortMergeJoin" not in get_physical_plan(senders.apply(odd.messages()))
    monkeypatch.setattr(features, "MAX_BROADCAST_SENDERS", 2)
    plan = get_physical_plan(senders.apply(odd.messages()))
    assert "< 2)" in plan and "SortMergeJoin" in plan


@pytest.fixture
def new_with_hot_user(spark, nothing_is_small, configure):
    """The unsynced half of 900,000 messages, skewed so that one user has a third of the rows."""
    configure({"spark.sql.shuffle.partitions": "400"})
    user = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 999).cast("string"))
    messages = (
        spark.range(900_000, numPartitions=8)
        .withColumn("u", user)
        .toDF("ts_ms", "user_id")
    )
    synced_df = messages.filter("ts_ms < 450000").withColumnRenamed(
        "ts_ms", "cursor_ms"
    )
    stored_cursors = materialize(furthest_cursors(synced_df).repartition(1))
    return read_new_messages(messages, furthest_cursors(stored_cursors))


def test_salting_distributes_hot_user_across_partitions(new_with_hot_user):
    partition_sizes = dict(
        new_with_hot_user.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 450_000 and max(partition_sizes) < 450_000 / 20


def test_aqe_splits_skewed_join_partitions_between_aggregations(
    new_with_hot_user, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    counts = new_with_hot_user.groupBy("user_id").count()
    assert dict(counts.collect())["hot"] == 150_000
    assert "skew=true" in get_physical_plan(counts)
