"""Tests for the data skew helpers and the shared working directory."""

import random
from statistics import median_low
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from msgledger.operators import partitioning
from msgledger.operators.cluster_reports import compute_median_amounts
from msgledger.operators.partitioning import (
    add_global_index,
    lookup_join,
    add_group_row_number,
    salted_lookup_join,
)
from msgledger.session import materialize, get_shared_folder, create_local_dataframe
from tests.comparing import get_physical_plan, collect_sorted_rows


def test_hot_key_row_numbers_are_consecutive_across_partitions(spark, nothing_is_small):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), rng.randrange(2), i)
        for i in range(900)
    ]
    df = create_local_dataframe(spark, rows, "key string, time int, id int")
    expected = {
        row[2]: seq
        for key in ("hot", "a", "z", None)
        for seq, row in enumerate(sorted(row for row in rows if row[0] == key), 1)
    }
    numbered_df = add_group_row_number(df, ["key"], ["time", "id"], "seq")
    assert dict(collect_sorted_rows(numbered_df, "id", "seq")) == expected


@pytest.mark.parametrize("n", [0, 1, 500])
def test_all_rows_are_indexed_without_gaps(spark, nothing_is_small, n):
    indexed_df, row_count = add_global_index(spark.range(n), [desc("id")], "index")
    assert row_count == n
    assert collect_sorted_rows(indexed_df) == [(i, n - 1 - i) for i in range(n)]


def test_lookup_join_distinguishes_null_from_empty_string(spark):
    df = create_local_dataframe(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [(None, 1), ("", 2)], "key string, value int"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (None, 1),
        ("", 2),
        ("a", None),
    ]


@pytest.mark.parametrize(
    ("n_rows", "n_keys", "shuffled"),
    [(9_000, 10, False), (10, 9_000, False), (90_000, 900, True)],
)
def test_salted_lookup_join_shuffles_only_if_both_sides_are_large(
    spark, nothing_is_small, monkeypatch, n_rows, n_keys, shuffled
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 1_000)
    df = spark.range(n_rows).withColumn("key", col("id") % 20)
    lookup_df = spark.range(n_keys).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(df, lookup_df, "key", salt="id")
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == shuffled
    expected = [
        (i, i % 20, -(i % 20) if i % 20 < n_keys else None) for i in range(n_rows)
    ]
    assert collect_sorted_rows(joined_df) == expected


def test_medians_are_exact_at_every_magnitude(spark):
    rng = random.Random(2)
    cents = {
        cluster: [rng.randrange(10 ** rng.randrange(1, 19)) for _ in range(size)]
        for cluster, size in enumerate([1, 2, 3, 200, 201])
    }
    cents[5] = [10**18 - 1 - i // 3 for i in range(50)]
    rows = [
        (cluster, f"{value}e-2")
        for cluster, values in cents.items()
        for value in values
    ]
    df = create_local_dataframe(spark, rows, "cluster int, amount string")
    medians = compute_median_amounts(
        df.withColumn("amount", col("amount").cast("decimal(18,2)"))
    )
    expected = {cluster: median_low(values) for cluster, values in cents.items()}
    assert {
        cluster: median * 100 for cluster, median in collect_sorted_rows(medians)
    } == expected


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_non_local_master_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
