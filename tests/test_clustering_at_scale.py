"""Spark job counts, task sizes and correctness of model fitting at scale, on synthetic messages."""

import random
import uuid
from collections.abc import Callable
from dataclasses import replace

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, spark_partition_id

from msgledger.operators import features, partitioning
from msgledger.operators.cluster_quality import choose_cluster_count
from msgledger.operators.clustering import (
    WORD_KMEANS,
    Model,
    fit_in_space,
    refine_model,
)
from msgledger.operators.features import WORD_FEATURES, FeatureSpace, SenderIndex
from msgledger.queries import training
from msgledger.sources.tables import table_path
from tests import brute_force
from tests.building import create_inbox_df, texts
from tests.comparing import collect_sorted_rows


def generate_payment_messages(spark: SparkSession, n: int) -> DataFrame:
    """Generate messages without clear clusters, so that k-means needs many iterations."""
    rng = random.Random(1)
    words = [f"shop{i}" for i in range(12)]
    contents = (
        " ".join(
            [f"Rs{rng.randrange(10**5)}", *rng.choices(words, k=rng.randrange(30))]
        )
        for _ in range(n)
    )
    return texts(
        spark, [(rng.choice(["A", "B", "C", None]), content) for content in contents]
    )


def count_spark_jobs(spark: SparkSession, action: Callable) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_all_k_values_and_restarts_share_one_pass_per_iteration(spark):
    messages = generate_payment_messages(spark, 600)

    def count_jobs(iterations: int) -> int:
        kmeans = replace(WORD_KMEANS, max_iterations=iterations)
        return count_spark_jobs(
            spark, lambda: choose_cluster_count(messages, (4, 6), WORD_FEATURES, kmeans)
        )

    # A pass runs two jobs, one on each side of its shuffle. Four separate fits would need four passes.
    assert count_jobs(7) - count_jobs(1) < 6 * 3


def test_shared_pass_fits_match_standalone_fits(spark):
    messages = generate_payment_messages(spark, 300)
    space = FeatureSpace.fit(messages, WORD_FEATURES)
    points = brute_force.build_feature_matrix(messages.collect(), space)
    for row in choose_cluster_count(
        messages, (3, 7), WORD_FEATURES, WORD_KMEANS
    ).collect():
        standalone_model = fit_in_space(messages, space, replace(WORD_KMEANS, k=row.k))
        sq_distances = brute_force.squared_distances(points, standalone_model.centres)
        silhouette = brute_force.silhouette_scores(
            points, sq_distances.argmin(axis=1)
        ).mean()
        assert (row.cost, row.silhouette) == pytest.approx(
            (sq_distances.min(axis=1).sum(), silhouette)
        )


@pytest.fixture
def one_split_dir(spark, tmp_path, nothing_is_small, monkeypatch) -> str:
    """An inbox of 2,000 transactions in one input split, with tasks limited to about 500 rows."""
    monkeypatch.setattr(partitioning, "MAX_TASK_BYTES", 60_000)
    messages = create_inbox_df(
        spark, *(("u", i, 10**6 * (i % 10), 0) for i in range(2_000))
    )
    messages.coalesce(1).write.parquet(table_path(str(tmp_path), "inbox_messages"))
    return str(tmp_path)


@pytest.fixture
def fitted_tasks(monkeypatch) -> list[list[int]]:
    """Record the number of vectors in each input partition of every MLlib fit."""
    sizes_per_fit, original_fit = [], KMeans.fit

    def spy_fit(estimator: KMeans, vectors: DataFrame):
        sizes_per_fit.append(
            [n for _, n in vectors.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(estimator, vectors)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    return sizes_per_fit


def test_word_model_trains_on_all_rows_in_bounded_partitions(
    spark, one_split_dir, fitted_tasks
):
    assert training.train_word_model(spark, one_split_dir).count() == 2_000
    assert [sum(partition_sizes) for partition_sizes in fitted_tasks] == [2_000, 2_000]
    assert max(map(max, fitted_tasks)) <= 520


def test_repartitioning_long_texts_preserves_all_vectors(spark, monkeypatch):
    messages = (
        generate_payment_messages(spark, 200)
        .union(texts(spark, [(None, None)] * 2))
        .coalesce(1)
    )
    space = FeatureSpace.fit(messages, WORD_FEATURES)
    single_partition_df = space.vectors(messages)
    monkeypatch.setattr(partitioning, "MAX_TASK_BYTES", 25_000)
    repartitioned_df = space.vectors(messages)
    assert (
        single_partition_df.rdd.getNumPartitions()
        == 1
        < repartitioned_df.rdd.getNumPartitions()
    )
    assert sorted(
        row.features.toArray().tolist() for row in repartitioned_df.collect()
    ) == sorted(
        row.features.toArray().tolist() for row in single_partition_df.collect()
    )


def test_default_model_trains_on_all_rows_in_bounded_partitions(
    spark, one_split_dir, fitted_tasks
):
    cluster_sizes = training.kmeans_fit(spark, one_split_dir).groupBy("cluster").count()
    assert collect_sorted_rows(cluster_sizes) == [
        (cluster, 200) for cluster in range(10)
    ]
    [partition_sizes] = fitted_tasks
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 520


def test_model_trained_in_bounded_partitions_round_trips(
    spark, one_split_dir, fitted_tasks
):
    assert (
        collect_sorted_rows(training.model_save_load(spark, one_split_dir), "same")
        == [(True,)] * 2_000
    )
    [partition_sizes] = fitted_tasks
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 520


@pytest.fixture
def many_senders_dir(spark, tmp_path, nothing_is_small, configure, monkeypatch) -> str:
    """2,000 transactions with unique senders, joined in two tasks limited to about 500 rows each."""
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(features, "MAX_BROADCAST_SENDERS", 10)
    monkeypatch.setattr(partitioning, "MAX_TASK_BYTES", 60_000)
    messages = create_inbox_df(
        spark, *(("u", i, 10**6 * (i % 10), 0) for i in range(2_000))
    )
    messages = messages.withColumn("sender", format_string("SHOP-%d", "msg_id"))
    messages.coalesce(1).write.parquet(table_path(str(tmp_path), "inbox_messages"))
    return str(tmp_path)


def test_model_with_rare_senders_trains_in_bounded_partitions(
    spark, many_senders_dir, fitted_tasks
):
    cluster_sizes = (
        training.kmeans_fit(spark, many_senders_dir).groupBy("cluster").count()
    )
    assert collect_sorted_rows(cluster_sizes) == [
        (cluster, 200) for cluster in range(10)
    ]
    [partition_sizes] = fitted_tasks
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 520


def test_model_with_rare_senders_round_trips(spark, many_senders_dir, fitted_tasks):
    scored_df = training.model_save_load(spark, many_senders_dir)
    cluster_sizes = scored_df.groupBy("cluster_before", "cluster_after", "same").count()
    assert collect_sorted_rows(cluster_sizes) == [
        (cluster, cluster, True, 200) for cluster in range(10)
    ]
    [partition_sizes] = fitted_tasks
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 520


def test_joining_rare_senders_preserves_all_vectors(spark, monkeypatch):
    train_df = generate_payment_messages(spark, 200)
    space = FeatureSpace.fit(train_df, WORD_FEATURES)
    messages = train_df.union(texts(spark, [(None, None), ("UNSEEN", "Rs5 shop1")] * 2))
    expected = sorted(
        row.features.toArray().tolist() for row in space.vectors(messages).collect()
    )
    monkeypatch.setattr(features, "MAX_BROADCAST_SENDERS", 1)
    joined_rows = space.vectors(messages).collect()
    assert sorted(row.features.toArray().tolist() for row in joined_rows) == expected
    assert space.vectors(messages.limit(0)).isEmpty()


def get_max_partition_size(df: DataFrame) -> int:
    return max(n for _, n in df.groupBy(spark_partition_id()).count().collect())


def test_unseen_hot_sender_is_scored_in_bounded_partitions(
    spark, many_senders_dir, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    adverts = create_inbox_df(
        spark, *(("u", i, 0, 0) for i in range(2_000)), first_id=2_000
    )
    adverts = adverts.withColumns(
        {"sender": lit("ADVERT"), "content": lit("Sale today")}
    )
    adverts.repartition(8).write.parquet(
        table_path(many_senders_dir, "inbox_messages"), "append"
    )
    scored_df = training.model_save_load(spark, many_senders_dir)
    assert sorted(scored_df.select("msg_id", "same").collect()) == [
        (i, True) for i in range(4_000)
    ]
    assert get_max_partition_size(scored_df) <= 750


@pytest.mark.parametrize(
    "busy", [[], ["SHOP-1999"], ["UNSEEN"], ["SHOP-0000", "SHOP-0500", None]]
)
def test_sender_indices_are_preserved_in_bounded_partitions(
    spark, many_senders_dir, busy
):
    known_senders = [f"SHOP-{i:04}" for i in range(2_000)]
    index = SenderIndex.fit(texts(spark, [(sender, "") for sender in known_senders]))
    senders = [*known_senders, "STRANGER", None, *busy * 1_000]
    indexed_df = index.apply(
        texts(spark, [(sender, "x" * 60) for sender in senders]).repartition(16)
    )
    index_by_sender = {sender: i for i, sender in enumerate(known_senders)}
    expected = [
        (msg_id, index_by_sender.get(sender, 2_000))
        for msg_id, sender in enumerate(senders)
    ]
    assert sorted(indexed_df.select("msg_id", "sender_index").collect()) == expected
    assert get_max_partition_size(indexed_df) <= 600


def test_refine_model_iterates_over_blocks_instead_of_rows(spark, monkeypatch):
    messages = generate_payment_messages(spark, 3_000).coalesce(2)
    space = FeatureSpace.fit(messages, WORD_FEATURES)
    points = brute_force.build_feature_matrix(messages.collect(), space)
    # Two of the initial centres are identical, and the last cluster always stays empty.
    initial_centres = points[[0, 1, 1, 2]] + [[0], [0], [0], [1e6]]
    cached_row_counts = []
    original_unpersist = type(messages).unpersist

    def spy_unpersist(df: DataFrame):
        cached_row_counts.append(df.count())
        return original_unpersist(df)

    monkeypatch.setattr(type(messages), "unpersist", spy_unpersist)
    refined = refine_model(messages, Model(space, initial_centres))
    centres, iterations = brute_force.run_lloyd(points, initial_centres)
    assert refined.model.centres == pytest.approx(centres)
    assert (refined.iterations, refined.moments.sizes.sum()) == (iterations, 3_000)
    assert max(cached_row_counts) < 100
