"""Test features, model fitting and cluster metrics against MLlib and brute force on synthetic text."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer

from msgledger.functions.text import tokenize
from msgledger.operators.cluster_quality import cluster_silhouette
from msgledger.operators.clustering import (
    KMeansOptions,
    Model,
    assign_clusters,
    assign_with_distance,
    fit_model,
)
from msgledger.operators.features import (
    DEFAULT_FEATURES,
    WORD_FEATURES,
    FeatureOptions,
    FeatureSpace,
    fit_vocabulary,
)
from msgledger.operators.labels import LabelledModel, categorize, is_unlabelled
from msgledger.plans.training import recluster_unlabelled
from msgledger.queries import clusters, training
from msgledger.queries.inputs import Inputs
from tests import brute_force
from tests.building import texts
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.msg_id)


def within_cluster_sum_of_squares(points: np.ndarray, assignments: np.ndarray) -> float:
    groups = (points[assignments == cluster] for cluster in set(assignments))
    return sum(group.var(axis=0).sum() * len(group) for group in groups)


def test_fitted_features_match_mllib(odd):
    transactions = odd.transactions()
    space = FeatureSpace.fit(transactions)
    tokenized = transactions.withColumn("tokens", tokenize())
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="counts", minDF=2).fit(
        tokenized
    )
    idf = IDF(inputCol="counts").fit(vectorizer.transform(tokenized)).idf
    assert dict(zip(space.terms, space.idf)) == pytest.approx(
        dict(zip(vectorizer.vocabulary, idf))
    )
    senders = StringIndexer(inputCol="sender", outputCol="i").fit(transactions).labels
    assert collect_sorted_rows(space.senders.table, "sender_index", "sender") == list(
        enumerate(senders)
    )


def test_vocabulary_limit_breaks_frequency_ties_alphabetically(spark):
    messages = texts(
        spark, [("s", "zz zz dd cc bb once"), ("s", "zz bb cc dd the the")]
    )
    vocabulary = fit_vocabulary(messages, FeatureOptions(tokens="words", max_terms=3))
    assert collect_sorted_rows(vocabulary, "term_index", "term") == [
        (0, "zz"),
        (1, "bb"),
        (2, "cc"),
    ]


@pytest.mark.parametrize("copies", [1, 7])
def test_zero_variance_features_are_scaled_to_zero(spark, copies):
    messages = texts(spark, [("s", "paid Rs 0.10")] * copies)
    features = FeatureSpace.fit(messages, WORD_FEATURES).feature_rows(
        messages, "msg_id"
    )
    assert set(collect_sorted_rows(features, "value")) == {(0.0,)}


def test_fit_handles_no_terms_no_senders_and_fewer_than_k_distinct_messages(spark):
    messages = texts(spark, [(None, "Rs5"), (None, "Rs5"), (None, "Rs900")])
    model = fit_model(messages)
    assert (model.space.terms, model.n_clusters) == ([], 2)
    assert (
        collect_sorted_rows(assign_with_distance(messages, model), "distance")
        == [(0.0,)] * 3
    )
    with pytest.raises(ValueError, match="no messages"):
        fit_model(messages.limit(0), WORD_FEATURES)


@pytest.mark.parametrize("seed", range(3))
def test_skipping_text_features_preserves_cluster_assignments(spark, odd, seed):
    rng = random.Random(seed)
    space = odd.live.model.space
    centres = np.random.default_rng(seed).uniform(0, 20, (6, space.size))
    centres[:, -1] = [0, 40, 100, 200, 400, 800]
    contents = (
        f"Rs{rng.uniform(0, 900):.2f}"
        + f"x{rng.choice(space.terms)}" * rng.randrange(60)
        for _ in range(3_000)
    )
    messages = texts(spark, [("BANK", content) for content in contents])
    assigned_rows = collect_sorted_by_id(
        assign_clusters(messages, Model(space, centres))
    )
    sq_distances = brute_force.squared_distances(
        brute_force.build_feature_matrix(assigned_rows, space), centres
    )
    assert [row.cluster for row in assigned_rows] == sq_distances.argmin(
        axis=1
    ).tolist()


@pytest.mark.parametrize(
    ("query", "options", "allowed"),
    [
        (training.kmeans_fit, DEFAULT_FEATURES, 3),
        (training.train_word_model, WORD_FEATURES, 1.15),
    ],
)
def test_fit_cost_is_within_tolerance_of_reference_kmeans(
    spark, data_dir, query, options, allowed
):
    transactions = Inputs(spark, data_dir).transactions()
    messages = collect_sorted_by_id(transactions)
    predictions = collect_sorted_by_id(query(spark, data_dir))
    points = brute_force.build_feature_matrix(
        messages, FeatureSpace.fit(transactions, options)
    )
    expected_amounts = [
        (row.msg_id, brute_force.amount(row.content, options.grammar))
        for row in messages
    ]
    assert [(row.msg_id, row.amount) for row in predictions] == expected_amounts
    assignments = np.array([row.cluster for row in predictions])
    assert set(assignments) == set(range(10))
    cost = sum(row.distance**2 for row in predictions)
    assert within_cluster_sum_of_squares(points, assignments) <= cost * (1 + 1e-9)
    assert cost <= allowed * brute_force.median_kmeans_cost(points, 10)


def test_word_model_clusters_held_out_messages_by_template(spark):
    rng = random.Random(3)
    templates = [
        "wages of Rs {} credited",
        "card spent Rs {} at shop",
        "loan part Rs {} debited",
    ]

    def generate_messages(n: int):
        contents = (templates[i % 3].format(rng.randrange(10**5)) for i in range(n))
        return texts(spark, [("BANK", content) for content in contents])

    model = fit_model(generate_messages(600), WORD_FEATURES, KMeansOptions(k=3))
    pairs = {
        (row.msg_id % 3, row.cluster)
        for row in assign_clusters(generate_messages(90), model).collect()
    }
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 3


def test_kmeans_refine_matches_lloyds_algorithm(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    live_model = inputs.live.model
    points = brute_force.build_feature_matrix(
        inputs.transactions().collect(), live_model.space
    )
    centres, iterations = brute_force.run_lloyd(points, live_model.centres)
    sq_distances = brute_force.squared_distances(points, centres)
    rows = training.kmeans_refine(spark, data_dir).collect()
    assert [row.cluster for row in rows] == list(range(10))
    for row in rows:
        member_mask = sq_distances.argmin(axis=1) == row.cluster
        assert (row.n_messages, row.n_rounds) == (member_mask.sum(), iterations)
        assert row.centre == pytest.approx(centres[row.cluster])
        assert row.cost == pytest.approx(
            sq_distances[member_mask, row.cluster].sum(), rel=1e-12, abs=1e-6
        )
        assert row.shift == pytest.approx(
            np.linalg.norm((centres - live_model.centres)[row.cluster])
        )


def test_silhouette_scores_match_pairwise_brute_force(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    expected = []
    for name in ("candidate", "live"):
        model = inputs.model(name)
        points = brute_force.build_feature_matrix(
            inputs.transactions().collect(), model.space
        )
        sq_distances = brute_force.squared_distances(points, model.centres)
        assignments = sq_distances.argmin(axis=1)
        scores = brute_force.silhouette_scores(points, assignments)
        for cluster in sorted(set(assignments)):
            member_mask = assignments == cluster
            metrics = (
                member_mask.sum(),
                sq_distances[member_mask, cluster].sum(),
                scores[member_mask].mean(),
            )
            expected.append(pytest.approx((name, cluster, *metrics)))
    assert collect_sorted_rows(clusters.cluster_silhouette(spark, data_dir)) == expected


def test_silhouette_is_zero_for_singletons_and_null_with_only_one_cluster(spark, odd):
    messages = texts(
        spark, [("BANK", "Rs 2000"), ("BANK", "Rs 300"), ("BANK", "Rs 300")]
    )
    scores = collect_sorted_rows(
        cluster_silhouette(messages, odd.live.model), "n_messages", "silhouette"
    )
    assert scores == [(1, 0.0), pytest.approx((2, 1.0))]
    single_cluster_model = replace(odd.live.model, centres=odd.live.model.centres[:1])
    assert collect_sorted_rows(
        cluster_silhouette(messages, single_cluster_model), "n_messages", "silhouette"
    ) == [(3, None)]


def test_selects_k_with_highest_silhouette(spark, data_dir):
    transactions = Inputs(spark, data_dir).transactions()
    space = FeatureSpace.fit(transactions, WORD_FEATURES)
    points = brute_force.build_feature_matrix(transactions.collect(), space)
    rows = training.choose_cluster_count(spark, data_dir).collect()
    assert [row.k for row in rows] == [5, 10, 15, 20]
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for row in rows:
        assert (row.n_messages, row.n_clusters) == (len(points), row.k)
        assert row.base_cost == pytest.approx(points.var(axis=0).sum() * len(points))
        assert row.cost <= min(
            row.base_cost, 1.2 * brute_force.median_kmeans_cost(points, row.k)
        )


def test_reclusters_exactly_the_unlabelled_transactions(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    unlabelled = collect_sorted_by_id(
        categorize(inputs.transactions(), inputs.live).filter(is_unlabelled())
    )
    rows = collect_sorted_by_id(training.recluster_unlabelled(spark, data_dir))
    assert [(r.msg_id, r.live_cluster) for r in rows] == [
        (r.msg_id, r.cluster) for r in unlabelled
    ]
    assignments = [row.new_cluster for row in rows]
    first_indices = sorted(assignments.index(cluster) for cluster in set(assignments))
    assert [i for i, row in enumerate(rows) if row.representative] == first_indices
    points = brute_force.build_feature_matrix(
        unlabelled, inputs.model("candidate").space
    )
    cost = within_cluster_sum_of_squares(points, np.array(assignments))
    assert cost <= 3 * brute_force.median_kmeans_cost(points, 10)


def test_recluster_returns_no_rows_when_all_clusters_are_labelled(spark, odd, tmp_path):
    model = odd.live.model
    labelled_model = LabelledModel(
        model, model.clusters(spark).selectExpr("cluster", "'any' AS label")
    )
    result = recluster_unlabelled(
        odd.messages(), labelled_model, model.space, str(tmp_path / "out")
    )
    assert result.columns == ["msg_id", "live_cluster", "new_cluster", "representative"]
    assert result.isEmpty()
