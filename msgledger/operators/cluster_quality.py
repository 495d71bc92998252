"""Cluster cohesion and separation metrics, and selection of the cluster count."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from msgledger.operators.blocks import Block, CentreSets, pack, sum_over_blocks
from msgledger.operators.clustering import (
    DEFAULT_KMEANS,
    ClusterMoments,
    KMeansOptions,
    Model,
    compute_cluster_moments,
    refine_models,
    init_centres,
)
from msgledger.operators.features import FeatureOptions, FeatureSpace
from msgledger.operators.partitioning import coalesce_if_small
from msgledger.session import cached, run_in_parallel, create_local_dataframe


@dataclass(frozen=True)
class ClusterScore:
    """``cost`` sums squared distances to the centre. ``silhouette`` needs at least two clusters."""

    cluster: int
    n_messages: int
    cost: float
    silhouette: float | None


def score_clusters(
    blocks: DataFrame, models: Sequence[Model], moments: Sequence[ClusterMoments]
) -> list[list[ClusterScore]]:
    """Per model, the size, cost and exact mean silhouette of each non-empty cluster.

    A point's mean squared distance to a cluster's members is its squared distance to their mean
    plus their variance. Given the moments, one pass therefore replaces the comparison of all pairs.
    """
    centres = CentreSets([model.centres for model in models])
    means = CentreSets([stats.means for stats in moments])
    sizes = np.concatenate([stats.sizes for stats in moments])
    variances = np.concatenate(list(map(_cluster_variances, models, moments)))
    contributions = partial(_silhouette_contributions, centres, means, sizes, variances)
    sums = sum_over_blocks(blocks, centres.count, contributions)
    return [
        _score_non_empty_clusters(stats, sums[span])
        for stats, span in zip(moments, centres.spans)
    ]


def cluster_silhouette(messages: DataFrame, model: Model) -> DataFrame:
    """``cluster, n_messages, cost, silhouette`` for each non-empty cluster."""
    vectors = coalesce_if_small(model.space.vectors(messages), messages)
    with cached(pack(vectors, model.space.size)) as blocks:
        [scores] = score_clusters(
            blocks, [model], compute_cluster_moments(blocks, [model])
        )
    return create_local_dataframe(
        messages.sparkSession,
        [(s.cluster, s.n_messages, s.cost, s.silhouette) for s in scores],
        "cluster int, n_messages bigint, cost double, silhouette double",
    )


def choose_cluster_count(
    messages: DataFrame,
    k_values: Sequence[int],
    features: FeatureOptions,
    kmeans: KMeansOptions = DEFAULT_KMEANS,
) -> DataFrame:
    """Fit each of ``k_values`` on shared features and choose the k with the best silhouette.

    ``base_cost`` is the cost of a single cluster. Ties go to the lowest k. The fits match those of
    ``fit_centres``, but all k values and restarts share one pass over the messages per iteration.
    """
    spark = messages.sparkSession
    space = FeatureSpace.fit(messages, features)
    with ExitStack() as stack:
        with cached(space.vectors(messages)) as vectors:
            inits = (
                init
                for k in k_values
                for init in init_centres(vectors, replace(kmeans, k=k))
            )
            initial_models = [Model(space, centres) for centres in inits]
            n, variance = vectors.agg(
                count("*"), Summarizer.variance(col("features"))
            ).first()
            packed = pack(coalesce_if_small(vectors, messages), space.size)
            blocks = stack.enter_context(cached(packed))
        runs = refine_models(blocks, initial_models, kmeans)
        fits = [
            min(
                runs[offset : offset + kmeans.starts], key=lambda run: run.training_cost
            )
            for offset in range(0, len(runs), kmeans.starts)
        ]
        scored = score_clusters(
            blocks, [fit.model for fit in fits], [fit.moments for fit in fits]
        )
        trials = dict(zip(k_values, scored))

    base_cost = float(variance.toArray().sum() * (n - 1))
    costs = {k: sum(s.cost for s in scores) for k, scores in trials.items()}
    silhouettes = {
        k: sum(s.silhouette * s.n_messages for s in scores) / n
        for k, scores in trials.items()
        if len(scores) > 1
    }
    best_k = max(sorted(k_values), key=lambda k: silhouettes.get(k, -np.inf))
    return create_local_dataframe(
        spark,
        [
            (k, n, base_cost, len(trials[k]), costs[k], silhouettes.get(k), k == best_k)
            for k in k_values
        ],
        "k int, n_messages bigint, base_cost double, n_clusters int, cost double, "
        "silhouette double, chosen boolean",
    )


def _score_non_empty_clusters(
    moments: ClusterMoments, silhouette_sums: np.ndarray
) -> list[ClusterScore]:
    is_single_cluster = np.count_nonzero(moments.sizes) == 1
    clusters = zip(
        moments.sizes.tolist(), moments.costs.tolist(), silhouette_sums.tolist()
    )
    return [
        ClusterScore(cluster, size, cost, None if is_single_cluster else total / size)
        for cluster, (size, cost, total) in enumerate(clusters)
        if size
    ]


def _cluster_variances(model: Model, moments: ClusterMoments) -> np.ndarray:
    """Infinite for an empty cluster, which is thereby nobody's next nearest."""
    offsets = ((moments.means - model.centres) ** 2).sum(axis=1)
    variances = np.maximum(moments.costs / np.maximum(moments.sizes, 1) - offsets, 0.0)
    return np.where(moments.sizes > 0, variances, np.inf)


def _silhouette_contributions(
    centres: CentreSets,
    means: CentreSets,
    sizes: np.ndarray,
    variances: np.ndarray,
    block: Block,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    clusters = centres.nearest(centres.scores(block))
    norms = block.squared_term_norms()
    size = sizes[clusters]
    rows = np.arange(len(norms))
    mean_scores = means.scores(block) + variances
    intra = (
        np.maximum(mean_scores[rows, clusters] + norms, 0.0)
        * size
        / np.maximum(size - 1, 1)
    )
    mean_scores[rows, clusters] = np.inf
    inter = mean_scores[rows, means.nearest(mean_scores)] + norms
    max_dist = np.maximum(intra, inter)
    # A point scores 0 if its cluster is a singleton or both mean distances are zero.
    is_defined = (size > 1) & (max_dist > 0) & np.isfinite(inter)
    yield clusters, np.divide(
        inter - intra, max_dist, out=np.zeros_like(intra), where=is_defined
    )
