"""K-means over message features: fitting, assigning and refining."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from msgledger.functions.columns import with_pushdown_barrier
from msgledger.operators.blocks import Block, CentreSets, pack, sum_over_blocks
from msgledger.operators.distances import (
    SCORES_COLUMN,
    nearest_point_index,
    squared_term_norm,
    terms_can_change_nearest,
    with_scores,
    with_term_corrections,
    with_sender_amount_distances,
)
from msgledger.operators.features import (
    DEFAULT_FEATURES,
    ENCODED_COLUMNS,
    POINT_COLUMNS,
    FeatureOptions,
    FeatureSpace,
)
from msgledger.operators.partitioning import coalesce_if_small
from msgledger.session import cached, run_in_parallel


@dataclass(frozen=True)
class KMeansOptions:
    """K-means parameters. Of ``starts`` runs with consecutive seeds, the lowest-cost is kept."""

    k: int = 10
    seed: int = 1
    max_iterations: int = 20
    tolerance: float = 1e-4
    seeding_passes: int = 5
    starts: int = 1


# Unscaled amounts are heavy-tailed, and each initialization pass tends to reach only the next
# scale of outliers. Scaled word features need fewer passes but have many local optima, so they
# benefit from a second run.
DEFAULT_KMEANS = KMeansOptions()
WORD_KMEANS = KMeansOptions(seeding_passes=2, starts=2)


@dataclass(frozen=True, eq=False)
class Model:
    """A feature space and its cluster centres. A cluster's ID is its row index in ``centres``."""

    space: FeatureSpace
    centres: np.ndarray

    @property
    def n_clusters(self) -> int:
        return len(self.centres)

    @property
    def fingerprint(self) -> str:
        """Hash identifying this fit. Labels are specific to it, as a refit changes cluster IDs."""
        space = self.space
        metadata_bytes = repr((space.options, space.senders.size, space.terms)).encode()
        parameter_bytes = space.multipliers.tobytes() + self.centres.tobytes()
        return hashlib.sha256(metadata_bytes + parameter_bytes).hexdigest()[:16]

    def has_cluster(self) -> Column:
        """Return whether a row's ``cluster`` is a valid cluster ID for this model."""
        return col("cluster").between(0, self.n_clusters - 1)

    def clusters(self, spark: SparkSession) -> DataFrame:
        """A row per cluster, for reports that list empty clusters too."""
        cluster_ids = spark.range(self.n_clusters, numPartitions=1)
        return cluster_ids.select(col("id").cast("int").alias("cluster"))


def fit_model(
    messages: DataFrame,
    feature_options: FeatureOptions = DEFAULT_FEATURES,
    kmeans_options: KMeansOptions = DEFAULT_KMEANS,
) -> Model:
    """Fit the feature space and cluster centres on all of ``messages``."""
    return fit_in_space(
        messages, FeatureSpace.fit(messages, feature_options), kmeans_options
    )


def fit_in_space(
    messages: DataFrame, space: FeatureSpace, options: KMeansOptions
) -> Model:
    """Fit cluster centres in an existing feature space."""
    with cached(space.vectors(messages)) as vectors:
        return Model(space, fit_centres(vectors, options))


def fit_centres(vectors: DataFrame, options: KMeansOptions) -> np.ndarray:
    """Run MLlib's Euclidean k-means. Too few distinct points yield fewer than ``k`` centres."""
    fit_tasks = (
        partial(kmeans.fit, vectors) for kmeans in _build_estimators(vectors, options)
    )
    best = min(
        run_in_parallel(vectors.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return np.array(best.clusterCenters())


def init_centres(vectors: DataFrame, options: KMeansOptions) -> list[np.ndarray]:
    """Return the initial centres that ``fit_centres`` would use for each run."""
    # The block solver samples the same centres, but faster, as it uses a decoded copy of the
    # vectors. Runs are sequential so that only one such copy exists at a time.
    estimators = (
        kmeans.setMaxIter(0).setSolver("block")
        for kmeans in _build_estimators(vectors, options)
    )
    return [
        np.array(estimator.fit(vectors).clusterCenters()) for estimator in estimators
    ]


def _build_estimators(vectors: DataFrame, options: KMeansOptions) -> list[KMeans]:
    if vectors.isEmpty():
        raise ValueError("there are no messages to cluster")
    params = {
        "k": options.k,
        "maxIter": options.max_iterations,
        "tol": options.tolerance,
        "initSteps": options.seeding_passes,
    }
    seeds = range(options.seed, options.seed + options.starts)
    return [KMeans(seed=seed, **params) for seed in seeds]


def assign_clusters(messages: DataFrame, model: Model) -> DataFrame:
    """Add ``amount`` and ``cluster`` to rows with a sender and content.

    With unscaled features, sender and amount usually determine the nearest centre regardless of
    the text. Those rows skip tokenization, which halves the scoring cost without changing results.
    """
    space, centres = model.space, model.centres
    partially_scored = with_sender_amount_distances(
        space.encode_sender_and_amount(messages), space, centres
    )
    text = when(terms_can_change_nearest(space, centres), col("content"))
    scored = with_term_corrections(
        space.encode_terms(partially_scored, text), space, centres
    )
    return scored.withColumn(
        "cluster", with_pushdown_barrier(nearest_point_index())
    ).drop(*ENCODED_COLUMNS, SCORES_COLUMN)


def assign_with_distance(messages: DataFrame, model: Model) -> DataFrame:
    """Add ``amount``, ``cluster`` and the Euclidean ``distance`` to that cluster's centre."""
    return with_nearest_centre(model.space.encode(messages), model).drop(
        *ENCODED_COLUMNS
    )


def with_nearest_centre(encoded: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster`` and ``distance`` to encoded messages."""
    squared_distance = greatest(
        array_min(SCORES_COLUMN) + squared_term_norm(model.space), lit(0.0)
    )
    return (
        with_scores(encoded, model.space, model.centres)
        .withColumn("cluster", with_pushdown_barrier(nearest_point_index()))
        .withColumn("distance", with_pushdown_barrier(sqrt(squared_distance)))
        .drop(SCORES_COLUMN)
    )


def select_cluster_representatives(
    assigned: DataFrame, order: str = "msg_id"
) -> DataFrame:
    """Return each cluster's first member by ``order``, with its sender, content and amount."""
    first_member = F.min(struct(order, "sender", "content", "amount")).alias("member")
    return assigned.groupBy("cluster").agg(first_member).select("cluster", "member.*")


def mark_representatives(assigned: DataFrame) -> DataFrame:
    """Add ``representative``, true for each cluster's lowest ID. Only those IDs are broadcast."""
    representative_ids = assigned.groupBy("cluster").agg(
        F.min("msg_id").alias("_chosen")
    )
    joined = assigned.join(broadcast(representative_ids), "cluster", "left")
    return joined.withColumn("representative", col("msg_id") == col("_chosen")).drop(
        "_chosen"
    )


def build_weighted_points(messages: DataFrame, space: FeatureSpace) -> DataFrame:
    """Deduplicate feature rows for repeated passes, with their message count as ``weight``."""
    points = (
        space.encode(messages).groupBy(*POINT_COLUMNS).agg(count("*").alias("weight"))
    )
    # Spark does not coalesce the small partitions of a cached result.
    return coalesce_if_small(points, messages)


@dataclass(frozen=True, eq=False)
class ClusterMoments:
    """Per-cluster message count, sum of squared distances to the centre, and mean vector.

    An empty cluster's mean is its centre.
    """

    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @classmethod
    def of(cls, assigned_points: DataFrame, model: Model) -> "ClusterMoments":
        """Compute moments in one aggregation with at most one row per cluster and feature."""
        weight = col("weight")
        slot_stats = (
            model.space.slot_rows(assigned_points, "cluster", "weight", "distance")
            .groupBy("cluster", "slot")
            .agg(
                F.sum(weight * col("value")).alias("total"),
                F.sum(weight).alias("size"),
                F.sum(weight * col("distance") * col("distance")).alias("cost"),
            )
        )
        sizes = np.zeros(model.n_clusters, dtype=np.int64)
        costs = np.zeros(model.n_clusters)
        totals = np.zeros_like(model.centres)
        for row in slot_stats.collect():
            totals[row.cluster, row.slot] = row.total
            # Every message has the sender slot, so that row covers the whole cluster.
            if row.slot == 0:
                sizes[row.cluster], costs[row.cluster] = row.size, row.cost
        divisors = sizes[:, None]
        means = np.divide(
            totals, divisors, out=model.centres.copy(), where=divisors > 0
        )
        return cls(sizes, costs, means)


def compute_cluster_moments(
    blocks: DataFrame, models: Sequence[Model]
) -> list[ClusterMoments]:
    """Compute each model's cluster moments in a single pass over packed messages."""
    if not models:
        return []
    centres = CentreSets([model.centres for model in models])
    width = centres.n_slots + 2
    sums = sum_over_blocks(
        blocks, centres.count * width, partial(_moment_contributions, centres)
    )
    moments = []
    for model, span in zip(models, centres.spans):
        rows = sums.reshape(-1, width)[span]
        totals = rows[:, :-2]
        sizes = rows[:, -2].astype(np.int64)
        costs = rows[:, -1]
        divisors = sizes[:, None]
        means = np.divide(
            totals, divisors, out=model.centres.copy(), where=divisors > 0
        )
        moments.append(ClusterMoments(sizes, costs, means))
    return moments


def _moment_contributions(
    centres: CentreSets, block: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(indices, values)`` to sum, laid out per centre as feature totals, size, cost."""
    scores = centres.scores(block)
    nearest = centres.nearest(scores)
    squared_distances = (
        scores[np.arange(len(scores)), nearest] + block.squared_term_norms()
    )
    offsets = nearest * (centres.n_slots + 2)
    slots = block.slots.take(block.terms)
    weights = block.weights.take(block.terms)
    for model_offsets in offsets:
        yield model_offsets + slots, weights
    yield offsets, np.tile(block.senders, len(offsets))
    yield offsets + centres.n_slots - 1, np.tile(block.amounts, len(offsets))
    yield offsets + centres.n_slots, np.ones(offsets.shape)
    yield offsets + centres.n_slots + 1, np.maximum(squared_distances, 0.0)


@dataclass(frozen=True, eq=False)
class RefinementResult:
    """A refined model, its final cluster moments, and the number of iterations run.

    ``training_cost`` is the cost before the last centre update, as in MLlib.
    """

    model: Model
    moments: ClusterMoments
    iterations: int = 0
    training_cost: float = 0.0


def refine_models(
    blocks: DataFrame, models: Sequence[Model], options: KMeansOptions
) -> list[RefinementResult]:
    """Run Lloyd's algorithm on models in the same feature space.

    The models share each pass over the data and converge independently.
    """
    runs = list(map(RefinementResult, models, compute_cluster_moments(blocks, models)))
    active = dict(enumerate(runs))
    for iteration in range(1, options.max_iterations + 1):
        updated = {
            i: replace(run.model, centres=run.moments.means)
            for i, run in active.items()
        }
        shifts = {
            i: np.linalg.norm(run.moments.means - run.model.centres, axis=1).max()
            for i, run in active.items()
        }
        changed = [i for i in active if shifts[i] > 0]
        moments = dict(
            zip(changed, compute_cluster_moments(blocks, [updated[i] for i in changed]))
        )
        for i, run in active.items():
            cost = float(run.moments.costs.sum())
            runs[i] = RefinementResult(
                updated[i], moments.get(i, run.moments), iteration, cost
            )
        active = {i: runs[i] for i in active if shifts[i] > options.tolerance}
        if not active:
            break
    return runs


def refine_model(
    messages: DataFrame, model: Model, options: KMeansOptions = DEFAULT_KMEANS
) -> RefinementResult:
    """Warm-start Lloyd's algorithm from the model's centres, preserving cluster IDs.

    MLlib's DataFrame k-means does not accept initial centres.
    """
    vectors = coalesce_if_small(model.space.vectors(messages), messages)
    with cached(pack(vectors, model.space.size)) as blocks:
        return refine_models(blocks, [model], options)[0]
