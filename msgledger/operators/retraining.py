"""Incremental model retraining that preserves the meaning of existing labels."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from msgledger.operators.clustering import (
    ClusterMoments,
    Model,
    with_nearest_centre,
    build_weighted_points,
)
from msgledger.operators.labels import UNKNOWN, LabelledModel
from msgledger.operators.prepare import filter_transactions
from msgledger.session import cached


@dataclass(frozen=True)
class RetrainingPolicy:
    """Limits on how much a model may change in one retraining run.

    Target centres come from ``iterations`` of Lloyd's algorithm. ``steps`` lists the step sizes to
    try in order, as fractions of the distance to the target. Every label in use must remain in
    use, and at least ``min_agreement`` of labelled messages must keep their label. Until both
    hold, the centres involved in the most label changes back off to their next step size.
    """

    iterations: int = 1
    steps: tuple[float, ...] = (1.0, 0.5, 0.25, 0.0)
    min_agreement: float = 0.9


@dataclass(frozen=True, eq=False)
class RetrainingResult:
    """A successor model or a rejection ``reason``, with metrics from the last attempt."""

    successor: LabelledModel | None
    reason: str | None
    n_transactions: int = 0
    steps: tuple[float, ...] = ()
    agreement: float | None = None
    lost_labels: tuple[str, ...] = ()


def propose_candidate_model(
    messages: DataFrame, current: LabelledModel, policy: RetrainingPolicy
) -> RetrainingResult:
    """Retrain ``current`` on the transactions in ``messages`` and evaluate it on all messages.

    Cluster IDs are preserved, so each cluster keeps its label.
    """
    model = current.model
    with cached(
        build_weighted_points(filter_transactions(messages), model.space)
    ) as points:
        n_transactions = points.agg(F.sum("weight")).first()[0]
        if not n_transactions:
            return RetrainingResult(None, "no_transactions")
        target = model
        for _ in range(policy.iterations):
            moments = ClusterMoments.of(with_nearest_centre(points, target), target)
            target = replace(target, centres=moments.means)
    with cached(build_weighted_points(messages, model.space)) as points:
        result = _search_step_sizes(target, points, current, policy)
    return replace(result, n_transactions=n_transactions)


def _search_step_sizes(
    target: Model, points: DataFrame, current: LabelledModel, policy: RetrainingPolicy
) -> RetrainingResult:
    model = current.model
    known_labels = current.labels.filter(
        model.has_cluster() & (col("label") != UNKNOWN)
    )
    cluster_labels = dict(known_labels.select("cluster", "label").collect())
    step_indices = np.zeros(model.n_clusters, int)
    while True:
        steps = np.take(policy.steps, step_indices, mode="clip")
        centres = model.centres + steps[:, None] * (target.centres - model.centres)
        candidate = LabelledModel(replace(model, centres=centres), current.labels)
        transitions = _count_cluster_transitions(points, model, candidate.model)
        agreement, lost_labels, blocking_clusters = _evaluate_transitions(
            transitions, cluster_labels, policy.min_agreement
        )
        result = RetrainingResult(
            candidate, None, 0, tuple(steps.tolist()), agreement, lost_labels
        )
        if not blocking_clusters:
            return result
        step_indices[list(blocking_clusters)] += 1
        next_steps = np.take(policy.steps, step_indices, mode="clip")
        if np.array_equal(next_steps, steps) or not next_steps.any():
            return replace(
                result,
                successor=None,
                reason="lost_labels" if lost_labels else "low_agreement",
            )


def _count_cluster_transitions(
    points: DataFrame, old_model: Model, new_model: Model
) -> list[tuple[int, int, int]]:
    """Count messages for each pair of old and new clusters, as ``(count, old, new)`` tuples."""
    old_assignments = with_nearest_centre(points, old_model).withColumnRenamed(
        "cluster", "old_cluster"
    )
    counts = (
        with_nearest_centre(old_assignments, new_model)
        .groupBy("old_cluster", "cluster")
        .sum("weight")
    )
    return [(count, source, target) for source, target, count in counts.collect()]


def _evaluate_transitions(
    transitions: list[tuple[int, int, int]],
    cluster_labels: dict[int, str],
    min_agreement: float,
) -> tuple[float, tuple[str, ...], set[int]]:
    """Return the label agreement rate, the lost labels and the clusters that block a release."""
    labelled = [
        transition for transition in transitions if transition[1] in cluster_labels
    ]
    label_changes = [
        (n, old, new)
        for n, old, new in labelled
        if cluster_labels[old] != cluster_labels.get(new)
    ]
    lost_labels = {cluster_labels[old] for _, old, _ in labelled} - {
        cluster_labels.get(new) for _, _, new in transitions
    }
    n_labelled = sum(n for n, _, _ in labelled) or 1
    n_agreeing = n_labelled - sum(n for n, _, _ in label_changes)
    agreement = n_agreeing / n_labelled
    blocking_clusters = set()
    for n, old, new in sorted(label_changes, reverse=True):
        if (
            n_agreeing / n_labelled < min_agreement
            or cluster_labels[old] in lost_labels
        ):
            blocking_clusters |= {old, new}
            n_agreeing += n
    return agreement, tuple(sorted(lost_labels)), blocking_clusters
