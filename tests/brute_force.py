"""Python and NumPy reference implementations for verifying the Spark features and clustering."""

import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from msgledger.functions.money import AMOUNT_GRAMMARS
from msgledger.functions.text import TOKEN_PATTERNS
from msgledger.operators.features import FeatureSpace


def amount(content: str | None, grammar: str = "basic") -> Decimal:
    matches = re.findall(AMOUNT_GRAMMARS[grammar], content or "")
    number = Decimal(matches[0].replace(",", "") if matches else 0)
    in_range = number < Decimal("9999999999999999.995")
    return (number if in_range else Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def tokens(content: str | None, mode: str) -> list[str]:
    return re.findall(TOKEN_PATTERNS[mode], (content or "").lower(), re.ASCII)


def build_feature_matrix(messages: list, space: FeatureSpace) -> np.ndarray:
    """Build a dense feature matrix from rows with ``sender`` and ``content`` fields."""
    senders = dict(space.senders.table.select("sender", "sender_index").collect())
    matrix = []
    for message in messages:
        message_tokens = tokens(message.content, space.options.tokens)
        tfidf = [
            message_tokens.count(term) * idf
            for term, idf in zip(space.terms, space.idf)
        ]
        rupees = float(amount(message.content, space.options.grammar))
        matrix.append([senders.get(message.sender, len(senders)), *tfidf, rupees])
    return np.array(matrix) * space.scales


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    for iteration in range(1, 21):
        assignments = squared_distances(points, centres).argmin(axis=1)
        new_centres = centres.copy()
        for cluster in set(assignments):
            new_centres[cluster] = points[assignments == cluster].mean(axis=0)
        max_shift = np.linalg.norm(new_centres - centres, axis=1).max()
        centres = new_centres
        if max_shift <= 1e-4:
            break
    return centres, iteration


def median_kmeans_cost(points: np.ndarray, k: int, n_fits: int = 9) -> float:
    """Return the median cost of ``n_fits`` k-means++ fits."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(n_fits):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            min_sq_dists = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
            )
        costs.append(
            squared_distances(points, run_lloyd(points, centres)[0]).min(axis=1).sum()
        )
    return float(np.median(costs))


def silhouette_scores(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from pairwise squared distances."""
    scores = np.zeros(len(points))
    for i, distances in enumerate(squared_distances(points, points)):
        same_cluster = clusters == clusters[i]
        if same_cluster.sum() > 1:
            intra_dist = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            inter_dist = min(
                distances[clusters == c].mean() for c in set(clusters) - {clusters[i]}
            )
            scores[i] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    return scores
