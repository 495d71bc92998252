"""Squared Euclidean distances from messages to a few points, as built-in expressions.

For a message with sender s, amount a and term weights t, and a point (S, A, T), that distance is

    (s - S)**2 + (a - A)**2 + |T|**2   -   2 t.T   +   |t|**2

The first part is the distance of a message without terms. The second corrects it for the terms
that the message has, at a cost that follows the text's length and not the vocabulary's. Together
they are the point's *score*. The last part is the same for all points, so scores alone decide
which is nearest. Sender and amount are subtracted directly, because expanding their squares would
let a large amount drown the terms in floating-point error.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrays_zip,
    expr,
    get,
    lit,
    octet_length,
    sort_array,
    unwrap_udt,
    zip_with,
)

from msgledger.functions.columns import array_literal
from msgledger.operators.features import FeatureSpace

SCORES_COLUMN = "_scores"

# Lower-casing makes a text at most this much longer in UTF-8.
_LOWERCASE_EXPANSION_FACTOR = 1.5


def with_scores(
    encoded: DataFrame, space: FeatureSpace, points: np.ndarray
) -> DataFrame:
    """Add the array of scores, one for each row of ``points``."""
    return with_term_corrections(
        with_sender_amount_distances(encoded, space, points), space, points
    )


def with_sender_amount_distances(
    rows: DataFrame, space: FeatureSpace, points: np.ndarray
) -> DataFrame:
    """Start the scores from sender and amount alone."""
    parts = np.column_stack(
        [points[:, 0], points[:, -1], (points[:, 1:-1] ** 2).sum(axis=1)]
    )
    # Spelled out per point, as generated code is much faster than a lambda over an array.
    distances = ", ".join(
        f"pow(_sender - {sender}D, 2) + pow(_amount - {amount}D, 2) + {norm}D"
        for sender, amount, norm in parts.tolist()
    )
    return (
        rows.withColumns(
            {"_sender": space.sender_value(), "_amount": space.amount_value()}
        )
        .withColumn(SCORES_COLUMN, expr(f"array({distances})"))
        .drop("_sender", "_amount")
    )


def with_term_corrections(
    encoded: DataFrame, space: FeatureSpace, points: np.ndarray
) -> DataFrame:
    """Finish started scores with the terms of each message."""
    by_term = array_literal(
        _corrections(space, points).T.tolist(), "array<array<double>>"
    )

    def correct(scores: Column, term: Column) -> Column:
        corrections = by_term[term["index"]]
        return zip_with(
            scores, corrections, lambda score, each: score + term["n"] * each
        )

    return encoded.withColumn(
        SCORES_COLUMN, aggregate(_indexed_term_counts(), SCORES_COLUMN, correct)
    )


def terms_can_change_nearest(space: FeatureSpace, points: np.ndarray) -> Column:
    """Given started scores, whether a text of this length could change the nearest point.

    One occurrence of a term narrows the gap between two scores by at most the range of its
    corrections, and takes up the term's length of the text.
    """
    lengths = [max(len(term.encode()), 1) for term in space.terms]
    per_byte = (np.ptp(_corrections(space, points), axis=0) / lengths).max(initial=0.0)
    ordered = sort_array(SCORES_COLUMN)
    lead = get(ordered, 1) - ordered[0]
    return lead <= octet_length("content") * float(
        per_byte * _LOWERCASE_EXPANSION_FACTOR
    )


def nearest_point_index() -> Column:
    """The number of the point with the least score; ties go to the lowest."""
    return (array_position(SCORES_COLUMN, array_min(SCORES_COLUMN)) - 1).cast("int")


def squared_term_norm(space: FeatureSpace) -> Column:
    """What turns any score of an encoded message into a squared distance."""
    factors = array_literal((space.multipliers[1:-1] ** 2).tolist(), "array<double>")

    def add(norm: Column, term: Column) -> Column:
        return norm + term["n"] * term["n"] * factors[term["index"]]

    return aggregate(_indexed_term_counts(), lit(0.0), add)


def _indexed_term_counts() -> Column:
    """An ``(index, n)`` struct for each vocabulary term in an encoded message."""
    counts = unwrap_udt("term_counts")
    return arrays_zip(counts["indices"].alias("index"), counts["values"].alias("n"))


def _corrections(space: FeatureSpace, points: np.ndarray) -> np.ndarray:
    """Per point and term, what one occurrence adds to the score."""
    return -2 * space.multipliers[1:-1] * points[:, 1:-1]
