"""Finds personal data by weak supervision, without any hand-labelled span.

Patterns propose spans, and regex, gazetteer and context labelers vote on each (``span_labelers``).
Expectation-maximisation estimates from the labelers' agreement how reliable each is. That gives
every span a probability, on which a logistic span classifier is trained.

Texts are read once, by built-in functions only. Training sees all spans of the corpus, as counts of
their distinct patterns of votes and traits, of which there are under 40,000 for any corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exp,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from msgledger.functions.columns import array_literal, bind_once, with_pushdown_barrier
from msgledger.llm.documents import doc_id, row_as_struct, text_or_empty, replace_text
from msgledger.llm.logistic import fit_logistic, sigmoid
from msgledger.llm.runtime import keep
from msgledger.llm.span_labelers import (
    CONTEXT_CHARS,
    SPAN_KINDS,
    LABELERS,
    TRAITS,
    traits,
    votes,
)
from msgledger.operators.partitioning import repartition_if_small

ACCEPTANCE_THRESHOLD = 0.6
PRIOR_RELIABILITY = 0.8

_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.5, 0.99)
_EM_ITERATIONS = 200
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class SpanClassifier:
    """The labelers' estimated reliabilities, and the weights of kinds, votes and traits."""

    reliabilities: list[float]
    kind_weights: list[float]
    vote_weights: list[float]
    trait_weights: list[float]

    def probability(self, span: Column) -> Column:
        odds = array_literal(self.kind_weights, "array<double>")[span["kind"]]
        for name, weights in (
            ("votes", self.vote_weights),
            ("traits", self.trait_weights),
        ):
            odds += sum(
                span[name][place] * weight for place, weight in enumerate(weights)
            )
        return 1 / (1 + exp(-odds))


def find_personal_data(
    docs: DataFrame, accept_from: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """``doc_id, spans`` for every row, with a classifier trained on ``docs`` themselves.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``probability``. Well-formed email addresses, IP addresses, card numbers and international phone
    numbers are ``certain`` and always reported. Any other span needs a probability of
    ``accept_from``, and must not lie inside an earlier one. Spans are ordered by start, then by the
    order of ``KINDS``. Null and empty texts have none. Null ids are kept, and repeated rows get the
    same spans.
    """
    proposed = keep(
        _with_candidates(
            repartition_if_small(docs.select(doc_id(), text_or_empty()))
        ).drop("text")
    )
    return proposed.select(
        "doc_id",
        _select_accepted_spans(_fit_from_candidates(proposed), accept_from).alias(
            "spans"
        ),
    )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """The classifier that ``find_personal_data`` trains. Without any span it follows the priors."""
    return _fit_from_candidates(
        _with_candidates(repartition_if_small(docs.select(text_or_empty())))
    )


def redact(
    docs: DataFrame,
    classifier: SpanClassifier,
    accept_from: float = ACCEPTANCE_THRESHOLD,
) -> DataFrame:
    """``docs`` with each span replaced by its kind, as in ``[EMAIL]``. A null text stays null."""
    rows = _with_candidates(docs.select(row_as_struct(), text_or_empty()))
    rows = rows.select(
        "doc", _select_accepted_spans(classifier, accept_from).alias("spans")
    )
    spans, text = col("spans"), col("doc.text")

    def rewritten(covered_to: Column) -> Column:
        def up_to_end_of(span: Column, place: Column) -> Column:
            start = coalesce(get(covered_to, place - 1), lit(0))
            plain = substring(text, start + 1, span["start"] - start)
            return concat(plain, lit("["), upper(span["kind"]), lit("]"))

        rest = substr(text, element_at(covered_to, -1) + 1)
        return concat_ws("", transform(spans, up_to_end_of), rest)

    changed = bind_once(_prefix_scan(spans["end"], greatest), rewritten)
    return replace_text(rows, when(size(spans) == 0, text).otherwise(changed))


def estimate_reliabilities(ballots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler's vote is right, taking their errors to be independent.

    ``ballots`` has one row of votes for each pattern, which occurs ``counts`` times. A lone vote
    says nothing about agreement and is left out.
    """
    counts = counts * (np.count_nonzero(ballots, axis=1) > 1)
    reliabilities = np.full(ballots.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_ITERATIONS):
        personal = sigmoid(ballots @ _log_odds(reliabilities))[:, None]
        right = counts @ ((ballots > 0) * personal + (ballots < 0) * (1 - personal))
        cast = counts @ abs(ballots)
        estimate = (right + _PRIOR_VOTES * PRIOR_RELIABILITY) / (cast + _PRIOR_VOTES)
        reliabilities = np.clip(estimate, *_RELIABILITY_RANGE)
    return reliabilities


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _fit_from_candidates(proposed: DataFrame) -> SpanClassifier:
    spans = proposed.select(inline("candidates"))
    patterns = sorted(spans.groupBy("kind", "votes", "traits").count().collect())
    counts = np.array([pattern["count"] for pattern in patterns], float)
    kinds = np.eye(len(SPAN_KINDS))[[pattern.kind for pattern in patterns]]
    ballots = np.reshape([pattern.votes for pattern in patterns], (-1, len(LABELERS)))
    flags = np.reshape([pattern.traits for pattern in patterns], (-1, len(TRAITS)))

    reliabilities = estimate_reliabilities(ballots, counts)
    vote_odds = _log_odds(reliabilities)
    prior = np.concatenate(
        [np.zeros(len(SPAN_KINDS)), vote_odds, np.zeros(len(TRAITS))]
    )
    # Spans on which all abstain have no label. The classifier decides them by kind and traits.
    weights = fit_logistic(
        np.hstack([kinds, ballots, flags]),
        sigmoid(ballots @ vote_odds),
        counts * ballots.any(axis=1),
        prior,
        _L2_PENALTY,
    )
    parts = np.split(weights, [len(SPAN_KINDS), len(SPAN_KINDS) + len(LABELERS)])
    return SpanClassifier(reliabilities.tolist(), *(part.tolist() for part in parts))


def _with_candidates(rows: DataFrame) -> DataFrame:
    needs = sorted({kind.needs for kind in SPAN_KINDS})
    present = array(*(col("text").rlike(pattern) for pattern in needs))
    of_each_kind = (
        when(col("present")[needs.index(kind.needs)], _candidates(number))
        for number, kind in enumerate(SPAN_KINDS)
    )
    candidates = sort_array(flatten(array_compact(array(*of_each_kind))))
    marked = rows.withColumn("present", with_pushdown_barrier(present))
    return marked.withColumn("candidates", with_pushdown_barrier(candidates)).drop(
        "present"
    )


def _candidates(number: int) -> Column:
    """One kind's matches with their votes; null if there are none.

    No built-in function gives the places of all matches, so they are added up from the lengths of
    the matches and of the gaps between them.
    """
    kind = SPAN_KINDS[number]

    def described(values: Column, gaps: Column, ends: Column) -> Column:
        def span(value: Column, place: Column) -> Column:
            before = F.right(gaps[place], lit(CONTEXT_CHARS))
            after = left(gaps[place + 1], lit(CONTEXT_CHARS))
            return bind_once(
                before,
                lambda context: struct(
                    (ends[place] - length(value)).alias("start"),
                    lit(number).alias("kind"),
                    ends[place].alias("end"),
                    votes(kind, value, context, after).alias("votes"),
                    traits(value, context).alias("traits"),
                ),
            )

        return transform(values, span)

    def located(values: Column) -> Column:
        def between(gaps: Column) -> Column:
            steps = transform(values, lambda value, n: length(gaps[n]) + length(value))
            return bind_once(
                _prefix_scan(steps, add), lambda ends: described(values, gaps, ends)
            )

        return when(size(values) > 0, bind_once(split("text", kind.pattern), between))

    return bind_once(regexp_extract_all("text", lit(kind.pattern), 0), located)


def _select_accepted_spans(classifier: SpanClassifier, accept_from: float) -> Column:
    names = array_literal([kind.name for kind in SPAN_KINDS], "array<string>")
    certain_kinds = [number for number, kind in enumerate(SPAN_KINDS) if kind.certain]

    def judged(span: Column) -> Column:
        well_formed = span["votes"][LABELERS.index("form")] == 1
        return struct(
            names[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (span["kind"].isin(certain_kinds) & well_formed).alias("certain"),
            classifier.probability(span).alias("probability"),
        )

    def outermost(spans: Column) -> Column:
        def uncovered(covered_to: Column) -> Column:
            def stays(span: Column, place: Column) -> Column:
                earlier_end = coalesce(get(covered_to, place - 1), lit(0))
                return span["certain"] | (span["end"] > earlier_end)

            return F.filter(spans, stays)

        return bind_once(_prefix_scan(spans["end"], greatest), uncovered)

    spans = transform("candidates", judged)
    likely = F.filter(
        spans, lambda span: span["certain"] | (span["probability"] >= accept_from)
    )
    return bind_once(likely, outermost)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of numbers that are not negative, in ``log n`` sweeps.

    Appending to an array element by element would copy it each time.
    """

    def sweep(partial: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            partial,
            lambda own, place: combine(
                own, coalesce(get(partial, place - stride), lit(0))
            ),
        )

    def swept(numbers: Column) -> Column:
        last_power = log2(greatest(size(numbers), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_power), numbers, sweep)

    return bind_once(values.cast("array<int>"), swept)
