"""Scores documents for toxicity based on the clauses matched by ``clause_grammar``.

Training on labelled documents has two steps. It extends the insult lexicon with words and stems
that indicate toxicity, in any language, and fits a logistic calibration curve that maps a text's
clause weights to a probability. Without labels, a small English lexicon and a default curve apply.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrow_udf,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    lower,
    monotonically_increasing_id,
    pmod,
    signum,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from msgledger.functions.columns import bind_once, with_pushdown_barrier
from msgledger.llm.arrays import offsets_to_row_indices, word_counts
from msgledger.llm.clause_grammar import ENGLISH_CLASSES, STEM_WILDCARD, ClauseMatcher
from msgledger.llm.documents import doc_id, text_hash, row_as_struct, text_or_empty
from msgledger.llm.logistic import fit_logistic
from msgledger.llm.runtime import Store, adaptive_join, scratch, ship_library
from msgledger.operators.partitioning import repartition_if_small

TOXICITY_THRESHOLD = 0.3

# Common English insults that seed the lexicon.
SEED_INSULTS = (
    "asshole* bastard* bitch* cretin* dumb fool idiot* imbecile* jerk loser* moron* pathetic scum "
    "scumbag* stupid worthless"
).split()
SEED_WEIGHT = 0.8

STEM_LENGTHS = range(3, 9)
MIN_STEM_BRANCHES = 3
MIN_TOXIC_DOCUMENTS = 3
MIN_RATE_RATIO = 15
MIN_EFFECT = 0.02

_BACKGROUND_TOXICITY_RATE = 0.01
_TERM_PENALTY = 0.5
_TERM_EM_ITERATIONS = 200
_CALIBRATION_PENALTY = 0.1
_SHORT_TEXT_WORDS = 40
_CLAUSES_TYPE = pa.list_(pa.struct({"text": pa.string(), "weight": pa.float64()}))


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon, the other word classes, and a logistic calibration curve.

    ``curve`` holds the intercept, followed by the coefficients for whether any clause matches and
    for the total, density and maximum of the clause weights.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, SEED_WEIGHT)
    )
    classes: Mapping[str, str] = field(default_factory=ENGLISH_CLASSES.copy)
    curve: tuple[float, ...] = (-5.0, 0.0, 1.0, 2.0, 2.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, clauses`` per row, with the ``text`` and ``weight`` of each match.

    The score is between 0 and 1 and depends only on the text. Null and empty texts get the same low
    score as any text without a match. Null ids are kept, and duplicate rows get the same score.
    """
    ship_library(docs.sparkSession)
    rows = _with_features(
        repartition_if_small(docs.select(doc_id(), text_or_empty())), model
    )
    return rows.select("doc_id", _score(model).alias("score"), "clauses")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    ship_library(docs.sparkSession)
    rows = _with_features(
        repartition_if_small(docs).select(row_as_struct(), text_or_empty()), model
    )
    scored = rows.select("doc", with_pushdown_barrier(_score(model)).alias("score"))
    return scored.where(col("score") < threshold).select("doc.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_terms: int = 2000,
    sample_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Words are counted in all labelled texts, and the ``max_terms`` most discriminative words and
    stems become candidates. Their weights and the curve are fitted on a hash sample of about
    ``sample_rows`` texts. Examples are deduplicated by text and label. Null labels and ids are
    ignored, and an id with both labels is toxic. Returns ``base_model`` unless both labels occur.
    """
    ship_library(docs.sparkSession)
    valid = (
        labels.select(doc_id(), col("toxic").cast("int"))
        .dropna()
        .where("toxic in (0, 1)")
    )
    with scratch(docs.sparkSession) as store:
        doc_labels = store(valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
        texts = repartition_if_small(docs.select(doc_id(), text_or_empty()))
        labelled = _deduplicate_examples(
            adaptive_join(texts, doc_labels, ["doc_id"], "inner"), store
        )
        n_rows, n_toxic = labelled.agg(count("*"), F.sum("toxic")).first()
        if not n_toxic or n_toxic == n_rows:
            return base_model
        in_sample = pmod("text_hash", lit(n_rows)) < sample_rows
        sample = repartition_if_small(
            store(labelled.where(in_sample).select("text", "toxic"))
        )
        candidates = _select_discriminative_terms(
            store(_count_document_frequencies(labelled)), max_terms
        )
        model = replace(
            base_model,
            insults=_fit_term_weights(sample, candidates, base_model.insults),
        )
        return replace(model, curve=_fit_calibration_curve(sample, model))


def _deduplicate_examples(labelled: DataFrame, store: Store) -> DataFrame:
    """Keep one row per ``text`` and ``toxic`` label, detecting duplicates by text hash."""
    keys = ["text_hash", "toxic"]
    row_id = monotonically_increasing_id().alias("row")
    rows = store(labelled.select("text", "toxic", text_hash(), row_id))
    groups = rows.groupBy(*keys).agg(
        F.min("row").alias("first"), count("*").alias("copies")
    )
    joined = adaptive_join(rows, store(groups.where("copies > 1")), keys)
    return joined.where(col("row") == coalesce("first", "row")).select("text", *keys)


def _count_document_frequencies(labelled: DataFrame) -> DataFrame:
    """Count the toxic and clean documents that contain each word."""
    words = array_distinct(split(lower("text"), r"[^\p{L}\p{N}]+"))
    return (
        labelled.select("toxic", explode(words).alias("word"))
        .where(col("word") != "")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
    )


def _select_discriminative_terms(counts: DataFrame, max_terms: int) -> list[str]:
    """Return up to ``max_terms`` words and stems most associated with toxic documents.

    A stem must have several distinct continuations; otherwise "moron" alone would yield "mor*".
    """
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    stems = (
        when(
            F.length(word) >= length, concat(word.substr(1, length), lit(STEM_WILDCARD))
        )
        for length in STEM_LENGTHS
    )
    next_letter_bit = expr("shiftleft(1L, ascii(substr(word, length(term), 1)))")
    branches = bit_count(bit_or(when(toxic > 0, next_letter_bit)))
    ratio = toxic / (clean + 0.5) * ((total_clean or 1) / (total_toxic or 1))
    terms = (
        counts.select(explode(array(word, *stems)).alias("term"), word, toxic, clean)
        .where(col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            branches.alias("branches"),
        )
        .where((toxic >= MIN_TOXIC_DOCUMENTS) & (ratio >= MIN_RATE_RATIO))
        .where(
            ~col("term").endswith(STEM_WILDCARD)
            | (col("branches") >= MIN_STEM_BRANCHES)
        )
    )
    return [
        row.term for row in terms.orderBy(-toxic * log(ratio), "term").take(max_terms)
    ]


def _fit_term_weights(
    sample: DataFrame, candidates: list[str], seed_weights: Mapping[str, float]
) -> dict[str, float]:
    """Return the seed terms and predictive candidates, weighted by their smoothed toxicity rate.

    Expectation-maximisation fits the probability that a term alone makes a document toxic
    (noisy-OR). A penalty shrinks that probability for terms that only co-occur with real insults.
    """
    terms = sorted({*candidates, *seed_weights})
    term_to_id = {term: i for i, term in enumerate(terms)}
    matched_ids = _map_texts(
        ToxicityModel(dict.fromkeys(terms, 1.0), classes={}),
        lambda matcher, text: sorted(term_to_id[term] for term in matcher.terms(text)),
        pa.list_(pa.int32()),
    )
    matches = sample.select(text_hash(), "toxic", matched_ids.alias("terms")).toArrow()
    matches = matches.sort_by([("text_hash", "ascending"), ("toxic", "ascending")])
    id_lists = matches["terms"].combine_chunks()
    term_ids = id_lists.flatten().to_numpy()
    rows = offsets_to_row_indices(id_lists.offsets.to_numpy())
    doc_freqs = np.bincount(term_ids, minlength=len(terms))
    is_toxic = matches["toxic"].to_numpy()[rows] == 1
    term_ids = term_ids[is_toxic]
    rows = rows[is_toxic]

    effects = np.full(len(terms), 0.1)
    for _ in range(_TERM_EM_ITERATIONS):
        p_clean = (1 - _BACKGROUND_TOXICITY_RATE) * np.exp(
            np.bincount(rows, np.log1p(-effects[term_ids]))
        )
        expected_counts = np.bincount(
            term_ids, effects[term_ids] / (1 - p_clean[rows]), len(terms)
        )
        effects = expected_counts / (doc_freqs + _TERM_PENALTY)
    prior = np.array([seed_weights.get(term, 0.0) for term in terms])
    weights = (np.bincount(term_ids, minlength=len(terms)) + 2 * prior) / (
        doc_freqs + 2
    )
    keep_mask = (effects >= MIN_EFFECT) | (prior > 0)
    return {terms[i]: float(weights[i]) for i in np.flatnonzero(keep_mask)}


def _fit_calibration_curve(
    sample: DataFrame, model: ToxicityModel
) -> tuple[float, ...]:
    examples = (
        _with_features(sample, model).groupBy("features", "toxic").count().collect()
    )
    if not examples:
        return model.curve
    features, labels, counts = map(np.array, zip(*sorted(examples)))
    curve = fit_logistic(
        features, labels, counts, np.array(model.curve), _CALIBRATION_PENALTY
    )
    return tuple(curve.tolist())


def _with_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    clauses = _map_texts(model, ClauseMatcher.clauses, _CLAUSES_TYPE)
    n_words = arrow_udf(word_counts, "long")("text")
    weights = col("clauses.weight")

    def build_features(total: Column) -> Column:
        density = 100 * total / (col("n_words") + _SHORT_TEXT_WORDS)
        max_weight = coalesce(array_max(weights), lit(0.0))
        return array(lit(1.0), signum(total), *map(log1p, (total, density, max_weight)))

    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    matched = df.withColumns({"clauses": clauses, "n_words": n_words})
    return matched.withColumn("features", bind_once(total, build_features))


def _score(model: ToxicityModel) -> Column:
    logit = sum(col("features")[i] * weight for i, weight in enumerate(model.curve))
    return 1 / (1 + exp(-logit))


def _map_texts(
    model: ToxicityModel,
    func: Callable[[ClauseMatcher, str], list],
    return_type: pa.DataType,
) -> Column:
    def map_batch(texts: pa.Array) -> pa.Array:
        matcher = ClauseMatcher(model.insults, model.classes)
        return pa.array([func(matcher, text.as_py()) for text in texts], return_type)

    return arrow_udf(map_batch, from_arrow_type(return_type))("text")
