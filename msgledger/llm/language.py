"""Language identification with interpolated Kneser-Ney character models.

Spark counts the n-grams of every labelled text and smooths the counts. The predicted language is
the one whose model gives the lowest cross-entropy per character. Confidence and rejection are
calibrated on a 10% holdout, using trial models trained on the rest; the final models use all texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    inline,
    lit,
    log,
    log2,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from msgledger.functions.columns import array_literal, bind_once
from msgledger.llm.arrays import slice_text_batches
from msgledger.llm.char_models import ORDER, SYMBOL_BITS, CharModel, extract_ngrams
from msgledger.llm.documents import doc_id, text_hash, text_or_empty
from msgledger.llm.runtime import Store, scratch, ship_library
from msgledger.operators.partitioning import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_CALIBRATION_SPLIT_MODULUS = 10
_INVERSE_TEMPERATURE_GRID = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0)
# Text length, in characters, at which sampling variance equals the variance between long texts.
_NOISE_SCALE_CHARS = 500


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    A text is rejected if its cross-entropy exceeds the predicted language's baseline in
    ``usual_bits`` by more than ``max_excess`` bits per character, after adjusting for text length.
    """

    models: Mapping[str, CharModel]
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    max_excess: float = float("inf")
    sharpness: float = 1.0

    @property
    def languages(self) -> list[str]:
        return sorted(self.models)


def fit_language_identifier(
    docs: DataFrame, rejection_rate: float = 0.01, max_ngrams: int = 2_000_000
) -> LanguageIdentifier:
    """Fit an identifier on all rows with a non-null ``lang`` and at least one letter in ``text``.

    About ``rejection_rate`` of texts in a known language will be rejected. All n-grams are counted,
    but the models keep at most ``max_ngrams`` in total to bound the broadcast size; the probability
    mass of pruned n-grams backs off to their shorter suffixes. Duplicate texts all contribute to
    the counts but are deduplicated for calibration. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    ship_library(docs.sparkSession)
    is_holdout = pmod(text_hash(), lit(_CALIBRATION_SPLIT_MODULUS)) == 0
    df = repartition_if_small(docs.select(col("lang").cast("string"), text_or_empty()))
    df = df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    with scratch(docs.sparkSession) as store:
        counts = _count_ngrams(df.withColumn("calibrates", is_holdout))
        ngram_probs = _smooth_counts(
            store(_add_continuation_counts(counts)), max_ngrams, store
        )
        trial_identifier = LanguageIdentifier(
            _build_char_models(ngram_probs.filter(pc.field("trial")))
        )
        calibrated = _calibrate_identifier(
            trial_identifier, df.filter(is_holdout), rejection_rate, store
        )
    return replace(
        calibrated, models=_build_char_models(ngram_probs.filter(~pc.field("trial")))
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of every row from its text alone.

    Returns ``doc_id, language, confidence, bits_per_char, rejected``. ``language`` is the
    best-scoring known language, even if the text is ``rejected`` as a poor fit. Ties are broken by
    code-point order. Text that is null or has no letters is labelled ``und`` and rejected with
    confidence 0, as is every text if the identifier has no languages. Null ids are preserved, and
    duplicate rows get the same prediction.
    """
    ship_library(docs.sparkSession)
    df = repartition_if_small(docs.select(doc_id(), text_or_empty()))
    df = df.withColumn("readable", col("text").rlike(_LETTER))
    has_prediction = col("readable") & (size("bits") > 0)
    min_bits = array_min("bits")
    best_index = array_position("bits", min_bits).cast("int") - 1
    baselines = [
        identifier.usual_bits.get(language) for language in identifier.languages
    ]
    is_outlier = (
        _normalized_excess_entropy(
            min_bits, get(array_literal(baselines, "array<double>"), best_index)
        )
        > identifier.max_excess
    )
    language = get(array_literal(identifier.languages, "array<string>"), best_index)
    confidence = exp(-_negative_log_likelihood(min_bits, identifier.sharpness))
    return _with_cross_entropies(df, identifier).select(
        "doc_id",
        when(has_prediction, language).otherwise(UNDETERMINED).alias("language"),
        when(has_prediction, confidence).otherwise(0.0).alias("confidence"),
        when(has_prediction, min_bits).alias("bits_per_char"),
        (~has_prediction | coalesce(is_outlier, lit(False))).alias("rejected"),
    )


def _count_ngrams(df: DataFrame) -> DataFrame:
    """Count the highest-order n-grams, separately for the ``trial`` and final models."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(["lang", "calibrates"]).aggregate([])
            for lang, is_holdout in zip(groups["lang"], groups["calibrates"]):
                mask = pc.equal(batch["lang"], lang)
                mask = pc.and_(mask, pc.equal(batch["calibrates"], is_holdout))
                ngrams, counts = _count_batch_ngrams(batch.filter(mask))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "calibrates": pa.repeat(is_holdout, len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "count": counts,
                    }
                )

    trial_flags = when(col("calibrates"), lit([False])).otherwise(lit([False, True]))
    return (
        df.mapInArrow(
            count_partition, "lang string, calibrates boolean, gram long, count long"
        )
        .withColumn("trial", explode(trial_flags))
        .groupBy("trial", "lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _count_batch_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = [], []
    for chunk in slice_text_batches([batch]):
        unique_ngrams, codes, _ = extract_ngrams(chunk["text"])
        ngrams.append(unique_ngrams)
        counts.append(np.bincount(codes))
    unique_ngrams, codes = np.unique(np.concatenate(ngrams), return_inverse=True)
    return unique_ngrams, np.bincount(codes, np.concatenate(counts)).astype(np.int64)


def _add_continuation_counts(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams, each counted by its number of distinct preceding characters."""

    def suffix(length: int) -> Column:
        mask = -1 if length >= ORDER else (1 << SYMBOL_BITS * length) - 1
        return col("gram").bitwiseAND(mask)

    suffixes = (
        struct(
            lit(n).alias("length"),
            suffix(n).alias("gram"),
            suffix(n + 1).alias("longer"),
        )
        for n in range(1, ORDER + 1)
    )
    frequency = F.sum("count")
    count = when(col("length") == ORDER, frequency).otherwise(count_distinct("longer"))
    return (
        counts.select("trial", "lang", "count", inline(array(*suffixes)))
        .groupBy("trial", "lang", "length", "gram")
        .agg(count.alias("count"), floor(4 * log2(frequency)).alias("level"))
    )


def _smooth_counts(counts: DataFrame, max_ngrams: int, store: Store) -> pa.Table:
    """Return discounted n-gram probabilities as ``trial, lang, gram, share``.

    Only the highest-frequency buckets that fit within each language's n-gram budget are kept.
    """
    model_keys = ["trial", "lang"]
    bucket_stats = store(
        counts.groupBy(*model_keys, "length", "level").agg(
            F.count("*").alias("grams"),
            count_if(col("count") == 1).alias("once"),
            count_if(col("count") == 2).alias("twice"),
        )
    )
    n_languages = bucket_stats.agg(size(collect_set("lang"))).first()[0]
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"cannot tell more than {MAX_LANGUAGES} languages apart")
    length_window = Window.partitionBy(*model_keys, "length")
    n1, n2 = (F.sum(name).over(length_window) + 1 for name in ("once", "twice"))
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy(*model_keys).orderBy(desc("level"), "length")
    )
    retained_buckets = (
        bucket_stats.withColumns(
            {"so_far": cumulative_ngrams, "discount": n1 / (n1 + 2 * n2)}
        )
        .filter(col("so_far") <= max_ngrams // max(n_languages, 1))
        .select(*model_keys, "length", "level", "discount")
    )
    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy(
        *model_keys, shiftrightunsigned("gram", SYMBOL_BITS)
    )
    discounted_prob = (col("count") - col("discount")) / col("total")
    return (
        counts.withColumn("total", F.sum("count").over(context_window))
        .join(broadcast(retained_buckets), [*model_keys, "length", "level"])
        .select(*model_keys, "gram", discounted_prob.alias("share"))
        .toArrow()
        .sort_by("gram")
    )


def _build_char_models(ngram_probs: pa.Table) -> dict[str, CharModel]:
    models = {}
    for language in ngram_probs["lang"].unique().to_pylist():
        language_probs = ngram_probs.filter(pc.field("lang") == language)
        ngrams = language_probs["gram"].to_numpy().view(np.uint64)
        models[language] = CharModel.of(ngrams, language_probs["share"].to_numpy())
    return models


def _calibrate_identifier(
    identifier: LanguageIdentifier,
    holdout: DataFrame,
    rejection_rate: float,
    store: Store,
) -> LanguageIdentifier:
    label_position = array_position(
        array_literal(identifier.languages, "array<string>"), col("lang")
    ).cast("int")
    scored = store(
        _with_cross_entropies(holdout.select("*", text_hash()), identifier)
        .withColumn("own", get("bits", label_position - 1))
        .filter(col("own").isNotNull())
        .dropDuplicates(["lang", "text_hash"])
    )
    baselines = dict(
        scored.groupBy("lang").agg(percentile_approx("own", 0.5)).collect()
    )
    if not baselines:
        return identifier
    baseline_bits = array_literal(
        [baselines.get(name) for name in identifier.languages], "array<double>"
    )[label_position - 1]
    max_excess, *losses = scored.agg(
        percentile_approx(
            _normalized_excess_entropy(col("own"), baseline_bits), 1 - rejection_rate
        ),
        *(
            avg(_negative_log_likelihood(col("own"), inverse_temperature))
            for inverse_temperature in _INVERSE_TEMPERATURE_GRID
        ),
    ).first()
    inverse_temperature = _INVERSE_TEMPERATURE_GRID[losses.index(min(losses))]
    return replace(
        identifier,
        usual_bits=baselines,
        max_excess=max_excess,
        sharpness=inverse_temperature,
    )


def _with_cross_entropies(df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Replace ``text`` with ``n_symbols`` and ``bits``, each language's cross-entropy per symbol."""
    broadcast_models = df.sparkSession.sparkContext.broadcast(
        [identifier.models[language] for language in identifier.languages]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ngrams, codes, offsets = extract_ngrams(batch["text"])
            sizes = np.diff(offsets)
            codes = codes.astype(np.intp)
            non_empty = sizes > 0
            bits = np.zeros((len(batch), len(broadcast_models.value)))
            for model_index, model in enumerate(broadcast_models.value):
                neg_log_probs = -np.log2(model.probabilities(ngrams))
                totals = np.add.reduceat(
                    neg_log_probs.take(codes), offsets[:-1][non_empty]
                )
                bits[non_empty, model_index] = totals / sizes[non_empty]
            list_offsets = np.arange(len(batch) + 1) * bits.shape[1]
            bits_array = pa.ListArray.from_arrays(list_offsets, bits.ravel())
            passthrough = batch.drop_columns(["text"])
            yield passthrough.append_column("n_symbols", pa.array(sizes)).append_column(
                "bits", bits_array
            )

    score_columns = {
        "n_symbols": lit(None).cast("long"),
        "bits": lit(None).cast("array<double>"),
    }
    return df.mapInArrow(
        score_partition, df.drop("text").withColumns(score_columns).schema
    )


def _normalized_excess_entropy(bits: Column, baseline_bits: Column) -> Column:
    return (bits - baseline_bits) / sqrt(
        1 + try_divide(lit(_NOISE_SCALE_CHARS), "n_symbols")
    )


def _negative_log_likelihood(target_bits: Column, inverse_temperature: float) -> Column:
    """Return the negative log probability of the language with cross-entropy ``target_bits``.

    Probabilities come from a temperature-scaled softmax over all languages.
    """
    scale = inverse_temperature * sqrt("n_symbols")

    def compute_nll(min_bits: Column) -> Column:
        sum_exp = aggregate(
            "bits", lit(0.0), lambda acc, bits: acc + exp(scale * (min_bits - bits))
        )
        return scale * (target_bits - min_bits) + log(sum_exp)

    return bind_once(array_min("bits"), compute_nll)
