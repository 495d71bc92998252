"""Corpus CLI. Commands read Parquet and write to a new directory, so runs can resume at any step."""

from collections.abc import Sequence

from msgledger.commands import build_parser, run_command
from msgledger.llm import language, model_files, personal_data, quality, toxicity
from msgledger.llm.length_buckets import build_padded_batches, plan_batches
from msgledger.llm.line_dedup import drop_repeated_lines
from msgledger.llm.mixing import MixSettings, mix_sources
from msgledger.llm.near_dedup import NearDedupSettings, drop_near_duplicates
from msgledger.llm.neighbours import nearest_neighbours
from msgledger.llm.token_store import write_token_store


def source_weight(option: str) -> tuple[str, float]:
    source, weight = option.rsplit("=", 1)
    return source, float(weight)


OPTIONS = {
    "candidates": {"help": "Parquet table of vec_id and embedding to search in"},
    "docs": {"help": "Parquet table of documents"},
    "k": {"help": "neighbours for each query", "type": int},
    "labels": {"help": "Parquet table of doc_id and toxic, which is 0 or 1"},
    "max_length": {"help": "most tokens in a sequence", "type": int},
    "model": {"help": "folder of a saved model"},
    "output": {"help": "new folder for the result"},
    "queries": {"help": "Parquet table of vec_id and embedding to search for"},
    "seed": {"help": "selects the shuffle", "type": int},
    "share": {"help": "size of the mix relative to the corpus", "type": float},
    "threshold": {"help": "least similarity or probability that counts", "type": float},
    "token_budget": {"help": "most tokens in a batch, with padding", "type": int},
    "tokenizer": {"help": "JSON file of a tokenizer"},
    "weights": {
        "help": "SOURCE=WEIGHT; the others weigh 0",
        "type": source_weight,
        "nargs": "+",
    },
}


def fit_toxicity(spark, docs, labels, output):
    """Train a toxicity model on labelled documents."""
    classifier = toxicity.fit_toxicity(
        spark.read.parquet(docs), spark.read.parquet(labels)
    )
    model_files.save_model(spark, classifier, output)


def drop_toxic(spark, docs, model, output, threshold=toxicity.TOXICITY_THRESHOLD):
    """Write the documents that pass the toxicity filter."""
    classifier = model_files.load_toxicity_model(spark, model)
    toxicity.drop_toxic(spark.read.parquet(docs), classifier, threshold).write.parquet(
        output
    )


def fit_languages(spark, docs, output):
    """Train a language identifier on the documents that have a language label."""
    identifier = language.fit_language_identifier(spark.read.parquet(docs))
    model_files.save_model(spark, identifier, output)


def identify_languages(spark, docs, model, output):
    """Write the predicted language of each document."""
    identifier = model_files.load_language_identifier(spark, model)
    language.identify_languages(spark.read.parquet(docs), identifier).write.parquet(
        output
    )


def fit_personal_data(spark, docs, output):
    """Train a PII span classifier on unlabelled documents."""
    classifier = personal_data.fit_span_classifier(spark.read.parquet(docs))
    model_files.save_model(spark, classifier, output)


def redact(spark, docs, model, output, threshold=personal_data.ACCEPTANCE_THRESHOLD):
    """Write the documents with PII replaced by placeholders."""
    classifier = model_files.load_span_classifier(spark, model)
    personal_data.redact(spark.read.parquet(docs), classifier, threshold).write.parquet(
        output
    )


def drop_low_quality(spark, docs, output):
    """Write the documents that pass the quality rules."""
    quality.drop_low_quality(spark.read.parquet(docs)).write.parquet(output)


def dedup_lines(spark, docs, output, threshold=0.8):
    """Write the documents with near duplicates of earlier lines removed."""
    drop_repeated_lines(spark.read.parquet(docs), threshold).write.parquet(output)


def dedup_documents(spark, docs, output, threshold=NearDedupSettings.threshold):
    """Write one document from each group of near duplicates."""
    settings = NearDedupSettings(threshold=threshold)
    drop_near_duplicates(spark.read.parquet(docs), settings).write.parquet(output)


def mix(spark, docs, weights, output, share=MixSettings.share, seed=0):
    """Sample the sources by weight and write the mixture as documents."""
    weights_by_source = dict(weights)

    def get_weights(sources):
        if unknown_sources := weights_by_source.keys() - set(sources):
            raise ValueError(
                f"no document is from {', '.join(sorted(unknown_sources))}"
            )
        return [weights_by_source.get(source, 0) for source in sources]

    mixture = mix_sources(
        spark.read.parquet(docs), get_weights, MixSettings(share=share, seed=seed)
    )
    mixture.documents().write.parquet(output)


def pack(
    spark, docs, output, tokenizer=None, max_length=4096, token_budget=65536, seed=0
):
    """Write padded training batches of token IDs."""
    docs_df = spark.read.parquet(docs)
    plan_df = plan_batches(
        docs_df, tokenizer, max_length, token_budget=token_budget, seed=seed
    )
    build_padded_batches(plan_df, docs_df, tokenizer).write.parquet(output)


def store_tokens(spark, docs, output, tokenizer=None):
    """Write all token IDs as searchable wavelet matrices."""
    write_token_store(spark.read.parquet(docs), output, tokenizer)


def neighbours(spark, queries, candidates, output, k=20):
    """Write each query's top-k neighbours by inner product."""
    input_dfs = map(spark.read.parquet, (queries, candidates))
    nearest_neighbours(*input_dfs, k).write.parquet(output)


COMMANDS = (
    fit_toxicity,
    drop_toxic,
    fit_languages,
    identify_languages,
    fit_personal_data,
    redact,
    drop_low_quality,
    dedup_lines,
    dedup_documents,
    mix,
    pack,
    store_tokens,
    neighbours,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on failure."""
    return run_command(build_parser("msgledger.llm", COMMANDS, OPTIONS), argv)
