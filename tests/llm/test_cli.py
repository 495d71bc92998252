"""Tests for the corpus CLI. The toxic text and the email address are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from msgledger.llm.cli import main
from msgledger.llm.token_store import TokenStore
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, split_words
from tests.llm.test_token_store import ids_of

TEXTS = [
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(2, 60),
    "You are a stupid idiot.",
    "mail jo@example.org",
]


@pytest.fixture
def table(tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def docs(table):
    return table(
        "docs", doc_id=range(5), text=TEXTS, lang=["en"] * 5, source=list("aabbb")
    )


@pytest.fixture
def run(spark, docs, tmp_path):
    def run_command(command, *options):
        output = str(tmp_path / command)
        assert main([command, "--docs", docs, "--output", output, *options]) == 0
        return output

    return run_command


def column(path, name):
    return pq.read_table(path).sort_by("doc_id")[name].to_pylist()


def test_saved_models_are_applied(run, table):
    model = run("fit-toxicity", "--labels", table("labels", doc_id=[0], toxic=[0]))
    assert column(run("drop-toxic", "--model", model), "doc_id") == [0, 1, 2, 4]
    identified = run("identify-languages", "--model", run("fit-languages"))
    assert column(identified, "language") == ["en"] * 5
    redacted = run("redact", "--model", run("fit-personal-data"))
    assert column(redacted, "text") == [*TEXTS[:4], "mail [EMAIL]"]


@pytest.mark.parametrize(
    "command, kept",
    [
        ("drop-low-quality", [0, 1, 2]),
        ("dedup-lines", [0, 2, 3, 4]),
        ("dedup-documents", [0, 2, 3, 4]),
    ],
)
def test_filter_commands_write_retained_documents(run, command, kept):
    assert column(run(command), "doc_id") == kept


def test_mix_applies_weights_and_rejects_unknown_sources(run, docs, tmp_path):
    mixed = pq.read_table(run("mix", "--weights", "a=3", "b=1")).to_pylist()
    sources = [row["source"] for row in mixed for _ in split_words(row["text"])]
    assert (sources.count("a"), sources.count("b")) == (
        round(187 * 3 / 4),
        round(187 / 4),
    )
    output = tmp_path / "mistyped"
    assert (
        main(["mix", "--docs", docs, "--weights", "A=3", "--output", str(output)]) == 1
    )
    assert not output.exists()


def test_pack_and_store_tokens_preserve_token_counts(spark, run):
    token_counts = [len(ids_of(text)) for text in TEXTS]
    batches = pq.read_table(run("pack", "--max-length", "64", "--token-budget", "128"))
    assert sum(map(sum, batches["lengths"].to_pylist())) == sum(token_counts)
    stored = TokenStore(spark, run("store-tokens")).documents()
    assert collect_sorted_rows(stored, "doc_id", "n_tokens") == list(
        enumerate(token_counts)
    )


def test_neighbours(spark, table, tmp_path):
    vectors = table(
        "vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [2.0, 1.0], [0.0, 3.0]]
    )
    input_args = ["--queries", vectors, "--candidates", vectors]
    assert (
        main(["neighbours", *input_args, "--k", "1", "--output", f"{tmp_path}/found"])
        == 0
    )
    neighbours = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/found"), "query_id", "vec_id", "score"
    )
    assert neighbours == [(1, 2, 2.0), (2, 3, 3.0), (3, 2, 3.0)]
