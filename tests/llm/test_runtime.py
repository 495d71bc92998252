"""Tests for the cluster execution guarantees of the corpus jobs."""

import re

import pytest
from pyspark import TaskContext

from msgledger.llm import runtime
from msgledger.llm.line_dedup import deduplicate_lines
from msgledger.llm.mixing import MixSettings, mix_sources
from msgledger.llm.personal_data import find_personal_data
from msgledger.llm.quality import assess_quality
from msgledger.llm.token_store import write_token_store
from msgledger.sources.locations import Location
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def docs(spark):
    return runtime.keep(
        documents(
            spark, [(n, generate_text(n, n), "en", "ab"[n % 2]) for n in range(40)]
        )
    )


def test_results_are_unchanged_by_task_retries(docs, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    def run_jobs(df, output_dir):
        mix = mix_sources(df, {"a": 3, "b": 1}, MixSettings(block_words=16))
        return collect_sorted_rows(mix.usage()), collect_sorted_rows(
            write_token_store(df, str(output_dir)).documents()
        )

    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert run_jobs(flaky_df, tmp_path / "retried") == run_jobs(
        docs, tmp_path / "undisturbed"
    )


def test_scratch_context_deletes_only_temporary_tables_on_exit(spark, docs):
    with runtime.scratch(spark) as materialize:
        scratch_df = materialize(docs)
        persisted_df = runtime.keep(scratch_df)
    assert not any(Location(spark, file).exists() for file in scratch_df.inputFiles())
    assert collect_sorted_rows(persisted_df) == collect_sorted_rows(docs)


@pytest.mark.parametrize(
    "operator", [assess_quality, find_personal_data, deduplicate_lines]
)
def test_native_operators_do_not_require_python_on_executors(
    docs, monkeypatch, operator
):
    plans, original_write = [], runtime._written

    def capture_plan(df, path):
        plans.append(get_physical_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(runtime, "_written", capture_plan)
    plans.append(get_physical_plan(operator(docs)))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))
    # Projecting the line join's word-rarity lookup table as a column would copy it into every row.
    assert "AS levels" not in "".join(plans)
