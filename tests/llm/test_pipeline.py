"""The insults in this module are synthetic test data."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from msgledger.llm.runtime import keep
from msgledger.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.llm.test_token_store import ids_of


def write_tables(docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = create_local_dataframe(docs.sparkSession, [], "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base_text = generate_text(1, 200)
    injected_rows = [
        (10, f"{base_text}\nall rights reserved", "en", "a"),
        (11, "You are a stupid idiot and I will hurt you.", "en", "a"),
        (12, f"{generate_text(2, 30)}\nreserved all rights", "en", "b"),
        (13, base_text, "en", "a"),
        (14, base_text.replace("0 ", "0\n"), "en", "a"),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + injected_rows))
    docs = docs.withColumn("n_chars", length("text"))
    data_dir = write_tables(docs, tmp_path)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(keep(stage(spark, results[-1], data_dir)))
    *stage_dfs, batches = results

    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert all(df.filter("not n_chars <=> length(text)").isEmpty() for df in stage_dfs)
    id_counts = [collect_row_counts(df, "doc_id") for df in stage_dfs]
    assert set(id_counts[0] - id_counts[1]) == {(11,)}
    assert set(id_counts[1] - id_counts[2]) == {(13,)}
    assert set(id_counts[2] - id_counts[3]) == {(14,), (5,), (2,), (None,)}
    assert collect_row_counts(stage_dfs[4].filter("doc_id = 12"), "text") == {
        (generate_text(2, 30),): 3
    }

    unmixed_rows, mixed_rows = (
        df.select("doc_id", "text").collect() for df in stage_dfs[3:]
    )
    assert (
        len(
            {
                sum(len(split_words(row.text)) for row in rows)
                for rows in (unmixed_rows, mixed_rows)
            }
        )
        == 1
    )
    token_counts = Counter()
    for row in mixed_rows:
        token_counts[row.doc_id] += len(ids_of(row.text))
    assert dict(batches.groupBy("doc_id").sum("n_tokens").collect()) == token_counts


def test_empty_corpus_produces_no_batches(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(no_docs, tmp_path)).isEmpty()
