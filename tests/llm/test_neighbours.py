import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from msgledger.llm.neighbours import Block, nearest_neighbours, inner_product_bounds
from msgledger.llm.queries import embedding_neighbours
from msgledger.llm.queries_sql import EMBEDDING_NEIGHBOURS
from msgledger.session import create_local_dataframe
from tests.comparing import collect_sorted_rows


def vectors(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_inner_product_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    embeddings = rng.normal(size=(80, width)) * 10.0 ** rng.integers(-30, 30, (80, 1))
    block = Block.quantise(np.arange(80), embeddings)
    lower, upper = inner_product_bounds(block, block)
    assert block.codes.dtype == np.int8
    assert (lower <= embeddings @ embeddings.T).all() and (
        embeddings @ embeddings.T <= upper
    ).all()
    assert (upper - lower < 0.05 * np.outer(block.norms, block.norms)).all()


@pytest.mark.parametrize("block_rows", [400, 16384])
def test_full_recall_with_many_duplicate_vectors(spark, block_rows):
    rng = np.random.default_rng(0)
    embeddings = (rng.normal(size=(3600, 16)) * rng.uniform(0.1, 3, (3600, 1))).astype(
        "f4"
    )
    embeddings[::3] = 2 * embeddings[0]
    vectors_df = vectors(spark, list(enumerate(embeddings.tolist())))
    result = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, block_rows
    )
    expected = []
    for query_id in range(0, len(embeddings), 10):
        scores = (embeddings * embeddings[query_id].astype("f8")).cumsum(axis=1)[:, -1]
        top_k_ids = [
            n for n in np.argsort(-scores, kind="stable")[:8] if n != query_id
        ][:7]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, 1)
        ]
    assert collect_sorted_rows(result) == expected


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(3, [-2.0, 0.0]), (3, [-1.0, 0.0, 5.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = vectors(spark, rows).withColumns(
        dict.fromkeys(["block", "score", "rank"], lit("x"))
    )
    result = nearest_neighbours(
        vectors_df.filter("vec_id = 0 or vec_id >= 10"), vectors_df
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        nearest_neighbours(non_empty_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, non_empty_df).isEmpty()
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(EMBEDDING_NEIGHBOURS).fetchall())
    np.testing.assert_allclose(
        collect_sorted_rows(embedding_neighbours(spark, small_dir)), expected, 1e-12
    )
