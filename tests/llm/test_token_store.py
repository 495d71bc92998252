import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from msgledger.llm import tokenizing
from msgledger.llm.queries import token_store_digests
from msgledger.llm.token_store import Shard, write_token_store
from msgledger.llm.tokenizing import Encoder, default_tokenizer_path
from msgledger.llm.wavelet import WaveletMatrix
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_JSON = Path(default_tokenizer_path()).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　a'sé1.世न😀", "  ", "\n\n", "'ll", "<|endoftext|>"]


def ids_of(text, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == list(map(ids_of, texts))


def test_encoding_is_unchanged_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 100)
    encoder = Encoder(TOKENIZER_JSON)
    for text in (generate_text(1, 900), generate_text(2, 900), generate_text(2, 900)):
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = ["Two  Words\n", ""]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode_texts(Encoder(tokenizer_json), texts) == [
        ids_of(text, tokenizer) for text in texts
    ]


@pytest.mark.parametrize(
    "length, kinds", [(1, 1), (512, 1), (513, 2), (5000, 256), (70_000, 3)]
)
def test_wavelet_matrix_queries_match_plain_array(length, kinds):
    tokens = (
        np.random.default_rng(length).integers(kinds, size=length).astype(np.uint32)
        * 300
    )
    matrix = WaveletMatrix.build(tokens)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)), tokens)
    for token in (*np.unique(tokens)[:9], 7):
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        start, end = length // 3, length - length // 5
        assert matrix.count(token, start, end) == np.count_nonzero(
            tokens[start:end] == token
        )
    with pytest.raises(IndexError):
        matrix.access(np.array([length]))


def test_lookups_across_many_shards(spark, tmp_path):
    texts = [generate_text(n, n % 50, 30) for n in range(200)]
    docs = documents(spark, texts).repartition(5)
    store = write_token_store(docs, f"{tmp_path}/t", shard_bytes=900)
    stream = [
        (n, *token) for n, text in enumerate(texts) for token in enumerate(ids_of(text))
    ]
    token = stream[50][2]
    occurrences = [
        (n, doc_pos, global_pos)
        for global_pos, (n, doc_pos, id_) in enumerate(stream)
        if id_ == token
    ]
    assert collect_sorted_rows(store.occurrences(token)) == occurrences
    assert (store.count(token), store.count(0), store.count(50_000)) == (
        len(occurrences),
        200,
        0,
    )
    assert collect_sorted_rows(store.tokens_between(90, 4000)) == [
        (n, stream[n][2]) for n in range(90, 4000)
    ]

    files = list(tmp_path.glob("t/shards/*.zstd.parquet"))
    assert len(files) > 10
    assert sum(
        Shard.from_row(pq.read_table(file)).matrix.length for file in files
    ) == len(stream)


def test_edge_case_rows_round_trip_in_doc_id_order(odd_docs, tmp_path):
    rows = (
        write_token_store(odd_docs, f"{tmp_path}/t")
        .documents()
        .orderBy("start")
        .collect()
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual, key=str) == sorted(
        ((row[0], ids_of(row[1])) for row in EDGE_CASE_ROWS), key=str
    )
    assert [row.doc_id for row in rows] == [
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_empty_input_produces_empty_store(no_docs, tmp_path):
    store = write_token_store(no_docs, f"{tmp_path}/t")
    assert store.documents().isEmpty() and store.count(0) == 0


def test_query_digests_match_tokenizer_output(spark, medium_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_sorted_rows(token_store_digests(spark, medium_dir)) == expected
