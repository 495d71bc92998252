"""Batch tokenization of Arrow columns using a ``tokenizers`` definition."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from msgledger.llm.arrays import lengths_to_offsets, pack, flatten_column
from msgledger.llm.runtime import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
ENCODING_BYTES = 8 << 20
MAX_CACHE_BYTES = 48 << 20

_PIECES_PER_CALL = 200


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE definition in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_encoder(spark: SparkSession, path: str | None) -> Callable[[], "Encoder"]:
    """Broadcast the definition at ``path`` and return a function that tasks call to get an encoder."""
    ship_library(spark)
    text = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    definition = spark.sparkContext.broadcast(text)
    return lambda: _get_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "Encoder":
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but faster.

    Byte-level BPE never merges a word with the whitespace that follows it, so texts are split at
    those boundaries and each distinct piece is tokenized once. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_pieces = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array, end_id: int = END_ID
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._can_cut:
            ids, offsets = self._encode_by_pieces(texts)
        else:
            id_lists = self._encode_each(texts.to_pylist())
            ids = id_lists.flatten().to_numpy()
            offsets = id_lists.offsets.to_numpy()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_column(texts)
        split_offsets = _cuts(data, text_offsets)
        first_piece_indices = np.searchsorted(split_offsets, text_offsets)
        pieces = pack(data, split_offsets).dictionary_encode()
        codes = pieces.indices.to_numpy()
        boundary_indices = np.concatenate(
            [first_piece_indices, first_piece_indices - 1]
        )
        is_boundary = np.zeros(len(pieces.dictionary), bool)
        is_boundary[
            codes[
                boundary_indices[
                    (boundary_indices >= 0) & (boundary_indices < len(codes))
                ]
            ]
        ] = True
        id_lists = self._ids_of(pieces.dictionary, is_boundary).take(pieces.indices)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[first_piece_indices],
        )

    def _ids_of(self, pieces: pa.Array, is_boundary: np.ndarray) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        cache_matches = pc.index_in(self._known_pieces, pieces)
        cached_indices = cache_matches.drop_null().to_numpy()
        is_new = np.ones(len(pieces), bool)
        is_new[cached_indices] = False
        boundary_indices = np.flatnonzero(is_new & is_boundary)
        interior_indices = np.flatnonzero(is_new & ~is_boundary)
        new_pieces = [pieces.take(boundary_indices), pieces.take(interior_indices)]
        new_ids = [
            self._encode_each(new_pieces[0].cast(pa.string()).to_pylist()),
            self._encode_joined(new_pieces[1]),
        ]
        ids = pa.concat_arrays(
            [self._known_ids.filter(cache_matches.is_valid()), *new_ids]
        )
        if self._known_pieces.nbytes + self._known_ids.nbytes < MAX_CACHE_BYTES:
            self._known_pieces = pa.concat_arrays([self._known_pieces, *new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(
            np.argsort(
                np.concatenate([cached_indices, boundary_indices, interior_indices])
            )
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, id_lists))), ids
        )

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """Encode interior pieces in concatenated batches, since BPE cannot merge across them."""
        data, offsets = flatten_column(pieces)
        joined = pack(data, np.append(offsets[:-1:_PIECES_PER_CALL], offsets[-1]))
        ids = self._encode_each(joined.cast(pa.string()).to_pylist()).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries and each space or line feed after known non-whitespace."""
    # In UTF-8, non-ASCII whitespace always has the lead byte C2, E1, E2 or E3.
    after_word = np.zeros(len(data) + 3, bool)
    after_word[1:-2] = (data > 0x20) & (data < 0x7F)
    after_word[2:-1] |= (data >= 0xC3) & (data <= 0xDF)
    after_word[3:] |= (data == 0xE0) | ((data >= 0xE4) & (data <= 0xEF))
    is_split = np.append(
        after_word[: len(data)] & ((data == 0x20) | (data == 0x0A)), True
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )
