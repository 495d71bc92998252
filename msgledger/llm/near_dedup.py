"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are collapsed first. Each shingle is then weighted by
``(1 + ln tf) * ln(e + ln(N / df))`` over the ``N`` distinct texts. The outer logarithm dampens the
standard IDF: a very large cluster of near-duplicates makes its own shingles common, so the few
edits between its members would otherwise dominate their similarity.

Consistent weighted sampling signatures are split into LSH bands. Texts that share a bucket are
verified by exact weighted Jaccard similarity, and clusters are the connected components of the
verified edges. Texts are first compared with the most central text in their bucket. After that,
only pairs still in different clusters are compared, so no edge that would change a cluster is lost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from msgledger.llm.arrays import (
    mix64,
    offsets_to_row_indices,
    slice_text_batches,
    flatten_column,
)
from msgledger.llm.components import connected_components, map_to_roots
from msgledger.llm.documents import doc_id, row_as_struct, text_or_empty
from msgledger.llm.runtime import Store, adaptive_join, keep, scratch, ship_library
from msgledger.llm.shingles import find_shared_shingles, count_shingles
from msgledger.llm.weighted_sampling import WeightedMinHashSampler
from msgledger.operators.partitioning import lookup_join

BLOCK_BYTES = 4 << 20
TEXT_BYTES_PER_SLICE = 8 << 20

# Keeps floating-point rounding from rejecting a pair that is exactly at the threshold.
_TOLERANCE = 1e-9

_PARITY_WORDS = 4
# Summary columns needed to prune candidate pairs in a join.
_OUTLINE = ("node", "weight", "shared_weight", "lightest", "parity")

_PROFILE = pa.schema(
    {
        "node": pa.int64(),
        "weight": pa.float64(),
        "shared_weight": pa.float64(),
        "lightest": pa.float64(),
        "parity": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class NearDedupSettings:
    """LSH settings. By default, a pair at the threshold shares a bucket with probability 0.9993."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_samples: int = 6
    seed: int = 0

    def __post_init__(self):
        counts = (self.shingle_words, self.n_bands, self.band_samples)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and all counts must be positive"
            )


def find_duplicate_clusters(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign every row to a duplicate cluster and return ``doc_id, class_id, class_size``.

    ``class_id`` is the cluster's smallest ``doc_id``, and is null only if all its ids are null.
    A text shorter than the shingle size forms a single shingle. Texts without words match only
    exact duplicates, and null text is treated as empty. Repeated rows count as duplicates.
    """
    rows = adaptive_join(
        docs.select(doc_id(), _fingerprint()), _classes(docs, settings), ["fingerprint"]
    )
    return rows.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the smallest id from each cluster."""
    clusters = _classes(docs, settings)
    rows = adaptive_join(
        docs.select(row_as_struct(), doc_id(), _fingerprint()),
        clusters,
        ["fingerprint"],
    )
    singletons = rows.where(col("class_size").isNull())
    representatives = rows.where(
        col("is_first") & col("doc_id").eqNullSafe(col("class_id"))
    )
    return singletons.unionByName(
        representatives.dropDuplicates(["fingerprint"])
    ).select("doc.*")


def _fingerprint() -> Column:
    return unhex(md5(text_or_empty())).alias("fingerprint")


def _classes(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return ``fingerprint, class_id, class_size, is_first`` for texts in multi-row clusters."""
    ship_library(docs.sparkSession)
    with scratch(docs.sparkSession) as store:
        texts = store(
            docs.select(doc_id(), text_or_empty())
            .groupBy("text")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
            .select("*", _fingerprint(), octet_length("text").alias("n_bytes"))
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _cluster_similar_texts(
            store(_build_profiles(texts, settings, store)), settings.threshold, store
        )
        root_nodes = roots.select(col("root").alias("node"), "root").distinct()
        members = adaptive_join(
            texts.drop("text"), store(roots.unionByName(root_nodes)), ["node"]
        )
        members = members.where(col("root").isNotNull() | (col("copies") > 1))
        members = members.withColumn("root", coalesce("root", "node"))
        representative = F.min(
            struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "fingerprint")
        )
        cluster_stats = members.groupBy("root").agg(
            representative.alias("first"), F.sum("copies").alias("rows")
        )
        return keep(
            adaptive_join(members, store(cluster_stats), ["root"]).select(
                "fingerprint",
                col("first.doc_id").alias("class_id"),
                col("rows").alias("class_size"),
                (col("fingerprint") == col("first.fingerprint")).alias("is_first"),
            )
        )


def _build_profiles(
    texts: DataFrame, settings: NearDedupSettings, store: Store
) -> DataFrame:
    n_texts, n_bytes = texts.agg(count("*"), coalesce(F.sum("n_bytes"), lit(0))).first()
    texts_per_block = max(1, BLOCK_BYTES * n_texts // max(n_bytes, 1))
    block_id = expr(f"node div {texts_per_block}").alias("block")
    blocks = texts.select(block_id, "node", "fingerprint", "text")
    n_slices = 1 + n_bytes // TEXT_BYTES_PER_SLICE
    shared_shingles = store(
        find_shared_shingles(blocks, settings.shingle_words, n_slices)
    )

    def build_profile_table(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _profile_block(block, frequencies, n_texts, settings), _PROFILE
        )

    cogrouped = blocks.groupBy("block").cogroup(shared_shingles.groupBy("block"))
    return cogrouped.applyInArrow(build_profile_table, from_arrow_schema(_PROFILE))


def _profile_block(
    block: pa.Table, frequencies: pa.Table, n_texts: int, settings: NearDedupSettings
) -> list[dict]:
    """Compute shingle weights and LSH band keys for the block's texts that could have a match.

    Shingles unique to one text contribute to its total weight but never to an overlap. They are
    merged into a single element, which preserves all similarities. A text is skipped if its unique
    shingles carry too much weight for it to reach the threshold.
    """
    if not frequencies:
        return []
    sampler = WeightedMinHashSampler(
        settings.n_bands * settings.band_samples, settings.seed
    )
    shared_hashes = pa.array(flatten_column(frequencies["hashes"], np.uint64)[0])
    doc_freqs = np.append(flatten_column(frequencies["counts"], np.int64)[0], 1)
    idf = np.log(np.e + np.log(n_texts / doc_freqs))
    profiles = []
    for batch in slice_text_batches(
        block.combine_chunks().to_batches(), 2 * BLOCK_BYTES
    ):
        shingles, term_freqs, offsets = count_shingles(
            batch["text"], settings.shingle_words
        )
        idf_indices = (
            pc.index_in(shingles, shared_hashes)
            .fill_null(len(shared_hashes))
            .to_numpy()
        )
        weights = ((1 + np.log(term_freqs)) * idf[idf_indices]).astype(np.float32)
        is_shared = idf_indices < len(shared_hashes)
        row_indices = offsets_to_row_indices(offsets)
        total_weight = np.bincount(row_indices, weights, len(batch))
        shared_weight = np.bincount(row_indices, weights * is_shared, len(batch))
        for row in np.flatnonzero(
            shared_weight > (settings.threshold - _TOLERANCE) * total_weight
        ):
            shared_indices = offsets[row] + np.flatnonzero(
                is_shared[offsets[row] : offsets[row + 1]]
            )
            elements = shingles[shared_indices]
            element_weights = weights[shared_indices]
            if len(shared_indices) < offsets[row + 1] - offsets[row]:
                unique_element = mix64(
                    np.frombuffer(batch["fingerprint"][row].as_py(), np.uint64, 1)
                )
                elements = np.append(elements, unique_element)
                element_weights = np.append(
                    element_weights, total_weight[row] - shared_weight[row]
                )
            profiles.append(
                {
                    "node": batch["node"][row].as_py(),
                    "weight": total_weight[row],
                    "shared_weight": shared_weight[row],
                    "lightest": float(weights[shared_indices].min()),
                    "parity": _parity_bitmap(shingles[shared_indices]),
                    "shingles": shingles[shared_indices].tobytes(),
                    "weights": weights[shared_indices].tobytes(),
                    "bands": sampler.band_keys(
                        elements, element_weights, settings.n_bands
                    ),
                }
            )
    return profiles


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * _PARITY_WORDS
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(counts % 2).view(np.int64)


def _cluster_similar_texts(
    profiles: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return the connected components of all verified pairs that share an LSH bucket."""
    members = profiles.select(
        *_OUTLINE, "bands", posexplode("bands").alias("place", "band")
    )
    members = members.withColumn("earlier_bands", F.slice("bands", 1, "place")).drop(
        "bands"
    )
    centrality = struct(col("shared_weight") / col("weight"), -col("weight"), "node")
    centre = max_by(struct(*_OUTLINE), centrality)
    buckets = members.groupBy("band").agg(
        centre.alias("centre"), count("*").alias("count")
    )
    centres = store(buckets.where(col("count") > 1).select("band", "centre"))
    members = store(adaptive_join(members, centres, ["band"], "inner"))

    centre_pairs = members.where(col("node") != col("centre.node"))
    candidate_pairs = centre_pairs.where(_passes_overlap_bounds("centre", threshold))
    edges = _verify_pairs(
        _distinct_pairs(candidate_pairs, "centre"), profiles, threshold
    )
    roots = connected_components(store(edges), store)

    # Cross-cluster pairs have a text outside the bucket's largest cluster, so probe only with those.
    non_centres = map_to_roots(
        centre_pairs.withColumn("root", col("node")), "root", roots
    ).drop("centre")
    cluster_sizes = non_centres.groupBy("band", "root").count()
    largest_clusters = cluster_sizes.groupBy("band").agg(
        max_by("root", "count").alias("largest")
    )
    probes = adaptive_join(non_centres, store(largest_clusters), ["band"]).where(
        col("root") != col("largest")
    )
    partner = struct(*_OUTLINE, "root", "earlier_bands")
    partners = non_centres.select("band", partner.alias("partner"))
    is_canonical_order = (col("partner.root") == col("largest")) | (
        col("partner.root") < col("root")
    )
    is_first_shared_band = ~arrays_overlap("earlier_bands", "partner.earlier_bands")
    cross_pairs = lookup_join(probes, partners, ["band"], "inner")
    cross_pairs = cross_pairs.where(
        is_canonical_order
        & _passes_overlap_bounds("partner", threshold)
        & is_first_shared_band
    )
    edges = _verify_pairs(_distinct_pairs(cross_pairs, "partner"), profiles, threshold)
    return connected_components(store(edges), store, roots)


def _passes_overlap_bounds(partner_col: str, threshold: float) -> Column:
    """Check whether the upper bound on the overlap with ``partner_col`` still allows a match.

    Each differing parity bit implies a shared shingle (one found in multiple texts of the corpus)
    that occurs in only one text of the pair.
    """
    other = col(partner_col)
    hamming_distance = sum(
        bit_count(col("parity")[word].bitwiseXOR(other["parity"][word]))
        for word in range(_PARITY_WORDS)
    )
    shared_weights = (col("shared_weight"), other["shared_weight"])
    max_overlap = least(
        *shared_weights,
        (sum(shared_weights) - hamming_distance * least("lightest", other.lightest))
        / 2,
    )
    return _reaches(max_overlap, col("weight") + other["weight"], threshold)


def _distinct_pairs(df: DataFrame, partner_col: str) -> DataFrame:
    node_cols = ("node", f"{partner_col}.node")
    return df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("other")
    ).distinct()


def _verify_pairs(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    vectors = profiles.select("node", "weight", "shingles", "weights")
    other_vectors = vectors.toDF(
        "other", "other_weight", "other_shingles", "other_weights"
    )
    joined = lookup_join(
        lookup_join(pairs, vectors, ["node"], "inner"),
        other_vectors,
        ["other"],
        "inner",
    )
    overlap = arrow_udf(_compute_weighted_overlaps, "double")(
        *vectors.columns[2:], *other_vectors.columns[2:]
    )
    is_similar = _reaches(overlap, col("weight") + col("other_weight"), threshold)
    return joined.where(is_similar).select("node", "other")


def _reaches(overlap: Column, weights: Column, threshold: float) -> Column:
    """Check whether the weighted Jaccard similarity of two texts meets ``threshold``.

    ``overlap`` is the sum of their per-shingle minimum weights; ``weights`` is their combined total.
    """
    return overlap * (1 + threshold) >= weights * (threshold - _TOLERANCE)


def _compute_weighted_overlaps(
    shingles: pa.Array,
    weights: pa.Array,
    other_shingles: pa.Array,
    other_weights: pa.Array,
) -> pa.Array:
    def compute_overlap(row: int) -> float:
        hashes = (
            np.frombuffer(array[row].as_py(), np.uint64)
            for array in (shingles, other_shingles)
        )
        left, right = (
            np.frombuffer(array[row].as_py(), np.float32)
            for array in (weights, other_weights)
        )
        _, left_indices, right_indices = np.intersect1d(
            *hashes, assume_unique=True, return_indices=True
        )
        return np.minimum(left[left_indices], right[right_indices]).sum(
            dtype=np.float64
        )

    return pa.array(map(compute_overlap, range(len(shingles))), pa.float64())
