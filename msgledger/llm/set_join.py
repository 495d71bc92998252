"""An exact Jaccard similarity self-join that finds sets similar to an earlier set.

Tokens are sorted by ascending frequency, and two sets are candidates only if their prefixes share
a token. Length, positional and bitmap filters run inside that join, followed by a count filter.
The remaining pairs are verified on the full sets (Xiao et al., 2008; Wang et al., 2012; Sandes
et al., 2020). Each filter uses an upper bound on the overlap, so there are no false negatives.

A group of near duplicates would produce a quadratic number of pairs. To avoid this, sets are first
compared with a few group representatives, and any set with an earlier match skips the full search.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from msgledger.functions.columns import array_literal, bind_once
from msgledger.llm.runtime import Store
from msgledger.operators.partitioning import broadcast_if_small, lookup_join

# These two columns form a 128-bit composite key for a set.
SET_KEY = ("set_hash", "parity")

FREQUENCY_HASH_BITS = range(12, 22)
MIN_GROUP_SIZE = 6

# A token's sort key packs its frequency level above a 55-bit hash. Prefixes keep the low 31 bits.
_LEVELS_PER_DOUBLING = 2
_HASH_BITS = 55
_PREFIX_MASK = (1 << 31) - 1
# One bitmap filters large sets poorly, so they get a second one and need more prefix matches.
_SECOND_BITMAP_MIN_SIZE = 64
_TOKENS_PER_EXTRA_MATCH = 64

_PAIR_ORDER_CONDITION = "era >= other_era AND id <> other_id"


@dataclass(frozen=True, eq=False)
class Rarity:
    """Log-scale token frequency levels, stored in an array of ``2 ** bits`` hash buckets.

    The array is a scalar subquery whose size is bounded regardless of the number of tokens. Hash
    collisions overestimate frequencies. This can add candidates but never changes the result,
    because any fixed token ordering is valid.
    """

    levels: Column
    bits: int

    @classmethod
    def count(cls, occurrences: DataFrame, expected_tokens: int) -> "Rarity":
        """Compute frequency levels from all values in the ``token`` column."""
        bits = min(
            max(expected_tokens.bit_length(), FREQUENCY_HASH_BITS[0]),
            FREQUENCY_HASH_BITS[-1],
        )
        buckets = occurrences.select(_hash_bucket(col("token"), bits).alias("id"))
        counts = (
            buckets.unionByName(occurrences.sparkSession.range(1 << bits))
            .groupBy("id")
            .count()
        )
        level = floor(log2("count") * _LEVELS_PER_DOUBLING)
        entries = sort_array(collect_list(col("id") * 128 + level))
        levels = transform(entries, lambda entry: shiftleft(entry % 128, _HASH_BITS))
        return cls(counts.agg(levels).scalar(), bits)

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``keys``, their distinct sort keys in ascending frequency order."""

        def build_sort_keys(levels: Column) -> Column:
            def to_sort_key(token: Column) -> Column:
                token_hash = shiftrightunsigned(xxhash64(token), 64 - _HASH_BITS)
                # The key is never null; coalesce marks it non-nullable so Spark can sort unboxed values.
                return coalesce(
                    levels[_hash_bucket(token, self.bits)].bitwiseOR(token_hash), lit(0)
                )

            return transform("tokens", to_sort_key)

        # Spark inlines the levels array at its only reference, so it is not copied into every row.
        sorted_keys = sort_array(
            array_distinct(bind_once(col("levels"), build_sort_keys))
        )
        keyed_df = df.withColumn("levels", self.levels).withColumn("keys", sorted_keys)
        return keyed_df.drop("levels", "tokens")


@dataclass(frozen=True)
class SetJoin:
    """A set similarity join whose threshold is stored as a fraction to keep comparisons exact."""

    threshold: Fraction

    @classmethod
    def at(cls, threshold: float) -> "SetJoin":
        if not 0.1 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.1 and 1")
        return cls(Fraction(threshold).limit_denominator(1_000_000))

    def signatures(self, df: DataFrame, frequencies: Rarity) -> DataFrame:
        """Replace the ``tokens`` array with its set signature: hash, size, bitmaps and prefix."""
        size = F.size("keys").cast("long")
        numerator, denominator = self.threshold.as_integer_ratio()
        max_mismatches = _int_div(size * (denominator - numerator), denominator)
        prefix = F.slice(
            "keys", 1, (max_mismatches + _min_required_matches(size)).cast("int")
        )
        signature = {
            "set_hash": xxhash64("keys"),
            "size": size,
            "parity": _parity_bitmap(range(128)),
            "upper_parity": when(
                size >= _SECOND_BITMAP_MIN_SIZE, _parity_bitmap(range(64, 128))
            ),
            "prefix": transform(
                prefix, lambda key: key.bitwiseAND(_PREFIX_MASK).cast("int")
            ),
        }
        return frequencies.with_keys(df).withColumns(signature).drop("keys")

    def later_matches(
        self,
        sets: DataFrame,
        load_tokens: Callable[[DataFrame], DataFrame],
        store: Store,
    ) -> DataFrame:
        """Return ``id, place`` for every set that is similar to a set with an earlier ``place``.

        ``sets`` holds the signatures of distinct, non-empty sets, each with an ``id``, a duplicate
        count (``copies``) and an ``era`` that is non-decreasing in ``place``. ``load_tokens`` maps
        a materialized DataFrame of ids to ``id, place, tokens``.
        """

        def verify_and_select_later(pairs: DataFrame) -> DataFrame:
            pairs = store(pairs)
            ids = pairs.select(explode(array("id", "other_id")).alias("id")).distinct()
            tokens = load_tokens(store(ids))
            joined = lookup_join(pairs, tokens, ["id"], "inner")
            joined = lookup_join(
                joined, _with_other_prefix(tokens), ["other_id"], "inner"
            )
            overlap = F.size(array_intersect("tokens", "other_tokens")).cast("long")
            total_size = F.size("tokens").cast("long") + F.size("other_tokens")
            other = struct(
                col("other_place").alias("place"), col("other_id").alias("id")
            )
            later = greatest(struct("place", "id"), other).alias("later")
            return (
                joined.filter(self._reaches(overlap, total_size))
                .select(later)
                .select("later.*")
            )

        representatives = store(
            _build_postings(
                join_by_id(
                    sets, store(_select_group_representatives(sets)), "left_semi"
                )
            )
        )
        matched = store(
            verify_and_select_later(
                self._pairs_with_leaders(sets, representatives)
            ).distinct()
        )

        unmatched = join_by_id(sets, matched.select("id"), "left_anti")
        matched_postings = store(
            _build_postings(join_by_id(sets, matched.select("id"), "left_semi"))
        )
        pairs = self._pairs_among(unmatched).unionByName(
            self._pairs_back_to(unmatched, matched_postings)
        )
        return matched.unionByName(verify_and_select_later(pairs).distinct())

    def _pairs_with_leaders(
        self, sets: DataFrame, representatives: DataFrame
    ) -> DataFrame:
        """Probe representatives with only the last prefix token; misses go on to the full search."""
        probes = sets.withColumn("token", element_at("prefix", -1))
        conditions = [*self._whole_set_filters(), expr(_PAIR_ORDER_CONDITION)]
        return probes.join(
            _with_other_prefix(broadcast_if_small(representatives)), conditions
        ).select("id", "other_id")

    def _pairs_among(self, sets: DataFrame) -> DataFrame:
        """Self-join ``sets``. Each probes for smaller sets, so the indexed prefix can be shorter."""
        postings = _build_postings(sets)
        size = col("size")
        max_overlap = _min_required_matches(size) - 1 + size - col("position")
        is_larger = expr("size > other_size OR (size = other_size AND id > other_id)")
        return self._candidates(
            postings, postings.filter(self._reaches(max_overlap, 2 * size)), is_larger
        )

    def _pairs_back_to(self, sets: DataFrame, stored_postings: DataFrame) -> DataFrame:
        other_postings = broadcast_if_small(stored_postings)
        return self._candidates(
            _build_postings(sets), other_postings, expr(_PAIR_ORDER_CONDITION)
        )

    def _whole_set_filters(self) -> list[Column]:
        """Return the join conditions: token equality, then the bitmap and length filters."""
        total_size = col("size") + col("other_size")
        parity_xor = col("parity").bitwiseXOR(col("other_parity"))
        upper_xor = coalesce(
            col("upper_parity").bitwiseXOR(col("other_upper_parity")), lit(0)
        )
        hamming_distance = bit_count(upper_xor) + bit_count(
            parity_xor.bitwiseXOR(upper_xor)
        )
        return [
            col("token") == col("other_token"),
            self._reaches(total_size - hamming_distance, 2 * total_size),
            self._reaches(least("size", "other_size"), total_size),
        ]

    def _candidates(
        self, postings: DataFrame, other_postings: DataFrame, pair_filter: Column
    ) -> DataFrame:
        """Return the distinct ``id, other_id`` pairs that pass ``pair_filter`` and all other filters."""
        size = col("size")
        other_size = col("other_size")
        min_matches = _min_required_matches(least(size, other_size))
        remaining_tokens = least(
            size - col("position"), other_size - col("other_position")
        )
        positional_filter = self._reaches(
            min_matches - 1 + remaining_tokens, size + other_size
        )
        conditions = [*self._whole_set_filters(), positional_filter, pair_filter]
        return (
            postings.join(_with_other_prefix(other_postings), conditions)
            .groupBy("id", "other_id", min_matches.alias("needed"))
            .count()
            .filter(col("count") >= col("needed"))
            .select("id", "other_id")
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator


def join_by_id(sets: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Join a materialized ``table`` on ``id``. Ids are unique and non-null, so an equi-join suffices."""
    return sets.join(broadcast_if_small(table), "id", how)


def _select_group_representatives(sets: DataFrame) -> DataFrame:
    """Select the earliest and most duplicated set per large group, keyed on the last two prefix tokens."""
    group_key = xxhash64(*(try_element_at("prefix", lit(-offset)) for offset in (1, 2)))
    most_duplicated_id = when(F.max("copies") > 1, max_by("id", "copies"))
    ids = array_compact(array(min_by("id", "era"), most_duplicated_id))
    groups = sets.groupBy(group_key).agg(
        when(F.count("*") >= MIN_GROUP_SIZE, ids).alias("ids")
    )
    return groups.select(explode("ids").alias("id"))


def _hash_bucket(token: Column, bits: int) -> Column:
    return F.hash(token).bitwiseAND((1 << bits) - 1)


def _build_postings(sets: DataFrame) -> DataFrame:
    entries = posexplode("prefix").alias("position", "token")
    return sets.select("id", "era", "size", "parity", "upper_parity", entries)


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _parity_bitmap(buckets: range) -> Column:
    """Build a 64-bit parity bitmap over a subset of 128 hash buckets. Each token in them flips a bit."""
    signed_bits = [1 << bit for bit in range(63)] + [-1 << 63]
    masks = array_literal(
        [signed_bits[n % 64] * (n in buckets) for n in range(128)], "array<long>"
    )
    return aggregate(
        "keys",
        lit(0).cast("long"),
        lambda acc, key: acc.bitwiseXOR(masks[key.bitwiseAND(127)]),
    )


def _min_required_matches(size: Column) -> Column:
    return 1 + _int_div(size, _TOKENS_PER_EXTRA_MATCH)


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
