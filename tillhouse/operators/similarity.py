"""Find strings within a small edit distance while avoiding all-pairs comparison in large blocks.

When a string is split into six segments, `k` edits change at most `k` of them. Each way of omitting `k` segments yields
a signature, and only strings that share a signature are compared. There are no false negatives, and the signature count
is independent of string length. Based on partition-based similarity joins (Arasu et al., 2006; Li et al., 2011).

Many strings can share a signature, such as names with the same long surname. They differ only in the omitted segments,
so that remainder is recursively split into further signatures until the group is small or its members are almost
certain to match. The group's common prefix and suffix are stripped first, which preserves edit distances.

Signatures expand each string into dozens or hundreds of shuffled rows, whereas most pairs within a task can be rejected
with one bitmask comparison. They are therefore generated only when block size far exceeds the signatures per string.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_xor,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    pmod,
    reverse,
    split,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.text import json_literal
from tillhouse.operators.joins import lookup_join_on_columns, tiled_join
from tillhouse.sources.scratch import materialize, materialize_with_totals
from tillhouse.sources.sizing import get_shuffle_partitions

MAX_EDITS = 2
SMALL_GROUP = 32
_SEGMENTS = 6

# Rejecting this many pairs within a task is cheaper than shuffling and materializing one signature.
_PAIRS_PER_SIGNATURE = 16


class _DeletionPattern(NamedTuple):
    """The segments to omit from a string that is `longer_by` characters longer than the other string in its pair.

    Segments are defined on the other string. `shifts` holds the offset the edits apply to each of the seven boundaries.
    """

    longer_by: int
    is_gap: tuple[bool, ...]
    shifts: tuple[int, ...]


def find_similar_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    max_group_size: int | None = None,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Return every (blocking keys, text_a, text_b, distance) with text_a < text_b within `max_edits` code point edits.

    `df` must contain distinct, non-null rows of `block_keys` and `text`. `max_group_size` does not affect the result.
    """
    distance = levenshtein("text_a", "text_b", max_edits)
    candidates_df = generate_candidate_pairs(
        df, block_keys, max_group_size, max_edits
    ).filter(col("unshared") <= 2 * max_edits)
    return (
        candidates_df.drop("unshared")
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    max_group_size: int | None = None,
    max_edits: int = MAX_EDITS,
) -> DataFrame:
    """Return the candidate pairs that `find_similar_pairs` compares, with one row per shared signature.

    `unshared` is a lower bound on the number of bigrams present in one string but missing from the other.

    For groups of up to `max_group_size` strings, enumerating pairs is cheaper than generating signatures. By default
    the limit is derived from the signature count for whole blocks, and is `SMALL_GROUP` for groups sharing a signature.
    """
    if not 0 < max_edits <= _SEGMENTS // 2:
        raise ValueError(f"max_edits must be between 1 and {_SEGMENTS // 2}")
    group_keys = [*block_keys, "signature"]
    limit = (
        _PAIRS_PER_SIGNATURE * len(_generate_deletion_patterns(max_edits))
        if max_group_size is None
        else max_group_size
    )
    signatures_df = df.select(
        *block_keys, "text", _bigram_bitmask(col("text")).alias("bigrams")
    ).withColumns(
        {
            "signature": lit(0),
            "rest": col("text"),
            "is_own": lit(True),
            "longer_by": lit(None).cast("int"),
        }
    )
    candidate_dfs = []
    while True:
        stats_df = signatures_df.groupBy(group_keys).agg(
            count("*").alias("size"),
            count_if("is_own").alias("owners"),
            F.max(when(col("is_own"), F.length("rest"))).alias("rest_length"),
        )
        is_oversized = (col("owners") > limit) & (col("rest_length") > max_edits)
        groups_df = materialize(
            stats_df.filter("size > 1 AND owners > 0").select(
                *group_keys, "size", is_oversized.alias("crowded")
            )
        )
        members_df, metrics = materialize_with_totals(
            lookup_join_on_columns(signatures_df, groups_df, group_keys),
            crowded=count_if("crowded"),
        )
        candidate_dfs.append(
            _join_on_signature(members_df.filter("NOT crowded"), block_keys)
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.union, candidate_dfs)
        signatures_df = _explode_signatures(
            materialize(
                _strip_common_affixes(members_df.filter("crowded"), block_keys)
            ),
            block_keys,
            max_edits,
        )
        limit = SMALL_GROUP if max_group_size is None else max_group_size


def _bigram_bitmask(text: Column) -> Column:
    """Hash each character bigram to one bit of a 64-bit mask. A single edit clears at most two bits."""

    def hash_bigram(char: Column, next_char: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(char, next_char), lit(64))
        )

    chars = split(text, "")
    bits = zip_with(chars, F.slice(chars, 2, F.length(text)), hash_bigram)
    return aggregate(bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))


def _join_on_signature(
    signatures_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Pair each string whose signature is unshifted with every other string that has the signature, shifted or not."""
    group_keys = [*block_keys, "signature"]
    members_df = signatures_df.select(*group_keys, "size", "text", "bigrams", "is_own")
    unshifted_df = (
        members_df.filter("is_own")
        .drop("is_own")
        .withColumnsRenamed({"text": "owner", "bigrams": "owned"})
    )
    pairs_df = tiled_join(members_df, unshifted_df, group_keys, "size").filter(
        "owner < text OR (owner > text AND NOT is_own)"
    )
    return pairs_df.select(
        *block_keys,
        least("owner", "text").alias("text_a"),
        greatest("owner", "text").alias("text_b"),
        expr(
            "greatest(bit_count(bigrams & ~owned), bit_count(owned & ~bigrams))"
        ).alias("unshared"),
    )


def _strip_common_affixes(
    signatures_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Strip each group's common prefix and suffix from `rest`, and merge groups that contain the same strings."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        matches = zip_with(
            min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
        )
        return least(
            array_position(array_append(matches, False), False) - 1,
            F.min(F.length(text)),
        ).cast("int")

    group_keys = [*block_keys, "signature"]
    rest = col("rest")
    affixes_df = signatures_df.groupBy(group_keys).agg(
        common_prefix_length(rest).alias("head"),
        least(
            common_prefix_length(reverse(rest)),
            F.min(F.length(rest)) - common_prefix_length(rest),
        ).alias("tail"),
        bit_xor(xxhash64("text")).alias("members"),
    )
    stripped = rest.substr(col("head") + 1, F.length(rest) - col("head") - col("tail"))
    stripped_df = lookup_join_on_columns(
        signatures_df, materialize(affixes_df), group_keys
    ).withColumns({"rest": stripped, "signature": col("members")})
    return stripped_df.select(
        *block_keys, "text", "bigrams", "signature", "rest", "is_own", "longer_by"
    ).distinct()


def _generate_deletion_patterns(max_edits: int) -> list[_DeletionPattern]:
    """List patterns where each gap may shrink or grow by one character. Boundaries between adjacent gaps are ignored."""
    patterns = set()
    for gaps, deltas in product(
        combinations(range(_SEGMENTS), max_edits), product((-1, 0, 1), repeat=max_edits)
    ):
        shifts, delta_by_gap = [0], dict(zip(gaps, deltas))
        for bound in range(1, _SEGMENTS + 1):
            shifts.append(
                shifts[-1]
                if bound in gaps
                else sum(delta_by_gap.get(i, 0) for i in range(bound))
            )
        patterns.add(
            _DeletionPattern(
                sum(deltas), tuple(i in gaps for i in range(_SEGMENTS)), tuple(shifts)
            )
        )
    return sorted(pattern for pattern in patterns if pattern.longer_by >= 0)


def _explode_signatures(
    signatures_df: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Emit one row per deletion pattern of each row's `rest`, chaining the new signature onto the previous one."""
    pattern_dicts = [
        pattern._asdict() for pattern in _generate_deletion_patterns(max_edits)
    ]
    patterns = json_literal(
        pattern_dicts,
        "array<struct<longer_by: int, is_gap: array<boolean>, shifts: array<int>>>",
    )
    pattern, rest = col("cut"), col("rest")
    length = F.length(rest) - pattern["longer_by"]
    is_applicable = (length >= 0) & (
        isnull("longer_by") | (col("longer_by") == pattern["longer_by"])
    )
    bounds = [
        (length * bound / _SEGMENTS).cast("int") + pattern["shifts"][bound]
        for bound in range(_SEGMENTS + 1)
    ]
    # Clamp the boundaries, because a run of gaps that shrinks can end before its interior boundaries.
    clamped_bounds = array(
        [least(*bounds[bound:], F.length(rest)) for bound in range(_SEGMENTS + 1)]
    )
    partitioned_df = signatures_df.repartition(
        get_shuffle_partitions(signatures_df), "text"
    )
    exploded_df = (
        partitioned_df.withColumn("cut", explode(patterns))
        .filter(is_applicable)
        .withColumn("bounds", clamped_bounds)
        .filter("bounds[0] = 0")
    )

    def extract_segments(is_gap: bool) -> list[Column]:
        starts = col("bounds")
        segments = (
            rest.substr(starts[i] + 1, starts[i + 1] - starts[i])
            for i in range(_SEGMENTS)
        )
        return [
            when(pattern["is_gap"][i] == is_gap, segment)
            for i, segment in enumerate(segments)
        ]

    return exploded_df.select(
        *block_keys,
        "text",
        "bigrams",
        xxhash64(
            "signature", length, pattern["is_gap"], *extract_segments(is_gap=False)
        ).alias("signature"),
        concat_ws("", *extract_segments(is_gap=True)).alias("rest"),
        (col("is_own") & (pattern["shifts"] == lit([0] * (_SEGMENTS + 1)))).alias(
            "is_own"
        ),
        pattern["longer_by"].alias("longer_by"),
    )
