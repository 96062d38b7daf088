"""Pre-filter a large table before a shuffle, using a Bloom filter built from column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter is capped at 2 ** 22 64-bit words regardless of the number of values; all-zero words are not stored.
_ADDRESS_BITS = 22


def bloom_semi_join(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> DataFrame:
    """Return the rows whose 64-bit `key_hash` is in the single column of `lookup_hashes`, plus some false positives.

    `df` is not shuffled. The false positive rate is 1 in 10,000 for a filter of a million values and 1 in 30 for
    30 million values, so follow this with an exact comparison.
    """
    return _bloom_join(df, key_hash, lookup_hashes, "left_semi")


def bloom_anti_join(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return _bloom_join(df, key_hash, lookup_hashes, "left_anti")


def _bloom_join(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame, how: str
) -> DataFrame:
    by_word = lookup_hashes.toDF("value").groupBy(
        _word_address(col("value")).alias("_address")
    )
    bloom_filter = by_word.agg(bit_or(_bit_mask(col("value"))).alias("_bits"))
    mask = _bit_mask(key_hash)
    might_contain = (_word_address(key_hash) == col("_address")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def _word_address(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - _ADDRESS_BITS)


def _bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask from three bit positions taken from the lowest 18 bits of the hash."""
    first, second, third = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    return first.bitwiseOR(second).bitwiseOR(third)
