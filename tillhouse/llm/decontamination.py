"""Benchmark contamination detection in training text, using spaced seeds to tolerate word substitutions.

A mask such as `###.#` hashes the words at each `#` and ignores the others (Ma, Tromp and Li, "PatternHunter", 2002).
Documents and benchmark items are joined on these seeds, and the context of each hit is then verified word by word.
The masks form a lossless family (Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration", 2005): wherever the
substitutions occur in a window, at least one mask avoids them all. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    getbit,
    isnotnull,
    least,
    lit,
    lower,
    md5,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.rows import pack_rows, unpack_rows, join_findings
from tillhouse.operators.bloom import bloom_semi_join
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.sources.scratch import materialize


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, symbol in enumerate(mask) if symbol == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks that must detect every overlap: `window` aligned words with at most `substitutions` mismatches."""

    masks: tuple[str, ...] = ("#######", "###.#.###", "###.#....###")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError(
                "a window has at most 31 words, and more words than substitutions"
            )
        if any(
            set(mask) - set("#.") or mask != mask.strip(".") or not mask
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of '#' and '.', and begins and ends with '#'"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def long_masks(self) -> list[int]:
        """Return a bitmask for every minimal set of matching words that forms an overlap around a seed.

        Bit `reach` is the seed's first word. The masks cover each window minus its substitutions, as well as items
        too short for that, which are aligned to start at the seed.
        """
        position_sets = set()
        for mask in self.masks:
            seed_positions = {self.reach + offset for offset in _mask_offsets(mask)}
            for start in range(self.reach + len(mask) - self.window, self.reach + 1):
                window = frozenset(range(start, start + self.window))
                position_sets.update(
                    window - set(mismatches)
                    for mismatches in combinations(
                        window - seed_positions, self.substitutions
                    )
                )
            for length in range(len(mask), self.window - self.substitutions):
                position_sets.add(frozenset(range(self.reach, self.reach + length)))
        return sorted(sum(1 << pos for pos in positions) for positions in position_sets)


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a `contaminated` flag marking documents that overlap an item in `benchmark` (`item_id`, `text`).

    `overlap_words` lists the zero-based positions of document words that match an item within an overlap, and
    `benchmark_item` is the smallest matching item id. Words are case-insensitive runs of letters and digits. A position
    outside either text counts as a substitution. Items too short to match this way must appear in full, and items
    shorter than every mask (7 words by default) are ignored as common phrases.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Texts are never truncated. The result
    depends only on the text, so null ids and duplicate rows are allowed. Empty input gives empty output. Other columns
    are preserved unless they share a name with an output column.

    Seeds are pruned during the scan with a Bloom filter of the benchmark, then deduplicated across identical texts.
    Subsequent joins broadcast inputs that are small enough and otherwise salt hot keys. Each hit is verified against a
    bounded number of passages, regardless of how many items share its seed.
    """
    index_df = materialize(_build_benchmark_index(benchmark, seeds))
    text_key = md5("text")
    document_seeds_df = _explode_seeds(
        documents.select(text_key.alias("text_key"), _word_hashes()), seeds
    )
    hits = bloom_semi_join(document_seeds_df, col("seed"), index_df.select("item_seed"))
    hits = materialize(
        hits.select(
            "text_key", "position", "seed", _context_words(seeds).alias("context")
        ).distinct()
    )
    overlaps_df = materialize(_overlaps(_join_candidates(hits, index_df, seeds), seeds))
    return unpack_rows(
        join_findings(pack_rows(documents, key=text_key), overlaps_df),
        contaminated=isnotnull("text_key"),
        benchmark_item=col("item_id"),
        overlap_words=coalesce("overlap_words", array()),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by `flag_contamination`, returning exactly the input columns."""
    flagged_df = flag_contamination(
        pack_rows(documents, text=col("text")), benchmark, seeds
    )
    return unpack_rows(flagged_df.filter(~col("contaminated")))


def _word_hashes() -> Column:
    """Hash each case-folded word. ß is normalised to ss because its uppercase form is SS."""
    casefolded = replace(lower(coalesce("text", lit(""))), lit("ß"), lit("ss"))
    words = regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _word_at(offset: int) -> Column:
    return get("words", col("position") + offset)


def _explode_seeds(words_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode `words` into one row per `position` and mask that fits there, with the resulting `seed` hash."""
    positions_df = words_df.withColumn(
        "position", explode(sequence(lit(0), size("words")))
    )
    seed_hashes = [
        when(
            isnotnull(_word_at(len(mask) - 1)),
            xxhash64(lit(mask_idx), *map(_word_at, _mask_offsets(mask))),
        )
        for mask_idx, mask in enumerate(seeds.masks)
    ]
    return positions_df.withColumn("seed", explode(array(seed_hashes))).filter(
        isnotnull("seed")
    )


def _context_words(seeds: SpacedSeeds) -> Column:
    """Return the words of all windows that can contain a seed at `position`, null-padded outside the text."""
    return array([_word_at(offset) for offset in range(-seeds.reach, seeds.window)])


def _build_benchmark_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Index the benchmark by seed, deduplicating passages shared across items, such as instructions."""
    grouped = _explode_seeds(
        benchmark.select("item_id", _word_hashes()), seeds
    ).groupBy(
        col("seed").alias("item_seed"),
        _context_words(seeds).alias("item_context"),
        least(size("words"), lit(seeds.window - seeds.substitutions)).alias("needed"),
    )
    return grouped.agg(F.min("item_id").alias("item_id"))


def _join_candidates(
    hits: DataFrame, index_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join each hit to the candidate benchmark passages it must be verified against.

    Boilerplate that continues differently in every item would join all its hits to all those items. To limit this
    fan-out, a hot seed (one with more passages than there are long masks) is replaced on both sides by one seed per
    long mask. Passages that are equal under a long mask are deduplicated, which does not change the overlaps found.
    """
    masks = seeds.long_masks()
    passage_counts_df = index_df.groupBy("item_seed").count()
    hot_seeds_df = materialize(
        passage_counts_df.filter(col("count") > len(masks)).withColumn(
            "seed", col("item_seed")
        )
    )
    if hot_seeds_df.isEmpty():
        return lookup_join(hits, index_df, "seed", "item_seed", "inner")

    masked_index = _apply_masks(
        semi_join(index_df, hot_seeds_df, "item_seed"),
        "item_seed",
        "item_context",
        masks,
    )
    masked_index = masked_index.filter(bit_count("mask") == col("needed")).groupBy(
        "item_seed", "item_context", "needed"
    )
    masked_index = materialize(masked_index.agg(F.min("item_id").alias("item_id")))
    masked_hits = _apply_masks(
        semi_join(hits, hot_seeds_df, "seed"), "seed", "context", masks
    ).drop("mask")
    masked_hits = bloom_semi_join(
        masked_hits, col("seed"), masked_index.select("item_seed")
    )
    hits = materialize(anti_join(hits, hot_seeds_df, "seed").unionByName(masked_hits))
    index_df = materialize(
        anti_join(index_df, hot_seeds_df, "item_seed").unionByName(masked_index)
    )
    return lookup_join(hits, index_df, "seed", "item_seed", "inner")


def _apply_masks(
    rows: DataFrame, seed: str, context_col: str, masks: list[int]
) -> DataFrame:
    """Explode into one row per `mask` that fits within the text, masking the context and rehashing the seed with it."""
    positions = range(max(masks).bit_length())
    non_null_bits = sum(
        when(isnotnull(col(context_col)[pos]), 1 << pos).otherwise(0).cast("long")
        for pos in positions
    )
    exploded_df = rows.withColumn("present", non_null_bits).withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    )
    exploded_df = exploded_df.filter("mask & present = mask").drop("present")
    masked_context = transform(
        context_col, lambda word, pos: when(getbit("mask", pos) == 1, word)
    )
    return exploded_df.withColumn(context_col, masked_context).withColumn(
        seed, xxhash64(seed, "mask", context_col)
    )


def _overlaps(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each text's matching word positions within verified windows. Mask bit `i` represents context word `i`."""
    context_positions = range(seeds.reach + seeds.window)
    match_bits = sum(
        when(col("context")[pos] == col("item_context")[pos], 1 << pos)
        .otherwise(0)
        .cast("long")
        for pos in context_positions
    )
    windows = [
        col("agreeing").bitwiseAND(((1 << seeds.window) - 1) << start)
        for start in range(seeds.reach + 1)
    ]
    verified_windows = [
        when(bit_count(window) >= col("needed"), window).otherwise(0)
        for window in windows
    ]
    verified_bits = reduce(lambda acc, window: acc.bitwiseOR(window), verified_windows)
    matches_df = hits.withColumn("agreeing", match_bits).withColumn(
        "verified", verified_bits
    )
    per_position_df = matches_df.groupBy("text_key", "position").agg(
        bit_or("verified").alias("verified"),
        F.min(when(col("verified") > 0, col("item_id"))).alias("item_id"),
    )
    verified_positions = F.filter(
        lit(list(context_positions)), lambda pos: getbit("verified", pos) == 1
    )
    word_positions = transform(
        verified_positions, lambda pos: col("position") - seeds.reach + pos
    )
    return (
        per_position_df.filter("verified > 0")
        .groupBy("text_key")
        .agg(
            F.min("item_id").alias("item_id"),
            sort_array(array_distinct(flatten(collect_list(word_positions)))).alias(
                "overlap_words"
            ),
        )
    )
