"""Near-duplicate search over 64-bit fingerprints using an inverted index on (byte position, byte value).

Fingerprints within Hamming distance `d` share at least `8 - d` bytes. The search scans the posting lists, counts the
bytes that each pair shares, drops pairs below that threshold, and checks the exact distance of the remaining pairs.

A global index would have only 2,048 posting lists, each growing with the corpus, so the index is sharded. In a
near-duplicate pair, one 32-bit half differs in at most `d // 2` bytes, so the pair matches on one of a few position
sets: for `d = 3`, one of the eight triples within a half. A shard contains the fingerprints with given values at one
such set and indexes their remaining bytes. Oversized shards are split into tiles, and each pair of tiles forms a
*cell*, which is processed by a single task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import get_shuffle_partitions

_FINGERPRINT_BYTES = 8
_MAX_PAIRS_PER_BATCH = 1_000_000
_CELL_COLUMNS = ["fixed", "values", "low_tile", "high_tile"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have a single column of distinct longs. Each task reduces its verified pairs to a spanning
    forest, so the edge count of a large near-duplicate cluster is roughly linear in its size rather than quadratic.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6 bits")
    sharded_df = fingerprints.toDF("fingerprint").withColumn(
        "fixed", explode(lit(_shard_masks(max_distance)))
    )
    sharded_df = sharded_df.withColumn(
        "values", col("fingerprint").bitwiseAND(col("fixed"))
    )
    sharded_df = sharded_df.withColumn("shard", xxhash64("fixed", "values"))

    tile_counts_df = sharded_df.groupBy(col("shard").alias("crowded")).agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    sharded_df = lookup_join(
        sharded_df, materialize(tile_counts_df.filter("tiles > 1")), "shard", "crowded"
    ).fillna(1, "tiles")
    sharded_df = sharded_df.withColumn("tile", pmod(xxhash64("fingerprint"), "tiles"))
    cells_df = sharded_df.withColumn(
        "other_tile", explode(sequence(lit(0), col("tiles") - 1))
    ).select(
        "fixed",
        "values",
        least("tile", "other_tile").alias("low_tile"),
        greatest("tile", "other_tile").alias("high_tile"),
        "fingerprint",
    )
    sorted_df = cells_df.repartition(
        get_shuffle_partitions(cells_df), *_CELL_COLUMNS
    ).sortWithinPartitions(*_CELL_COLUMNS)
    return sorted_df.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "one long, other long"
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Return a bitmask for each set of byte positions used as a shard key."""
    position_sets = (
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, 4 - max_distance // 2)
    )
    masks = (
        bytes(255 * (position in positions) for position in range(_FINGERPRINT_BYTES))
        for positions in position_sets
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for cell_ids, shard_masks, fingerprints in _iter_complete_cells(batches):
        roots = np.arange(len(cell_ids))
        for left, right, shared_bytes in _count_shared_bytes(
            cell_ids, shard_masks, fingerprints
        ):
            is_candidate = shared_bytes >= _FINGERPRINT_BYTES - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_components(roots, left[is_match], right[is_match])
        is_non_root = roots != np.arange(len(cell_ids))
        yield pa.record_batch(
            [fingerprints[is_non_root], fingerprints[roots[is_non_root]]],
            ["one", "other"],
        )


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (cell id, `fixed`, `fingerprint`) from sorted rows, buffering each batch's last cell until complete."""
    buffered = np.empty((len(_CELL_COLUMNS) + 1, 0), dtype=np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        cell_ids = np.concatenate([[0], np.cumsum(np.diff(rows[:-1]).any(axis=0))])
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield cell_ids[:last_cell_start], rows[0, :last_cell_start], rows[
            -1, :last_cell_start
        ]
        buffered = rows[:, last_cell_start:]
    yield np.zeros(buffered.shape[1], dtype=np.int64), buffered[0], buffered[-1]


def _count_shared_bytes(
    cell_ids: np.ndarray, shard_masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that share a posting list, with their shared byte counts, in batches of bounded size."""
    mask_bytes, byte_values = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
        for array in (shard_masks, fingerprints)
    )
    rows, positions = np.nonzero(mask_bytes == 0)
    posting_keys = (
        cell_ids[rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + byte_values[rows, positions]

    # Pair each posting with the later postings in its list. The stable sort keeps each list in row order.
    sort_order = np.argsort(posting_keys, kind="stable")
    candidate_starts = np.argsort(sort_order) + 1
    candidate_counts = (
        np.searchsorted(posting_keys[sort_order], posting_keys, side="right")
        - candidate_starts
    )

    batch_ids = (
        np.cumsum(np.bincount(rows, candidate_counts, len(cell_ids)))[rows]
        // _MAX_PAIRS_PER_BATCH
    )
    shard_key_lengths = np.count_nonzero(mask_bytes, axis=1)
    for start, end in pairwise([0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(rows)]):
        counts = candidate_counts[start:end]
        offsets = np.repeat(
            candidate_starts[start:end] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        pair_keys = (
            np.repeat(rows[start:end], counts) * len(cell_ids)
            + rows[sort_order[offsets]]
        )
        unique_pair_keys, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(unique_pair_keys, len(cell_ids))
        yield left, right, shard_key_lengths[left] + match_counts


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each row's root, the smallest row index in its connected component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
