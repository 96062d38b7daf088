"""Sums over any number of weighted examples, and logistic regression from such sums."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillhouse.llm.logistic import (
    Features,
    minimise_loss,
    sigmoid,
    solve_conjugate_gradient,
)
from tillhouse.sources.scratch import materialize_with_totals

ENTRIES_TYPE = "array<struct<column: bigint, value: double>>"

# Memory goes by entries, so a block holds fewer examples if they have more entries than this, and more if fewer.
_ENTRIES_PER_EXAMPLE = 100


class Block(NamedTuple):
    """Some examples; `counts` tells for how many, or for what part of one, each stands."""

    features: Features
    labels: np.ndarray
    counts: np.ndarray


BlockAggregator = Callable[[Callable[[Block], np.ndarray]], np.ndarray]


@contextmanager
def in_blocks(examples: DataFrame, width: int, size: int) -> Iterator[BlockAggregator]:
    """A function that adds up a computation over all (`entries`, `label`, `weight`), in blocks with room for `size`.

    Examples with equal entries become one, with their mean label and total weight. A single block is collected, which
    saves a job for each sum. Several blocks stay on the executors.
    """
    merged = examples.groupBy("entries").agg(
        F.round(F.sum(col("label") * col("weight")) / F.sum("weight"), 9).alias(
            "label"
        ),
        F.round(F.sum("weight"), 9).alias("weight"),
    )
    placed = merged.withColumn("place", xxhash64("entries"))
    stored, totals = materialize_with_totals(placed, entries=F.sum(F.size("entries")))
    n_blocks = ceil((totals["entries"] or 0) / (size * _ENTRIES_PER_EXAMPLE))

    def arrays(table: pa.Table) -> list[np.ndarray]:
        table = table.sort_by([("place", "ascending"), ("weight", "ascending")])
        owners = pc.list_parent_indices(table["entries"])
        entries = pc.list_flatten(table["entries"])
        return [
            part.to_numpy()
            for part in (owners, *entries.flatten(), table["label"], table["weight"])
        ]

    def block(parts: list[np.ndarray]) -> Block:
        *entries, labels, counts = parts
        return Block(Features(*entries, (len(labels), width)), labels, counts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            yield pa.record_batch(
                {"parts": [pickle.dumps(arrays(pa.Table.from_batches(held)))]}
            )

    if n_blocks <= 1:
        only = block(arrays(stored.toArrow()))
        yield lambda compute: compute(only)
        return
    packed = stored.repartition(n_blocks, "place").mapInArrow(pack, "parts binary")
    blocks = packed.rdd.map(lambda row: pickle.loads(row.parts)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield lambda compute: blocks.map(
            lambda parts: compute(block(parts))
        ).treeReduce(add)
    finally:
        blocks.unpersist()


def fit_logistic_to_blocks(
    total: BlockAggregator, penalty: float, default: np.ndarray
) -> np.ndarray:
    """As `fit_logistic`, with the loss and its derivatives added up over the blocks."""

    def loss(weights: np.ndarray) -> float:
        def cross_entropy(block: Block) -> np.ndarray:
            log_odds = block.features.times(weights)
            return (
                block.counts * (np.logaddexp(0, log_odds) - block.labels * log_odds)
            ).sum()

        return total(cross_entropy) + penalty / 2 * ((weights - default) ** 2).sum()

    def newton_step(weights: np.ndarray) -> np.ndarray:
        def errors_and_variances(block: Block) -> tuple[np.ndarray, np.ndarray]:
            predicted = sigmoid(block.features.times(weights))
            return block.counts * (
                predicted - block.labels
            ), block.counts * predicted * (1 - predicted)

        def derivatives(block: Block) -> np.ndarray:
            errors, variances = errors_and_variances(block)
            squares = block.features._replace(values=block.features.values**2)
            return np.array(
                [
                    block.features.transposed_times(errors),
                    squares.transposed_times(variances),
                ]
            )

        def curvature(vector: np.ndarray) -> np.ndarray:
            def of_block(block: Block) -> np.ndarray:
                _, variances = errors_and_variances(block)
                return block.features.transposed_times(
                    variances * block.features.times(vector)
                )

            return total(of_block) + penalty * vector

        gradient, diagonal = total(derivatives)
        return solve_conjugate_gradient(
            curvature, diagonal + penalty, gradient + penalty * (weights - default)
        )

    return minimise_loss(loss, newton_step, default)
