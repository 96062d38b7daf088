"""Apply vectorised Python functions to the `text` column in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

import tillhouse

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tillhouse)

_SLICE_BYTES = 512 * 1024


def apply_text_udf(
    batch_fn: Callable[..., pa.Array],
    result_type: str,
    *resource_factories: Callable[[], object]
) -> Column:
    """Apply `batch_fn(texts, ...)` as an Arrow UDF returning one value per text; nulls are passed as empty strings.

    Each call receives about 512 KiB of complete texts, so its memory usage is independent of Spark's batch size.
    Each of `resource_factories` is called once per task to build an additional argument, such as a tokenizer.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resources = [factory() for factory in resource_factories]
        for texts in batches:
            for start, end in slice_bounds(texts):
                yield batch_fn(texts[start:end].fill_null(""), *resources)

    return arrow_udf(process_batches, result_type)(col("text").cast("string"))


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return `(start, end)` indices for slices of about 512 KiB, without splitting individual texts."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
    return pairwise([0, *split_indices, len(texts)])
