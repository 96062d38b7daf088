"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    struct,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.byte_index import find_near_duplicate_edges
from tillhouse.llm.rows import pack_rows, unpack_rows, join_findings
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_SEED = 42
_CHUNK_BYTES = 256 * 1024
_WHITE_SPACE = re.compile(rb"\s|\Z")


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII whitespace, and
    only A-Z are lowercased. Every occurrence of a shingle counts. A text with fewer than `shingle_words` words forms a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (`doc_id`, `fingerprint`, `component_id`) for every row, ignoring other columns.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the minimum id in the
    connected component. Null and empty texts are linked like any other. The minimum ignores null ids, so it is null
    only if all ids in the group are. Duplicate rows are preserved, and empty input produces empty output.
    """
    fingerprints = materialize(
        documents.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    grouped = _with_group_representative(fingerprints, col("doc_id"), max_distance)
    return grouped.select("doc_id", "fingerprint", col("first").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving the input columns.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by a digest of the text. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    key = md5(concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text"))
    fingerprints = materialize(
        documents.select(
            "doc_id", key.alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    grouped = _with_group_representative(
        fingerprints,
        struct(isnull("doc_id").alias("no_id"), "doc_id", "key"),
        max_distance,
    )
    keys_to_drop = materialize(
        grouped.filter("key != first.key")
        .select(col("key").alias("text_key"))
        .distinct()
    )
    representatives = join_findings(pack_rows(documents, key=key), keys_to_drop).filter(
        isnull("text_key")
    )
    has_duplicate_keys = (
        not fingerprints.groupBy("key").count().filter("count > 1").isEmpty()
    )
    return unpack_rows(
        representatives.dropDuplicates(["key"])
        if has_duplicate_keys
        else representatives
    )


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Add `first`, the minimum `sort_key` in each row's group. Fingerprints are deduplicated before comparison."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy(col("fingerprint").alias("print")).agg(
            F.min(sort_key).alias("own"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints.select("print"), max_distance)
    )
    components = roots.union(roots.select("root", "root").distinct())
    members = distinct_fingerprints.join(
        components, col("print") == col("node"), "left"
    ).filter("copies > 1 OR root IS NOT NULL")
    members = materialize(
        members.select("print", "own", coalesce("root", "print").alias("root"))
    )
    representatives = members.groupBy(col("root").alias("group")).agg(
        F.min("own").alias("first")
    )
    assignments = materialize(
        lookup_join(members, representatives, "root", "group", "inner").select(
            "print", "first"
        )
    )
    return lookup_join(fingerprints, assignments, "fingerprint", "print").withColumn(
        "first", coalesce("first", sort_key)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), dtype=bool)
    for row_idx, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        bit_counts = np.zeros(64, dtype=np.int64)
        n_shingles = 0
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        majority_bits[row_idx] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's shingles in chunks to avoid holding all words of a long text in memory."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        end = _WHITE_SPACE.search(text, min(start + _CHUNK_BYTES, len(text))).start()
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        start = end
        has_full_shingle = has_full_shingle or len(words) >= shingle_words
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
