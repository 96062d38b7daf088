"""Training examples for the toxicity model, deduplicated and weighted so that duplicates add no evidence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    md5,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.toxicity_voters import group_by_text
from tillhouse.llm.words import tokenize_whitespace
from tillhouse.operators.bloom import bloom_semi_join, bloom_anti_join
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_BANDS = 4
_HASHES_PER_BAND = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def deduplicate_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (`key`, `text`, `label`, `weight`) for each distinct text. Near duplicates share a weight of about 1.

    `label` is null if no copy of the text is labelled or if the labels conflict. Only texts that may be labelled or
    duplicated are shuffled.
    """
    keyed = documents.select(
        "doc_id", "text", unhex(md5(coalesce("text", lit("")))).alias("key")
    )
    hashes = materialize(
        keyed.select(
            "doc_id",
            "key",
            apply_text_udf(_minhash_bands, "array<bigint>").alias("bands"),
        )
    )
    with_labels = lookup_join(
        hashes, labels.toDF("labelled_id", "label"), "doc_id", "labelled_id"
    )
    consensus = when(F.min("label") == F.max("label"), F.min("label"))
    texts = materialize(
        with_labels.groupBy("key", "bands").agg(
            consensus.alias("label"), count("*").alias("copies")
        )
    )
    weighted = texts.join(_near_duplicate_weights(texts), "key", "left")
    is_labelled_or_duplicate = (
        isnotnull("label") | isnotnull("weight") | (col("copies") > 1)
    )
    metadata = materialize(
        weighted.filter(is_labelled_or_duplicate).select("key", "label", "weight")
    )

    df = keyed.drop("doc_id")
    key_hash = xxhash64("key")
    lookup_hashes = metadata.select(xxhash64("key"))
    candidates = (
        bloom_semi_join(df, key_hash, lookup_hashes)
        .dropDuplicates(["key"])
        .join(metadata, "key", "left")
    )
    unmatched = bloom_anti_join(df, key_hash, lookup_hashes)
    return (
        materialize(candidates)
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna(1.0, "weight")
    )


def _near_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Weight each text that shares an LSH bucket with others by the inverse size of its largest bucket."""
    bands = texts.select("key", explode("bands").alias("band"))
    bucket_sizes = materialize(
        bands.groupBy(col("band").alias("shared_band")).count().filter("count > 1")
    )
    with_sizes = lookup_join(bands, bucket_sizes, "band", "shared_band", "inner")
    return with_sizes.groupBy("key").agg((1 / F.max("count")).alias("weight"))


def _minhash_bands(texts: pa.Array) -> pa.Array:
    """Compute MinHash bands over each text's three-word shingles. Texts under three words get no bands."""

    def mix_bits(hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER

    words = tokenize_whitespace(texts)
    vocabulary_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary_bytes), np.uint64)[words.ids]
    in_same_text = words.owners[:-2] == words.owners[2:]
    shingle_hashes = (mix_bits(mix_bits(hashes[:-2]) + hashes[1:-1]) + hashes[2:])[
        in_same_text
    ]
    text_ids, starts = np.unique(words.owners[2:][in_same_text], return_index=True)
    bands = np.zeros((len(text_ids), _BANDS), np.uint64)
    for band in np.repeat(np.arange(_BANDS), _HASHES_PER_BAND):
        shingle_hashes = mix_bits(shingle_hashes)
        bands[:, band] += np.minimum.reduceat(shingle_hashes, starts)
    return group_by_text(
        np.repeat(text_ids, _BANDS), pa.array(bands.ravel().view(np.int64)), len(texts)
    )
