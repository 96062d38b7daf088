"""Run each operator over a full table in a directory containing `documents`, `labels`, `pages` and `benchmark`.

Each query returns one summary row per input row, for reports and comparisons. The operators themselves return the texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm import byte_bpe, quality_classifier, toxicity
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.quality_rules import fit_rules, apply_quality_rules
from tillhouse.llm.sharding import write_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.text_measures import with_measures
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_urls,
)
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import table_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SHARDS = 16
CONTEXT_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are used only for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def materialize_measures(documents: DataFrame) -> DataFrame:
    """Replace `text` with its measures and materialize the result, so fitting and scoring share one text scan."""
    return materialize(with_measures(documents).drop("text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, reporting the matching rule unless the model decided."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, fit_url_model(label_urls(pages, URL_RULES)), URL_RULES
    ).drop("url")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item and overlapping word count."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(documents, read(spark, data_dir, "benchmark"))
    return flagged.select(
        "doc_id",
        "contaminated",
        "benchmark_item",
        size("overlap_words").alias("n_overlap_words"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    documents = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality filter, and the rules it violates."""
    measures_df = materialize_measures(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = apply_quality_rules(measures_df, fit_rules(measures_df))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards of equal row count, then read back each document's shard and slot."""
    sharded = write_shards(
        read(spark, data_dir, "documents"), new_scratch_path(spark, "shards"), SHARDS
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    return count_tokens(
        read(spark, data_dir, "documents"), vocabulary_path(TOKENIZER_FILE)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices detected in each document."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", "notices"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's blended and per-view quality probabilities from the co-trained classifier."""
    measures_df = materialize_measures(read(spark, data_dir, "documents"))
    classifier = quality_classifier.fit_quality_classifier(
        measures_df, read_training_labels(spark, data_dir, "quality")
    )
    return quality_classifier.score_quality(measures_df, classifier).select(
        "doc_id",
        held_out().alias("held_out"),
        col("quality").alias("score"),
        (col("quality") >= quality_classifier.THRESHOLD).alias("kept"),
        "content_quality",
        "metadata_quality",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    encoded = byte_bpe.encode(
        read(spark, data_dir, "documents"), vocabulary_path(RANK_FILE), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
