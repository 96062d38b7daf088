"""Filter out toxic, low-quality, near-duplicate and contaminated documents, then tokenize the rest for training.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. Each stage is fitted
on and applied to only the output of the previous stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tillhouse.llm import byte_bpe
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from tillhouse.llm.queries import (
    RANK_FILE,
    read,
    materialize_measures,
    read_training_labels,
    vocabulary_path,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.session import build_session
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.scratch import (
    cleanup_scratch,
    released_afterwards,
    new_scratch_path,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    classifier = fit_quality_classifier(
        materialize_measures(docs), read_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, classifier)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode back to its text. Null text yields no tokens."""
    return byte_bpe.encode(docs, vocabulary_path(RANK_FILE), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the checkpoint directory and reading it back.

    Every stage handles untruncated texts of any length, nulls in any column and empty tables. Filters pass extra
    columns through unchanged, regardless of name. Duplicate rows are kept or dropped together until deduplication
    reduces them to one.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with released_afterwards():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
