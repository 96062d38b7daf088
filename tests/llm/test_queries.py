"""Test the named corpus queries on the sample tables, and the pipeline on a corpus with known defects."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    junk,
    create_edge_case_documents,
    prose,
    insert_words,
)
from tests.llm.test_tokens import library_encoding
from tests.tables import create_df
from tillhouse.llm import queries
from tillhouse.sources.scratch import materialize

LEADING_COLUMNS = {
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.benchmark_overlaps: "doc_id bigint, contaminated boolean",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_rule_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.shard_assignments: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.license_notices: "doc_id bigint, license string, dice double",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, kept boolean",
    queries.token_round_trips: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def write_corpus(spark, output_dir, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        tables.get(name, create_df(spark, schema, [])).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def run_queries_concurrently(spark, data_dir, query_fns) -> dict:
    with ThreadPoolExecutor(6) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: materialize(query(spark, data_dir)), query_fns),
            )
        )


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    return run_queries_concurrently(spark, medium_dir, LEADING_COLUMNS)


@pytest.fixture(scope="module")
def with_inputs(results, medium_dir):
    """Return a function that joins a query's result to each document's text and labels."""
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    inputs_pdf = docs_pdf.merge(
        labels_pdf.rename(columns={"quality": "good"}), how="left"
    )
    return (
        lambda query: results[query]
        .toPandas()
        .merge(inputs_pdf, on="doc_id", how="outer", validate="one_to_one")
    )


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_output_schema_and_row_count(spark, medium_dir, results, query):
    expected = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(LEADING_COLUMNS[query])
    ]
    assert results[query].dtypes[: len(expected)] == expected
    table = "pages" if query is queries.url_verdicts else "documents"
    assert results[query].count() == queries.read(spark, medium_dir, table).count()


def test_held_out_accuracy(with_inputs):
    toxicity, quality = with_inputs(queries.toxicity_scores), with_inputs(
        queries.quality_scores
    )
    assert toxicity.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in toxicity.doc_id
    ]
    toxicity, quality = (pdf[pdf.held_out].dropna() for pdf in (toxicity, quality))
    assert (toxicity.predicted == toxicity.toxic).mean() > 0.93
    assert (quality.kept == quality.good).mean() > 0.97


def test_quality_rules_agree_with_unseen_labels(with_inputs):
    pdf = with_inputs(queries.quality_rule_verdicts).query("not base_failed").dropna()
    assert (pdf.kept == pdf.good).mean() > 0.99


def test_training_excludes_held_out_labels(spark, medium_dir):
    train_ids = [
        row.doc_id
        for row in queries.read_training_labels(spark, medium_dir, "toxic").collect()
    ]
    assert {crc32(str(doc_id).encode()) % 5 for doc_id in train_ids} == {1, 2, 3, 4}


def test_flags_only_documents_containing_benchmark_items(with_inputs, medium_dir):
    pdf = with_inputs(queries.benchmark_overlaps)
    items = pd.read_parquet(f"{medium_dir}/benchmark.parquet").text
    expected = [
        any(item in text for item in items.str.upper()) for text in pdf.text.str.upper()
    ]
    assert pdf.contaminated.tolist() == expected


def test_digests(with_inputs):
    for row in with_inputs(queries.token_round_trips).itertuples():
        token_ids = library_encoding().encode_ordinary(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
        )
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()
    for row in with_inputs(queries.shard_assignments).itertuples():
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            crc32(row.text.encode()),
        )


def test_empty_tables_give_empty_results(spark, tmp_path):
    outputs = run_queries_concurrently(
        spark, write_corpus(spark, tmp_path), [corpus_pipeline.run, *LEADING_COLUMNS]
    )
    assert all(df.isEmpty() for df in outputs.values())


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # The toxic documents are synthetic test data.
    toxic_texts = [
        insert_words(prose(seed), ["idiot", "scum", "pathetic"], seed)
        for seed in range(300, 340)
    ]
    benchmark_item = prose(999, 30)
    texts = [
        *map(prose, range(300)),
        *toxic_texts,
        *map(junk, range(340, 420)),
        prose(0) + "\n",
        f"{prose(421)} {benchmark_item}",
    ]
    docs = create_edge_case_documents(spark).unionByName(
        create_documents_df(spark, texts), allowMissingColumns=True
    )
    label_rows = [
        (doc_id, int(doc_id < 340), int(300 <= doc_id < 340))
        for doc_id in range(420)
        if doc_id % 3
    ]
    label_rows += [
        (9001, 0, 0),
        (9002, 0, 0),
        (9003, 0, None),
        (None, None, None),
        (2**63 - 1, 1, 0),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        labels=create_df(spark, TABLE_SCHEMAS["labels"], label_rows),
        benchmark=create_df(
            spark, TABLE_SCHEMAS["benchmark"], [(1, benchmark_item), (None, None)]
        ),
    )

    removed_by_stage = []
    remaining_ids = set(range(len(texts)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = materialize(stage(spark, docs, data_dir)), docs.dtypes
        assert docs.dtypes == input_dtypes
        removed_by_stage.append(
            sorted(
                remaining_ids - {row.doc_id for row in docs.select("doc_id").collect()}
            )
        )
        remaining_ids -= set(removed_by_stage[-1])
    assert removed_by_stage == [
        list(range(300, 340)),
        list(range(340, 420)),
        [420],
        [421],
    ]

    tokenized_rows = corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    assert all(row.decodes_to_text for row in tokenized_rows)
    assert [row.token_ids for row in tokenized_rows if row.doc_id == 9005] == [
        library_encoding().encode_ordinary(prose(9005))
    ]
