"""Test the text measures (against a Python reference), the quality rules and the co-trained classifier."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array_contains, avg, col, struct, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    collect_column,
    create_documents_df,
    junk,
    labels,
    create_edge_case_documents,
    prose,
)
from tillhouse.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from tillhouse.llm.quality_rules import (
    BAD,
    Rule,
    default_rules,
    fit_rules,
    apply_quality_rules,
)
from tillhouse.llm.queries import materialize_measures
from tillhouse.llm.text_measures import with_measures

QUALITY_LABELS = [doc_id % 5 > 0 for doc_id in range(600)]


def plain_counts(text: str | None) -> tuple[int, ...]:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark,
        [
            prose(doc_id) if is_good else junk(doc_id)
            for doc_id, is_good in enumerate(QUALITY_LABELS)
        ],
    )


@pytest.fixture(scope="module")
def measured(corpus):
    return materialize_measures(corpus)


def test_counts_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        " \n",
        "\x0c",
        "é🙂#",
        "\u00a0",
        "\x1c",
        "<|>",
    ]
    texts = [
        "".join(rng.choices(fragments[: 5 + size % 9], k=size)) for size in range(150)
    ]
    texts += ["a " * 8, "a " * 8, "a " * 9, *(row[1] for row in EDGE_CASE_ROWS)]
    counts = struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    actual = collect_column(
        with_measures(create_documents_df(spark, texts)).withColumn("counts", counts),
        "counts",
    )
    assert actual == list(map(plain_counts, texts))


def test_additional_counts_match_hand_computed_values(spark):
    row = with_measures(
        create_documents_df(spark, ["The cat cat sat, | 42\n\nNOW!! Über-all."])
    ).first()
    assert (
        row.n_words,
        row.n_lines,
        row.n_distinct_words,
        row.n_doubled_words,
        row.n_plain_words,
    ) == (8, 2, 7, 1, 5)
    assert (
        row.n_letterless_words,
        row.n_capital_words,
        row.n_stop_words,
        row.n_sentence_ends,
    ) == (2, 1, 1, 2)


def test_rules_detect_low_quality_without_labels(measured):
    assert (
        collect_column(apply_quality_rules(measured, fit_rules(measured)), "kept")
        == QUALITY_LABELS
    )


def test_noisy_rule_gets_low_accuracy_and_is_outvoted(measured):
    model = fit_rules(
        measured, default_rules() | {"whim": Rule(BAD, col("word_chars") % 2 == 0)}
    )
    assert (
        model.label_model.accuracies["whim"]
        < 0.3
        < 0.9
        < model.label_model.accuracies["many_symbols"]
    )
    result_df = apply_quality_rules(measured, model)
    assert collect_column(result_df, "kept") == QUALITY_LABELS
    assert (
        result_df.filter(col("kept") & array_contains("objections", "whim")).count()
        > 100
    )


def test_base_checks_override_rule_votes(spark, measured):
    repeated_passage = f"{prose(1, 15)} {prose(1, 15)}"
    texts = [
        prose(2, 19),
        prose(2, 20),
        f"{repeated_passage} {prose(3, 70)}",
        f"{repeated_passage} {prose(3, 69)}",
    ]
    result_df = apply_quality_rules(
        with_measures(create_documents_df(spark, texts)),
        fit_rules(measured),
        threshold=0,
    )
    assert collect_column(result_df, "base_failed") == [True, False, False, True]
    assert collect_column(result_df, "kept") == [False, True, True, False]


def test_rules_handle_edge_case_rows_and_empty_table(spark):
    edge_case_df = with_measures(create_edge_case_documents(spark))
    empty_df = with_measures(create_documents_df(spark, []))
    rows = assert_preserves_edge_case_rows(
        apply_quality_rules(edge_case_df, fit_rules(edge_case_df))
    )
    assert [rows[doc_id].kept for doc_id in (9001, 9002, 9003, 9005)] == [
        False,
        False,
        False,
        True,
    ]
    assert apply_quality_rules(empty_df, fit_rules(empty_df)).collect() == []


def test_classifies_unlabelled_documents_despite_weak_metadata(spark, corpus, measured):
    classifier = fit_quality_classifier(
        measured,
        labels(spark, enumerate(map(int, QUALITY_LABELS[:200]))),
        labels_per_round=50,
    )
    scored_df = score_quality(measured, classifier)
    assert [
        quality >= 0.5 for quality in collect_column(scored_df, "quality")
    ] == QUALITY_LABELS
    assert scored_df.agg(avg("metadata_quality")).first()[0] == pytest.approx(
        0.8, abs=0.1
    )
    assert [counts["content"] for counts in classifier.received] == [0, 0, 0]
    assert 0 < classifier.received[0]["metadata"] < classifier.received[-1]["metadata"]
    assert drop_low_quality(corpus, classifier).count() == sum(QUALITY_LABELS)


def test_content_view_learns_unlabelled_corruption_from_metadata_pseudo_labels(spark):
    symbol_texts, repetitive_texts = (
        [junk(4 * seed + variant) for seed in range(300)] for variant in (0, 3)
    )
    measures_df = materialize_measures(
        create_documents_df(
            spark, [*symbol_texts, *map(prose, range(600)), *repetitive_texts]
        ).withColumn(
            "source", when(col("doc_id").between(300, 899), "library").otherwise("farm")
        )
    )
    labels_df = labels(spark, [(doc_id, int(doc_id >= 300)) for doc_id in range(600)])

    def score_repetitive_texts(rounds: int) -> float:
        classifier = fit_quality_classifier(
            measures_df, labels_df, categories=["source"], sizes=[], rounds=rounds
        )
        return (
            score_quality(measures_df.filter("doc_id >= 900"), classifier)
            .agg(avg("content_quality"))
            .first()[0]
        )

    assert (
        score_repetitive_texts(rounds=0) > 0.5 > 0.1 > score_repetitive_texts(rounds=1)
    )


def test_classifier_handles_edge_case_rows_and_empty_labels(spark):
    edge_case_df = with_measures(create_edge_case_documents(spark))
    labels_df = labels(
        spark,
        [
            (None, 1),
            (9001, 0),
            (9002, 0),
            (9002, 0),
            (9003, None),
            (9005, 1),
            (9006, 1),
        ],
    )
    classifier = fit_quality_classifier(edge_case_df, labels_df, rounds=1)
    rows = assert_preserves_edge_case_rows(score_quality(edge_case_df, classifier))
    assert rows[9003].quality < 0.5 < rows[2**63 - 1].quality
    no_label_classifier = fit_quality_classifier(
        edge_case_df, labels(spark, []), rounds=1
    )
    assert {
        row.quality
        for row in score_quality(edge_case_df, no_label_classifier).collect()
    } == {0.5}
    assert_preserves_edge_case_rows(
        drop_low_quality(create_edge_case_documents(spark), no_label_classifier)
    )
