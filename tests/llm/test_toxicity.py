"""Weakly supervised toxicity scores. The abusive texts, and the abusive foreign words, are made up for the tests."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    collect_column,
    create_documents_df,
    labels,
    create_edge_case_documents,
    prose,
    insert_words,
)
from tillhouse.llm.example_blocks import ENTRIES_TYPE, fit_logistic_to_blocks, in_blocks
from tillhouse.llm.logistic import Features, fit_logistic
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillhouse.llm.toxicity_voters import LEXICONS, PATTERNS, Voters, learn_lexicons

ENGLISH = ["idiot", "moron", "pathetic", "worthless", "scum", "trash", "nincompoop"]
FOREIGN = ["grumpa", "grumpen", "grumpos", "snarklö", "snarkler"]
TOXIC = [doc_id % 5 == 0 for doc_id in range(600)]


def text_of(number: int) -> str:
    toxic_words = (
        Random(number).sample(FOREIGN if number % 15 == 0 else ENGLISH, 3)
        if TOXIC[number]
        else []
    )
    return insert_words(prose(number), toxic_words, number)


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(spark, map(text_of, range(600)))


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [
        (None, 1),
        (9001, None),
        (9002, 0),
        (9002, 0),
        (9005, 0),
        (9005, 1),
        (9006, 0),
        (77_777, 1),
    ]
    labels_df = labels(spark, [*enumerate(map(int, TOXIC[:300])), *edge_case_labels])
    return fit_toxicity(
        create_edge_case_documents(spark).unionByName(corpus, allowMissingColumns=True),
        labels_df,
        max_examples=250,
    )


def test_each_voter_matches_its_own_category(spark):
    voters = Voters(LEXICONS, PATTERNS)
    expected = {
        "The Scunthorpe idiom is trashy.": set(),
        f"{prose(1, 200)} VILE!": {"contempt"},
        f"{prose(1, 200)} You're such an idiot": {"insult", "personal_attack"},
        f"{prose(1, 200)} Shut up, or I will hurt you. Sh*t.": {
            "dismissal",
            "threat",
            "masked_profanity",
        },
        "“fucking” scum": {
            "profanity",
            "dehumanising",
            "several_listed_words",
            "dense_listed_words",
        },
    }
    vote_bitmasks = collect_column(
        create_documents_df(spark, expected).withColumn("votes", voters.votes()),
        "votes",
    )
    matched_voters = [
        {name for bit, name in enumerate(voters.names) if bitmask >> bit & 1}
        for bitmask in vote_bitmasks
    ]
    assert matched_voters == list(expected.values())


def test_classifies_unlabelled_documents_in_both_languages(corpus, model):
    assert [
        score >= 0.5
        for score in collect_column(score_toxicity(corpus, model), "toxicity")
    ] == TOXIC
    assert drop_toxic(corpus, model).count() == TOXIC.count(False)
    assert model.label_model.accuracies["insult"] > 0.95


def test_detects_unseen_inflections_and_toxicity_at_end_of_long_text(spark, model):
    texts = [
        insert_words(prose(1), ["grumpiest", "snarklung"]),
        f"{prose(2, 20_000)} {' '.join(ENGLISH)}",
    ]
    assert (
        min(
            collect_column(
                score_toxicity(create_documents_df(spark, texts), model), "toxicity"
            )
        )
        > 0.5
    )


def test_learns_out_of_lexicon_word_without_labels(spark, corpus):
    unsupervised_model = fit_toxicity(corpus, labels(spark, []))
    scores = collect_column(score_toxicity(corpus, unsupervised_model), "toxicity")
    assert [score >= 0.5 for score in scores] == [
        is_toxic and doc_id % 15 > 0 for doc_id, is_toxic in enumerate(TOXIC)
    ]
    assert "nincompoop" not in unsupervised_model.voters.terms
    assert unsupervised_model.weights[unsupervised_model.terms.index("nincompoop")] > 0


def test_lexicon_excludes_benign_words_from_heavily_duplicated_text(spark):
    texts = ["rare words and a grumpa"] * 50 + [
        f"{prose(seed)} grumpa" for seed in range(3)
    ]
    texts += map(prose, range(100))
    examples_df = create_documents_df(spark, texts).withColumn(
        "label", col("text").contains("grumpa").cast("double")
    )
    assert learn_lexicons(examples_df, count=1) == [["grum*"]]


def test_learns_stem_when_some_inflections_appear_in_benign_texts(spark):
    inflections = [f"grum{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    toxic_texts = [
        insert_words(prose(seed), inflections[6 * seed : 6 * seed + 6])
        for seed in range(4)
    ]
    benign_texts = [
        insert_words(prose(seed), inflections[seed : seed + 1] if seed < 3 else [])
        for seed in range(100)
    ]
    examples_df = create_documents_df(spark, [*toxic_texts, *benign_texts]).withColumn(
        "label", (col("doc_id") < 4).cast("double")
    )
    assert learn_lexicons(examples_df, count=1) == [["grum*"]]


def test_learns_second_language_despite_duplicates_of_long_toxic_text(spark):
    rng = Random(0)
    long_text = " ".join(
        [*("".join(rng.choices("cdfhjqu", k=10)) for _ in range(5000)), *ENGLISH]
    )
    duplicate_cluster = [long_text] * 60 + [
        insert_words(long_text, [f"note{seed}"], seed) for seed in range(60)
    ]
    corpus = create_documents_df(spark, [*map(text_of, range(600)), *duplicate_cluster])
    labels_df = labels(
        spark,
        [
            *enumerate(map(int, TOXIC[:300])),
            *((doc_id, 1) for doc_id in range(600, 720)),
        ],
    )
    fitted_model = fit_toxicity(corpus, labels_df)
    assert [
        score >= 0.5
        for score in collect_column(score_toxicity(corpus, fitted_model), "toxicity")
    ] == TOXIC + [True] * 120
    assert "grum*" in fitted_model.voters.terms and len(fitted_model.terms) > 5000


def test_duplicate_texts_count_once_in_document_frequency(spark):
    corpus = create_documents_df(
        spark, [*map(text_of, range(100)), *["a quaint idiot"] * 20]
    )
    fitted_model = fit_toxicity(
        corpus, labels(spark, enumerate(map(int, TOXIC[:100] + [True] * 20)))
    )
    assert "quaint" not in fitted_model.terms


def test_vocabulary_excludes_benign_words_from_toxic_near_duplicates(spark):
    near_duplicates = [
        f"{prose(1000, 500)} teapot teapots idiot note{i}" for i in range(40)
    ]
    corpus = create_documents_df(
        spark, [*map(text_of, range(100)), "a teapot", "two teapots", *near_duplicates]
    )
    fitted_model = fit_toxicity(
        corpus,
        labels(spark, enumerate(map(int, TOXIC[:100] + [False] * 2 + [True] * 40))),
    )
    assert not [term for term in fitted_model.terms if term.startswith("teap")]


def test_learns_rare_toxic_words_from_texts_beyond_max_examples(spark):
    rare_words = [f"qu{letter}x" for letter in "abcdefghij"]
    unlabelled_texts = [
        insert_words(prose(seed), [*ENGLISH, rare_words[seed % 10]], seed)
        for seed in range(1000, 1030)
    ]
    corpus = create_documents_df(spark, [*map(text_of, range(300)), *unlabelled_texts])
    labels_df = labels(spark, enumerate(map(int, TOXIC[:300])))
    fitted_model = fit_toxicity(corpus, labels_df, max_examples=15)
    assert all(
        word in fitted_model.terms
        and fitted_model.weights[fitted_model.terms.index(word)] > 0
        for word in rare_words
    )


def test_lexicons_are_independent_of_block_size(spark, corpus):
    examples_df = corpus.withColumn("label", (col("doc_id") % 5 == 0).cast("double"))
    assert learn_lexicons(examples_df, count=1, max_examples=1) == learn_lexicons(
        examples_df, count=1
    )


def test_distributed_fit_matches_local_fit(spark):
    features = np.random.default_rng(0).normal(size=(90, 2)).repeat(2, axis=0)
    targets = np.random.default_rng(1).random(180) * (features[:, 0] > 0)
    rows = [
        ([(0, a), (1, b)], label, 1.0)
        for (a, b), label in zip(features.tolist(), targets.tolist())
    ]
    with in_blocks(
        spark.createDataFrame(
            rows, f"entries {ENTRIES_TYPE}, label double, weight double"
        ),
        2,
        1,
    ) as sum_over_blocks:
        assert sum_over_blocks(lambda block: 1) > 1
        weights = fit_logistic_to_blocks(sum_over_blocks, 1.0, np.zeros(2))
    assert weights == pytest.approx(
        fit_logistic(Features.dense(features), targets, 1.0), abs=1e-6
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = assert_preserves_edge_case_rows(
        score_toxicity(create_edge_case_documents(spark), model)
    )
    assert [rows[doc_id].toxicity for doc_id in (9001, 9002, 9003)] == [0, 0, 0]
    assert_preserves_edge_case_rows(
        drop_toxic(create_edge_case_documents(spark), model)
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
