"""Test license scanning against hand-computed notices, and its size bounds against a brute-force search."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random
from textwrap import fill

import pytest

from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    collect_column,
    create_documents_df,
    create_edge_case_documents,
    prose,
)
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import scan_licenses


def dice(left: list[str], right: list[str]) -> float:
    return (
        2
        * (Counter(pairwise(left)) & Counter(pairwise(right))).total()
        / (len(left) + len(right) - 2)
    )


def test_identifies_every_template_inside_a_comment(spark):
    cases = [
        (name, template)
        for name, templates in TEMPLATES.items()
        for template in templates
    ]
    texts = [
        f"{prose(1)}\n{fill(text.upper(), 40, subsequent_indent=' * ')}\n{prose(2)}"
        for _, text in cases
    ]
    actual = collect_column(scan_licenses(create_documents_df(spark, texts)), "notices")
    assert [[notice[:3] for notice in notices] for notices in actual] == [
        [(name, 1.0, 80)] for name, _ in cases
    ]


def test_modified_multiple_and_missing_notices(spark):
    texts = [
        "This book is licenced under the GNU General Public Licence, version 3.",
        f"{prose(3, 50_000)} All rights reserved. Released under the MIT License.",
        "He kept his driving license under the mat, with all the rights that it reserved. Released under",
        "the MIT",
    ]
    assert collect_column(
        scan_licenses(create_documents_df(spark, texts)), "notices"
    ) == [
        [("GPL-3.0", 2 * 9 / (9 + 11), 2, 10)],
        [("MIT", 1.0, 50_003, 5), ("All-Rights-Reserved", 1.0, 50_000, 3)],
        [],
        [],
    ]


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_size_bounds_cause_no_false_negatives(spark, min_dice):
    rng = Random(4)
    template = "a b c a b d e c".split()
    texts = [
        [word if rng.random() < 0.7 else rng.choice("abcdex") for word in template]
        for _ in range(300)
    ]
    texts = [
        words[:4] + rng.choices("abx", k=i % 4) + words[4:]
        for i, words in enumerate(texts)
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, map(" ".join, texts)),
        {"own": [" ".join(template)]},
        min_dice,
    )
    notices_per_doc = collect_column(scanned_df, "notices")
    for words, notices in zip(texts, notices_per_doc):
        best_dice = max(
            dice(words[first : last + 1], template)
            for first, last in combinations(range(len(words)), 2)
        )
        assert bool(notices) == (best_dice >= min_dice)
        for notice in notices:
            assert notice.dice == dice(
                words[notice.first_word :][: notice.n_words], template
            )
    assert 10 < sum(map(bool, notices_per_doc)) < 290


def test_edge_case_rows_and_empty_table(spark):
    rows = assert_preserves_edge_case_rows(
        scan_licenses(create_edge_case_documents(spark))
    ).values()
    assert all((row.license, row.dice, row.notices) == (None, None, []) for row in rows)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_breaks_ties_by_template_order_and_rejects_single_word_templates(spark):
    docs = create_documents_df(spark, ["free for all"])
    assert collect_column(
        scan_licenses(docs, {"z": ["Free for all"], "a": ["free, for all"]}), "license"
    ) == ["z"]
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, {"short": ["free"]})
