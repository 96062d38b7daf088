"""Test spaced-seed decontamination against a brute-force comparison of every alignment."""

import re
from itertools import combinations
from random import Random

import pytest

from tests.comparison import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    collect_column,
    create_documents_df,
    create_edge_case_documents,
    prose,
)
from tests.tables import create_df
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contamination,
)

BENCHMARK_WORDS = [f"w{i}" for i in range(13)]


def create_benchmark_df(spark, texts):
    return create_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def brute_force_overlaps(text: str, items: list[str]) -> tuple[int | None, list[int]]:
    words = re.findall(r"\w+", text.lower())
    overlaps = {}
    for item_id, item_words in enumerate(
        re.findall(r"\w+", item.lower()) for item in items
    ):
        for offset in range(-len(item_words), len(words)):
            matches = [
                pos
                for pos, word in enumerate(item_words, offset)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            for start in matches:
                window = [pos for pos in matches if start <= pos < start + 13]
                if len(window) >= max(7, min(11, len(item_words))):
                    overlaps.setdefault(item_id, set()).update(window)
    return min(overlaps, default=None), sorted(set().union(*overlaps.values()))


def test_matches_with_any_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    passages = [
        " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(BENCHMARK_WORDS)
        )
        for positions in substitutions
    ]
    docs = create_documents_df(
        spark, [f"{prose(1, 9)} {passage} {prose(2, 9)}" for passage in passages]
    )
    flagged_df = flag_contamination(
        docs, create_benchmark_df(spark, [" ".join(BENCHMARK_WORDS)])
    )
    assert collect_column(flagged_df, "contaminated") == [
        len(positions) == 2 for positions in substitutions
    ]
    assert "Python" not in get_executed_plan(flagged_df)


def test_overlaps_match_brute_force_without_broadcast_joins(spark, as_if_large):
    rng = Random(3)
    items = [prose(100 + size, size) for size in (3, 6, 7, 9, 11, 12, 20, 40)]
    items += [f"{items[-1]} and more", "la " * 15]
    texts = []
    for seed in range(120):
        words = rng.choice(items).split()[rng.choice([0, 0, 2]) :]
        edited_words = [
            "other" if rng.random() < seed % 4 / 10 else word for word in words
        ]
        texts.append(
            " ".join(
                [prose(seed, seed % 3 * 10), *edited_words, prose(-seed, seed % 2 * 10)]
            )
        )
    rows = (
        flag_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.benchmark_item, row.overlap_words) for row in rows] == [
        brute_force_overlaps(text, items) for text in texts
    ]
    assert 30 < sum(row.contaminated for row in rows) < 90


def test_common_phrase_does_not_cause_candidate_explosion(spark, monkeypatch):
    rng = Random(5)
    phrase = "which of the following is true of"
    items = [
        f"{prose(seed, seed % 4)} {phrase} {prose(-seed, 1 + seed % 9)}"
        for seed in range(1, 601)
    ]
    texts = [f"one two three {phrase} thing{i} and others" for i in range(40)]
    for seed in range(60):
        edited_words = [
            "other" if rng.random() < seed % 3 / 10 else word
            for word in rng.choice(items).split()
        ]
        texts.append(
            " ".join(
                [
                    prose(1000 + seed, seed % 3 * 4),
                    *edited_words,
                    prose(2000 + seed, seed % 2 * 4),
                ]
            )
        )

    candidate_counts = []
    original_overlaps = decontamination._overlaps

    def spy_overlaps(candidates, seeds):
        candidate_counts.append(candidates.count())
        return original_overlaps(candidates, seeds)

    monkeypatch.setattr(decontamination, "_overlaps", spy_overlaps)
    rows = (
        flag_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.benchmark_item, row.overlap_words) for row in rows] == [
        brute_force_overlaps(text, items) for text in texts
    ]
    assert 25 < sum(row.contaminated for row in rows) < 60
    assert candidate_counts[0] < 30 * len(texts)


def test_matching_ignores_case_and_punctuation(spark):
    item = "Die große Straße führt über den Fluss nach Süden"
    docs = create_documents_df(
        spark, ["!!\n".join(item.upper().split()), item.replace("Fluss", "Berg")]
    )
    assert collect_column(
        flag_contamination(docs, create_benchmark_df(spark, [item])), "contaminated"
    ) == [True, False]


def test_edge_case_rows(spark):
    long_text_suffix = EDGE_CASE_ROWS[-1][1][-150:]
    null_id_text = prose(9004)
    duplicate_id_text = prose(9007)
    rows = [
        (1, long_text_suffix),
        (None, null_id_text),
        (2, duplicate_id_text),
        (2, duplicate_id_text),
        (3, None),
        (4, ""),
    ]
    benchmark_df = create_df(spark, "item_id bigint, text string", rows)
    assert_preserves_edge_case_rows(
        flag_contamination(create_edge_case_documents(spark), benchmark_df)
    )
    clean_df = drop_contaminated(create_edge_case_documents(spark), benchmark_df)
    assert clean_df.columns == create_edge_case_documents(spark).columns
    contaminated_texts = {EDGE_CASE_ROWS[-1][1], null_id_text, duplicate_id_text}
    assert sorted(str(row.text) for row in clean_df.collect()) == sorted(
        str(row[1]) for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )


def test_empty_tables(spark):
    assert collect_column(
        flag_contamination(
            create_documents_df(spark, [prose(1)]), create_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [False]
    assert flag_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [prose(1)])
    ).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("#######",))
    assert SpacedSeeds(masks=("###.#",), window=11).reach == 6
