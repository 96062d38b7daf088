"""URL parsing, rules and boosted trees. All URLs are made up for the tests."""

from collections import Counter
from math import log2
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import get_executed_plan
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.tables import create_df
from tillhouse.llm.boosted_trees import fit_boosted_trees
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_urls,
    lexical_features,
)


def generate_labelled_urls(seed: int, urls_per_class: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Blocked URLs have a random host, many query parameters or a low-reputation TLD."""
    rng, urls = Random(seed), []
    for i in range(urls_per_class):
        domain = "".join(
            rng.choices(["news", "shop", "wiki", "city", "park", "home"], k=3)
        )
        urls += [
            (f"https://{domain}.example/guide/{i}?page=2", False),
            rng.choice(
                [
                    (
                        f"https://{rng.getrandbits(48):012x}.example/guide/{i}?page=2",
                        True,
                    ),
                    (f"https://{domain}.example/go?a=1&b=2&c=3&d={i}", True),
                    (f"https://{domain}.invalid/guide/{i}?page=2", True),
                ]
            ),
        ]
    return urls


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        create_df(
            spark,
            "url string, blocked boolean",
            [(None, True), ("http://a.example", None)],
        )
    )


def collect_url_verdicts(spark, model, urls, rules=URL_RULES) -> list:
    pages_df = create_df(spark, "page_id int, url string", list(enumerate(urls)))
    return sorted(
        classify_urls(pages_df, model, rules).collect(), key=lambda row: row.page_id
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    expected = {
        "https://WWW.Example.NET/en/A?q=/x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "x://É.org/fr/\nb://c#d": ("É.org", "/fr/\nb://c", "org/fr/", ALLOW),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", BLOCK),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = collect_url_verdicts(spark, untrained, expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_first_rule_takes_precedence_when_lengths_tie(spark, untrained):
    rules = [Rule(BLOCK, "org", "/ab"), Rule(ALLOW, "a.org", "/")]
    assert (
        collect_url_verdicts(spark, untrained, ["http://a.org/ab"], rules)[0].verdict
        == BLOCK
    )
    assert (
        collect_url_verdicts(spark, untrained, ["http://a.org/ab"], rules[::-1])[
            0
        ].verdict
        == ALLOW
    )


def test_lexical_features_match_hand_computed_values(spark):
    features = lexical_features(
        lit("x://ab-1.ab12/p/q/r?a=1&b=2#c&d"), lit("ab-1.ab12"), lit("/p/q/r")
    )
    actual = spark.range(1).withColumns(features).first()
    entropy = -sum(
        count / 9 * log2(count / 9) for count in Counter("ab-1.ab12").values()
    )
    assert (
        actual.host_hyphens,
        actual.host_depth,
        actual.parameters,
        actual.path_depth,
    ) == (5, 7, 7, 10)
    assert (actual.host_digits, actual.host_entropy) == (64 // 3, int(8 * entropy))


def test_classifies_unseen_urls_accurately_without_python_udfs(spark):
    model = fit_url_model(
        create_df(spark, "url string, blocked boolean", generate_labelled_urls(1, 300)),
        trees=3,
    )
    holdout_df = create_df(
        spark, "url string, blocked boolean", generate_labelled_urls(2, 200)
    )
    result_df = classify_urls(holdout_df, model)
    assert (
        result_df.filter(col("blocked") == (col("verdict") == BLOCK)).count()
        >= 0.97 * 400
    )
    assert "Python" not in get_executed_plan(result_df)


def test_single_tree_leaf_values_are_newton_steps(spark):
    examples_df = create_df(
        spark, "x int, y boolean", [(0, False)] * 12 + [(1, True)] * 3 + [(2, True)]
    )
    (tree,) = fit_boosted_trees(
        examples_df, ["x"], "y", trees=1, depth=2, learning_rate=1
    ).trees
    assert {leaf.condition: leaf.step for leaf in tree} == {
        "true AND x <= 0": -6 / 4,
        "true AND x > 0": 2 / 2,
    }


def test_handles_edge_case_rows_and_conflicting_column_names(spark, untrained):
    rows = [
        (None, None),
        (1, "http://a.net/" + "é" * 200_000),
        (2, "http://a.net/"),
        (2, "http://a.net/"),
    ]
    extra_columns = [
        lit(name).alias(name)
        for name in [*CONFLICTING_COLUMN_NAMES, "suffix", "score", "Verdict"]
    ]
    pages_df = create_df(spark, "page_id int, url string", rows).select(
        "*", *extra_columns
    )
    result = classify_urls(pages_df, untrained, URL_RULES).collect()
    assert Counter((row.page_id, row.verdict) for row in result) == {
        (None, ALLOW): 1,
        (1, BLOCK): 1,
        (2, BLOCK): 2,
    }
    assert all(
        row[name] == name
        for row in result
        for name in [*CONFLICTING_COLUMN_NAMES, "suffix", "score"]
    )
    assert classify_urls(pages_df.limit(0), untrained, URL_RULES).isEmpty()


def test_derives_labels_from_abusive_hosts_and_allow_rules(spark):
    urls = [
        "http://big-casino.example.net/en/",
        "http://roads.example.org/fr/",
        "http://a.net/",
        "http://a.com/",
        None,
    ]
    labels_df = label_urls(
        create_df(spark, "url string", [(url,) for url in urls]), URL_RULES
    )
    assert dict(labels_df.collect()) == {urls[0]: True, urls[1]: False}
