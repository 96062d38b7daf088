"""URL classification with allow/block rules, falling back to boosted trees on URL features when no rule matches.

Training and scoring use built-in Spark functions only.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.boosted_trees import BINS, BoostedTrees, fit_boosted_trees, to_bin
from tillhouse.llm.rows import pack_rows, unpack_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmacy, piracy, advertising and spam sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# Suffixes to collect label counts for, as name -> (URL component, regex that extracts the suffix).
_SUFFIXES = {
    "top_level": ("host", r"(?:^|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = (col("host") == self.host) | col("host").endswith(
            f".{self.host}"
        )
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Fitted boosted trees and a materialized table of total and blocked training URL counts per suffix."""

    trees: BoostedTrees
    suffix_counts: DataFrame


def label_urls(
    pages: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate heuristic training examples (`url`, `blocked`) for use when no reviewed labels are available.

    URLs whose host contains an abuse keyword are labelled blocked; other URLs that the rules allow are labelled not
    blocked. Block rules produce no examples: they exclude entire regions or sections, whose URLs look like any other.
    """
    is_abusive = arrays_overlap(split("host", "[^a-z]+"), lit(list(abuse_words)))
    labelled = _parse_urls(pages).filter(
        is_abusive | (_match_rule(rules)["verdict"] == ALLOW)
    )
    return labelled.select("url", is_abusive.alias("blocked"))


def fit_url_model(
    examples: DataFrame, trees: int = 12, depth: int = 3, learning_rate: float = 0.5
) -> UrlModel:
    """Train on all rows of (`url`, boolean `blocked`). Rows with nulls are dropped, and duplicates are kept."""
    urls = _parse_urls(materialize(examples.select("url", "blocked").dropna()))
    suffixes = urls.select(
        explode(array(list(_suffix_keys(_host_fold()).values()))).alias("suffix"),
        "row.blocked",
    )
    counts = materialize(
        suffixes.groupBy("suffix").agg(
            F.count("*").alias("seen"), count_if("blocked").alias("bad")
        )
    )
    train_df, feature_cols = _with_features(urls, counts)
    return UrlModel(
        fit_boosted_trees(
            train_df, feature_cols, "row.blocked", trees, depth, learning_rate
        ),
        counts,
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the model's `block_score`, the matched `rule` and the `verdict`.

    The host follows the first `://`, with ASCII letters lowercased. A URL that is null or lacks `://` gets an empty
    host and path and is scored normally, as are very long URLs. The longest matching rule takes precedence, with ties
    broken by list order. If no rule matches, a URL is blocked when it scores above 0.5, so a model trained on no
    examples allows it. Duplicate rows are kept, and empty input gives empty output. Input columns are preserved
    unless they share a name with an output column.
    """
    features_df, _ = _with_features(_parse_urls(pages), model.suffix_counts)
    scored = features_df.withColumns(
        {"score": model.trees.probability(), "rule": _match_rule(rules)}
    )
    return unpack_rows(
        scored,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(
            "rule.verdict", when(col("score") > 0.5, BLOCK).otherwise(ALLOW)
        ),
        block_score=col("score"),
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return binned lexical features for a non-null URL. Counts use a log scale and ratios a linear scale."""
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": _count_bin(length(url)),
        "host_length": _count_bin(length(host)),
        "host_depth": _count_bin(regexp_count(host, lit("[^.]+"))),
        "path_depth": _count_bin(regexp_count(path, lit("[^/]+"))),
        "host_hyphens": _count_bin(regexp_count(host, lit("-"))),
        "parameters": _count_bin(regexp_count(query, lit("[^&]+"))),
        "url_digits": to_bin(BINS * _digit_ratio(url)),
        "host_digits": to_bin(BINS * _digit_ratio(host)),
        "url_entropy": to_bin(8 * _entropy(url)),
        "host_entropy": to_bin(8 * _entropy(host)),
    }


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pack_rows(
        pages,
        url=url,
        host=translate(host, ascii_uppercase, ascii_lowercase),
        path=path,
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    matches = (
        when(
            rule.fits(),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _with_features(
    urls: DataFrame, suffix_counts: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the URLs with all feature columns added, and the names of those columns.

    Suffixes use out-of-fold target encoding: hosts are split into two folds, and each uses the other's statistics.
    This prevents label leakage, so the trees learn how well a suffix generalizes to unseen hosts.
    """
    features = lexical_features(col("url"), col("host"), col("path"))
    for name, key in _suffix_keys(1 - _host_fold()).items():
        counts = suffix_counts.select("suffix", struct("seen", "bad").alias(name))
        urls = lookup_join(urls.withColumn("key", key), counts, "key", "suffix").drop(
            "key", "suffix"
        )
        total, blocked = (
            coalesce(col(name)[field], lit(0)) for field in ("seen", "bad")
        )
        features |= {
            f"{name}_seen": _count_bin(total),
            f"{name}_blocked": to_bin(BINS * (blocked + 1) / (total + 2)),
        }
    return urls.withColumns(features), list(features)


def _host_fold() -> Column:
    return pmod(xxhash64("host"), lit(2))


def _suffix_keys(fold: Column) -> dict[str, Column]:
    return {
        name: xxhash64(lit(name), fold, regexp_extract(component, pattern, 1))
        for name, (component, pattern) in _SUFFIXES.items()
    }


def _count_bin(count: Column) -> Column:
    return to_bin(5 * log2(count + 1))


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy, in bits."""

    def accumulate_entropy(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        accumulate_entropy,
    )
