"""Filter documents by a weighted vote of quality rules, rather than requiring every rule to pass.

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy from the votes
across the whole corpus, without labels. Texts are filtered on their posterior probability of being good, so one
unreliable rule does not reject good prose, while several rules that agree outweigh the rest.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, when

from tillhouse.llm.label_model import LabelModel, fit_label_model, vote_pattern
from tillhouse.llm.text_measures import measure_ratio

log = logging.getLogger(__name__)

BAD, GOOD = 0, 1
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class Rule(NamedTuple):
    """A labelling function that emits `vote` when the text measures satisfy `condition` and abstains otherwise."""

    vote: int
    condition: Column


@dataclass(frozen=True)
class RuleModel:
    rules: Mapping[str, Rule]
    label_model: LabelModel


def default_rules() -> dict[str, Rule]:
    """Return text quality heuristics adapted from Rae et al., "Scaling Language Models" (2021), appendix A."""
    mean_word_length = measure_ratio("word_chars")
    stop_word_ratio = measure_ratio("n_stop_words")
    plain_word_ratio = measure_ratio("n_plain_words")
    has_diverse_vocab = col("n_distinct_words") >= F.pow("n_words", 0.75)
    has_min_words = col("n_words") >= MIN_WORDS
    return {
        "many_symbols": Rule(BAD, measure_ratio("n_symbols") > 0.1),
        "few_plain_words": Rule(BAD, plain_word_ratio < 0.7),
        "many_letterless_words": Rule(BAD, measure_ratio("n_letterless_words") > 0.2),
        "odd_word_length": Rule(BAD, has_min_words & ~mean_word_length.between(3, 10)),
        "few_stop_words": Rule(BAD, has_min_words & (stop_word_ratio < 0.05)),
        "shouting": Rule(BAD, measure_ratio("n_capital_words") > 0.5),
        "repeated_lines": Rule(BAD, measure_ratio("n_dup_lines", of="n_lines") > 0.3),
        "repeated_passages": Rule(BAD, measure_ratio("n_repeat_words") > 0.2),
        "stuttering": Rule(BAD, measure_ratio("n_doubled_words") > 0.2),
        "small_vocabulary": Rule(BAD, ~has_diverse_vocab),
        "varied_plain_words": Rule(
            GOOD, has_diverse_vocab & (plain_word_ratio >= 0.85)
        ),
        "natural_stop_words": Rule(
            GOOD, has_diverse_vocab & stop_word_ratio.between(0.1, 0.7)
        ),
        "whole_sentences": Rule(
            GOOD,
            measure_ratio("n_sentence_ends").between(0.02, 0.35)
            & (measure_ratio("n_doubled_words") < 0.1),
        ),
    }


def fit_rules(
    measures_df: DataFrame, rules: Mapping[str, Rule] | None = None
) -> RuleModel:
    """Estimate each rule's accuracy from all rows of a DataFrame produced by `text_measures.with_measures`."""
    rules = default_rules() if rules is None else rules
    classes = {name: rule.vote for name, rule in rules.items()}
    label_model = fit_label_model(
        classes, measures_df.select(_votes(rules).alias("votes"))
    )
    log.info("quality rules: accuracies %s", label_model.accuracies)
    return RuleModel(rules, label_model)


def apply_quality_rules(
    measures_df: DataFrame, model: RuleModel, threshold: float = 0.5
) -> DataFrame:
    """Add `votes`, `base_failed`, the posterior `quality`, `objections` and `kept` to documents with measures.

    A text fails the base checks if it has fewer than 20 words (including null and empty texts), or if over 30% of its
    words are in repeated windows. Otherwise it is kept if its quality is at least `threshold`. Long texts are not
    truncated and only the text measures are used, so duplicate rows get identical results. Empty input produces empty
    output. Output columns overwrite input columns of the same name; all others are preserved.
    """
    exceeds_repeat_limit = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    violations = [
        when(rule.condition, name)
        for name, rule in model.rules.items()
        if rule.vote == BAD
    ]
    with_votes = measures_df.withColumn("votes", _votes(model.rules))
    scored = with_votes.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | exceeds_repeat_limit,
            "quality": model.label_model.posterior(col("votes")),
            "objections": array_compact(array(violations).cast("array<string>")),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _votes(rules: Mapping[str, Rule]) -> Column:
    return vote_pattern([rule.condition for rule in rules.values()])
