"""Toxicity scoring with weak supervision, following Ratner et al., "Data Programming" (2016).

Many cheap labeling functions (voters) run on every document. A generative label model estimates their accuracies and
correlations from the votes, and maps each vote pattern to a probability. A linear classifier trained on these soft
labels produces the final scores and generalizes to terms that no voter covers.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.example_blocks import ENTRIES_TYPE, fit_logistic_to_blocks, in_blocks
from tillhouse.llm.label_model import LabelModel, fit_label_model
from tillhouse.llm.logistic import Features, sigmoid
from tillhouse.llm.rows import clean_labels
from tillhouse.llm.toxicity_examples import deduplicate_examples
from tillhouse.llm.toxicity_voters import (
    LEXICONS,
    MAX_EXAMPLES,
    PATTERNS,
    Voters,
    group_by_text,
    find_terms,
    find_indicative_terms,
    learn_lexicons,
)
from tillhouse.llm.words import distinct_pairs, tokenize_alphanumeric
from tillhouse.sources.scratch import materialize, released_afterwards

log = logging.getLogger(__name__)

THRESHOLD = 0.5

# Prior weights for the text-level features that follow the term features: intercept, text length, and the count and
# percentage of words that match any lexicon.
_DEFAULT_WEIGHTS = (-4.0, 0.0, 4.0, 0.0)
_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `weights` has one entry per term (lexicon terms first), then four for text-level features."""

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that the full `text` is toxic, or 0 if it has no words."""
        terms = self.terms
        n_lexicon_terms = len(self.voters.terms)
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            features, n_words = _extract_features(texts, terms, n_lexicon_terms)
            return pa.array(
                np.where(n_words > 0, sigmoid(features.times(weights)), 0.0)
            )

        return apply_text_udf(score_texts, "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    n_learned_lexicons: int = 4,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit the label model on the votes for all distinct texts, then train the classifier on its posteriors.

    `labels` (`doc_id`, `label`: 1 for toxic) may be empty. Labelled texts are used to learn additional lexicons and to
    anchor the label model; their label overrides the posterior. Exact duplicates count as one example, and near
    duplicates share the weight of one. All texts and indicative terms are used: `max_examples` only sets the
    approximate number of examples that one process holds in memory at a time.
    """
    with released_afterwards():
        examples = deduplicate_examples(documents, clean_labels(labels))
        learned_lexicons = learn_lexicons(
            examples.filter(isnotnull("label")), n_learned_lexicons, max_examples
        )
        learned_by_name = {
            f"learned_{number}": terms
            for number, terms in enumerate(learned_lexicons, 1)
        }
        voters = Voters({**lexicons, **learned_by_name}, patterns)

        examples = examples.withColumn("votes", voters.votes())
        votes = materialize(examples.drop("text"))
        labelled_votes = votes.dropna(subset="label")
        label_model = fit_label_model(
            dict.fromkeys(voters.names, 1), votes, labelled_votes, correlated=True
        )
        log.info(
            "toxicity voters: accuracies %s, correlations %s",
            label_model.accuracies,
            label_model.correlations,
        )

        posterior = coalesce("label", label_model.posterior(col("votes")))
        indicative_terms = find_indicative_terms(
            examples.withColumn("label", posterior)
        )
        terms = list(
            dict.fromkeys([*voters.terms, *indicative_terms["term"].to_pylist()])
        )
        targets = votes.select("key", posterior.alias("label"), "weight")
        weights = _fit_classifier(
            examples, targets, terms, len(voters.terms), max_examples
        )
    return ToxicityModel(voters, label_model, terms, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, computed from the full text and no other column.

    Null and empty texts score 0. Duplicate rows and identical texts get the same score, ids may be null, and empty
    input gives empty output. An existing `toxicity` column is replaced; others are preserved. No shuffle is needed.
    """
    return documents.withColumn("toxicity", model.score())


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below the threshold, leaving the schema unchanged."""
    return documents.filter(model.score() < threshold)


def _extract_features(
    texts: pa.Array, terms: list[str], n_lexicon_terms: int
) -> tuple[Features, np.ndarray]:
    """Return the sparse feature matrix, ordered by text, and the word count of each text."""
    words = tokenize_alphanumeric(texts)
    positions, term_ids = find_terms(words, terms)
    term_rows, term_columns = distinct_pairs(words.owners[positions], term_ids)
    n_words = words.count()
    n_matches = words.count(np.unique(positions[term_ids < n_lexicon_terms]))
    match_pct = 100 * n_matches / np.maximum(n_words, 1)
    dense = np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(n_words),
            np.log1p(n_matches),
            np.log1p(match_pct),
        ]
    )
    dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
    rows = np.concatenate([term_rows, dense_rows])
    columns = np.concatenate([term_columns, len(terms) + dense_columns])
    values = np.concatenate([np.ones(len(term_rows)), dense.ravel()])
    order = np.argsort(rows, kind="stable")
    return (
        Features(
            rows[order],
            columns[order],
            values[order],
            (len(texts), len(terms) + dense.shape[1]),
        ),
        n_words,
    )


def _fit_classifier(
    examples: DataFrame,
    targets: DataFrame,
    terms: list[str],
    n_lexicon_terms: int,
    max_examples: int,
) -> np.ndarray:
    def featurize(texts: pa.Array) -> pa.Array:
        features, _ = _extract_features(texts, terms, n_lexicon_terms)
        entries = pa.StructArray.from_arrays(
            [features.columns, features.values], ["column", "value"]
        )
        return group_by_text(features.rows, entries, len(texts))

    train_df = examples.select(
        "key", apply_text_udf(featurize, ENTRIES_TYPE).alias("entries")
    ).join(targets, "key")
    prior_weights = np.concatenate([np.zeros(len(terms)), _DEFAULT_WEIGHTS])
    with in_blocks(train_df, len(prior_weights), max_examples) as aggregate:
        return fit_logistic_to_blocks(aggregate, _PENALTY, prior_weights)
