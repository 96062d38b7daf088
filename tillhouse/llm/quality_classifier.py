"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One logistic model uses only text features and the other only page metadata. In each round, both score all unlabelled
documents, and each model's high-confidence predictions become pseudo-labels for the other. Both are calibrated on
held-out labels, so a weak view is rarely confident. A view rejects an update that clearly increases its loss on the
ground-truth labels. The final score uses a weighted sum of both views' log-odds, with weights fitted on the
calibration set to discount correlated evidence.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    least,
    lit,
    log1p,
    log2,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from tillhouse.llm.logistic import (
    Features,
    cross_entropy,
    fit_logistic,
    to_probability,
    weighted_sum,
)
from tillhouse.llm.rows import pack_rows, sample_by_id, unpack_rows, clean_labels
from tillhouse.llm.text_measures import MEASURES, measure_ratio, with_measures
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

THRESHOLD = 0.5

_HASHED_CATEGORIES = 4096
_CALIBRATION_EVERY = 4
_CALIBRATION_PENALTY = 1.0

# Pseudo-labels may increase a view's mean loss on the ground-truth labels by at most this factor plus this margin.
_LOSS_FACTOR, _LOSS_MARGIN = 1.1, 0.005


class View(NamedTuple):
    """One classifier's features, as (feature index, value) pairs. `penalty` is the L2 regularisation strength."""

    name: str
    entries: list[tuple[Column, Column]]
    width: int
    penalty: float

    def stored(self) -> Column:
        columns, values = zip(*self.entries)
        return struct(
            F.array(*columns).alias("columns"), F.array(*values).alias("values")
        ).alias(self.name)

    def from_stored(self) -> "View":
        columns = col(self.name)["columns"]
        values = col(self.name)["values"]
        return self._replace(
            entries=[
                (columns[index], values[index]) for index in range(len(self.entries))
            ]
        )

    def features(self, examples: pa.Table) -> Features:
        arrays = (
            pc.list_flatten(field).to_numpy() for field in examples[self.name].flatten()
        )
        return Features.of_equal_length(
            *(array.reshape(-1, len(self.entries)) for array in arrays), self.width
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A co-trained model with calibrated `weights` for each view.

    `blend` holds an intercept and a coefficient for each view's log-odds. `received` records how many pseudo-labels
    each view accepted in each round.
    """

    metadata_columns: tuple[str, ...]
    views: tuple[View, View]
    weights: dict[str, np.ndarray]
    blend: list[float]
    received: list[dict[str, int]]

    def scores(self) -> dict[str, Column]:
        """Return each view's predicted probability of good quality, plus the blended probability as `quality`."""
        log_odds = {
            f"{view.name}_quality": weighted_sum(self.weights[view.name], view.entries)
            for view in self.views
        }
        log_odds["quality"] = sum(
            coef * value for coef, value in zip(self.blend, [1, *log_odds.values()])
        )
        return {name: to_probability(value) for name, value in log_odds.items()}


def content_view() -> View:
    """Build features from text length and per-word ratios. Square roots spread out small ratios, which matter most."""
    scaled_ratios = [
        3 * sqrt(least(measure_ratio(name), lit(16)))
        for name in MEASURES
        if name != "n_words"
    ]
    values = [lit(1.0), log1p("n_words") / 4, *scaled_ratios]
    return View(
        "content",
        [(lit(index), value) for index, value in enumerate(values)],
        len(values),
        penalty=0.05,
    )


def metadata_view(categories: Sequence[str], sizes: Sequence[str]) -> View:
    """Build hashed one-hot features from categories and log2-bucketed sizes. Null is treated as a distinct value."""
    levels = {name: col(name) for name in categories} | {
        name: floor(log2(name)) for name in sizes
    }
    indices = [
        1 + pmod(F.hash(lit(name), level), lit(_HASHED_CATEGORIES))
        for name, level in levels.items()
    ]
    entries = [(index, lit(1.0)) for index in (lit(0), *indices)]
    return View("metadata", entries, 1 + _HASHED_CATEGORIES, penalty=1.0)


def fit_quality_classifier(
    measures_df: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    sizes: Sequence[str] = ("n_chars",),
    rounds: int = 3,
    min_confidence: float = 0.97,
    labels_per_round: int = 1000,
    max_examples: int = 20_000,
) -> QualityClassifier:
    """Co-train on the output of `text_measures.with_measures`, using metadata columns `categories` and `sizes`.

    `labels` has columns `doc_id` and `label` (1 for good). Training uses the pseudo-labels and at most `max_examples`
    labelled documents, with every fourth held out for calibration. Pseudo-labels are resampled each round from all
    unlabelled documents that a view classifies with at least `min_confidence`. Their quota grows by `labels_per_round`
    and follows the ground-truth class distribution. With no labels, every document scores 0.5.
    """
    views = content_view(), metadata_view(categories, sizes)
    valid_labels = materialize(
        clean_labels(labels).withColumnRenamed("doc_id", "labelled_id")
    )
    features_df = measures_df.select("doc_id", *(view.stored() for view in views))
    features_df = materialize(
        lookup_join(features_df, valid_labels, "doc_id", "labelled_id").drop(
            "labelled_id"
        )
    )
    unlabelled = features_df.filter(isnull("label"))

    deduplicated = (
        features_df.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.min(struct("*")).alias("row"))
    )
    labelled = (
        sample_by_id(deduplicated.select("row.*"), max_examples)
        .drop("doc_id")
        .toArrow()
    )
    is_calibration = (
        np.arange(len(labelled)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    )
    training = labelled.filter(~is_calibration)
    calibration = labelled.filter(is_calibration)
    positive_rate = float(labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)

    weights = {view.name: _fit_view(view, training, calibration) for view in views}
    accepted_counts = []
    max_loss = {
        view.name: _LOSS_FACTOR * _loss(view, weights[view.name], labelled)
        + _LOSS_MARGIN
        for view in views
    }
    for round_number in range(1, rounds + 1):
        quotas = [
            ceil(round_number * labels_per_round * prior)
            for prior in (1 - positive_rate, positive_rate)
        ]
        candidate_dfs = [
            _pseudo_labels(unlabelled, view, weights[view.name], min_confidence, quotas)
            for view in views
        ]
        candidates = reduce(DataFrame.union, candidate_dfs).toArrow()
        accepted_counts.append(dict.fromkeys(weights, 0))
        for view in views:
            pseudo_labelled = candidates.filter(pc.field("teacher") != view.name).drop(
                "teacher"
            )
            new_weights = _fit_view(
                view,
                pa.concat_tables(
                    [training, pseudo_labelled], promote_options="permissive"
                ),
                calibration,
            )
            if _loss(view, new_weights, labelled) <= max_loss[view.name]:
                weights[view.name], accepted_counts[-1][view.name] = new_weights, len(
                    pseudo_labelled
                )
    log.info(
        "co-training on %d labels: pseudo-labels received %s",
        len(labelled),
        accepted_counts,
    )

    log_odds = [view.features(calibration).times(weights[view.name]) for view in views]
    naive_bayes_blend = [np.log((1 - positive_rate) / positive_rate), 1, 1]
    blend = _calibrate(log_odds, calibration, naive_bayes_blend).tolist()
    return QualityClassifier(
        (*categories, *sizes), views, weights, blend, accepted_counts
    )


def score_quality(measures_df: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add `content_quality`, `metadata_quality` and the blended `quality`, each in [0, 1], to documents with measures.

    Null text is scored as empty, null metadata is treated as a distinct value, and long texts are not truncated. Ids
    are unused and may be null. Duplicate rows get identical scores, and empty input produces empty output. Output
    columns overwrite input columns of the same name; all others are preserved.
    """
    return measures_df.withColumns(classifier.scores())


def drop_low_quality(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents with quality at or above `threshold`. Preserves the input columns and requires no shuffle."""
    input_cols = {name: col(name) for name in ("text", *classifier.metadata_columns)}
    return unpack_rows(
        with_measures(pack_rows(documents, **input_cols)).filter(
            classifier.scores()["quality"] >= threshold
        )
    )


def _fit_view(view: View, training: pa.Table, calibration: pa.Table) -> np.ndarray:
    """Fit the view's weights and apply Platt scaling to them. Feature 0 is the intercept."""
    weights = fit_logistic(
        view.features(training), training["label"].to_numpy(), view.penalty
    )
    intercept, slope = _calibrate(
        [view.features(calibration).times(weights)], calibration, default=[0, 1]
    )
    return slope * weights + intercept * (np.arange(view.width) == 0)


def _loss(view: View, weights: np.ndarray, examples: pa.Table) -> float:
    total_loss = cross_entropy(
        view.features(examples).times(weights), examples["label"].to_numpy()
    )
    return total_loss / max(len(examples), 1)


def _calibrate(
    log_odds: list[np.ndarray], examples: pa.Table, default: Sequence[float]
) -> np.ndarray:
    """Fit an intercept and one coefficient per log-odds array. With few examples, they stay close to `default`."""
    features = Features.dense(np.column_stack([np.ones(len(examples)), *log_odds]))
    return fit_logistic(
        features,
        examples["label"].to_numpy(),
        _CALIBRATION_PENALTY,
        np.array(default, dtype=float),
    )


def _pseudo_labels(
    unlabelled: DataFrame,
    teacher: View,
    weights: np.ndarray,
    min_confidence: float,
    quotas: Sequence[int],
) -> DataFrame:
    """Sample the teacher view's high-confidence predictions uniformly by hash, up to each class's quota."""
    positive_prob = to_probability(weighted_sum(weights, teacher.from_stored().entries))
    class_samples = [
        unlabelled.filter(probability >= min_confidence)
        .orderBy(xxhash64(*unlabelled.columns))
        .limit(quota)
        .withColumns({"label": lit(float(label)), "teacher": lit(teacher.name)})
        for label, (probability, quota) in enumerate(
            zip((1 - positive_prob, positive_prob), quotas)
        )
    ]
    return reduce(DataFrame.union, class_samples).drop("doc_id")
