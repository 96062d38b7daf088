"""Gradient-boosted decision trees, trained with Spark aggregations and scored as a single SQL expression.

Trees are grown level by level from histograms of the logistic loss gradients, using the split gain and leaf weights of
Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016). Spark aggregates the histograms over all examples;
only the histograms are collected to the driver, one row per leaf, feature and bin.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    least,
    lit,
    posexplode,
    rint,
)

from tillhouse.sources.scratch import materialize

BINS = 64

# Sum gradients as fixed-point integers so that the trees do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.1


class Leaf(NamedTuple):
    """A leaf's SQL predicate, with the gradient and Hessian sums of the examples that match it."""

    condition: str
    gradient: float = 0.0
    curvature: float = 0.0

    @property
    def step(self) -> float:
        return -self.gradient / (self.curvature + _LEAF_PENALTY)

    @property
    def gain(self) -> float:
        return -self.gradient * self.step


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[list[Leaf], ...]
    learning_rate: float

    def probability(self) -> Column:
        """Return the positive-class probability from the feature columns, or 0.5 if the model has no trees."""
        tree_exprs = [
            _build_case_expr({leaf.condition: f"{leaf.step:.9e}" for leaf in tree})
            for tree in self.trees
        ]
        return 1 / (1 + exp(-self.learning_rate * expr(" + ".join(["0", *tree_exprs]))))


def to_bin(value: Column) -> Column:
    """Convert a non-negative value to a feature bin index by rounding down and capping at `BINS - 1`."""
    return least(floor(value), lit(BINS - 1)).cast("int")


def fit_boosted_trees(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit up to `trees` trees to a boolean label. Feature columns must be binned with `to_bin`."""
    counts_df = materialize(
        examples.groupBy(*feature_cols).agg(
            count("*").alias("size"), count_if(label_col).alias("hits")
        )
    )
    model = BoostedTrees((), learning_rate)
    for _ in range(trees):
        predicted = col("predicted")
        size = col("size")
        derivatives_df = counts_df.withColumn("predicted", model.probability()).select(
            *feature_cols,
            rint((size * predicted - col("hits")) * _FIXED_POINT_SCALE)
            .cast("long")
            .alias("gradient"),
            rint(size * predicted * (1 - predicted) * _FIXED_POINT_SCALE)
            .cast("long")
            .alias("curvature"),
        )
        tree = _grow_tree(derivatives_df, feature_cols, depth)
        if sum(leaf.gain for leaf in tree) < _MIN_GAIN:
            break
        model = BoostedTrees((*model.trees, tree), learning_rate)
    return model


def _grow_tree(
    derivatives_df: DataFrame, feature_cols: Sequence[str], depth: int
) -> list[Leaf]:
    final_leaves, active_leaves = [], [Leaf("true")]
    for _ in range(depth):
        histograms = _compute_histograms(derivatives_df, feature_cols, active_leaves)
        splits = [
            _find_best_split(leaf, histograms[leaf_idx])
            for leaf_idx, leaf in enumerate(active_leaves)
        ]
        final_leaves += [split[0] for split in splits if len(split) == 1]
        active_leaves = [leaf for split in splits if len(split) == 2 for leaf in split]
        if not active_leaves:
            break
    return final_leaves + active_leaves


def _compute_histograms(
    derivatives_df: DataFrame, feature_cols: Sequence[str], leaves: list[Leaf]
) -> list[dict[str, list]]:
    """Return (bin, gradient, Hessian) for the non-empty bins of each leaf and feature, in ascending bin order."""
    leaf_idx_expr = expr(
        _build_case_expr({leaf.condition: str(i) for i, leaf in enumerate(leaves)})
    )
    exploded_df = derivatives_df.withColumn("leaf", leaf_idx_expr).select(
        "leaf",
        posexplode(array(*feature_cols)).alias("feature", "bin"),
        "gradient",
        "curvature",
    )
    sums_df = (
        exploded_df.groupBy("leaf", "feature", "bin")
        .sum("gradient", "curvature")
        .dropna(subset="leaf")
    )
    histograms = [defaultdict(list) for _ in leaves]
    for leaf_idx, feature_idx, bin_idx, gradient, hessian in sorted(sums_df.collect()):
        histograms[leaf_idx][feature_cols[feature_idx]].append(
            (bin_idx, gradient / _FIXED_POINT_SCALE, hessian / _FIXED_POINT_SCALE)
        )
    return histograms


def _find_best_split(leaf: Leaf, histograms: dict[str, list]) -> tuple[Leaf, ...]:
    """Return the two children of the best split, or only the leaf if no split gains more than `_MIN_GAIN`."""
    bins = next(iter(histograms.values()), [])
    parent = Leaf(
        leaf.condition, sum(entry[1] for entry in bins), sum(entry[2] for entry in bins)
    )
    best_split = (parent,)
    best_gain = parent.gain + _MIN_GAIN
    for feature, bins in histograms.items():
        left_gradient = left_hessian = 0.0
        for threshold, bin_gradient, bin_hessian in bins[:-1]:
            left_gradient = left_gradient + bin_gradient
            left_hessian = left_hessian + bin_hessian
            right_sums = (
                parent.gradient - left_gradient,
                parent.curvature - left_hessian,
            )
            left = Leaf(
                f"{leaf.condition} AND {feature} <= {threshold}",
                left_gradient,
                left_hessian,
            )
            right = Leaf(f"{leaf.condition} AND {feature} > {threshold}", *right_sums)
            if left.gain + right.gain > best_gain:
                best_split = (left, right)
                best_gain = left.gain + right.gain
    return best_split


def _build_case_expr(branches: dict[str, str]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {value}' for condition, value in branches.items())} END"
