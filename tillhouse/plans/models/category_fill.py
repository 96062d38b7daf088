"""Predict product categories from names and prices, to impute missing categories and flag likely mislabels.

The model is naive Bayes, which needs only product counts per token and category. Subtracting a product's own
contribution from those counts gives an exact leave-one-out prediction for every product in a single pass,
so an incorrect label cannot leak into its own prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    try_divide,
    when,
)

from tillhouse.functions.numbers import log_amount
from tillhouse.functions.text import comparable
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, materialize_with_totals

# Every product has this token, so its counts equal the category sizes.
_BIAS_TOKEN = "*"
# Pseudocount added to each token, distributed across categories in proportion to their priors.
_SMOOTHING = 1.0


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's normalised category, leave-one-out predicted category and prediction confidence."""
    tokenised, totals = materialize_with_totals(
        products.select(
            "i_item_sk",
            comparable("i_category").alias("known_category"),
            _product_tokens().alias("tokens"),
        ),
        labelled=count("known_category"),
    )
    tokens = tokenised.select(
        "i_item_sk", "known_category", explode("tokens").alias("token")
    )
    labelled_tokens = tokens.dropna().select(
        col("token").alias("seen_token"), col("known_category").alias("category")
    )
    token_counts = labelled_tokens.groupBy("seen_token", "category").agg(
        count("*").alias("with_token")
    )
    category_sizes = token_counts.filter(col("seen_token") == _BIAS_TOKEN).select(
        "category", col("with_token").alias("size")
    )
    model = materialize(token_counts.join(category_sizes, "category"))

    own_count = col("category").eqNullSafe(col("known_category")).cast("int")
    prior = try_divide(
        col("size") - own_count,
        totals["labelled"] - isnotnull("known_category").cast("int"),
    )
    # Score relative to a category without the token, so only non-zero counts need to be joined.
    token_score = log1p(try_divide(col("with_token") - own_count, _SMOOTHING * prior))
    scores = (
        lookup_join(tokens, model, "token", "seen_token", "inner")
        .filter(col("size") > own_count)
        .groupBy("i_item_sk", "category")
        .agg(
            F.sum(
                when(col("token") == _BIAS_TOKEN, log(prior)).otherwise(token_score)
            ).alias("score")
        )
    )
    score_gap = F.round(
        F.max("score").over(Window.partitionBy("i_item_sk")) - col("score"), 9
    )
    predictions = (
        scores.withColumn("shortfall", score_gap)
        .groupBy("i_item_sk")
        .agg(
            F.min(when(col("shortfall") == 0, col("category"))).alias(
                "predicted_category"
            ),
            (1 / F.sum(exp(-col("shortfall")))).alias("confidence"),
        )
    )
    return tokenised.drop("tokens").join(predictions, "i_item_sk", "left")


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the leave-one-out accuracy over products with a known category."""
    is_correct = col("known_category").eqNullSafe(col("predicted_category"))
    return (
        predictions.dropna(subset="known_category")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )


def _product_tokens() -> Column:
    """Tokenise a product into the distinct words of its name, a price band and the bias token."""
    words = regexp_extract_all(
        lower(coalesce("i_product_name", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price = col("i_current_price")
    price_band = when(
        price.isNotNull(), concat(lit("price:"), floor(2 * log_amount(price)))
    )
    return array_compact(array_union(words, array(price_band, lit(_BIAS_TOKEN))))
