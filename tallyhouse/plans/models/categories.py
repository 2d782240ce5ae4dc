"""Naive Bayes classifier that predicts a product's category from the words in its description.

The model is a table of word and category counts applied with a join, so neither the
vocabulary nor the set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import timestamp_ntz_literal
from tallyhouse.functions.numbers import stable_sum
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import stage

_SMOOTHING = 0.1


def propose_categories(catalogue: DataFrame, trained_before: str) -> DataFrame:
    """Train on categorised products listed before ``trained_before`` and classify all others with a description.

    Only categories that share a word with the description are candidates. Descriptions with no
    in-vocabulary words fall back to the most frequent category.
    """
    words = F.array_distinct(
        F.regexp_extract_all("description", F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    is_training = F.col("category").isNotNull() & (
        F.col("listed_at") < timestamp_ntz_literal(trained_before)
    )
    described = catalogue.dropna(subset="description")
    products = stage(
        described.select(
            "stock_code",
            "category",
            words.alias("words"),
            is_training.alias("is_example"),
        )
    )
    training_set = products.filter("is_example")
    scoring_set = products.filter(~F.col("is_example"))

    category_stats = training_set.groupBy("category").agg(
        F.count("*").alias("products"), F.sum(F.size("words")).alias("used")
    )
    fallback_category = category_stats.select(
        _best_category(F.col("products"))
    ).scalar()
    predictions = (
        _compute_log_posteriors(scoring_set, training_set, category_stats)
        .groupBy("stock_code")
        .agg(_best_category(F.col("score")).alias("best"))
    )
    return scoring_set.join(predictions, "stock_code", "left").select(
        "stock_code",
        F.col("category").alias("listed_category"),
        F.coalesce("best", fallback_category).alias("predicted_category"),
    )


def _compute_log_posteriors(
    products: DataFrame, training_set: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Compute the unnormalized log posterior for each product and category that share a word."""
    counts = (
        training_set.select("category", F.explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    model = stage(
        counts.select(
            "word", "category", F.log1p(F.col("count") / _SMOOTHING).alias("evidence")
        ),
        "words",
    )
    matched = lookup(
        products.select("stock_code", F.explode("words").alias("word")),
        model,
        "word",
        "inner",
    )
    known_words = matched.groupBy("stock_code").agg(
        F.count_distinct("word").alias("known_words")
    )
    candidates = matched.groupBy("stock_code", "category").agg(
        stable_sum(F.col("evidence")).alias("evidence")
    )

    vocab_size = model.select(F.count_distinct("word")).scalar()
    log_denominator = F.log(F.col("used") + _SMOOTHING * vocab_size)
    score = (
        F.log("products") + F.col("evidence") - F.col("known_words") * log_denominator
    )
    return lookup(
        candidates.join(known_words, "stock_code"), category_stats, "category"
    ).withColumn("score", score)


def _best_category(score: Column) -> Column:
    return F.min(F.struct(-score, "category"))["category"]
