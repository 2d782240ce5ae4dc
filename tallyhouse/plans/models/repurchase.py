"""Repurchase propensity for each identified customer.

A logistic regression is trained on recency, tenure and frequency as of one period before the cutoff,
labelled by whether the customer bought during that period. It then scores the same features at the cutoff.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import cast_to_date, timestamp_ntz_literal
from tallyhouse.functions.numbers import stable_sum
from tallyhouse.plans.insights.customers import exclude_anonymous_sales
from tallyhouse.sources.scratch import stage

_FEATURES = ("recency", "tenure", "frequency", "recent_frequency")
_HALF_LIFE_DAYS = 180


def score_repurchase(
    sales: DataFrame, cutoff: str, horizon_months: int = 3
) -> DataFrame:
    """Return the repurchase probability and outcome over ``horizon_months`` for customers seen before ``cutoff``."""
    purchases = exclude_anonymous_sales(sales).select(
        "customer_id", "invoice_no", cast_to_date("invoice_ts").alias("day")
    )
    purchases = stage(purchases.distinct(), "visits")
    cutoff_date = cast_to_date(timestamp_ntz_literal(cutoff))
    probability = _fit_model(
        stage(
            _build_labelled_features(
                purchases, F.add_months(cutoff_date, -horizon_months), cutoff_date
            ),
            "training",
        )
    )
    customers = _build_labelled_features(
        purchases, cutoff_date, F.add_months(cutoff_date, horizon_months)
    )
    return customers.select(
        "customer_id", "past_invoices", probability.alias("probability"), "bought_again"
    )


def _build_labelled_features(
    purchases: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Build customer features as of ``start``, labelled by whether the customer bought in ``[start, end)``."""
    day = F.col("day")
    age = F.when(day < start, F.datediff(start, day))
    invoices = (
        purchases.filter(day < end)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min(age).alias("newest"),
            F.max(age).alias("oldest"),
            F.bool_or(day >= start).alias("is_later"),
        )
    )
    customers = invoices.groupBy("customer_id").agg(
        F.count("oldest").alias("past_invoices"),
        F.log1p(F.min("newest")).alias("recency"),
        F.log1p(F.max("oldest")).alias("tenure"),
        F.log1p(F.count("oldest")).alias("frequency"),
        F.log1p(stable_sum(F.pow(0.5, F.col("oldest") / _HALF_LIFE_DAYS))).alias(
            "recent_frequency"
        ),
        F.bool_or("is_later").alias("bought_again"),
    )
    return customers.filter(F.col("past_invoices") > 0)


def _fit_model(training: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if either class is absent."""
    customer_count, buyer_count = training.select(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if buyer_count in (0, customer_count):
        return F.lit((buyer_count + 1) / (customer_count + 2))
    labelled = training.withColumn("label", F.col("bought_again").cast("double"))
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        labelled
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=0.005).fit(examples)
    # Round the coefficients to remove floating-point noise caused by partition order.
    terms = (
        round(float(weight), 4) * F.col(name)
        for weight, name in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, round(model.intercept, 4))))
