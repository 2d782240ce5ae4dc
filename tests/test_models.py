"""Tests for holdout accuracy on the sample data and for data leakage past the training cutoff."""

from datetime import datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans.models import queries
from tallyhouse.plans.models.recommendations import candidates
from tallyhouse.sql_specs import load_sql
from tests.comparison import assert_same_rows, run_sql, to_tuples
from tests.support import make_feed_rows, parse_utc, write_input


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def result(job, spark, data_dir) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas()


def run_reference_sql(name, data_dir) -> pd.DataFrame:
    return run_sql(data_dir, load_sql(name)).to_pandas()


def test_learned_limits_outperform_global_limit(spark, sample):
    sales = run_reference_sql("sale_lines", sample)
    scored = result(queries.learned_quantity_limits, spark, sample)
    is_train = sales.invoice_ts < "2011-07-01"

    def pinball_loss(limit):
        residual = scored.quantity - limit
        return np.maximum(0.99 * residual, -0.01 * residual).mean()

    assert sorted(scored.source_row_number) == sorted(
        sales[~is_train].source_row_number
    )
    assert 0.003 <= scored.is_anomaly.mean() <= 0.03
    assert pinball_loss(scored.quantity_limit) <= 0.9 * pinball_loss(
        sales[is_train].quantity.quantile(0.99)
    )


def test_forecast_outperforms_previous_quarter_mean(spark, sample):
    sales = run_reference_sql("sale_lines", sample)
    forecast = result(queries.demand_forecast, spark, sample)
    month = sales.invoice_ts.dt.strftime("%Y-%m")
    demand = (
        sales.groupby(["stock_code", month]).invoice_no.nunique().unstack(fill_value=0)
    )
    demand = demand[demand.loc[:, :"2011-09"].sum(axis=1) > 0]
    by_month = forecast.pivot(index="stock_code", columns="month_start")
    assert (
        by_month.actual_invoices.values == demand.loc[:, "2011-10":"2011-12"].values
    ).all()
    assert np.allclose(
        by_month.baseline_invoices.T, demand.loc[:, "2011-07":"2011-09"].mean(axis=1)
    )
    errors = (
        forecast[["forecast_invoices", "baseline_invoices"]]
        .sub(forecast.actual_invoices, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_invoices < errors.baseline_invoices


def test_repurchase_scores_rank_returning_customers_first(spark, sample):
    sales = run_reference_sql("sale_lines", sample)
    scores = result(queries.repurchase_scores, spark, sample)
    invoices = (
        sales[sales.invoice_ts < "2011-10-01"]
        .groupby("customer_id")
        .invoice_no.nunique()
    )
    assert dict(zip(scores.customer_id, scores.past_invoices)) == invoices.to_dict()
    assert (
        scores.bought_again
        == scores.customer_id.isin(sales[sales.invoice_ts >= "2011-10-01"].customer_id)
    ).all()
    pairwise_diffs = np.subtract.outer(
        *(
            scores[scores.bought_again == outcome].probability.values
            for outcome in (True, False)
        )
    )
    assert (1 + np.sign(pairwise_diffs).mean()) / 2 >= 0.75


def test_segments_are_compact_and_independent_of_partitioning(spark, sample, request):
    customers = result(queries.customer_segments, spark, sample)
    log_features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.35 * (points.values**2).sum()
    )

    request.getfixturevalue("as_if_large")
    recomputed = queries.customer_segments(spark, sample).select(
        "customer_id", "segment"
    )
    assert_same_rows(recomputed, list(zip(customers.customer_id, customers.segment)))


def test_most_predicted_categories_match_listed_categories(spark, sample):
    history = run_reference_sql("product_history", sample)
    predictions = result(queries.category_from_description, spark, sample)
    current = history[history.is_current & history.description.notna()].set_index(
        "stock_code"
    )
    is_new = (
        history.groupby("stock_code").valid_from.min()[current.index] >= "2011-01-01"
    )
    assert sorted(predictions.stock_code) == sorted(
        current[is_new | current.category.isna()].index
    )
    labeled = predictions.dropna(subset="listed_category")
    assert predictions.predicted_category.notna().all()
    assert (labeled.predicted_category == labeled.listed_category).mean() >= 0.65


def test_category_is_predicted_from_description_only(spark, tmp_path, as_if_large):
    train = [
        ("Red mug", "Kitchen"),
        ("Blue mug", "Kitchen"),
        ("Red rake", "Garden"),
        (None, "Toys"),
    ]
    holdout = [
        (" green RAKE", "Kitchen"),
        ("Green rake", None),
        ("???", "Garden"),
        (None, "Garden"),
    ]
    changes = [
        {
            "change_id": number,
            "stock_code": str(number),
            "description": description,
            "category": category,
            "effective_at": datetime(2010 if number < len(train) else 2011, 1, 1),
            "recorded_at": parse_utc("2011-01-01"),
        }
        for number, (description, category) in enumerate(train + holdout)
    ]
    predictions = queries.category_from_description(
        spark, write_input(tmp_path, "product_master", changes)
    )
    assert_same_rows(
        predictions,
        [("4", "Kitchen", "Garden"), ("5", None, "Garden"), ("6", "Garden", "Kitchen")],
    )


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sales = run_reference_sql("sale_lines", data_dir)
    recommendations = result(queries.product_recommendations, spark, data_dir)
    customer_sales = sales.dropna(subset="customer_id")
    train = customer_sales[customer_sales.invoice_ts < "2011-10-01"]
    holdout = customer_sales[customer_sales.invoice_ts >= "2011-10-01"]
    holdout_purchases = set(zip(holdout.customer_id, holdout.stock_code))
    popular = (
        train.groupby("stock_code")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_hits = sum(
        (customer, code) in holdout_purchases
        for customer, purchased in train.groupby("customer_id")
        .stock_code.agg(set)
        .items()
        for code in islice((code for code in popular if code not in purchased), 10)
    )
    assert list(recommendations.bought_later) == [
        pair in holdout_purchases
        for pair in zip(recommendations.customer_id, recommendations.stock_code)
    ]
    assert recommendations.bought_later.sum() > baseline_hits


def test_candidate_count_scales_linearly_with_basket_size(spark):
    large_baskets = spark.range(3000).selectExpr(
        "id % 3 AS customer_id", "id % 3 AS basket", "string(id div 3) AS item"
    )
    single_item_baskets = spark.range(3, 2003).selectExpr(
        "id AS customer_id", "id AS basket", "string(id % 1000) AS item"
    )
    assert candidates(
        large_baskets.union(single_item_baskets).selectExpr("*", "5 AS age"), 10
    ).count() <= 2 * (5000 + 10 * 2003)


def test_recommendation_lists_are_full_unless_candidates_are_exhausted(
    spark, odd_data, as_if_large
):
    sales = run_reference_sql("sale_lines", odd_data)
    train = sales[sales.invoice_ts < "2011-10-01"]
    recommendations = result(queries.product_recommendations, spark, odd_data)
    assert set(recommendations.customer_id) <= set(train.customer_id)
    for customer, purchased in train.groupby("customer_id").stock_code.agg(set).items():
        candidates = set(train.stock_code) - purchased
        recommended = recommendations[recommendations.customer_id == customer]
        assert sorted(recommended.position) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            recommended.stock_code.is_unique
            and set(recommended.stock_code) <= candidates
        )


def test_models_handle_minimal_history(spark, tmp_path):
    write_input(
        tmp_path,
        "invoice_feed",
        make_feed_rows({"invoice_date": "2011-09-01 10:00:00"}),
    )
    data_dir = write_input(tmp_path, "product_master", [])
    assert to_tuples(
        queries.learned_quantity_limits(spark, data_dir).select("quantity_limit")
    ) == [(1,)]
    assert (
        to_tuples(queries.demand_forecast(spark, data_dir).select("forecast_invoices"))
        == [(pytest.approx(1 / 3),)] * 3
    )
    assert to_tuples(queries.repurchase_scores(spark, data_dir)) == [
        (501, 1, 0.5, False)
    ]
    assert to_tuples(queries.customer_segments(spark, data_dir).select("segment")) == [
        (0,)
    ]
    assert queries.category_from_description(spark, data_dir).isEmpty()
