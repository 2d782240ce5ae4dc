"""Product recommendations for each identified customer, excluding products they have already bought.

Each customer is assigned to an audience, keyed by a popular product that they buy unusually often.
A product's score is its popularity in the coming season, boosted by its lift within that audience.
There is no pairwise join. A customer who has bought n products is joined to the top n + 10 of two
ranked lists, which yields at least ten new products, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import cast_to_date, timestamp_ntz_literal
from tallyhouse.functions.numbers import stable_sum
from tallyhouse.operators.grouping import totals, union_all
from tallyhouse.operators.joins import Lookup, lookup, lookup_all
from tallyhouse.operators.ordering import running_sums
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.plans.insights.customers import exclude_anonymous_sales
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import stage

_SEASON_DAYS = 92
_SEASON_WEIGHT = 2
_HALF_LIFE_DAYS = 45
# Pseudo-count of purchases that smooths an audience's lift towards 1.
_PRIOR_PURCHASES = 30

# Sentinel audience for the global ranking. Stock codes are never blank, so it cannot collide with a real audience.
_GLOBAL_AUDIENCE = ""
_RANKS_PER_ROW = 4096


def recommend(sales: DataFrame, cutoff: str, top_k: int = 10) -> DataFrame:
    """Return each customer's ``top_k`` new products as of the ``cutoff`` date, flagging those bought later."""
    age = F.datediff(timestamp_ntz_literal(cutoff), cast_to_date("invoice_ts"))
    interactions = sales.select("customer_id", "invoice_no", "stock_code", age).toDF(
        "customer_id", "basket", "item", "age"
    )
    interactions = stage(interactions.distinct(), "sold")
    history = interactions.filter(F.col("age") > 0)
    signals = union_all(
        candidates(history, top_k),
        exclude_anonymous_sales(interactions).select("customer_id", "item", "age"),
    )
    scored = signals.groupBy("customer_id", F.col("item").alias("stock_code")).agg(
        F.max("score").alias("score"),
        (F.count_if(F.col("age") > 0) > 0).alias("is_owned"),
        (F.count_if(F.col("age") <= 0) > 0).alias("bought_later"),
    )
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    )
    ranked = scored.filter(F.col("score").isNotNull() & ~F.col("is_owned")).withColumn(
        "position", position
    )
    return ranked.filter(F.col("position") <= top_k).select(
        "customer_id", "position", "stock_code", "bought_later"
    )


def candidates(history: DataFrame, top_k: int) -> DataFrame:
    """Return scored candidate items per customer, a superset of their ``top_k`` unpurchased items."""
    basket_counts = (
        exclude_anonymous_sales(history)
        .groupBy("customer_id", "item")
        .agg(F.count_distinct("basket").alias("times"))
    )
    purchases, popularity = run_in_parallel(
        history.sparkSession,
        lambda: stage(basket_counts),
        lambda: stage(_compute_popularity(history)),
    )
    items = totals(purchases.groupBy("item"), item_times="times", buyers=F.lit(1))
    items = stage(
        items.withColumn(
            "share", F.col("item_times") / purchases.select(F.sum("times")).scalar()
        ),
        "items",
    )
    customers = stage(_assign_audiences(purchases, items), "customers")

    global_scores = popularity.withColumn("audience", F.lit(_GLOBAL_AUDIENCE))
    scores = union_all(
        global_scores, _score_audience_items(purchases, customers, items, popularity)
    )
    ranked = running_sums(
        stage(scores, "lists"), ["audience"], [F.desc("score"), "item"], rank=F.lit(1)
    )
    candidate_ranks = _generate_candidate_ranks(
        customers.withColumn(
            "audience", F.explode(F.array("audience", F.lit(_GLOBAL_AUDIENCE)))
        ),
        top_k,
    )
    return lookup(candidate_ranks, ranked, ["audience", "rank"], "inner").select(
        "customer_id", "item", "score"
    )


def _compute_popularity(history: DataFrame) -> DataFrame:
    """Score each item by its basket count, weighted by recency and boosted for baskets in the coming season."""
    age = F.col("age")
    weight = F.pow(0.5, age / _HALF_LIFE_DAYS) + _SEASON_WEIGHT * (
        age % 365 > 365 - _SEASON_DAYS
    ).cast("int")
    basket_items = history.groupBy("basket", "item").agg(F.min(age).alias("age"))
    return basket_items.groupBy("item").agg(stable_sum(weight).alias("score"))


def _assign_audiences(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Return each customer's distinct item count (``owned``) and highest-affinity item (``audience``)."""
    customer_totals = totals(purchases.groupBy("customer_id"), customer_times="times")
    enriched = lookup_all(
        purchases, Lookup(items, "item"), Lookup(customer_totals, "customer_id")
    )
    affinity = (F.col("times") - F.col("customer_times") * F.col("share")) * F.sqrt(
        "buyers"
    )
    top_item = F.max(F.struct(affinity, "item"))["item"]
    return enriched.groupBy("customer_id").agg(
        F.count("*").alias("owned"), top_item.alias("audience")
    )


def _score_audience_items(
    purchases: DataFrame, customers: DataFrame, items: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return each audience's items with a lift above 1, scored as popularity times lift."""
    audience_items = stage(
        totals(
            lookup(purchases, customers, "customer_id").groupBy("audience", "item"),
            "times",
        )
    )
    audience_totals = totals(audience_items.groupBy("audience"), group_times="times")
    enriched = lookup_all(
        audience_items,
        Lookup(audience_totals, "audience"),
        Lookup(items, "item"),
        Lookup(popularity, "item"),
    )
    lift = (F.col("times") + _PRIOR_PURCHASES) / (
        F.col("group_times") * F.col("share") + _PRIOR_PURCHASES
    )
    return enriched.filter(lift > 1).select(
        "audience", "item", (F.col("score") * lift).alias("score")
    )


def _generate_candidate_ranks(customers: DataFrame, top_k: int) -> DataFrame:
    """Generate ranks 1 to n + ``top_k`` for each customer, where n is their distinct item count."""
    max_rank = F.col("owned") + top_k
    chunk_start = F.col("first")
    # Chunk the ranks to avoid skew: a customer who has bought most of the catalogue is spread across tasks.
    chunks = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + _RANKS_PER_ROW - 1, max_rank))
    ).alias("rank")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(customers), "customer_id", chunk_start
    )
    return repartitioned.select("customer_id", "audience", ranks)
