"""Customers scored by how recently, how often and for how much they ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import exact_sum, money
from salesmart.operators.profiling import order_statistics
from salesmart.sources.storage import cut_lineage

SCORES = 5


def _limit_ranks(total: Column) -> Column:
    """The places of the values from which on the scores 2, 3, ... are given."""
    return F.array(*[F.struct(F.floor(total * k / SCORES).alias("rank")) for k in range(1, SCORES)])


def customer_rfm_scores(lines: DataFrame) -> DataFrame:
    """One row per customer: days since the latest order, orders and revenue, each with a score
    from 1 to 5 (best), the share of customers that are no better in it, in fifths, rounded up.

    Equal values share a score. Days count back from the latest order of all. Lines without
    customer or order date are left out; a customer without any sales figure has revenue 0.

    A score depends only on whether a value reaches the exact fifths of all customers' values,
    so no task ever ranks all customers. The figures per customer are checkpointed once, as
    the fifths and the scores both need them.
    """
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    figures = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("latest"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(exact_sum("sales"), F.lit(0)).alias("revenue"),
    )
    customers = cut_lineage(figures)
    last_day = customers.agg(F.max("latest")).scalar()
    customers = customers.withColumn("recency_days", F.datediff(last_day, "latest"))
    # What each score ranks customers by, larger being better.
    measures = {"recency_score": F.unix_date("latest"), "frequency_score": F.col("orders"),
                "revenue_score": F.col("revenue")}
    values = customers.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), value.cast("decimal(38,12)").alias("value"))
        for name, value in measures.items()])))
    limits = cut_lineage(order_statistics(values, _limit_ranks))

    reached = {name: limits.where(F.col("column_name") == name).agg(F.collect_list("value")).scalar() for name in measures}
    limited = customers.withColumns({f"_{name}": limit for name, limit in reached.items()})

    def score(name: str) -> Column:
        return (F.size(F.filter(f"_{name}", lambda limit: limit <= measures[name])) + 1).alias(name)

    return limited.select("customer_id", "recency_days", "orders", money(F.col("revenue")).alias("total_revenue"),
                          *[score(name) for name in measures])


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(order_date) AS latest, count(DISTINCT order_id) AS orders,
                  sum(sales::DECIMAL(18,4)) AS revenue
           FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT customer_id, ((SELECT max(latest) FROM c) - latest)::INTEGER AS recency_days, orders,
       round(revenue, 2)::DOUBLE AS total_revenue,
       ((5 * count(*) OVER (ORDER BY latest) + count(*) OVER () - 1) // count(*) OVER ())::INTEGER AS recency_score,
       ((5 * count(*) OVER (ORDER BY orders) + count(*) OVER () - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       ((5 * count(*) OVER (ORDER BY revenue) + count(*) OVER () - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM c
"""
