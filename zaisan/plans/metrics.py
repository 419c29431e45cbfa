"""Named-metric jobs over the customer star and the product catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaisan.functions.columns import sql_ratio_half_up
from zaisan.operators.metrics import CUSTOMER_STAR, PRODUCT_STAR, Request, answer_requests, star_metrics
from zaisan.operators.tax import inheritance_tax
from zaisan.plans.common import LATEST_CUSTOMER_SQL, TAX_SQL, customers, table


def star_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The star: current customers and their child tables (trades once per id)."""
    return {
        "customers": customers(spark, base),
        "lots": table(spark, base, "fact_portfolio"),
        "trades": table(spark, base, "fact_transaction").dropDuplicates(["transaction_id"]),
        "family": table(spark, base, "dim_family"),
        "events": table(spark, base, "dim_life_event"),
    }


WEALTH_METRICS = ("customer_count", "total_assets", "mean_assets", "total_market_value", "total_gain",
                  "trade_count", "trade_amount")


def wealth_metrics(spark: SparkSession, base: str, metrics=WEALTH_METRICS,
                   dims=("segment", "asset_class")) -> DataFrame:
    """Named wealth metrics by the chosen dimensions, each at its own grain."""
    return star_metrics(star_tables(spark, base), list(metrics), list(dims))


_SAME = "{a}.segment IS NOT DISTINCT FROM {b}.segment AND {a}.asset_class IS NOT DISTINCT FROM {b}.asset_class"

WEALTH_METRICS_SQL = f"""
WITH c AS ({LATEST_CUSTOMER_SQL}),
tr AS (SELECT DISTINCT * FROM fact_transaction),
l AS (SELECT c.segment, p.asset_class, CAST(sum(p.market_value) AS DECIMAL(28,0)) AS mv,
             CAST(sum(p.unrealized_gain) AS DECIMAL(28,0)) AS g
      FROM fact_portfolio p JOIN c USING (customer_id) GROUP BY 1, 2),
t AS (SELECT c.segment, x.asset_class, count(*) AS n, CAST(sum(x.amount) AS DECIMAL(28,0)) AS a
      FROM tr x JOIN c USING (customer_id) GROUP BY 1, 2),
pc AS (SELECT c.segment, k.asset_class, count(*) AS cc, CAST(sum(c.total_assets) AS DECIMAL(28,0)) AS ta
       FROM (SELECT DISTINCT customer_id, asset_class FROM
               (SELECT customer_id, asset_class FROM fact_portfolio
                UNION ALL SELECT customer_id, asset_class FROM tr)) k
       JOIN c USING (customer_id) GROUP BY 1, 2),
keys AS (SELECT segment, asset_class FROM l UNION SELECT segment, asset_class FROM t)
SELECT keys.segment, keys.asset_class, coalesce(pc.cc, 0) AS customer_count, pc.ta AS total_assets,
       {sql_ratio_half_up('pc.ta', 'pc.cc', 0, 28)} AS mean_assets, l.mv AS total_market_value,
       l.g AS total_gain, coalesce(t.n, 0) AS trade_count, t.a AS trade_amount
FROM keys
LEFT JOIN pc ON {_SAME.format(a='keys', b='pc')}
LEFT JOIN l ON {_SAME.format(a='keys', b='l')}
LEFT JOIN t ON {_SAME.format(a='keys', b='t')}
"""


CROSS_FACT_METRICS = ("customer_count", "total_assets", "lot_count", "market_value", "trade_count",
                      "trade_amount", "heir_count")


def cross_fact_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per manager: customer, lot, trade and heir measures, each computed on its own table."""
    return star_metrics(star_tables(spark, base), list(CROSS_FACT_METRICS), ["rm_name"])


CROSS_FACT_METRICS_SQL = f"""
WITH c AS ({LATEST_CUSTOMER_SQL}),
a AS (SELECT rm_name, count(*) AS customer_count, CAST(sum(total_assets) AS DECIMAL(28,0)) AS total_assets
      FROM c GROUP BY rm_name),
l AS (SELECT c.rm_name, count(*) AS lot_count, CAST(sum(p.market_value) AS DECIMAL(28,0)) AS market_value
      FROM fact_portfolio p JOIN c USING (customer_id) GROUP BY c.rm_name),
t AS (SELECT c.rm_name, count(*) AS trade_count, CAST(sum(x.amount) AS DECIMAL(28,0)) AS trade_amount
      FROM (SELECT DISTINCT * FROM fact_transaction) x JOIN c USING (customer_id) GROUP BY c.rm_name),
f AS (SELECT c.rm_name, count(*) FILTER (WHERE f.is_heir) AS heir_count
      FROM dim_family f JOIN c USING (customer_id) GROUP BY c.rm_name)
SELECT a.rm_name, a.customer_count, a.total_assets, coalesce(l.lot_count, 0) AS lot_count, l.market_value,
       coalesce(t.trade_count, 0) AS trade_count, t.trade_amount, coalesce(f.heir_count, 0) AS heir_count
FROM a LEFT JOIN l ON a.rm_name IS NOT DISTINCT FROM l.rm_name
LEFT JOIN t ON a.rm_name IS NOT DISTINCT FROM t.rm_name
LEFT JOIN f ON a.rm_name IS NOT DISTINCT FROM f.rm_name
"""


def product_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Product and rule counts and amount ranges per product category and target life event."""
    prods = table(spark, base, "dim_trust_product").select(
        "product_id", "product_category", F.col("is_active").alias("product_active"), "interest_rate_max")
    rules = table(spark, base, "dim_product_recommendation").join(prods, "product_id")
    return rules.groupBy("product_category", "target_life_event").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.count(F.lit(1)).alias("rule_count"),
        F.count_if(F.col("is_active") & F.col("product_active")).alias("active_rule_count"),
        F.min("target_assets_min").alias("min_assets_floor"),
        F.max("interest_rate_max").alias("max_rate"))


PRODUCT_METRICS_SQL = """
SELECT p.product_category, r.target_life_event, count(DISTINCT r.product_id) AS product_count,
       count(*) AS rule_count, count(*) FILTER (WHERE r.is_active AND p.is_active) AS active_rule_count,
       min(r.target_assets_min) AS min_assets_floor, max(p.interest_rate_max) AS max_rate
FROM dim_product_recommendation r JOIN dim_trust_product p USING (product_id)
GROUP BY 1, 2
"""


def fact_rows(spark: SparkSession, base: str, date_from: dt.date = dt.date(2026, 1, 1),
              date_to: dt.date = dt.date(2026, 3, 31), trade_type: str = "売却") -> DataFrame:
    """Trades of one type in a date range, with their customer's segment, manager and prefecture."""
    trades = (table(spark, base, "fact_transaction")
              .filter(F.col("transaction_date").between(F.lit(date_from), F.lit(date_to))
                      & (F.col("transaction_type") == trade_type))
              .select("transaction_id", "customer_id", "transaction_date", "security_code", "amount", "tax")
              .dropDuplicates(["transaction_id"]))
    cust = customers(spark, base).select("customer_id", "segment", "rm_name", "prefecture")
    return trades.join(cust, "customer_id", "left").select(
        "transaction_id", "customer_id", "transaction_date", "security_code", "amount", "tax", "segment",
        "rm_name", "prefecture")


FACT_ROWS_SQL = f"""
SELECT x.transaction_id, x.customer_id, x.transaction_date, x.security_code, x.amount, x.tax,
       c.segment, c.rm_name, c.prefecture
FROM (SELECT DISTINCT * FROM fact_transaction) x LEFT JOIN ({LATEST_CUSTOMER_SQL}) c USING (customer_id)
WHERE x.transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND x.transaction_type = '売却'
"""


#: Sample questions: funding needs, foreign shares, grandchildren, and products for education.
METRIC_REQUESTS = (
    Request("q1", {"customer_count": "customer_count", "total_market_value": "total_market_value"}, "segment",
            {"events": {"event_type": "教育資金", "urgency": "高"}}),
    Request("q2", {"total_market_value": "total_market_value", "trade_amount": "trade_amount"}, "rm_name",
            {"lots": {"asset_class": "外国株式"}}),
    Request("q3", {"total_assets": "total_assets", "total_tax": "inheritance_tax"}, "prefecture",
            {"family": {"relationship": "孫"}}),
    Request("q4", {"product_count": "product_count", "rule_count": "rule_count"}, "product_category",
            {"rules": {"target_life_event": "教育資金"}}, "products"),
)


def metric_requests(spark: SparkSession, base: str, requests=METRIC_REQUESTS) -> DataFrame:
    """Answers to business questions that name metrics, a dimension and filters on related tables."""
    star = star_tables(spark, base)
    star["estates"] = inheritance_tax(star["customers"], star["family"]).select("customer_id", "estimated_tax")
    products = {"products": table(spark, base, "dim_trust_product"),
                "rules": table(spark, base, "dim_product_recommendation")}
    return answer_requests(requests, {"customers": (CUSTOMER_STAR, star), "products": (PRODUCT_STAR, products)})


METRIC_REQUESTS_SQL = f"""
WITH c AS ({LATEST_CUSTOMER_SQL}),
trades AS (SELECT customer_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM fact_transaction) GROUP BY 1),
lots AS (SELECT customer_id, sum(market_value) AS value FROM fact_portfolio GROUP BY 1),
foreign_lots AS (SELECT customer_id, sum(market_value) AS value FROM fact_portfolio
                 WHERE asset_class = '外国株式' GROUP BY 1),
taxes AS (SELECT customer_id, estimated_tax FROM ({TAX_SQL})),
q1 AS (SELECT segment AS grp, count(*) AS a, sum(value) AS b FROM c LEFT JOIN lots USING (customer_id)
       WHERE customer_id IN (SELECT customer_id FROM dim_life_event WHERE event_type = '教育資金' AND urgency = '高')
       GROUP BY 1),
q2 AS (SELECT rm_name AS grp, sum(value) AS a, sum(amount) AS b
       FROM c JOIN foreign_lots USING (customer_id) LEFT JOIN trades USING (customer_id) GROUP BY 1),
q3 AS (SELECT prefecture AS grp, sum(total_assets) AS a, sum(estimated_tax) AS b
       FROM c LEFT JOIN taxes USING (customer_id)
       WHERE customer_id IN (SELECT customer_id FROM dim_family WHERE relationship = '孫') GROUP BY 1),
q4 AS (SELECT product_category AS grp, count(DISTINCT product_id) AS a, count(*) AS b
       FROM dim_trust_product JOIN dim_product_recommendation r USING (product_id)
       WHERE r.target_life_event = '教育資金' GROUP BY 1)
SELECT request, grp, metric, CAST(coalesce(value, 0) AS DECIMAL(28,2)) AS value FROM (
  SELECT 'q1' AS request, grp, unnest(['customer_count', 'total_market_value']) AS metric,
         unnest([a::DECIMAL(28,2), b::DECIMAL(28,2)]) AS value FROM q1
  UNION ALL SELECT 'q2', grp, unnest(['total_market_value', 'trade_amount']), unnest([a::DECIMAL(28,2), b::DECIMAL(28,2)]) FROM q2
  UNION ALL SELECT 'q3', grp, unnest(['total_assets', 'total_tax']), unnest([a::DECIMAL(28,2), b::DECIMAL(28,2)]) FROM q3
  UNION ALL SELECT 'q4', grp, unnest(['product_count', 'rule_count']), unnest([a::DECIMAL(28,2), b::DECIMAL(28,2)]) FROM q4)
"""
