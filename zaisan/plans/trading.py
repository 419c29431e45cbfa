"""What customers' trades say about gains, target prices and news.

For prices and news, trades are first summed up per security and day.  Each report or article then
asks for the days of its own window, so the join key is (security, day): a
security with a tenth of all trades is spread over its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zaisan.functions.columns import split_codes
from zaisan.operators import positions
from zaisan.operators.affinity import suggest_items
from zaisan.plans.common import table

AS_OF = dt.date(2026, 3, 31)
BUY, SELL = "買付", "売却"


def realized_gains(spark: SparkSession, base: str) -> DataFrame:
    """Gain of every sale at the moving average cost of the customer's position, over the whole history."""
    return positions.realized_gains(table(spark, base, "fact_transaction"), BUY, SELL)


def target_price_outcomes(spark: SparkSession, base: str, as_of: dt.date = AS_OF, days: int = 180) -> DataFrame:
    """Whether each report's target price was reached, missed or is still open, judged by later trades."""
    reports = table(spark, base, "analyst_reports").select(
        "report_id", "security_code", "publish_date", "target_price", "current_price")
    daily = (table(spark, base, "fact_transaction")
             .filter(F.col("transaction_type").isin(BUY, SELL) & F.col("price").isNotNull()
                     & (F.col("transaction_date") <= F.lit(as_of)))
             .groupBy("security_code", F.col("transaction_date").alias("day"))
             .agg(F.min("price").alias("low"), F.max("price").alias("high")))
    first = F.date_add("publish_date", 1)
    last = F.least(F.date_add("publish_date", days), F.lit(as_of))
    up = F.col("target_price") > F.col("current_price")
    down = F.col("target_price") < F.col("current_price")
    hit = (up & (F.col("high") >= F.col("target_price"))) | (down & (F.col("low") <= F.col("target_price")))
    seen = (reports.filter(F.col("security_code").isNotNull() & (first <= last))
            .withColumn("day", F.explode(F.sequence(first, last)))
            .join(daily, ["security_code", "day"]).groupBy("report_id")
            .agg(F.min("low").alias("low_price"), F.max("high").alias("high_price"),
                 F.min(F.when(hit, F.col("day"))).alias("reached_date")))
    outcome = F.when(up | down, F.when(F.col("reached_date").isNotNull(), "reached")
                     .when(F.date_add("publish_date", days) > F.lit(as_of), "open").otherwise("missed"))
    return reports.join(seen, "report_id", "left").select(
        "report_id", "security_code", "publish_date", "low_price", "high_price", "reached_date",
        outcome.alias("outcome"))


TARGET_PRICE_OUTCOMES_SQL = """
WITH t AS (
  SELECT r.report_id, min(price) AS low_price, max(price) AS high_price,
         min(transaction_date) FILTER ((target_price > r.current_price AND price >= target_price)
                                    OR (target_price < r.current_price AND price <= target_price)) AS reached_date
  FROM analyst_reports r JOIN fact_transaction x
    ON x.security_code = r.security_code AND x.transaction_date > r.publish_date
   AND x.transaction_date <= r.publish_date + 180 AND x.transaction_date <= DATE '2026-03-31'
  WHERE x.transaction_type IN ('買付', '売却') AND x.price IS NOT NULL
  GROUP BY r.report_id)
SELECT report_id, security_code, publish_date, low_price, high_price, reached_date,
       CASE WHEN target_price IS NULL OR current_price IS NULL OR target_price = current_price THEN NULL
            WHEN reached_date IS NOT NULL THEN 'reached'
            WHEN publish_date + 180 > DATE '2026-03-31' THEN 'open' ELSE 'missed' END AS outcome
FROM analyst_reports LEFT JOIN t USING (report_id)
"""


def news_trade_response(spark: SparkSession, base: str, days: int = 5) -> DataFrame:
    """Amounts bought and sold of each named security in the ``days`` before and from each article's day on.

    A trade near several articles counts for each of them.
    """
    items = (table(spark, base, "news_articles")
             .select("news_id", "related_securities", "publish_date", "sentiment").dropDuplicates(["news_id"])
             .withColumn("security_code", F.explode(F.array_distinct(split_codes("related_securities"))))
             .drop("related_securities"))
    trades = (table(spark, base, "fact_transaction")
              .filter(F.col("transaction_type").isin(BUY, SELL) & F.col("security_code").isNotNull())
              .select("transaction_id", "security_code", F.col("transaction_date").alias("day"),
                      "transaction_type", "amount").dropDuplicates(["transaction_id"]))

    def amount(kind: str) -> Column:
        return F.sum(F.when(F.col("transaction_type") == kind, F.col("amount")))

    daily = trades.groupBy("security_code", "day").agg(amount(BUY).alias("bought"), amount(SELL).alias("sold"))
    asked = items.withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))) \
        .withColumn("day", F.date_add("publish_date", F.col("offset")))
    sums = [F.coalesce(F.sum(F.when(F.col("offset") < 0 if when == "before" else F.col("offset") >= 0, F.col(side))),
                       F.lit(0)).cast("decimal(28,0)").alias(f"{side}_{when}")
            for side in ("bought", "sold") for when in ("before", "after")]
    return asked.join(daily, ["security_code", "day"], "left") \
        .groupBy("news_id", "security_code", "publish_date", "sentiment").agg(*sums)


NEWS_TRADE_RESPONSE_SQL = """
WITH n AS (SELECT DISTINCT news_id, publish_date, sentiment, unnest(list_filter(list_transform(
             regexp_split_to_array(related_securities, '[,、]'), lambda p: trim(p, ' 　')), lambda p: p <> ''))
             AS security_code
           FROM news_articles),
x AS (SELECT DISTINCT transaction_id, security_code, transaction_date, transaction_type, amount FROM fact_transaction)
SELECT news_id, n.security_code, publish_date, sentiment,
  CAST(coalesce(sum(amount) FILTER (transaction_type = '買付' AND transaction_date < publish_date), 0) AS DECIMAL(28,0)) AS bought_before,
  CAST(coalesce(sum(amount) FILTER (transaction_type = '買付' AND transaction_date >= publish_date), 0) AS DECIMAL(28,0)) AS bought_after,
  CAST(coalesce(sum(amount) FILTER (transaction_type = '売却' AND transaction_date < publish_date), 0) AS DECIMAL(28,0)) AS sold_before,
  CAST(coalesce(sum(amount) FILTER (transaction_type = '売却' AND transaction_date >= publish_date), 0) AS DECIMAL(28,0)) AS sold_after
FROM n LEFT JOIN x ON x.security_code = n.security_code
  AND x.transaction_date BETWEEN publish_date - 5 AND publish_date + 4
GROUP BY ALL
"""


def suggest_securities(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Up to ``k`` securities per customer that holders of the same securities also hold."""
    return suggest_items(table(spark, base, "fact_portfolio").select("customer_id", "security_code"), k)


SUGGEST_SECURITIES_SQL = """
WITH h AS (SELECT DISTINCT customer_id, security_code AS code FROM fact_portfolio WHERE security_code IS NOT NULL),
n AS (SELECT code, count(*) AS holders FROM h GROUP BY code),
b AS (SELECT x.code, y.code AS other, count(*) AS shared FROM h x JOIN h y USING (customer_id)
      WHERE x.code <> y.code GROUP BY ALL),
s AS (SELECT customer_id, other, sum(shared / holders) AS score FROM h JOIN b USING (code) JOIN n USING (code) GROUP BY ALL)
SELECT * FROM (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 6) DESC, other) AS INTEGER)
         AS rank, other AS security_code, score
  FROM s WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.customer_id = s.customer_id AND h.code = s.other)) WHERE rank <= 3
"""
