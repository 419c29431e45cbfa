"""News jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zaisan.operators import news
from conftest import assert_same_rows


def test_alerts_on_a_widely_held_security_are_spread_over_tasks(spark):
    lots = spark.range(20_000).select(
        F.concat(F.lit("C"), "id").alias("customer_id"), F.when(F.col("id") % 50 > 0, "7203").otherwise("6758").alias("security_code"),
        F.lit("N").alias("security_name"), F.when(F.col("id") % 7 > 0, F.lit(5)).alias("market_value"))
    articles = spark.range(40).select(
        F.concat(F.lit("A"), "id").alias("news_id"), F.lit("T").alias("title"), F.lit("Positive ").alias("sentiment"),
        F.when(F.col("id") > 0, "7203").otherwise("6758, 9984").alias("related_securities"))
    alerts = news.holding_alerts(lots.union(lots), articles.union(articles))
    tasks = alerts.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(t["n"] for t in tasks) == 19_600 * 39 + 400 == alerts.distinct().count()
    assert max(t["n"] for t in tasks) < 19_600 * 39 / 2
    assert {r[0] for r in alerts.select("alert").distinct().collect()} == {"好材料"}
