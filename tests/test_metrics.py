"""Metric jobs against reference SQL, and the no-double-counting law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zaisan.operators.metrics import star_metrics
from zaisan.plans import metrics
from conftest import assert_same_rows, data_set

CASES = [
    (metrics.wealth_metrics, metrics.WEALTH_METRICS_SQL),
    (metrics.cross_fact_metrics, metrics.CROSS_FACT_METRICS_SQL),
    (metrics.product_metrics, metrics.PRODUCT_METRICS_SQL),
    (metrics.metric_requests, metrics.METRIC_REQUESTS_SQL),
    (metrics.fact_rows, metrics.FACT_ROWS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, dataset):
    base = data_set(dataset)
    assert_same_rows(job(spark, base), sql, base)


def test_grand_totals_equal_single_table_totals(spark):
    base = data_set("odd")
    tables = metrics.star_tables(spark, base)
    out = metrics.cross_fact_metrics(spark, base)
    totals = out.agg(*[F.sum(c).alias(c) for c in ("lot_count", "market_value", "trade_count")]).first()
    known = tables["customers"].select("customer_id")
    lots = tables["lots"].join(known, "customer_id")
    trades = tables["trades"].join(known, "customer_id")
    assert totals["lot_count"] == lots.count()
    assert totals["market_value"] == lots.agg(F.sum("market_value")).first()[0]
    assert totals["trade_count"] == trades.count()


def test_child_metric_by_sibling_dimension_is_an_error(spark):
    tables = metrics.star_tables(spark, data_set("odd"))
    with pytest.raises(ValueError):
        star_metrics(tables, ["trade_count"], ["relationship"])


def test_filters_on_several_tables_count_each_customer_once(spark):
    tables = {
        "customers": spark.createDataFrame([("a", "x", 1), ("b", "x", 10), ("c", None, 100)],
                                           "customer_id string, segment string, total_assets int"),
        "lots": spark.createDataFrame([("a", "S", 5), ("a", "S", 6), ("a", None, 7), ("b", "S", 8), ("z", "S", 9)],
                                      "customer_id string, asset_class string, market_value int"),
        "events": spark.createDataFrame([("a", "E", "hi"), ("a", "E", "hi"), ("b", "E", "lo"), ("b", "F", "hi"),
                                         ("c", "E", "hi")], "customer_id string, event_type string, urgency string"),
    }
    ask = ["customer_count", "total_assets", "total_market_value", "event_count"]
    rows = lambda where: {tuple(r) for r in star_metrics(tables, ask, ["segment"], where).collect()}
    assert rows({"events": {"event_type": "E", "urgency": "hi"}}) == {(None, 1, 100, None, 1), ("x", 1, 1, 18, 2)}
    assert rows({"events": {"event_type": "E"}, "lots": {"asset_class": "S"}}) == {("x", 2, 11, 19, 3)}
    assert rows({"lots": {"asset_class": None}}) == {("x", 1, 1, 7, 2)}
    with pytest.raises(ValueError):
        star_metrics(tables, ask, ["segment"], {"lots": {"colour": "red"}})
