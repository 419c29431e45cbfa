"""Usage-log jobs against reference SQL, plus loading and routing behaviour."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from zaisan.plans import usage
from conftest import assert_same_rows, data_set

CASES = [
    (usage.request_history, usage.REQUEST_HISTORY_SQL),
    (usage.daily_usage, usage.DAILY_USAGE_SQL),
    (usage.feedback_events, usage.FEEDBACK_EVENTS_SQL),
    (usage.tool_usage, usage.TOOL_USAGE_SQL),
    (usage.model_access_audit, usage.MODEL_ACCESS_AUDIT_SQL),
    (usage.route_questions, usage.ROUTE_QUESTIONS_SQL),
    (usage.tag_business_terms, usage.TAG_BUSINESS_TERMS_SQL),
    (usage.load_usage_log, usage.LOAD_USAGE_LOG_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, dataset):
    base = data_set(dataset)
    assert_same_rows(job(spark, base), sql, base)


def test_quantiles_within_one_percent_of_exact_rank(spark):
    base = data_set("sf0.01")
    got = {(r["tool"], r["day"]): r for r in usage.tool_latency_quantiles(spark, base).collect()}
    calls = usage.usage_ops.tool_calls(usage._requests(spark, base)).withColumn("day", F.to_date("start_time"))
    groups = calls.groupBy("tool", "day").agg(F.sort_array(F.collect_list("latency_ms")).alias("l")).collect()
    assert groups
    for g in groups:
        r = got[(g["tool"], g["day"])]
        values = g["l"]
        n = len(values)
        assert r["calls"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"])):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - exact) <= slack for rank in ranks)


def test_reload_of_one_day_replaces_only_that_day(spark):
    base = data_set("sf0.01")
    out = tempfile.mkdtemp(prefix="usage-load-")
    log = usage.table(spark, base, "agent_usage")
    first = usage.write_usage_log(log, out).count()
    one_day = log.filter(F.to_date("start_time") == F.lit("2026-02-01"))
    again = usage.write_usage_log(one_day, out)
    assert again.count() == first
    assert again.groupBy("request_id").count().filter("count > 1").count() == 0


def test_routing_examples(spark):
    # Questions made up for the test.
    rows = [("q1", "顧客の資産状況を教えて"), ("q2", "最新のニュースは？"), ("q3", "ローンの金利は"),
            ("q4", "保有銘柄のアナリスト評価"), ("q5", "こんにちは"), ("q6", None)]
    df = spark.createDataFrame(rows, "request_id string, question string")
    got = {(r[0], r[1]) for r in usage.route(df).select("request_id", F.explode("sources")).collect()}
    assert got == {("q1", "wealth"), ("q2", "news"), ("q3", "documents"), ("q4", "wealth"),
                   ("q4", "reports"), ("q5", "none"), ("q6", "none")}


def test_longest_synonym_wins(spark):
    # Questions made up for the test.
    df = spark.createDataFrame([("a", "総資産の推移"), ("b", "資産と年齢"), ("c", "ＡＮＡ アナリスト評価")],
                               "request_id string, question string")
    got = {r[0]: sorted(r[1]) for r in usage.tag_terms(df).select("request_id", "terms").collect()}
    assert got == {"a": ["total_assets"], "b": ["age", "total_assets"], "c": ["rating"]}
