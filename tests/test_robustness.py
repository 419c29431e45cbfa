"""Results that must not depend on the session's time zone, partitions, arrival order or earlier loads.

The small rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_set
from zaisan.operators import enrich
from zaisan.operators.customers import current_customers, merge_into, merge_versions
from zaisan.plans import usage, wealth
from zaisan.plans.common import table
from zaisan.streaming import index_refresh


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_usage_days_and_times_do_not_follow_the_session_zone(spark):
    jobs = {"days": usage.daily_usage, "history": usage.request_history, "log": usage.load_usage_log}
    want = {k: rows_of(f(spark, data_set("odd"))) for k, f in jobs.items()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert {k: rows_of(f(spark, data_set("odd"))) for k, f in jobs.items()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_usage_date_filter_reaches_the_scan(spark, capsys):
    usage.daily_usage(spark, data_set("sf0.001")).explain()
    assert "GreaterThanOrEqual(start_time" in capsys.readouterr().out


def test_corrected_day_leaves_quarantine(spark, tmp_path):
    log = table(spark, data_set("sf0.001"), "agent_usage").limit(20)
    usage.write_usage_log(log.withColumn("metadata", F.lit("{broken")), str(tmp_path))
    assert usage.read_quarantine(spark, str(tmp_path)).count() == log.select("request_id").distinct().count()
    usage.write_usage_log(log.withColumn("metadata", F.lit("{}")), str(tmp_path))
    assert usage.read_quarantine(spark, str(tmp_path)).count() == 0


def test_tied_documents_go_by_id_for_any_partitioning(spark):
    docs = spark.range(3000).select(F.format_string("d%05d", "id").alias("key"), F.array(F.lit(1.0), F.lit(0.0)).alias("vector"))
    asked = spark.createDataFrame([("q", [1.0, 0.0])], "query_id string, vector array<double>")
    for parts in (1, 7):
        found = enrich.vector_search(docs.repartition(parts), asked, "key", 3)
        assert [r["key"] for r in found.orderBy("rank").collect()] == ["d00000", "d00001", "d00002"]


def test_segment_totals_read_only_their_columns(spark, capsys):
    wealth.aum_by_segment(spark, data_set("sf0.001")).explain()
    read = capsys.readouterr().out.split("ReadSchema:")[1].split(">")[0]
    assert "total_assets" in read and "notes" not in read and "customer_name" not in read


def test_last_arrival_in_a_batch_is_indexed(spark, tmp_path):
    # The order of the rows doesn't count, as files may be read in any order.
    batch = spark.createDataFrame([("n1", "newer text", 2), ("n1", "older words", 1)], "news_id string, content string, sent int")
    index_refresh.process_batch(batch, 0, str(tmp_path), "sent")
    terms = {r["term"] for r in index_refresh.current_postings(spark, str(tmp_path)).collect()}
    assert "newer" in terms and "older" not in terms


def test_merging_customer_versions_in_any_order_equals_one_pass(spark):
    versions = table(spark, data_set("sf0.01"), "dim_customer").distinct()
    late = versions.where(F.dayofmonth("updated_at") % 2 == 0)
    early = versions.where(F.dayofmonth("updated_at") % 2 == 1)
    want = current_customers(versions)
    for first, then in ((late, early), (early, late)):
        merged = merge_versions(current_customers(first), then).select(*want.columns)
        assert merged.exceptAll(want).isEmpty() and want.exceptAll(merged).isEmpty()


def test_stored_customers_take_batches_in_any_order(spark, tmp_path):
    versions = spark.read.parquet(data_set("odd") + "/dim_customer.parquet")
    parts = [versions.filter(F.pmod(F.xxhash64("customer_id", "updated_at"), F.lit(3)) == k) for k in range(3)]
    rows = lambda df: sorted((tuple(r) for r in df.select("customer_id", "updated_at", "total_assets", "version_count").collect()),
                             key=str)
    want = rows(current_customers(versions))
    for order in ((0, 1, 2), (2, 0, 1)):
        for k in order:
            stored = merge_into(parts[k], str(tmp_path / str(order[0])))
        assert rows(stored) == want
