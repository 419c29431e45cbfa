"""Key sentences and a caller's fields, on texts invented for the test."""

import random

from pyspark.sql import functions as F

from zaisan.operators.fields import Field, extract_fields, found_words
from zaisan.operators.summaries import key_sentences
from zaisan.plans import enrichment
from conftest import data_set


def test_key_sentence_in_the_middle_in_source_order(spark):
    usual = "Markets were calm today。"
    rows = [(k, usual + f"Trading was quiet in week {k}。", None) for k in range(20)]
    point = "Robot sales of Kumo doubled after the robot recall。"
    rows += [(90, usual * 3 + point + point + usual + "Kumo pays no dividend。", "Robot recall。New tariffs loom。"),
             (91, None, None), (92, "", "。")]
    docs = spark.createDataFrame(rows, "id int, body string, risk string")
    found = {r.id: r.sentences for r in key_sentences(docs, "id", [F.col("body"), F.col("risk")]).collect()}
    assert found[90] == [point, "New tariffs loom。"] and found[91] == found[92] == []
    two = key_sentences(docs, "id", [F.col("body")], each=2).filter("id = 90").first().sentences
    assert two == [point, "Kumo pays no dividend。"]
    assert key_sentences(docs.filter("false"), "id", [F.col("body")]).count() == 0


def test_summaries_of_all_reports(spark):
    found = enrichment.summarize_reports(spark, data_set("odd"))
    assert found.count() == spark.read.parquet(f"{data_set('odd')}/analyst_reports.parquet").count()
    assert found.filter("size(split(summary, '\\n')) > 3").count() == 0


def test_all_words_are_found_in_one_pass(spark):
    random.seed(6)
    words = ["ab", "abc", "a.c", "bc", "c", "ca", "cab", "b"]
    texts = ["".join(random.choices("abc. ", k=random.randint(0, 9))) for _ in range(300)]
    for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", found_words(F.col("t"), words).alias("w")).collect():
        assert set(r.w) == {w for w in words if w in r.t} and len(r.w) == len(set(r.w)), r.t


def test_fields_of_a_caller(spark):
    fields = [Field("event", [("M&A", "merger"), ("買収", "merger"), ("配当", "dividend")], "other"),
              Field("regions", [("米国", "US"), ("欧州", "EU"), ("米", "US")], many=True), Field("none", [])]
    rows = [(1, "配当のあと買収へ（米国、欧州）"), (2, "ｍ＆ａ"), (3, None), (4, "米")]
    found = extract_fields(spark.createDataFrame(rows, "id int, text string"), F.col("text"), fields[:2]).orderBy("id").collect()
    assert [(r.event, r.regions) for r in found] == [("merger", ["US", "EU"]), ("merger", []), ("other", []), ("other", ["US"])]
    base = data_set("odd")
    more = enrichment.extract_news_fields(spark, base, fields[:1])
    assert more.columns[-1] == "event" and more.count() == enrichment.extract_news_fields(spark, base).count()
