"""Text enrichment: learned labels meet their quality bars; extraction and similarity are exact."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zaisan.operators import enrich
from zaisan.operators import news as news_ops
from zaisan.plans import enrichment
from conftest import data_set


def _articles(spark, dataset):
    return news_ops.distinct_articles(spark.read.parquet(f"{data_set(dataset)}/news_articles.parquet"))


def _cross_validated(spark, arts, label_col, fit_predict):
    arts = arts.withColumn("fold", F.pmod(F.xxhash64("news_id"), F.lit(5))).cache()
    hits = total = 0
    predicted = set()
    for fold in range(5):
        train = arts.filter(F.col("fold") != fold)
        test = arts.filter((F.col("fold") == fold) & F.col(label_col).isNotNull())
        rows = fit_predict(train, test).collect()
        hits += sum(1 for r in rows if r["truth"] == r["pred"])
        total += len(rows)
        predicted |= {r["pred"] for r in rows}
    return hits / total, predicted


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_sentiment_quality_bar(spark, dataset):
    arts = enrich.sentiment_labels(_articles(spark, dataset))

    def fit_predict(train, test):
        model = enrich.train_classifier(train, enrich.article_text(), "_stored")
        return enrich.predict(model, test, enrich.article_text(), "pred").select(
            F.col("_stored").alias("truth"), "pred")

    accuracy, predicted = _cross_validated(spark, arts, "_stored", fit_predict)
    assert accuracy >= 0.70
    assert predicted == set(enrich.SENTIMENTS)


def test_topic_classifier_not_worse_than_majority(spark):
    arts = _articles(spark, "sf0.1")
    labelled = arts.filter(F.col("category").isNotNull())
    shares = labelled.groupBy("category").count().collect()
    majority_share = max(r["count"] for r in shares) / sum(r["count"] for r in shares)

    def fit_predict(train, test):
        train_ids = train.select("news_id")
        masked = arts.join(train_ids, "news_id", "left_semi").unionByName(
            test.drop("fold").withColumn("category", F.lit(None).cast("string")))
        pred = enrich.label_topics(masked).withColumnRenamed("predicted_category", "pred")
        return test.select("news_id", F.col("category").alias("truth")).join(pred, "news_id")

    accuracy, _ = _cross_validated(spark, arts, "category", fit_predict)
    # Categories in these tables carry little signal in the text; the held-out
    # check keeps the model from doing worse than the prior by more than noise.
    assert accuracy >= majority_share - 0.01


def test_labels_cover_every_article(spark):
    base = data_set("odd")
    arts = _articles(spark, "odd")
    n = arts.count()
    senti = enrichment.news_sentiment(spark, base)
    assert senti.count() == n and senti.select("news_id").distinct().count() == n
    dist = enrichment.sentiment_by_category(spark, base)
    assert dist.agg(F.sum("article_count")).first()[0] == n
    assert enrichment.class_distribution(spark, base).agg(F.sum("article_count")).first()[0] == n


def test_extractions(spark):
    # Report and article text made up for the test.
    reports = spark.createDataFrame(
        [("r1", "主なリスクは①為替変動、②原材料価格、③規制強化、④金利上昇である。", "短期的には弱含み。", "売り")],
        "report_id string, key_risks string, investment_thesis string, rating string")
    r = enrich.extract_risks(reports).first()
    assert r["main_risks"] == ["為替変動", "原材料価格", "規制強化"]
    assert r["risk_level"] == "高" and r["timeframe"] == "短期" and r["hedge_suggestion"].startswith("為替")
    news = spark.createDataFrame([("n1", "A社が上方修正", "A社（7203）は増益を発表。", "7203, 6758", "高")],
                                 "news_id string, title string, content string, related_securities string, "
                                 "importance string")
    f = enrich.extract_news_fields(news).first()
    assert f["related_stocks"] == ["7203", "6758"]
    assert f["event_type"] == "業績修正" and f["impact_direction"] == "positive" and f["urgency"] == "高"


def test_fund_report_fields(spark):
    rows = enrichment.extract_fund_report_fields(spark, data_set("sf0.01")).collect()
    assert rows
    for r in rows:
        if r["nav_per_unit"] is not None:
            assert r["nav_per_unit"] > 0 and 1 <= len(r["top_holdings"]) <= 5


def test_complete_keeps_errors(spark):
    df = spark.createDataFrame([("a", "ok"), ("b", "boom"), ("c", "ok")], "id string, text string")

    def model(prompt):
        if prompt == "boom":
            raise RuntimeError("model failed")
        return prompt.upper()

    out = {r["id"]: r for r in enrich.complete(df, F.col("text"), model, ["id"]).collect()}
    assert out["a"]["answer"] == "OK" and out["a"]["error"] is None
    assert out["b"]["answer"] is None and "model failed" in out["b"]["error"]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    docs = [(f"d{i}", [float(x) for x in v / np.linalg.norm(v)]) for i, v in enumerate(rng.normal(size=(60, 8)))]
    qs = [(f"q{i}", [float(x) for x in v / np.linalg.norm(v)]) for i, v in enumerate(rng.normal(size=(3, 8)))]
    ddf = spark.createDataFrame(docs, "id string, vector array<float>").repartition(4)
    qdf = spark.createDataFrame(qs, "query_id string, vector array<float>")
    got = {(r["query_id"], r["rank"]): r["id"] for r in enrich.vector_search(ddf, qdf, "id", 5).collect()}
    d = np.array([np.array(v, dtype=np.float32) for _, v in docs])
    for qi, (qid, qv) in enumerate(qs):
        scores = d @ np.array(qv, dtype=np.float32)
        best = sorted(range(len(docs)), key=lambda i: (-round(float(scores[i]), 6), docs[i][0]))[:5]
        assert [got[(qid, r + 1)] for r in range(5)] == [docs[i][0] for i in best]


def test_similar_customers_excludes_anchor_and_is_sorted(spark):
    rows = enrichment.similar_customers(spark, data_set("sf0.01")).collect()
    assert len(rows) == 10
    assert all(r["customer_id"] != r["anchor_id"] for r in rows)
    sims = [r["similarity"] for r in sorted(rows, key=lambda r: r["rank"])]
    assert sims == sorted(sims, reverse=True) and all(0 <= s <= 1 for s in sims)


def test_text_similarity_in_range(spark):
    rows = enrichment.text_similarity(spark, data_set("odd")).collect()
    assert rows and all(0.0 <= r["similarity"] <= 1.0 for r in rows)
    assert not math.isnan(sum(r["similarity"] for r in rows))


def _fund_report(fund: str, month: int, nav: str, assets: str) -> bytes:
    """A monthly fund report in the landed Markdown layout (figures made up for the test)."""
    return (f"# {fund} 月次レポート\n\n作成基準日：2026年{month}月末\n\n## 運用概況\n\n"
            f"当月の基準価額は{nav}円、純資産総額は{assets}億円となりました。"
            "1ヶ月騰落率は1.0%、1年騰落率は2.0%です。\n").encode("utf-8")


def test_fund_report_trend_on_built_files(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    schema = spark.read.parquet(f"{data_set('sf0.001')}/fund_report_series.parquet").schema
    when = dt.datetime(2026, 4, 1)
    files = [
        ("r/2026/01/t.md", _fund_report("試験・世界株式ファンド", 1, "10,000", "100")),
        ("r/2026/02/a.md", _fund_report("試験・世界株式ファンド", 2, "10,500", "105")),
        ("r/2026/02/b.md", _fund_report("試験・世界株式ファンド", 2, "10,600", "110")),  # kept: greater path
        ("r/2026/04/t.md", _fund_report("試験・世界株式ファンド", 4, "9,975", "99")),    # March is missing
        ("r/2026/03/u.md", _fund_report("別枠・日本債券オープン", 3, "8,000", "20")),
        ("r/2026/03/empty.txt", b""),
    ]
    rows = [(p, len(c), when, bytearray(c)) for p, c in files]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "fund_report_series.parquet"))
    got = {(r["fund_name"], r["report_month"]): r for r in
           enrichment.fund_report_trend(spark, str(tmp_path)).collect()}
    fund = "試験・世界株式ファンド"
    jan, feb, apr = dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 4, 30)
    assert set(got) == {(fund, jan), (fund, feb), (fund, apr), ("別枠・日本債券オープン", dt.date(2026, 3, 31))}
    assert got[(fund, jan)]["previous_month"] is None and got[(fund, jan)]["nav_change"] is None
    f = got[(fund, feb)]
    assert (f["relative_path"], f["previous_month"], f["nav_change"]) == ("r/2026/02/b.md", jan, Decimal("600.00"))
    assert (f["nav_change_pct"], f["net_assets_change"], f["net_assets_change_pct"]) == \
        (Decimal("6.00"), Decimal(1_000_000_000), Decimal("10.00"))
    a = got[(fund, apr)]
    assert (a["previous_month"], a["nav_change"], a["nav_change_pct"]) == (feb, Decimal("-625.00"), Decimal("-5.90"))
    assert (a["net_assets_change"], a["net_assets_change_pct"]) == (Decimal(-1_100_000_000), Decimal("-10.00"))
