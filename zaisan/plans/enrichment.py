"""Text enrichment jobs over news, analyst reports, fund files and the customer book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zaisan.operators import documents as doc_ops
from zaisan.operators import enrich
from zaisan.operators import news as news_ops
from zaisan.operators.joins import small_or_shuffled
from zaisan.operators.fields import Field, extract_fields
from zaisan.operators.labels import assign_labels
from zaisan.functions.columns import ratio_half_up
from zaisan.operators.ranking import row_number_within, top_k
from zaisan.operators.summaries import key_sentences
from zaisan.plans.common import customers, table
from zaisan.plans.search import NEWS_QUERIES
from zaisan.session import fresh_work_dir


def _articles(spark: SparkSession, base: str) -> DataFrame:
    return news_ops.distinct_articles(table(spark, base, "news_articles"))


# ---------------------------------------------------------------------------
# Learned labels

def news_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment of every article, learned from the stored labels (title and content only)."""
    return enrich.label_sentiment(_articles(spark, base))


def sentiment_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Articles per category and predicted sentiment."""
    arts = _articles(spark, base)
    labelled = enrich.label_sentiment(arts).join(arts.select("news_id", "category"), "news_id")
    return labelled.groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("article_count"))


def news_topic_classifier(spark: SparkSession, base: str) -> DataFrame:
    """One of the stored categories for every article, learned from the labelled ones."""
    return enrich.label_topics(_articles(spark, base))


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Articles per assigned category."""
    return news_topic_classifier(spark, base).groupBy("predicted_category").agg(
        F.count(F.lit(1)).alias("article_count"))


#: Labels that the sample caller sorts news under.
NEWS_LABELS = ("個別銘柄の業績・株価", "マクロ経済・金融政策", "税制・相続・贈与", "不動産・REIT", "為替・海外市場",
               "セクター・テーマ動向")


def label_news(spark: SparkSession, base: str, labels=NEWS_LABELS, other: str = "その他") -> DataFrame:
    """Every article under one of the caller's labels, without labelled examples."""
    text = F.concat_ws("\n", "title", "content")
    return assign_labels(_articles(spark, base), "news_id", text, labels, other)


# ---------------------------------------------------------------------------
# Extraction

def extract_news_fields(spark: SparkSession, base: str, more: Sequence[Field] = ()) -> DataFrame:
    """Related stocks, event type, impact, urgency and required action of each article.

    ``more`` adds fields of the caller's own.
    """
    articles = _articles(spark, base)
    found = enrich.extract_news_fields(articles)
    if not more:
        return found
    own = extract_fields(articles.select("news_id", "title", "content"), enrich.article_text(), more)
    return found.join(own.drop("title", "content"), "news_id")


def extract_risks(spark: SparkSession, base: str) -> DataFrame:
    """Risk level, up to three main risks, time frame and hedge of each analyst report."""
    return enrich.extract_risks(table(spark, base, "analyst_reports"))


def extract_fund_report_fields(spark: SparkSession, base: str, files: str = "fund_files") -> DataFrame:
    """Fund name, report date, unit price, net assets, returns and top holdings of each fund report."""
    files = doc_ops.matching_files(table(spark, base, files))
    raw = F.regexp_replace(doc_ops.decode_text(F.col("content"), "Shift_JIS"), "\r\n", "\n")
    docs = files.select("relative_path", F.regexp_replace(
        raw, "(?is)<(script|style)\\b.*?</\\1\\s*>", "").alias("raw"))
    return enrich.extract_fund_report_fields(docs)


def fund_report_trend(spark: SparkSession, base: str) -> DataFrame:
    """Unit price and net assets of each fund month by month, with the change since its previous report.

    The series come from the parsed monthly reports.  A file whose fund name or
    report date cannot be read belongs to no series; when several files report
    one fund and month, the last modified is kept, then the greatest path.  A fund's
    months are numbered by the range-partitioned numbering and each month
    meets the month before by an equi-join on (fund, number), so a fund with
    most of the files is still spread over tasks.
    """
    fields = extract_fund_report_fields(spark, base, "fund_report_series").filter(
        (F.col("fund_name") != "") & F.col("report_date").isNotNull())
    fields = fields.join(table(spark, base, "fund_report_series").select("relative_path", "last_modified"), "relative_path")
    kept = ["relative_path", "nav_per_unit", "total_net_assets", "performance_1m", "performance_1y"]
    months = (fields.groupBy("fund_name", "report_date")
              .agg(F.max_by(F.struct(*kept), F.struct("last_modified", "relative_path")).alias("r"))
              .select("fund_name", F.col("report_date").alias("report_month"), "r.*"))
    numbered = row_number_within(months, ["fund_name"], [F.col("report_month")], "n")
    before = numbered.select("fund_name", (F.col("n") + 1).alias("n"),
                             F.col("report_month").alias("previous_month"),
                             F.col("nav_per_unit").alias("_prev_nav"),
                             F.col("total_net_assets").alias("_prev_assets"))
    joined = numbered.join(before, ["fund_name", "n"], "left")
    nav_change = F.col("nav_per_unit") - F.col("_prev_nav")
    assets_change = F.col("total_net_assets") - F.col("_prev_assets")
    return joined.select(
        "fund_name", "report_month", "relative_path", "nav_per_unit", "total_net_assets", "performance_1m",
        "performance_1y", "previous_month", nav_change.alias("nav_change"),
        # Prices carry two decimals; scaled by 100 both sides are whole numbers.
        ratio_half_up(nav_change * 10000, F.col("_prev_nav") * 100, 2, 10).alias("nav_change_pct"),
        assets_change.cast("decimal(25,0)").alias("net_assets_change"),
        ratio_half_up(assets_change * 100, "_prev_assets", 2, 10).alias("net_assets_change_pct"))


def fund_holding_changes(spark: SparkSession, base: str) -> DataFrame:
    """Which securities entered or left each fund's top five since its previous report, and how weights moved.

    A report without fund name, month or holdings is listed with the reason
    below the checkpoint folder (``holding-changes-*/rejected``).  The parsed
    reports are written once there too, so files are decoded once.
    """
    work = fresh_work_dir(spark, "holding-changes")
    reason = F.when(F.coalesce("fund_name", F.lit("")) == "", "no fund name") \
        .when(F.col("report_date").isNull(), "no report month") \
        .when(F.size("top_holdings") < 1, "no holdings")
    extract_fund_report_fields(spark, base, "fund_report_series") \
        .select("relative_path", "fund_name", F.trunc("report_date", "month").alias("month"), "top_holdings",
                reason.alias("reason")).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    parsed.filter("reason is not null").select("relative_path", "reason").write.parquet(f"{work}/rejected")
    arrived = table(spark, base, "fund_report_series").select("relative_path", "last_modified")
    months = (parsed.filter("reason is null").join(arrived, "relative_path").groupBy("fund_name", "month")
              .agg(F.max_by("top_holdings", F.struct("last_modified", "relative_path")).alias("now")))
    numbered = row_number_within(months, ["fund_name"], [F.col("month")], "n")
    before = numbered.select("fund_name", (F.col("n") + 1).alias("n"), F.col("now").alias("before"))
    pairs = numbered.join(before, ["fund_name", "n"])

    def weight(holdings: str) -> Column:
        listed = F.filter(holdings, lambda h: h["name"] == F.col("security_name"))
        return F.try_element_at(listed, F.lit(1))["weight_pct"].cast("decimal(5,1)")

    rows = pairs.withColumn("security_name", F.explode(F.array_union("now.name", "before.name"))) \
        .select("fund_name", "month", "security_name", weight("now").alias("weight"),
                weight("before").alias("previous_weight"))
    now, then = F.col("weight"), F.col("previous_weight")
    return rows.withColumn("change", F.when(then.isNull(), "entered").when(now.isNull(), "left")
                           .when(now > then, "up").when(now < then, "down").otherwise("same"))


# ---------------------------------------------------------------------------
# Summaries and briefings

def summarize_reports(spark: SparkSession, base: str) -> DataFrame:
    """Three-line summary of each report: the key sentences of its summary, thesis and risks."""
    reports = table(spark, base, "analyst_reports")
    parts = [F.col(c) for c in ("executive_summary", "investment_thesis", "key_risks")]
    return key_sentences(reports, "report_id", parts).select("report_id", F.array_join("sentences", "\n").alias("summary"))


def report_digest(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-layout digest of each report: verdict, three points, one risk."""
    return enrich.digest(table(spark, base, "analyst_reports"))


def batch_complete(spark: SparkSession, base: str, model_fn=enrich.offline_summary_model) -> DataFrame:
    """Answer a summary prompt per report with ``model_fn``; failures are kept with their error."""
    reports = table(spark, base, "analyst_reports")
    prompt = F.concat_ws("\n", F.lit("営業担当者の面談準備用に、結論・根拠・注意点を一行ずつ書くこと。資料："),
                         F.col("executive_summary"), F.col("investment_thesis"), F.col("key_risks"))
    return enrich.complete(reports, prompt, model_fn, ["report_id"])


def visit_briefing(spark: SparkSession, base: str) -> DataFrame:
    """A visit briefing per customer: profile, then life events newest first."""
    cust = customers(spark, base)
    events = table(spark, base, "dim_life_event")
    line = F.format_string("%s %s（%s、約%s円、%s）", F.coalesce(F.col("expected_date").cast("string"), F.lit("時期未定")),
                           F.col("event_type"), F.coalesce(F.trim("status"), F.lit("状況不明")),
                           F.coalesce(F.col("estimated_amount").cast("string"), F.lit("-")),
                           F.coalesce(F.col("urgency"), F.lit("-")))
    per_customer = events.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("expected_date", F.lit("1900-01-01").cast("date"))
                                             .alias("d"), "event_id", line.alias("line"))), asc=False)
        .alias("_events"))
    profile = F.format_string("%s様（%s歳、%s、%s）担当: %s。総資産 %s円、リスク許容度 %s、運用目的 %s。",
                              F.col("customer_name"), F.coalesce(F.col("age").cast("string"), F.lit("-")),
                              F.coalesce("occupation", F.lit("-")), F.coalesce("segment", F.lit("-")),
                              F.coalesce("rm_name", F.lit("未定")),
                              F.coalesce(F.col("total_assets").cast("string"), F.lit("-")),
                              F.coalesce("risk_tolerance", F.lit("-")), F.coalesce("investment_purpose", F.lit("-")))
    joined = cust.join(per_customer, "customer_id", "left")
    event_lines = F.transform(F.coalesce("_events", F.array()), lambda e: F.concat(F.lit("・"), e["line"]))
    text = F.concat_ws("\n", profile, F.when(F.size(event_lines) > 0, F.lit("ライフイベント:")), F.array_join(event_lines, "\n"))
    return joined.select("customer_id", F.size(event_lines).alias("event_count"), text.alias("briefing"))


# ---------------------------------------------------------------------------
# Similarity

def customer_profile(cust: DataFrame) -> DataFrame:
    """Profile text of risk tolerance, purpose, age band and asset band per customer."""
    age_band = F.concat((F.floor(F.col("age") / 10) * 10).cast("int").cast("string"), F.lit("代"))
    asset_band = F.concat(F.lit("assets"), F.floor(F.log10(F.greatest(F.col("total_assets").cast("double"),
                                                                       F.lit(1.0)))).cast("int").cast("string"))
    text = F.concat_ws(" ", "risk_tolerance", "investment_purpose", age_band, asset_band)
    return cust.select("customer_id", "segment", "total_assets", text.alias("profile"))


def text_similarity(spark: SparkSession, base: str) -> DataFrame:
    """How typical each customer's profile text is of their segment (cosine 0..1).

    The segment side is the summed term weights of the segment's profiles;
    both sides are joined by term, so no pair of customers is ever formed.
    A segment's profile vocabulary is small (a few words per attribute), so
    the segment side is broadcast after a size check: every customer row
    then meets it where it lies, and a (segment, term) key shared by a third
    of the book is no hot key.  Everything with a row per customer stays
    partitioned by customer and is never broadcast.
    """
    prof = customer_profile(customers(spark, base))
    mine = enrich.term_weights(prof, ["customer_id", "segment"], F.col("profile"))
    seg = mine.groupBy("segment", "term").agg(F.sum("w").alias("sw"))
    seg_norm = F.sqrt(F.sum(F.col("sw") * F.col("sw")).over(Window.partitionBy("segment")))
    seg_unit = small_or_shuffled(seg.select("segment", "term", (F.col("sw") / seg_norm).alias("sw")),
                                 enrich.MAX_BROADCAST_TERMS)
    dots = (mine.join(seg_unit, ["segment", "term"]).groupBy("customer_id")
            .agg(F.sum(F.col("w") * F.col("sw")).alias("s")))
    return prof.select("customer_id", "segment").join(dots.hint("merge"), "customer_id", "left").select(
        "customer_id", "segment",
        F.round(F.least(F.lit(1.0), F.coalesce("s", F.lit(0.0))), 6).alias("similarity"))


def similar_customers(spark: SparkSession, base: str, k: int = 10, anchor_id: str | None = None) -> DataFrame:
    """The ``k`` customers whose profile is most like the anchor's (default: the largest book)."""
    prof = customer_profile(customers(spark, base))
    if anchor_id is None:
        anchors = top_k(prof.filter(F.col("total_assets").isNotNull()),
                        [F.col("total_assets").desc(), F.col("customer_id")], 1).select("customer_id", "profile")
    else:
        anchors = prof.filter(F.col("customer_id") == anchor_id).select("customer_id", "profile")
    return enrich.nearest(prof, anchors, "customer_id", "profile", k)


# ---------------------------------------------------------------------------
# Actions on held securities

#: Six news classes and the keywords that pick them, first match wins.
NEWS_CLASSES = (("上方修正", "業績"), ("下方修正", "業績"), ("増益", "業績"), ("減益", "業績"),
                ("最高益", "業績"), ("増配", "配当"), ("減配", "配当"), ("訴訟", "法務・規制"),
                ("規制", "法務・規制"), ("リコール", "製品・事業"), ("受注", "製品・事業"),
                ("買収", "再編"), ("提携", "再編"))
OTHER_CLASS = "市況・その他"
#: Suggested action (at most 30 characters) per sentiment.
ACTIONS = {"negative": "保有顧客へ影響と対応策を説明", "positive": "追加購入や利益確定の提案を検討",
           "neutral": "情報提供にとどめ経過を観察"}


def news_action_digest(spark: SparkSession, base: str) -> DataFrame:
    """News on held securities with predicted sentiment, one of six classes and a short action."""
    arts = _articles(spark, base)
    senti = enrich.label_sentiment(arts)
    text = F.concat_ws(" ", F.col("title"), F.col("content"))
    labelled = arts.drop("sentiment").join(senti.select("news_id", "sentiment"), "news_id").select(
        "news_id", "title", "related_securities", "sentiment",
        enrich.first_keyword(text, NEWS_CLASSES, OTHER_CLASS).alias("news_class"))
    lots = table(spark, base, "fact_portfolio").filter(F.col("security_code").isNotNull())
    holdings = lots.select("customer_id", "security_code").distinct()
    hits = news_ops.substring_mentions(labelled.select("news_id", "related_securities"),
                                       holdings.select("security_code").distinct())
    action = F.coalesce(F.create_map(*[x for kv in ACTIONS.items() for x in map(F.lit, kv)])[F.col("sentiment")],
                        F.lit(ACTIONS["neutral"]))
    advised = hits.join(labelled, "news_id").select("security_code", "news_id", "title", "sentiment", "news_class",
                                                    F.substring(action, 1, 30).alias("action"))
    return news_ops.with_held_news(holdings, advised)


# ---------------------------------------------------------------------------
# Vector search

def vector_search(spark: SparkSession, base: str, k: int = 5, dim: int = 256) -> DataFrame:
    """Nearest articles to each sample question by cosine of embedding vectors.

    The default embedding is a hashed bag of terms; a caller with a model
    passes its vectors to :func:`zaisan.operators.enrich.vector_search`.
    """
    arts = _articles(spark, base)
    docs = enrich.hashed_embedding(arts, "news_id", F.col("content"), dim)
    qs = spark.createDataFrame(list(NEWS_QUERIES), "query_id string, text string")
    qv = enrich.hashed_embedding(qs, "query_id", F.col("text"), dim)
    return enrich.vector_search(docs, qv, "news_id", k)
