"""Market news: de-duplication, security mentions and holding alerts.

``related_securities`` is free text ("7203, 6758、9984").  Two readings exist:

* split into codes (:func:`mentions`) for exact per-code questions;
* substring containment (:func:`substring_mentions`), where a code also
  matches inside a longer code.  A plain ``contains`` join would compare every
  article with every code (a nested-loop join).  Instead each article emits
  its substrings of the lengths that codes actually have, and those are
  equi-joined with the distinct codes, so the join is a hash join whose work
  grows with the text, not with articles times codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaisan.functions.columns import split_codes

#: Alert label per stored sentiment: review, good news, neutral.
ALERT_LABELS = {"negative": "要確認", "positive": "好材料"}
NEUTRAL_ALERT = "中立"
#: Holdings of one security that a task meets with its articles at a time.
HOLDINGS_PER_PART = 2_000


def distinct_articles(news: DataFrame) -> DataFrame:
    """One row per ``news_id`` (re-sent articles are exact copies)."""
    return news.dropDuplicates(["news_id"])


def mentions(news: DataFrame) -> DataFrame:
    """``(news_id, position, security_code)``: each distinct code of an article's list.

    ``position`` is the code's first place in the cleaned list, from 0.
    """
    exploded = news.select("news_id", F.posexplode(split_codes("related_securities")).alias("pos", "code"))
    return (exploded.groupBy("news_id", "code")
            .agg(F.min("pos").cast("int").alias("position"))
            .select("news_id", "position", F.col("code").alias("security_code")))


def substring_mentions(news: DataFrame, codes: DataFrame) -> DataFrame:
    """``(news_id, security_code)`` for every code occurring in ``related_securities``.

    ``codes`` is a one-column frame of distinct ``security_code`` values.  The
    set of code lengths is tiny (codes are at most 20 characters), so it is
    fetched to plan one substring pass per length.
    """
    lengths = sorted(r[0] for r in codes.select(F.length("security_code")).distinct().collect()
                     if r[0] is not None and r[0] > 0)
    if not lengths:
        return news.sparkSession.createDataFrame([], "news_id string, security_code string")
    text = F.col("related_securities")
    n = F.length(text)
    def window_of(size: int):
        return lambda i: F.substring(text, i, F.lit(size))

    per_length = [
        F.when(n >= size, F.transform(F.sequence(F.lit(1), n - size + 1), window_of(size)))
        .otherwise(F.array().cast("array<string>"))
        for size in lengths
    ]
    pieces = (news.filter(text.isNotNull())
              .select("news_id", F.explode(F.array_distinct(F.flatten(F.array(*per_length)))).alias("security_code")))
    return pieces.join(codes, "security_code").select("news_id", "security_code")


def alert_label(sentiment_col: str = "sentiment"):
    s = F.lower(F.trim(F.col(sentiment_col)))
    expr = F.lit(NEUTRAL_ALERT)
    for label, alert in ALERT_LABELS.items():
        expr = F.when(s == label, F.lit(alert)).otherwise(expr)
    return expr


def with_held_news(holdings: DataFrame, articles: DataFrame) -> DataFrame:
    """Each holding with each article on its security.

    ``articles`` has one row per ``security_code`` and ``news_id``; its other columns
    follow those of ``holdings``.  The result has holdings times articles rows per
    security, so a security that a third of all customers hold would keep one task
    busy long after the others.  Its holdings are therefore dealt into parts of bounded
    size, and each part meets the security's articles as a few lists.  The number of
    partitions is given, because the inputs are far smaller than the result and would
    otherwise be merged into few tasks.
    """
    tasks = 8 * holdings.sparkSession.sparkContext.defaultParallelism
    key = ["security_code", "_part"]
    parts = holdings.groupBy("security_code").agg(
        F.ceil(F.count(F.lit(1)) / HOLDINGS_PER_PART).cast("int").alias("_parts"))
    dealt = (holdings.join(parts, "security_code")
             .withColumn("_part", F.pmod(F.xxhash64(*holdings.columns), "_parts").cast("int"))
             .drop("_parts").repartition(tasks, *key))
    lists = (articles.groupBy("security_code", F.pmod(F.xxhash64("news_id"), F.lit(16)).alias("_list"))
             .agg(F.collect_list(F.struct(*[c for c in articles.columns if c != "security_code"])).alias("_news"))
             .join(parts, "security_code")
             .select("security_code", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), "_news")
             .repartition(tasks, *key))
    return dealt.join(lists.hint("shuffle_hash"), key).select(*holdings.columns, F.inline("_news"))


def holding_alerts(lots: DataFrame, news: DataFrame) -> DataFrame:
    """News on held securities, one row per distinct holding tuple and article.

    Each article is labelled once, before the fan-out to holdings.
    """
    holdings = (lots.filter(F.col("security_code").isNotNull())
                .select("customer_id", "security_code", "security_name", "market_value").distinct())
    articles = distinct_articles(news).select("news_id", "title", "related_securities", "sentiment")
    codes = holdings.select("security_code").distinct()
    hits = substring_mentions(articles, codes)
    labelled = (hits.join(articles.select("news_id", "title", alert_label().alias("alert")), "news_id"))
    return with_held_news(holdings, labelled.select("security_code", "news_id", "title", "alert"))
