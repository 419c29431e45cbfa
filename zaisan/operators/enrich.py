"""Text enrichment as columns: classification, extraction, summaries, similarity.

Every function keeps the shape of a hosted model call (a label, a struct of
fields, a short text, a score) but computes it with Spark:

* classifiers are Spark ML pipelines (hashed term counts and multinomial
  naive Bayes) trained on the stored labels, so they learn from the data and
  score every row in parallel;
* extraction is regular expressions and keyword tables on column
  expressions;
* digests pick sentences in source order;
* similarity is a cosine over term weights, computed by joining term lists
  and summing, never by comparing all pairs.

A caller's own model can be plugged in through :func:`complete`, which runs a
Python function over the distinct prompts in Arrow batches and keeps any
error beside the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaisan.functions.columns import col_of, split_codes
from zaisan.functions.text import nfkc, terms
from zaisan.operators.joins import small_or_shuffled
from zaisan.operators.ranking import top_k_per_group

# ---------------------------------------------------------------------------
# Learned labels

#: Width of the hashed term-count vector fed to the classifiers.
FEATURES = 1 << 18


def classifier_pipeline(label_col: str, num_features: int = FEATURES, smoothing: float = 0.05) -> Pipeline:
    """Term counts hashed into ``num_features`` columns, then multinomial naive Bayes.

    A label's terms are few beside ``num_features``; a larger smoothing would
    drown the labels with few rows.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=num_features),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                   probabilityCol="_prob", rawPredictionCol="_raw", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def with_terms(df: DataFrame, text: Column) -> DataFrame:
    return df.withColumn("_terms", terms(text))


def train_classifier(labelled: DataFrame, text: Column, label_col: str) -> PipelineModel:
    """Fit the pipeline on rows whose ``label_col`` is set.

    The tokenized training rows are kept in memory for the fit's passes (label
    indexing, then counting) and released afterwards.
    """
    data = with_terms(labelled.filter(F.col(label_col).isNotNull()), text).persist()
    try:
        return classifier_pipeline(label_col).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, text: Column, out_col: str) -> DataFrame:
    """Add ``out_col``, the predicted label, to every row of ``df``."""
    labels = model.stages[0].labels
    scored = model.transform(with_terms(df, text))
    back = IndexToString(inputCol="_pred", outputCol=out_col, labels=labels)
    return back.transform(scored).drop("_terms", "_features", "_raw", "_prob", "_pred")


def article_text() -> Column:
    return F.concat_ws(" ", F.col("title"), F.col("content"))


SENTIMENTS = ("positive", "neutral", "negative")


def sentiment_labels(news: DataFrame) -> DataFrame:
    s = F.lower(F.trim(F.col("sentiment")))
    return news.withColumn("_stored", F.when(s.isin(*SENTIMENTS), s))


def label_sentiment(news: DataFrame) -> DataFrame:
    """``(news_id, sentiment, labelled)`` for every article, learned from the stored labels."""
    data = sentiment_labels(news)
    model = train_classifier(data, article_text(), "_stored")
    out = predict(model, data, article_text(), "sentiment_pred")
    return out.select("news_id", F.col("sentiment_pred").alias("sentiment"),
                      F.col("_stored").isNotNull().alias("labelled"))


def _holdout(df: DataFrame, key: str, share: int = 5) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit("holdout")), F.lit(share)) == 0


def label_topics(news: DataFrame) -> DataFrame:
    """``(news_id, predicted_category)`` for every article, learned from stored categories.

    The model is checked on a held-out fifth of the labelled articles first.
    Unless it beats always answering the most common category there by three
    standard deviations, the text carries no usable signal and every article
    gets that category (the prior), which is the better guess.
    """
    labelled = news.filter(F.col("category").isNotNull())
    held = _holdout(labelled, "news_id")
    train, check = labelled.filter(~held), labelled.filter(held)
    counts = train.groupBy("category").count().orderBy(F.desc("count"), F.col("category")).collect()
    if not counts:
        return news.select("news_id", F.lit(None).cast("string").alias("predicted_category"))
    majority = counts[0]["category"]
    model = train_classifier(train, article_text(), "category")
    scored = predict(model, check, article_text(), "p").agg(
        F.count_if(F.col("p") == F.col("category")).alias("hit"),
        F.count_if(F.col("category") == F.lit(majority)).alias("base")).first()
    if scored["hit"] - scored["base"] <= 3 * (scored["hit"] + scored["base"]) ** 0.5:
        return news.select("news_id", F.lit(majority).alias("predicted_category"))
    model = train_classifier(labelled, article_text(), "category")
    return predict(model, news, article_text(), "predicted_category").select("news_id", "predicted_category")


# ---------------------------------------------------------------------------
# Extraction

#: Event keywords, most specific first, and the event type each names.
EVENT_KEYWORDS = (
    ("上方修正", "業績修正"), ("下方修正", "業績修正"), ("増配", "配当"), ("減配", "配当"),
    ("最高益", "業績"), ("増益", "業績"), ("減益", "業績"), ("訴訟", "法務"), ("リコール", "製品"),
    ("買収", "M&A"), ("提携", "M&A"), ("受注", "受注"), ("事業計画", "経営計画"), ("計画", "経営計画"),
)
#: Words that move a stock up or down.
POSITIVE_WORDS = ("増益", "上方修正", "増配", "最高益", "受注拡大", "需要回復", "上昇")
NEGATIVE_WORDS = ("減益", "下方修正", "減配", "訴訟", "リコール", "原材料高", "下振れ", "下落")


def _count_words(text: Column, words: Sequence[str]) -> Column:
    total = F.lit(0)
    for w in words:
        total = total + F.regexp_count(F.coalesce(text, F.lit("")), F.lit(w))
    return total


def first_keyword(text: Column, table: Sequence[tuple[str, str]], default: str) -> Column:
    expr = F.lit(default)
    for word, label in reversed(table):
        expr = F.when(F.coalesce(text.contains(word), F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def impact_direction(text: Column) -> Column:
    pos, neg = _count_words(text, POSITIVE_WORDS), _count_words(text, NEGATIVE_WORDS)
    return F.when(pos > neg, "positive").when(neg > pos, "negative").otherwise("neutral")


def extract_news_fields(news: DataFrame) -> DataFrame:
    """Related stocks, event type, impact direction, urgency and required action per article."""
    text = nfkc(F.concat_ws(" ", F.col("title"), F.col("content")))
    in_text = F.regexp_extract_all(text, F.lit("\\(([0-9A-Z]{3,6})\\)"), 1)
    stocks = F.array_distinct(F.concat(F.coalesce(split_codes("related_securities"), F.array().cast("array<string>")),
                                       in_text))
    impact = impact_direction(text)
    urgency = (F.when((F.col("importance") == "高") | ((impact == "negative") & (F.col("importance") == "中")), "高")
               .when(F.col("importance") == "中", "中").otherwise("低"))
    action = (F.when((impact == "negative") & (urgency == "高"), "保有顧客へ至急連絡し影響を説明")
              .when(impact == "negative", "次回面談でリスクを説明")
              .when((impact == "positive") & (urgency == "高"), "追加投資の提案を検討")
              .when(impact == "positive", "好材料として情報提供")
              .otherwise("経過を観察"))
    return news.select("news_id", stocks.alias("related_stocks"),
                       first_keyword(text, EVENT_KEYWORDS, "その他").alias("event_type"),
                       impact.alias("impact_direction"), urgency.alias("urgency"),
                       action.alias("action_required"))


#: Hedge suggested for a risk keyword (first match wins).
HEDGES = (("為替", "為替ヘッジ付き商品の活用"), ("金利", "債券デュレーションの調整"),
          ("原材料", "業種分散"), ("規制", "銘柄分散"), ("競争", "銘柄分散"))
TIMEFRAMES = (("短期", "短期"), ("長期", "長期"), ("中期", "中期"))


def extract_risks(reports: DataFrame) -> DataFrame:
    """Risk level, up to three main risks, time frame and hedge per analyst report."""
    risks_text = F.coalesce(F.col("key_risks"), F.lit(""))
    body = F.regexp_replace(risks_text, "^主なリスクは|である。?$", "")
    pieces = F.split(body, "[、,。・]|[①②③④⑤⑥⑦⑧⑨]")
    found = F.array_distinct(F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: F.length(p) > 0))
    main = F.slice(found, 1, 3)
    level = (F.when(F.col("rating").isin("売り", "やや売り") | (F.size(found) >= 4), "高")
             .when(F.size(found) >= 2, "中").otherwise("低"))
    thesis = F.concat_ws(" ", F.col("investment_thesis"), risks_text)
    return reports.select("report_id", level.alias("risk_level"), main.alias("main_risks"),
                          first_keyword(thesis, TIMEFRAMES, "中期").alias("timeframe"),
                          first_keyword(risks_text, HEDGES, "分散投資の維持").alias("hedge_suggestion"))


def _number(pattern: str, text: Column) -> Column:
    raw = F.regexp_extract(text, pattern, 1)
    return F.when(raw != "", F.regexp_replace(raw, ",", "").cast("decimal(20,2)"))


def _holding(row: Column) -> Column:
    """One top-holdings table row as ``(name, sector, weight_pct)``."""
    return F.struct(
        F.trim(F.regexp_extract(row, "^([^|\\n]*?)[\\s|]+[^|\\n\\s]+[\\s|]+[0-9.]+%", 1)).alias("name"),
        F.regexp_extract(row, "[\\s|]([^|\\n\\s]+)[\\s|]+[0-9.]+%", 1).alias("sector"),
        F.regexp_extract(row, "([0-9.]+)%", 1).cast("decimal(6,2)").alias("weight_pct"))


def extract_fund_report_fields(docs: DataFrame) -> DataFrame:
    """Fund name, report date, unit price, net assets, returns and top five holdings per report.

    ``docs`` carries ``relative_path`` and ``raw`` (text with tags turned into
    ``|`` so table cells stay apart).
    """
    raw = F.col("raw")
    flat = F.regexp_replace(raw, "<[^>]*>", "|")
    name = F.regexp_extract(flat, "([^\\s|#:：][^\\n|]*?)\\s*月次レポート", 1)
    year = F.regexp_extract(flat, "作成基準日[：:]\\s*([0-9]{4})年([0-9]{1,2})月", 1)
    month = F.regexp_extract(flat, "作成基準日[：:]\\s*([0-9]{4})年([0-9]{1,2})月", 2)
    report_date = F.when(year != "", F.last_day(F.make_date(year.cast("int"), month.cast("int"), F.lit(1))))
    rows = F.regexp_extract_all(flat, F.lit("([^|\\n\\s][^|\\n]*?)[\\s|]+([^|\\n\\s]+)[\\s|]+([0-9]+(?:\\.[0-9]+)?)%"
                                             "[\\s|]*(?:\\n|$)"), 0)
    holdings = F.slice(F.transform(rows, _holding), 1, 5)
    return docs.select(
        "relative_path", F.trim(name).alias("fund_name"), report_date.alias("report_date"),
        _number("基準価額は([0-9,]+(?:\\.[0-9]+)?)円", flat).alias("nav_per_unit"),
        (_number("純資産総額は([0-9,]+(?:\\.[0-9]+)?)億円", flat) * 100_000_000).cast("decimal(24,0)")
        .alias("total_net_assets"),
        _number("1ヶ月騰落率は(-?[0-9.]+)%", flat).alias("performance_1m"),
        _number("1年騰落率は(-?[0-9.]+)%", flat).alias("performance_1y"),
        holdings.alias("top_holdings"))


# ---------------------------------------------------------------------------
# Summaries

def sentences(text: Column) -> Column:
    """Sentences of a Japanese or English text, each ending in 。 or a period."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[^。!?！？\\n]+[。!?！？]?"), 0)
    return F.filter(F.transform(found, lambda s: F.trim(s)), lambda s: F.length(s) > 0)


def first_sentence(text: Column) -> Column:
    return F.get(sentences(text), 0)


def digest(reports: DataFrame) -> DataFrame:
    """Verdict, three points and one risk per report, in a fixed layout."""
    points = F.array_distinct(sentences(F.col("investment_thesis")))
    verdict = F.format_string("%s（目標株価 %s円、上昇余地 %s%%）", F.coalesce(F.col("rating"), F.lit("評価なし")),
                              F.coalesce(F.col("target_price").cast("string"), F.lit("-")),
                              F.coalesce(F.col("upside_pct").cast("string"), F.lit("-")))
    risk = first_sentence(F.col("key_risks"))
    out = reports.select("report_id", verdict.alias("verdict"),
                         F.get(points, 0).alias("point_1"), F.get(points, 1).alias("point_2"),
                         F.get(points, 2).alias("point_3"), risk.alias("risk"))
    text = F.concat_ws("\n", F.concat(F.lit("判断: "), F.col("verdict")),
                       F.concat(F.lit("・"), F.col("point_1")), F.concat(F.lit("・"), F.col("point_2")),
                       F.concat(F.lit("・"), F.col("point_3")), F.concat(F.lit("リスク: "), F.col("risk")))
    return out.withColumn("digest", text)


# ---------------------------------------------------------------------------
# Caller's model

def complete(df: DataFrame, prompt: Column, model_fn: Callable[[str], str], key: Sequence[str]) -> DataFrame:
    """Run ``model_fn`` once per distinct prompt and join ``answer`` and ``error`` back to ``key``.

    The function runs in Arrow batches next to the data; an exception for one
    prompt is stored in ``error`` and does not stop the job.
    """
    prompts = df.select(*key, prompt.alias("prompt"))
    distinct = prompts.select("prompt").distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers, errors = [], []
            for p in batch["prompt"]:
                try:
                    answers.append(None if p is None else model_fn(p))
                    errors.append(None)
                except Exception as exc:  # keep the row and record why it failed
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"prompt": batch["prompt"], "answer": answers, "error": errors})

    answered = distinct.mapInPandas(run, "prompt string, answer string, error string")
    return prompts.join(answered, prompts["prompt"].eqNullSafe(answered["prompt"]), "left") \
        .select(*[prompts[k] for k in key], prompts["prompt"], "answer", "error")


def offline_summary_model(prompt: str) -> str:
    """A deterministic stand-in model: the first sentence of each paragraph of the prompt body."""
    body = prompt.split("\n", 1)[-1]
    lines = []
    for para in body.split("\n"):
        para = para.strip()
        if para:
            head = para.split("。")[0]
            lines.append(head + ("。" if "。" in para else ""))
    return "\n".join(lines[:3])


# ---------------------------------------------------------------------------
# Similarity

#: Most (key, term) weight rows of a small side broadcast in a similarity join.
MAX_BROADCAST_TERMS = 1_000_000


def term_weights(df: DataFrame, key: Sequence[str], text: Column) -> DataFrame:
    """``(key..., term, w)``: unit-length ``1 + ln tf`` weights of each row's terms."""
    tf = df.select(*key, F.explode(terms(text)).alias("term")).groupBy(*key, "term").agg(
        F.count(F.lit(1)).alias("tf"))
    w = 1 + F.log(F.col("tf").cast("double"))
    norm = F.sqrt(F.sum(w * w).over(Window.partitionBy(*key)))
    return tf.select(*key, "term", (w / norm).alias("w"))


def pair_similarity(df: DataFrame, key: str, a: Column, b: Column) -> DataFrame:
    """``(key, similarity)``: cosine in 0..1 between texts ``a`` and ``b`` of each row."""
    wa = term_weights(df.select(key, a.alias("_a")), [key], F.col("_a")).withColumnRenamed("w", "wa")
    wb = term_weights(df.select(key, b.alias("_b")), [key], F.col("_b")).withColumnRenamed("w", "wb")
    dots = wa.join(wb, [key, "term"]).groupBy(key).agg(F.sum(F.col("wa") * F.col("wb")).alias("s"))
    return df.select(key).join(dots, key, "left").select(
        key, F.least(F.lit(1.0), F.coalesce(F.col("s"), F.lit(0.0))).alias("similarity"))


def nearest(candidates: DataFrame, anchors: DataFrame, key: str, text_col: str, k: int) -> DataFrame:
    """Top ``k`` candidates by cosine to each anchor, the anchor itself excluded.

    ``anchors`` is a small set (one row per anchor); its term weights are
    joined to the candidates' by term, so only candidates sharing a term are
    ever scored.  The anchor terms are broadcast after a size check, so the
    candidates are not shuffled by term and a common term is no hot key.
    """
    wc = term_weights(candidates, [key], F.col(text_col))
    wa = term_weights(anchors.select(F.col(key).alias("anchor_id"), text_col), ["anchor_id"], F.col(text_col)) \
        .withColumnRenamed("w", "wa")
    wa = small_or_shuffled(wa, MAX_BROADCAST_TERMS)
    scores = (wa.join(wc, "term").filter(F.col(key) != F.col("anchor_id"))
              .groupBy("anchor_id", key).agg(F.sum(F.col("wa") * F.col("w")).alias("similarity")))
    ranked = top_k_per_group(scores, ["anchor_id"], [F.round("similarity", 6).desc(), F.col(key)], k)
    return ranked.select("anchor_id", "rank", key, F.round("similarity", 3).alias("similarity"))


# ---------------------------------------------------------------------------
# Vectors

def hashed_embedding(df: DataFrame, key: str, text: Column, dim: int = 256) -> DataFrame:
    """``(key, vector)``: a unit-length hashed bag of terms, a stand-in for a caller's model."""
    tok = df.select(key, terms(text).alias("_t"))
    counts = HashingTF(inputCol="_t", outputCol="_v", numFeatures=dim).transform(tok)
    unit = Normalizer(inputCol="_v", outputCol="_u", p=2.0).transform(counts)
    return unit.select(key, vector_to_array("_u", "float32").alias("vector"))


#: Query vectors sent to every task at a time.
QUERY_BLOCK = 10_000


def vector_search(docs: DataFrame, queries: DataFrame, key: str, k: int) -> DataFrame:
    """Top ``k`` documents per query by cosine of unit vectors, ties by ``key``.

    Queries are processed in blocks of about :data:`QUERY_BLOCK`, whose matrix
    goes to every task; each task keeps only its own best ``k`` per query, so
    the shuffle carries ``k`` rows per query and task, never all pairs.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    parts = [_best_per_task(docs, queries.where(block == n), key, k) for n in range(blocks)]
    return top_k_per_group(reduce(DataFrame.unionByName, parts), ["query_id"], [F.col("_rounded").desc(), F.col(key)], k) \
        .select("query_id", "rank", key, "score")


def _best_per_task(docs: DataFrame, queries: DataFrame, key: str, k: int) -> DataFrame:
    rows = queries.select("query_id", "vector").collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        ([r["query_id"] for r in rows], np.array([r["vector"] for r in rows], dtype=np.float32)))

    def local_best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        qids, qm = shared.value
        for batch in batches:
            if batch.empty or not qids:
                continue
            scores = np.stack(batch["vector"].to_numpy()).astype(np.float32) @ qm.T
            rounded, names = np.round(scores.astype(np.float64), 6), batch[key].to_numpy()
            out = []
            for j, qid in enumerate(qids):
                column = rounded[:, j]
                least = np.partition(column, -k)[-k] if len(column) > k else -np.inf
                near = np.flatnonzero(column >= least)  # with all ties at the cut
                best = sorted(near, key=lambda i: (-column[i], names[i]))[:k]
                out += [(qid, names[i], float(scores[i, j]), column[i]) for i in best]
            yield pd.DataFrame(out, columns=["query_id", key, "score", "_rounded"])

    return docs.select(key, "vector").mapInPandas(
        local_best, f"query_id string, {key} string, score double, _rounded double")
