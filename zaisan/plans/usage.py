"""Usage monitoring of the assistant: loading, history, totals, feedback, tools, access.

All jobs read ``agent_usage``; re-sent copies share a ``request_id`` and are
kept once.  Times are UTC instants; days are UTC days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaisan.functions.columns import ratio_half_up, sql_ratio_half_up, utc_day
from zaisan.functions.text import nfkc, normalized
from zaisan.operators import usage as usage_ops
from zaisan.operators.ranking import top_k, top_k_per_group
from zaisan.plans.common import table
from zaisan.session import fresh_work_dir

AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)

_REQ_SQL = "(SELECT DISTINCT * FROM agent_usage)"
_ROLE_SQL = "CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.role_name') END"


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return usage_ops.with_metadata(usage_ops.distinct_requests(table(spark, base, "agent_usage")))


def _as_of_lit(as_of: dt.datetime):
    return F.timestamp_seconds(F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())))


# ---------------------------------------------------------------------------
# Loading

LOG_COLUMNS = ["request_id", "day", "surface", "user_name", "agent_name", "role_name", "tokens",
               "token_credits", "duration_ms", "tool_count", "feedback_positive", "json_ok"]


def clean_usage_log(log: DataFrame) -> DataFrame:
    """One typed row per request, with fields read from the metadata JSON."""
    parsed = usage_ops.with_metadata(usage_ops.distinct_requests(log))
    return parsed.select(
        "request_id", utc_day("start_time").alias("day"), "surface", "user_name",
        F.lower("agent_name").alias("agent_name"), "role_name", "tokens", "token_credits",
        usage_ops.duration_ms().alias("duration_ms"), F.size("tools").cast("int").alias("tool_count"),
        "feedback_positive", "json_ok", "metadata")


def write_usage_log(log: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean log partitioned by day, and unparsable rows to a quarantine table.

    Writing replaces only the days present in ``log`` (dynamic partition
    overwrite), so re-loading one day leaves the others untouched.
    """
    clean = clean_usage_log(log)
    (clean.select(*LOG_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{out_dir}/requests"))
    # A marker row per loaded day replaces what the day had in quarantine before.
    bad = clean.filter(~F.col("json_ok")).select("request_id", "day", "metadata",
                                                 F.lit("metadata is not valid JSON").alias("reason"))
    days = clean.select(F.lit(None).cast("string").alias("request_id"), "day", F.lit(None).cast("string").alias("metadata"),
                        F.lit("day loaded").alias("reason")).distinct()
    (bad.unionByName(days)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{out_dir}/quarantine"))
    return read_usage_log(log.sparkSession, out_dir)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the log that could not be parsed, as of each day's last load."""
    return spark.read.schema("request_id string, metadata string, reason string, day date") \
        .parquet(f"{out_dir}/quarantine").where("request_id is not null")


def read_usage_log(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("request_id string, surface string, user_name string, agent_name string, role_name string, "
              "tokens bigint, token_credits decimal(18,9), duration_ms bigint, tool_count int, "
              "feedback_positive boolean, json_ok boolean, day date")
    return spark.read.schema(schema).parquet(f"{out_dir}/requests").select(*LOG_COLUMNS)


def load_usage_log(spark: SparkSession, base: str) -> DataFrame:
    """Load the request log into a day-partitioned table below the checkpoint folder."""
    out = fresh_work_dir(spark, "usage-log")
    return write_usage_log(table(spark, base, "agent_usage"), out)


LOAD_USAGE_LOG_SQL = f"""
SELECT request_id, CAST(timezone('UTC', start_time) AS DATE) AS day, surface, user_name,
       lower(agent_name) AS agent_name, {_ROLE_SQL} AS role_name, tokens, token_credits,
       epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms,
       CASE WHEN json_valid(metadata) THEN CAST(json_array_length(metadata, '$.tools') AS INTEGER) END
         AS tool_count,
       CASE WHEN json_valid(metadata) THEN CAST(json_extract(metadata, '$.feedback.positive') AS BOOLEAN) END
         AS feedback_positive,
       coalesce(json_valid(metadata), false) AS json_ok
FROM {_REQ_SQL}
"""


# ---------------------------------------------------------------------------
# History and totals

def request_history(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF, days: int = 7,
                    agent: str = "wealth_assistant", k: int = 50) -> DataFrame:
    """The ``k`` latest requests of the past ``days`` per surface for one agent, in Tokyo time."""
    start = _as_of_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    # Copies are equal, so the filter can go first and reach the scan.
    recent = table(spark, base, "agent_usage").filter((F.col("start_time") >= start)
                                                      & (F.lower("agent_name") == agent.lower()))
    reqs = usage_ops.with_metadata(usage_ops.distinct_requests(recent))
    best = top_k_per_group(reqs, ["surface"], [F.col("start_time").desc(), F.col("request_id").desc()], k)
    tokyo = F.date_format(F.convert_timezone(None, F.lit("Asia/Tokyo"), "start_time"), "yyyy-MM-dd HH:mm:ss")
    return best.select("surface", "rank", "request_id", tokyo.alias("start_tokyo"),
                       (F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("response_sec"),
                       "user_name", "tokens", F.round("token_credits", 6).cast("decimal(18,6)").alias("credits"),
                       "role_name")


REQUEST_HISTORY_SQL = f"""
SELECT surface, CAST(rn AS INTEGER) AS rank, request_id,
       strftime(timezone('Asia/Tokyo', start_time), '%Y-%m-%d %H:%M:%S') AS start_tokyo,
       CAST(floor(epoch(end_time)) AS BIGINT) - CAST(floor(epoch(start_time)) AS BIGINT) AS response_sec,
       user_name, tokens, CAST(round(token_credits, 6) AS DECIMAL(18,6)) AS credits, {_ROLE_SQL} AS role_name
FROM (SELECT *, row_number() OVER (PARTITION BY surface ORDER BY start_time DESC, request_id DESC) AS rn
      FROM {_REQ_SQL}
      WHERE start_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 7 DAY
        AND lower(agent_name) = 'wealth_assistant')
WHERE rn <= 50
"""


def usage_totals(reqs: DataFrame, keys: list) -> DataFrame:
    """Requests, tokens, credits (4 decimals) and mean latency in ms per ``keys``."""
    ms = usage_ops.duration_ms()
    agg = reqs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("tokens").alias("total_tokens"),
        F.round(F.sum("token_credits"), 4).cast("decimal(20,4)").alias("total_credits"),
        F.sum(ms).alias("_ms"), F.count(ms).alias("_n"))
    return agg.withColumn("avg_latency_ms", ratio_half_up("_ms", "_n", 0).cast("bigint")).drop("_ms", "_n")


def daily_usage(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Requests, tokens, credits and mean latency per UTC day, user and agent over ``days``."""
    start = _as_of_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    recent = table(spark, base, "agent_usage").filter(F.col("start_time") >= start)
    reqs = (usage_ops.distinct_requests(recent)
            .withColumn("day", utc_day("start_time"))
            .withColumn("agent_name", F.lower("agent_name")))
    return usage_totals(reqs, ["day", "user_name", "agent_name"]).select(
        "day", "user_name", "agent_name", "request_count", "total_tokens", "total_credits", "avg_latency_ms")


DAILY_USAGE_SQL = f"""
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, user_name, lower(agent_name) AS agent_name,
       count(*) AS request_count, CAST(sum(tokens) AS BIGINT) AS total_tokens,
       CAST(round(sum(token_credits), 4) AS DECIMAL(20,4)) AS total_credits,
       CAST({sql_ratio_half_up('sum(epoch_ms(end_time) - epoch_ms(start_time))',
                               'count(epoch_ms(end_time) - epoch_ms(start_time))', 0)} AS BIGINT)
         AS avg_latency_ms
FROM {_REQ_SQL}
WHERE start_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2, 3
"""


def feedback_events(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The ``k`` latest requests carrying user feedback."""
    reqs = _requests(spark, base).filter(F.col("json_ok") & F.col("has_feedback"))
    reqs = reqs.withColumn("event_time", F.coalesce("end_time", "start_time"))
    best = top_k(reqs, [F.col("event_time").desc(), F.col("request_id").desc()], k)
    return best.select("rank", "request_id", "event_time", "user_name",
                       F.col("feedback_positive").alias("positive"), F.col("feedback_comment").alias("comment"))


FEEDBACK_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY coalesce(end_time, start_time) DESC, request_id DESC) AS INTEGER)
         AS rank, request_id, coalesce(end_time, start_time) AS event_time, user_name,
       CAST(json_extract(metadata, '$.feedback.positive') AS BOOLEAN) AS positive,
       json_extract_string(metadata, '$.feedback.comment') AS comment
FROM {_REQ_SQL}
WHERE json_valid(metadata) AND json_type(metadata, '$.feedback') = 'OBJECT'
ORDER BY coalesce(end_time, start_time) DESC, request_id DESC
LIMIT 50
"""


# ---------------------------------------------------------------------------
# Tools

def tool_usage(spark: SparkSession, base: str) -> DataFrame:
    """Calls, errors, mean latency and thumbs-up share per assistant tool."""
    calls = usage_ops.tool_calls(_requests(spark, base))
    agg = calls.groupBy("tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.coalesce(F.col("status"), F.lit("")) != "ok").alias("error_calls"),
        F.sum("latency_ms").alias("_lat"), F.count("latency_ms").alias("_n"),
        F.count_if(F.col("has_feedback")).alias("rated_calls"),
        F.count_if(F.col("has_feedback") & F.coalesce(F.col("feedback_positive"), F.lit(False))).alias("_pos"))
    return agg.select("tool", "calls", "error_calls",
                      ratio_half_up("_lat", "_n", 0).cast("bigint").alias("mean_latency_ms"), "rated_calls",
                      ratio_half_up("_pos", "rated_calls", 4, 10).alias("positive_share"))


_TOOLS_SQL = f"""
SELECT request_id, CAST(timezone('UTC', start_time) AS DATE) AS day,
       json_type(metadata, '$.feedback') = 'OBJECT' AS has_feedback,
       CAST(json_extract(metadata, '$.feedback.positive') AS BOOLEAN) AS positive,
       unnest(from_json(json_extract(metadata, '$.tools'),
                        '[{{"name":"VARCHAR","latency_ms":"BIGINT","status":"VARCHAR"}}]')) AS t
FROM {_REQ_SQL} WHERE json_valid(metadata)
"""

TOOL_USAGE_SQL = f"""
SELECT t.name AS tool, count(*) AS calls, count(*) FILTER (WHERE coalesce(t.status, '') <> 'ok') AS error_calls,
       CAST({sql_ratio_half_up('sum(t.latency_ms)', 'count(t.latency_ms)', 0)} AS BIGINT) AS mean_latency_ms,
       count(*) FILTER (WHERE has_feedback) AS rated_calls,
       {sql_ratio_half_up('count(*) FILTER (WHERE has_feedback AND coalesce(positive, false))',
                          'count(*) FILTER (WHERE has_feedback)', 4, 10)} AS positive_share
FROM ({_TOOLS_SQL})
GROUP BY t.name
"""


def tool_latency_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile latency per tool and UTC day.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    a partial aggregation; its rank error is at most ``calls / accuracy``.
    """
    calls = usage_ops.tool_calls(_requests(spark, base)).withColumn("day", utc_day("start_time"))
    agg = calls.groupBy("tool", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("tool", "day", "calls", F.col("_q")[0].cast("bigint").alias("p50_ms"),
                      F.col("_q")[1].cast("bigint").alias("p95_ms"))


# ---------------------------------------------------------------------------
# Access audit

HOME_REGION = "ap-home-1"
CROSS_REGIONS = ("us-west-2",)
MODEL_ALLOWLIST = ("model-standard", "model-lite")
ROLE_GRANTS = {"senior_advisor": ("model-premium",)}
ADMIN_ROLE = "admin_role"


def model_access_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each request marked allowed or denied by region and model rules, with the reason."""
    return usage_ops.access_audit(_requests(spark, base), HOME_REGION, CROSS_REGIONS, MODEL_ALLOWLIST,
                                  ROLE_GRANTS, ADMIN_ROLE)


MODEL_ACCESS_AUDIT_SQL = f"""
SELECT request_id, role_name, model_name, region, region_ok AND model_ok AS allowed,
       CASE WHEN region_ok AND model_ok THEN 'ok' WHEN model_ok THEN 'region' WHEN region_ok THEN 'model'
            ELSE 'region+model' END AS reason
FROM (SELECT request_id, role_name, model_name, region,
             coalesce(region = 'ap-home-1' OR region IN ('us-west-2'), false) AS region_ok,
             coalesce(model_name IN ('model-standard', 'model-lite')
                      OR (role_name = 'senior_advisor' AND model_name IN ('model-premium'))
                      OR coalesce(role_name, '') = 'admin_role', false) AS model_ok
      FROM (SELECT *, {_ROLE_SQL} AS role_name FROM {_REQ_SQL}))
"""


# ---------------------------------------------------------------------------
# Question routing and business terms

#: Keyword rules routing a question to data sources (source: keywords).
ROUTING_RULES = {
    "wealth": ("顧客", "資産", "相続", "保有", "接触"),
    "news": ("ニュース",),
    "documents": ("ローン", "金利", "手数料", "担保"),
    "reports": ("アナリスト", "評価"),
    "funds": ("ファンド", "組入"),
    "products": ("信託", "商品"),
}


def route(questions: DataFrame, rules=ROUTING_RULES, text: str = "question") -> DataFrame:
    """Add ``sources``: every source with a keyword in the NFKC text, or ``['none']``."""
    q = nfkc(text)
    hits = [F.when(F.lit(False) if not kws else
                   _any_contains(q, kws), F.lit(src)) for src, kws in rules.items()]
    found = F.filter(F.array(*hits), lambda s: s.isNotNull())
    return questions.withColumn("sources", F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("none"))))


def _any_contains(q, keywords):
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.coalesce(q.contains(kw), F.lit(False))
    return cond


def route_questions(spark: SparkSession, base: str) -> DataFrame:
    """One row per request and data source its question needs."""
    reqs = usage_ops.distinct_requests(table(spark, base, "agent_usage")).select("request_id", "question")
    return route(reqs).select("request_id", F.explode("sources").alias("source"))


def _route_sql() -> str:
    arms = []
    for src, kws in ROUTING_RULES.items():
        cond = " OR ".join(f"contains(question, '{kw}')" for kw in kws)
        arms.append(f"SELECT request_id, '{src}' AS source FROM r WHERE {cond}")
    union = " UNION ALL ".join(arms)
    return f"""
WITH r AS (SELECT DISTINCT request_id, question FROM agent_usage),
s AS ({union})
SELECT request_id, source FROM s
UNION ALL
SELECT request_id, 'none' FROM r WHERE request_id NOT IN (SELECT request_id FROM s)
"""


ROUTE_QUESTIONS_SQL = _route_sql()

#: Business glossary: metric or dimension name and the words that name it.
GLOSSARY = {
    "total_assets": ("総資産", "資産"),
    "estimated_tax": ("相続税",),
    "segment": ("セグメント",),
    "age": ("年代", "年齢"),
    "news": ("ニュース",),
    "rating": ("アナリスト評価", "評価"),
    "loan": ("ローン", "担保"),
    "fund": ("ファンド",),
    "contact": ("接触",),
    "life_event": ("教育資金", "ライフイベント"),
}


def _glossary_pattern(glossary) -> tuple[str, dict[str, str]]:
    synonyms = {}
    for term, words in glossary.items():
        for w in words:
            synonyms[w.lower()] = term
    ordered = sorted(synonyms, key=lambda w: (-len(w), w))
    return "|".join(f"\\Q{w}\\E" for w in ordered), synonyms


def tag_terms(questions: DataFrame, glossary=GLOSSARY, text: str = "question") -> DataFrame:
    """Add ``terms``: the distinct glossary terms whose synonyms the text names.

    Matching scans left to right and tries longer synonyms first, so where
    synonyms overlap only the longest one counts.
    """
    pattern, synonyms = _glossary_pattern(glossary)
    lookup = F.create_map(*[x for w, t in synonyms.items() for x in (F.lit(w), F.lit(t))])
    found = F.regexp_extract_all(F.coalesce(normalized(text), F.lit("")), F.lit(pattern), 0)
    return questions.withColumn("terms", F.array_distinct(F.transform(found, lambda w: lookup[w])))


def tag_business_terms(spark: SparkSession, base: str) -> DataFrame:
    """One row per request and glossary term its question names."""
    reqs = usage_ops.distinct_requests(table(spark, base, "agent_usage")).select("request_id", "question")
    return tag_terms(reqs).select("request_id", F.explode("terms").alias("term"))


def _tag_sql() -> str:
    pattern, synonyms = _glossary_pattern(GLOSSARY)
    alternation = "|".join(sorted(synonyms, key=lambda w: (-len(w), w)))
    cases = " ".join(f"WHEN '{w}' THEN '{t}'" for w, t in synonyms.items())
    return f"""
SELECT DISTINCT request_id, CASE w {cases} END AS term
FROM (SELECT request_id, unnest(regexp_extract_all(lower(question), '{alternation}')) AS w
      FROM (SELECT DISTINCT request_id, question FROM agent_usage))
"""


TAG_BUSINESS_TERMS_SQL = _tag_sql()
