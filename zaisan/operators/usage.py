"""The assistant's request log: parsing, access audit and tool statistics.

``metadata`` is JSON text.  It is parsed once into a variant
(``try_parse_json`` gives NULL for truncated text) and fields are read with
``try_variant_get``, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOOLS_TYPE = "array<struct<name:string,latency_ms:bigint,status:string>>"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id`` (re-sent rows are exact copies)."""
    return log.dropDuplicates(["request_id"])


def with_metadata(log: DataFrame) -> DataFrame:
    """Add ``json_ok``, ``role_name``, ``tools`` and the feedback fields from ``metadata``."""
    v = F.try_parse_json("metadata")
    return (log.withColumn("_meta", v)
            .withColumn("json_ok", F.col("_meta").isNotNull())
            .withColumn("role_name", F.try_variant_get("_meta", "$.role_name", "string"))
            .withColumn("tools", F.try_variant_get("_meta", "$.tools", TOOLS_TYPE))
            .withColumn("has_feedback",
                        F.try_variant_get("_meta", "$.feedback", "map<string,string>").isNotNull())
            .withColumn("feedback_positive", F.try_variant_get("_meta", "$.feedback.positive", "boolean"))
            .withColumn("feedback_comment", F.try_variant_get("_meta", "$.feedback.comment", "string"))
            .drop("_meta"))


def duration_ms(start: str = "start_time", end: str = "end_time") -> Column:
    """Whole milliseconds from ``start`` to ``end`` (NULL when ``end`` is NULL)."""
    return F.unix_millis(F.col(end)) - F.unix_millis(F.col(start))


def access_audit(requests: DataFrame, home_region: str, cross_regions: Sequence[str],
                 allowlist: Sequence[str], grants: Mapping[str, Sequence[str]],
                 admin_role: str) -> DataFrame:
    """Mark each request allowed or denied by region setting, model allowlist and role grants.

    A region passes when it is the home region or listed for cross-region use.
    A model passes when allowlisted, granted to the request's role, or the
    role is the administrator.  The request is allowed when both pass.
    """
    region_ok = (F.col("region") == home_region) | F.col("region").isin(*cross_regions)
    granted = F.lit(False)
    for role, models in grants.items():
        granted = granted | ((F.col("role_name") == role) & F.col("model_name").isin(*models))
    model_ok = (F.col("model_name").isin(*allowlist) | granted
                | (F.coalesce(F.col("role_name"), F.lit("")) == admin_role))
    region_ok = F.coalesce(region_ok, F.lit(False))
    model_ok = F.coalesce(model_ok, F.lit(False))
    reason = (F.when(region_ok & model_ok, "ok").when(model_ok, "region").when(region_ok, "model")
              .otherwise("region+model"))
    return requests.select("request_id", "role_name", "model_name", "region",
                           (region_ok & model_ok).alias("allowed"), reason.alias("reason"))


def tool_calls(requests: DataFrame) -> DataFrame:
    """One row per tool entry of parsed requests, with the request's feedback."""
    parsed = requests.filter(F.col("json_ok"))
    return parsed.select("request_id", "start_time", "has_feedback", "feedback_positive",
                         F.explode("tools").alias("t")).select(
        "request_id", "start_time", "has_feedback", "feedback_positive",
        F.col("t.name").alias("tool"), F.col("t.latency_ms").alias("latency_ms"),
        F.col("t.status").alias("status"))
