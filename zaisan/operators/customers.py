"""The customer book: one current row per customer.

``dim_customer`` holds versions of a customer; the current one has the
greatest ``updated_at``.  Choosing it is an aggregation (``max_by`` of each
column), so Spark combines versions map-side before the shuffle and
a customer with many versions never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaisan.functions.columns import clean_name
from zaisan.sources.versions import latest, publish


def latest_rows(df: DataFrame, key: str, order: str, count_as: str | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order``.

    Rows equal in key and order must be copies, so the choice is deterministic.
    With ``count_as`` the number of rows seen per key is added.
    """
    others = [c for c in df.columns if c != key]
    # One aggregate per column, so a query reads only the columns it uses.
    aggs = [F.max(c).alias(c) if c == order else F.max_by(c, order).alias(c) for c in others]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(key).agg(*aggs)


def latest_customers(customers: DataFrame) -> DataFrame:
    """Current row per ``customer_id`` (greatest ``updated_at``)."""
    return latest_rows(customers, "customer_id", "updated_at")


def current_customers(customers: DataFrame) -> DataFrame:
    """Current row per customer with a cleaned name and its version count."""
    latest = latest_rows(customers, "customer_id", "updated_at", count_as="version_count")
    return latest.withColumn("customer_name", clean_name("customer_name"))


def merge_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new customer versions into a current table.

    ``current`` carries ``version_count``; ``updates`` are raw versions.  The
    newer row wins whatever order batches arrive in, and counts add up, so
    merging batches one by one equals one pass over all versions.
    """
    cols = [c for c in current.columns if c != "version_count"]
    incoming = (updates.select(*cols)
                .withColumn("customer_name", clean_name("customer_name"))
                .withColumn("version_count", F.lit(1).cast("bigint")))
    both = current.select(*cols, "version_count").unionByName(incoming)
    others = [c for c in cols if c != "customer_id"]
    merged = both.groupBy("customer_id").agg(
        F.max_by(F.struct(*others), F.col("updated_at")).alias("_row"),
        F.sum("version_count").alias("version_count"),
    )
    return merged.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in others],
                         "version_count")


def merge_into(updates: DataFrame, folder: str) -> DataFrame:
    """Merge new customer versions into the current table stored in ``folder``, and return it.

    The first call creates the table.  Batches may come in any order, each once.
    """
    fresh = current_customers(updates)
    before = latest(updates.sparkSession, folder, fresh.schema)
    return publish(fresh if before is None else merge_versions(before, updates).select(*fresh.columns), folder)
