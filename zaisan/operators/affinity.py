"""Ideas from others' holdings: what people with the same items also hold.

Customers who hold the same items are counted once, as one set with a weight, so
the work grows with the number of different sets.  Pairs of items are made from
blocks of a set: a customer with very many items is spread over tasks, and pairs
are summed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaisan.operators.joins import small_or_shuffled
from zaisan.operators.ranking import top_k_per_group
from zaisan.session import fresh_work_dir

#: Items per block; a pair of blocks is one row of work.
BLOCK = 200
MAX_BROADCAST_PAIRS = 1_000_000
SCORE_DIGITS = 6


def shared_holders(sets: DataFrame) -> DataFrame:
    """``(item, other, both, holders)`` from sets ``(items, weight)``; the pair of an item with itself is left out."""
    blocks = F.transform(F.sequence(F.lit(0), F.size("items") - 1, F.lit(BLOCK)),
                         lambda i: F.slice("items", i + 1, F.lit(BLOCK)))
    pairs = sets.select("weight", blocks.alias("blocks")) \
        .select("weight", "blocks", F.explode("blocks").alias("a")).select("weight", "a", F.explode("blocks").alias("b")) \
        .repartition("a", "b") \
        .select("weight", "b", F.explode("a").alias("item")).select("weight", "item", F.explode("b").alias("other"))
    both = pairs.groupBy("item", "other").agg(F.sum("weight").alias("both"))
    alone = both.filter("item = other").select("item", F.col("both").alias("holders"))
    return both.filter("item <> other").join(alone, "item")


def suggest_items(holdings: DataFrame, k: int, member: str = "customer_id", item: str = "security_code") -> DataFrame:
    """Up to ``k`` items per member that holders of the member's items also hold: ``(member, rank, item, score)``.

    The score of an item sums, over the member's items, the share of their holders
    who hold it too.  Repeated and NULL items count for nothing.
    """
    spark = holdings.sparkSession
    folder = fresh_work_dir(spark, "holding-sets")
    holdings.filter(F.col(item).isNotNull()).groupBy(member) \
        .agg(F.array_sort(F.collect_set(item)).alias("items")).write.mode("overwrite").parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    # Written with their numbers, so that every later step sees the same ones.
    members.groupBy("items").agg(F.count(F.lit(1)).alias("weight")) \
        .withColumn("set_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    shared = shared_holders(sets).select("item", "other", (F.col("both") / F.col("holders")).alias("share"))
    held = sets.select("set_id", F.explode("items").alias("item"))
    scores = held.join(small_or_shuffled(shared, MAX_BROADCAST_PAIRS), "item") \
        .groupBy("set_id", "other").agg(F.sum("share").alias("score")) \
        .join(held.withColumnRenamed("item", "other"), ["set_id", "other"], "left_anti")
    best = top_k_per_group(scores, ["set_id"], [F.round("score", SCORE_DIGITS).desc(), F.col("other").asc()], k)
    return members.join(sets.select("set_id", "items"), "items").join(best, "set_id") \
        .select(member, "rank", F.col("other").alias(item), "score")
