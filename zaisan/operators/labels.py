"""Texts under labels that a caller makes up, without labelled examples.

A label's own words find the texts that name it.  What else those texts say, and the
texts of other labels don't, then finds the texts that name no label.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaisan.functions.text import normalized, terms
from zaisan.operators.joins import small_or_shuffled
from zaisan.operators.ranking import top_k_per_group
from zaisan.session import fresh_work_dir

#: How significant a difference in frequency must be: a chance of about one in 10,000.
SIGNIFICANT = 15.0
MAX_BROADCAST_TERMS = 1_000_000


def label_words(label: str, separator: str = "・") -> list[str]:
    return [w for w in unicodedata.normalize("NFKC", label).lower().split(separator) if w]


def telling_terms(seeds: DataFrame) -> DataFrame:
    """``(term, label, weight)``: terms significantly more common under one label than under all others.

    ``seeds`` holds ``(id, label, terms)``.  The weight is the logarithm of how many
    times more common the term is.
    """
    sizes = seeds.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    counts = seeds.select("label", F.explode(F.array_distinct("terms")).alias("term")) \
        .groupBy("term", "label").agg(F.count(F.lit(1)).alias("a"))
    everywhere = counts.groupBy("term").agg(F.sum("a").alias("seen"))
    a, b, n, m = F.col("a"), F.col("seen") - F.col("a"), F.col("n"), F.lit(total) - F.col("n")
    mean = F.col("seen") / F.lit(max(total, 1))
    gain = 2 * (a * F.log(a / n / mean) + F.when(b > 0, b * F.log(b / m / mean)).otherwise(0.0))
    # One row per label on the right of the second join.
    return counts.join(everywhere, "term").join(F.broadcast(sizes), "label") \
        .filter((a * m > b * n) & (gain > SIGNIFICANT)) \
        .select("term", "label", (F.log((a + 0.5) / (n + 1)) - F.log((b + 0.5) / (m + 1))).alias("weight"))


def assign_labels(docs: DataFrame, key: str, text: Column, labels: Sequence[str], other: str) -> DataFrame:
    """``(key, label, named)`` for every row of ``docs``.

    ``named`` counts the labels with a word in the text.  If there are several, the
    one with the most words in it is taken, then the first given.  A text that names
    none gets the label whose texts it resembles most, or ``other`` if it has none of
    their telling terms.  Rows must have different keys; a NULL text gets ``other``.
    """
    clean = F.coalesce(normalized(text), F.lit(""))
    hits = F.array(*[sum((F.contains("_text", F.lit(w)).cast("int") for w in label_words(name)), F.lit(0)) for name in labels])
    names = F.array(*map(F.lit, labels))
    read = docs.select(key, clean.alias("_text")).withColumn("hits", hits) \
        .withColumn("named", F.size(F.filter("hits", lambda n: n > 0))) \
        .withColumn("label", F.when(F.col("named") > 0, F.get(names, F.array_position("hits", F.array_max("hits")).cast("int") - 1)))
    # Written once: naming, learning and comparing all read the normalised texts.
    path = f"{fresh_work_dir(docs.sparkSession, 'labels')}/texts"
    read.write.parquet(path)
    read = docs.sparkSession.read.schema(read.schema).parquet(path)
    named = read.select(key, "label", "named")
    found = lambda count: read.filter(F.col("named") == count) \
        .select(key, "label", terms(F.col("_text"), already_normalized=True).alias("terms"))
    telling = small_or_shuffled(telling_terms(found(1)), MAX_BROADCAST_TERMS)
    order = F.array_position(names, F.col("like"))
    like = found(0).select(key, F.explode(F.array_distinct("terms")).alias("term")) \
        .join(telling.withColumnRenamed("label", "like"), "term").groupBy(key, "like").agg(F.sum("weight").alias("score"))
    best = top_k_per_group(like, [key], [F.round("score", 9).desc(), order.asc()], 1).select(key, "like")
    return named.join(best, key, "left").select(key, F.coalesce("label", "like", F.lit(other)).alias("label"), "named")
