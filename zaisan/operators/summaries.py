"""Summaries made of a text's own key sentences.

A sentence counts by the terms that are rare among all texts and frequent in its own.
Terms that an earlier choice has covered count little, so the same point isn't made twice.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaisan.functions.text import terms
from zaisan.operators.enrich import sentences

REPEATED = 0.2  # what a term counts once it has been covered


def _choose(parts: list, positions: list, weights: list[dict[str, float]], each: int) -> list[int]:
    """Indexes of the best sentences, ``each`` of every part, in order."""
    chosen, covered = [], set()
    for part in sorted(set(parts)):
        left = [k for k in range(len(parts)) if parts[k] == part]
        for _ in range(each):
            def value(k: int) -> float:
                # By the root of the length neither long nor very short sentences win by that alone.
                total = sum(w * (REPEATED if t in covered else 1) for t, w in weights[k].items())
                return total / len(weights[k]) ** 0.5

            # A sentence without a new term says nothing more.
            left = [k for k in left if any(t not in covered for t in weights[k])]
            if not left:
                break
            best = max(left, key=lambda k: (value(k), -positions[k]))
            left.remove(best)
            chosen.append(best)
            covered.update(weights[best])
    return sorted(chosen, key=lambda k: (parts[k], positions[k]))


def key_sentences(docs: DataFrame, key: str, parts: Sequence[Column], each: int = 1) -> DataFrame:
    """``(key, sentences)``: the ``each`` key sentences of every part of a text, in source order.

    Every row of ``docs`` has a row in the result; texts without a term have an
    empty list.  Keys must be unique.
    """
    split = F.array(*[F.struct(F.lit(k).alias("part"), sentences(p).alias("found")) for k, p in enumerate(parts)])
    rows = docs.select(key, F.inline(split)).select(key, "part", F.posexplode("found").alias("pos", "sentence")) \
        .withColumn("term", F.explode(F.array_distinct(terms(F.col("sentence")))))
    # Frequency of each term in its text, and in how many texts it occurs.
    own = rows.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    texts = docs.count()
    rare = own.groupBy("term").agg(F.log(1 + F.lit(float(texts)) / F.count(F.lit(1))).alias("idf"))
    weight = own.join(rare, "term").select(key, "term", ((1 + F.log("tf")) * F.col("idf")).alias("weight"))
    scored = rows.join(weight, [key, "term"]).groupBy(key, "part", "pos") \
        .agg(F.first("sentence").alias("sentence"), F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("terms"))

    @F.pandas_udf("array<string>")
    def choose(lists: pd.Series) -> pd.Series:
        out = []
        for found in lists:
            rows = sorted(found if isinstance(found, (list, np.ndarray)) else [], key=lambda r: (r["part"], r["pos"]))
            picked = _choose([r["part"] for r in rows], [r["pos"] for r in rows], [dict(r["terms"]) for r in rows], each)
            out.append([rows[k]["sentence"] for k in picked])
        return pd.Series(out)

    best = scored.groupBy(key).agg(F.collect_list(F.struct("part", "pos", "sentence", "terms")).alias("found")) \
        .select(key, choose("found").alias("sentences"))
    return docs.select(key).join(best, key, "left").select(key, F.coalesce("sentences", F.array().cast("array<string>"))
                                                           .alias("sentences"))
