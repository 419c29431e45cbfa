"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``2 r`` bits apart have a common variant at most ``r``
bits from either, and two fingerprints with a common variant are at most ``2 r``
bits apart.  So every fingerprint emits its ball of variants, and whatever meets
on a variant is linked, without comparing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaisan.llm.components import connected_components
from zaisan.llm.storage import written

SEED = 42
#: Up to so many fingerprints that meet in the first filter are compared with each other.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A bit is
    set if more than half of the XXH64 values of all word shingles have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        shingles = [line]
    else:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts = [0, *(gaps[:len(words) - shingle] + 1).tolist()]
        ends = [*gaps[shingle - 1:].tolist(), len(line)]
        shingles = [line[a:b] for a, b in zip(starts, ends)]
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    whole = len(bits) // 255 * 255  # blocks of 255 can be counted in one byte
    counts = bits[whole:].sum(0, dtype=np.int64)
    if whole:
        counts += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(bits)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    """``fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of_texts(text)


def ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set, as signed 64-bit integers."""
    masks = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _may_have_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that may have another one within ``max_bits``; none is missed.

    One half of the 64 bits differs in at most half of ``max_bits``.  The same
    ball hashing on each half needs few variants and finds all such pairs.
    """
    masks = F.explode(F.lit(ball(32, (max_bits // 2 + 1) // 2)))
    halves = F.explode(F.array(
        F.col("print").bitwiseAND(0xFFFFFFFF),
        F.shiftrightunsigned("print", 32).bitwiseOR(F.lit(1 << 32))))
    keyed = prints.select("print", halves.alias("half")).select("print", "half", masks.alias("mask")) \
        .select("print", F.col("half").bitwiseXOR(F.col("mask")).alias("key"))
    order = Window.partitionBy("key").orderBy("print")
    # In a small group the distances decide; of a larger one, what has too many beside it goes on unseen.
    others = [side("print", n).over(order) for side in (F.lag, F.lead) for n in range(1, SMALL_GROUP)]
    more = F.lag("print", SMALL_GROUP).over(order).isNotNull() | F.lead("print", SMALL_GROUP).over(order).isNotNull()
    seen = keyed.select("print", more.alias("more"), F.array(*others).alias("others"))
    close = F.exists("others", lambda other: F.bit_count(F.col("print").bitwiseXOR(other)) <= max_bits)
    return seen.where(F.col("more") | close).select("print").distinct()


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``(a, b)`` that connect whatever ``max_bits`` or fewer bits connect.

    ``prints`` has distinct fingerprints ``print`` with a node id ``node`` each.
    All that meet on one variant are linked to each other; a chain through them
    says the same with one edge each, so large groups of near copies stay linear.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides emit variants within half of it")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = prints.join(_may_have_neighbours(prints, max_bits), "print").repartition(tasks, "print")
    variants = few.select("node", "print", F.explode(F.lit(ball(64, max_bits // 2))).alias("mask")) \
        .select("node", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    before = F.lag("node").over(Window.partitionBy("variant").orderBy("node"))
    return variants.select(F.col("node").alias("a"), before.alias("b")).where("b is not null").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and component of every document: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` has 16 lowercase hex digits.  ``component_id`` is the smallest
    id reachable over links of at most ``max_bits`` differing bits, the
    document's own included.  Null, empty and blank texts have fingerprint zero
    and link like any other; repeated rows stay; a row with a null id keeps its
    fingerprint, links nothing and has a null component.  Other columns are ignored.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("print")),
                     "fingerprints")
    classes = written(prints.where("id is not null").groupBy("print").agg(F.min("id").alias("node")), "classes")
    found = connected_components(links(classes, max_bits))
    classes = classes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return prints.join(classes, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns."""
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    copies = written(found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col)).distinct(), "copies")
    return docs.join(copies, id_col, "left_anti")
