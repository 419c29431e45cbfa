"""How far the sources of a language differ in their words.

Texts are cut into terms without regular expressions: one translate table lowers ASCII
letters and turns everything that is neither a letter nor a character beyond ASCII into
a blank, then the text is split.  Counts stay sparse up to the result: a term that a
source lacks is never a row, and its part in a comparison follows from the others.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaisan.llm.storage import written

#: ASCII letters in lower case, bytes of longer characters as they are, blanks for the rest.
TERMS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
UNIT = 1_000_000_000  # a share of 1 in whole numbers
HELD = 300_000  # counted terms that a task holds before it passes them on


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Occurrences and documents of each term, summed within tasks: ``(lang, source, term, n, docs)``.

    Nulls count as empty.  The null term stands for the documents themselves, so
    groups without any term have a row too.
    """
    chosen = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                           for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))

    def rows(groups: dict) -> pa.RecordBatch:
        flat = [(*group, term, n, docs) for group, (words, seen) in groups.items()
                for term, n, docs in [(None, 0, seen[None]), *((t, n, seen[t]) for t, n in words.items())]]
        lang, source, term, n, seen = zip(*flat)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(seen, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = Counter(text.as_py().encode().translate(TERMS).split())
                words, seen = groups[lang, source]
                held -= len(words)
                words.update(found)
                seen.update(found.keys())
                seen[None] += 1
                held += len(words)
                if held > HELD:
                    yield rows(groups)
                    groups.clear()
                    held = 0
        if groups:
            yield rows(groups)

    return chosen.mapInArrow(work, "lang string, source string, term string, n long, docs long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The share of a term in all of its group's terms, each counted once more, plus one unit."""
    # As decimals, since counts of very large tables times the unit outgrow a long.
    return 1 + F.call_function("div", count.cast("decimal(20,0)") * UNIT + UNIT, (total + terms).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    """The square of the difference, relative to ``q``, in whole numbers."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top: int = 200) -> DataFrame:
    """Sources of each language against each other, and the terms that set each apart.

    ``(lang, source, part, item, value, rank)``.  In part ``pair`` the item is
    another source of the language and the value the distance to it, summed over
    the terms that at least ``min_docs`` documents of the language hold.  In part
    ``term`` the item is a term more common in the source than in the whole
    language, ranked by the term's distance, at most ``top`` of them.

    Null languages, sources and texts count as empty ones; repeated rows count
    again; an empty table gives no rows; other columns are ignored.
    """
    summed = term_counts(docs, text_col, lang_col, source_col) \
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term has at most one row per source here, so these windows are small.
    one = Window.partitionBy("lang", "term")
    kept = written(
        summed.withColumn("lang_docs", F.sum("docs").over(one)).withColumn("lang_n", F.sum("n").over(one))
        .withColumn("first", (F.min("source").over(one) == F.col("source")) & F.col("term").isNotNull())
        .where((F.col("lang_docs") >= min_docs) | F.col("term").isNull())
        .select("lang", "source", "term", "n", "lang_n", "first"), "terms")
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("terms").alias("terms"))
    # One row per source of a language: p0 is the share of a term that the source lacks.
    groups = written(groups.drop("terms").join(langs, "lang").withColumn(
        "p0", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "sources")
    shares = kept.where("term is not null").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         distance(F.col("p"), F.col("q")).alias("value")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return _pairs(shares, groups).withColumn("rank", F.row_number().over(order)).unionByName(terms)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance between any two sources of a language, without their order.

    Were every term missing in both sources, each would add the same.  Terms that one
    of them has change that sum by source and share alone; only terms that both have
    are compared one by one, and summed before any shuffle.
    """
    p, q, p0, q0 = map(F.col, ("p", "q", "p0", "q0"))
    mine = groups.select("lang", "source", "terms", "p0")
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = mine.join(other, "lang").where("source <> item")
    same = F.coalesce(distance(p0, q0), F.lit(0))
    none = pairs.select("lang", "source", "item", (F.col("terms") * same).alias("value"))
    often = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    first = often.join(pairs, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("times") * (distance(p, q0) - same)).alias("value"))
    second = often.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "times") \
        .join(pairs, ["lang", "item"]).select(
        "lang", "source", "item", (F.col("times") * (distance(p0, q) - same)).alias("value"))
    here = shares.join(mine, ["lang", "source"]).select("lang", "term", "source", "p", "p0")
    there = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q")) \
        .join(other, ["lang", "item"])
    both = here.join(there, ["lang", "term"]).where("source <> item").select(
        "lang", "source", "item",
        (distance(p, q) - distance(p, q0) - distance(p0, q) + distance(p0, q0)).alias("value"))
    parts = [d.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for d in (first, second, both)]
    total = none
    for part in parts:
        total = total.unionByName(part)
    return total.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
