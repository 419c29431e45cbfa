"""Mixing sources to target weights by thresholds on document hashes.

Every document has a random but fixed place between 0 and 2^60 within its
source.  A source takes whole copies of all its documents first, and what is left
of its target from the documents below one threshold.  The threshold is found
from word sums per range of places: the range in which the budget runs out is cut
into finer ranges, again and again, until single documents remain.  No source is
ever sorted, and a range's sums are formed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zaisan.llm.storage import written

BITS, STEP = 60, 12  # five levels of 4096 ranges


def size_column(text: str):
    """Number of words in a text column: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Adds ``target`` to the sources ``(source, source_size)``.

    Sources in order of code points, null last, weigh ``weights`` in turn and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size and the excess goes to the others by weight.  So every open target is
    weight times one common level: sources are closed in the order of the level
    that fills them, and the level is right once it fills no further source.
    There is one row per source.
    """
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))) \
        .withColumn("cap", F.col("source_size") * most)
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    whole = Window.partitionBy()
    levels = ranked.withColumn("closed", F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .withColumn("open", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))) \
        .withColumn("level", (F.sum("source_size").over(whole) - F.col("closed")) / F.col("open")) \
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(whole))
    return levels.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def place_column(id_col: str):
    """The fixed random place of a document within its source."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - BITS)


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """What each source gives: ``(of, source_size, target, copies, threshold, closing)``.

    ``sized`` has ``source``, ``size`` and ``place`` of every document.  All
    documents are taken ``copies`` times, those below the threshold and the one
    at ``closing`` once more.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    # Whole copies of everything first; `left` is the budget for one more copy of some.
    budget = targets.withColumn("copies", F.floor(
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") + 1e-12).otherwise(0))) \
        .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size"))) \
        .withColumn("threshold", F.lit(0).cast("long"))
    budget = written(budget, "budget")
    for level in range(1, BITS // STEP + 1):
        budget = written(_refine(sized, budget, BITS - level * STEP), "budget")
    return _closing(sized, budget).select(
        F.col("source").alias("of"), "source_size", "target", "copies", "threshold", "closing")


def times_column(place: str = "place", plan: str = ""):
    """How many times a document is taken, given its place and the columns of its source's plan."""
    more = (F.col(place) < F.col(plan + "threshold")) | (F.col(place) == F.coalesce(plan + "closing", F.lit(-1)))
    return (F.col(plan + "copies") + F.when(more, 1).otherwise(0)).cast("int")


def sizes_of(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Size, source and place of every document, stored once for all passes."""
    return written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               size_column(text_col).alias("size"), place_column(id_col).alias("place")), "sizes")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``(doc_id, size, source_size, target, taken)``: a document is taken
    whole, ``taken / size`` times, at most ``most`` times.  A source's sum of
    ``taken`` misses its target by less than one document, and mostly by a few
    words.  A null source is a source of its own; null and blank texts have size 0
    and take 0; rows with equal ids are taken or left together; reruns choose the
    same documents.
    """
    sized = sizes_of(docs, id_col, text_col, source_col)
    plan = plan_mix(sized, weights, most)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * times_column()).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: every document as many times as ``mix_sources`` takes it, with all its columns."""
    plan = plan_mix(sizes_of(docs, id_col, text_col, source_col), weights, most)
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    return docs.withColumn("_place", place_column(id_col)) \
        .join(plan, F.col(source_col).eqNullSafe(F.col("_plan.of"))) \
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times_column("_place", "_plan.")))) \
        .select(*(F.col(f"`{c}`") for c in docs.columns))


def _refine(sized: DataFrame, budget: DataFrame, shift: int) -> DataFrame:
    """Moves each source's threshold to the range of ``2^shift`` places that crosses its budget.

    Only places in the range that crossed it before, which starts at the old
    threshold, are summed.  At the last level the crossing range is one document.
    """
    own = budget.select(F.col("source").alias("of"), F.shiftright("threshold", shift + STEP).alias("range"))
    inside = sized.join(own, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", shift + STEP) == F.col("range"))) \
        if shift + STEP < BITS else sized
    sums = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
    to_here = Window.partitionBy("source").orderBy("bucket")
    sums = sums.withColumn("upto", F.sum("words").over(to_here)).select(
        F.col("source").alias("of"), "bucket", "upto")
    fits = F.col("upto") <= F.col("left")
    found = budget.join(sums, F.col("source").eqNullSafe(F.col("of")), "left") \
        .groupBy("source", "source_size", "target", "copies", "left", "threshold") \
        .agg(F.min(F.when(~fits, F.col("bucket"))).alias("crossed"), F.max(F.when(fits, F.col("upto"))).alias("used"),
             F.count("bucket").alias("ranges"))
    return found.select(
        "source", "source_size", "target", "copies",
        (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
        F.when(F.col("crossed").isNotNull(), F.shiftleft("crossed", shift))
        .when(F.col("ranges") > 0, F.col("threshold") + (1 << shift + STEP))
        .otherwise(F.col("threshold")).alias("threshold"))


def _closing(sized: DataFrame, budget: DataFrame) -> DataFrame:
    """Adds the place of the one document above the threshold whose size comes nearest to the rest.

    Null if taking it would miss the target by more than leaving it.
    """
    own = budget.select(F.col("source").alias("of"), F.col("threshold").alias("from"), F.col("left").alias("rest"))
    off = F.abs(F.col("size") - F.col("rest"))
    nearest = sized.join(own, F.col("source").eqNullSafe(F.col("of"))) \
        .where((F.col("place") >= F.col("from")) & (off < F.col("rest"))) \
        .groupBy("of").agg(F.min(F.struct(off.alias("off"), "place"))["place"].alias("closing"))
    return written(budget.join(nearest, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "budget")
