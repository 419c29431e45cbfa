"""Ranking: top-k lists and row numbers that survive hot keys.

* :func:`top_k` is a global ``ORDER BY ... LIMIT`` (planned as
  ``TakeOrderedAndProject``): each task keeps its best k rows.
* :func:`top_k_per_group` filters ``row_number() <= k`` over a window; Spark
  plans it with ``WindowGroupLimit`` before the shuffle, so even a group
  holding a third of the rows sends at most k rows per task.
* :func:`global_row_number` and :func:`row_number_within` number *every* row.
  A window over a single or a hot key would stream that whole group through
  one task, so they sort by range instead (a hot key is spread over several
  range partitions), count rows per partition, and add each partition's offset.

The range-partitioned rows are read twice (once to count, once to number),
and each read of a range shuffle samples its own bounds; when the input comes
out of another shuffle its row order differs between reads, so the bounds and
the partition counts would not match.  The partitioned rows are therefore
checkpointed once to the session's checkpoint folder and both reads use that
copy, which also cuts the lineage if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaisan.session import checkpoint_root

OrderSpec = Sequence[Column]


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must end in a unique key), ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    # The window sees at most k rows, so a single partition is harmless here.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group by ``order``, ranked 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def in_ranges(df: DataFrame, order: OrderSpec, partitions: int | None = None) -> DataFrame:
    """``df`` cut into consecutive, sorted ranges, one per partition, numbered in order by ``_pid``.

    The ranges are stored, so every reader sees the same ones.
    """
    return _materialized(df.repartitionByRange(partitions or _partition_count(df), *order)
                         .sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id()))


def _numbered(df: DataFrame, order: OrderSpec, name: str, partitions: int | None) -> DataFrame:
    """Rows numbered 1..n in ``order``, keeping the range partition id ``_pid``."""
    n = partitions or _partition_count(df)
    # A fixed partition count keeps adaptive execution from coalescing this
    # shuffle differently for the two reads below.
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranged = _materialized(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_local") + 1))
            .drop("_local", "_offset"))


def global_row_number(df: DataFrame, order: OrderSpec, name: str,
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them into one task.

    ``order`` must end in a unique key so that the numbering is deterministic
    and a recomputed partition gets the same numbers.
    """
    return _numbered(df, order, name, partitions).drop("_pid")


def row_number_within(df: DataFrame, group: Sequence[str], order: OrderSpec, name: str,
                      partitions: int | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY order)`` for hot groups.

    Rows are numbered globally by ``(group, order)``; a row's number within its
    group is its global number minus the group's first number, plus one.  The
    first numbers are taken per range partition and group, folded to one per
    group, and joined back on (partition, group): a hot group spans several
    range partitions, so no step sends all of its rows to one task.
    """
    group_order = [F.col(g).asc_nulls_first() for g in group]
    numbered = _numbered(df, group_order + list(order), "_g", partitions)
    keys = [f"_k{i}" for i in range(len(group))]
    local = numbered.groupBy("_pid", *group).agg(F.min("_g").alias("_local_first")) \
        .select(F.col("_pid").alias("_span_pid"), *[F.col(g).alias(k) for g, k in zip(group, keys)],
                "_local_first")
    folded = [f"_f{i}" for i in range(len(group))]
    firsts = local.groupBy(*keys).agg(F.min("_local_first").alias("_first")) \
        .select(*[F.col(k).alias(f) for k, f in zip(keys, folded)], "_first")
    spans = local.join(firsts, [F.col(k).eqNullSafe(F.col(f)) for k, f in zip(keys, folded)]) \
        .select("_span_pid", *keys, "_first")
    cond = [F.col("_pid") == F.col("_span_pid")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    joined = numbered.join(spans, cond).drop("_span_pid", *keys)
    return (joined.withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int"))
            .drop("_g", "_first", "_pid"))


def running_totals_within(df: DataFrame, group: Sequence[str], order: OrderSpec, totals: Mapping[str, Column],
                          partitions: int | None = None) -> DataFrame:
    """Add, for each ``name: value``, the group's sum of ``value`` up to and including each row.

    Sums run within each range partition; a group that spans several gets the
    sums of its earlier partitions added, one row per partition and group, so a
    hot group is never gathered.  ``order`` must end in a unique key.
    """
    n = partitions or _partition_count(df)
    names = list(totals)
    ranged = _materialized(
        df.withColumns(dict(totals))
        .repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], *order)
        .withColumn("_pid", F.spark_partition_id()))
    to_here = Window.partitionBy("_pid", *group).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_pid", *group).agg(*[F.sum(c).alias(c) for c in names]).select(
        F.col("_pid").alias("_b_pid"), *[F.col(g).alias(f"_b_{g}") for g in group],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in names])
    same = [F.col("_pid") == F.col("_b_pid")] + [F.col(g).eqNullSafe(F.col(f"_b_{g}")) for g in group]
    return (ranged.withColumns({c: F.sum(c).over(to_here) for c in names}).join(before, same)
            .withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in names}).select(*df.columns, *names))


def running_max_before(df: DataFrame, order: OrderSpec, value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows before this one in ``order``.

    A prefix maximum over the whole frame, computed without a single-task
    window: rows are range-partitioned by ``order``, each partition computes
    its own running maximum, and the maxima of earlier partitions (one row per
    partition, broadcast) are folded in.  ``order`` must end in a unique key.
    """
    n = partitions or _partition_count(df)
    ranged = _materialized(df.repartitionByRange(n, *order)
                           .withColumn("_pid", F.spark_partition_id()))
    local = F.max(value).over(Window.partitionBy("_pid").orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    with_local = ranged.withColumn("_local", local)
    per_part = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("_pid", F.max("_pmax").over(earlier).alias("_prev"))
    joined = with_local.join(F.broadcast(prefix), "_pid", "left")
    return (joined.withColumn(name, F.greatest(F.col("_local"), F.col("_prev")))
            .drop("_pid", "_local", "_prev"))
