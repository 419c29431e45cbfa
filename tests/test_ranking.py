"""Row numbers per group and over the whole frame, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from zaisan.operators.ranking import global_row_number, row_number_within, running_max_before


def _shuffled_rows(spark, n: int = 4000, seed: int = 7):
    """Rows whose input order is the output of a shuffle, with one group holding a third of them."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(50)}"
        rows.append((f"id{i:05d}", group, rng.randrange(30)))
    df = spark.createDataFrame(rows, "id string, grp string, day int")
    # Re-sent copies removed by a shuffle: the rows after it come in no fixed order.
    return df.unionByName(df.limit(200)).dropDuplicates(["id"]), rows


def test_row_number_within_after_a_shuffle_matches_sorted_lists(spark):
    df, rows = _shuffled_rows(spark)
    got = {r["id"]: r["n"] for r in
           row_number_within(df, ["grp"], [F.col("day"), F.col("id")], "n", partitions=6).collect()}
    expected = {}
    for grp in {g for _, g, _ in rows}:
        members = sorted((d, i) for i, g, d in rows if g == grp)
        expected.update({i: k + 1 for k, (_, i) in enumerate(members)})
    assert got == expected


def test_global_row_number_after_a_shuffle_is_a_permutation_in_order(spark):
    df, rows = _shuffled_rows(spark)
    got = global_row_number(df, [F.col("day"), F.col("id")], "n", partitions=5).collect()
    by_n = sorted(got, key=lambda r: r["n"])
    assert [r["n"] for r in by_n] == list(range(1, len(rows) + 1))
    assert [(r["day"], r["id"]) for r in by_n] == sorted((d, i) for i, _, d in rows)


def test_a_hot_group_is_numbered_in_several_partitions(spark):
    # Test-sized tables would be broadcast or coalesced into one partition;
    # turned off, the joins run as the shuffles they are on large tables.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df, rows = _shuffled_rows(spark)
        numbered = row_number_within(df, ["grp"], [F.col("day"), F.col("id")], "n", partitions=6)
        hot = numbered.filter(F.col("grp") == "hot").select(F.spark_partition_id().alias("p"))
        assert hot.distinct().count() >= 2
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_running_max_before_after_a_shuffle_equals_a_plain_loop(spark):
    df, rows = _shuffled_rows(spark)
    got = {r["id"]: r["m"] for r in running_max_before(df, [F.col("id")], "day", "m", partitions=5).collect()}
    expected, best = {}, None
    for i, _, d in sorted(rows):
        expected[i] = best
        best = d if best is None else max(best, d)
    assert got == expected
