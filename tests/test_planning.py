"""Funding, inheritance proposals, target prices, news response, catalog and fund holdings."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from zaisan.operators.ranking import running_totals_within
from zaisan.plans import enrichment
from zaisan.session import checkpoint_root


def test_running_totals_of_a_hot_group(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i, i % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(5)
    got = {r["i"]: (r["n"], r["s"]) for r in running_totals_within(
        df, ["g"], [F.col("i")], {"n": F.lit(1), "s": F.col("v")}, partitions=6).collect()}
    seen: dict[str, tuple[int, int]] = {}
    for g, i, v in rows:
        n, s = seen.get(g, (0, 0))
        seen[g] = n + 1, s + v
        assert got[i] == seen[g]


def test_holding_changes_of_built_reports(spark, tmp_path):
    def report(month: int, holdings: list[tuple[str, str]]) -> bytes:
        # Made up for the test in the layout of a monthly fund report.
        lines = "".join(f"| {name} | 金融 | {weight}% |\n" for name, weight in holdings)
        return (f"# 試験ファンド 月次レポート\n\n作成基準日：2025年{month}月末\n\n## 組入上位銘柄\n\n"
                f"| 銘柄 | 業種 | 比率 |\n|---|---|---|\n{lines}").encode()

    files = [("1.md", 1, report(4, [("甲", "6.0"), ("乙", "5.0"), ("丙", "4.0")])),
             ("2.md", 2, report(6, [("甲", "9.9")])),
             ("3.md", 3, report(6, [("甲", "6.5"), ("乙", "5.0"), ("丁", "3.0")])),  # corrects the one before
             ("4.md", 4, b"no report")]
    spark.createDataFrame(files, "relative_path string, s long, content binary") \
        .select("relative_path", F.length("content").cast("bigint").alias("size"),
                F.timestamp_seconds("s").alias("last_modified"), "content") \
        .write.parquet(f"{tmp_path}/fund_report_series.parquet")
    rows = enrichment.fund_holding_changes(spark, str(tmp_path)).collect()
    assert {(str(r["month"]), r["security_name"], r["change"]) for r in rows} == {
        ("2025-06-01", "甲", "up"), ("2025-06-01", "乙", "same"), ("2025-06-01", "丙", "left"),
        ("2025-06-01", "丁", "entered")}
    rejected = [r for p in glob.glob(f"{checkpoint_root(spark)}/holding-changes-*/rejected")
                for r in spark.read.parquet(p).collect()]
    assert ("4.md", "no fund name") in {tuple(r) for r in rejected}
