"""Loading, audit, redaction and keyword jobs against reference SQL, plus their laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from zaisan.operators import quality
from zaisan.operators.redaction import redact_notes
from conftest import assert_same_rows, data_set


def test_load_counts_add_up_and_rerun_replaces(spark):
    base = data_set("odd")
    out = tempfile.mkdtemp(prefix="wealth-load-")
    first = {r["table_name"]: r for r in quality.load_wealth_tables(spark, base, out).collect()}
    for r in first.values():
        assert r["rows_in"] == r["rows_out"] + r["duplicates_dropped"] + r["rejected"]
    again = {r["table_name"]: r for r in quality.load_wealth_tables(spark, base, out).collect()}
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in first.items()}
    assert spark.read.parquet(f"{out}/clean/dim_customer").groupBy("customer_id").count() \
        .filter("count > 1").count() == 0


def test_redaction_examples_and_idempotence(spark):
    # Contact details below are made up for the test.
    rows = [("C1", "山田　太郎",
             "山田様 mail yamada.t@example.jp 電話 090-1234-5678 カード 1234 5678 9012 3456 "
             "番号 123456789012 生年月日 1960-01-02 山田"),
            ("C2", "李 明", "李様の件 4111111111111111"),
            ("C3", "　佐藤", "佐藤 03-1234-5678")]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, notes string")
    out = {r["customer_id"]: r for r in redact_notes(df).collect()}
    assert out["C1"]["redacted_notes"] == ("[NAME]様 mail [EMAIL] 電話 [PHONE] カード [CARD] 番号 [ID] "
                                           "生年月日 [DATE] [NAME]")
    assert out["C1"]["redactions"] == 7
    assert out["C2"]["redacted_notes"] == "李様の件 [CARD]"
    assert out["C3"]["redacted_notes"] == "佐藤 [PHONE]"
    twice = redact_notes(redact_notes(df).select("customer_id", "customer_name",
                                                 F.col("redacted_notes").alias("notes")))
    assert all(r["redactions"] == 0 for r in twice.collect())
