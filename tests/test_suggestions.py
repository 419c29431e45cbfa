"""Securities held together, and news and names per customer."""

import pytest

from zaisan.operators import affinity
from zaisan.operators.redaction import prefix_pattern, redact_notes
from zaisan.plans import trading
from conftest import assert_same_rows, data_set


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_suggested_securities_match_sql(spark, dataset):
    base = data_set(dataset)
    assert_same_rows(trading.suggest_securities(spark, base), trading.SUGGEST_SECURITIES_SQL, base)


def test_a_customer_who_holds_everything(spark):
    rows = [("all", f"s{k:04d}") for k in range(500)] + [("a", "s0001"), ("a", "s0001"), ("a", None), ("b", "s0001"),
                                                         ("b", "s0002"), ("c", "only"), ("d", None)]
    held = spark.createDataFrame(rows, "customer_id string, security_code string")
    found = [tuple(r) for r in affinity.suggest_items(held, 2).orderBy("customer_id", "rank").collect()]
    # Two of the three holders of s0001 hold s0002, one of them every other code.
    assert [(*r[:3], round(r[3], 6)) for r in found] == [
        ("a", 1, "s0002", 0.666667), ("a", 2, "s0000", 0.333333), ("b", 1, "s0000", 0.833333), ("b", 2, "s0003", 0.833333)]
    assert affinity.suggest_items(held.filter("false"), 2).count() == 0


def test_addresses_and_relatives_are_masked(spark):
    # Names and addresses are made up for the test.
    places = ["東京都港", "東京都港区", "東京都北区", "大阪府A.市", "大阪府"]
    rows = [("山田 太郎", "山田さんは東京都港区1-2-3 山田ビル。大阪府A.市9、大阪府AB市 花子と花子代", ["花子", "花子代", "花", None]),
            ("李 明", "李は李です", None), ("山田", None, ["花子"])]
    df = spark.createDataFrame(rows, "customer_name string, notes string, names array<string>")
    found = redact_notes(df, places=places, relatives="names")
    want = [("[NAME]さんは[ADDRESS] [NAME]ビル。[ADDRESS]、[ADDRESS] [NAME]と[NAME]", 7), ("李は李です", 0), (None, None)]
    assert [(r.redacted_notes, r.redactions) for r in found.collect()] == want
    again = redact_notes(found.drop("notes", "redactions").withColumnRenamed("redacted_notes", "notes"),
                         places=places, relatives="names")
    assert [r.redacted_notes for r in again.collect()] == [w[0] for w in want]
    assert prefix_pattern(["ab", "a", "b"]) == "(?:a(?:b)?|b)"
