"""Realized gains against a plain replay of all trades."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from conftest import data_set
from zaisan.operators.positions import realized_gains
from zaisan.plans.common import table
from zaisan.plans.trading import BUY, SELL


def replay(trades) -> dict[str, tuple]:
    unique = {t["transaction_id"]: t for t in trades}.values()
    used = [t for t in unique if t["transaction_type"] in (BUY, SELL) and t["security_code"] is not None
            and t["price"] is not None and (t["quantity"] or 0) > 0]
    state, sales = {}, {}
    for t in sorted(used, key=lambda t: (t["transaction_date"], t["transaction_type"] == SELL, t["transaction_id"])):
        key = t["customer_id"], t["security_code"]
        held, average = state.get(key, (Decimal(0), 0.0))
        if t["transaction_type"] == BUY:
            both = held + t["quantity"]
            state[key] = both, (float(held) * average + float(t["quantity"]) * float(t["price"])) / float(both)
        else:
            m = min(held, t["quantity"])
            state[key] = held - m, average
            sales[t["transaction_id"]] = (m, t["quantity"] - m, average if m else None,
                                          float(m) * (float(t["price"]) - average) if m else None)
    return sales


def assert_equals_replay(trades, partitions: int) -> None:
    rows = realized_gains(trades, BUY, SELL, partitions).collect()
    expected = replay(trades.collect())
    assert len(rows) == len(expected)
    for r in rows:
        matched, unmatched, average, gain = expected[r["transaction_id"]]
        assert (r["matched_quantity"], r["unmatched_quantity"]) == (matched, unmatched)
        assert r["average_cost"] == (average and pytest.approx(average, rel=1e-9))
        assert r["realized_gain"] == (gain if gain is None else pytest.approx(gain, rel=1e-6, abs=1e-3))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_equals_a_plain_replay(spark, dataset):
    assert_equals_replay(table(spark, data_set(dataset), "fact_transaction"), 8)


def test_a_position_that_spans_many_ranges(spark):
    # Trades made up for the test: one position holds most of them and is sold out now and then.
    draw = random.Random(3)
    rows = [(f"t{i:04}", "c1" if i % 5 else f"c{i % 3}", "s", f"2025-{1 + i // 60:02}-{1 + i % 28:02}",
             draw.choice([BUY, SELL, SELL]), draw.randint(1, 900), draw.randint(100, 200)) for i in range(700)]
    trades = spark.createDataFrame(
        [*rows, *rows[:50], ("n", "c1", None, "2025-01-01", BUY, 1, 1), ("p", "c1", "s", "2025-01-01", BUY, 1, None)],
        "transaction_id string, customer_id string, security_code string, d string, transaction_type string, q int, p int"
    ).selectExpr("transaction_id", "customer_id", "security_code", "date(d) transaction_date", "transaction_type",
                 "cast(q as decimal(18,4)) quantity", "cast(p as decimal(18,4)) price")
    for partitions in (1, 13):
        assert_equals_replay(trades, partitions)
    assert realized_gains(trades.limit(0), BUY, SELL).count() == 0
