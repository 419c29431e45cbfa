"""Positions replayed trade by trade, at moving average cost, without gathering a position in one task.

Trades are laid out once in order of position and time, cut into ranges of equal
size.  Only a position that starts in an earlier range needs to know how it
stood there.  What a range does to the held quantity is "add, but never fall
below a floor", and what it does to the average is "multiply and add", so one
row per range is enough to carry both on; then all ranges are replayed at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zaisan.operators.ranking import in_ranges

Batches = Iterator[pd.DataFrame]
#: Quantities have four decimals and are counted in units of the last one.
UNIT = 10_000
LAID_OUT = ("_pid", "transaction_id", "position", "transaction_date", "change", "price")
SALES = ("transaction_id string, customer_id string, security_code string, transaction_date date, "
         "matched long, sold long, average double, price double")


def _held_change(batches: Batches) -> Batches:
    """Per range: its first and last position, and what it does to the held quantity of the last one."""
    first = key = None
    for batch in batches:
        for pid, position, change in zip(batch["_pid"], batch["position"], batch["change"]):
            if position != key:
                first = position if first is None else first
                key, total, floor = position, 0, -1  # a floor of -1 is none: no sale yet
            total += change
            if change < 0:
                floor = max(floor + change, 0)
            elif floor >= 0:
                floor += change
    if key is not None:
        yield pd.DataFrame([(pid, first, key, total, floor)], columns=["_pid", "first", "last", "total", "floor"])


def _average_change(batches: Batches, held_before: dict[int, int]) -> Batches:
    """Per range: factor and summand that its trades apply to the average of its last position."""
    key = None
    for batch in batches:
        for pid, position, change, price in zip(batch["_pid"], batch["position"], batch["change"], batch["price"]):
            if position != key:
                held = held_before[pid] if key is None else 0
                key, factor, summand = position, 1.0, 0.0
            if change > 0:
                factor *= held / (held + change)
                summand = (held * summand + change * price) / (held + change)
            held = max(held + change, 0)
    if key is not None:
        yield pd.DataFrame([(pid, factor, summand)], columns=["_pid", "factor", "summand"])


def _sales(batches: Batches, held_before: dict[int, int], average_before: dict[int, float]) -> Batches:
    """Every sale with the quantity it could match and the average cost it met."""
    key = None
    for batch in batches:
        rows = []
        for pid, trade, position, day, change, price in zip(*(batch[c] for c in LAID_OUT)):
            if position != key:
                held, average = (held_before[pid], average_before[pid]) if key is None else (0, 0.0)
                key = position
            if change > 0:
                average = (held * average + change * price) / (held + change)
            else:
                rows.append((trade, *position.split("\0"), day, min(-change, held), -change, average, price))
            held = max(held + change, 0)
        yield pd.DataFrame(rows, columns=SALES.replace(",", "").split()[::2])


def _carried(ranges: list[Row], start: float, apply: Callable[[Row, float], float]) -> dict[int, float]:
    """The state of the position that each range begins with, as the ranges before it left it."""
    before, last, left = {}, None, start
    for row in ranges:
        before[row["_pid"]] = left if row["first"] == last else start
        left = apply(row, before[row["_pid"]] if row["first"] == row["last"] else start)
        last = row["last"]
    return before


def realized_gains(trades: DataFrame, buy: str, sell: str, partitions: int | None = None) -> DataFrame:
    """Matched quantity, average cost and gain of every sale.

    A position is a customer's holding of one security and starts empty.  Within
    a day buys come before sales, then the trade id decides.  What is sold
    beyond the held quantity is unmatched and gains nothing.  Trades without
    security, price or positive quantity are left out; repeated trades count once.
    """
    bought = F.col("transaction_type") == buy
    units = (F.col("quantity") * UNIT).cast("long")
    used = (trades.filter(F.col("transaction_type").isin(buy, sell) & F.col("security_code").isNotNull()
                          & F.col("price").isNotNull() & (F.col("quantity") > 0))
            .select("transaction_id", F.concat_ws("\0", "customer_id", "security_code").alias("position"),
                    "transaction_date", F.when(bought, units).otherwise(-units).alias("change"),
                    F.col("price").cast("double")).dropDuplicates(["transaction_id"]))
    laid_out = in_ranges(used, [F.col("position"), F.col("transaction_date"), F.col("change") < 0,
                                F.col("transaction_id")], partitions).select(*LAID_OUT)
    # One row per range comes to the driver, however many trades there are.
    ranges = laid_out.mapInPandas(
        _held_change, "_pid int, first string, last string, total long, floor long").orderBy("_pid").collect()
    held = _carried(ranges, 0, lambda r, before: max(before + r["total"], r["floor"]))
    averages = {r["_pid"]: r for r in laid_out.mapInPandas(
        lambda batches: _average_change(batches, held), "_pid int, factor double, summand double").collect()}
    average = _carried(ranges, 0.0, lambda r, before: averages[r["_pid"]]["factor"] * before
                       + averages[r["_pid"]]["summand"])
    sales = laid_out.mapInPandas(lambda batches: _sales(batches, held, average), SALES)
    matched = F.col("matched") > 0

    def quantity(c: Column) -> Column:
        return (c.cast("decimal(20,0)") * F.lit(Decimal(1) / UNIT)).cast("decimal(18,4)")

    return sales.select(
        "transaction_id", "customer_id", "security_code", "transaction_date",
        quantity(F.col("matched")).alias("matched_quantity"),
        quantity(F.col("sold") - F.col("matched")).alias("unmatched_quantity"),
        F.when(matched, F.col("average")).alias("average_cost"),
        F.when(matched, F.col("matched") / UNIT * (F.col("price") - F.col("average"))).alias("realized_gain"))
