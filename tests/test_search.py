"""Index building and ranked search against reference SQL and brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zaisan.functions.text import terms
from conftest import assert_same_rows, duck_rows


def test_terms(spark):
    # Text made up for the test.
    df = spark.createDataFrame([("ＡＢＣ銀行が増益、2026年 x",), ("株",), (None,)], "t string")
    got = [r[0] for r in df.select(terms("t")).collect()]
    assert got[0] == ["abc", "2026", "x", "銀行", "行が", "が増", "増益", "年"]
    assert got[1] == ["株"] and got[2] == []
