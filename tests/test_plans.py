"""Physical plans: no cartesian products, bounded per-group limits, filters reach the scan."""

from __future__ import annotations

import pytest
from zaisan.plans import metrics, wealth
from conftest import data_set


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_loop_only_for_checked_rule_broadcast(spark):
    plan = plan_of(wealth.match_products(spark, data_set("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(metrics.fact_rows(spark, data_set("sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan \
        or "GreaterThanOrEqual(transaction_date" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "fact_transaction" in line][0]
    assert "notes" not in scan.split("ReadSchema:")[1]


def test_global_numbering_does_not_use_a_single_partition_window(spark):
    plan = plan_of(wealth.urgent_life_events(spark, data_set("sf0.001")))
    # The range-partitioned rows are checkpointed once and read back here.
    assert "ExistingRDD" in plan
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # Only the per-partition row counts (one row per range partition) may meet
    # in one task; data rows never do.
    for i in singles:
        assert "HashAggregate(keys=[_pid" in lines[i + 1], lines[i:i + 2]
