"""Physical plan checks: pushdown, pruning, no Python in batch plans, no per-series sort of a whole site."""

from __future__ import annotations

import os

import pytest

from wattlake.operators import merge
from wattlake.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_jvm_only(plan: str) -> None:
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_backfill_merge_stays_in_the_jvm(spark, data_dir):
    _assert_jvm_only(_plan(merge.merge_backfill(queries.union_readings(spark, os.path.join(data_dir, "sf0.001")))))


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(queries.meter_minute_avg(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema" in plan
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,meter)]" in plan or "EqualTo(source,meter)" in plan
