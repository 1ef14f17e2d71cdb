"""Physical plans: filters reach the Parquet scan, and no plan runs Python per row or builds a Cartesian product."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.plans import fact_jobs, history_jobs, source_jobs
from starload.plans.closed_form import SnapshotStar
from starload.plans.specs import CUSTOMER


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_snapshot_filter_is_pushed_to_the_scan(spark, small):
    text = plan_text(source_jobs.extract_full_snapshot(spark, small))
    assert "EqualTo(snapshot_date,2022-01-04)" in text


def test_rental_slice_filter_is_pushed_to_the_scan(spark, small):
    text = plan_text(source_jobs.extract_rental_day(spark, small))
    assert "GreaterThanOrEqual(last_update" in text and "LessThan(last_update" in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(fact_jobs.top_renting_customers(spark, small))
    assert "ReadSchema: struct<rental_id:bigint,rental_date:timestamp,customer_id:bigint>" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: SnapshotStar(spark, d, dt.date(2022, 1, 1)).history(CUSTOMER, dt.date(2022, 1, 7)),
        lambda spark, d: SnapshotStar(spark, d, dt.date(2022, 1, 1)).keyed_facts(dt.date(2022, 1, 7)),
        history_jobs.history_integrity_check,
        history_jobs.snapshot_change_summary,
        fact_jobs.late_rental_rows,
        fact_jobs.fact_versions_at_rental_time,
    ],
)
def test_no_python_or_cartesian_operators(spark, small, build):
    text = plan_text(build(spark, small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text
