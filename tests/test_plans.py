"""The physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from mfgplan import jobs

NO_PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def extract(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["material_shortages", "open_demand_summary", "allocate_supply",
                                  "components_to_order", "remaining_moving_sum_30", "monthly_demand",
                                  "demand_trend", "prepare_test_runs", "weekly_demand_grid", "stock_on_hand"])
def test_relational_jobs_pair_nothing_and_run_no_python(spark, extract, name):
    text = plan_text(getattr(jobs, name)(spark, extract))
    assert not any(op in text for op in NO_PAIRING), name
    assert not any(op in text for op in PYTHON), name


def test_filters_and_columns_reach_the_scans(spark, extract):
    text = plan_text(jobs.open_demand_summary(spark, extract))
    assert "EqualTo(OpenLine,true)" in text and "EqualTo(OpenRelease,true)" in text
    assert "ReadSchema: struct<Company:string,PONum:bigint,POLine:int,PartNum:string,OpenLine:boolean>" in text
    jobs_scan = next(line for line in text.splitlines() if "job_head" in line and "Scan" in line)
    assert "JobCompletionDate" not in jobs_scan and "CreateDate" not in jobs_scan
