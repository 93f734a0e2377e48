"""Repeated records are dropped in as many tasks as the session has shuffle partitions, or as the rows need."""

import datetime as dt

from erp_rows import job, make_erp, mtl
from mfgplan.plans.stock import monthly_component_need
from mfgplan.sources import erp as extracts
from mfgplan.sources.erp import JOB_MTL, unique_rows


def test_small_partitions_are_not_merged_into_few_tasks(spark):
    lines = [mtl(f"J{n}", 10, "CMP-001", 1) for n in range(50)] * 2
    rows = unique_rows(spark.createDataFrame(lines, JOB_MTL), "job_mtl", ["Company", "JobNum", "MtlSeq"])
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows.count() == 50


def test_large_extracts_get_more_tasks_and_one_shuffle_for_the_join(spark, monkeypatch):
    monkeypatch.setattr(extracts, "ROWS_PER_TASK", 10)
    erp = make_erp(spark, [job(f"J{n}") for n in range(50)], [mtl(f"J{n}", 10, "CMP-001", 1) for n in range(50)] * 2)
    jobs, lines = erp.job_rows(["Company", "JobNum"]), erp.material_rows(["Company", "JobNum", "MtlSeq"],
                                                                         cluster=["Company", "JobNum"])
    assert (jobs.rdd.getNumPartitions(), lines.rdd.getNumPartitions()) == (10, 10)
    assert jobs.join(lines, ["Company", "JobNum"]).count() == 50


def test_component_need_of_a_large_extract_is_the_same_in_more_tasks(spark, monkeypatch):
    erp = [make_erp(spark, [job(f"J{n}") for n in range(50)], [mtl(f"J{n}", 10, "CMP-001", n) for n in range(50)] * 2)
           for _ in range(2)]
    few = monthly_component_need(erp[0]).collect()
    monkeypatch.setattr(extracts, "ROWS_PER_TASK", 10)
    assert monthly_component_need(erp[1]).collect() == few and [r.y for r in few] == [sum(range(50))]
    assert erp[1].partitions == 10
