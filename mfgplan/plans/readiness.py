"""Which open jobs can start: material cover of each job and of every job it waits on.

A job waits on the ongoing jobs whose output its material lines draw on, and on whatever those wait on. Receipt
dates and shortages are passed along these links from job to job until nothing changes. Dates only move later and a
blocked job stays blocked, so jobs that wait on each other in a circle settle too. A round handles only the jobs that
the previous one changed, and there are as many rounds as the longest chain of waiting jobs has links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.operators.scan import spread_join
from mfgplan.plans.allocation import KEYS, plan_supply
from mfgplan.plans.planning import ongoing_job_supply
from mfgplan.session import checkpoint_dir
from mfgplan.sources.erp import Erp

JOB = ["Company", "JobNum"]


def pass_along(jobs: DataFrame, waits: DataFrame) -> DataFrame:
    """The latest ``ReadyDate`` among each waiting job and all it waits on, and whether any of these is ``Short``.

    ``jobs`` has Company, JobNum, ReadyDate and Short; ``waits`` has Company, JobNum and Awaited. Both must be
    checkpointed. Returns Company, JobNum, ReadyDate and Blocked of the jobs that wait on others.
    """
    state = jobs.join(waits.select(*JOB).distinct(), JOB, "left_semi").select(
        *JOB, "ReadyDate", F.lit(False).alias("Blocked")).checkpoint()
    told = jobs.filter(F.col("ReadyDate").isNotNull() | F.col("Short"))
    while not told.isEmpty():
        news = told.select("Company", F.col("JobNum").alias("Awaited"), F.col("ReadyDate").alias("_date"),
                           F.col("Short").alias("_short"))
        heard = spread_join(waits, news, ["Company", "Awaited"], ["JobNum"], "inner").groupBy(*JOB).agg(
            F.max("_date").alias("_date"), F.max("_short").alias("_short"))
        later = F.coalesce(F.col("_date") > F.coalesce("ReadyDate", F.lit("0001-01-01").cast("date")), F.lit(False))
        blocked = F.coalesce("_short", F.lit(False))
        state = state.join(heard, JOB, "left").select(
            *JOB, F.greatest("ReadyDate", "_date").alias("ReadyDate"), (F.col("Blocked") | blocked).alias("Blocked"),
            (later | (blocked & ~F.col("Blocked"))).alias("_changed")).checkpoint()
        told = state.filter("_changed").select(*JOB, "ReadyDate", F.col("Blocked").alias("Short"))
    return state.select(*JOB, "ReadyDate", "Blocked")


def job_readiness(erp: Erp) -> DataFrame:
    """One row per open job: its material lines, how many are short, when all its material is there, and its status.

    SHORT: a line of its own is not fully covered. BLOCKED: a job it waits on is short. WAITING: material comes from
    purchases or other jobs. READY: everything is in stock.
    """
    checkpoint_dir(erp.job_head.sparkSession)
    plan = plan_supply(erp)
    covered = F.col("d_hi") <= F.coalesce("SupplyTotal", F.lit(0))
    lines = spread_join(plan.demand, plan.supply_totals, KEYS, ["JobNum", "MtlSeq"]).groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("MtlLines"), F.count_if(~covered).alias("ShortLines"))
    drawn = plan.allocations.select(*JOB, "SourceType", "SourceRef", "ReceiptDate").checkpoint()
    sources = drawn.groupBy(*JOB).agg(F.max("ReceiptDate").alias("ReadyDate"),
                                      F.max(F.col("SourceType") != "STOCK").alias("_awaits"))
    zero = F.lit(0).cast("long")
    jobs = ongoing_job_supply(erp).join(lines, JOB, "left").join(sources, JOB, "left").select(
        *JOB, "PartNum", "ReqDueDate", F.coalesce("MtlLines", zero).alias("MtlLines"),
        F.coalesce("ShortLines", zero).alias("ShortLines"), "ReadyDate",
        F.coalesce("_awaits", F.lit(False)).alias("_awaits")).checkpoint()
    waits = drawn.filter(F.col("SourceType") == "JOB").select(
        *JOB, F.col("SourceRef").alias("Awaited")).distinct().checkpoint()
    settled = pass_along(jobs.select(*JOB, "ReadyDate", (F.col("ShortLines") > 0).alias("Short")), waits)
    status = (F.when(F.col("ShortLines") > 0, "SHORT").when(F.col("Blocked"), "BLOCKED")
              .when(F.col("_awaits"), "WAITING").otherwise("READY"))
    return jobs.join(settled.withColumnRenamed("ReadyDate", "_settled"), JOB, "left").select(
        *JOB, "PartNum", "ReqDueDate", "MtlLines", "ShortLines", F.coalesce("_settled", "ReadyDate").alias("ReadyDate"),
        status.alias("Status"))
