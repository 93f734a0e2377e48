"""Demand by component and month, and the job samples the quantity model learns from.

These jobs join job headers to material lines on the job number alone, as the demand extracts always
have, so equal job numbers of different companies meet. Components must be longer than five
characters (trailing spaces not counted): shorter numbers are placeholders, not products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mfgplan.functions.columns import QTY_SUM, date_lit, days_between, job_status, month_index, trimmed_length
from mfgplan.plans.planning import JOB_TYPE
from mfgplan.sources.erp import Erp

MIN_PRODUCT_LENGTH = 5  # component numbers must be longer than this

# The demand extracts' fixed dates: samples before the cutoff train the quantity model, later ones are
# scored, and an open job counts as completed on OPEN_JOB_COMPLETION.
TRAINING_CUTOFF = dt.date(2018, 1, 1)
OPEN_JOB_COMPLETION = dt.date(2018, 3, 1)


def job_material_rows(erp: Erp) -> DataFrame:
    """Manufacturing jobs with a positive quantity joined to material lines on the job number alone.

    One row per job and material line; exact repeats of either input count once.
    """
    jobs = erp.job_rows(["Company", "JobNum", "ProdQty", "CreateDate", "JobCompletionDate"],
                        (F.col("JobType") == JOB_TYPE) & (F.col("ProdQty") > 0), cluster=["JobNum"]).drop("Company")
    lines = erp.material_rows(["Company", "JobNum", "MtlSeq", "PartNum", "EstUnitCost"],
                              trimmed_length("PartNum") > MIN_PRODUCT_LENGTH, cluster=["JobNum"]).select(
        "JobNum", F.col("PartNum").alias("ProductID"), "EstUnitCost")
    return jobs.join(lines, "JobNum").withColumn("JobStatus", job_status())


def _mean_cost() -> Column:
    """Mean estimated cost, from the exact sum; a decimal mean would be rounded to eight places."""
    return F.sum("EstUnitCost").cast(T.DoubleType()) / F.count("EstUnitCost")


def monthly_demand_by_status(erp: Erp, as_of: dt.date) -> DataFrame:
    """Demand, lead time and unit cost per component, job status and creation month.

    ``AvgLeadTime`` averages the days from creation to completion (to ``as_of`` for open jobs),
    truncated toward zero; ``AvgUnitCost`` averages non-null estimated costs.
    """
    rows = job_material_rows(erp).select(
        "ProductID", "JobStatus", F.year("CreateDate").alias("Year"), F.month("CreateDate").alias("Month"),
        "ProdQty", "EstUnitCost",
        days_between("CreateDate", F.coalesce("JobCompletionDate", date_lit(as_of))).alias("LeadTime"))
    grouped = rows.groupBy("ProductID", "JobStatus", "Year", "Month").agg(
        F.sum("ProdQty").cast(QTY_SUM).alias("TotalDemand"),
        F.sum("LeadTime").alias("_lead_sum"), F.count("LeadTime").alias("_lead_n"),
        _mean_cost().alias("AvgUnitCost"))
    lead = F.when(F.col("_lead_n") > 0, F.expr("_lead_sum div _lead_n")).cast(T.IntegerType())
    return grouped.select("ProductID", "JobStatus", "Year", "Month", "TotalDemand", lead.alias("AvgLeadTime"),
                          "AvgUnitCost")


def monthly_demand(erp: Erp) -> DataFrame:
    """Demand and unit cost per component and creation month.

    Demand sums the job quantities over material lines; the unit cost is the plain mean of the open
    and the closed jobs' mean costs, null if neither has one.
    """
    by_status = job_material_rows(erp).groupBy(
        "ProductID", "JobStatus", F.year("CreateDate").alias("Year"), F.month("CreateDate").alias("Month")
    ).agg(F.sum("ProdQty").alias("TotalDemand"), _mean_cost().alias("AvgUnitCost"))
    return by_status.groupBy("ProductID", "Year", "Month").agg(
        F.sum("TotalDemand").cast(QTY_SUM).alias("Demand"),
        F.avg("AvgUnitCost").alias("UnitCost"))


def job_samples(erp: Erp, before: bool, cutoff: dt.date = TRAINING_CUTOFF,
                open_completion: dt.date = OPEN_JOB_COMPLETION, limit: int | None = None) -> DataFrame:
    """Job and material samples created before (``before=True``) or on and after the cutoff.

    Every joined row is kept, so samples can repeat. An open job is taken as completed on
    ``open_completion``, which gives a negative lead time to open jobs created after that date. With
    ``limit``, only the first ``limit`` samples in creation order are kept, for a quick look.
    """
    rows = job_material_rows(erp)
    created = F.col("CreateDate") < date_lit(cutoff) if before else F.col("CreateDate") >= date_lit(cutoff)
    completion = F.coalesce("JobCompletionDate", date_lit(open_completion))
    samples = rows.filter(created).select(
        "ProductID", "CreateDate", completion.alias("CompletionDate"),
        days_between("CreateDate", completion).alias("LeadTime"),
        F.col("ProdQty").alias("Quantity"), F.col("EstUnitCost").alias("UnitCost"), "JobStatus")
    if limit is None:
        return samples
    return samples.orderBy(*[F.col(c).asc_nulls_first() for c in samples.columns]).limit(limit)


def demand_trend(erp: Erp) -> DataFrame:
    """Monthly component demand with the previous month, 3- and 12-month means and the change against
    the same month a year before. Months without demand count as 0.

    The windows range over a month number, so missing months simply contribute nothing. A product has
    at most one row per calendar month, so a window partition is bounded by the calendar, not by the
    data volume.
    """
    monthly = monthly_demand(erp).filter(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    m = month_index("Year", "Month")
    series = Window.partitionBy("ProductID").orderBy(m)

    def months(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum("Demand").over(series.rangeBetween(first, last)), F.lit(0)).cast(QTY_SUM)

    return monthly.select(
        "ProductID", "Year", "Month", "Demand",
        months(-1, -1).alias("PrevMonthDemand"),
        (months(-2, 0).cast(T.DoubleType()) / F.lit(3.0)).alias("Avg3Months"),
        (months(-11, 0).cast(T.DoubleType()) / F.lit(12.0)).alias("Avg12Months"),
        (F.col("Demand") - months(-12, -12)).cast(QTY_SUM).alias("YoYChange"),
    )
