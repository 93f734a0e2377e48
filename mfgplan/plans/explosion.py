"""Breaking uncovered demand down into jobs to open and parts to buy.

A component that nothing covers is either bought or made. What a made part consists of is taken from its *recipe*: the
material lines of the newest job that made it, per unit of that job's quantity. The missing quantity of every made part
is broken into its materials, these are covered from supply that open requirements leave over, and what is still
missing is broken down in turn. Supply used on one level is gone on the next.

A recipe can lead back to its own part. Lines that do are found first and never broken down, so every other chain of
recipes ends, and the parts they ask for are listed as circular for a planner to decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.functions.columns import QTY_SUM
from mfgplan.operators.scan import null_safe_join
from mfgplan.plans.allocation import KEYS, PRICED_QTY, free_supply, plan_supply
from mfgplan.plans.planning import JOB_TYPE
from mfgplan.session import checkpoint_dir
from mfgplan.sources.erp import Erp


def recipes(erp: Erp) -> DataFrame:
    """Material lines per made part: Company, PartNum, RecipeJob, BatchQty (units that job makes), MtlPartNum and MtlQty
    (needed for that many units). The newest manufacturing job with materials counts, the highest number on a tie."""
    jobs = erp.job_rows(["Company", "JobNum", "PartNum", "ProdQty", "CreateDate"],
                        (F.col("JobType") == JOB_TYPE) & (F.col("ProdQty") > 0) & F.col("PartNum").isNotNull())
    lines = erp.material_rows(["Company", "JobNum", "MtlSeq", "PartNum", "RequiredQty"],
                              (F.col("RequiredQty") > 0) & F.col("PartNum").isNotNull(), cluster=["Company", "JobNum"])
    newest = jobs.join(lines, ["Company", "JobNum"], "left_semi").groupBy(*KEYS).agg(
        F.max(F.struct("CreateDate", "JobNum", "ProdQty")).alias("job"))
    made = newest.select(*KEYS, F.col("job.JobNum").alias("JobNum"), F.col("job.ProdQty").alias("BatchQty"))
    needed = lines.groupBy("Company", "JobNum", F.col("PartNum").alias("MtlPartNum")).agg(
        F.sum("RequiredQty").alias("MtlQty"))
    return made.join(needed, ["Company", "JobNum"]).withColumnRenamed("JobNum", "RecipeJob")


def circular_lines(lines: DataFrame) -> DataFrame:
    """The recipe lines (Company, PartNum, MtlPartNum) that lie on a circle or between two circles.

    Lines whose material is not made, or whose part no other recipe asks for, are on no circle. Taking them away
    until none is left to take leaves the circles.
    """
    left, before = lines.select(*KEYS, "MtlPartNum").checkpoint(), -1
    while 0 < (count := left.count()) != before:
        before = count
        made = left.select("Company", F.col("PartNum").alias("MtlPartNum")).distinct()
        asked = left.select("Company", F.col("MtlPartNum").alias("PartNum")).distinct()
        left = (left.join(made, ["Company", "MtlPartNum"], "left_semi").join(asked, KEYS, "left_semi")
                .select(*KEYS, "MtlPartNum").checkpoint())
    return left


def explode_shortages(erp: Erp) -> DataFrame:
    """What to do about every component that open jobs lack, and about the materials that making it takes.

    One row per company, part, level and action. Level 0 holds the components that open requirements lack, level 1
    the materials for making those, and so on. Action: MAKE (open a job like ``RecipeJob``), BUY (no recipe), or
    CIRCULAR (its recipe leads back to itself, so it is not broken down). ``NeedQty`` is what the level above asks for,
    ``OrderQty`` what is left of it after free supply, ``NeedBy`` the first date it is needed for.
    Material quantities are rounded up to four decimals.
    """
    checkpoint_dir(erp.job_head.sparkSession)
    known = recipes(erp).checkpoint()
    circular = circular_lines(known).withColumn("_circular", F.lit(True))
    lines = known.join(circular, [*KEYS, "MtlPartNum"], "left").checkpoint()
    made = known.select(*KEYS, "RecipeJob").distinct()
    free = free_supply(erp).select(*KEYS, F.greatest("AvailableQty", F.lit(0)).alias("_free")).checkpoint()
    short = plan_supply(erp).shortfall
    level = short.select(*KEYS, F.lit(False).alias("Circular"), F.col("ShortQty").alias("NeedQty"),
                         F.lit(0).cast(QTY_SUM).alias("FromFree"), F.col("FirstNeedDate").alias("NeedBy")).checkpoint()
    levels = [level.withColumn("Level", F.lit(0))]
    while not level.isEmpty():
        missing = level.filter(~F.col("Circular")).select(
            *KEYS, (F.col("NeedQty") - F.col("FromFree")).alias("_missing"), "NeedBy").filter("_missing > 0")
        quantity = F.ceil(F.col("_missing").cast(PRICED_QTY) * F.col("MtlQty").cast(PRICED_QTY) / F.col("BatchQty"),
                          F.lit(4))
        needs = missing.join(lines, KEYS).groupBy(
            "Company", F.col("MtlPartNum").alias("PartNum"), F.coalesce("_circular", F.lit(False)).alias("Circular")
        ).agg(F.sum(quantity).cast(QTY_SUM).alias("NeedQty"), F.min("NeedBy").alias("NeedBy"))
        used = reduce(DataFrame.unionByName, levels).groupBy(*KEYS).agg(F.sum("FromFree").alias("_used"))
        left = F.when(F.col("Circular"), F.lit(0)).otherwise(
            F.coalesce("_free", F.lit(0)) - F.coalesce("_used", F.lit(0)))
        level = needs.join(free, KEYS, "left").join(used, KEYS, "left").select(
            *KEYS, "Circular", "NeedQty", F.least("NeedQty", left).cast(QTY_SUM).alias("FromFree"), "NeedBy").checkpoint()
        levels.append(level.withColumn("Level", F.lit(len(levels))))
    action = F.when(F.col("Circular"), "CIRCULAR").when(F.col("RecipeJob").isNotNull(), "MAKE").otherwise("BUY")
    return null_safe_join(reduce(DataFrame.unionByName, levels), made, KEYS, "left").select(
        *KEYS, "Level", action.alias("Action"), "NeedQty", (F.col("NeedQty") - F.col("FromFree")).cast(QTY_SUM)
        .alias("OrderQty"), "NeedBy", "RecipeJob").filter("OrderQty > 0")
