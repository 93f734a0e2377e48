"""Stock over time: the dated balance of each component, purchases nobody needs, and cover of forecast need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfgplan.functions.columns import QTY_SUM, date_lit, trimmed_length
from mfgplan.operators.forecast import forecast_series
from mfgplan.operators.scan import null_safe_join
from mfgplan.plans.allocation import KEYS, PRICED_QTY, VALUE, free_supply, plan_supply, release_ref, supply_items
from mfgplan.plans.demand import MIN_PRODUCT_LENGTH
from mfgplan.plans.forecasting import checkpointed, require_fits
from mfgplan.plans.planning import JOB_TYPE, open_material_requirements, open_po_supply
from mfgplan.plans.timeseries import MIN_POINTS
from mfgplan.sources.erp import Erp

COVER_MONTHS = 12


def project_stock_balance(erp: Erp) -> DataFrame:
    """Each needed component's stock after the needs and receipts of every date, undated ones last.

    A component has at most one row per calendar date once needs and receipts are summed, so its running balance is
    a small window however many lines it has.
    """
    zero = F.lit(0).cast(QTY_SUM)
    needs = open_material_requirements(erp).groupBy(*KEYS, F.col("ReqDate").alias("Date")).agg(
        F.sum("NeedQty").alias("NeedQty"))
    needs = checkpointed(needs)
    supply = supply_items(erp).join(needs.select(*KEYS).distinct(), KEYS, "left_semi").groupBy(
        *KEYS, (F.col("SourceType") == "STOCK").alias("_stock"), F.col("ReceiptDate").alias("Date")).agg(
        F.sum("SupplyQty").alias("ReceiptQty"))
    supply = checkpointed(supply)
    stock = supply.filter("_stock").select(*KEYS, F.col("ReceiptQty").alias("_opening"))
    dated = (needs.select("*", zero.alias("ReceiptQty"))
             .unionByName(supply.filter("not _stock").select(*KEYS, "Date", zero.alias("NeedQty"), "ReceiptQty"))
             .groupBy(*KEYS, "Date").agg(F.sum("NeedQty").cast(QTY_SUM).alias("NeedQty"),
                                         F.sum("ReceiptQty").cast(QTY_SUM).alias("ReceiptQty")))
    so_far = Window.partitionBy(*KEYS).orderBy(F.col("Date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    change = F.sum(F.col("ReceiptQty") - F.col("NeedQty")).over(so_far)
    return null_safe_join(dated.withColumn("_change", change), stock, KEYS, "left").select(
        *KEYS, "Date", "NeedQty", "ReceiptQty",
        (F.coalesce("_opening", zero) + F.col("_change")).cast(QTY_SUM).alias("BalanceQty"))


def surplus_purchase_releases(erp: Erp) -> DataFrame:
    """Open purchase releases that the supply plan leaves over in whole or part, with the value of what is left."""
    taken = plan_supply(erp).allocations.filter(F.col("SourceType") == "PO").groupBy(
        "Company", F.col("SourceRef").alias("_ref")).agg(F.sum("AllocQty").alias("_taken"))
    costs = erp.po_lines.select("Company", "PONum", "POLine", "UnitCost")
    releases = open_po_supply(erp).filter(F.col("RelQty") > 0).join(costs, ["Company", "PONum", "POLine"])
    allocated = F.coalesce("_taken", F.lit(0)).cast(QTY_SUM)
    surplus = (F.col("RelQty") - allocated).cast(QTY_SUM)
    return releases.withColumn("_ref", release_ref()).join(taken, ["Company", "_ref"], "left").filter(surplus > 0).select(
        "Company", "PONum", "POLine", "PORelNum", "PartNum", "VendorNum", "PromiseDt", "RelQty",
        allocated.alias("AllocatedQty"), surplus.alias("SurplusQty"), "UnitCost",
        (surplus.cast(PRICED_QTY) * F.col("UnitCost")).cast(VALUE).alias("SurplusValue"))


def monthly_component_need(erp: Erp) -> DataFrame:
    """Required quantity per company, component and month in which the job was created (its first day, ``ds``)."""
    jobs = erp.job_rows(["Company", "JobNum", "CreateDate"], (F.col("JobType") == JOB_TYPE) & (F.col("ProdQty") > 0)
                        & F.col("CreateDate").isNotNull())
    lines = erp.material_rows(["Company", "JobNum", "MtlSeq", "PartNum", "RequiredQty"],
                              (trimmed_length("PartNum") > MIN_PRODUCT_LENGTH) & F.col("RequiredQty").isNotNull(),
                              cluster=["Company", "JobNum"])
    month = F.trunc("CreateDate", "month").alias("ds")
    dated = jobs.join(lines, ["Company", "JobNum"]).select(*KEYS, month, "RequiredQty")
    return dated.repartition(erp.partitions, *KEYS, "ds").groupBy(*KEYS, "ds").agg(F.sum("RequiredQty").alias("y"))


def forecast_stock_cover(erp: Erp, as_of: dt.date, months: int = COVER_MONTHS) -> DataFrame:
    """Each component's forecast need from the month of ``as_of`` on, set against its free supply.

    Components with at least ten months of history are forecast, wherever their history ends. A negative balance
    tells from which month on, and how much, must be bought. A component that cannot be fitted stops the job.
    Every step has as many tasks as the extract needs, so the memory of one does not grow with it.
    """
    component = Window.partitionBy(*KEYS)
    need = monthly_component_need(erp).repartition(erp.partitions, *KEYS).select(
        "*", F.count(F.lit(1)).over(component).alias("_months"), F.min("ds").over(component).alias("_first"))
    series = checkpointed(need.filter(F.col("_months") >= MIN_POINTS))
    first = F.trunc(date_lit(as_of), "month")
    future = series.filter(F.col("ds") == F.col("_first")).select(
        *KEYS, F.explode(F.sequence(first, F.add_months(first, months - 1), F.expr("interval 1 month"))).alias("ds"))
    fitted = checkpointed(forecast_series(series, future, KEYS, yearly="auto", weekly=False, include_history=False,
                                          partitions=erp.partitions))
    require_fits(fitted, KEYS)
    needed = F.sum("yhat").over(Window.partitionBy(*KEYS).orderBy("ds"))
    available = F.coalesce("AvailableQty", F.lit(0)).cast(QTY_SUM)
    running = fitted.repartition(erp.partitions, *KEYS).withColumn("_needed", needed)
    return running.join(free_supply(erp), KEYS, "left").select(
        *KEYS, F.col("ds").alias("Month"), F.col("yhat").alias("ForecastQty"), available.alias("AvailableQty"),
        (available.cast("double") - F.col("_needed")).alias("BalanceQty"))
