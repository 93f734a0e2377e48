"""Supply allocation and purchasing: the planning process end to end.

For every company and component, open material requirements are covered in need order (need date,
nulls last, then job and sequence) from stock first, then open purchase releases by promise date, then
open jobs that make the component by due date. What nothing covers must be ordered; it is priced at the
lines' estimated costs and turned into draft purchase orders with the best-scoring supplier.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mfgplan.functions.columns import QTY_SUM
from mfgplan.operators.ranges import cumulative_ranges, fill_ranges
from mfgplan.operators.scan import null_safe_join, spread_join
from mfgplan.plans.planning import ongoing_job_supply, open_material_requirements, open_po_supply, stock_on_hand
from mfgplan.session import checkpoint_dir
from mfgplan.sources.erp import Erp

KEYS = ["Company", "PartNum"]
SOURCE_ORDER = {"STOCK": 0, "PO": 1, "JOB": 2}
VALUE = T.DecimalType(38, 8)
# A quantity narrow enough that quantity x cost (DECIMAL(18,4)) keeps all eight decimals exactly.
PRICED_QTY = T.DecimalType(19, 4)



def demand_order() -> list[F.Column]:
    """Need order: need date (nulls last), job, sequence."""
    return [F.col("ReqDate").asc_nulls_last(), F.col("JobNum").asc(), F.col("MtlSeq").asc()]


def supply_order() -> list[F.Column]:
    """Stock, then releases by promise date (nulls last) and document key, then jobs by due date and number."""
    return [F.col("_src").asc(), F.col("ReceiptDate").asc_nulls_last(), F.col("_po").asc(),
            F.col("_line").asc(), F.col("_rel").asc(), F.col("SourceRef").asc()]


def release_ref() -> F.Column:
    """How allocations name a purchase release: order, line and release number."""
    return F.concat_ws("-", *[F.col(c).cast("string") for c in ("PONum", "POLine", "PORelNum")])


def supply_items(erp: Erp) -> DataFrame:
    """Stock, open purchase releases and open jobs as one list of positive supply quantities."""
    stock = stock_on_hand(erp).select(
        *KEYS, F.lit("STOCK").alias("SourceType"), F.lit(None).cast(T.StringType()).alias("SourceRef"),
        F.lit(None).cast(T.DateType()).alias("ReceiptDate"), F.col("OnHandQty").alias("SupplyQty"),
        F.lit(SOURCE_ORDER["STOCK"]).alias("_src"), F.lit(None).cast(T.LongType()).alias("_po"),
        F.lit(None).cast(T.IntegerType()).alias("_line"), F.lit(None).cast(T.IntegerType()).alias("_rel"))
    releases = open_po_supply(erp).select(
        *KEYS, F.lit("PO").alias("SourceType"), release_ref().alias("SourceRef"),
        F.col("PromiseDt").alias("ReceiptDate"), F.col("RelQty").cast(QTY_SUM).alias("SupplyQty"),
        F.lit(SOURCE_ORDER["PO"]).alias("_src"), F.col("PONum").alias("_po"), F.col("POLine").alias("_line"),
        F.col("PORelNum").alias("_rel"))
    jobs = ongoing_job_supply(erp).select(
        *KEYS, F.lit("JOB").alias("SourceType"), F.col("JobNum").alias("SourceRef"),
        F.col("ReqDueDate").alias("ReceiptDate"), F.col("RemainingQty").alias("SupplyQty"),
        F.lit(SOURCE_ORDER["JOB"]).alias("_src"), F.lit(None).cast(T.LongType()).alias("_po"),
        F.lit(None).cast(T.IntegerType()).alias("_line"), F.lit(None).cast(T.IntegerType()).alias("_rel"))
    # Supply without a part number cannot cover any requirement.
    return (stock.unionByName(releases).unionByName(jobs)
            .filter((F.col("SupplyQty") > 0) & F.col("PartNum").isNotNull()))


def free_supply(erp: Erp) -> DataFrame:
    """Per company and component, ``AvailableQty``: all supply less all open requirements, negative if they exceed it."""
    supply = supply_items(erp).groupBy(*KEYS).agg(F.sum("SupplyQty").alias("_supply"))
    need = open_material_requirements(erp).groupBy(*KEYS).agg(F.sum("NeedQty").alias("_need"))
    return supply.join(need, KEYS, "full").select(
        *KEYS, (F.coalesce("_supply", F.lit(0)) - F.coalesce("_need", F.lit(0))).cast(QTY_SUM).alias("AvailableQty"))


@dataclass(frozen=True)
class SupplyPlan:
    """The allocation of one planning run and the demand ranges it was computed from."""

    allocations: DataFrame  # one row per demand line and supply item it draws from
    demand: DataFrame       # demand lines with their range on the need axis (d_lo, d_hi, d_rank)
    supply_totals: DataFrame  # total usable supply per company and component

    @cached_property
    def shortfall(self) -> DataFrame:
        """The uncovered demand per component, computed once, as order lists, targets and drafts all read it."""
        checkpoint_dir(self.demand.sparkSession)
        return uncovered_demand(self).checkpoint()


def plan_supply(erp: Erp) -> SupplyPlan:
    """Allocates the supply of every company and component to its open requirements in order.

    The demand ranges are computed (and checkpointed) first; supply is then limited to the components
    that have demand, read from those ranges rather than by joining the requirements again.
    """
    d = cumulative_ranges(open_material_requirements(erp), KEYS, demand_order(), "NeedQty", "d")
    supply = supply_items(erp).join(d.select(*KEYS).distinct(), KEYS, "left_semi")
    s = cumulative_ranges(supply, KEYS, supply_order(), "SupplyQty", "s")
    allocated = fill_ranges(d, s, KEYS)
    allocations = allocated.select(
        "Company", "JobNum", "MtlSeq", "PartNum", "ReqDate", "SourceType", "SourceRef", "ReceiptDate",
        F.col("AllocQty").cast(QTY_SUM).alias("AllocQty"),
        F.coalesce(F.col("ReceiptDate") > F.col("ReqDate"), F.lit(False)).alias("Late"))
    totals = s.groupBy(*KEYS).agg(F.max("s_hi").alias("SupplyTotal"))
    return SupplyPlan(allocations, d, totals)


def allocate_supply(erp: Erp) -> DataFrame:
    """Each open requirement covered from stock, then open purchase releases, then ongoing jobs."""
    return plan_supply(erp).allocations


def late_supply_allocations(allocations: DataFrame) -> DataFrame:
    """Allocations whose supply arrives after the material is needed, with the days late."""
    return allocations.filter(F.col("Late")).select(
        "Company", "JobNum", "MtlSeq", "PartNum", "ReqDate", "SourceType", "SourceRef", "ReceiptDate",
        "AllocQty", F.datediff("ReceiptDate", "ReqDate").alias("DaysLate"))


def _uncovered_lines(plan: SupplyPlan) -> DataFrame:
    """Demand lines not fully covered, with the uncovered part of each."""
    d = spread_join(plan.demand, plan.supply_totals, KEYS, ["JobNum", "MtlSeq"])
    total = F.coalesce("SupplyTotal", F.lit(0)).cast(QTY_SUM)
    return d.filter(F.col("d_hi") > total).withColumn(
        "Uncovered", (F.col("d_hi") - F.greatest(F.col("d_lo"), total)).cast(QTY_SUM))


def uncovered_demand(plan: SupplyPlan) -> DataFrame:
    """Per company and component with uncovered demand: quantity, lines, first need date and value."""
    priced = (F.col("Uncovered").cast(PRICED_QTY) * F.col("EstUnitCost"))
    return _uncovered_lines(plan).groupBy(*KEYS).agg(
        F.sum("Uncovered").cast(QTY_SUM).alias("ShortQty"),
        F.count(F.lit(1)).alias("ShortLines"),
        F.min_by("ReqDate", "d_rank").alias("FirstNeedDate"),
        F.coalesce(F.sum(priced), F.lit(0)).cast(VALUE).alias("ShortValue"),
        F.count_if(F.col("EstUnitCost").isNull()).alias("CostMissingLines"))


def components_to_order(plan: SupplyPlan) -> DataFrame:
    """Components whose open requirements no stock, purchase release or ongoing job covers."""
    return plan.shortfall.select(*KEYS, "ShortQty", "ShortLines", "FirstNeedDate")


def purchase_targets(plan: SupplyPlan) -> DataFrame:
    """Uncovered demand priced at the lines' estimated costs, largest value first."""
    return (plan.shortfall.select(*KEYS, "ShortQty", "ShortValue", "CostMissingLines")
            .orderBy(F.col("ShortValue").desc_nulls_last(), "Company", "PartNum"))


def best_offers(offers: DataFrame) -> DataFrame:
    """The chosen supplier offer per component.

    Among offers with cost, reject rate and lead time, reject rate and lead time are each scaled to
    [0, 1] over the component's offers and weighted equally; the lowest score wins, then the lowest
    cost, then the lowest vendor number.
    """
    eligible = offers.filter(F.col("UnitCost").isNotNull() & F.col("RejectRate").isNotNull()
                             & F.col("LeadDays").isNotNull())
    bounds = eligible.groupBy("PartNum").agg(
        F.min("RejectRate").alias("_rmin"), F.max("RejectRate").alias("_rmax"),
        F.min("LeadDays").alias("_lmin"), F.max("LeadDays").alias("_lmax"))

    def scaled(x: str, lo: str, hi: str) -> F.Column:
        return F.when(F.col(hi) > F.col(lo),
                      (F.col(x) - F.col(lo)).cast(T.DoubleType()) / (F.col(hi) - F.col(lo)).cast(T.DoubleType())
                      ).otherwise(F.lit(0.0))

    scored = null_safe_join(eligible, bounds, ["PartNum"]).withColumn(
        "_score", F.lit(0.5) * scaled("RejectRate", "_rmin", "_rmax") + F.lit(0.5) * scaled("LeadDays", "_lmin", "_lmax"))
    best = scored.groupBy("PartNum").agg(
        F.min(F.struct("_score", "UnitCost", "VendorNum", "RejectRate", "LeadDays")).alias("_best"))
    return best.select("PartNum", "_best.VendorNum", "_best.UnitCost", "_best.RejectRate", "_best.LeadDays")


def propose_purchase_orders(to_order: DataFrame, offers: DataFrame) -> DataFrame:
    """A draft purchase order per component to order, with the chosen supplier (none if no offer)."""
    wanted = offers.join(to_order.select("PartNum").distinct(), "PartNum", "left_semi")
    chosen = best_offers(wanted)
    drafts = to_order.join(chosen, "PartNum", "left")
    return drafts.select(
        "Company", "PartNum", F.col("ShortQty").alias("OrderQty"), F.col("FirstNeedDate").alias("NeedBy"),
        "VendorNum", "UnitCost", "RejectRate", "LeadDays",
        (F.col("ShortQty").cast(PRICED_QTY) * F.col("UnitCost")).cast(VALUE).alias("OrderValue"))


def supply_coverage_summary(plan: SupplyPlan) -> DataFrame:
    """Per company and component with open requirements: the need, how much of it stock, purchase
    releases and ongoing jobs cover, how much of that arrives late, and what stays uncovered.

    Both inputs are reduced to one row per component before they meet, so the join is small.
    """
    need = plan.demand.groupBy(*KEYS).agg(F.sum("NeedQty").cast(QTY_SUM).alias("NeedQty"),
                                          F.count(F.lit(1)).alias("Lines"))

    def source(kind: str) -> F.Column:
        return F.sum(F.when(F.col("SourceType") == kind, F.col("AllocQty")).otherwise(F.lit(0)))

    covered = plan.allocations.groupBy(*KEYS).agg(
        source("STOCK").alias("FromStock"), source("PO").alias("FromPurchase"), source("JOB").alias("FromJobs"),
        F.sum(F.when(F.col("Late"), F.col("AllocQty")).otherwise(F.lit(0))).alias("LateQty"))
    joined = null_safe_join(need, covered, KEYS, "left")
    zero = F.lit(0).cast(QTY_SUM)
    parts = {name: F.coalesce(F.col(name), zero).cast(QTY_SUM)
             for name in ("FromStock", "FromPurchase", "FromJobs", "LateQty")}
    uncovered = (F.col("NeedQty") - parts["FromStock"] - parts["FromPurchase"] - parts["FromJobs"]).cast(QTY_SUM)
    return joined.select(
        *KEYS, "Lines", "NeedQty", parts["FromStock"].alias("FromStock"),
        parts["FromPurchase"].alias("FromPurchase"), parts["FromJobs"].alias("FromJobs"),
        parts["LateQty"].alias("LateQty"), uncovered.alias("UncoveredQty"),
        ((F.col("NeedQty") - uncovered).cast(T.DoubleType()) / F.col("NeedQty").cast(T.DoubleType()))
        .alias("CoveredShare"))
