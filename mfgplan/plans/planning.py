"""Material planning: supply sources, open requirements, the shortage report and the demand summaries.

Supply for a component of a company is its stock (summed over warehouses and bins) and the open
releases of its open purchase order lines. The shortage report compares each outstanding material
line with stock plus one *release bucket*: the releases of a component are grouped by (promise date,
quantity), and each bucket is compared on its own. Every material line sees all the supply, and a
bucket of *n* release rows counts the stock *n* times, because stock rows and release rows multiply
when the five tables are joined together. The jobs below keep those numbers but never build that
product: stock is reduced to one sum per component and releases to one count per bucket first, and
the demand summaries fold the buckets into three per-component factors before touching the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mfgplan.functions.columns import QTY_SUM, qty
from mfgplan.operators.scan import null_safe_join, running_sums, spread_join, trailing_rows
from mfgplan.session import checkpoint_dir
from mfgplan.sources.erp import Erp

# Which jobs each report admits.
SHORTAGE_SCOPE = "open"        # released, not closed, not held, work remaining, material outstanding
SUMMARY_SCOPE = "unfinished"   # as "open" but closed jobs are admitted
HISTORY_SCOPE = "released"     # every released job with a positive quantity; nothing else filtered

JOB_TYPE = "MFG"  # manufacturing jobs; service and project jobs carry no material demand here


def remaining(job: str = "") -> Column:
    return F.col(f"{job}ProdQty") - F.col(f"{job}QtyCompleted")


def outstanding() -> Column:
    return F.col("RequiredQty") - F.col("IssuedQty") - F.col("ShippedQty")


def job_filter(scope: str) -> Column:
    base = (F.col("JobType") == JOB_TYPE) & F.col("JobReleased")
    if scope == SHORTAGE_SCOPE:
        return base & ~F.col("JobClosed") & ~F.col("JobHeld") & (remaining() > 0)
    if scope == SUMMARY_SCOPE:
        return base & ~F.col("JobHeld") & (remaining() > 0)
    if scope == HISTORY_SCOPE:
        return base & (F.col("ProdQty") > 0)
    raise ValueError(f"unknown job scope {scope!r}")


JOB_COLUMNS = ["Company", "JobNum", "PartNum", "RevisionNum", "ProdQty", "QtyCompleted", "ReqDueDate"]


def open_jobs(erp: Erp) -> DataFrame:
    """Jobs that still have work to do: manufacturing, released, not closed, not held, quantity left."""
    return erp.job_rows(JOB_COLUMNS, job_filter(SHORTAGE_SCOPE))


def material_lines(erp: Erp, scope: str) -> DataFrame:
    """Job material lines of the jobs in ``scope``, with the job's columns and derived quantities.

    Columns: Company, JobNum, PartNum (the assembly), RevisionNum, ReqDueDate, RemainingQty, MtlSeq,
    MtlPartNum, ReqDate (the line's, else the job's due date), RequiredQty (outstanding), EstUnitCost.
    """
    jobs = erp.job_rows(JOB_COLUMNS, job_filter(scope)).select(
        "Company", "JobNum", "PartNum", "RevisionNum", "ReqDueDate", remaining().alias("RemainingQty"))
    wanted = outstanding() > 0 if scope in (SHORTAGE_SCOPE, SUMMARY_SCOPE) else None
    lines = erp.material_rows(
        ["Company", "JobNum", "MtlSeq", "PartNum", "ReqDate", "RequiredQty", "IssuedQty", "ShippedQty",
         "EstUnitCost"], wanted, cluster=["Company", "JobNum"]
    ).select("Company", "JobNum", "MtlSeq", F.col("PartNum").alias("MtlPartNum"), "ReqDate",
             outstanding().alias("RequiredQty"), "EstUnitCost")
    joined = jobs.join(lines, ["Company", "JobNum"])
    return joined.select(
        "Company", "JobNum", "PartNum", "RevisionNum", "ReqDueDate", "RemainingQty", "MtlSeq", "MtlPartNum",
        F.coalesce("ReqDate", "ReqDueDate").alias("ReqDate"), "RequiredQty", "EstUnitCost")


def stock_on_hand(erp: Erp) -> DataFrame:
    """Stock per company and part, summed over warehouses and bins.

    An exact repeat of a stock row counts once; two different rows for one bin both count. Null
    quantities add nothing, and a part whose quantities are all null has 0. ``Bins`` counts distinct
    (warehouse, bin) pairs. Three small aggregations, each pre-aggregated before its shuffle, so a part
    stocked in very many bins never lands whole in one task.
    """
    per_bin = erp.stock_rows.groupBy("Company", "PartNum", "WarehouseCode", "BinNum").agg(
        F.sum("OnHandQty").alias("OnHandQty"))
    return per_bin.groupBy("Company", "PartNum").agg(
        F.coalesce(F.sum("OnHandQty"), F.lit(0)).cast(QTY_SUM).alias("OnHandQty"),
        F.count(F.lit(1)).alias("Bins"))


def open_po_supply(erp: Erp) -> DataFrame:
    """Every open release of an open purchase order line, with the line's part and vendor."""
    lines = erp.po_lines.filter(F.col("OpenLine")).select("Company", "PONum", "POLine", "PartNum", "VendorNum")
    releases = erp.po_releases.filter(F.col("OpenRelease")).select(
        "Company", "PONum", "POLine", "PORelNum", "RelQty", "DueDate", "PromiseDt")
    return releases.join(lines, ["Company", "PONum", "POLine"]).select(
        "Company", "PONum", "POLine", "PORelNum", "PartNum", "VendorNum", "RelQty", "DueDate", "PromiseDt")


def open_material_requirements(erp: Erp) -> DataFrame:
    """Outstanding component requirements of open jobs, one row per material line."""
    lines = material_lines(erp, SHORTAGE_SCOPE)
    return lines.select("Company", "JobNum", "MtlSeq", F.col("MtlPartNum").alias("PartNum"), "ReqDate",
                        qty("RequiredQty").alias("NeedQty"), "EstUnitCost")


def ongoing_job_supply(erp: Erp) -> DataFrame:
    """What open jobs will still deliver of the part each makes, due on the job's due date."""
    return open_jobs(erp).select("Company", "JobNum", "PartNum", "RevisionNum", "ReqDueDate",
                                 qty(remaining()).alias("RemainingQty"))


def release_buckets(erp: Erp) -> DataFrame:
    """Open purchase supply of each company and component grouped into (PromiseDt, RelQty) buckets.

    ``Releases`` counts the release rows of a bucket; an open line without an open release adds one
    row to the (null, null) bucket. Components with no open line have no rows here.
    """
    lines = erp.po_lines.filter(F.col("OpenLine")).select("Company", "PONum", "POLine", "PartNum")
    releases = erp.po_releases.filter(F.col("OpenRelease")).select(
        "Company", "PONum", "POLine", "PromiseDt", "RelQty")
    return (lines.join(releases, ["Company", "PONum", "POLine"], "left")
            .groupBy("Company", "PartNum", "PromiseDt", "RelQty")
            .agg(F.count(F.lit(1)).alias("Releases")))


def _short_buckets(erp: Erp) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The open lines, each component's buckets ranked by the quantity they make available, and for every
    short line how many buckets fall short of it (``_short``). The lines are kept once, as all three read them."""
    keys = ["Company", "MtlPartNum"]
    checkpoint_dir(erp.job_head.sparkSession)
    lines = material_lines(erp, SHORTAGE_SCOPE).withColumn("RequiredQty", qty("RequiredQty")).checkpoint()
    stock = stock_on_hand(erp).select("Company", F.col("PartNum").alias("MtlPartNum"),
                                      F.col("OnHandQty").alias("Stock"))
    buckets = release_buckets(erp).select("Company", F.col("PartNum").alias("MtlPartNum"),
                                          F.col("PromiseDt").alias("BucketDate"),
                                          F.col("RelQty").alias("BucketQty"), "Releases")
    # Every component with open lines has its buckets; one without open PO lines has the single
    # bucket (no date, no quantity) counting its stock once.
    needed = lines.select(*keys).distinct()
    available = (F.coalesce("Stock", F.lit(0)).cast(QTY_SUM) * F.coalesce("Releases", F.lit(1))
                 + F.coalesce("BucketQty", F.lit(0))).cast(QTY_SUM)
    # Buckets are the left side of both joins, where adaptive execution can split a component that has very many.
    single = needed.join(buckets.select(*keys).distinct(), keys, "left_anti").select(
        *keys, *[F.lit(None).cast(buckets.schema[c].dataType).alias(c) for c in ("BucketDate", "BucketQty", "Releases")])
    supply = (buckets.join(needed, keys, "left_semi").unionByName(single).join(stock, keys, "left")
              .select(*keys, "BucketDate", "BucketQty", available.alias("AvailableQty")))
    ranked = running_sums(supply, keys, [F.col("AvailableQty").asc(), F.col("BucketDate").asc_nulls_first(),
                                         F.col("BucketQty").asc_nulls_first()], {"Rank": F.lit(1)})
    # At equal quantities a line sorts before a bucket, so a bucket exactly meeting the need is not short.
    events = (lines.select(*keys, F.col("RequiredQty").alias("_pos"), F.lit(0).alias("_kind"), "JobNum", "MtlSeq")
              .unionByName(ranked.select(*keys, F.col("AvailableQty").alias("_pos"), F.lit(1).alias("_kind"),
                                         F.lit(None).cast("string").alias("JobNum"),
                                         F.lit(None).cast("int").alias("MtlSeq"))))
    counted = running_sums(events, keys, [F.col("_pos").asc(), F.col("_kind").asc(), F.col("JobNum").asc(),
                                          F.col("MtlSeq").asc()],
                           {"_short": F.when(F.col("_kind") == 1, F.lit(1)).otherwise(F.lit(0))})
    short_counts = counted.filter((F.col("_kind") == 0) & (F.col("_short") > 0)).select(
        "Company", "JobNum", "MtlSeq", "_short")
    return lines, ranked, short_counts


def material_shortages(erp: Erp) -> DataFrame:
    """The shortage report: one row per open material line and release bucket whose outstanding need
    exceeds stock (counted once per release row of the bucket) plus the bucket's quantity.

    Only the short (line, bucket) pairs are ever formed. The buckets of each company and component are
    ranked by the quantity they make available; merging lines (by need) and buckets (by availability)
    of a component in one running count tells each line how many buckets fall short of it, m; the
    line's ranks 1..m then meet those buckets in an equi-join on (company, component, rank), which is
    unique on the bucket side. Both counts use the range-partitioned scan, so a component that sits on
    a large share of the lines is spread over many tasks; building the report runs those two scans,
    whose inputs are checkpointed.

    Ordered by job due date, job and material sequence.
    """
    keys = ["Company", "MtlPartNum"]
    lines, ranked, short_counts = _short_buckets(erp)
    pairs = (lines.join(short_counts, ["Company", "JobNum", "MtlSeq"])
             .withColumn("Rank", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_short")))))
    rows = spread_join(pairs, ranked.select(*keys, "Rank", "BucketDate", "AvailableQty"), [*keys, "Rank"],
                       ["JobNum", "MtlSeq"], "inner")
    report = rows.select(
        "Company", "JobNum", "PartNum", "RevisionNum", "ReqDueDate", qty("RemainingQty").alias("RemainingQty"),
        "MtlSeq", "MtlPartNum", "ReqDate", F.coalesce("BucketDate", F.date_sub("ReqDate", 2)).alias("PromiseDt"),
        "RequiredQty", "AvailableQty",
        (F.col("RequiredQty") - F.col("AvailableQty")).cast(QTY_SUM).alias("ShortQty"))
    return (report.orderBy("ReqDueDate", "JobNum", "MtlSeq", "Company", "PromiseDt", "AvailableQty")
            .drop("Company"))


def short_material_lines(erp: Erp) -> DataFrame:
    """The shortage report with one row per material line that at least one bucket leaves short.

    A line's short buckets are the first ``_short`` ranks of its component, so its largest shortage is against
    rank 1 and its smallest against rank ``_short``. The result never has more rows than there are lines.
    """
    keys = ["Company", "MtlPartNum"]
    lines, ranked, short_counts = _short_buckets(erp)
    ranked = ranked.checkpoint()
    totals = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("Buckets"), F.min("AvailableQty").alias("_least"))
    counted = lines.join(short_counts, ["Company", "JobNum", "MtlSeq"]).withColumn("Rank", F.col("_short"))
    last = null_safe_join(counted, ranked.select(*keys, "Rank", "AvailableQty"), [*keys, "Rank"])
    return spread_join(last, totals, keys, ["JobNum", "MtlSeq"], "inner").select(
        "Company", "JobNum", "MtlSeq", "PartNum", "RevisionNum", "ReqDueDate", "MtlPartNum", "ReqDate", "RequiredQty",
        "Buckets", F.col("_short").cast("bigint").alias("ShortBuckets"),
        (F.col("RequiredQty") - F.col("AvailableQty")).cast(QTY_SUM).alias("MinShortQty"),
        (F.col("RequiredQty") - F.col("_least")).cast(QTY_SUM).alias("MaxShortQty"),
    ).orderBy("ReqDueDate", "JobNum", "MtlSeq")


def _bucket_factors(erp: Erp) -> DataFrame:
    """Per company and component: how many buckets a line is repeated over (``Buckets``), how many
    release rows multiply the stock in total (``StockRows``), and the buckets' summed quantity."""
    stock = stock_on_hand(erp).select("Company", "PartNum", F.col("OnHandQty").alias("Stock"))
    factors = release_buckets(erp).groupBy("Company", "PartNum").agg(
        F.count(F.lit(1)).alias("Buckets"),
        F.sum("Releases").alias("StockRows"),
        F.coalesce(F.sum("RelQty"), F.lit(0)).cast(QTY_SUM).alias("BucketRelQty"))
    return factors.join(stock, ["Company", "PartNum"], "full").select(
        "Company", F.col("PartNum").alias("MtlPartNum"),
        F.coalesce("Buckets", F.lit(1)).alias("Buckets"),
        F.coalesce("StockRows", F.lit(1)).alias("StockRows"),
        F.coalesce("BucketRelQty", F.lit(0)).cast(QTY_SUM).alias("BucketRelQty"),
        F.coalesce("Stock", F.lit(0)).cast(QTY_SUM).alias("Stock"))


def demand_summary(erp: Erp, scope: str, by_cost: bool = False, due_from: Column | None = None,
                   ordered: bool = True) -> DataFrame:
    """Demand and supply totals per assembly, revision, component (and unit cost) and due date.

    Each material line contributes once per release bucket of its component, exactly as in the
    shortage report's rows, but the lines are first summed per company and group, then scaled by the
    component's bucket factors, then summed again without the company. A null term drops out of its sum.
    """
    lines = material_lines(erp, scope)
    if due_from is not None:
        lines = lines.filter(F.col("ReqDueDate") >= due_from)
    group = ["PartNum", "RevisionNum", "MtlPartNum"] + (["EstUnitCost"] if by_cost else []) + ["ReqDueDate"]
    partial = lines.groupBy("Company", *group).agg(
        F.sum("RemainingQty").alias("Remaining"), F.sum("RequiredQty").alias("Required"),
        F.count(F.lit(1)).alias("Lines"))
    # A line without a component meets no supply, not even that of purchase lines without one.
    factors = _bucket_factors(erp).dropna(subset=["Company", "MtlPartNum"])
    scaled = spread_join(partial, factors, ["Company", "MtlPartNum"], group).select(
        *group,
        (qty("Remaining") * F.coalesce("Buckets", F.lit(1))).alias("Remaining"),
        (qty("Required") * F.coalesce("Buckets", F.lit(1))).alias("Required"),
        (F.coalesce("Stock", F.lit(0)).cast(QTY_SUM) * F.col("Lines") * F.coalesce("StockRows", F.lit(1)))
        .alias("OnHand"),
        (F.coalesce("BucketRelQty", F.lit(0)).cast(QTY_SUM) * F.col("Lines")).alias("Rel"),
    )
    summary = scaled.groupBy(*group).agg(
        F.sum("Remaining").cast(QTY_SUM).alias("TotalRemainingQty"),
        F.sum("Required").cast(QTY_SUM).alias("TotalRequiredQty"),
        F.sum("OnHand").cast(QTY_SUM).alias("TotalOnHandQty"),
        F.sum("Rel").cast(QTY_SUM).alias("TotalRelQty"),
        F.datediff(F.max("ReqDueDate"), F.min("ReqDueDate")).cast(T.IntegerType()).alias("DemandLeadTime"),
    )
    if not ordered:
        return summary
    return summary.orderBy(F.col("ReqDueDate").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in group[:-1]])


def open_demand_summary(erp: Erp, ordered: bool = True) -> DataFrame:
    """Unfinished demand and supply per assembly, revision, component and due date, closed jobs included."""
    return demand_summary(erp, SUMMARY_SCOPE, ordered=ordered)


def demand_history(erp: Erp, ordered: bool = False) -> DataFrame:
    """Demand history over every released manufacturing job, also keyed by unit cost; the input of the
    weekly forecast. Totals can be zero or negative. The forecast groups it by series, so it is written
    unordered unless asked, which saves a global sort."""
    return demand_summary(erp, HISTORY_SCOPE, by_cost=True, ordered=ordered)


def open_demand_trailing_years(erp: Erp, as_of: dt.date, years: int = 5) -> DataFrame:
    """The open demand summary over jobs due on or after ``as_of`` minus ``years`` years."""
    bound = F.add_months(F.lit(as_of), -12 * years)
    return demand_summary(erp, SUMMARY_SCOPE, due_from=bound)


def summary_order() -> list[Column]:
    """Row order of the summary within an assembly: due date, revision, component, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("ReqDueDate", "RevisionNum", "MtlPartNum")]


def remaining_moving_avg(erp: Erp, rows: int = 7) -> DataFrame:
    """Open demand summary rows with the mean remaining quantity over the current and previous
    ``rows - 1`` rows of the same assembly (rows, not days)."""
    summary = open_demand_summary(erp, ordered=False)
    framed = trailing_rows(summary, ["PartNum"], summary_order(), F.col("TotalRemainingQty"), rows, "_s", "_n")
    return framed.select(*summary.columns,
                         (F.col("_s").cast(T.DoubleType()) / F.col("_n")).alias(f"MovingAvg_{rows}Days"))


def remaining_moving_sum(erp: Erp, rows: int = 30) -> DataFrame:
    """Open demand summary rows with the summed remaining quantity over the current and previous
    ``rows - 1`` rows of the same assembly (rows, not days)."""
    summary = open_demand_summary(erp, ordered=False)
    framed = trailing_rows(summary, ["PartNum"], summary_order(), F.col("TotalRemainingQty"), rows, "_s", "_n")
    return framed.select(*summary.columns, F.col("_s").cast(QTY_SUM).alias(f"MovingSum_{rows}Days"))
