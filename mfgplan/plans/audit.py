"""Rows of an extract that planning drops or misjudges because a value or a link is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfgplan.sources.erp import Erp


def _null(*columns: str) -> Column:
    """True if any of the columns is null."""
    return F.greatest(*[F.col(c).isNull() for c in columns])


def _linked(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_linked``, null where ``other`` has no row with the same keys."""
    return rows.join(other.select(*keys).distinct().withColumn("_linked", F.lit(True)), keys, "left")


def _with_issues(rows: DataFrame, issues: dict[str, Column]) -> DataFrame:
    """The rows that have an issue, once for each of their issues. Exact repeats count once."""
    found = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in issues.items()]))
    bad_rows = rows.withColumn("Issues", found).filter(F.size("Issues") > 0).drop("_linked").distinct()
    return bad_rows.withColumn("Issue", F.explode("Issues")).drop("Issues")


def bad_rows(erp: Erp) -> dict[str, DataFrame]:
    """Per table with issues, its faulty rows with all their columns and an ``Issue``."""
    lines = _linked(erp.job_mtl, erp.job_head, ["Company", "JobNum"])
    releases = _linked(erp.po_rel, erp.po_detail, ["Company", "PONum", "POLine"])
    return {
        "job_head": _with_issues(erp.job_head, {
            "NO_PART": F.col("PartNum").isNull(), "NO_TYPE": F.col("JobType").isNull(),
            "NO_DATE": F.col("CreateDate").isNull(), "NO_QUANTITY": _null("ProdQty", "QtyCompleted")}),
        "job_mtl": _with_issues(lines, {
            "NO_JOB": F.col("_linked").isNull(), "NO_PART": F.col("PartNum").isNull(),
            "NO_QUANTITY": _null("RequiredQty", "IssuedQty", "ShippedQty"), "NO_COST": F.col("EstUnitCost").isNull()}),
        "part_qty": _with_issues(erp.part_qty, {"NO_QUANTITY": F.col("OnHandQty").isNull()}),
        "po_detail": _with_issues(erp.po_detail, {"NO_PART": F.col("PartNum").isNull()}),
        "po_rel": _with_issues(releases, {
            "NO_LINE": F.col("_linked").isNull(), "NO_QUANTITY": F.col("RelQty").isNull(),
            "NO_DATE": F.col("PromiseDt").isNull()}),
    }


def count_issues(rows: DataFrame, table: str) -> DataFrame:
    """Faulty rows of one table per issue and company."""
    return rows.groupBy(F.lit(table).alias("TableName"), "Issue", "Company").agg(F.count(F.lit(1)).alias("BadRows"))
