"""Readiness of jobs, broken-down shortages, dated balances and surplus purchases, on cases worked out by hand.
All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from erp_rows import d, job, make_erp, mtl, po_line, po_rel, shop_case, stock

from mfgplan import jobs
from mfgplan.plans import allocation, audit, explosion, readiness
from mfgplan.plans import stock as stock_plans
from mfgplan.sources import erp as erp_source
from mfgplan.sources import snapshots


def ready(erp):
    return {r.JobNum: (r.Status, r.ReadyDate) for r in readiness.job_readiness(erp).collect()}


def test_readiness_along_a_chain_of_jobs(spark):
    """Job 0 makes PART-00 from PART-01, which job 1 makes, and so on; job 11 waits for bolts."""
    heads = [job(f"J{i:02d}", part=f"PART-{i:02d}", prod=1, due=f"03-{28 - i}") for i in range(12)]
    lines = [mtl(f"J{i:02d}", 10, f"PART-{i + 1:02d}", 1) for i in range(11)] + [mtl("J11", 10, "BOLT-01", 5)]
    bolts = [po_line(1, 1, "BOLT-01")], [po_rel(1, 1, 1, 5, "06-01")]
    late = ready(make_erp(spark, heads, lines, [], *bolts))
    assert late == {f"J{i:02d}": ("WAITING", d("06-01")) for i in range(12)}
    short = ready(make_erp(spark, heads, lines, [stock("BOLT-01", 4)]))
    assert short["J11"] == ("SHORT", None) and short["J10"] == ("BLOCKED", d("03-17"))
    assert {status for name, (status, _) in short.items() if name != "J11"} == {"BLOCKED"}
    assert short["J00"] == ("BLOCKED", d("03-27"))


def test_readiness_of_jobs_that_wait_on_each_other(spark):
    heads = [job("JA", part="PART-A", prod=1, due="03-10"), job("JB", part="PART-B", prod=1, due="03-20"),
             job("JC", part="PART-C", prod=3, due="03-05"), job("JD", part="PART-D"), job("JE", part="PART-E")]
    lines = [mtl("JA", 10, "PART-B", 1), mtl("JB", 10, "PART-A", 1), mtl("JC", 10, "PART-C", 1), mtl("JD", 10, None, 1),
             mtl("JE", 10, "BOLT-01", 2)]
    assert ready(make_erp(spark, heads, lines, [stock("BOLT-01", 2)])) == {
        "JA": ("WAITING", d("03-20")), "JB": ("WAITING", d("03-20")), "JC": ("WAITING", d("03-05")),
        "JD": ("SHORT", None), "JE": ("READY", None)}


def test_shortages_are_broken_down_level_by_level(spark):
    """Three gearboxes are missing. Two took 4 housings and 6 bolts, so these take 6 housings and 9 bolts. Two housings
    are in stock; four more take 20 bolts. Of 12 bolts in stock the gearboxes take 9, which leaves 3 for the housings."""
    heads = [job("J1", part="ASM-01", prod=1, due="03-10"), job("R0", part="GEARBOX", prod=9, closed=True, created="01-01"),
             job("R1", part="GEARBOX", prod=2, closed=True, created="01-03"), job("R2", part="HOUSING", prod=1, closed=True)]
    lines = [mtl("J1", 10, "GEARBOX", 4), mtl("R0", 10, "OLD-PART", 9), mtl("R1", 10, "HOUSING", 4),
             mtl("R1", 20, "BOLT-01", 6), mtl("R2", 10, "BOLT-01", 5)]
    stocks = [stock("GEARBOX", 1), stock("HOUSING", 2), stock("BOLT-01", 12)]
    rows = explosion.explode_shortages(make_erp(spark, heads, lines, stocks)).collect()
    assert sorted((r.Level, r.PartNum, r.Action, int(r.NeedQty), int(r.OrderQty), r.NeedBy, r.RecipeJob) for r in rows) == [
        (0, "GEARBOX", "MAKE", 3, 3, d("03-10"), "R1"), (1, "HOUSING", "MAKE", 6, 4, d("03-10"), "R2"),
        (2, "BOLT-01", "BUY", 20, 17, d("03-10"), None)]


def test_a_recipe_that_leads_back_to_its_part_ends_with_a_mark(spark):
    heads = [job("J1", part="ASM-01", due="03-10"), job("R1", part="RING-A", prod=1, closed=True),
             job("R2", part="RING-B", prod=1, closed=True), job("R3", part="SELF-01", prod=3, closed=True)]
    lines = [mtl("J1", 10, "RING-A", 1), mtl("J1", 20, "SELF-01", 1), mtl("J1", 30, None, 2), mtl("R1", 10, "RING-B", 2),
             mtl("R2", 10, "RING-A", 3), mtl("R2", 20, "PIN-001", 1), mtl("R3", 10, "SELF-01", 1), mtl("R3", 20, "PIN-001", 1)]
    rows = explosion.explode_shortages(make_erp(spark, heads, lines)).collect()
    assert sorted((r.Level, r.PartNum or "", r.Action, r.OrderQty) for r in rows) == [
        (0, "", "BUY", 2), (0, "RING-A", "MAKE", 1), (0, "SELF-01", "MAKE", 1), (1, "PIN-001", "BUY", Decimal("0.3334")),
        (1, "RING-B", "CIRCULAR", 2), (1, "SELF-01", "CIRCULAR", Decimal("0.3334"))]


def test_balance_runs_short_before_the_receipt(spark):
    erp = make_erp(spark, [job("J1", due="05-01")], [mtl("J1", 10, "BOLT-01", 8), mtl("J1", 20, None, 1)],
                   [stock("BOLT-01", 5), stock(None, 7)], [po_line(1, 1, "BOLT-01")], [po_rel(1, 1, 1, 10, "05-03")])
    rows = stock_plans.project_stock_balance(erp).collect()
    assert sorted((r.PartNum or "", r.Date, int(r.BalanceQty)) for r in rows) == [
        ("", d("05-01"), -1), ("BOLT-01", d("05-01"), -3), ("BOLT-01", d("05-03"), 7)]


def test_last_balances_name_the_components_to_order(spark):
    erp = shop_case(spark, extra_stock=[stock("SEAL-01", -4)])
    last = {}
    for r in sorted(stock_plans.project_stock_balance(erp).collect(), key=lambda r: r.Date or dt.date.max):
        last[r.PartNum] = r.BalanceQty
    short = allocation.components_to_order(allocation.plan_supply(erp)).collect()
    assert {part: -qty for part, qty in last.items() if qty < 0} == {r.PartNum: r.ShortQty for r in short}


def test_releases_that_no_job_needs_are_surplus(spark):
    erp = make_erp(spark, [job("J1")], [mtl("J1", 10, "BOLT-01", 30)], [stock("BOLT-01", 10)],
                   [po_line(1, 1, "BOLT-01"), po_line(2, 1, None)],
                   [po_rel(1, 1, 1, 15, "05-01"), po_rel(1, 1, 2, 25, "05-09"), po_rel(2, 1, 1, 3, None, due="05-01")])
    rows = stock_plans.surplus_purchase_releases(erp).collect()
    assert sorted((r.PONum, r.PORelNum, r.AllocatedQty, r.SurplusQty, r.SurplusValue) for r in rows) == [
        (1, 2, 5, 20, 20), (2, 1, 0, 3, 3)]


def test_stock_cover_of_a_component_whose_history_ended_a_year_ago(spark):
    heads = [job(f"J{m:02d}", created=f"2018-{m:02d}-15", closed=True) for m in range(1, 11)]
    lines = [mtl(f"J{m:02d}", 10, "WIDGET-1", 5) for m in range(1, 11)] + [mtl("J01", 20, "SELDOM-1", 5)]
    erp = make_erp(spark, heads, lines, [stock("WIDGET-1", 12)])
    rows = sorted(stock_plans.forecast_stock_cover(erp, dt.date(2019, 7, 20)).collect())
    assert [r.Month for r in rows] == [dt.date(2019 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(7, 19)]
    assert [(r.PartNum, r.AvailableQty) for r in rows] == [("WIDGET-1", 12)] * 12
    assert [r.BalanceQty for r in rows] == pytest.approx([12 - 5 * n for n in range(1, 13)], rel=0.01)


def test_faulty_rows_are_counted_and_kept(spark, tmp_path):
    heads = [job("J1", part=None, job_type=None, prod=None), job("J1", part=None, job_type=None, prod=None), job("J2")]
    lines = [mtl("J9", 10, None, None, cost=None), mtl("J2", 10, "BOLT-01", 0)]
    tables = {"job_head": heads, "job_mtl": lines, "part_qty": [stock("BOLT-01", None), stock("", 0)],
              "po_detail": [po_line(1, 1, None)], "po_rel": [po_rel(1, 1, 1, None, None), po_rel(7, 1, 1, 5, "05-01")],
              "supplier_offer": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, erp_source.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.check_planning_data(spark, str(tmp_path)).collect()
    assert {(r.TableName, r.Issue): r.BadRows for r in found} == dict.fromkeys([
        ("job_head", "NO_PART"), ("job_head", "NO_TYPE"), ("job_head", "NO_QUANTITY"), ("job_mtl", "NO_JOB"),
        ("job_mtl", "NO_PART"), ("job_mtl", "NO_QUANTITY"), ("job_mtl", "NO_COST"), ("part_qty", "NO_QUANTITY"),
        ("po_detail", "NO_PART"), ("po_rel", "NO_LINE"), ("po_rel", "NO_QUANTITY"), ("po_rel", "NO_DATE")], 1)
    kept = spark.read.parquet(snapshots.current_path(
        spark, jobs.output_root(spark, str(tmp_path), jobs.FAULTY_ROWS), "job_mtl")).collect()
    assert {(r.JobNum, r.MtlSeq, r.Issue) for r in kept} == {
        ("J9", 10, issue) for issue in ("NO_JOB", "NO_PART", "NO_QUANTITY", "NO_COST")}
    assert set(audit.bad_rows(erp_source.load_erp(spark, str(tmp_path)))) == set(tables) - {"supplier_offer"}
