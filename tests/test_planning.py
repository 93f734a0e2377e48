from decimal import Decimal

from erp_rows import d, job, make_erp, mtl, po_line, po_rel, shop_case, stock

from mfgplan.plans import planning


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_shortage_report_counts_stock_once_per_release_and_every_bucket(spark):
    report = planning.material_shortages(shop_case(spark))
    got = [(r.JobNum, r.MtlSeq, r.PromiseDt, r.RequiredQty, r.AvailableQty, r.ShortQty) for r in report.collect()]
    assert got == [
        ("J1", 10, d("03-01"), Decimal("90"), Decimal("55"), Decimal("35")),
        ("J1", 10, d("03-15"), Decimal("90"), Decimal("70"), Decimal("20")),
        ("J1", 20, d("03-02"), Decimal("50"), Decimal("25"), Decimal("25")),
        ("J1", 30, d("03-08"), Decimal("8"), Decimal("0"), Decimal("8")),
    ]
    assert report.columns == ["JobNum", "PartNum", "RevisionNum", "ReqDueDate", "RemainingQty", "MtlSeq",
                              "MtlPartNum", "ReqDate", "PromiseDt", "RequiredQty", "AvailableQty", "ShortQty"]


def test_shortage_report_ignores_repeats_and_rows_outside_open_work(spark):
    extra_jobs = [job("J1", prod=10, done=4, due="03-10"),          # exact repeat of J1
                  job("J4", job_type="mfg"),                        # not a manufacturing job as typed
                  job("J5", held=True), job("J6", released=False), job("J7", prod=5, done=5)]
    extra_lines = [mtl("J1", 10, "BOLT-01", 100, issued=10),        # exact repeat of a line
                   mtl("J4", 10, "BOLT-01", 500), mtl("J5", 10, "BOLT-01", 500), mtl("J6", 10, "BOLT-01", 500),
                   mtl("J7", 10, "BOLT-01", 500), mtl("J99", 10, "BOLT-01", 500),  # J99 has no header
                   mtl("J2", 20, "WASHER", 4, issued=4)]            # nothing outstanding
    extra_stock = [stock("BOLT-01", 20, "A-01"), stock("BOLT-01", None, "A-03")]  # repeat and a null
    report = planning.material_shortages(shop_case(spark, extra_jobs, extra_lines, extra_stock))
    assert rows(report, "JobNum", "MtlSeq", "ShortQty") == [
        ("J1", 10, Decimal("20")), ("J1", 10, Decimal("35")), ("J1", 20, Decimal("25")), ("J1", 30, Decimal("8"))]


def test_null_component_gets_no_supply(spark):
    erp = shop_case(spark, extra_lines=[mtl("J2", 30, None, 6)])
    report = planning.material_shortages(erp).filter("MtlPartNum IS NULL")
    assert rows(report, "JobNum", "AvailableQty", "ShortQty") == [("J2", Decimal("0"), Decimal("6"))]


def test_open_demand_summary_admits_closed_jobs_and_repeats_lines_per_bucket(spark):
    summary = planning.open_demand_summary(shop_case(spark))
    got = rows(summary, "MtlPartNum", "ReqDueDate", "TotalRemainingQty", "TotalRequiredQty", "TotalOnHandQty",
               "TotalRelQty", "DemandLeadTime")
    assert got == [
        ("BOLT-01", d("03-10"), Decimal("12"), Decimal("180"), Decimal("60"), Decimal("65"), 0),
        ("BOLT-01", d("03-20"), Decimal("10"), Decimal("80"), Decimal("60"), Decimal("65"), 0),
        ("GEAR-01", d("03-10"), Decimal("6"), Decimal("50"), Decimal("20"), Decimal("5"), 0),
        ("SEAL-01", d("03-10"), Decimal("11"), Decimal("11"), Decimal("0"), Decimal("0"), 0),
    ]
    assert [r.ReqDueDate for r in summary.collect()] == sorted(r.ReqDueDate for r in summary.collect())


def test_demand_history_keeps_closed_held_and_negative_lines(spark):
    erp = shop_case(spark, extra_jobs=[job("J8", held=True, prod=3, done=5, due="04-01")],
                    extra_lines=[mtl("J8", 10, "SEAL-01", 2, issued=5, cost=7)])
    history = planning.demand_history(erp).filter("ReqDueDate = DATE'2024-04-01'")
    assert rows(history, "MtlPartNum", "EstUnitCost", "TotalRemainingQty", "TotalRequiredQty") == [
        ("SEAL-01", Decimal("7"), Decimal("-2"), Decimal("-3"))]


def test_trailing_years_bound_is_inclusive(spark):
    import datetime as dt

    erp = make_erp(spark, [job("A", due="2014-07-01"), job("B", due="2014-06-30"), job("C", due=None)],
                   [mtl("A", 10, "BOLT-01", 1), mtl("B", 10, "BOLT-01", 1), mtl("C", 10, "BOLT-01", 1)])
    got = planning.open_demand_trailing_years(erp, dt.date(2019, 7, 1))
    assert [r.ReqDueDate for r in got.collect()] == [dt.date(2014, 7, 1)]


def test_moving_windows_count_rows_per_assembly(spark):
    jobs = [job(f"J{i}", part="ASM-01", due=f"03-{i + 1:02d}", prod=i + 1) for i in range(9)]
    jobs.append(job("K1", part=None, due="03-01", prod=4))
    lines = [mtl(j[1], 10, "BOLT-01", 1) for j in jobs]
    erp = make_erp(spark, jobs, lines)
    avg = {(r.PartNum, r.ReqDueDate): r.MovingAvg_7Days for r in planning.remaining_moving_avg(erp, 7).collect()}
    total = {(r.PartNum, r.ReqDueDate): r.MovingSum_30Days for r in planning.remaining_moving_sum(erp, 30).collect()}
    assert avg[("ASM-01", d("03-01"))] == 1.0
    assert avg[("ASM-01", d("03-09"))] == sum(range(3, 10)) / 7
    assert total[("ASM-01", d("03-09"))] == Decimal(sum(range(1, 10)))
    assert avg[(None, d("03-01"))] == 4.0


def test_supply_sources(spark):
    erp = shop_case(spark, extra_stock=[stock("BOLT-01", 20, "A-01"), stock("BOLT-01", 5, "A-01")])
    on_hand = {r.PartNum: (r.OnHandQty, r.Bins) for r in planning.stock_on_hand(erp).collect()}
    assert on_hand["BOLT-01"] == (Decimal("35"), 2)   # the repeat counts once, a second row for A-01 counts
    erp = make_erp(spark, [job("J1")], [], [], [po_line(1, 1, "X"), po_line(2, 1, "Y", open_line=False)],
                   [po_rel(1, 1, 1, 5, "03-01"), po_rel(1, 1, 2, 6, "03-02", open_rel=False),
                    po_rel(2, 1, 1, 7, "03-03")])
    assert rows(planning.open_po_supply(erp), "PONum", "PORelNum", "PartNum") == [(1, 1, "X")]
    assert rows(planning.ongoing_job_supply(shop_case(spark)), "JobNum", "RemainingQty") == [
        ("J1", Decimal("6")), ("J2", Decimal("5"))]


def test_short_lines_give_the_smallest_and_largest_shortage(spark):
    erp = shop_case(spark)
    report = planning.material_shortages(erp).groupBy("JobNum", "MtlSeq").agg({"ShortQty": "min", "*": "count"})
    lines = planning.short_material_lines(erp)
    assert rows(lines, "JobNum", "MtlSeq", "ShortBuckets", "MinShortQty") == rows(
        report, "JobNum", "MtlSeq", "count(1)", "min(ShortQty)")
    assert rows(lines.filter("JobNum = 'J1' and MtlSeq = 10"), "Buckets", "MinShortQty", "MaxShortQty") == [
        (2, Decimal("20"), Decimal("35"))]
