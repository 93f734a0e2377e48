import datetime as dt
from decimal import Decimal

from erp_rows import job, make_erp, mtl

from mfgplan.plans import demand


def test_monthly_cost_is_the_mean_of_status_means(spark):
    jobs = [job("J1", prod=1, created="2024-02-03"), job("J2", prod=2, created="2024-02-10"),
            job("J3", prod=3, created="2024-02-20", completed="2024-03-01", closed=True),
            job("J4", prod=0, created="2024-02-20"), job("J5", job_type="SRV", created="2024-02-20")]
    lines = [mtl("J1", 10, "COMP-001", 1, cost=10), mtl("J2", 10, "COMP-001", 1, cost=20),
             mtl("J3", 10, "COMP-001", 1, cost=40), mtl("J3", 20, "K03A1   ", 1, cost=40),
             mtl("J4", 10, "COMP-001", 1, cost=99), mtl("J5", 10, "COMP-001", 1, cost=99)]
    erp = make_erp(spark, jobs, lines)
    got = demand.monthly_demand(erp).collect()
    assert [(r.ProductID, r.Year, r.Month, r.Demand, r.UnitCost) for r in got] == [
        ("COMP-001", 2024, 2, Decimal("6"), 27.5)]


def test_lead_time_mean_truncates_toward_zero(spark):
    jobs = [job("J1", created="2024-02-03"), job("J2", created="2024-02-10"),
            job("J3", created="2024-03-05"), job("J4", created="2024-03-02")]
    erp = make_erp(spark, jobs, [mtl(j[1], 10, "COMP-001", 1) for j in jobs])
    got = {(r.Month, r.JobStatus): r.AvgLeadTime
           for r in demand.monthly_demand_by_status(erp, dt.date(2024, 3, 1)).collect()}
    assert got == {(2, "Open"): 23, (3, "Open"): -2}   # (27 + 20) / 2 and (-4 - 1) / 2


def test_job_number_join_mixes_companies(spark):
    jobs = [job("J1", company="C1", prod=2), job("J1", company="C2", prod=3)]
    erp = make_erp(spark, jobs, [mtl("J1", 10, "COMP-001", 1, company="C1")])
    assert demand.monthly_demand(erp).first().Demand == Decimal("5")


def test_samples_split_on_the_cutoff_with_a_fixed_completion_for_open_jobs(spark):
    jobs = [job("J1", created="2017-12-31", completed="2018-01-10", closed=True),
            job("J2", created="2018-01-01"), job("J3", created="2018-04-01"), job("J4", created=None)]
    erp = make_erp(spark, jobs, [mtl(j[1], 10, "COMP-001", 1) for j in jobs])
    train = demand.job_samples(erp, True).collect()
    score = sorted(demand.job_samples(erp, False).collect(), key=lambda r: r.CreateDate)
    assert [(r.LeadTime, r.JobStatus) for r in train] == [(10, "Closed")]
    assert [(r.CompletionDate, r.LeadTime, r.JobStatus) for r in score] == [
        (dt.date(2018, 3, 1), 59, "Open"), (dt.date(2018, 3, 1), -31, "Open")]


def test_trend_counts_missing_months_as_zero(spark):
    months = [(2023, 1, 10), (2023, 2, 20), (2023, 5, 30), (2024, 1, 40)]
    jobs = [job(f"J{i}", prod=q, created=f"{y}-{m:02d}-15") for i, (y, m, q) in enumerate(months)]
    erp = make_erp(spark, jobs, [mtl(j[1], 10, "COMP-001", 1) for j in jobs])
    got = {(r.Year, r.Month): r for r in demand.demand_trend(erp).collect()}
    assert got[(2023, 2)].PrevMonthDemand == Decimal("10") and got[(2023, 5)].PrevMonthDemand == Decimal("0")
    assert got[(2023, 5)].Avg3Months == 10.0 and got[(2023, 2)].Avg3Months == 10.0
    assert got[(2024, 1)].Avg12Months == (20 + 30 + 40) / 12
    assert got[(2024, 1)].YoYChange == Decimal("30") and got[(2023, 1)].YoYChange == Decimal("10")


def test_sample_limit_takes_the_first_samples_in_creation_order(spark):
    jobs = [job(f"J{i}", created=f"2017-0{i}-01") for i in range(1, 6)]
    erp = make_erp(spark, jobs, [mtl(j[1], 10, "COMP-001", 1) for j in jobs])
    got = [r.CreateDate for r in demand.job_samples(erp, True, limit=2).collect()]
    assert got == [dt.date(2017, 1, 1), dt.date(2017, 2, 1)]
