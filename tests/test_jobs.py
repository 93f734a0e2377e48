"""Whole jobs over one small extract with results worked out by hand. All rows are made up for the tests.

Thirteen open jobs each make 10 of ASM-01 and need 5 WIDGET-1 at a cost of 2. One was created in each month of
2017 and one in February 2018; they are due on successive Sundays from 2018-01-07. 15 widgets are in stock.
"""

import datetime as dt
from decimal import Decimal

import pytest
from erp_rows import job, mtl, offer, stock

from mfgplan import jobs
from mfgplan.sources import erp

SUNDAYS = [dt.date(2018, 1, 7) + dt.timedelta(days=7 * i) for i in range(25)]


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    created = [f"2017-{m:02d}-05" for m in range(1, 13)] + ["2018-02-05"]
    heads = [job(f"J{i:02d}", due=str(SUNDAYS[i]), created=c) for i, c in enumerate(created)]
    lines = [mtl(f"J{i:02d}", 10, "WIDGET-1", 5, cost=2) for i in range(13)]
    runs = [("Alpha", "RF", "Pass", f"1/{day}/2018 3:00:00 PM", f"1/{day}/2018 3:10:00 PM") for day in range(1, 21)]
    tables = {"job_head": heads, "job_mtl": lines, "part_qty": [stock("WIDGET-1", 15)], "po_detail": [], "po_rel": [],
              "supplier_offer": [offer("WIDGET-1", 20001, 3, 0.1, 7)], "test_runs": runs}
    folder = str(tmp_path_factory.mktemp("extract"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, erp.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_planning_run_drafts_orders_for_what_stock_leaves_open(spark, extract):
    orders = jobs.purchase_planning_run(spark, extract).collect()
    assert [(r.PartNum, r.OrderQty, r.NeedBy, r.VendorNum, r.OrderValue) for r in orders] == [
        ("WIDGET-1", Decimal(50), SUNDAYS[3], 20001, Decimal(150))]


def test_monthly_forecasts_of_steady_demand(spark, extract):
    forecast = jobs.forecast_monthly_demand(spark, extract).collect()
    assert len(forecast) == 13 + 12 and {(r.ProductID, r.PredictedDemand, r.UnitCost) for r in forecast} == {
        ("WIDGET-1", 10.0, 2.0)}
    assert max(r.ForecastDate for r in forecast) == dt.date(2019, 1, 31)
    assert sorted(jobs.publish_monthly_forecast(spark, extract).collect()) == sorted(forecast)
    assert [tuple(r) for r in jobs.forecast_purchase_budget(spark, extract).collect()] == [
        ("WIDGET-1", 120.0, 2.0, 240.0)]


def test_weekly_forecasts_are_published_from_the_current_file(spark, extract):
    status = jobs.weekly_series_status(spark, extract).collect()
    assert [tuple(r) for r in status] == [("ASM-01", "A", "WIDGET-1", 13, "forecast", None)]
    first = jobs.weekly_forecast_refresh(spark, extract).collect()
    assert sorted((r.ForecastDate, r.ForecastRemainingQty) for r in first) == [(day, 10.0) for day in SUNDAYS[13:]]
    again = jobs.publish_demand_forecasts(spark, extract).collect()
    assert len(again) == 12 and again[0].AsOfDate > first[0].AsOfDate


def test_quantity_model_from_training_to_predictions(spark, extract):
    predicted = jobs.predict_quantity(spark, extract).collect()
    assert [(r.ProductID, r.CreateDate, r.PredictedQuantity) for r in predicted] == [
        ("WIDGET-1", dt.date(2018, 2, 5), 10.0)]
    assert [tuple(r) for r in jobs.quantity_model_report(spark, extract).collect()] == [(0.0, 0.0, 0.0, 10.0, 0.0)]
    assert jobs.quantity_model_refresh(spark, extract).collect() == predicted


def test_duration_model_refresh_scores_what_was_seen(spark, extract):
    assert [tuple(r) for r in jobs.duration_model_refresh(spark, extract).collect()] == [
        ("Alpha", "RF", "Pass", 2018, 1, 1, 10.0)]
