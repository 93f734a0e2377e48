import datetime as dt
from decimal import Decimal

import pytest
from erp_rows import d

from mfgplan.plans import timeseries

SERIES = "PartNum string, RevisionNum string, MtlPartNum string, ds date, y decimal(38,4)"


def series(spark, points):
    return spark.createDataFrame([("ASM", "A", "BOLT", d(day), Decimal(v)) for day, v in points], SERIES)


def test_sunday_grid_carries_the_latest_value_and_loses_overtaken_ones(spark):
    grid = timeseries.weekly_demand_grid(series(spark, [("01-03", 10), ("01-05", 20), ("01-14", 5),
                                                         ("01-23", 7), ("01-30", 99)]))
    assert [(r.ds, r.y) for r in grid.orderBy("ds").collect()] == [
        (d("01-07"), Decimal("20")), (d("01-14"), Decimal("5")), (d("01-21"), Decimal("5")),
        (d("01-28"), Decimal("7"))]
    assert timeseries.weekly_forecast_dates(grid).count() == 0  # four grid points are too few


def test_two_observations_nine_weeks_apart_give_ten_points_and_twelve_dates(spark):
    grid = timeseries.weekly_demand_grid(series(spark, [("01-07", 3), ("03-10", 4)]))
    assert grid.count() == 10
    dates = [r.ForecastDate for r in timeseries.weekly_forecast_dates(grid).orderBy("ForecastDate").collect()]
    assert dates[0] == d("03-17") and dates[-1] == d("06-02") and len(dates) == 12


def test_series_without_a_sunday_has_no_grid(spark):
    assert timeseries.weekly_demand_grid(series(spark, [("01-02", 1), ("01-04", 2)])).count() == 0


def test_monthly_forecast_dates_start_at_the_end_of_the_last_month(spark):
    df = spark.createDataFrame([("P1", dt.date(2024, 1, 1))], "ProductID string, ds date")
    dates = [r.ForecastDate for r in timeseries.monthly_forecast_dates(df).orderBy("ForecastDate").collect()]
    assert dates[:3] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert dates[-1] == dt.date(2024, 12, 31) and len(dates) == 12


MONTHLY = "ProductID string, Year int, Month int, Demand decimal(38,4), UnitCost double"


def test_monthly_series_keep_products_with_ten_months_and_gaps(spark):
    rows = [("LONG-01", 2020, m, Decimal(m), 1.0) for m in range(1, 11)] + [("LONG-01", 2021, 6, Decimal(1), None)]
    rows += [("SHORT-1", 2020, m, Decimal(1), 1.0) for m in range(1, 10)]
    got = timeseries.monthly_demand_series(spark.createDataFrame(rows, MONTHLY))
    assert {r.ProductID for r in got.collect()} == {"LONG-01"}
    assert got.filter("ds = DATE'2021-06-01'").count() == 1 and got.count() == 11


@pytest.mark.parametrize("rows, message", [
    ([], "No monthly demand"),
    ([("P-00001", 2020, 1, None, None)], "All demand"),
    ([("P-00001", None, 1, Decimal(1), None)], "Date conversion"),
])
def test_monthly_series_validation(spark, rows, message):
    with pytest.raises(ValueError, match=message):
        timeseries.monthly_demand_series(spark.createDataFrame(rows, MONTHLY))


def test_weekly_series_needs_its_columns(spark):
    df = spark.createDataFrame([("A", "B")], "PartNum string, RevisionNum string")
    with pytest.raises(ValueError, match="MtlPartNum, ReqDueDate, TotalRemainingQty"):
        timeseries.weekly_remaining_series(df)
