import pytest

from mfgplan.plans import quality
from mfgplan.sources.erp import TEST_RUNS


def runs(spark, rows):
    return quality.prepare_test_runs(spark.createDataFrame(rows, TEST_RUNS))


def test_durations_and_periods(spark):
    prepared = runs(spark, [
        ("Kestrel 2", "RF", "Pass", "1/5/2024 3:04:05 PM", "1/5/2024 3:05:35 PM"),
        ("Kestrel 2", "RF", "pass", "03/31/2024 11:50:00 PM", "04/01/2024 12:10:00 AM"),
        ("Pelion", "Thermal", None, "4/2/2024 9:00:00 AM", None),
        ("Pelion", "Thermal", "FAIL", "4/2/2024 12:00:00 AM", "4/1/2024 11:00:00 PM"),
        ("Pelion", "Thermal", "Pass", "", "4/1/2024 11:00:00 PM"),
    ]).collect()
    assert [(r.TestDuration_Minutes, r.Year, r.Month, r.Quarter) for r in prepared] == [
        (1.5, 2024, 1, 1), (20.0, 2024, 3, 1), (None, 2024, 4, 2), (-60.0, 2024, 4, 2), (None, None, None, None)]
    assert [r.Result for r in prepared] == ["Pass", "pass", None, "FAIL", "Pass"]


def test_distribution_counts_only_durations(spark):
    prepared = runs(spark, [
        ("A", "RF", "Pass", "1/5/2024 3:04:05 PM", "1/5/2024 3:05:35 PM"),
        ("A", "RF", "Pass", "03/31/2024 11:50:00 PM", "04/01/2024 12:10:00 AM"),
        ("A", "RF", "Pass", "4/2/2024 9:00:00 AM", ""),
    ])
    quarters = [(r.Year, r.Quarter, r.TotalTests, r.AvgDuration_Minutes, r.TotalDuration_Minutes)
                for r in quality.duration_distribution(prepared, "quarter").collect()]
    assert quarters == [(2024, 1, 2, 10.75, 21.5), (2024, 2, 0, None, 0.0)]
    months = quality.duration_distribution(prepared, "month").collect()
    assert [(r.Month, r.TotalTests) for r in months] == [(1, 1), (3, 1), (4, 0)]


def test_bad_time_text_stops_the_job(spark):
    # The second time is deliberately malformed for the test.
    prepared = runs(spark, [("A", "RF", "Pass", "1/5/2024 3:04:05 PM", "yesterday at noon")])
    with pytest.raises(Exception, match="yesterday at noon|CANNOT_PARSE"):
        prepared.collect()


def test_durations_ignore_the_session_time_zone(spark):
    rows = [("A", "RF", "Pass", "3/10/2024 1:30:00 AM", "3/10/2024 3:30:00 AM"),
            ("A", "RF", "Pass", "11/3/2024 1:30:00 AM", "11/3/2024 1:45:00 AM")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.TestDuration_Minutes for r in runs(spark, rows).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [120.0, 15.0]


def load(spark, times):
    rows = [("Kestrel 2", "RF", "Pass", start, end) for start, end in times]
    return {str(r.Date): (r.Runs, r.PeakRuns, r.BusyMinutes)
            for r in quality.test_bench_load(spark.createDataFrame(rows, TEST_RUNS)).collect()}


def test_bench_load_counts_tests_in_progress(spark):
    day = "1/5/2024 "
    assert load(spark, [(day + "10:00:00 AM", day + "11:00:00 AM"), (day + "10:30:00 AM", day + "12:00:00 PM"),
                        (day + "11:00:00 AM", day + "11:30:00 AM")]) == {"2024-01-05": (3, 2, 180.0)}


def test_bench_load_over_midnights_and_of_unusable_times(spark):
    over_two_midnights = ("1/5/2024 11:00:00 PM", "1/7/2024 12:00:30 AM")
    until_midnight = ("1/5/2024 11:30:00 PM", "1/6/2024 12:00:00 AM")
    left_out = [("1/9/2024 1:00:00 PM", "1/9/2024 1:00:00 PM"), (None, "1/9/2024 1:00:00 PM"), ("1/9/2024 1:00:00 PM", "")]
    assert load(spark, [over_two_midnights, until_midnight, until_midnight, *left_out]) == {
        "2024-01-05": (3, 3, 120.0), "2024-01-06": (1, 1, 1440.0), "2024-01-07": (1, 1, 0.5)}
