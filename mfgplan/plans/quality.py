"""Product-test analytics: parse the bench log and summarise test durations by period."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mfgplan.functions.columns import minutes_between, parse_test_time, second_of_day

PERIODS = {
    "year": ["Year"],
    "month": ["Year", "Month"],
    "quarter": ["Year", "Quarter"],
}


def prepare_test_runs(raw: DataFrame) -> DataFrame:
    """One row per logged test: duration in minutes and the year, month and quarter it started.

    Program, area and result pass through exactly as typed. Text that is not a bench time stops the job.
    """
    start = parse_test_time("StartTime", "StartTime")
    end = parse_test_time("EndTime", "EndTime")
    timed = raw.select("Program", "TestArea", "Result", start.alias("_start"), end.alias("_end"))
    return timed.select(
        "Program", "TestArea", "Result",
        minutes_between("_start", "_end").alias("TestDuration_Minutes"),
        F.year("_start").alias("Year"), F.month("_start").alias("Month"), F.quarter("_start").alias("Quarter"),
    )


def duration_totals(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean and sum of durations per period; a null duration is not counted."""
    present = reduce(operator.and_, [F.col(k).isNotNull() for k in keys])
    return (runs.filter(present)
            .groupBy(*keys)
            .agg(F.count("TestDuration_Minutes").alias("TotalTests"),
                 F.avg("TestDuration_Minutes").alias("AvgDuration_Minutes"),
                 F.coalesce(F.sum("TestDuration_Minutes"), F.lit(0.0)).cast(T.DoubleType())
                 .alias("TotalDuration_Minutes")))


def duration_distribution(runs: DataFrame, period: str) -> DataFrame:
    """Test counts and durations by ``period``: 'year', 'month' (year and month) or 'quarter'."""
    keys = PERIODS[period]
    return duration_totals(runs, keys).orderBy(*keys)


def test_bench_load(raw: DataFrame) -> DataFrame:
    """How many tests ran in each test area per day: in all, at most at once, and for how many minutes together.

    A test over midnight counts on each day it touches, with its minutes split. Tests without both times, or that end
    before they take any time, are left out. Starts and ends are summed per second first, so a day's sweep has at most
    as many steps as the day has seconds, however many tests ran.
    """
    start, end = F.col("_start"), F.col("_end")
    timed = raw.select("TestArea", parse_test_time("StartTime", "StartTime").alias("_start"),
                       parse_test_time("EndTime", "EndTime").alias("_end")).filter(end > start)
    last = F.to_date(end - F.expr("interval 1 second"))
    daily = timed.withColumn("Date", F.explode(F.sequence(F.to_date(start), last, F.expr("interval 1 day"))))
    from_second = F.when(F.to_date(start) == F.col("Date"), second_of_day(start)).otherwise(F.lit(0))
    to_second = F.when(F.to_date(end) == F.col("Date"), second_of_day(end)).otherwise(F.lit(86400))
    steps = daily.select("TestArea", "Date", F.inline(F.array(
        F.struct(from_second.alias("Second"), F.lit(1).alias("Change")),
        F.struct(to_second.alias("Second"), F.lit(-1).alias("Change")))))
    per_second = steps.groupBy("TestArea", "Date", "Second").agg(
        F.sum("Change").alias("Change"), F.count_if(F.col("Change") > 0).alias("Started"))
    at_once = F.sum("Change").over(Window.partitionBy("TestArea", "Date").orderBy("Second"))
    seconds = F.sum(-F.col("Change") * F.col("Second"))
    return per_second.withColumn("AtOnce", at_once).groupBy("TestArea", "Date").agg(
        F.sum("Started").alias("Runs"), F.max("AtOnce").alias("PeakRuns"), (seconds / 60.0).alias("BusyMinutes"))
