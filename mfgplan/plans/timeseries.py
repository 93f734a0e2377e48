"""Demand series for forecasting: validation, Sunday grids and future forecast dates.

Series are small (at most one point per calendar day or month), so per-series windows are bounded by
the calendar and never by data volume; the number of series is what grows, and every step below is a
per-row or per-series operation that spreads across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mfgplan.functions.columns import QTY_SUM, first_of_month
from mfgplan.operators.checks import require_columns, validate_monthly_demand
from mfgplan.sources.snapshots import CSV_TEXT

SERIES_KEYS = ["PartNum", "RevisionNum", "MtlPartNum"]
MIN_POINTS = 10   # a series needs this many points (months, or Sunday grid points) to be forecast
HORIZON = 12      # periods forecast ahead

# The demand history file as written: part numbers are text, never numbers.
DEMAND_HISTORY_SCHEMA = T.StructType([
    T.StructField("PartNum", T.StringType()),
    T.StructField("RevisionNum", T.StringType()),
    T.StructField("MtlPartNum", T.StringType()),
    T.StructField("EstUnitCost", T.DecimalType(18, 4)),
    T.StructField("ReqDueDate", T.DateType()),
    T.StructField("TotalRemainingQty", T.DecimalType(38, 4)),
    T.StructField("TotalRequiredQty", T.DecimalType(38, 4)),
    T.StructField("TotalOnHandQty", T.DecimalType(38, 4)),
    T.StructField("TotalRelQty", T.DecimalType(38, 4)),
    T.StructField("DemandLeadTime", T.IntegerType()),
])

WEEKLY_REQUIRED = ["ReqDueDate", "TotalRemainingQty", "PartNum", "RevisionNum", "MtlPartNum"]


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a headed CSV by column name: every column as text first, then the declared columns cast to
    their types. Columns the file has beyond the schema are kept as text."""
    header = spark.read.options(**CSV_TEXT).csv(path).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.schema(text).options(**CSV_TEXT).option("enforceSchema", False).csv(path)
    declared = {f.name: f.dataType for f in schema.fields}
    return raw.select(*[F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c) for c in header])


def read_demand_history(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, DEMAND_HISTORY_SCHEMA)


def monthly_demand_series(monthly: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Validated monthly series per product with month-start dates, for products with enough months.

    Fails on empty input, all-null demand or a month that cannot be formed.
    """
    validate_monthly_demand(monthly)
    per_product = Window.partitionBy("ProductID")
    return (monthly.withColumn("_points", F.count(F.lit(1)).over(per_product))
            .filter(F.col("_points") >= min_points)
            .select("ProductID", first_of_month("Year", "Month").alias("ds"),
                    F.col("Demand").cast(T.DoubleType()).alias("y"), "UnitCost"))


def monthly_forecast_dates(series: DataFrame, keys: list[str] | None = None, periods: int = HORIZON) -> DataFrame:
    """The ``periods`` month ends from the end of each series' last month on."""
    keys = keys or ["ProductID"]
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("_i"))
    return steps.select(*keys, F.last_day(F.add_months("_last", F.col("_i"))).alias("ForecastDate"))


def weekly_remaining_series(history: DataFrame) -> DataFrame:
    """Remaining quantity per series and due date from the demand history file's rows."""
    require_columns(history, WEEKLY_REQUIRED)
    present = history.dropna(subset=WEEKLY_REQUIRED)
    return present.groupBy(*SERIES_KEYS, F.col("ReqDueDate").alias("ds")).agg(
        F.sum("TotalRemainingQty").cast(QTY_SUM).alias("y"))


def weekly_demand_grid(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each series sampled on Sundays, each Sunday taking the latest observation on or before it.

    An observation on day d covers the Sundays from d up to the day before the next observation; the
    last observation covers only its own day. Values overtaken within a week are therefore lost.
    """
    keys = keys or SERIES_KEYS
    ordered = Window.partitionBy(*keys).orderBy("ds")
    spans = series.select(*keys, "ds", "y", F.lead("ds").over(ordered).alias("_next"))
    first_sunday = F.next_day(F.date_sub("ds", 1), "Sun")
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("ds"))
    covered = spans.select(*keys, "y", first_sunday.alias("_from"), last_day.alias("_to")).filter(
        F.col("_from") <= F.col("_to"))
    return covered.select(*keys, F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 7 DAYS"))).alias("ds"),
                          "y").select(*keys, "ds", "y")


def weekly_forecast_dates(grid: DataFrame, keys: list[str] | None = None, min_points: int = MIN_POINTS,
                          periods: int = HORIZON) -> DataFrame:
    """The ``periods`` Sundays after the last grid date of each series with enough grid points."""
    keys = keys or SERIES_KEYS
    last = grid.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max("ds").alias("_last")).filter(
        F.col("_n") >= min_points)
    return last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i")).select(
        *keys, F.date_add("_last", F.col("_i") * 7).alias("ForecastDate"))
