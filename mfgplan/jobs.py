"""Batch jobs over one extract folder.

Each job takes a Spark session and the folder holding the extract's Parquet tables, runs one report or
pipeline, writes the files or tables the pipeline keeps (under the warehouse folder, see
:mod:`mfgplan.session`), and returns the result as a DataFrame.

Run parameters come from Spark settings, so a scheduler can pass them with ``--conf``:

* ``spark.mfgplan.asOf``: the planning run date (``YYYY-MM-DD``); default 2019-07-01.
* ``spark.mfgplan.cutoff``: first creation date of the jobs the quantity model scores (training uses
  earlier jobs); default 2018-01-01.
* ``spark.mfgplan.openCompletion``: the date open jobs are taken to complete on in the model samples;
  default 2018-03-01.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mfgplan.plans import (allocation, audit, demand, explosion, forecasting, models, planning, quality, readiness,
                           stock, timeseries)
from mfgplan.session import dataset_space
from mfgplan.sources import snapshots
from mfgplan.sources.erp import Erp, load_erp, read_test_runs
from mfgplan.streaming import product_tests


# The planning run date where none is set.
RUN_DATE = dt.date(2019, 7, 1)


def _date_setting(spark: SparkSession, key: str, default: dt.date | None) -> dt.date | None:
    value = spark.conf.get(key, None)
    return dt.date.fromisoformat(value) if value else default


def run_date(spark: SparkSession) -> dt.date:
    """The planning run date: ``spark.mfgplan.asOf``, else ``RUN_DATE``."""
    return _date_setting(spark, "spark.mfgplan.asOf", RUN_DATE)


def training_cutoff(spark: SparkSession) -> dt.date:
    return _date_setting(spark, "spark.mfgplan.cutoff", demand.TRAINING_CUTOFF)


def open_completion(spark: SparkSession) -> dt.date:
    return _date_setting(spark, "spark.mfgplan.openCompletion", demand.OPEN_JOB_COMPLETION)


def output_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of one kept output of the jobs over ``data_dir``."""
    return f"{dataset_space(spark, data_dir)}/{name}"


# Supply sources and requirements

def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.stock_on_hand(load_erp(spark, data_dir))


def open_po_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.open_po_supply(load_erp(spark, data_dir))


def open_material_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.open_material_requirements(load_erp(spark, data_dir))


def ongoing_job_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.ongoing_job_supply(load_erp(spark, data_dir))


# Shortage report and demand summaries

def material_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's shortage report."""
    return planning.material_shortages(load_erp(spark, data_dir))


def short_material_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortage report with one row per short material line."""
    return planning.short_material_lines(load_erp(spark, data_dir))


def open_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.open_demand_summary(load_erp(spark, data_dir))


def open_demand_trailing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    erp = load_erp(spark, data_dir)
    return planning.open_demand_trailing_years(erp, run_date(spark))


def remaining_moving_avg_7(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.remaining_moving_avg(load_erp(spark, data_dir), 7)


def remaining_moving_sum_30(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.remaining_moving_sum(load_erp(spark, data_dir), 30)


DEMAND_HISTORY_FILE = "demand_history"


def demand_history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the demand history file the weekly forecast reads, and returns its rows."""
    history = planning.demand_history(load_erp(spark, data_dir))
    root = output_root(spark, data_dir, DEMAND_HISTORY_FILE)
    snapshots.replace_csv(history.select(*timeseries.DEMAND_HISTORY_SCHEMA.fieldNames()), root)
    return timeseries.read_demand_history(spark, snapshots.current_file(spark, root))


# Demand by month and model samples

def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.monthly_demand(load_erp(spark, data_dir))


def monthly_demand_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    erp = load_erp(spark, data_dir)
    return demand.monthly_demand_by_status(erp, run_date(spark))


def job_samples_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.job_samples(load_erp(spark, data_dir), True, training_cutoff(spark), open_completion(spark))


def job_samples_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.job_samples(load_erp(spark, data_dir), False, training_cutoff(spark), open_completion(spark))


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_trend(load_erp(spark, data_dir))


# Allocation and purchasing

def allocate_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.allocate_supply(load_erp(spark, data_dir))


def late_supply_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.late_supply_allocations(allocation.allocate_supply(load_erp(spark, data_dir)))


def components_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.components_to_order(allocation.plan_supply(load_erp(spark, data_dir)))


def purchase_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.purchase_targets(allocation.plan_supply(load_erp(spark, data_dir)))


def propose_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    erp = load_erp(spark, data_dir)
    plan = allocation.plan_supply(erp)
    return allocation.propose_purchase_orders(allocation.components_to_order(plan), erp.offers)


PLANNING_RUN = "purchase_planning"


def purchase_planning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocates supply, lists what to order, prices it and drafts orders, keeping all four as tables of
    one run that replace the previous run's four together. Returns the draft purchase orders."""
    erp = load_erp(spark, data_dir)
    plan = allocation.plan_supply(erp)
    to_order = allocation.components_to_order(plan)
    outputs = {
        "allocations": plan.allocations,
        "components_to_order": to_order,
        "purchase_targets": allocation.purchase_targets(plan),
        "purchase_orders": allocation.propose_purchase_orders(to_order, erp.offers),
    }
    root = output_root(spark, data_dir, PLANNING_RUN)
    snapshots.write_run(spark, root, {name: snapshots.parquet_writer(df) for name, df in outputs.items()})
    return spark.read.parquet(snapshots.current_path(spark, root, "purchase_orders"))


# Product tests

def prepare_test_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.prepare_test_runs(read_test_runs(spark, data_dir))


def _distribution(spark: SparkSession, data_dir: str, period: str, runs: DataFrame | None = None) -> DataFrame:
    runs = runs or quality.prepare_test_runs(read_test_runs(spark, data_dir))
    dist = quality.duration_distribution(runs, period)
    root = output_root(spark, data_dir, f"test_duration_by_{period}")
    snapshots.replace_csv(dist, root)
    return spark.read.schema(dist.schema).options(**snapshots.CSV_TEXT).csv(snapshots.current_file(spark, root))


def test_duration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distribution(spark, data_dir, "year")


def test_duration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distribution(spark, data_dir, "month")


def test_duration_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distribution(spark, data_dir, "quarter")


# Demand series for forecasting

def monthly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:

    return timeseries.monthly_demand_series(demand.monthly_demand(load_erp(spark, data_dir)))


def monthly_forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:

    series = timeseries.monthly_demand_series(demand.monthly_demand(load_erp(spark, data_dir)))
    return timeseries.monthly_forecast_dates(series)


def _weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the demand history file, then reads the series back from it as the weekly forecast does."""
    return timeseries.weekly_remaining_series(demand_history_extract(spark, data_dir))


def weekly_remaining_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weekly_series(spark, data_dir)


def weekly_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:

    return timeseries.weekly_demand_grid(_weekly_series(spark, data_dir))


def weekly_forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:

    return timeseries.weekly_forecast_dates(timeseries.weekly_demand_grid(_weekly_series(spark, data_dir)))


# Forecasts

DEMAND_FORECAST_FILE = "demand_forecast"
FORECAST_RESULT_FILE = "forecast_result"
FORECAST_TABLE = "tables/DemandForecasts"
MONTHLY_FORECAST_TABLE = "tables/DemandForecast"


def _monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:

    series = timeseries.monthly_demand_series(demand.monthly_demand(load_erp(spark, data_dir)))
    return forecasting.forecast_monthly(series)


def forecast_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand forecast per component, written as the demand forecast file."""
    forecast = _monthly_forecast(spark, data_dir).select(*forecasting.MONTHLY_FORECAST.fieldNames())
    root = output_root(spark, data_dir, DEMAND_FORECAST_FILE)
    snapshots.replace_csv(forecast, root)
    return timeseries.read_headed_csv(spark, snapshots.current_file(spark, root), forecasting.MONTHLY_FORECAST)


def publish_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the monthly forecast table itself with the current forecast."""
    forecast = _monthly_forecast(spark, data_dir).select(*forecasting.MONTHLY_FORECAST.fieldNames())
    return forecasting.replace_table(forecast, output_root(spark, data_dir, MONTHLY_FORECAST_TABLE))


def forecast_purchase_budget(spark: SparkSession, data_dir: str) -> DataFrame:

    return forecasting.purchase_budget(_monthly_forecast(spark, data_dir))


def _weekly_fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Series, grid and raw fits of the weekly forecast, read from a freshly written demand history file."""

    series = _weekly_series(spark, data_dir)
    grid = forecasting.checkpointed(timeseries.weekly_demand_grid(series))
    return series, grid, forecasting.forecast_weekly(grid)


def forecast_weekly_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-week forecast per series, written as the forecast result file."""
    _, _, fitted = _weekly_fit(spark, data_dir)
    root = output_root(spark, data_dir, FORECAST_RESULT_FILE)
    snapshots.replace_csv(forecasting.weekly_forecast_rows(fitted), root)
    return forecasting.read_weekly_forecast(spark, snapshots.current_file(spark, root))


def weekly_series_status(spark: SparkSession, data_dir: str) -> DataFrame:

    series, grid, fitted = _weekly_fit(spark, data_dir)
    return forecasting.weekly_series_status(series, grid, fitted)


def _publish_forecast_file(spark: SparkSession, data_dir: str) -> DataFrame:
    result = forecasting.read_weekly_forecast(
        spark, snapshots.current_file(spark, output_root(spark, data_dir, FORECAST_RESULT_FILE)))
    table = output_root(spark, data_dir, FORECAST_TABLE)
    forecasting.publish_forecasts(result, table)
    return forecasting.read_forecast_table(spark, table)


def publish_demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the forecast result file (made first if there is none yet) to the forecast table; returns the
    table's rows."""
    if snapshots.current_commit(spark, output_root(spark, data_dir, FORECAST_RESULT_FILE)) is None:
        forecast_weekly_remaining(spark, data_dir)
    return _publish_forecast_file(spark, data_dir)


def weekly_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand history extract, weekly forecast and publish, in that order, each stage reading the
    committed output of the one before. A rerun starts again from the extract."""
    forecast_weekly_remaining(spark, data_dir)
    return _publish_forecast_file(spark, data_dir)


# Job-quantity model

QUANTITY_MODEL = "models/job_quantity"
QUANTITY_PREDICTIONS = "predicted_quantity"


def _train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.job_samples(load_erp(spark, data_dir), True, training_cutoff(spark), open_completion(spark))


def fit_quantity_encoders(spark: SparkSession, data_dir: str) -> DataFrame:

    samples = _train_samples(spark, data_dir)
    return models.label_codes(models.quantity_preparation().fit(samples))


def quantity_features(spark: SparkSession, data_dir: str) -> DataFrame:

    samples = _train_samples(spark, data_dir)
    return models.quantity_features(samples, models.quantity_preparation().fit(samples))


def _train_and_save_quantity(spark: SparkSession, data_dir: str):

    training = models.train_quantity_model(_train_samples(spark, data_dir))
    models.save_model(training, output_root(spark, data_dir, QUANTITY_MODEL))
    return training


def train_quantity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the job-quantity forest; returns its hold-out errors."""
    return _train_and_save_quantity(spark, data_dir).metrics(spark).drop("MeanTrainLabel")


def quantity_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out errors of the saved model (trained first if none is saved yet)."""
    root = output_root(spark, data_dir, QUANTITY_MODEL)
    if snapshots.current_commit(spark, root) is None:
        _train_and_save_quantity(spark, data_dir)
    return models.error_report(models.load_metrics(root))


def _score_quantity(spark: SparkSession, data_dir: str) -> DataFrame:

    model = models.load_model(output_root(spark, data_dir, QUANTITY_MODEL))
    samples = demand.job_samples(load_erp(spark, data_dir), False, training_cutoff(spark), open_completion(spark))
    scored = models.predict_quantity(model, samples)
    root = output_root(spark, data_dir, QUANTITY_PREDICTIONS)
    snapshots.replace_csv(scored, root)
    return timeseries.read_headed_csv(spark, snapshots.current_file(spark, root), scored.schema)


def predict_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores jobs from the cutoff with the saved model (trained first if none is saved yet)."""
    try:
        models.load_model(output_root(spark, data_dir, QUANTITY_MODEL))
    except FileNotFoundError:
        _train_and_save_quantity(spark, data_dir)
    return _score_quantity(spark, data_dir)


def quantity_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds samples, trains and saves, reloads the saved model and scores newer jobs."""
    _train_and_save_quantity(spark, data_dir)
    return _score_quantity(spark, data_dir)


# Test-duration model

DURATION_MODEL = "models/test_duration"


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.prepare_test_runs(read_test_runs(spark, data_dir))


def fit_duration_encoders(spark: SparkSession, data_dir: str) -> DataFrame:

    runs = _runs(spark, data_dir)
    return models.label_codes(models.duration_preparation().fit(runs), runs)


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:

    runs = _runs(spark, data_dir)
    return models.duration_features(runs, models.duration_preparation().fit(runs))


def _train_and_save_duration(spark: SparkSession, data_dir: str, runs: DataFrame | None = None):

    training = models.train_duration_model(runs or _runs(spark, data_dir))
    models.save_model(training, output_root(spark, data_dir, DURATION_MODEL))
    return training


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three duration distributions, trains and saves the duration forest; returns its errors."""
    runs = forecasting.checkpointed(_runs(spark, data_dir))
    for period in ("year", "month", "quarter"):
        _distribution(spark, data_dir, period, runs)
    return _train_and_save_duration(spark, data_dir, runs).metrics(spark).drop("MeanTrainLabel")


def _score_duration(spark: SparkSession, data_dir: str) -> DataFrame:

    model = models.load_model(output_root(spark, data_dir, DURATION_MODEL))
    return models.predict_duration(model, models.duration_combinations(_runs(spark, data_dir)))


def predict_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration of every seen combination, from the saved model (trained first if none)."""
    try:
        models.load_model(output_root(spark, data_dir, DURATION_MODEL))
    except FileNotFoundError:
        _train_and_save_duration(spark, data_dir)
    return _score_duration(spark, data_dir)


def duration_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the log, writes the distributions, trains and saves, reloads and scores every combination."""
    train_duration_model(spark, data_dir)
    return _score_duration(spark, data_dir)


# Test log as a stream

TEST_RUN_STREAM = "streams/test_runs"


def _test_log(data_dir: str) -> str:
    """The test log, be it one file or a folder of files. Written as a pattern, because a stream takes a plain
    path for a folder."""
    return f"{data_dir}/{{test_runs.parquet}}"


def test_runs_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the test log as a stream and appends parsed runs to the prepared-runs table; rerunning
    resumes from the saved progress. Returns the table."""
    root = output_root(spark, data_dir, TEST_RUN_STREAM)
    query = product_tests.start_ingest(spark, _test_log(data_dir), f"{root}/prepared",
                                       f"{root}/_checkpoints/prepared")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/prepared")


def test_duration_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps the monthly duration distribution current while the test log is read as a stream."""
    root = output_root(spark, data_dir, TEST_RUN_STREAM)
    query = product_tests.start_monthly_distribution(
        spark, _test_log(data_dir), f"{root}/monthly", f"{root}/_checkpoints/monthly")
    query.awaitTermination()
    return product_tests.read_distribution(spark, f"{root}/monthly")


def supply_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: open need and how stock, purchase releases and ongoing jobs cover it."""
    return allocation.supply_coverage_summary(allocation.plan_supply(load_erp(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the monthly forecast: each product's last three months forecast from the rest."""
    series = timeseries.monthly_demand_series(demand.monthly_demand(load_erp(spark, data_dir)))
    return forecasting.forecast_backtest(series)


def weekly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the weekly forecast: each series' last twelve grid weeks forecast from the
    earlier ones, with the weekly forecast's settings."""
    grid = forecasting.checkpointed(timeseries.weekly_demand_grid(_weekly_series(spark, data_dir)))
    return forecasting.forecast_backtest(grid, holdout=timeseries.HORIZON, keys=timeseries.SERIES_KEYS,
                                         unit="Weeks", yearly=True, weekly=True)


# What can start, what must be made or bought, and stock over time

def job_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each open job's material is there, and when, following the jobs it waits on."""
    return readiness.job_readiness(load_erp(spark, data_dir))


def explode_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs to open and the parts to buy for everything that open jobs lack, level by level."""
    return explosion.explode_shortages(load_erp(spark, data_dir))


def project_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each needed component's stock over the dates of its needs and receipts."""
    return stock.project_stock_balance(load_erp(spark, data_dir))


def surplus_purchase_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open purchase releases, or the part of them, that no open job needs."""
    return stock.surplus_purchase_releases(load_erp(spark, data_dir))


def forecast_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each component's free supply lasts against the need forecast from the run date on."""
    return stock.forecast_stock_cover(load_erp(spark, data_dir), run_date(spark))


def test_bench_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many product tests ran at once per test area and day."""
    return quality.test_bench_load(read_test_runs(spark, data_dir))


FAULTY_ROWS = "planning_data_issues"


def check_planning_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the rows that planning drops or misjudges, per table, issue and company. The rows themselves are kept
    for correction, one table each, and replace those of the previous check together."""
    root = output_root(spark, data_dir, FAULTY_ROWS)
    found = audit.bad_rows(load_erp(spark, data_dir))
    snapshots.write_run(spark, root, {table: snapshots.parquet_writer(rows) for table, rows in found.items()})
    counts = [audit.count_issues(spark.read.parquet(snapshots.current_path(spark, root, table)), table)
              for table in found]
    return reduce(DataFrame.unionByName, counts)
