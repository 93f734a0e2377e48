import os

import pytest

from mfgplan.__main__ import available_jobs, main
from mfgplan.plans import timeseries
from mfgplan.sources import snapshots


def test_every_job_is_available_from_the_command_line():
    jobs = available_jobs()
    assert {"material_shortages", "allocate_supply", "forecast_weekly_remaining", "duration_model_refresh"} <= set(jobs)


def test_command_line_writes_a_result(spark, data_root, tmp_path):
    out = str(tmp_path / "stock")
    main(["stock_on_hand", os.path.join(data_root, "sf0.001"), "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["Company", "PartNum", "OnHandQty", "Bins"] and back.count() > 0


def test_history_file_without_required_columns_is_refused(spark, tmp_path):
    root = str(tmp_path / "history")
    frame = spark.createDataFrame([("ASM", "A", 3)], "PartNum string, RevisionNum string, Extra int")
    snapshots.replace_csv(frame, root)
    history = timeseries.read_headed_csv(spark, snapshots.current_file(spark, root), timeseries.DEMAND_HISTORY_SCHEMA)
    assert history.columns == ["PartNum", "RevisionNum", "Extra"]
    with pytest.raises(ValueError, match="MtlPartNum, ReqDueDate, TotalRemainingQty"):
        timeseries.weekly_remaining_series(history)
