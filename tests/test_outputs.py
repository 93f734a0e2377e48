import datetime as dt

import pytest
from mfgplan.sources import snapshots

FORECAST = "ForecastDate date, ForecastRemainingQty double, PartNum string, RevisionNum string, MtlPartNum string"


def forecast_rows(spark, parts):
    return spark.createDataFrame([(dt.date(2024, 3, 17), 1.5, p, "A", "BOLT-01") for p in parts], FORECAST)


def test_a_failed_run_keeps_the_previous_outputs(spark, tmp_path):
    root = str(tmp_path / "planning")
    snapshots.write_run(spark, root, {"a": snapshots.parquet_writer(spark.range(2)),
                                      "b": snapshots.parquet_writer(spark.range(3))})

    def broken(path):
        spark.range(4).write.parquet(path)
        raise RuntimeError("stopped while writing")

    with pytest.raises(RuntimeError):
        snapshots.write_run(spark, root, {"a": snapshots.parquet_writer(spark.range(10)), "b": broken})
    assert spark.read.parquet(snapshots.current_path(spark, root, "a")).count() == 2
    assert spark.read.parquet(snapshots.current_path(spark, root, "b")).count() == 3


def test_csv_outputs_keep_text_exactly(spark, tmp_path):
    from mfgplan.plans.timeseries import DEMAND_HISTORY_SCHEMA, read_demand_history

    df = spark.createDataFrame([("007", None, "K03A1   ", None, dt.date(2024, 1, 2), None, None, None, None, 0)],
                               DEMAND_HISTORY_SCHEMA)
    root = str(tmp_path / "history")
    snapshots.replace_csv(df, root)
    back = read_demand_history(spark, snapshots.current_file(spark, root)).first()
    assert (back.PartNum, back.RevisionNum, back.MtlPartNum) == ("007", None, "K03A1   ")
    assert read_demand_history(spark, snapshots.current_file(spark, root)).schema == DEMAND_HISTORY_SCHEMA


def test_commits_from_parallel_runs_each_land_whole(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    root = str(tmp_path / "parallel")

    def run(n):
        return snapshots.write_run(spark, root, {"data": snapshots.parquet_writer(spark.range(n))})

    with ThreadPoolExecutor(max_workers=3) as pool:
        runs = list(pool.map(run, [1, 2, 3]))
    current = snapshots.current_commit(spark, root)["run"]
    assert current in runs
    assert spark.read.parquet(snapshots.current_file(spark, root)).count() == [1, 2, 3][runs.index(current)]


def test_csv_keeps_text_exactly(spark, tmp_path):
    texts = ["", None, "   ", " padded ", 'a "quote"', "back\\slash", "comma, and\nline break"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    path = snapshots.replace_csv(df, str(tmp_path / "kept"))
    got = spark.read.schema(df.schema).options(**snapshots.CSV_TEXT).csv(path)
    assert [r.t for r in got.orderBy("i").collect()] == texts
