import os

from mfgplan import jobs
from mfgplan.plans import quality
from mfgplan.sources.erp import TEST_RUNS
from mfgplan.streaming import product_tests as streams


def write_log(spark, folder, name, rows):
    spark.createDataFrame(rows, TEST_RUNS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_ingest_resumes_without_loss_or_doubling(spark, tmp_path):
    source = str(tmp_path / "log")
    os.makedirs(source)
    first = [("A", "RF", "Pass", "1/5/2024 3:04:05 PM", "1/5/2024 3:05:35 PM")] * 2   # a repeated run
    second = [("B", "RF", "Fail", "2/1/2024 1:00:00 PM", "2/1/2024 1:30:00 PM")]
    write_log(spark, source, "part1", first)
    table, checkpoint = str(tmp_path / "prepared"), str(tmp_path / "ck")
    streams.start_ingest(spark, source + "/*", table, checkpoint).awaitTermination()
    assert spark.read.parquet(table).count() == 2
    write_log(spark, source, "part2", second)
    streams.start_ingest(spark, source + "/*", table, checkpoint).awaitTermination()
    streams.start_ingest(spark, source + "/*", table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    want = quality.prepare_test_runs(spark.createDataFrame(first + second, TEST_RUNS))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_stream_counts_late_runs_in_their_own_month(spark, tmp_path):
    source = str(tmp_path / "log")
    os.makedirs(source)
    march = [("A", "RF", "Pass", "3/5/2024 1:00:00 PM", "3/5/2024 1:10:00 PM")]
    late_january = [("A", "RF", "Pass", "1/5/2024 1:00:00 PM", "1/5/2024 1:20:00 PM"),
                    ("A", "RF", "Pass", "1/6/2024 1:00:00 PM", None)]
    table, checkpoint = str(tmp_path / "monthly"), str(tmp_path / "ck")
    write_log(spark, source, "part1", march)
    streams.start_monthly_distribution(spark, source + "/*", table, checkpoint).awaitTermination()
    write_log(spark, source, "part2", late_january)
    streams.start_monthly_distribution(spark, source + "/*", table, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_distribution(spark, table).collect())
    assert got == [(2024, 1, 1, 20.0, 20.0), (2024, 3, 1, 10.0, 10.0)]


def test_stream_jobs_read_a_log_of_several_files(spark, tmp_path):
    runs = [("A", "RF", "Pass", f"{m}/5/2024 1:00:00 PM", f"{m}/5/2024 1:10:00 PM") for m in range(1, 9)]
    spark.createDataFrame(runs, TEST_RUNS).repartition(4).write.parquet(str(tmp_path / "test_runs.parquet"))
    assert jobs.test_runs_stream_ingest(spark, str(tmp_path)).count() == 8
    assert jobs.test_duration_stream_monthly(spark, str(tmp_path)).count() == 8
