"""The product-test log as a stream: parsed runs appended to a table, and a live monthly distribution.

Both queries keep their progress in a checkpoint folder, so a stopped job resumes where it stopped:
the file sink commits each micro-batch to its own log and readers only see committed files, and the
monthly totals live in the aggregation state of the checkpoint. No watermark is set: a run that arrives
after runs of later months still counts in its own month. The state holds one row per month, so it is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mfgplan.plans.quality import prepare_test_runs
from mfgplan.sources import snapshots
from mfgplan.sources.erp import TEST_RUNS


def read_test_log_stream(spark: SparkSession, source: str, file_format: str = "parquet", files: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads the test log incrementally from the folder ``source``, all text, as the benches write it.

    ``files`` is a file-name pattern selecting the log's files in a folder that also holds others.
    """
    reader = spark.readStream.schema(TEST_RUNS).format(file_format)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if file_format == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, file_format: str = "parquet",
                 files: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Appends parsed runs from ``source`` to the Parquet table at ``table``; each run exactly once."""
    runs = prepare_test_runs(read_test_log_stream(spark, source, file_format, files))
    writer = (runs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_totals(runs: DataFrame) -> DataFrame:
    """Running count and sum of durations per year and month (a stream or a table)."""
    return (runs.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull())
            .groupBy("Year", "Month")
            .agg(F.count("TestDuration_Minutes").alias("TotalTests"),
                 F.sum("TestDuration_Minutes").alias("_total")))


def distribution_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "Year", "Month", "TotalTests",
        F.when(F.col("TotalTests") > 0, F.col("_total") / F.col("TotalTests")).cast(T.DoubleType())
        .alias("AvgDuration_Minutes"),
        F.coalesce(F.col("_total"), F.lit(0.0)).cast(T.DoubleType()).alias("TotalDuration_Minutes"))


def start_monthly_distribution(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                               file_format: str = "parquet", files: str | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keeps the monthly duration distribution at ``table_root`` current as the log is read.

    Every micro-batch carries the complete result (one row per month), which replaces the table in one
    commit; a replayed batch writes the same rows again, so nothing is counted twice.
    """
    runs = prepare_test_runs(read_test_log_stream(spark, source, file_format, files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_run(batch.sparkSession, table_root,
                            {"data": snapshots.parquet_writer(distribution_from_totals(batch))})

    writer = (monthly_totals(runs).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_distribution(spark: SparkSession, table_root: str) -> DataFrame:
    path = snapshots.current_path(spark, table_root, "data")
    if path is None:
        empty = T.StructType([T.StructField("Year", T.IntegerType()), T.StructField("Month", T.IntegerType()),
                              T.StructField("TotalTests", T.LongType()),
                              T.StructField("AvgDuration_Minutes", T.DoubleType()),
                              T.StructField("TotalDuration_Minutes", T.DoubleType())])
        return spark.createDataFrame([], empty)
    return spark.read.parquet(path)
