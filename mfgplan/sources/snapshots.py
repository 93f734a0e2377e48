"""Outputs that are replaced all at once.

Jobs replace their outputs (a CSV file, a forecast table, a saved model, the four tables of a
purchase-planning run) so that readers only ever see a complete run. Spark writes a DataFrame as many
part files and commits per task, so a stopped job can leave half an output behind. Here every run
writes into a folder of its own, and only after all of a run's outputs are written does one small
commit file name that run as current. Readers follow the newest commit. A failed or stopped run
never gets a commit, so readers keep seeing the previous run; nothing is deleted.

Layout under a location ``root``::

    root/runs/<run id>/<output name>/...   data written by one run
    root/_commits/<sequence>.json          {"run": <run id>, "outputs": [...]}, newest wins

Older runs stay on storage until an operator prunes them. Concurrent runs at one location each
commit whole; the last commit is current.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def _commits(spark: SparkSession, root: str) -> list[str]:
    fs, jpath = _fs(spark, f"{root.rstrip('/')}/_commits")
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))


def current_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest commit at ``root``, or None when nothing was committed yet."""
    names = _commits(spark, root)
    if not names:
        return None
    fs, jpath = _fs(spark, f"{root.rstrip('/')}/_commits/{names[-1]}")
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = []
        line = reader.readLine()
        while line is not None:
            text.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(text))


def current_path(spark: SparkSession, root: str, output: str) -> str | None:
    """Folder holding ``output`` of the current run at ``root``."""
    commit = current_commit(spark, root)
    if commit is None or output not in commit["outputs"]:
        return None
    return f"{run_dir(root, commit['run'])}/{output}"


def commit(spark: SparkSession, root: str, run_id: str, outputs: list[str], attempts: int = 5) -> None:
    """Makes ``run_id`` current at ``root`` by adding one commit file.

    The commit is written under a hidden name and renamed into place, so a reader sees either the
    whole commit or none of it. If another run took the same sequence number meanwhile, the commit is
    retried with the next one: each run's data sits in its own folder, so the later commit simply wins.
    """
    body = json.dumps({"run": run_id, "outputs": outputs,
                       "committed": dt.datetime.now(dt.timezone.utc).isoformat()})
    base = f"{root.rstrip('/')}/_commits"
    fs, tmp = _fs(spark, f"{base}/.{run_id}.tmp")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(body.encode("utf-8")))
    finally:
        stream.close()
    for _ in range(attempts):
        names = _commits(spark, root)
        sequence = int(names[-1].split(".")[0]) + 1 if names else 1
        final = _path(spark, f"{base}/{sequence:020d}.json")
        if not fs.exists(final) and fs.rename(tmp, final):
            return
    raise RuntimeError(f"could not commit run {run_id} at {root}: other runs kept committing")


def write_run(spark: SparkSession, root: str, writers: dict[str, Callable[[str], None]],
              run_id: str | None = None) -> str:
    """Runs each writer into this run's folder, then commits them together. Returns the run id."""
    run_id = run_id or new_run_id()
    for output, write in writers.items():
        write(f"{run_dir(root, run_id)}/{output}")
    commit(spark, root, run_id, list(writers))
    return run_id


def parquet_writer(df: DataFrame) -> Callable[[str], None]:
    return lambda path: df.write.mode("errorifexists").parquet(path)


# Headed CSV that keeps text exactly: spaces, quotes, backslashes and line breaks survive, and a null has a
# mark of its own, apart from blank text. A value that equals the mark would be read as null.
CSV_TEXT = {"header": "true", "nullValue": "\\N", "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_writer(df: DataFrame) -> Callable[[str], None]:
    """Headed CSV in the form of ``CSV_TEXT``. Its files are read one per task, so ``df`` should have as many
    partitions as the reader needs."""
    return lambda path: df.write.mode("errorifexists").options(**CSV_TEXT).csv(path)


def replace_csv(df: DataFrame, root: str) -> str:
    """Replaces the headed CSV file at ``root`` with ``df``. Returns the folder of the new version."""
    spark = df.sparkSession
    run_id = write_run(spark, root, {"data": csv_writer(df)})
    return f"{run_dir(root, run_id)}/data"


def replace_parquet(df: DataFrame, root: str) -> str:
    spark = df.sparkSession
    run_id = write_run(spark, root, {"data": parquet_writer(df)})
    return f"{run_dir(root, run_id)}/data"


def current_file(spark: SparkSession, root: str) -> str:
    """Folder of the current version of a file replaced with :func:`replace_csv` or :func:`replace_parquet`."""
    path = current_path(spark, root, "data")
    if path is None:
        raise FileNotFoundError(f"nothing has been written to {root} yet")
    return path
