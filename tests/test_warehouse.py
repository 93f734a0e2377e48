"""Kept outputs outlast the application that wrote them."""

import os
import subprocess
import sys

from mfgplan import session
from mfgplan.session import dataset_space
from mfgplan.sources import snapshots

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from mfgplan.session import warehouse
from mfgplan.sources import snapshots
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
root = warehouse(spark) + "/numbers"
if sys.argv[2] == "write":
    snapshots.replace_parquet(spark.range(7), root)
print("rows", spark.read.parquet(snapshots.current_file(spark, root)).count())
"""


def test_a_second_application_finds_the_first_ones_outputs(tmp_path):
    for step in ("write", "read"):
        done = subprocess.run([sys.executable, "-c", APPLICATION, str(tmp_path), step], capture_output=True, text=True,
                              env=os.environ | {"PYTHONPATH": os.getcwd()}, timeout=120, check=True)
        assert "rows 7" in done.stdout


def test_outputs_go_to_the_checkpoint_folder_where_executors_cannot_use_the_warehouse(tmp_path):
    (tmp_path / "file").touch()  # no folder can be made below a file
    application = f"""
from mfgplan import session
session._has_own_executors = lambda spark: True
{APPLICATION.replace('.getOrCreate', '.config("spark.checkpoint.dir", sys.argv[3]).getOrCreate')}
assert root.startswith("file:" + sys.argv[3]) or root.startswith(sys.argv[3]), root
"""
    done = subprocess.run([sys.executable, "-c", application, str(tmp_path / "file/tables"), "write",
                           str(tmp_path / "shared")], capture_output=True, text=True,
                          env=os.environ | {"PYTHONPATH": os.getcwd()}, timeout=120)
    assert "rows 7" in done.stdout, done.stderr[-2000:]


def test_a_folder_that_executors_share_is_told_from_one_that_cannot_be_used(spark, tmp_path):
    (tmp_path / "file").touch()
    assert session.is_shared(spark, str(tmp_path / "shared"))
    assert not os.listdir(tmp_path / "shared")
    assert not session.is_shared(spark, str(tmp_path / "file/tables"))


def test_outputs_of_an_extract_given_as_a_pattern_can_be_read_back(spark):
    root = dataset_space(spark, "/extracts/{2018,2019}") + "/numbers"
    snapshots.replace_parquet(spark.range(7), root)
    assert spark.read.parquet(snapshots.current_file(spark, root)).count() == 7


def test_a_cluster_without_a_warehouse_folder_keeps_outputs_in_the_checkpoint_folder(spark, monkeypatch):
    shared = session.checkpoint_dir(spark)
    monkeypatch.setattr(session, "_is_local", lambda spark: False)
    root = session.warehouse(spark.newSession())
    assert root.startswith(shared)
    snapshots.replace_parquet(spark.range(7), f"{root}/numbers")
    assert spark.read.parquet(snapshots.current_file(spark, f"{root}/numbers")).count() == 7
