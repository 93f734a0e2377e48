"""Session helpers: a sensible local session, and the shared folders a run writes to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
import warnings

from pyspark.sql import SparkSession

# Spark settings this library expects. AQE re-plans joins and shuffles at runtime (coalescing small
# partitions, splitting skewed ones, switching to broadcast when a side is measured small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WAREHOUSE_CONF = "spark.mfgplan.warehouse"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session for development and tests; clusters should build their own."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("mfgplan")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", memory)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own; a cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="mfgplan-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def _has_own_executors(spark: SparkSession) -> bool:
    """Whether executors are processes of their own, which may not see the folders of this one."""
    return not _is_local(spark) or spark.sparkContext.master.startswith("local-cluster")


def is_shared(spark: SparkSession, root: str) -> bool:
    """Whether files that the executors write below ``root`` can be read back, tried with a few small ones."""
    sc = spark.sparkContext
    path, rows = f"{root}/_probe-{uuid.uuid4().hex}", 2 * sc.defaultParallelism
    try:
        spark.range(0, rows, 1, rows).write.parquet(path)
        return spark.read.parquet(path).agg({"id": "count"}).first()[0] == rows
    except Exception as error:
        warnings.warn(f"{root} cannot be used: {str(error)[:200]}", stacklevel=2)
        return False
    finally:
        probe = sc._jvm.org.apache.hadoop.fs.Path(path)
        probe.getFileSystem(sc._jsc.hadoopConfiguration()).delete(probe, True)


def warehouse(spark: SparkSession) -> str:
    """Root folder for the files, tables and models that jobs write.

    ``spark.mfgplan.warehouse`` if set, else a folder in Spark's own warehouse if one was configured; both
    outlast the application, so later ones find its tables, models and stream progress. Without either, and
    where the executors of a cluster don't share Spark's warehouse, it is a folder in the checkpoint folder,
    which they always share.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    tables = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    configured = tables.removeprefix("file:") != os.path.join(os.getcwd(), "spark-warehouse")
    root = f"{tables}/mfgplan"
    if not configured or _has_own_executors(spark) and not is_shared(spark, root):
        root = f"{checkpoint_dir(spark).rstrip('/')}/mfgplan-warehouse"
    if _is_local(spark) and root.startswith(("/", "file:")):
        os.makedirs(root.removeprefix("file:"), exist_ok=True)
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def dataset_space(spark: SparkSession, data_dir: str) -> str:
    """Warehouse sub-folder for outputs derived from one input folder, so runs over different
    extracts never share files, models or stream progress. Signs that Spark's readers take for a pattern are
    replaced, as ``data_dir`` can be one."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode() if "://" not in data_dir else data_dir.encode())
    name = re.sub(r"[][{}*?\\]", "_", os.path.basename(data_dir.rstrip("/"))) or "data"
    return f"{warehouse(spark)}/{name}-{digest.hexdigest()[:10]}"
