"""ERP extracts: declared schemas, readers and de-duplicated views of the planning tables.

Extracts can carry exact repeats of a row (a record loaded twice). Every planning job counts such a
repeat once. Rows that agree on a table's business key are repeats of each other, so a job filters and
prunes the rows it needs first and then drops repeated rows, hash-partitioned on the columns of the
join that follows, so that the de-duplication and the join share one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)

JOB_HEAD = T.StructType([
    T.StructField("Company", T.StringType()),
    T.StructField("JobNum", T.StringType()),
    T.StructField("PartNum", T.StringType()),
    T.StructField("RevisionNum", T.StringType()),
    T.StructField("JobType", T.StringType()),
    T.StructField("JobClosed", T.BooleanType()),
    T.StructField("JobReleased", T.BooleanType()),
    T.StructField("JobHeld", T.BooleanType()),
    T.StructField("ProdQty", QTY),
    T.StructField("QtyCompleted", QTY),
    T.StructField("CreateDate", T.DateType()),
    T.StructField("ReqDueDate", T.DateType()),
    T.StructField("JobCompletionDate", T.DateType()),
])

JOB_MTL = T.StructType([
    T.StructField("Company", T.StringType()),
    T.StructField("JobNum", T.StringType()),
    T.StructField("MtlSeq", T.IntegerType()),
    T.StructField("PartNum", T.StringType()),
    T.StructField("RequiredQty", QTY),
    T.StructField("IssuedQty", QTY),
    T.StructField("ShippedQty", QTY),
    T.StructField("ReqDate", T.DateType()),
    T.StructField("EstUnitCost", QTY),
])

PART_QTY = T.StructType([
    T.StructField("Company", T.StringType()),
    T.StructField("PartNum", T.StringType()),
    T.StructField("WarehouseCode", T.StringType()),
    T.StructField("BinNum", T.StringType()),
    T.StructField("OnHandQty", QTY),
])

PO_DETAIL = T.StructType([
    T.StructField("Company", T.StringType()),
    T.StructField("PONum", T.LongType()),
    T.StructField("POLine", T.IntegerType()),
    T.StructField("PartNum", T.StringType()),
    T.StructField("VendorNum", T.LongType()),
    T.StructField("OrderQty", QTY),
    T.StructField("UnitCost", QTY),
    T.StructField("OpenLine", T.BooleanType()),
])

PO_REL = T.StructType([
    T.StructField("Company", T.StringType()),
    T.StructField("PONum", T.LongType()),
    T.StructField("POLine", T.IntegerType()),
    T.StructField("PORelNum", T.IntegerType()),
    T.StructField("RelQty", QTY),
    T.StructField("DueDate", T.DateType()),
    T.StructField("PromiseDt", T.DateType()),
    T.StructField("OpenRelease", T.BooleanType()),
])

SUPPLIER_OFFER = T.StructType([
    T.StructField("PartNum", T.StringType()),
    T.StructField("VendorNum", T.LongType()),
    T.StructField("UnitCost", QTY),
    T.StructField("RejectRate", T.DoubleType()),
    T.StructField("LeadDays", T.IntegerType()),
])

# The product-test log keeps its times as text, exactly as the test benches write them.
TEST_RUNS = T.StructType([
    T.StructField("Program", T.StringType()),
    T.StructField("TestArea", T.StringType()),
    T.StructField("Result", T.StringType()),
    T.StructField("StartTime", T.StringType()),
    T.StructField("EndTime", T.StringType()),
])

SCHEMAS = {
    "job_head": JOB_HEAD,
    "job_mtl": JOB_MTL,
    "part_qty": PART_QTY,
    "po_detail": PO_DETAIL,
    "po_rel": PO_REL,
    "supplier_offer": SUPPLIER_OFFER,
    "test_runs": TEST_RUNS,
}

# Business keys: rows agreeing on these are copies of one record.
KEYS = {
    "job_head": ["Company", "JobNum"],
    "job_mtl": ["Company", "JobNum", "MtlSeq"],
    "po_detail": ["Company", "PONum", "POLine"],
    "po_rel": ["Company", "PONum", "POLine", "PORelNum"],
    "supplier_offer": ["PartNum", "VendorNum"],
}

# Job or material rows that one task drops repeats from, on average and at most.
ROWS_PER_TASK = 100_000


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns by name and casts each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scans one extract table stored as Parquet under ``data_dir``, typed by its declared schema.

    Only the columns a plan uses are read: Catalyst prunes the rest and pushes filters into the scan.
    """
    return conform(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), SCHEMAS[name])


def read_jdbc_table(spark: SparkSession, url: str, name: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Reads one extract table straight from the ERP database over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into ``partitions`` parallel
    range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions or 8))
    return conform(reader.load(), SCHEMAS[name])


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                    custom_schema: str | None = None, prepare: str | None = None) -> DataFrame:
    """Loads the result of a query run by the database, e.g. an aggregation it can do near the data.

    ``custom_schema`` forces column types (``"ProductID STRING, Demand DECIMAL(38,4)"``), so part
    numbers stay text; ``prepare`` is a prefix such as a ``WITH`` clause for databases that cannot take
    one inside a sub-query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if prepare:
        reader = reader.option("prepareQuery", prepare)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def unique_rows(df: DataFrame, name: str, columns: list[str], where: Column | None = None,
                cluster: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """The ``columns`` of the rows matching ``where``, each record once.

    Because rows that agree on the business key are copies, filtering and projecting first and then
    dropping repeated projections gives the same rows as de-duplicating whole records, while shuffling
    only the rows and columns the job needs. The rows are hash-partitioned on ``cluster`` (by default
    the key), which is also what a following join or aggregation on those columns needs, so the
    de-duplication and that step share one shuffle. It has ``partitions`` partitions, by default all of the
    session's shuffle partitions: merged by their compressed size, they would hold several times that size in the
    memory of one task.
    """
    missing = [k for k in KEYS[name] if k not in columns]
    if missing:
        raise ValueError(f"columns of {name} must include its key; missing {missing}")
    rows = df.filter(where) if where is not None else df
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(*columns).repartition(partitions, *(cluster or KEYS[name])).distinct()


@dataclass(frozen=True)
class Erp:
    """The planning tables of one extract, typed, with exact repeats removed where jobs need that."""

    job_head: DataFrame
    job_mtl: DataFrame
    part_qty: DataFrame
    po_detail: DataFrame
    po_rel: DataFrame
    supplier_offer: DataFrame

    @cached_property
    def partitions(self) -> int:
        """Partitions of the job and material rows: the session's shuffle partitions, or as many as keep each at
        ``ROWS_PER_TASK`` rows, so that a task's memory does not grow with the extract. Jobs and lines have the same
        number, as their joins need it. Parquet files tell their rows without being read."""
        rows = max(self.job_head.count(), self.job_mtl.count())
        return max(int(self.job_mtl.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))

    def job_rows(self, columns: list[str], where: Column | None = None,
                 cluster: list[str] | None = None) -> DataFrame:
        """The given columns of the jobs matching ``where``, each job once (see :func:`unique_rows`)."""
        return unique_rows(self.job_head, "job_head", columns, where, cluster, self.partitions)

    def material_rows(self, columns: list[str], where: Column | None = None,
                      cluster: list[str] | None = None) -> DataFrame:
        """The given columns of the material lines matching ``where``, each line once."""
        return unique_rows(self.job_mtl, "job_mtl", columns, where, cluster, self.partitions)

    @property
    def stock_rows(self) -> DataFrame:
        """Stock rows with exact repeats removed; two different rows for one bin both stay."""
        return self.part_qty.distinct()

    @property
    def po_lines(self) -> DataFrame:
        return self.po_detail

    @property
    def po_releases(self) -> DataFrame:
        return self.po_rel

    @property
    def offers(self) -> DataFrame:
        return self.supplier_offer


def load_erp(spark: SparkSession, data_dir: str) -> Erp:
    """The planning tables of the extract stored under ``data_dir``."""
    return Erp(**{name: read_table(spark, data_dir, name)
                  for name in ("job_head", "job_mtl", "part_qty", "po_detail", "po_rel", "supplier_offer")})


def erp_from_frames(job_head: DataFrame, job_mtl: DataFrame, part_qty: DataFrame, po_detail: DataFrame,
                    po_rel: DataFrame, supplier_offer: DataFrame | None = None) -> Erp:
    """Builds the bundle from frames the caller already holds (another source, or rows in a test)."""
    spark = job_head.sparkSession
    offers = supplier_offer if supplier_offer is not None else spark.createDataFrame([], SUPPLIER_OFFER)
    return Erp(conform(job_head, JOB_HEAD), conform(job_mtl, JOB_MTL), conform(part_qty, PART_QTY),
               conform(po_detail, PO_DETAIL), conform(po_rel, PO_REL), conform(offers, SUPPLIER_OFFER))


def read_test_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-test log, all text, as the benches write it."""
    return read_table(spark, data_dir, "test_runs")
