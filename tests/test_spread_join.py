"""The join that deals the rows of one key over several tasks."""

import pytest
from pyspark.sql import functions as F

from mfgplan.operators.scan import SPREAD, null_safe_join, spread_join


@pytest.fixture
def shuffled_joins(spark):
    """No side is broadcast, as with large tables, and small partitions stay apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_dominant_component_is_dealt_over_many_tasks(spark, shuffled_joins):
    # Nine in ten lines need one component; some of the others name none, or one without stock.
    part = (F.when(F.col("line") % 10 > 0, "SCREW").when(F.col("line") % 20 > 0, "GASKET")
            .when(F.col("line") % 40 > 0, "UNKNOWN"))
    lines = spark.range(2000).withColumnRenamed("id", "line").withColumn("part", part)
    stock = spark.createDataFrame([("SCREW", 5), ("SCREW", 7), ("GASKET", 1), (None, 9)], "part string, qty int")

    dealt = spread_join(lines, stock, ["part"], ["line"])
    plain = null_safe_join(lines, stock, ["part"], "left")
    assert dealt.columns == ["line", "part", "qty"]
    assert sorted(dealt.collect(), key=str) == sorted(plain.collect(), key=str)

    shuffles = [x for x in dealt._jdf.queryExecution().executedPlan().toString().splitlines()
                if "hashpartitioning" in x]
    assert len(shuffles) == 2 and all("__part" in x for x in shuffles)
    tasks = (dealt.filter("part = 'SCREW'").groupBy(F.spark_partition_id().alias("task")).count()
             .agg(F.count("*").alias("tasks"), F.max("count").alias("most")).first())
    assert tasks["tasks"] > SPREAD // 4 and tasks["most"] < 3600 / 2
