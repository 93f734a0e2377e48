"""The database readers hand their settings to Spark's JDBC source. No database is involved."""

from unittest.mock import MagicMock

from mfgplan.sources import erp


def test_query_reader_passes_query_types_and_login():
    spark = MagicMock()
    reader = spark.read.format.return_value
    reader.option.return_value = reader
    loaded = erp.read_jdbc_query(spark, "jdbc:sqlserver://erp", "SELECT * FROM d", {"user": "planner"},
                                 custom_schema="ProductID STRING", prepare="WITH d AS (SELECT 1 AS ProductID)")
    spark.read.format.assert_called_once_with("jdbc")
    assert {c.args for c in reader.option.call_args_list} == {
        ("url", "jdbc:sqlserver://erp"), ("query", "SELECT * FROM d"), ("customSchema", "ProductID STRING"),
        ("prepareQuery", "WITH d AS (SELECT 1 AS ProductID)"), ("user", "planner")}
    assert loaded is reader.load.return_value
