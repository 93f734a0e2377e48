"""Each job that has a plain SQL statement gives the same rows as the statement run on DuckDB."""

import decimal
import math
import os

import duckdb
import pytest

from mfgplan import jobs
from mfgplan.plans import statements

TABLES = ["job_head", "job_mtl", "part_qty", "po_detail", "po_rel", "supplier_offer", "test_runs"]
# The sample extract, and a small copy of it with nulls, repeated rows and repeated keys.
EXTRACTS = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def order_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.mark.parametrize("extract", EXTRACTS)
@pytest.mark.parametrize("name", statements.available())
def test_job_matches_its_statement(spark, data_root, name, extract):
    folder = os.path.join(data_root, extract)
    df = getattr(jobs, name)(spark, folder)
    result = duck(folder).execute(statements.statement(name))
    assert df.columns == [c[0] for c in result.description]
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=order_key)
    want = sorted((tuple(normal(v) for v in r) for r in result.fetchall()), key=order_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(same(x, y) for x, y in zip(a, b)), (a, b)


def same(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
    return x == y
