"""Spark reports against their DuckDB reference SQL, on the sf0.01 warehouse
and on the small warehouse with NULLs, repeated rows and repeated keys."""

import math

import duckdb
import pytest

from folders import data_dir
from pawstar import jobs
from pawstar.plans.reference_sql import reference_sql, reports_with_sql

TABLES = ["mock_sales", "sales_messages", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "fact_sales",
          "message_log"]


SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def warehouse(request):
    con = duckdb.connect()
    folder = data_dir(request.param)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_reference(spark, warehouse, name):
    folder, duck = warehouse
    df = getattr(jobs, name)(spark, folder)
    got = _rows(df.collect())
    cur = duck.execute(reference_sql(name))
    want = _rows(cur.fetchall())
    assert [d[0] for d in cur.description] == df.columns
    assert got == want
