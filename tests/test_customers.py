"""Customer history, merged duplicates, mart snapshots and stream lag on small made-up rows."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from pawstar import jobs
from pawstar.operators.aggregates import avg_order_total
from pawstar.plans import customers as CU
from pawstar.plans import marts as M
from pawstar.plans.batch import star_inputs
from pawstar.plans.snapshots import mart_history
from pawstar.schema import CUSTOMER, FACT_COLUMNS, ddl, dimension_ddl
from pawstar.sources.tables import Warehouse


def _members(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in CUSTOMER.stored_columns) for r in rows], dimension_ddl(CUSTOMER))


def _facts(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], ddl(FACT_COLUMNS))


def test_a_state_that_returns_is_a_new_version(spark):
    stored = _members(spark, [dict(customer_id=1, customer_email="a@x", customer_first_name="Ann"),
                              dict(customer_id=5, customer_email="quiet@x")])
    events = [(10, "a@x", "Ann"), (11, "a@x", "Anna"), (12, "b@x", None), (13, "a@x", "Anna"), (14, "a@x", "Ann"), (15, None, "No")]
    rows = [(n, dt.datetime(2024, 1, 1, 0, n), *({"customer_email": e, "customer_first_name": f}.get(c) for c in CUSTOMER.columns))
            for n, e, f in events]
    types = dimension_ddl(CUSTOMER).split(", ", 1)[1]
    got = CU.customer_history(spark.createDataFrame(rows, f"msg_offset bigint, received_at timestamp, {types}"), stored).collect()

    def minute(t):
        return t and t.minute

    assert {(r.customer_id, r.version, r.customer_first_name, minute(r.valid_from), minute(r.valid_to)) for r in got} == {
        (1, 1, "Ann", None, 11), (1, 2, "Anna", 11, 14), (1, 3, "Ann", 14, None), (5, 1, None, None, None), (6, 1, None, 12, None)}


def test_latest_versions_are_the_upserted_members(spark):
    folder = data_dir("sf0.001")
    history = jobs.customer_history(spark, folder)
    last = history.where("valid_to is null").select(*CUSTOMER.stored_columns)
    final = jobs.upsert_customers_stream(spark, folder).select(*CUSTOMER.stored_columns)
    assert sorted(map(repr, last.collect())) == sorted(map(repr, final.collect()))


def test_duplicates_merge_once(spark):
    member = _members(spark, [
        dict(customer_id=3, customer_email="a@x", customer_age=30, customer_country="Peru"),
        dict(customer_id=2, customer_email=" A@X\t", customer_age=None, customer_country="Chile"),
        dict(customer_id=4, customer_email=" "), dict(customer_id=7, customer_email=" "),
    ])
    fact = _facts(spark, [dict(sale_id=1, customer_id=3, sale_total_price=2.5), dict(sale_id=2, customer_id=2),
                          dict(sale_id=3, customer_id=None, sale_total_price=9.0), dict(sale_id=4, customer_id=7)])
    report, facts = CU.merge_duplicates(member, fact)
    got = {r.customer_id: r for r in report.collect()}
    assert {k: (r.customer_email, r.merged_members, r.orders_count, r.total_spent) for k, r in got.items()} == {
        2: ("a@x", 2, 2, 2.5), 4: (" ", 1, 0, None), 7: (" ", 1, 1, None)}
    assert (got[2].customer_age, got[2].customer_country) == (30, "Chile")
    assert {r.sale_id: r.customer_id for r in facts.collect()} == {1: 2, 2: 2, 3: None, 4: 7}
    again, _ = CU.merge_duplicates(report.select(*member.columns), facts)
    assert {r.merged_members for r in again.collect()} == {1}


def test_very_large_and_very_small_prices_count(spark):
    fact = _facts(spark, [dict(sale_id=1, sale_total_price=1e29), dict(sale_id=2, sale_total_price=5.0),
                          dict(sale_id=3, customer_id=1, sale_total_price=3e-12)])
    customer = _members(spark, [])
    got = {r.customer_id: r.total_spent for r in M.customers_top10(fact, customer).collect()}
    assert got == {None: pytest.approx(1e29, rel=1e-9), 1: pytest.approx(3e-12, rel=1e-9)}
    average = avg_order_total(fact.where("sale_id < 3"), ["customer_id"]).first().avg_order_value
    assert average == pytest.approx(5e28, rel=1e-9)


def test_snapshots_follow_the_order_of_loads(spark):
    star = star_inputs(Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-empty-")))
    star["fact_sales"] = _facts(spark, [dict(sale_id=1, store_id=1, sale_total_price=2.0), dict(sale_id=2, store_id=2, sale_total_price=3.0),
                                        dict(sale_id=3, store_id=1, sale_total_price=50.0)])
    now = dt.datetime(2024, 1, 1)
    loads = spark.createDataFrame([(1, "z", now), (2, "b", now), (3, "a", now)], "load_no bigint, load_id string, committed_at timestamp")
    placed = spark.createDataFrame([(1, 2), (2, 3)], "sale_id bigint, load_no bigint")
    target = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-history-"))
    rows = mart_history(loads, placed, star, target).collect()
    assert len(rows) == 60
    assert {r.load_id: (r.row_count, r.revenue) for r in rows if r.mart_name == "stores_top5"} == {"z": (0, None), "b": (1, 2.0), "a": (2, 5.0)}
    assert {r.revenue for r in rows if r.mart_name == "stores_avg_check"} == {None}


def test_a_snapshot_joins_and_adds_up_nothing_again(spark):
    star = star_inputs(Warehouse(spark, data_dir("sf0.001")))
    placed = star["fact_sales"].withColumn("load_no", F.nullif(F.col("sale_id") % 4, F.lit(3)))
    now = M.FactSummary.of(placed, per=("load_no",)).running("load_no", star).up_to(1)
    for name in ("products_best", "customers_top10", "stores_avg_check", "suppliers_top5", "time_monthly"):
        found = M.MARTS[name](dict(star, fact_sales=now))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Join|Aggregate|BroadcastExchange", plan), name
        direct = M.MARTS[name](dict(star, fact_sales=placed.where("load_no <= 1").drop("load_no")))
        assert sorted(found.collect(), key=repr) == sorted(direct.collect(), key=repr), name


def test_last_snapshot_equals_the_current_marts(spark):
    folder = data_dir("sf0.001")
    history = jobs.mart_history(spark, folder)
    last = {r.mart_name: r.row_count for r in history.where("load_no = 12").collect()}
    assert last == {r.mart_name: r.row_count for r in jobs.refresh_marts(spark, folder).collect()}
