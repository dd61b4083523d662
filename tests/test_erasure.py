"""Erasure of customers.  All names, e-mails and broken messages here are made up for the test."""

import json
import tempfile

import pytest

from pawstar.plans.batch import refresh_marts
from pawstar.plans.erasure import forget_customers
from pawstar.schema import CUSTOMER, FACT_COLUMNS, RECORD_COLUMNS, ddl, dimension_ddl
from pawstar.sources.tables import Warehouse
from pawstar.streaming.events import MESSAGE_FIELDS, decode_events

PAYLOADS = [
    json.dumps({"id": "1", "customer_email": " ANN@x.org", "customer_age": 5, "store_name": "Paws", "other": "Ann"}),
    json.dumps({"id": "2", "customer_email": "joann@x.org", "customer_age": 6}),
    '{"id": 3, "customer_email": "Ann@X.org", "customer_',
    "😀joann@x.org and nomail, cut",
    "nobody@x.org cut",
    "",
    None,
]


@pytest.fixture
def warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-erasure-"))

    def store(name, columns, types, rows):
        wh.append(name, spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], types), "first")

    store("dim_customer", CUSTOMER.stored_columns, dimension_ddl(CUSTOMER), [
        dict(customer_id=n, customer_email=e, customer_first_name=f"name {n}", customer_age=n)
        for n, e in [(2, "Ann@x.org "), (3, "ann@x.org"), (4, "joann@x.org"), (5, " "), (6, " "), (7, "nomail")]])
    store("fact_sales", FACT_COLUMNS, ddl(FACT_COLUMNS), [
        dict(sale_id=n, customer_id=c, sale_total_price=1.0) for n, c in enumerate([2, 3, 3, 4, 5, None])])
    text = ["source_file", "id", *RECORD_COLUMNS]
    store("mock_sales", text, ", ".join(f"{c} string" for c in text), [
        dict(source_file="a", id=str(n), customer_email=e, customer_pet_name="Rex", store_name="Paws")
        for n, e in enumerate(["ann@x.org", "ann@x.org", "\tANN@x.org", "joann@x.org", " ", None])])
    store("sales_messages", ["msg_offset", "payload"], "msg_offset bigint, payload string", [
        dict(msg_offset=n, payload=p) for n, p in enumerate(PAYLOADS)])
    refresh_marts(wh)
    return wh


def _requests(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id bigint")


def test_every_trace_of_a_person_goes_and_sales_stay(spark, warehouse):
    sales = sorted(map(repr, warehouse.read("fact_sales").collect()))
    report = forget_customers(_requests(spark, 3, 5, 7, 99), warehouse, "june")
    expected = {(2, 2, 3, 3, 3), (5, 1, 0, 0, 1), (7, 1, 0, 1, 0)}
    assert {tuple(r) for r in report.collect()} == expected

    members = {r.customer_id: (r.customer_email, r.customer_first_name, r.customer_age) for r in warehouse.read("dim_customer").collect()}
    assert members == {n: (f"forgotten-{n}", None, None) for n in (2, 3, 5, 7)} | {4: ("joann@x.org", "name 4", 4), 6: (" ", "name 6", 6)}
    raw = {r.id: (r.customer_email, r.customer_pet_name, r.store_name) for r in warehouse.read("mock_sales").collect()}
    assert raw == {str(n): (None, None, "Paws") for n in range(3)} | {
        "3": ("joann@x.org", "Rex", "Paws"), "4": (" ", "Rex", "Paws"), "5": (None, "Rex", "Paws")}
    payloads = {r.msg_offset: r.payload for r in warehouse.read("sales_messages").collect()}
    assert {n: payloads[n] for n in (1, 4, 5, 6)} == {n: PAYLOADS[n] for n in (1, 4, 5, 6)}
    assert payloads[2] is payloads[3] is None and "nn" not in payloads[0]
    again = decode_events(warehouse.read("sales_messages").where("msg_offset = 0")).first()
    assert {c: again[c] for c in MESSAGE_FIELDS if again[c]} == {"id": "1", "store_name": "Paws"} and again.corrupt_payload is None
    assert sorted(map(repr, warehouse.read("fact_sales").collect())) == sales
    top = {r.customer_id: r.customer_email for r in warehouse.read("customers_top10").collect()}
    assert top[3] == "forgotten-3" and top[4] == "joann@x.org"

    assert len(warehouse.superseded("mock_sales")) == len(warehouse.superseded("dim_customer")) == 1
    assert warehouse.superseded("fact_sales") == []
    assert {tuple(r) for r in forget_customers(_requests(spark, 4), warehouse, "june").collect()} == expected
    assert warehouse.read("dim_customer").where("customer_id = 4").first().customer_email == "joann@x.org"


def test_no_request_changes_nothing(spark, warehouse):
    before = {n: sorted(map(repr, warehouse.read(n).collect())) for n in ("mock_sales", "sales_messages", "dim_customer")}
    assert forget_customers(_requests(spark), warehouse, "none").count() == 0
    for name, rows in before.items():
        assert sorted(map(repr, warehouse.read(name).select(*warehouse.read(name).columns).drop("written_by").collect())) == rows
