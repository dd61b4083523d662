"""Message encoding, decoding, cleaning and status on hand-made messages.

All payloads here are made up for the tests, including the malformed ones.
"""

import json

from pyspark.sql import functions as F

from folders import data_dir
from pawstar import jobs
from pawstar.functions.text import blank_to_null
from pawstar.streaming.events import MESSAGE_FIELDS, decode_events, prepare_messages


def _messages(spark, payloads):
    rows = [(i, "sales_data", None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset bigint, topic string, received_at timestamp, payload string")


def test_decode_keeps_bad_payloads_whole(spark):
    payloads = [
        '{"id": "1", "customer_age": 41, "sale_quantity": 3.5, "extra": "x", "sale_date": null}',
        '{"id": "2", "customer_email": "a@x", "customer_email": "b@x"}',
        '{"id": "3"',
        "not json",
        "[1, 2]",
        None,
        '{"id": "4"} trailing',
        '  {"id": " 5 "}  ',
    ]
    rows = decode_events(_messages(spark, payloads)).orderBy("msg_offset").collect()
    assert rows[0].corrupt_payload is None and rows[0].customer_age == "41" and rows[0].sale_quantity == "3.5"
    assert rows[0].sale_date is None and rows[0].product_name is None
    assert rows[1].customer_email == "b@x"
    assert [r.corrupt_payload for r in rows[2:7]] == ['{"id": "3"', "not json", "[1, 2]", "", '{"id": "4"} trailing']
    assert all(r.id is None for r in rows[2:7])
    assert rows[7].corrupt_payload is None and rows[7].id == " 5 "


def test_status_reasons(spark):
    base = {c: "x" for c in MESSAGE_FIELDS}
    base.update(sale_date="5/14/2021", product_release_date="1/2/2020", sale_quantity="2", sale_total_price="3")
    payloads = [
        json.dumps(base),
        json.dumps(dict(base, sale_date="n/a")),
        json.dumps(dict(base, product_release_date="someday")),
        json.dumps(dict(base, customer_last_name="y" * 51)),
        json.dumps(dict(base, product_description="y" * 500)),
        json.dumps(dict(base, customer_last_name=" " + "y" * 50 + " ")),
        "{broken",
    ]
    got = [(r.status, r.reason) for r in prepare_messages(_messages(spark, payloads)).orderBy("msg_offset").collect()]
    assert got == [
        ("OK", None), ("OK", "no_sale_date"), ("OK", "no_release_date"), ("REJECTED", "too_long"),
        ("OK", None), ("OK", None), ("REJECTED", "malformed"),
    ]


def test_clean_defaults(spark):
    payload = json.dumps({"id": " 9 ", "product_brand": "  ", "product_size": None, "sale_quantity": "abc",
                          "sale_total_price": None, "customer_age": "-3.7", "sale_date": "14.05.2021"})
    row = prepare_messages(_messages(spark, [payload])).collect()[0]
    assert row.id == "9" and row.product_brand == "Unknown" and row.product_color == "Unknown"
    assert row.product_size == "Standard" and row.sale_quantity == 0 and row.sale_total_price == 0.0
    assert row.customer_age == -3 and str(row.sale_date) == "2021-05-14"


def test_publish_then_decode_round_trips(spark):
    folder = data_dir("odd")
    published = jobs.publish_sales_events(spark, folder)
    assert [r.seq for r in published.select("seq").orderBy("seq").collect()] == list(range(1, published.count() + 1))
    decoded = decode_events(published.select(F.col("seq").alias("msg_offset"), F.col("value").alias("payload")))
    assert decoded.where(F.col("corrupt_payload").isNotNull()).count() == 0
    raw = jobs.raw_sales(spark, folder)
    expect = raw.select(*[blank_to_null(c).alias(c) for c in MESSAGE_FIELDS])
    got = decoded.select(*MESSAGE_FIELDS)
    assert expect.exceptAll(got).count() == 0 and got.exceptAll(expect).count() == 0


def test_messages_are_made_after_their_rows_are_sorted(spark):
    published = jobs.publish_sales_events(spark, data_dir("odd"))
    stored = spark.read.parquet(*{path.rsplit("/", 1)[0] for path in published.inputFiles() if "-ids-" in path})
    assert set(stored.columns) - {"_part", "_pos"} == set(MESSAGE_FIELDS)
