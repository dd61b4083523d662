"""Batch and stream loads in one warehouse, retries, and CSV exports as they come."""

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from pawstar import jobs
from pawstar.plans import batch as B
from pawstar.schema import DIMENSIONS
from pawstar.session import scratch_path, scratch_scope
from pawstar.sources.csv import read_sales_csv
from pawstar.sources.stream import header_number
from pawstar.sources.tables import Warehouse
from pawstar.streaming import job as SJ
from pawstar.streaming.events import decode_events


def test_batch_and_stream_loads_take_turns(spark, monkeypatch):
    folder = data_dir("sf0.001")
    raw = jobs.raw_sales(spark, folder)
    messages = spark.read.parquet(os.path.join(folder, "sales_messages.parquet"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-shared-"))
    monkeypatch.setattr(B, "refresh_marts", lambda *a, **k: {})
    B.run_batch(raw.where("source_file like '%0'"), wh, "day-1")
    middle = messages.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    SJ.apply_micro_batch(wh, messages.where(F.col("msg_offset") < middle), 0)
    B.run_batch(raw, wh, "another day")
    SJ.apply_micro_batch(wh, messages.where(F.col("msg_offset") >= middle), 1)
    facts = wh.read("fact_sales")
    assert facts.count() == facts.select("sale_id").distinct().count()
    for spec in DIMENSIONS:
        members = wh.read(spec.table)
        assert members.count() == members.select(spec.id_col).distinct().count() == members.select(*spec.key).distinct().count()
    monkeypatch.undo()
    B.refresh_marts(wh)
    revenue = wh.read("revenue_by_category").agg(F.sum("total_revenue")).first()[0]
    assert revenue == pytest.approx(facts.agg(F.sum("sale_total_price")).first()[0])


def test_micro_batches_may_come_in_any_order(spark):
    folder = data_dir("sf0.001")
    messages = spark.read.parquet(os.path.join(folder, "sales_messages.parquet"))
    middle = messages.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    early, late = messages.where(F.col("msg_offset") < middle), messages.where(F.col("msg_offset") >= middle)
    seen = []
    for batches in ([messages], [late, early]):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-order-"), base=Warehouse(spark, folder))
        for i, batch in enumerate(batches):
            SJ.apply_micro_batch(wh, batch, i, compact_every=1)
        seen.append({s.table: sorted(wh.read(s.table).select(*s.columns).collect(), key=repr) for s in DIMENSIONS})
    assert seen[0] == seen[1]


def test_a_header_numbers_messages(spark):
    # Made-up message headers.
    rows = [([("n", b"7"), ("x", b"1"), ("n", b"12")],), ([("n", b"seven")],), ([],), (None,)]
    table = spark.createDataFrame(rows, "headers array<struct<key string, value binary>>")
    assert [r[0] for r in table.select(header_number("n")).collect()] == [12, None, None, None]


def test_a_retry_builds_marts_that_failed(spark, monkeypatch):
    raw = jobs.raw_sales(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-retry-"))

    def fail(*args, **kwargs):
        raise RuntimeError("no marts today")

    monkeypatch.setattr(B, "refresh_marts", fail)
    with pytest.raises(RuntimeError):
        B.run_batch(raw, wh, "day-1")
    monkeypatch.undo()
    again = B.run_batch(raw, wh, "day-1")
    assert again["fact_sales"] == 0 and again["revenue_by_category"] > 0 and wh.has("revenue_by_category")


def test_a_load_is_seen_whole_or_not_at_all(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-partial-"))
    wh.append("notes", spark.range(3), "one")
    before = wh.as_committed()
    with pytest.raises(ZeroDivisionError), wh.load("two") as load:
        load.append("notes", spark.range(5))
        1 / 0
    with wh.load("three") as load:
        load.append("notes", spark.range(2))
        load.append("more", spark.range(1))
        assert wh.read("notes").count() == 3 and not wh.has("more")
    assert wh.read("notes").count() == 5 and wh.read("more").count() == 1
    assert before.read("notes").count() == 3 and not before.has("more")


@pytest.mark.parametrize("name", ["001", "1", "2024/01", "a=b c%20?", "é"])
def test_any_text_names_a_load(spark, name):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-names-"))
    wh.append("notes", spark.range(2), "0" + name)
    assert wh.append("notes", spark.range(3), name) == 3 and wh.append("notes", spark.range(3), name) is None
    found = {r.load_id: r["count"] for r in wh.read_versions("notes").groupBy("load_id").count().collect()}
    assert found == {"0" + name: 2, name: 3}


def test_every_message_counts_once(spark):
    folder = data_dir("sf0.001")
    messages = spark.read.parquet(os.path.join(folder, "sales_messages.parquet"))
    half = messages.where("msg_offset % 2 = 0")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-once-"))
    SJ.apply_micro_batch(wh, half, 0, compact_every=1)
    SJ.apply_micro_batch(wh, messages.unionAll(half), 0, compact_every=1)  # another stream, whose numbers start anew
    assert wh.read("stream_status").count() == messages.count()
    facts = wh.read("fact_sales").count()
    SJ.apply_micro_batch(wh, messages, 7)
    assert wh.read("stream_status").count() == messages.count() and wh.read("fact_sales").count() == facts
    SJ.apply_micro_batch(wh, messages.withColumn("topic", F.lit("other")), 0)
    assert wh.read("stream_status").count() == 2 * messages.count() and wh.read("fact_sales").count() == 2 * facts


def test_a_scratch_scope_holds_for_its_own_thread(spark):
    seen = []
    with scratch_scope(spark, "mine") as folder:
        other = threading.Thread(target=lambda: seen.append(scratch_path(spark, "x")))
        other.start()
        other.join()
        assert scratch_path(spark, "x").startswith(folder) and not seen[0].startswith(folder)


def test_only_whole_json_is_accepted(spark):
    # Payloads made up for this test; only the last is JSON.
    payloads = ["{'id': '1'}", '{"id":"4"} junk}', '{"id":"1"}}', '{"id": NaN}', '{"id":"1"},{"id":"2"}', '{"id":"1"}] junk}', '{"id":"1"}], {"x":1}', '{"id":"7"}']
    rows = decode_events(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()
    assert {r.payload: r.corrupt_payload for r in rows} == {p: p for p in payloads[:-1]} | {payloads[-1]: None}


def test_csv_files_are_bound_by_their_own_headers(spark):
    # Made-up exports with different column order, one without ids.
    folder = tempfile.mkdtemp(prefix="pawstar-csv-")
    files = {
        "MOCK_DATA.csv": 'id,customer_first_name,customer_email\n1,Ann,a@x\n2,"B\nob",b@x\n',
        "MOCK_DATA (1).csv": "customer_email,id,customer_first_name\nc@x,1,Cid\n",
        "MOCK+DATA.csv": "customer_first_name,customer_email\nDee,d@x\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    rows = read_sales_csv(spark, folder + "/*.csv").select("source_file", "id", "customer_first_name", "customer_email").collect()
    assert {tuple(r) for r in rows} == {
        ("MOCK_DATA.csv", "1", "Ann", "a@x"), ("MOCK_DATA.csv", "2", "B\nob", "b@x"),
        ("MOCK_DATA (1).csv", "1", "Cid", "c@x"), ("MOCK+DATA.csv", "1", "Dee", "d@x"),
    }
