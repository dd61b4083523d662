"""Whole loads: batch runs, the strict load and the micro-batch stream job."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from folders import data_dir
from pawstar import jobs
from pawstar.plans import batch as B
from pawstar.schema import DIMENSIONS
from pawstar.sources.stream import read_message_files
from pawstar.sources.tables import Warehouse
from pawstar.streaming import job as SJ


def _overlay(spark, base):
    return Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-wh-"), base=Warehouse(spark, base))


def test_batch_run_is_repeatable_by_load_id(spark):
    folder = data_dir("odd")
    wh = _overlay(spark, folder)
    raw = jobs.raw_sales(spark, folder)
    first = B.run_batch(raw, wh, "load-1")
    assert first["raw_sales"] == first["fact_sales"] == raw.count()
    expected_new = {d.table: jobs.__dict__[f"insert_new_{d.name}s"](spark, folder).count() for d in DIMENSIONS}
    assert {d.table: first[d.table] for d in DIMENSIONS} == expected_new
    assert len(first) == 27
    before = {name: wh.read(name).count() for name in ["fact_sales", *[d.table for d in DIMENSIONS]]}
    again = B.run_batch(raw, wh, "load-1")
    assert all(v == 0 for v in again.values())
    assert {name: wh.read(name).count() for name in before} == before
    later = B.run_batch(raw, wh, "load-2")
    assert all(later[d.table] == 0 for d in DIMENSIONS)
    assert later["fact_sales"] == raw.count()
    ids = wh.read("fact_sales").select("sale_id")
    assert ids.distinct().count() == ids.count()


def test_initial_load_numbers_from_one(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-empty-"))
    counts = B.load_star(jobs.raw_sales(spark, folder), wh, "first")
    for spec in DIMENSIONS:
        ids = [r[0] for r in wh.read(spec.table).select(spec.id_col).collect()]
        assert sorted(ids) == list(range(1, counts[spec.table] + 1))


def test_stream_job_matches_whole_batch_and_survives_restart(spark):
    folder = data_dir("sf0.01")
    messages = spark.read.parquet(os.path.join(folder, "sales_messages.parquet"))
    source = tempfile.mkdtemp(prefix="pawstar-topic-")
    bounds = list(messages.selectExpr("percentile_approx(msg_offset, array(0.33, 0.66))").collect()[0][0])
    ranges = [(None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], None)]

    def drop(i):
        lo, hi = ranges[i]
        part = messages
        if lo is not None:
            part = part.where(F.col("msg_offset") >= lo)
        if hi is not None:
            part = part.where(F.col("msg_offset") < hi)
        part.coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
        time.sleep(1.1)

    wh = _overlay(spark, folder)
    checkpoint = tempfile.mkdtemp(prefix="pawstar-ckpt-")
    for i in range(2):
        drop(i)
    stream = read_message_files(spark, os.path.join(source, "*"), files_per_batch=1)
    SJ.run_stream(stream, wh, checkpoint, compact_every=2).awaitTermination()
    drop(2)
    stream = read_message_files(spark, os.path.join(source, "*"), files_per_batch=1)
    SJ.run_stream(stream, wh, checkpoint, compact_every=2).awaitTermination()
    stream = read_message_files(spark, os.path.join(source, "*"), files_per_batch=1)
    SJ.run_stream(stream, wh, checkpoint, compact_every=2).awaitTermination()

    star = SJ.current_star(wh)
    for spec in DIMENSIONS:
        whole = getattr(jobs, f"upsert_{spec.name}s_stream")(spark, folder)
        got = star[spec.table].select(*spec.stored_columns)
        assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0, spec.table
    facts = jobs.load_facts_stream(spark, folder).drop("msg_offset")
    stored = spark.read.parquet(os.path.join(folder, "fact_sales.parquet"))
    got = star["fact_sales"].join(stored.select("sale_id"), "sale_id", "left_anti")
    assert got.exceptAll(facts).count() == 0 and facts.exceptAll(got).count() == 0
    status = wh.read("stream_status")
    assert status.count() == messages.count()
    assert any(lid.endswith("-compact") for lid in wh.loads("dim_customer"))
    assert len(wh.loads("stream_status")) == 3
    assert wh.read("rejects").count() == status.where("status = 'REJECTED'").count()


def test_csv_files_to_a_new_warehouse(spark):
    from pawstar.sources.csv import write_sales_csv

    folder = data_dir("sf0.001")
    raw = jobs.raw_sales(spark, folder)
    landing = tempfile.mkdtemp(prefix="pawstar-landing-") + "/files"
    write_sales_csv(raw, landing)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-new-"))
    assert B.create_star(wh) == [d.table for d in DIMENSIONS] + ["fact_sales"]
    assert all(wh.read(name).count() == 0 for name in B.create_star(wh))
    counts = B.run_batch_files(spark, landing + "/*.csv", wh, "day-1")
    expected = B.load_star(raw, Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-ref-")), "ref")
    assert counts["raw_sales"] == counts["fact_sales"] == raw.count()
    assert {d.table: counts[d.table] for d in DIMENSIONS} == {d.table: expected[d.table] for d in DIMENSIONS}
    assert B.load_raw(raw, wh, "day-1") == 0
    assert wh.read("raw_sales").count() == raw.count()
    assert wh.has("revenue_by_category") and wh.read("revenue_by_category").count() == counts["revenue_by_category"]


def test_compaction_keeps_current_members(spark):
    folder = data_dir("sf0.001")
    wh = _overlay(spark, folder)
    messages = spark.read.parquet(os.path.join(folder, "sales_messages.parquet"))
    SJ.apply_micro_batch(wh, messages, 0, compact_every=0)
    before = {s.table: sorted(SJ.current_members(wh, s).collect(), key=repr) for s in DIMENSIONS}
    SJ.compact(wh)
    assert any(lid.endswith("-compact") for lid in wh.loads("dim_product"))
    after = {s.table: sorted(SJ.current_members(wh, s).collect(), key=repr) for s in DIMENSIONS}
    assert before == after
    SJ.apply_micro_batch(wh, messages, 0, compact_every=0)
    assert wh.read("stream_status").count() == messages.count()


def test_scratch_scope_removes_only_its_own_folder(spark):
    from pawstar.session import materialize, scratch_scope, shared_dir
    from pawstar.sources.tables import path_exists

    outside = materialize(spark.range(5), "outside")
    with scratch_scope(spark, "unit") as folder:
        inside = materialize(spark.range(3), "inside")
        assert inside.count() == 3 and path_exists(spark, folder)
    assert not path_exists(spark, folder)
    assert outside.count() == 5 and shared_dir(spark)


def test_published_rows_flow_through_the_stream_job(spark):
    from pawstar.sources.stream import publish_files
    from pawstar.streaming.events import prepare_messages

    folder = data_dir("sf0.001")
    topic = tempfile.mkdtemp(prefix="pawstar-pub-") + "/sales_data"
    sent = publish_files(jobs.publish_sales_events(spark, folder), topic)
    assert sent == jobs.raw_sales(spark, folder).count()
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-empty-"))
    stream = read_message_files(spark, topic)
    SJ.run_stream(stream, wh, tempfile.mkdtemp(prefix="pawstar-ckpt-")).awaitTermination()
    classified = prepare_messages(spark.read.parquet(topic)).select("status", "reason").collect()
    assert not any(r.reason == "malformed" for r in classified)
    dated = sum(1 for r in classified if r.status == "OK" and r.reason != "no_sale_date")
    counts = SJ.star_counts(wh)
    assert counts["fact_sales"] == dated
    assert counts["rejects"] == sum(1 for r in classified if r.status == "REJECTED")
    assert all(counts[d.table] > 0 for d in DIMENSIONS)
