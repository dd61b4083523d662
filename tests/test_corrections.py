"""Customer scores, merged products and replaced files against plain versions."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from pawstar import jobs
from pawstar.plans import batch as B
from pawstar.plans import corrections as C
from pawstar.sources.tables import Warehouse


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_count_the_customers_below(spark, scale):
    sales = defaultdict(list)
    for f in jobs.read_star(spark, data_dir(scale))["fact_sales"].collect():
        if f.customer_id is not None and f.sale_date is not None:
            sales[f.customer_id].append(f)
    values = {c: (max(f.sale_date for f in own), len(own), round(sum(f.sale_total_price or 0 for f in own), 2)) for c, own in sales.items()}
    expected = {
        c: tuple(1 + 5 * sum(o[i] < own[i] for o in values.values()) // len(values) for i in range(3)) for c, own in values.items()
    }
    found = jobs.customer_scores(spark, data_dir(scale)).collect()
    assert {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in found} == expected
    assert all((r.last_sale_date, r.orders_count) == values[r.customer_id][:2] for r in found)


def test_no_customers_no_scores(spark):
    from pawstar.plans.customers import customer_scores

    assert customer_scores(jobs.read_star(spark, data_dir("sf0.001"))["fact_sales"].limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vague_products_join_their_only_twin(spark, scale):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-vague-"), base=Warehouse(spark, data_dir(scale)))
    B.load_star(jobs.raw_sales(spark, data_dir(scale)), wh, "batch")
    products, sales = wh.read("dim_product").collect(), wh.read("fact_sales").collect()
    same = lambda p: (p.product_name, p.product_category, p.product_release_date)
    vague = lambda p: (p.product_brand, p.product_color, p.product_size) == ("Unknown", "Unknown", "Standard")
    twins = {p.product_id: [t.product_id for t in products if same(t) == same(p) and not vague(t)] for p in products if vague(p)}
    into = {p: own[0] for p, own in twins.items() if len(own) == 1}
    report = C.merge_vague_products(wh, "merge").collect()
    assert {(r.product_id, r.twins, r.merged_into, r.sales) for r in report} == {
        (p, len(own), into.get(p), sum(f.product_id == p for f in sales)) for p, own in twins.items()
    }
    assert {p.product_id for p in wh.read("dim_product").collect()} == {p.product_id for p in products} - set(into)
    moved = {f.sale_id: f.product_id for f in wh.read("fact_sales").collect()}
    assert moved == {f.sale_id: into.get(f.product_id, f.product_id) for f in sales}


def test_a_file_loaded_again_replaces_its_sales(spark):
    folder = data_dir("sf0.001")
    raw = jobs.raw_sales(spark, folder)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-files-"), base=Warehouse(spark, folder))
    stored = wh.read("fact_sales").count()
    assert C.load_files(raw, wh, "first").count() == 0
    name, lines = raw.groupBy("source_file").count().orderBy("source_file").first()
    for load in ("second", "third"):
        removed = C.load_files(raw.where(F.col("source_file") == name).limit(3), wh, load).collect()
        assert [tuple(r) for r in removed] == [(name, lines if load == "second" else 3)]
        assert {r.source_file: r.facts for r in C.sales_per_file(wh).collect()}[name] == 3
        facts = wh.read("fact_sales")
        assert facts.count() == stored + raw.count() - lines + 3 == facts.select("sale_id").distinct().count()
