"""Mart edge cases on hand-made stars, and the one-scan summary path."""

import datetime as dt

import pytest

from folders import data_dir
from pawstar import jobs
from pawstar.plans import marts as M
from pawstar.schema import FACT_COLUMNS, PRODUCT, ddl, dimension_ddl

FACT_DDL = ddl(FACT_COLUMNS)


def _fact(spark, rows):
    full = [(i + 1, r.get("customer_id"), None, r.get("product_id"), r.get("store_id"), r.get("supplier_id"),
             r.get("sale_date"), r.get("qty"), r.get("price"), None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, FACT_DDL)


def _product(spark, rows):
    cols = PRODUCT.stored_columns
    full = []
    for pid, name, rating, reviews in rows:
        row = {c: None for c in cols}
        row.update(product_id=pid, product_name=name, product_category="Toys", product_release_date=dt.date(2020, 1, 1),
                   product_brand="B", product_color="C", product_size="S", product_rating=rating, product_reviews=reviews)
        full.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(full, dimension_ddl(PRODUCT))


def test_month_over_month_restarts_each_year(spark):
    d = dt.date
    fact = _fact(spark, [
        dict(sale_date=d(2021, 11, 3), price=100.0, qty=1),
        dict(sale_date=d(2021, 12, 3), price=150.0, qty=1),
        dict(sale_date=d(2022, 1, 3), price=10.0, qty=1),
        dict(sale_date=d(2022, 2, 3), price=0.0, qty=1),
        dict(sale_date=d(2022, 3, 3), price=5.0, qty=1),
        dict(sale_date=d(2022, 5, 3), price=20.0, qty=2),
        dict(sale_date=None, price=7.0, qty=None),
    ])
    got = {(r.year, r.month): (r.prev_revenue, r.mom_growth) for r in M.time_revenue_comp(fact).collect()}
    assert got[(2021, 11)] == (None, None)
    assert got[(2021, 12)] == (100.0, 0.5)
    assert got[(2022, 1)] == (None, None)
    assert got[(2022, 2)] == (10.0, -1.0)
    assert got[(2022, 3)] == (0.0, None)
    assert got[(2022, 5)] == (5.0, 3.0)
    assert got[(None, None)] == (None, None)


def test_top_k_ties_and_unrated_products(spark):
    product = _product(spark, [(1, "a", 4.0, 10), (2, "b", 4.0, 10), (3, "c", None, 5), (4, "d", 2.0, None)])
    fact = _fact(spark, [
        dict(product_id=2, qty=5, price=1.0), dict(product_id=1, qty=5, price=1.0),
        dict(product_id=3, qty=1, price=1.0), dict(product_id=4, qty=1, price=None),
        dict(product_id=None, qty=5, price=2.0), dict(product_id=4, qty=2, price=3.0),
    ])
    top = [r.product_id for r in M.products_top10(fact, product).collect()]
    assert top == [1, 2, None, 4, 3]
    worst = M.products_worst(fact, product).collect()
    assert [r.product_id for r in worst][:2] == [3, None]
    best = {r.product_id: r for r in M.products_best(fact, product).collect()}
    assert best[4].total_reviews is None and best[1].total_reviews == 10 and best[4].total_quantity == 3
    reviewed = M.products_most_reviewed(fact, product).collect()
    assert [r.product_id for r in reviewed] == [1, 2, 3, 4, None]


def test_correlation_is_null_for_constant_ratings(spark):
    product = _product(spark, [(1, "a", 3.0, 1), (2, "b", 3.0, 1)])
    fact = _fact(spark, [dict(product_id=1, qty=1, price=1.0), dict(product_id=2, qty=9, price=1.0)])
    assert M.rating_sales_corr(fact, product).collect()[0][0] is None
    empty = _fact(spark, [])
    assert M.rating_sales_corr(empty, product).collect()[0][0] is None


def test_average_check_counts_unpriced_sales(spark):
    customer = spark.createDataFrame([(1, "c@x")], "customer_id bigint, customer_email string")
    fact = _fact(spark, [dict(customer_id=1, price=10.0), dict(customer_id=1, price=None), dict(customer_id=None, price=None)])
    got = {r.customer_id: r for r in M.customer_avg_check(fact, customer).collect()}
    assert (got[1].total_spent, got[1].orders_count, got[1].avg_check) == (10.0, 2, 5.0)
    assert (got[None].total_spent, got[None].orders_count, got[None].avg_check) == (None, 1, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_path_matches_direct_marts(spark, scale):
    star = jobs.read_star(spark, data_dir(scale))
    summary = dict(star, fact_sales=M.FactSummary.of(star["fact_sales"]))
    for name, build in M.MARTS.items():
        direct = sorted(build(star).collect(), key=repr)
        shared = sorted(build(summary).collect(), key=repr)
        if name == "rating_sales_corr":
            assert direct[0][0] == pytest.approx(shared[0][0], rel=1e-12)
        else:
            assert direct == shared, name
