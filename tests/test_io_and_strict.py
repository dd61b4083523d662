"""CSV round trip and strict-profile checks on hand-made stars."""

import datetime as dt
import tempfile

from folders import data_dir
from pawstar import jobs
from pawstar.plans.strict import star_constraint_violations, strict_load_violations
from pawstar.plans.raw import type_raw_sales
from pawstar.schema import DIMENSIONS, FACT_COLUMNS, RAW_TEXT_COLUMNS, ddl, dimension_ddl
from pawstar.sources.csv import read_sales_csv, write_sales_csv


def test_csv_round_trip_keeps_text_exactly(spark):
    raw = jobs.raw_sales(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="pawstar-csv-") + "/out"
    write_sales_csv(raw, folder)
    back = read_sales_csv(spark, folder + "/*.csv")
    assert back.columns == RAW_TEXT_COLUMNS
    cols = RAW_TEXT_COLUMNS[1:]
    assert raw.select(cols).exceptAll(back.select(cols)).count() == 0
    assert back.select(cols).exceptAll(raw.select(cols)).count() == 0
    assert back.where("source_file NOT LIKE 'part-%'").count() == 0


def _empty_star(spark):
    star = {d.table: spark.createDataFrame([], dimension_ddl(d)) for d in DIMENSIONS}
    star["fact_sales"] = spark.createDataFrame([], ddl(FACT_COLUMNS))
    return star


def test_star_constraint_violations_lists_each_row(spark):
    star = _empty_star(spark)
    seller_cols = dimension_ddl(next(d for d in DIMENSIONS if d.name == "seller"))
    star["dim_seller"] = spark.createDataFrame([
        (1, "A", "B", "a@x", "PL", "1"),
        (1, "A", "B", "b@x", "PL", "1"),
        (2, "C", "D", "c@x", "PL", "1"),
        (3, "C", "D" * 51, "c@x", "PL", "1"),
        (None, "E", "F", None, "PL", "1"),
    ], seller_cols)
    star["fact_sales"] = spark.createDataFrame([
        (10, None, 2, None, None, None, dt.date(2021, 1, 1), 1, 1.0, None),
        (11, None, 9, None, None, None, None, None, None, None),
        (11, None, None, None, None, None, None, None, None, None),
    ], ddl(FACT_COLUMNS))
    got = sorted((tuple(r) for r in star_constraint_violations(star).collect()), key=repr)
    want = sorted([
        ("dim_seller", "primary_key", "seller_id", None, None),
        ("dim_seller", "primary_key", "seller_id", 1, "1"),
        ("dim_seller", "primary_key", "seller_id", 1, "1"),
        ("dim_seller", "unique", "seller_email", 2, "c@x"),
        ("dim_seller", "unique", "seller_email", 3, "c@x"),
        ("dim_seller", "not_null", "seller_email", None, None),
        ("dim_seller", "too_long", "seller_last_name", 3, "D" * 51),
        ("fact_sales", "primary_key", "sale_id", 11, "11"),
        ("fact_sales", "primary_key", "sale_id", 11, "11"),
        ("fact_sales", "foreign_key", "seller_id", 11, "9"),
    ], key=repr)
    assert got == want


def test_strict_load_violations_on_hand_rows(spark):
    row = {c: None for c in RAW_TEXT_COLUMNS}
    row.update(source_file="f.csv", customer_email="a@x", seller_email="s@x", product_name="P", product_category="C",
               product_release_date="1/2/2020", product_brand="B", product_color="K", product_size="S",
               store_email="st@x", store_phone="1")
    rows = [
        dict(row, id="1"),
        dict(row, id="2", customer_email="b@x", seller_email="t@x", product_name="Q", store_phone="2", supplier_email="x@x"),
        dict(row, id="3", customer_email=None, seller_email="u@x", product_name="R", product_release_date="2020-01-02",
             store_phone="3", customer_first_name="n" * 51, product_description="d" * 90),
    ]
    schema = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_TEXT_COLUMNS) for r in rows], schema)
    got = sorted(tuple(r) for r in strict_load_violations(type_raw_sales(raw)).collect())
    assert got == sorted([
        ("dim_customer", "not_null", "customer_email", 1),
        ("dim_customer", "too_long", "customer_first_name", 1),
        ("dim_product", "not_null", "product_release_date", 1),
    ])
