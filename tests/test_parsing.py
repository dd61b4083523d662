"""Typing rules on hand-made values, including odd white space and bad text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pawstar.functions.parsing import batch_date, batch_double, batch_int, lenient_int, stream_date
from pawstar.functions.text import blank_to_null, is_blank, is_padded, trim_to_null
from pawstar.plans.raw import type_raw_sales

NBSP = " "
IDEO = "　"


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_batch_int(spark):
    values = ["41", "41.0", "3.7", "-3.7", " 12 ", f"{NBSP}7\t", "unknown", "1e3", "", "  ", None, "2147483647", "2147483648", "+5", "3."]
    assert _apply(spark, batch_int, values) == [41, 41, 3, -3, 12, 7, None, None, None, None, None, 2147483647, None, 5, 3]


def test_batch_double(spark):
    values = ["12.30", "$12.30", "abc", "1e3", "-0.5", ".5", " 2.5 ", "NaN", "Infinity", "1d", None]
    assert _apply(spark, batch_double, values) == [12.3, None, None, 1000.0, -0.5, 0.5, 2.5, None, None, None, None]


def test_batch_date(spark):
    values = ["5/14/2021", "05/04/2021", "2/30/2021", "2021-05-14", "14.05.2021", "n/a", " 5/14/2021", "5/14/21", None]
    want = [dt.date(2021, 5, 14), dt.date(2021, 5, 4), None, None, None, None, None, None, None]
    assert _apply(spark, batch_date, values) == want


def test_stream_numbers_and_dates(spark):
    assert _apply(spark, lenient_int, ["-3.7", "1e3", " 4 ", "x", "9e10", None]) == [-3, 1000, 4, None, None, None]
    values = ["2021-5-4", "5/4/2021", "4.5.2021", "2021-02-30", " 2021-05-04", "n/a"]
    want = [dt.date(2021, 5, 4), dt.date(2021, 5, 4), dt.date(2021, 5, 4), None, None, None]
    assert _apply(spark, stream_date, values) == want


def test_white_space_helpers(spark):
    values = [" a ", f"{IDEO}b{NBSP}", "c", "", f"\t{IDEO}", None]
    assert _apply(spark, trim_to_null, values) == ["a", "b", "c", None, None, None]
    assert _apply(spark, is_blank, values) == [False, False, False, True, True, None]
    assert _apply(spark, is_padded, values) == [True, True, False, False, False, None]
    assert _apply(spark, blank_to_null, values) == [" a ", f"{IDEO}b{NBSP}", "c", None, None, None]


@pytest.fixture()
def raw_rows(spark):
    from pawstar.schema import RAW_TEXT_COLUMNS

    row = {c: None for c in RAW_TEXT_COLUMNS}
    row.update(source_file="f1.csv", id="7", customer_age="41.0", sale_date="5/14/2021", sale_total_price="1e3",
               sale_quantity="3.7", product_rating="abc", customer_email=" A@B.C ")
    odd = dict(row, id=None, customer_age="unknown", sale_date="2021-05-14", sale_total_price="$1")
    schema = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in RAW_TEXT_COLUMNS) for r in (row, odd)], schema)


def test_type_raw_sales(raw_rows):
    typed = type_raw_sales(raw_rows).orderBy(F.col("source_id").asc_nulls_last()).collect()
    first, second = typed
    assert first.source_id == 7 and first.customer_age == 41 and first.sale_quantity == 3
    assert first.sale_total_price == 1000.0 and first.sale_date == dt.date(2021, 5, 14)
    assert first.product_rating is None and first.customer_email == " A@B.C "
    assert second.source_id is None and second.customer_age is None and second.sale_date is None
    assert second.sale_total_price is None


def test_typing_twice_changes_nothing(raw_rows):
    once = type_raw_sales(raw_rows)
    twice = type_raw_sales(once)
    assert once.schema == twice.schema
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
