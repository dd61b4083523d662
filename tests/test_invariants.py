"""Invariants: results do not depend on partitioning, and the typing rules
agree with a plain-Python statement of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from folders import data_dir
from pawstar import jobs
from pawstar.functions.parsing import batch_date, batch_double, batch_int, lenient_int

WHITE = "".join(chr(c) for c in [9, 10, 32, 160, 12288])


def _strip(text):
    return text.strip(WHITE)


def py_batch_int(text):
    if text is None:
        return None
    t = _strip(text)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    whole = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return whole if -(2**31) <= whole < 2**31 else None


def py_batch_double(text):
    if text is None:
        return None
    t = _strip(text)
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None


def py_lenient_int(text):
    value = py_batch_double(text)
    if value is None or value != value or abs(value) == float("inf"):
        return None
    whole = int(value)
    return whole if -(2**31) <= whole < 2**31 else None


def py_batch_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    month, day, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


numberish = st.text(alphabet="0123456789+-.eE " + WHITE[:2] + "x", max_size=12)
dateish = st.text(alphabet="0123456789/", max_size=10)


@settings(max_examples=5, deadline=None)
@given(st.lists(numberish, min_size=50, max_size=200), st.lists(dateish, min_size=50, max_size=200))
def test_typing_rules_match_plain_python(spark, numbers, dates):
    df = spark.createDataFrame([(v,) for v in numbers], "v string")
    got = df.select(batch_int("v"), batch_double("v"), lenient_int("v")).collect()
    for text, (i, d, li) in zip(numbers, got):
        assert i == py_batch_int(text), text
        assert d == py_batch_double(text), text
        assert li == py_lenient_int(text), text
    dd = spark.createDataFrame([(v,) for v in dates], "v string")
    for text, (value,) in zip(dates, dd.select(batch_date("v")).collect()):
        assert value == py_batch_date(text), text


def test_results_do_not_depend_on_partition_count(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            facts = jobs.load_facts_batch(spark, folder).collect()
            members = jobs.upsert_products_stream(spark, folder).collect()
            marts = jobs.customers_by_country(spark, folder).collect()
            results.append((sorted(facts), sorted(members, key=repr), sorted(marts, key=repr)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
