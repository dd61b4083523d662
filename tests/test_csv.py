"""CSV files split over many tasks, against Spark's own reader, which takes one for each."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from pawstar.schema import RAW_TEXT_COLUMNS
from pawstar.sources.csv import read_sales_csv

COLUMNS = [c for c in RAW_TEXT_COLUMNS if c != "source_file"]
# Made-up fields: quotes, commas and line breaks where they hurt.
FIELDS = ["", '""', "a", "x y", ' "b"', 'in"ner', '5" pipe', '"q"', '"a,b"', '"a\nb"', '"\n\n"', '"say ""no"", twice"', '"""\n"""', '"x"tail', '" ,\n"",\n"', "\\", '"é\n,"']


def _whole_files(spark, pattern):
    reader = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    return reader.csv(pattern).select(*COLUMNS, F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1).alias("source_file"))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_small_files_are_read_whole_without_a_shuffle(spark, end):
    rng, folder = random.Random(8), tempfile.mkdtemp(prefix="pawstar-csv-")
    for name, rows in (("one.csv", 300), ("two.csv", 30), ("none.csv", 0)):
        order = rng.sample(COLUMNS, k=len(COLUMNS))
        lines = [",".join(order), *(",".join(rng.choices(FIELDS[1:], k=len(order))) for _ in range(rows))]
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write((end if rows == 30 else "") + end.join(lines) + (end + end if rows == 30 else ""))
    found = read_sales_csv(spark, folder).select(RAW_TEXT_COLUMNS)
    split = _read_in_parts(spark, folder, "1000")
    assert found.count() == 330
    assert sorted(found.collect(), key=repr) == sorted(split, key=repr)
    stages = found._jdf.queryExecution().executedPlan().toString().split("Union")[1].split("\n")
    first = next(i for i, line in enumerate(stages) if "Scan text" in line)
    assert not any("Exchange" in line for line in stages[:first])


def _read_in_parts(spark, folder, size):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        return read_sales_csv(spark, folder).select(RAW_TEXT_COLUMNS).collect()
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_read_in_parts(spark, end):
    rng, folder = random.Random(7), tempfile.mkdtemp(prefix="pawstar-csv-")
    for name, rows in (("one.csv", 400), ("two.csv", 30), ("none.csv", 0)):
        lines = [",".join(COLUMNS), *(",".join([str(i), *rng.choices(FIELDS, k=len(COLUMNS) - 1)]) for i in range(rows))]
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(end.join(lines) + end + (end if rows == 30 else ""))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    expected = _whole_files(spark, folder).select(RAW_TEXT_COLUMNS).collect()
    spark.conf.set(setting, "3000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        found = read_sales_csv(spark, folder).select(RAW_TEXT_COLUMNS).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(found) == 430
    assert sorted(found, key=repr) == sorted(expected, key=repr)
