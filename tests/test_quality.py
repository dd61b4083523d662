"""Reports on raw rows made for the test."""

import datetime as dt

from pawstar.plans.quality import file_load_summary
from pawstar.schema import RAW_TEXT_COLUMNS


def _lines(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_TEXT_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS))


def test_lines_are_compared_by_a_short_digest_of_the_whole(spark):
    line = dict(source_file="a.csv", id="1", customer_email="x@y", sale_date="5/14/2021")
    others = [dict(line, customer_email="x@y1"), dict(line, id="1:", customer_email=None), dict(line, store_name=""), dict(line, store_name="-"),
              dict(line, store_name="a", store_city="b"), dict(line, store_name="a1:b", sale_date="n/a"), dict(line, store_name="ab")]
    summary = file_load_summary(_lines(spark, [line, line, *others, dict(line, source_file="b.csv")]))
    first, last = dt.date(2021, 5, 14), dt.date(2021, 5, 14)
    assert sorted(tuple(r) for r in summary.collect()) == [("a.csv", 9, 1, 8, 1, 1, first, last), ("b.csv", 1, 0, 1, 0, 0, first, last)]
    shuffled = [str(a.dataType()) for a in _exchanged(summary._jdf.queryExecution().executedPlan())]
    assert shuffled.count("StringType") <= 2  # the file's name, in both shuffles


def _exchanged(plan):
    """The columns that the plan's shuffles carry."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    if "Exchange" in plan.nodeName():
        out = plan.output()
        yield from (out.apply(i) for i in range(out.size()))
    children = plan.children()
    for i in range(children.size()):
        yield from _exchanged(children.apply(i))
