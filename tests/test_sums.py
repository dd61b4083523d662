"""Marts built from stored sums equal those built from all facts."""

import datetime as dt
import tempfile

from pawstar.plans.batch import create_star, refresh_marts, star_inputs
from pawstar.plans.marts import MARTS
from pawstar.plans.sums import unsummed
from pawstar.schema import FACT_COLUMNS, ddl
from pawstar.sources.tables import Warehouse


def _facts(spark, first, count):
    rows = [dict(sale_id=n, customer_id=n % 3 or None, product_id=n % 5, store_id=1, supplier_id=n % 2, sale_date=dt.date(2024, n % 12 + 1, 1),
                 sale_quantity=n % 4, sale_total_price=None if n % 7 == 0 else n / 4) for n in range(first, first + count)]
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], ddl(FACT_COLUMNS))


def _rows(df):
    """Averages of unit prices are sums of doubles, whose last digits depend on their order."""
    return sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())


def _check(spark, wh, loads):
    """``loads`` are the fact loads that a refresh has to read."""
    assert [p.load_id for p in unsummed(wh)[1]] == loads
    refresh_marts(wh)
    assert unsummed(wh)[1] == []
    full = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-full-"))
    refresh_marts(wh, star=star_inputs(wh), target=full)
    for name in MARTS:
        assert _rows(wh.read(name)) == _rows(full.read(name)), name


def test_a_refresh_reads_new_facts_only(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="pawstar-sums-"))
    create_star(wh)
    wh.append("fact_sales", _facts(spark, 1, 40), "one")
    _check(spark, wh, ["created", "one"])
    wh.append("fact_sales", _facts(spark, 41, 30), "two")
    _check(spark, wh, ["two"])
    with wh.load("corrected") as load:
        load.replace("fact_sales", _facts(spark, 10, 20))
    wh.append("fact_sales", _facts(spark, 71, 5), "three")
    _check(spark, wh, ["corrected", "three"])


def test_facts_below_the_own_loads_are_summed_each_time(spark):
    folder = tempfile.mkdtemp(prefix="pawstar-below-")
    outside, wh = f"{folder}/fact_sales.parquet", Warehouse(spark, folder)
    _facts(spark, 1, 20).write.parquet(outside)
    wh.append("fact_sales", _facts(spark, 100, 10), "own")
    with wh.load("members") as load:
        for name, df in star_inputs(wh).items():
            if name != "fact_sales":
                load.append(name, df)
    _check(spark, wh, ["own"])
    _facts(spark, 21, 5).write.mode("append").parquet(outside)
    _check(spark, wh, [])
