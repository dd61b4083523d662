"""What each load left behind: mart snapshots per load, and the size of every table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawstar.plans.marts import MARTS, FactSummary
from pawstar.schema import DIMENSIONS
from pawstar.session import run_concurrently
from pawstar.sources.tables import LOAD_COLUMN, Warehouse

_REVENUE = ("sale_total_price", "total_revenue", "total_spent")


def _revenue(table: DataFrame):
    """Sum of the table's revenue column, NULL if it has none."""
    found = [c for c in _REVENUE if c in table.columns]
    return (F.sum(found[0]) if found else F.lit(None)).cast("double").alias("revenue")


def mart_history(loads: DataFrame, fact_loads: DataFrame, star: dict[str, DataFrame], target: Warehouse) -> DataFrame:
    """Append to every mart, per load, its rows over the facts stored up to that load,
    and return row count and revenue of each.

    The facts are read once and summed per load and member, as running totals beside the
    member's attributes; a snapshot picks the totals that hold at its load.  ``load_no`` alone orders the loads.  A
    snapshot stored before is left as it is.
    """
    fact = star["fact_sales"].join(fact_loads.select("sale_id", "load_no"), "sale_id")
    summary = FactSummary.of(fact, per=("load_no",)).running("load_no", star)
    listed = loads.select("load_no", "load_id", "committed_at").distinct()
    names = [(r.load_no, r.load_id) for r in listed.select("load_no", "load_id").orderBy("load_no").collect()]
    for load_no, load_id in names:
        if target.load_done(next(iter(MARTS)), load_id):
            continue
        snapshot = dict(star, fact_sales=summary.up_to(load_no))
        with target.load(load_id) as load:
            run_concurrently({name: (lambda name=name, build=build: load.append(name, build(snapshot))) for name, build in MARTS.items()})

    def sizes(name: str) -> DataFrame:
        stored = target.read_versions(name)
        return stored.groupBy(LOAD_COLUMN).agg(F.count(F.lit(1)).alias("row_count"), _revenue(stored)).withColumn("mart_name", F.lit(name))

    found = reduce(DataFrame.unionByName, [sizes(name) for name in MARTS])
    every = listed.withColumn("mart_name", F.explode(F.array(*[F.lit(name) for name in MARTS])))
    return every.join(found, [LOAD_COLUMN, "mart_name"], "left").select(
        "load_no", LOAD_COLUMN, "committed_at", "mart_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "revenue"
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Rows, distinct ids and revenue of the star tables and the twenty marts."""
    ids = {spec.table: spec.id_col for spec in DIMENSIONS} | {"fact_sales": "sale_id"} | dict.fromkeys(MARTS)

    def size(name: str) -> DataFrame:
        table = warehouse.read(name)
        distinct = F.count_distinct(ids[name]) if ids[name] else F.lit(None).cast("bigint")
        return table.agg(F.count(F.lit(1)).alias("row_count"), distinct.alias("distinct_ids"), _revenue(table)).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_ids", "revenue"
        )

    return reduce(DataFrame.unionByName, [size(name) for name in ids])
