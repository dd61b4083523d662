"""Batch loads: raw table, insert-only dimensions, facts, marts.

A run types the raw rows, finds new members and numbers the facts, stores all of it as
one load, then refreshes the marts.  Repeating a load id stores nothing.
"""

from __future__ import annotations

import uuid
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawstar.operators.dimensions import insert_new_members, with_defaults
from pawstar.operators.joins import lookup_id
from pawstar.operators.keys import max_id, number_in_source_order, source_order_fields
from pawstar.plans.marts import MARTS, FactSummary
from pawstar.plans.raw import type_raw_sales
from pawstar.plans.sums import summed_facts
from pawstar.schema import DIMENSIONS, FACT_COLUMNS, PRODUCT, DimensionSpec, ddl, dimension_ddl
from pawstar.session import materialize, run_concurrently
from pawstar.sources.commits import until_alone
from pawstar.sources.tables import Warehouse

def member_order() -> list:
    """Order in which raw rows compete to become a member: file, then line id."""
    return source_order_fields()


def new_members_for(raw_typed: DataFrame, stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Insert-only load: the first raw row of each key that is not stored yet."""
    return insert_new_members(raw_typed, stored, spec, member_order())


def facts_for(
    raw_typed: DataFrame, dims: dict[str, DataFrame], base_sale_id: int, sizes: dict[str, int] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One fact per raw row, numbered in source order after ``base_sale_id``.

    Dimension ids come from exact natural-key matches (product key after the
    'Unknown' / 'Standard' defaults); a NULL key part gives a NULL id.
    """
    key_cols = sorted({c for d in DIMENSIONS for c in d.key})
    text = [c for c in raw_typed.columns if c.startswith("_t_")]
    rows = raw_typed.select(*key_cols, "sale_date", "sale_quantity", "sale_total_price", "source_id", "source_file", *text)
    rows = number_in_source_order(rows, text, "sale_id", base_sale_id)
    rows = with_defaults(rows, PRODUCT)
    for spec in DIMENSIONS:
        size = (sizes or {}).get(spec.table)
        rows = lookup_id(rows, dims[spec.table], spec.key, spec.id_col, spread=F.col("sale_id"), size=size)
    return rows.select(*FACT_COLUMNS, *keep)


@dataclass
class BatchResult:
    raw: DataFrame
    members: dict[str, DataFrame]
    facts: DataFrame
    sizes: dict[str, int] = field(default_factory=dict)


def star_inputs(wh: Warehouse) -> dict[str, DataFrame]:
    star = {d.table: wh.read(d.table, dimension_ddl(d)) for d in DIMENSIONS}
    star["fact_sales"] = wh.read("fact_sales", ddl(FACT_COLUMNS))
    return star


def plan_batch(raw_text: DataFrame, star: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> BatchResult:
    """New members and facts for one batch of raw rows against a stored star.

    New members are written once to the shared folder (their ids are fixed
    there); ``sizes`` holds how many each dimension gains.
    """
    raw_typed = type_raw_sales(raw_text, keep_text=True)

    def load(spec: DimensionSpec):
        fresh = new_members_for(raw_typed, star[spec.table], spec)
        # Both parts are stored files, so their counts are cheap and fixed.
        return fresh, fresh.count(), star[spec.table].count()

    loaded = run_concurrently({spec.table: (lambda spec=spec: load(spec)) for spec in DIMENSIONS})
    members: dict[str, DataFrame] = {}
    dims: dict[str, DataFrame] = {}
    sizes: dict[str, int] = {}
    dim_sizes: dict[str, int] = {}
    for spec in DIMENSIONS:
        fresh, new_count, stored_count = loaded[spec.table]
        members[spec.table] = fresh
        dims[spec.table] = star[spec.table].select(*spec.stored_columns).unionByName(fresh)
        sizes[spec.table] = new_count
        dim_sizes[spec.table] = stored_count + new_count
    facts = facts_for(raw_typed, dims, max_id(star["fact_sales"], "sale_id"), dim_sizes, keep)
    return BatchResult(raw=type_raw_sales(raw_text), members=members, facts=facts, sizes=sizes)


def run_batch(
    raw_text: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    marts_mode: str = "overwrite",
) -> dict[str, int]:
    """Raw load, dimension inserts, fact load, then the twenty marts.

    Returns rows written per table.  A load that fails leaves nothing behind.  A repeated
    ``load_id``, any text, stores nothing and builds the marts if they failed before.
    """
    names = ["raw_sales", *[d.table for d in DIMENSIONS], "fact_sales"]
    if warehouse.load_done("fact_sales", load_id):
        written = dict.fromkeys([*names, *MARTS], 0)
        if warehouse.load_done("mart_loads", load_id):
            return written
    else:
        written = until_alone(lambda: _store_batch(raw_text, warehouse.as_committed(), load_id, keep_raw=True))
    return written | _marts_of_load(warehouse, marts_mode, load_id)


def _store_batch(raw_text: DataFrame, warehouse: Warehouse, load_id: str, keep_raw: bool = False) -> dict[str, int]:
    """Store new members and facts, and the typed raw rows if wanted, as one load."""
    plan = plan_batch(raw_text, star_inputs(warehouse))
    with warehouse.load(load_id) as load:
        tables = {spec.table: plan.members[spec.table] for spec in DIMENSIONS if plan.sizes[spec.table]} | {"fact_sales": plan.facts}
        if keep_raw:
            tables["raw_sales"] = plan.raw
        written = run_concurrently({name: (lambda name=name, df=df: load.append(name, df)) for name, df in tables.items()})
    return {spec.table: written.get(spec.table, 0) for spec in DIMENSIONS} | written


def _marts_of_load(warehouse: Warehouse, mode: str, load_id: str) -> dict[str, int]:
    """Refresh the marts and record that this load's are complete."""
    written = refresh_marts(warehouse, mode)
    warehouse.append("mart_loads", counts_frame(warehouse.spark, written, "mart", "row_count"), load_id)
    return written


def load_star(raw_text: DataFrame, warehouse: Warehouse, load_id: str) -> dict[str, int]:
    """Dimension inserts then the fact load into ``warehouse``; missing star
    tables count as empty.  Returns each star table's row count afterwards."""
    if not warehouse.load_done("fact_sales", load_id):
        until_alone(lambda: _store_batch(raw_text, warehouse.as_committed(), load_id))
    after = star_inputs(warehouse)
    return run_concurrently({name: after[name].count for name in [d.table for d in DIMENSIONS] + ["fact_sales"]})


def refresh_marts(
    warehouse: Warehouse,
    mode: str = "overwrite",
    star: dict[str, DataFrame] | None = None,
    target=None,
) -> dict[str, int]:
    """Build the twenty marts from the stored star and write each as a table.  Of the
    facts, only those of new loads are read (see ``sums``), unless ``star`` gives them.

    Marts go to ``target`` (anything with ``write(name, df, mode)``, such as a
    ``Warehouse`` or a ``JdbcTarget``), by default the warehouse itself.
    ``overwrite`` replaces each mart, ``append`` adds to it.  Returns rows
    written per mart.
    """
    target = target or warehouse
    now = warehouse.as_committed()
    star = dict(star or star_inputs(now) | {"fact_sales": summed_facts(now)})
    if not isinstance(star["fact_sales"], FactSummary):
        star["fact_sales"] = FactSummary.of(star["fact_sales"])
    # A warehouse shows all of them at once.
    with target.load(f"marts-{uuid.uuid4().hex}") if isinstance(target, Warehouse) else nullcontext(target) as store:
        writes = {name: (lambda name=name, build=build: store.write(name, build(star), mode)) for name, build in MARTS.items()}
        return run_concurrently(writes)


def create_star(warehouse: Warehouse) -> list[str]:
    """Create the six star tables, empty and typed, where they do not exist;
    returns the star tables the warehouse then holds."""
    for spec in DIMENSIONS:
        if not warehouse.has(spec.table):
            warehouse.append(spec.table, warehouse.spark.createDataFrame([], dimension_ddl(spec)), "created")
    if not warehouse.has("fact_sales"):
        warehouse.append("fact_sales", warehouse.spark.createDataFrame([], ddl(FACT_COLUMNS)), "created")
    return [name for name in [d.table for d in DIMENSIONS] + ["fact_sales"] if warehouse.has(name)]


def load_raw(raw_text: DataFrame, warehouse: Warehouse, load_id: str, mode: str = "append") -> int:
    """Type raw sale text into the ``raw_sales`` table; returns rows written.

    ``append`` adds the rows as load ``load_id`` (a repeated id writes
    nothing); ``overwrite`` replaces the table with them.
    """
    typed = type_raw_sales(raw_text)
    if mode == "overwrite":
        return warehouse.write("raw_sales", typed, "overwrite")
    return warehouse.append("raw_sales", typed, load_id) or 0


def run_batch_files(spark: SparkSession, pattern: str, warehouse: Warehouse, load_id: str) -> dict[str, int]:
    """``run_batch`` over the CSV files matching ``pattern``."""
    from pawstar.sources.csv import read_sales_csv

    # Every dimension and the facts read the rows; the files are parsed once.
    return run_batch(materialize(read_sales_csv(spark, pattern), "csv"), warehouse, load_id)


def counts_frame(spark: SparkSession, counts: dict[str, int], name_col: str, count_col: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{name_col} string, {count_col} bigint")
