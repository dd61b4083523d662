"""Loads that put right what earlier ones stored: corrected files, and products that
exist twice because part of their key was missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawstar.operators.aggregates import exact_sum, rest_sum, total
from pawstar.plans.batch import plan_batch, star_inputs
from pawstar.schema import DIMENSIONS, FACT_COLUMNS, PRODUCT
from pawstar.session import materialize, run_concurrently
from pawstar.sources.commits import until_alone
from pawstar.sources.tables import Warehouse

FILES = "fact_files"
FILES_SCHEMA = "sale_id bigint, source_file string"


def load_files(raw_text: DataFrame, warehouse: Warehouse, load_id: str) -> DataFrame:
    """Load files of raw rows; where a file was loaded before, its sales replace those.

    ``fact_files`` keeps the file of each sale that came this way.  All changes are one
    load.  Returns ``source_file`` and ``facts_removed`` of the files that were replaced.
    Members stay, also those that only a replaced file had named.
    """

    def store() -> DataFrame:
        now = warehouse.as_committed()
        star, known = star_inputs(now), now.read(FILES, FILES_SCHEMA)
        plan = plan_batch(raw_text, star, keep=("source_file",))
        again = raw_text.select("source_file").distinct()
        gone = materialize(known.join(again, "source_file", "left_semi"), "replaced-sales")
        facts = materialize(plan.facts, "file-facts")
        with now.load(load_id) as load:
            tables = {spec.table: plan.members[spec.table] for spec in DIMENSIONS if plan.sizes[spec.table]}
            writes = {name: (lambda name=name, df=df: load.append(name, df)) for name, df in tables.items()}
            for name, stored, columns in (("fact_sales", star["fact_sales"], FACT_COLUMNS), (FILES, known, ["sale_id", "source_file"])):
                new = facts.select(*columns)
                if gone.isEmpty():
                    writes[name] = lambda name=name, new=new: load.append(name, new)
                else:
                    kept = stored.select(*columns).join(gone.select("sale_id"), "sale_id", "left_anti")
                    writes[name] = lambda name=name, new=new, kept=kept: load.replace(name, kept.unionByName(new))
            run_concurrently(writes)
        return gone.groupBy("source_file").agg(F.count(F.lit(1)).alias("facts_removed"))

    return until_alone(store)


def sales_per_file(warehouse: Warehouse) -> DataFrame:
    """``source_file``, its ``facts`` in the star and their ``revenue``."""
    sales = warehouse.read("fact_sales").join(warehouse.read(FILES, FILES_SCHEMA), "sale_id")
    return sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("facts"), total(exact_sum("sale_total_price"), rest_sum("sale_total_price")).alias("revenue")
    )


def merge_vague_products(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Merge members whose brand, color and size are all defaults into the only other
    member of the same name, category and release date, and move their sales there.

    Returns ``product_id`` of each such member, its number of ``twins``, ``merged_into``
    (NULL if it stays, having none or several), its ``sales`` and their ``revenue``.
    """

    def store() -> DataFrame:
        now = warehouse.as_committed()
        star = star_inputs(now)
        product, fact = star["dim_product"], star["fact_sales"]
        same = [c for c in PRODUCT.key if c not in PRODUCT.defaults]
        vague = F.lit(True)
        for name, value in PRODUCT.defaults.items():
            vague = vague & (F.col(name) == value)
        twins = product.where(~vague).groupBy(*same).agg(F.count(F.lit(1)).alias("twins"), F.min("product_id").alias("twin"))
        sales = fact.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("sales"), total(exact_sum("sale_total_price"), rest_sum("sale_total_price")).alias("revenue")
        )
        report = product.where(vague).select("product_id", *same).join(twins, same, "left").join(sales, "product_id", "left")
        report = report.select(
            "product_id",
            F.coalesce("twins", F.lit(0)).cast("bigint").alias("twins"),
            F.when(F.col("twins") == 1, F.col("twin")).alias("merged_into"),
            F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
            "revenue",
        )
        report = materialize(report, "vague-products")
        merged = report.where("merged_into is not null").select("product_id", "merged_into")
        moved = fact.join(merged, "product_id", "left").withColumn("product_id", F.coalesce("merged_into", "product_id"))
        with now.load(load_id) as load:
            load.replace("dim_product", product.join(merged, "product_id", "left_anti").select(*product.columns))
            load.replace("fact_sales", moved.select(*FACT_COLUMNS))
        return report

    return until_alone(store)
