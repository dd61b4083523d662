"""Checks that recompute a mart over sales that have a member and report
the differences from the mart itself (which keeps unmatched sales as a
NULL group)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.operators.aggregates import exact_sum, rest_sum, total
from pawstar.plans.marts import products_top10, revenue_by_category


def _close(a: Column, b: Column, rel: float) -> Column:
    """Both NULL, or equal within ``rel`` relative difference."""
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | (a.isNotNull() & b.isNotNull() & near)


def check_products_top10(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Rows of the top-ten mart and of its inner-join recomputation found on one side only."""
    mart = products_top10(fact, product).alias("m")
    matched = fact.join(product.select("product_id"), "product_id", "left_semi")
    check = products_top10(matched, product).alias("c")
    cond = (
        F.col("m.product_id").eqNullSafe(F.col("c.product_id"))
        & F.col("m.product_name").eqNullSafe(F.col("c.product_name"))
        & F.col("m.total_quantity").eqNullSafe(F.col("c.total_quantity"))
        & _close(F.col("m.total_revenue"), F.col("c.total_revenue"), 1e-9)
    )
    cols = ["product_id", "product_name", "total_quantity", "total_revenue"]
    mart_only = mart.join(check, cond, "left_anti").select(F.lit("mart_only").alias("side"), *cols)
    check_only = check.join(mart, cond, "left_anti").select(F.lit("check_only").alias("side"), *cols)
    return mart_only.unionByName(check_only)


def check_revenue_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Categories whose mart revenue differs from revenue recomputed over sales with a product."""
    mart = revenue_by_category(fact, product).select(
        F.col("product_category").alias("_mc"), F.col("total_revenue").alias("mart_revenue"), F.lit(True).alias("_in_mart")
    )
    # Summed per product first, so that the join sees one row for each.
    sold = fact.groupBy("product_id").agg(
        exact_sum("sale_total_price").alias("exact"), rest_sum("sale_total_price").alias("rest"), F.sum("sale_quantity").alias("quantity")
    )
    check = sold.join(product.select("product_id", "product_category"), "product_id").groupBy(F.col("product_category").alias("_cc")).agg(
        total(F.sum("exact"), F.sum("rest")).alias("check_revenue"),
        F.sum("quantity").cast("bigint").alias("check_quantity"),
        F.lit(True).alias("_in_check"),
    )
    both = mart.join(check, F.col("_mc").eqNullSafe(F.col("_cc")), "full")
    one_side = F.col("_in_mart").isNull() | F.col("_in_check").isNull()
    one_null = F.col("mart_revenue").isNull() != F.col("check_revenue").isNull()
    far = ~_close(F.col("mart_revenue"), F.col("check_revenue"), 1e-6)
    diff = both.where(one_side | one_null | far)
    return diff.select(
        F.coalesce(F.col("_mc"), F.col("_cc")).alias("product_category"),
        "mart_revenue", "check_revenue", "check_quantity",
    )


def check_product_ratings(product: DataFrame) -> DataFrame:
    """Stored product rows whose rating or reviews differ from the per-id
    grouped values (which is what the rating mart holds)."""
    grouped = product.groupBy("product_id").agg(
        F.avg("product_rating").alias("grouped_rating"), F.sum("product_reviews").cast("bigint").alias("grouped_reviews")
    )
    rows = product.select(
        "product_id", "product_name", F.col("product_rating").alias("stored_rating"), F.col("product_reviews").alias("stored_reviews")
    )
    both = rows.join(grouped, "product_id", "left")
    differs = ~F.col("grouped_rating").eqNullSafe(F.col("stored_rating")) | ~F.col("grouped_reviews").eqNullSafe(
        F.col("stored_reviews").cast("bigint")
    )
    return both.where(differs).select(
        "product_id", "product_name", "grouped_rating", "stored_rating", "grouped_reviews", "stored_reviews"
    )
