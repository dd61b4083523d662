"""The twenty reporting marts over the star schema.

Each mart is a function of DataFrames; ``fact`` may also be a
``FactSummary`` built once for all marts.  Facts are left-joined to a dimension
by surrogate id, so facts without a (known) member form one NULL group.
Because a dimension id is unique, facts are first aggregated per id (a
partial, map-side aggregation that absorbs hot keys) and only the small
per-id result is joined to the dimension and rolled up by its attributes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawstar.operators.aggregates import as_double, exact_sum, pearson, period_growth, rest_sum, safe_ratio, top_k, total
from pawstar.session import materialize, run_concurrently


GROUP_KEYS = ("product_id", "customer_id", "store_id", "supplier_id", "year", "month")
# The grouping sets every mart is built from: one per dimension id, and months.
SUMMARY_SETS = (("product_id",), ("customer_id",), ("store_id",), ("supplier_id",), ("year", "month"))


def _with_period(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", F.year("sale_date").cast("int")).withColumn("month", F.month("sale_date").cast("int"))


def _measures() -> list:
    """Per group: revenue in two parts, quantity, sales, priced sales, and the sum and
    count of unit prices over priced sales with a positive quantity."""
    unit = F.when((F.col("sale_quantity") > 0) & F.col("sale_total_price").isNotNull(),
                  F.col("sale_total_price") / F.col("sale_quantity"))
    return [
        exact_sum("sale_total_price").alias("_rev"),
        rest_sum("sale_total_price").alias("_rest"),
        F.sum("sale_quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_sales"),
        F.count("sale_total_price").alias("_priced"),
        F.sum(unit).alias("_unit_sum"),
        F.count(unit).alias("_unit_n"),
    ]


_MEASURES = ["_rev", "_rest", "_qty", "_sales", "_priced", "_unit_sum", "_unit_n"]
# What the marts show of each dimension's members.
MEMBER_ATTRIBUTES = {
    "product_id": ("dim_product", ["product_name", "product_category", "product_rating", "product_reviews"]),
    "customer_id": ("dim_customer", ["customer_email", "customer_country"]),
    "store_id": ("dim_store", ["store_name", "store_country", "store_city"]),
    "supplier_id": ("dim_supplier", ["supplier_name", "supplier_country"]),
}


class FactSummary:
    """All per-key fact aggregates the marts need, from a single scan.

    One ``GROUPING SETS`` aggregation groups the facts by each dimension id
    and by month at once (partial aggregation before the shuffle), so
    refreshing all twenty marts reads the fact table once; the result has one
    row per member and month and is written to the shared folder.
    """

    def __init__(self, frame: DataFrame, members: dict[str, DataFrame] | None = None):
        self.frame = frame
        self.members = members or {}  # by id column: its rows with their members' attributes

    @classmethod
    def of(cls, fact: DataFrame, per: tuple[str, ...] = ()) -> "FactSummary":
        """Summarise ``fact``; with ``per``, separately for each value of those columns."""
        return cls(materialize(cls.sums(fact, per), "summary"))

    @staticmethod
    def sums(fact: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
        sets = [[F.col(c) for c in (*per, *group)] for group in SUMMARY_SETS]
        grouped = _with_period(fact).groupingSets(sets, *per, *GROUP_KEYS)
        return grouped.agg(F.grouping_id().alias("_gid"), *_measures())

    @staticmethod
    def added(sums: DataFrame) -> DataFrame:
        """Sums over several sets of facts, added up."""
        return sums.groupBy("_gid", *GROUP_KEYS).agg(*[F.sum(m).alias(m) for m in _MEASURES])

    def running(self, column: str, star: dict[str, DataFrame]) -> "FactSummary":
        """Running totals along ``column`` (the one of ``per``), from which ``up_to`` takes
        summaries without adding or joining anything again.

        A row holds from its own value up to the member's next one, so there are no more
        rows than before.  Members' attributes are looked up here, once for all summaries.
        """
        member = Window.partitionBy("_gid", *GROUP_KEYS).orderBy(column)
        so_far = member.rowsBetween(Window.unboundedPreceding, 0)
        totals = self.frame.where(F.col(column).isNotNull()).select(
            "_gid", *GROUP_KEYS, F.col(column).alias("_from"), F.lead(column).over(member).alias("_until"), *(F.sum(m).over(so_far).alias(m) for m in _MEASURES)
        )
        whole = FactSummary(materialize(totals, "running"))

        def joined(id_col: str) -> DataFrame:
            table, attrs = MEMBER_ATTRIBUTES[id_col]
            return materialize(whole.rows((id_col,), "_from", "_until").join(star[table].select(id_col, *attrs), id_col, "left"), "running-members")

        return FactSummary(whole.frame, run_concurrently({id_col: (lambda id_col=id_col: joined(id_col)) for id_col in MEMBER_ATTRIBUTES}))

    def up_to(self, last) -> "FactSummary":
        """Of running totals, the summary over all rows up to the value ``last``."""
        holds = (F.col("_from") <= last) & (F.col("_until").isNull() | (F.col("_until") > last))
        return FactSummary(self.frame.where(holds), {id_col: rows.where(holds) for id_col, rows in self.members.items()})

    @staticmethod
    def _gid(keys: tuple[str, ...]) -> int:
        return sum(1 << (len(GROUP_KEYS) - 1 - i) for i, k in enumerate(GROUP_KEYS) if k not in keys)

    def rows(self, keys: tuple[str, ...], *also: str) -> DataFrame:
        if keys == ("year",):
            return _rollup(self.rows(("year", "month")), ["year"])
        return self.frame.where(F.col("_gid") == self._gid(keys)).select(*keys, *also, *_MEASURES)


def _per(fact, keys: tuple[str, ...]) -> DataFrame:
    """Fact measures per ``keys``, from a summary or straight from the facts."""
    if isinstance(fact, FactSummary):
        return fact.rows(keys)
    source = _with_period(fact) if ("year" in keys or "month" in keys) else fact
    return source.groupBy(*keys).agg(*_measures())


def _joined(fact, dim: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    if isinstance(fact, FactSummary) and id_col in fact.members:
        return fact.members[id_col].select(id_col, *_MEASURES, *attrs)
    return _per(fact, (id_col,)).join(dim.select(id_col, *attrs), id_col, "left")


def _rollup(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in _MEASURES])


def products_top10(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Ten products with the largest quantity sold, with their revenue."""
    per = _joined(fact, product, "product_id", ["product_name"]).select(
        "product_id", "product_name",
        F.col("_qty").cast("bigint").alias("total_quantity"), total("_rev", "_rest").alias("total_revenue"),
    )
    return top_k(per, "total_quantity", 10, False, "product_id")


def revenue_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue per product category (NULL for facts without a product)."""
    per = _rollup(_joined(fact, product, "product_id", ["product_category"]), ["product_category"])
    return per.select("product_category", total("_rev", "_rest").alias("total_revenue"))


def product_rating_stats(product: DataFrame) -> DataFrame:
    """Average rating and summed reviews per stored product, sold or not."""
    return product.groupBy("product_id", "product_name").agg(
        F.avg("product_rating").alias("avg_rating"),
        F.sum("product_reviews").cast("bigint").alias("total_reviews"),
    )


def customers_top10(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Ten customers with the largest spend."""
    per = _joined(fact, customer, "customer_id", ["customer_email"]).select(
        "customer_id", "customer_email", total("_rev", "_rest").alias("total_spent")
    )
    return top_k(per, "total_spent", 10, False, "customer_id")


def customers_by_country(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Number of sales (not customers) and revenue per customer country."""
    per = _rollup(_joined(fact, customer, "customer_id", ["customer_country"]), ["customer_country"])
    return per.select(
        "customer_country", F.col("_sales").cast("bigint").alias("orders_count"), total("_rev", "_rest").alias("total_revenue")
    )


def customer_avg_check(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Spend, sale count (unpriced sales included) and average per customer."""
    per = _joined(fact, customer, "customer_id", ["customer_email"])
    return per.select(
        "customer_id",
        "customer_email",
        total("_rev", "_rest").alias("total_spent"),
        F.col("_sales").cast("bigint").alias("orders_count"),
        safe_ratio(total("_rev", "_rest"), F.col("_sales")).alias("avg_check"),
    )


def _period_totals(fact, keys: list[str]) -> DataFrame:
    return _per(fact, tuple(keys))


def time_monthly(fact: DataFrame) -> DataFrame:
    """Revenue and quantity per calendar month (NULL month for undated sales)."""
    per = _period_totals(fact, ["year", "month"])
    return per.select(
        "year", "month", total("_rev", "_rest").alias("total_revenue"), F.col("_qty").cast("bigint").alias("total_quantity")
    )


def time_yearly(fact: DataFrame) -> DataFrame:
    """Revenue and quantity per calendar year."""
    per = _period_totals(fact, ["year"])
    return per.select("year", total("_rev", "_rest").alias("total_revenue"), F.col("_qty").cast("bigint").alias("total_quantity"))


def time_revenue_comp(fact: DataFrame) -> DataFrame:
    """Monthly revenue, the previous month with sales in the same year, and growth."""
    monthly = time_monthly(fact)
    return period_growth(monthly, ["year"], "month", "total_revenue").select(
        "year", "month", "total_revenue", "total_quantity",
        F.col("prev_revenue").cast("double"), F.col("mom_growth").cast("double"),
    )


def time_avg_order(fact: DataFrame) -> DataFrame:
    """Average sale value per calendar month over priced sales.

    ``sale_id`` is unique, so a sale's summed price is its own price and the
    per-sale grouping needs no shuffle of its own.
    """
    per = _period_totals(fact, ["year", "month"])
    return per.select("year", "month", safe_ratio(total("_rev", "_rest"), F.col("_priced")).alias("avg_order_value"))


def stores_top5(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Five stores with the largest revenue."""
    per = _joined(fact, store, "store_id", ["store_name"]).select(
        "store_id", "store_name", total("_rev", "_rest").alias("total_revenue")
    )
    return top_k(per, "total_revenue", 5, False, "store_id")


def stores_geo(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue per store country and city."""
    per = _rollup(_joined(fact, store, "store_id", ["store_country", "store_city"]), ["store_country", "store_city"])
    return per.select("store_country", "store_city", total("_rev", "_rest").alias("total_revenue"))


def stores_avg_check(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Average sale value per store over priced sales (``sale_id`` is unique)."""
    per = _joined(fact, store, "store_id", ["store_name"])
    return per.select("store_id", "store_name", safe_ratio(total("_rev", "_rest"), F.col("_priced")).alias("avg_check"))


def suppliers_top5(fact: DataFrame, supplier: DataFrame) -> DataFrame:
    """Five suppliers whose products brought the most revenue."""
    per = _joined(fact, supplier, "supplier_id", ["supplier_name"]).select(
        "supplier_id", "supplier_name", total("_rev", "_rest").alias("total_revenue")
    )
    return top_k(per, "total_revenue", 5, False, "supplier_id")


def suppliers_avg_price(fact: DataFrame, supplier: DataFrame) -> DataFrame:
    """Unweighted average of price / quantity over priced sales with quantity > 0."""
    per = _joined(fact, supplier, "supplier_id", ["supplier_name"])
    return per.select("supplier_id", "supplier_name", safe_ratio(as_double("_unit_sum"), F.col("_unit_n")).alias("avg_unit_price"))


def suppliers_by_country(fact: DataFrame, supplier: DataFrame) -> DataFrame:
    """Revenue per supplier country."""
    per = _rollup(_joined(fact, supplier, "supplier_id", ["supplier_country"]), ["supplier_country"])
    return per.select("supplier_country", total("_rev", "_rest").alias("total_revenue"))


def sellers_top10(fact, seller: DataFrame) -> DataFrame:
    """Ten sellers with the largest revenue (facts without a seller form the
    NULL group), with their number of sales; ties by seller id, NULL last.
    Not one of the twenty exported marts."""
    per = _per(fact, ("seller_id",)).join(seller.select("seller_id", "seller_email"), "seller_id", "left")
    per = per.select(
        "seller_id", "seller_email", F.col("_sales").cast("bigint").alias("sales_count"), total("_rev", "_rest").alias("total_revenue")
    )
    return top_k(per, "total_revenue", 10, False, "seller_id")


def product_sales_profile(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per product over its joined sale rows: rating, reviews counted once per
    sale, and quantity.  Every sale row of a product carries the same rating
    and reviews, so the average is the product's rating and the review sum
    is reviews times the number of sales."""
    per = _joined(fact, product, "product_id", ["product_name", "product_rating", "product_reviews"])
    return per.select(
        "product_id",
        "product_name",
        F.col("product_rating").cast("double").alias("avg_rating"),
        (F.col("product_reviews").cast("bigint") * F.col("_sales")).alias("total_reviews"),
        F.col("_qty").cast("bigint").alias("total_quantity"),
    )


def products_best(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Ten best-rated sold products."""
    return top_k(product_sales_profile(fact, product), "avg_rating", 10, False, "product_id")


def products_worst(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Ten worst-rated sold products; unrated ones first."""
    return top_k(product_sales_profile(fact, product), "avg_rating", 10, True, "product_id")


def products_most_reviewed(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Twenty sold products with the most reviews counted per sale."""
    return top_k(product_sales_profile(fact, product), "total_reviews", 20, False, "product_id")


def rating_sales_corr(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Pearson correlation of a product's rating and quantity sold, across all
    product groups (NULLs count as 0)."""
    return pearson(product_sales_profile(fact, product), "avg_rating", "total_quantity", "rating_sales_correlation")


MartFn = Callable[[dict[str, DataFrame]], DataFrame]

# Mart name -> builder over the star tables, in export order.
MARTS: dict[str, MartFn] = {
    "products_top10": lambda s: products_top10(s["fact_sales"], s["dim_product"]),
    "revenue_by_category": lambda s: revenue_by_category(s["fact_sales"], s["dim_product"]),
    "product_rating_stats": lambda s: product_rating_stats(s["dim_product"]),
    "customers_top10": lambda s: customers_top10(s["fact_sales"], s["dim_customer"]),
    "customers_by_country": lambda s: customers_by_country(s["fact_sales"], s["dim_customer"]),
    "customer_avg_check": lambda s: customer_avg_check(s["fact_sales"], s["dim_customer"]),
    "time_monthly": lambda s: time_monthly(s["fact_sales"]),
    "time_yearly": lambda s: time_yearly(s["fact_sales"]),
    "time_revenue_comp": lambda s: time_revenue_comp(s["fact_sales"]),
    "time_avg_order": lambda s: time_avg_order(s["fact_sales"]),
    "stores_top5": lambda s: stores_top5(s["fact_sales"], s["dim_store"]),
    "stores_geo": lambda s: stores_geo(s["fact_sales"], s["dim_store"]),
    "stores_avg_check": lambda s: stores_avg_check(s["fact_sales"], s["dim_store"]),
    "suppliers_top5": lambda s: suppliers_top5(s["fact_sales"], s["dim_supplier"]),
    "suppliers_avg_price": lambda s: suppliers_avg_price(s["fact_sales"], s["dim_supplier"]),
    "suppliers_by_country": lambda s: suppliers_by_country(s["fact_sales"], s["dim_supplier"]),
    "products_best": lambda s: products_best(s["fact_sales"], s["dim_product"]),
    "products_worst": lambda s: products_worst(s["fact_sales"], s["dim_product"]),
    "products_most_reviewed": lambda s: products_most_reviewed(s["fact_sales"], s["dim_product"]),
    "rating_sales_corr": lambda s: rating_sales_corr(s["fact_sales"], s["dim_product"]),
}
