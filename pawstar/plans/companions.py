"""Products that the same customers buy, for cross-selling.

Two products are compared by the customers they share.  Pairing the products of each
customer counts these, but a bulk buyer has bought almost everything, and its pairs would
outnumber all others.  So the few customers with the most products are set apart: each
product keeps one bit for each of them, and products with equal bits are compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawstar.session import materialize

BULK_BUYERS = 8  # so there are at most 256 patterns of bits
SLICE = 200  # products of one customer that meet in one group of the join


def products_bought_together(fact: DataFrame, companions: int = 5, shared: int = 2) -> DataFrame:
    """For each product the ``companions`` products that most of its customers also bought.

    At least ``shared`` customers must have bought both.  How often, how much and when they
    bought doesn't matter.  Ties go to the smaller id.  ``share`` is the part of the
    product's customers who bought the companion.
    """
    known = fact.where("customer_id is not null and product_id is not null")
    bought = materialize(known.select("customer_id", "product_id").distinct(), "bought")
    baskets = materialize(bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size")), "baskets")
    largest = baskets.orderBy(F.desc("_size"), "customer_id").limit(BULK_BUYERS).collect()
    bulk = F.broadcast(fact.sparkSession.createDataFrame([(r["customer_id"], 1 << n) for n, r in enumerate(largest)], "customer_id bigint, _bit int"))

    products = bought.join(bulk, "customer_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_customers"), F.sum(F.coalesce("_bit", F.lit(0))).cast("int").alias("_bits")
    )
    products = materialize(products, "products")
    pairs = _pairs(bought.join(bulk, "customer_id", "left_anti").join(baskets, "customer_id"))
    pairs = pairs.unionByName(_alike(products, companions)).groupBy("_a", "_b").agg(F.sum("_n").alias("_n"))

    def side(name: str) -> DataFrame:
        return products.select(F.col("product_id").alias(name), F.col("_customers").alias(f"{name}_customers"), F.col("_bits").alias(f"{name}_bits"))

    common = F.col("_n") + F.bit_count(F.col("_a_bits").bitwiseAND(F.col("_b_bits")))
    counted = pairs.join(side("_a"), "_a").join(side("_b"), "_b").withColumn("common_customers", common).where(F.col("common_customers") >= shared)
    both = F.array(*(
        F.struct(F.col(one).alias("product_id"), F.col(other).alias("companion_id"), F.col(f"{one}_customers").alias("_customers"))
        for one, other in (("_a", "_b"), ("_b", "_a"))
    ))
    order = Window.partitionBy("product_id").orderBy(F.desc("common_customers"), "companion_id")
    ranked = counted.select("common_customers", F.inline(both)).withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= companions).select(
        "product_id", "companion_id", "position", "common_customers", (F.col("common_customers") / F.col("_customers")).alias("share")
    )


def _pairs(bought: DataFrame) -> DataFrame:
    """Each pair of one customer's products, ``_a`` below ``_b``.  Large baskets are dealt
    out in slices, each of which meets the whole basket in a group of its own."""
    slices = F.ceil(F.col("_size") / SLICE).cast("int")
    sliced = bought.select("customer_id", F.col("product_id").alias("_a"), F.pmod(F.hash("product_id"), slices).alias("_slice"))
    whole = bought.select("customer_id", F.col("product_id").alias("_b"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("_slice"))
    return sliced.join(whole, ["customer_id", "_slice"]).where("_a < _b").select("_a", "_b", F.lit(1).cast("bigint").alias("_n"))


def _alike(products: DataFrame, companions: int) -> DataFrame:
    """For each product those with which it shares most bulk buyers, counted 0 times.

    A companion that shares no other customer can only be among these: whatever comes
    before it by bulk buyers comes before it by all customers, too.  One more than
    ``companions`` are kept for each pattern of bits, since a product may find itself.
    """
    first = Window.partitionBy("_bits").orderBy("product_id")
    heads = products.where("_bits > 0").withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= companions + 1)
    heads = materialize(heads.select("_bits", "product_id"), "patterns")
    bits = F.explode(F.filter(F.array(*(F.lit(1 << n) for n in range(BULK_BUYERS))), lambda bit: F.col("_bits").bitwiseAND(bit) > 0))
    patterns = heads.select("_bits").distinct().select("_bits", bits.alias("_bit"))
    met = patterns.join(patterns.withColumnRenamed("_bits", "_other"), "_bit").groupBy("_bits", "_other").agg(F.count(F.lit(1)).alias("_common"))
    best = Window.partitionBy("_bits").orderBy(F.desc("_common"), "_found")
    found = met.join(heads.select(F.col("_bits").alias("_other"), F.col("product_id").alias("_found")), "_other")
    found = found.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= companions + 1).select("_bits", "_found")
    pairs = products.join(F.broadcast(found), "_bits").where("product_id <> _found")
    return pairs.select(F.least("product_id", "_found").alias("_a"), F.greatest("product_id", "_found").alias("_b"), F.lit(0).cast("bigint").alias("_n"))
