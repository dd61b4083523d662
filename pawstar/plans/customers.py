"""Customer jobs beyond the marts: attribute history, merged duplicates, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawstar.functions.text import strip_space
from pawstar.operators.aggregates import exact_sum, rest_sum, total
from pawstar.operators.joins import lookup_id
from pawstar.operators.keys import assign_surrogate_keys
from pawstar.schema import CUSTOMER
from pawstar.session import materialize, run_concurrently
from pawstar.streaming.upserts import upsert_dimension

_ATTRIBUTES = [c for c in CUSTOMER.columns if c not in CUSTOMER.key]


def customer_history(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with the time it held.

    ``events`` are accepted, cleaned messages with ``received_at``.  A customer's
    states are the stored member, then its messages by ``msg_offset``; equal
    neighbours form one version.  The states of all customers are numbered in one
    order, so a row finds its neighbour by an equi-join on that number and a customer
    with a large share of all messages is spread like any others.
    """
    final, _ = upsert_dimension(events, stored, CUSTOMER)
    known = events.where(F.col("customer_email").isNotNull()).select("msg_offset", "received_at", "customer_email", *_ATTRIBUTES)
    told = lookup_id(known, final, CUSTOMER.key, "customer_id", spread=F.col("msg_offset"))
    before_all = stored.select("customer_id", "customer_email", *_ATTRIBUTES)
    states = told.unionByName(before_all, allowMissingColumns=True)
    order = [F.col("customer_id").asc(), F.col("msg_offset").asc_nulls_first()]
    states = assign_surrogate_keys(states, order, "_n")

    previous = states.select((F.col("_n") + 1).alias("_n"), F.struct("customer_id", *_ATTRIBUTES).alias("_previous"))
    same = F.col("_previous").eqNullSafe(F.struct("customer_id", *_ATTRIBUTES))
    changes = states.join(previous, "_n", "left").where(~same).drop("_previous", "msg_offset")
    versions = assign_surrogate_keys(changes, [F.col("_n").asc()], "_v").withColumnRenamed("received_at", "valid_from")

    following = versions.select(
        (F.col("_v") - 1).alias("_v"), F.col("customer_id").alias("_next_id"), F.col("valid_from").alias("_next_from")
    )
    first = versions.groupBy("customer_id").agg(F.min("_v").alias("_first"))
    rows = lookup_id(versions.join(following, "_v", "left"), first, ["customer_id"], "_first", spread=F.col("_v"))
    return rows.select(
        "customer_id", (F.col("_v") - F.col("_first") + 1).alias("version"), "customer_email", *_ATTRIBUTES, "valid_from",
        F.when(F.col("_next_id") == F.col("customer_id"), F.col("_next_from")).alias("valid_to"),
    )


def merge_duplicates(customer: DataFrame, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members whose e-mails differ only by case or surrounding white space, made one.

    Returns the merged customers with their number of members, sales and spend, and
    the facts with ``customer_id`` set to the id kept.  The smallest id is kept, and
    each attribute comes from the smallest id that has it.  Blank e-mails match nothing.
    """
    email = F.lower(strip_space("customer_email"))
    blank = F.coalesce(email == "", F.lit(True))
    # No trimmed e-mail starts with a space, so these keys match no other member's.
    keyed = customer.withColumn("_key", F.when(blank, F.concat(F.lit(" "), F.col("customer_id"))).otherwise(email))
    merged = keyed.withColumn("customer_email", F.when(blank, F.col("customer_email")).otherwise(email)).groupBy("_key").agg(
        F.min("customer_id").alias("_kept"),
        F.min("customer_email").alias("customer_email"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c) for c in _ATTRIBUTES],
        F.count(F.lit(1)).alias("merged_members"),
    )
    links = keyed.select("customer_id", "_key").join(merged.select("_key", "_kept"), "_key")
    links = links.groupBy("customer_id").agg(F.min("_kept").alias("_kept"))

    sales = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_sales"), exact_sum("sale_total_price").alias("_rev"), rest_sum("sale_total_price").alias("_rest")
    )
    spent = sales.join(links, "customer_id").groupBy("_kept").agg(*[F.sum(c).alias(c) for c in ("_sales", "_rev", "_rest")])
    report = merged.join(spent, "_kept", "left").withColumnRenamed("_kept", "customer_id").select(
        *CUSTOMER.stored_columns, "merged_members", F.coalesce("_sales", F.lit(0)).cast("bigint").alias("orders_count"),
        total("_rev", "_rest").alias("total_spent"),
    )
    moved = links.where(F.col("customer_id") != F.col("_kept"))
    facts = lookup_id(fact, moved, ["customer_id"], "_kept", spread=F.col("sale_id"))
    facts = facts.withColumn("customer_id", F.coalesce("_kept", "customer_id")).select(*fact.columns)
    return report, facts


def customer_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month
    and what they spend.  Sales are summed per customer and month before anything else,
    so a customer brings at most one row a month to the window."""
    month = F.trunc("sale_date", "month").alias("_month")
    monthly = fact.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()).groupBy("customer_id", month).agg(
        exact_sum("sale_total_price").alias("_rev"), rest_sum("sale_total_price").alias("_rest")
    )
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_rev").alias("_rev"), F.sum("_rest").alias("_rest")
    )
    size = F.max(F.when(F.col("_month") == F.col("cohort_month"), F.col("active_customers")))
    return active.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), total("_rev", "_rest").alias("revenue"),
    )


def customer_scores(fact: DataFrame) -> DataFrame:
    """Each customer's last purchase, number of purchases and spending, and for each of
    the three a score from 1 to 5: one more than the fifths of all customers that lie
    below.  Equal values have equal scores.  Sales without customer or date don't count.
    """
    known = fact.where("customer_id is not null and sale_date is not null")
    spent = F.coalesce(total(exact_sum("sale_total_price"), rest_sum("sale_total_price")), F.lit(0.0))
    customers = known.groupBy("customer_id").agg(F.max("sale_date").alias("last_sale_date"), F.count(F.lit(1)).alias("orders_count"), spent.alias("total_spent"))
    customers = materialize(customers.withColumn("cents", F.round("total_spent", 2)), "customers")
    count = customers.count()
    # A value lies above so many customers if it exceeds the last one's among them.
    places = [-(-count * fifth // 5) for fifth in range(1, 5)]

    def score(column: str) -> Column:
        ranked = assign_surrogate_keys(customers.select(column), [F.col(column).asc()], "place")
        limits = {r["place"]: r[column] for r in ranked.where(F.col("place").isin(places)).collect()}
        return F.lit(1) + sum((F.col(column) > F.lit(limits[place])).cast("int") for place in places) if count else F.lit(1)

    scores = run_concurrently({column: (lambda column=column: score(column)) for column in ("last_sale_date", "orders_count", "cents")})
    return customers.select(
        "customer_id",
        "last_sale_date",
        "orders_count",
        "total_spent",
        scores["last_sale_date"].alias("recency_score"),
        scores["orders_count"].alias("frequency_score"),
        scores["cents"].alias("monetary_score"),
    )
