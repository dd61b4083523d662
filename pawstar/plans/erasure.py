"""Erasing the personal data of customers who ask for it, while their sales stay.

Members, raw rows, messages and marts change in one commit, so no reader sees an erased
e-mail in one table and not in another.  Files of earlier commits still hold the data:
``Warehouse.superseded`` names them, for the owner to delete once nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawstar.functions.text import strip_space
from pawstar.operators.joins import lookup_id
from pawstar.plans.batch import refresh_marts, star_inputs
from pawstar.plans.sums import summed_facts
from pawstar.schema import CUSTOMER, WRITTEN_BY, dimension_ddl
from pawstar.session import materialize, run_concurrently, scratch_scope
from pawstar.sources.commits import until_alone
from pawstar.sources.tables import Warehouse
from pawstar.streaming.events import MESSAGE_FIELDS, decode_events

ERASURES = "erasures"
ERASURES_SCHEMA = "customer_id bigint, members bigint, raw_rows bigint, messages bigint, sales_kept bigint"
RAW_TABLES = ("mock_sales", "raw_sales")
MESSAGE_TABLES = ("sales_messages", "rejects")
_PERSONAL = "customer_"
_SHAPE = "array<struct<mark:string,before:int,length:int>>"


def _email() -> Column:
    """The e-mail as it is compared, NULL if blank."""
    return F.nullif(F.lower(strip_space("customer_email")), F.lit(""))


def forget_customers(requested: DataFrame, warehouse: Warehouse, load_id: str) -> DataFrame:
    """Erase all that is known about the members whose ``customer_id`` is requested.

    A person is all members with one e-mail, whatever its case and surrounding white space;
    a member with a blank one is a person alone.  Their attributes become NULL and the
    e-mail a text made from the id.  Raw rows and messages with the e-mail lose their
    customer fields, and payloads that can't be decoded but contain it are erased whole.

    Returns per person the smallest ``customer_id``, how many ``members``, ``raw_rows``
    and ``messages`` were erased, and ``sales_kept``.  The warehouse keeps this report as
    well; a repeated ``load_id`` erases nothing and returns it again.  A refresh of the
    marts that runs meanwhile may bring e-mails back until the next one.
    """
    if not warehouse.load_done(ERASURES, load_id):
        with scratch_scope(warehouse.spark, "erasure"):  # intermediate files hold e-mails, too
            until_alone(lambda: _erase(requested, warehouse.as_committed(), load_id))
    return warehouse.read_versions(ERASURES, ERASURES_SCHEMA).where(F.col("load_id") == load_id).drop("load_id", "load_no")


def _erase(requested: DataFrame, now: Warehouse, load_id: str) -> None:
    star = star_inputs(now)
    stored = now.read(CUSTOMER.table, f"{dimension_ddl(CUSTOMER)}, {WRITTEN_BY} bigint")
    # No trimmed e-mail starts with a space, so these keys match no other member's.
    keyed = stored.select("customer_id", F.coalesce(_email(), F.concat(F.lit(" "), F.col("customer_id"))).alias("_key"))
    asked = keyed.join(requested, "customer_id", "left_semi").select("_key").distinct()
    members = materialize(keyed.join(asked, "_key", "left_semi"), "members")
    people = materialize(members.groupBy("_key").agg(F.min("customer_id").alias("_person"), F.count(F.lit(1)).alias("members")), "people")
    size = people.count()

    gone = members.select("customer_id", F.lit(True).alias("_gone"))
    kept = {c: F.when(F.col("_gone").isNull(), F.col(c)) for c in CUSTOMER.attributes if c not in CUSTOMER.key}
    kept["customer_email"] = F.when(F.col("_gone").isNull(), F.col("customer_email")).otherwise(F.concat(F.lit("forgotten-"), F.col("customer_id")))
    left = materialize(stored.join(gone, "customer_id", "left").withColumns(kept).drop("_gone"), "remaining")

    raw = {name: now.read(name) for name in RAW_TABLES if now.has(name)}
    messages = {name: _marked_messages(now.read(name), people, size) for name in MESSAGE_TABLES if now.has(name)}
    sales = star["fact_sales"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).join(members, "customer_id").select("_key", "_n")
    report = people
    for column, counted in {
        "raw_rows": [rows.groupBy(_email().alias("_key")).agg(F.count(F.lit(1)).alias("_n")) for rows in raw.values()],
        "messages": [found.join(people, "_person").select("_key", F.lit(1).alias("_n")) for _, found in messages.values()],
        "sales_kept": [sales],
    }.items():
        for part in counted:
            sums = part.groupBy("_key").agg(F.sum("_n").alias("_n"))
            before = F.coalesce(F.col(column), F.lit(0)) if column in report.columns else F.lit(0)
            report = report.join(sums, "_key", "left").withColumn(column, before + F.coalesce("_n", F.lit(0))).drop("_n")
        if not counted:
            report = report.withColumn(column, F.lit(0))
    report = report.withColumnRenamed("_person", "customer_id").select(*(F.col(f.split()[0]).cast("bigint") for f in ERASURES_SCHEMA.split(", ")))

    with now.load(load_id, alone=(*RAW_TABLES, *MESSAGE_TABLES)) as load:
        tables = {CUSTOMER.table: left} | {name: _without_customer(rows, people, size) for name, rows in raw.items()}
        tables |= {name: _without_mentions(*marked) for name, marked in messages.items()}
        writes = {name: (lambda name=name, df=df: load.replace(name, df)) for name, df in tables.items()}
        run_concurrently(writes | {ERASURES: lambda: load.append(ERASURES, report)})
        refresh_marts(now, star=star | {CUSTOMER.table: left, "fact_sales": summed_facts(now)}, target=load)


def _without_customer(rows: DataFrame, people: DataFrame, size: int) -> DataFrame:
    """Raw rows, without the customer fields of ``people``."""
    found = lookup_id(rows.withColumn("_key", _email()), people, ["_key"], "_person", size=size)
    return found.select(*(F.when(F.col("_person").isNull(), F.col(c)).alias(c) if c.startswith(_PERSONAL) else F.col(c) for c in rows.columns))


def _marked_messages(messages: DataFrame, people: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The messages with a number ``_row`` and, as ``_rest``, what stays of the payload if
    it is erased; and each ``_row`` to erase with the ``_person`` it is about."""
    others = F.to_json(F.struct(*(c for c in MESSAGE_FIELDS if not c.startswith(_PERSONAL))), {"ignoreNullFields": "false"})
    decoded = decode_events(messages).withColumns({"_key": _email(), "_row": F.monotonically_increasing_id()})
    readable = F.col("corrupt_payload").isNull()
    decoded = decoded.select(*messages.columns, "_row", "_key", readable.alias("_readable"), F.when(F.col("_key").isNotNull(), others).alias("_rest"))
    marked = materialize(decoded, "messages")
    named = lookup_id(marked.select("_row", "_key"), people, ["_key"], "_person", spread=F.col("_row"), size=size)
    inside = lookup_id(_possible_emails(marked.where("not _readable"), people), people, ["_key"], "_person", spread=F.col("_row"), size=size)
    found = named.unionByName(inside).where("_person is not null").select("_row", "_person")
    return marked.drop("_key", "_readable"), materialize(found, "mentions")


def _without_mentions(marked: DataFrame, found: DataFrame) -> DataFrame:
    erased = marked.join(found.select("_row", F.lit(True).alias("_gone")).distinct(), "_row", "left")
    return erased.withColumn("payload", F.when(F.col("_gone").isNull(), F.col("payload")).otherwise(F.col("_rest"))).drop("_row", "_rest", "_gone")


def _possible_emails(texts: DataFrame, people: DataFrame) -> DataFrame:
    """``_row`` and, as ``_key``, each piece of its lower-cased payload that could be the
    e-mail of one of ``people``, so that these are found by equality.

    A piece has an ``@`` where some e-mail has its first one, and that e-mail's length;
    there are few such shapes, since e-mails are short.  One without ``@`` is tried
    wherever its first character occurs.
    """
    at = F.instr("_key", "@")
    shape = F.struct(
        F.when(at > 0, F.lit("@")).otherwise(F.substring("_key", 1, 1)).alias("mark"),
        F.greatest(at - 1, F.lit(0)).alias("before"),
        F.length("_key").alias("length"),
    )
    shapes = [tuple(r["shape"]) for r in people.where("_key not like ' %'").select(shape.alias("shape")).distinct().collect()]
    tried = F.array(*(F.struct(F.lit(m).alias("mark"), F.lit(b).alias("before"), F.lit(n).alias("length")) for m, b, n in shapes)).cast(_SHAPE)
    marks = sorted({mark for mark, _, _ in shapes})
    size = F.size("_chars")

    def pieces(i: Column) -> Column:
        fits = F.filter(tried, lambda s: (s["mark"] == F.get("_chars", i - 1)) & (i > s["before"]) & (i - s["before"] + s["length"] <= size + 1))
        return F.transform(fits, lambda s: F.array_join(F.slice("_chars", i - s["before"], s["length"]), ""))

    split = texts.where("payload <> ''").select("_row", F.split(F.lower("payload"), "").alias("_chars"))
    spots = F.filter(F.sequence(F.lit(1), size), lambda i: F.get("_chars", i - 1).isin(marks))
    return split.select("_row", F.explode(F.array_distinct(F.flatten(F.transform(spots, pieces)))).alias("_key"))
