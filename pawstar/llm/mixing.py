"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times, which is
rarely a whole number.  The pivotal method rounds these expected counts without
moving their total: of two documents with fractional parts, one passes part of its
expected words to the other at random, such that at least one of them becomes
whole and each keeps its own expectation.  Documents are paired within small
groups; each group leaves at most one fraction, and the leftovers of many groups
meet in the next level of a tree until one per source is left.  That document is
taken in part, since drawing it whole could miss the target by all its words.

All of it is DataFrame functions.  Random draws are hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawstar.llm.columns import set_aside
from pawstar.session import materialize

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
GROUP = 128  # documents, or leftovers of groups, that are paired in one place


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``n`` and ``target`` of each source.

    ``share`` times all sizes are split by weight.  No target exceeds ``most``
    times its source; what that cuts off goes to the others by weight.  Sources
    in ascending order of their limit per weight fill up first, so one running
    sum settles all of them.  These windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0))
    return (
        sizes.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("rest", F.sum("weight").over(everything) - before("weight"))
        .withColumn("full", F.col("limit") * F.col("rest") <= F.col("weight") * (F.col("total") - before("limit")))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .withColumn("free", F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("free") / F.col("open")))
        .select("source", "source_size", "n", F.col("target").cast("double").alias("target"))
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _pair(state: Column, other: Column, seed: int) -> Column:
    """Round one of two fractions: ``state`` holds a document and those done."""
    one = state["item"]
    item = lambda x, p: F.struct(x["key"].alias("key"), x["words"].alias("words"), p.alias("p"))
    # Words that may pass from the first to the second, and back.
    room = F.struct(
        F.least(one["p"] * one["words"], (1 - other["p"]) * other["words"]).alias("there"),
        F.least(other["p"] * other["words"], (1 - one["p"]) * one["words"]).alias("back"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), one["key"], other["key"]), 11) / F.lit(float(1 << 53))).alias("draw"),
    )

    def moved(r: Column) -> Column:
        there = r["draw"] * (r["there"] + r["back"]) < r["back"]
        # The side that reaches its end is set to exactly 0 or 1.
        first = F.when(there, F.when(r["there"] >= one["p"] * one["words"], 0.0).otherwise(one["p"] - r["there"] / one["words"])).otherwise(
            F.when(r["back"] >= (1 - one["p"]) * one["words"], 1.0).otherwise(one["p"] + r["back"] / one["words"])
        )
        second = F.when(
            there, F.when(r["there"] >= (1 - other["p"]) * other["words"], 1.0).otherwise(other["p"] + r["there"] / other["words"])
        ).otherwise(F.when(r["back"] >= other["p"] * other["words"], 0.0).otherwise(other["p"] - r["back"] / other["words"]))
        return F.struct(item(one, first).alias("one"), item(other, second).alias("other"))

    def settle(m: Column) -> Column:
        whole = (m["one"]["p"] == 0) | (m["one"]["p"] == 1)
        return F.struct(
            F.when(whole, m["other"]).otherwise(m["one"]).alias("item"),
            F.concat(state["done"], F.array(F.when(whole, m["one"]).otherwise(m["other"]))).alias("done"),
        )

    return _let(_let(room, moved), settle)


def _round_groups(fractions: DataFrame, seed: int) -> DataFrame:
    """Pair the documents of each group; all come back, at most one a group unrounded."""
    # Large documents first, so that the fraction left over is a small one.
    members = F.sort_array(F.collect_list(F.struct(F.col("words"), F.col("key"), F.col("p"))), asc=False)
    grouped = fractions.groupBy("source", "group").agg(members.alias("members"))
    plain = F.transform("members", lambda x: F.struct(x["key"].alias("key"), x["words"].alias("words"), x["p"].alias("p")))
    first = F.struct(F.col("members")[0].alias("item"), F.slice("members", 1, 0).alias("done"))
    paired = F.aggregate(F.slice("members", F.lit(2), F.size("members")), first, lambda s, x: _pair(s, x, seed))
    return (
        grouped.withColumn("members", plain)
        .withColumn("state", paired)
        .select("source", "group", F.explode(F.concat(F.col("state")["done"], F.array(F.col("state")["item"]))).alias("x"))
        .select("source", "group", "x.key", "x.words", "x.p")
    )


def mix_counts(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns one row per distinct
    document with ``key`` (see ``document_key``), ``doc_id``, ``size``, ``repeats``
    (how many equal rows there are), ``source_size``, ``target``, ``copies`` and
    ``part``: the number of words of one more copy, 0 for all but one document a source.
    Rows equal in all three columns are one document and share its count; a
    document without words is taken once.
    """
    items = materialize(
        docs.select("doc_id", "source", document_key().alias("key"), word_count(F.col("text")).alias("size"))
        .groupBy("key")
        .agg(F.first("doc_id").alias("doc_id"), F.first("source").alias("source"), F.first("size").alias("size"), F.count(F.lit(1)).alias("repeats")),
        "mix",
    )
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = materialize(source_targets(sizes, weights, share, most), "targets")
    expected = F.col("target") / F.col("source_size")
    wanted = items.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns(
        {
            "base": F.when(F.col("size") == 0, 1).otherwise(F.floor(expected)).cast("int"),
            "p": F.when(F.col("size") == 0, 0.0).otherwise(expected - F.floor(expected)),
        }
    )
    groups = F.ceil(F.col("n") / GROUP)
    level = (
        wanted.where("p > 0")
        .select("source", F.pmod(F.xxhash64(F.lit(seed), "key"), groups).alias("group"), "key", (F.col("size") * F.col("repeats")).cast("double").alias("words"), "p")
    )
    largest = targets.agg(F.max("n")).first()[0] or 0
    rounded, width = None, -(-largest // GROUP)
    while True:
        done = materialize(_round_groups(level, seed), "rounded")
        whole = done.where("p = 0 or p = 1").select("key", F.col("p").alias("more"))
        rounded = whole if rounded is None else rounded.unionAll(whole)
        level = done.where("p > 0 and p < 1").withColumn("group", F.floor(F.col("group") / GROUP))
        if width <= 1:
            break
        width = -(-width // GROUP)
    rounded = rounded.unionAll(level.select("key", F.col("p").alias("more")))
    whole = F.floor(F.coalesce("more", F.lit(0.0)))
    return (
        wanted.drop("p", "n")
        .join(rounded, "key", "left")
        .withColumn("copies", (F.col("base") + whole).cast("int"))
        .withColumn("part", F.round(F.col("size") * (F.coalesce("more", F.lit(0.0)) - whole)).cast("long"))
        .drop("more", "base")
    )


def document_key() -> Column:
    """Identifies a document by id, source and text; NULLs are values like others."""
    return F.xxhash64(F.col("doc_id"), F.lit("|"), F.col("source"), F.lit("|"), F.col("text"), F.col("doc_id").isNull())


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as ``mix_counts`` says, all columns as they are;
    of the document that is taken in part, one copy ends after that many words."""
    counts = mix_counts(docs, **options).where("copies > 0 or part > 0").select("key", "copies", "part")
    rows, given = set_aside(docs, but="text", key=document_key(), text=F.col("text"))
    copies = F.sequence(F.lit(1), F.col("copies") + (F.col("part") > 0).cast("int"))
    rows = rows.join(counts, "key").withColumn("copy", F.explode(copies))
    words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), "part", F.lit("}+"))
    text = F.when(F.col("copy") > F.col("copies"), F.regexp_substr("text", words)).otherwise(F.col("text"))
    return rows.select(*given, text.alias("text")).select(*docs.columns)
