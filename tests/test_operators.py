"""Surrogate ids, dimension loads and lookups against brute-force answers."""

import random

from pyspark.sql import functions as F

from pawstar.operators.dimensions import first_per_key, insert_new_members, upsert_members
from pawstar.operators.joins import frequent_values, lookup_id
from pawstar.operators.keys import assign_surrogate_keys, number_in_source_order, source_order_fields, with_ties
from pawstar.schema import SELLER, dimension_ddl


def test_surrogate_ids_follow_the_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, n int, tag int").repartition(13)
    order = [F.col("g").asc_nulls_last(), F.col("n").desc(), F.col("tag").asc()]
    got = assign_surrogate_keys(df, order, "sid", base=100, partitions=7).collect()
    expect = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1], r[2]))
    by_id = sorted(got, key=lambda r: r.sid)
    assert [r.sid for r in by_id] == list(range(101, 101 + len(rows)))
    assert [(r.g, r.n, r.tag) for r in by_id] == expect


def test_surrogate_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert assign_surrogate_keys(df, [F.col("k").asc()], "id", base=5).count() == 0


def test_only_repeated_lines_are_sorted_with_their_text(spark):
    rng = random.Random(3)
    lines = [("a.csv", n, f"x{n}", None) for n in range(300)]
    lines += [(rng.choice(["a.csv", "b.csv", None]), rng.choice([1, 2, None]), rng.choice(["p", "q", None]), rng.choice(["", "z", None])) for _ in range(300)]
    df = spark.createDataFrame(lines, "source_file string, source_id bigint, t string, u string").repartition(7)
    df = df.withColumns({"was_t": F.col("t"), "was_u": F.col("u")})
    ties = {(r.source_file, r.source_id) for r in with_ties(df, ["t", "u"]).where("_ties is not null").collect()}
    assert ties == {line[:2] for line in lines if sum(line[:2] == other[:2] for other in lines) > 1}

    def nulls_first(v):
        return (v is not None, v or "")

    got = number_in_source_order(df, ["t", "u"], "sid", 10).orderBy("sid").collect()
    assert [r.sid for r in got] == list(range(11, 611))
    expect = sorted(lines, key=lambda r: (nulls_first(r[0]), r[1] is None, r[1] or 0, nulls_first(r[2]), nulls_first(r[3])))
    assert [(r.source_file, r.source_id, r.was_t, r.was_u) for r in got] == expect


def _seller_rows(spark, rows):
    schema = "source_file string, source_id bigint, " + ", ".join(f"{c} string" for c in SELLER.columns)
    return spark.createDataFrame(rows, schema)


def test_first_row_per_key_in_source_order(spark):
    rows = [
        ("f2.csv", 1, "Late", "L", "s@x", "PL", "1"),
        ("f1.csv", None, "NoId", "N", "s@x", "PL", "2"),
        ("f1.csv", 9, "First", "F", "s@x", "PL", "3"),
        ("f1.csv", 9, "Aaa", "F", "s@x", "PL", "3"),
        ("f1.csv", 1, "Other", "O", "t@x", None, None),
    ]
    picked = first_per_key(_seller_rows(spark, rows), SELLER, source_order_fields()).collect()
    got = {r.seller_email: r.seller_first_name for r in picked}
    assert got == {"s@x": "Aaa", "t@x": "Other"}


def test_insert_only_load_is_idempotent(spark):
    stored = spark.createDataFrame([(5, "Old", "O", "s@x", "PL", "9")], dimension_ddl(SELLER))
    rows = _seller_rows(spark, [
        ("f1.csv", 1, "New", "N", "s@x", "DE", "1"),       # stored key: ignored
        ("f1.csv", 2, "B", "B", "b@x", "DE", "1"),
        ("f1.csv", 3, "A", "A", "a@x", "DE", "1"),
        ("f1.csv", 4, "Null", "N", None, "DE", "1"),        # NULL key: skipped
        ("f1.csv", 5, "Upper", "U", "A@x", "DE", "1"),      # differs by case: its own member
    ])
    fresh = insert_new_members(rows, stored, SELLER, source_order_fields()).collect()
    assert {(r.seller_id, r.seller_email) for r in fresh} == {(6, "A@x"), (7, "a@x"), (8, "b@x")}
    after = stored.unionByName(spark.createDataFrame(fresh, dimension_ddl(SELLER)))
    assert insert_new_members(rows, after, SELLER, source_order_fields()).count() == 0


def _messages(spark, rows):
    schema = "msg_offset bigint, " + ", ".join(f"{c} string" for c in SELLER.columns)
    return spark.createDataFrame(rows, schema)


def test_upsert_last_message_wins_and_ids_stay(spark):
    stored = spark.createDataFrame(
        [(1, "Keep", "K", "k@x", "PL", "1"), (2, "Old", "O", "s@x", "PL", "2")], dimension_ddl(SELLER)
    )
    msgs = _messages(spark, [
        (10, "Mid", "M", "s@x", "DE", "3"),
        (30, "Last", None, "s@x", None, "4"),
        (20, "New2", "N", "n2@x", "FR", "5"),
        (15, "New1", "N", "n1@x", "FR", "6"),
        (40, "Skip", "S", None, "FR", "7"),
    ])
    final, changed = upsert_members(msgs, stored, SELLER)
    got = {r.seller_email: r for r in final.collect()}
    assert set(got) == {"k@x", "s@x", "n1@x", "n2@x"}
    assert got["k@x"].seller_first_name == "Keep" and got["k@x"].seller_id == 1
    assert got["s@x"].seller_id == 2 and got["s@x"].seller_first_name == "Last"
    assert got["s@x"].seller_last_name is None and got["s@x"].seller_country is None
    assert got["n1@x"].seller_id == 3 and got["n2@x"].seller_id == 4
    assert changed.count() == 3


def test_upserts_do_not_depend_on_batch_boundaries(spark):
    rng = random.Random(3)
    rows = [(i, f"n{rng.randint(0, 9)}", "L", f"e{rng.randint(0, 30)}@x", rng.choice(["PL", None]), str(i)) for i in range(300)]
    stored = spark.createDataFrame([(7, "S", "S", "e3@x", "PL", "0")], dimension_ddl(SELLER))
    whole, _ = upsert_members(_messages(spark, rows), stored, SELLER)
    state = stored
    for lo in range(0, 300, 70):
        state, _ = upsert_members(_messages(spark, rows[lo:lo + 70]), state, SELLER)
        state = spark.createDataFrame(state.collect(), dimension_ddl(SELLER))
    assert sorted(whole.collect()) == sorted(state.collect())


def test_lookup_paths_agree_and_spread_a_hot_key(spark):
    dim = spark.createDataFrame([(i, f"k{i}") for i in range(50)], "kid bigint, k string")
    rows = [(i, "k1" if i % 3 == 0 else (f"k{i % 70}" if i % 11 else None)) for i in range(3000)]
    facts = spark.createDataFrame(rows, "rid bigint, k string")
    small = lookup_id(facts, dim, ["k"], "kid", spread=F.col("rid"))
    salted = lookup_id(facts, dim, ["k"], "kid", spread=F.col("rid"), broadcast_rows=0)
    assert small.count() == len(rows)
    assert sorted(small.select("rid", "kid").collect()) == sorted(salted.select("rid", "kid").collect())
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_only_frequent_keys_are_found(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, 8).otherwise(F.col("id")).alias("k"))
    assert sorted(frequent_values(rows, "k")) == [7, 8]
    assert frequent_values(rows.limit(0), "k") == []


def test_lookup_gives_one_id_per_row_even_with_repeated_keys(spark):
    dim = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b")], "kid bigint, k string")
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "z")], "rid bigint, k string")
    got = sorted(tuple(r) for r in lookup_id(facts, dim, ["k"], "kid").select("rid", "kid").collect())
    assert got == [(1, 1), (2, 2), (3, None), (4, None)]


def test_average_of_order_totals(spark):
    from pawstar.operators.aggregates import avg_order_total

    df = spark.createDataFrame(
        [("x", 1, 10.0), ("x", 1, 5.0), ("x", 2, 3.0), ("x", 3, None), ("y", 4, None)],
        "g string, sale_id int, sale_total_price double",
    )
    got = {r.g: r.avg_order_value for r in avg_order_total(df, ["g"]).collect()}
    assert got == {"x": 9.0, "y": None}


def test_profile_dispatch(spark):
    from pawstar.operators.dimensions import load_members

    stored = spark.createDataFrame([(5, "Old", "O", "s@x", "PL", "9")], dimension_ddl(SELLER))
    rows = _seller_rows(spark, [("f1.csv", 1, "A", "A", "s@x", "DE", "1"), ("f1.csv", 2, "B", "B", "b@x", "DE", "1")])
    assert [r.seller_email for r in load_members(rows, stored, SELLER, "batch", source_order_fields()).collect()] == ["b@x"]
    strict = load_members(rows, stored, SELLER, "strict").collect()
    assert sorted(r.seller_id for r in strict) == [6, 7]
    msgs = _messages(spark, [(1, "New", "N", "s@x", "DE", "3")])
    assert [r.seller_id for r in load_members(msgs, stored, SELLER, "stream").collect()] == [5]


def test_ids_spread_a_large_group_of_copies(spark):
    rows = [("same", 1)] * 3000 + [(f"k{i}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = assign_surrogate_keys(df, [F.col("k").asc(), F.col("v").asc()], "sid", partitions=8)
    per_part = out.where(F.col("k") == "same").select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
    assert len(per_part) > 1
    assert sorted(r.sid for r in out.collect()) == list(range(1, len(rows) + 1))
