"""Operators on small made-up inputs, checked against brute force."""

import random

from pyspark.sql import functions as F

from cadence.operators.dedup import first_n_per_group, greatest_per_key, least_per_key
from cadence.operators.keys import assign_keys, extend_keys, global_row_number, running_offsets
from cadence.operators.merge import merge_replace_groups, merge_upsert
from cadence.operators.relational import lookup_join, zip_by_position
from cadence.plans import facts


def test_running_offsets_across_blocks(spark):
    rng = random.Random(7)
    rows = [(k, rng.randint(0, 9)) for k in rng.sample(range(1, 5000), 400)]
    got = {r.k: r._start for r in running_offsets(spark.createDataFrame(rows, "k int, n int"),
                                                   "k", "n", block=64).collect()}
    total, want = 0, {}
    for k, n in sorted(rows):
        want[k] = total
        total += n
    assert got == want


def test_global_row_number_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 30), rng.randint(1, 50), f"a{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "g int, p int, id string")
    got = {r.id: r.n for r in global_row_number(df, "g", ["p", "id"], "n").collect()}
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows))}
    assert got == want


def test_assign_and_extend_keys_are_dense_and_stable(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(50)], "k string")
    keyed = assign_keys(df, ["k"], "sk", buckets=7)
    first = {r.k: r.sk for r in keyed.collect()}
    assert sorted(first.values()) == list(range(1, 51))
    more = spark.createDataFrame([(f"k{i}",) for i in range(40, 70)], "k string")
    grown = {r.k: r.sk for r in extend_keys(keyed, more, ["k"], "sk").collect()}
    assert all(grown[k] == first[k] for k in grown if k in first)
    assert sorted(v for k, v in grown.items() if k not in first) == list(range(51, 71))


def test_greatest_and_least_per_key_nulls_lowest(spark):
    rows = [("a", 1, None), ("a", 1, "x"), ("a", 0, "z"), ("b", None, "y"), ("b", None, None)]
    df = spark.createDataFrame(rows, "k string, v int, w string")
    for method in ("window", "aggregate"):
        hi = {r.k: (r.v, r.w) for r in greatest_per_key(df, ["k"], ["v"], method).collect()}
        lo = {r.k: (r.v, r.w) for r in least_per_key(df, ["k"], ["v"], method).collect()}
        assert hi == {"a": (1, "x"), "b": (None, "y")}
        assert lo == {"a": (0, "z"), "b": (None, None)}


def test_first_n_per_group(spark):
    df = spark.createDataFrame([("g", i % 4, f"t{i}") for i in range(10)], "g string, p int, t string")
    got = [(r.rank, r.t) for r in first_n_per_group(df, ["g"], [F.col("p").desc(), F.col("t")], 3)
           .orderBy("rank").collect()]
    assert got == [(1, "t3"), (2, "t7"), (3, "t2")]


def test_merges_never_delete(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    got = sorted(map(tuple, merge_upsert(target, source, ["k"]).collect()), key=repr)
    assert got == sorted([("a", 1), (None, 3), ("b", 20), ("c", 30), (None, 40)], key=repr)
    fact = spark.createDataFrame([("t1", 1), ("t1", 2), ("t2", 3)], "k string, v int")
    new = spark.createDataFrame([("t1", 9)], "k string, v int")
    assert sorted(map(tuple, merge_replace_groups(fact, new, ["k"]).collect())) == [("t1", 9), ("t2", 3)]


def test_lookup_join_spreads_null_keys(spark):
    left = spark.createDataFrame([("t1", "a"), ("t2", None), ("t3", "zz")], "t string, k string")
    right = spark.createDataFrame([("a", "A"), (None, "N")], "k string, name string")
    got = sorted(map(tuple, lookup_join(left, right, "k", spread_by=F.col("t")).collect()))
    assert got == [("t1", "a", "A"), ("t2", None, None), ("t3", "zz", None)]


def test_zip_by_position_names_decide_rows(spark):
    df = spark.createDataFrame([("x", [" Cy", "Jr. ", "Bo"], ["a3", " a2"])],
                               "id string, names array<string>, ids array<string>")
    got = [(r.position, r.artist_name, r.artist_id)
           for r in zip_by_position(df, "names", "ids", ["id"]).orderBy("position").collect()]
    assert got == [(1, "Cy", "a3"), (2, "Jr.", "a2"), (3, "Bo", None)]


def test_unnest_append_and_unions(spark):
    from cadence.operators.merge import append
    from cadence.operators.relational import unnest, unnest_with_position, union_null_padded
    df = spark.createDataFrame([("a", ["x", "x", "y"]), ("b", []), ("c", None)], "k string, v array<string>")
    assert sorted(map(tuple, unnest(df, "v", "e", ["k"]).collect())) == [("a", "x"), ("a", "x"), ("a", "y")]
    outer = sorted(map(tuple, unnest(df, "v", "e", ["k"], outer=True).collect()), key=repr)
    assert outer == sorted([("a", "x"), ("a", "x"), ("a", "y"), ("b", None), ("c", None)], key=repr)
    pos = [(r.e, r.position) for r in unnest_with_position(df, "v", "e", ["k"]).orderBy("position").collect()]
    assert pos == [("x", 1), ("x", 2), ("y", 3)]
    wide = spark.createDataFrame([("a1", "Ada", 90)], "artist_id string, name string, popularity int")
    narrow = spark.createDataFrame([("Guest",), ("Guest",)], "name string")
    padded = sorted(map(tuple, union_null_padded(wide, narrow).collect()), key=repr)
    assert padded == sorted([("a1", "Ada", 90), (None, "Guest", None)], key=repr)
    assert append(None, narrow).count() == 2 and append(narrow, narrow).count() == 4


def test_stamp_parts_ignore_session_time_zone(spark):
    from cadence.functions.timestamps import split_timestamp
    df = spark.createDataFrame([("2025-03-09T02:30:00.5",), ("2025-03-31T05:19:30",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in df.select(*split_timestamp("s", "x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(2025, 3, 9, "02:30:00"), (2025, 3, 31, "05:19:30")]


def test_validity_is_worked_out_before_hashing(spark):
    columns = ", ".join(f"cast(id as string) as {c}" for c in facts.FACT_COLUMNS)
    plan = facts.scd2_model(spark.range(3).selectExpr(*columns.split(", ")))._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan[:plan.index("Window")] and "md5" not in plan[plan.index("Window"):]
