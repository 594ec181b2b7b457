"""Tables kept as a base and batches of changes."""

import random

from cadence.operators.history import extend_history, history_from_versions
from cadence.operators.keys import assign_keys
from cadence.plans import warehouse
from cadence.plans.facts import scd2_model
from tests import fixtures


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def made_up_tracks(spark):
    """Made-up deliveries: three runs bring the same tracks with a new popularity."""
    rows = [fixtures.track(f"t{i}", "x", [("a", "A"), ("b", "B")], None, 1, False, run // 2, f"2025-0{run}-01T00:00:00")
            for run in range(1, 4) for i in range(20)]
    return fixtures.records(spark, [], [], rows)


def test_history_is_extended_in_one_pass(spark):
    rows = "track_id string, artist_id string, hash string, stamp int"
    old = spark.createDataFrame([("t", None, "x", 1), ("t", None, "y", 2), ("u", "a", "x", 1)], rows)
    new = spark.createDataFrame([("t", None, "y", 3), ("t", None, "z", 4), ("v", "a", "x", 3)], rows)
    keys = ["track_id", "artist_id"]
    found = extend_history(history_from_versions(old, keys, "hash", "stamp"), new, keys, "hash", "stamp")
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.select("track_id", "hash", "valid_from", "valid_to", "is_current").collect()} == {
        ("t", "x", 1, 2, False), ("t", "y", 2, 4, False), ("t", "z", 4, None, True),
        ("u", "x", 1, None, True), ("v", "x", 3, None, True)}


def test_the_stored_fact_gives_its_history_without_a_shuffle(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "TRACKS_PER_BUCKET", 8)
    warehouse.warehouse_build(made_up_tracks(spark), scratch)
    fact = spark.table("fact.track_fact")
    assert fact.count() == 40
    assert exchanges(scd2_model(fact)) == 0


def test_rows_are_numbered_once_for_their_keys(spark):
    found = assign_keys(spark.range(50).selectExpr("id as k", "'x' as v"), ["k"], "sk", buckets=4)
    assert found._jdf.queryExecution().executedPlan().toString().count("Window [row_number()") == 1
    assert sorted(r.sk for r in found.collect()) == list(range(1, 51))
