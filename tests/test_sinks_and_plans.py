"""Sinks replace what they write; plans stay on the JVM and aggregate map-side."""

import os

import pytest

from cadence import jobs
from cadence.plans.load import load_raw_tables
from cadence.sources.tables import read_records


def test_raw_tables_replace_and_count(spark, odd_dir, scratch):
    records = read_records(spark, odd_dir)
    root = os.path.join(scratch, "raw")
    first = {r.table_name: r.rows for r in load_raw_tables(records, root).collect()}
    second = {r.table_name: r.rows for r in load_raw_tables(records, root).collect()}
    want = {"albums": records["albums"].count(), "artists": records["artists"].count(),
            "tracks": records["tracks"].count()}
    assert first == second == want
    assert spark.table("raw.tracks").count() == want["tracks"]


def test_warehouse_build_layers(spark, odd_dir, scratch):
    root = os.path.join(scratch, "wh")
    counts = {(r.layer, r.table_name): r.rows for r in jobs.warehouse_build(spark, odd_dir, root).collect()}
    assert len(counts) == 13
    assert counts[("fact", "track_fact")] == counts[("fact", "scd2_model")]
    roster = spark.table("intermediate.all_artists_data")
    assert roster.select("artist_sk").distinct().count() == roster.count()
    again = {(r.layer, r.table_name): r.rows for r in jobs.warehouse_build(spark, odd_dir, root).collect()}
    assert again == counts


def test_json_sink_round_trip(spark, odd_dir, scratch):
    from tests.oracle import assert_matches, duck
    out = os.path.join(scratch, "json")
    jobs.json_sink(spark, odd_dir, out)
    back = jobs.json_sink(spark, odd_dir, out)
    assert_matches(back, duck(odd_dir), "SELECT * FROM album_records")


@pytest.mark.parametrize("name", ["staging_tracks", "track_fact", "track_history", "collaboration_pairs",
                                  "top_tracks_per_artist", "genre_track_stats", "dim_track"])
def test_plans_have_no_python_and_combine_map_side(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_" in plan or "Partial" in plan
