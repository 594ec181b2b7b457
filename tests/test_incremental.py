"""Run-by-run maintenance: equal to a full build, restartable and replay-safe."""

import os

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.functions.timestamps import parse_stamp
from cadence.plans import incremental
from cadence.plans.incremental import warehouse_run
from cadence.plans.warehouse import build_models
from cadence.session import cut_lineage
from cadence.sources.tables import read_records
from tests import fixtures
from tests.oracle import assert_matches, duck


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_staging_tracks_incremental_equals_full(spark, sf001, scratch):
    tracks = read_records(spark, sf001)["tracks"]
    state = incremental.staging_tracks_incremental(tracks, os.path.join(scratch, "s"))
    assert_matches(state.select("id", "popularity", "extraction_datetime"), duck(sf001),
                   incremental.INCREMENTAL_SQL["staging_tracks_incremental"])


def test_surrogate_key_laws(spark, sf001, scratch):
    tracks = read_records(spark, sf001)["tracks"]
    keys = incremental.surrogate_key_stability(tracks, os.path.join(scratch, "k")).collect()
    n = len(keys)
    assert sorted(r.track_sk for r in keys) == list(range(1, n + 1))
    first = {r.id: r.first for r in tracks.groupBy("id").agg(
        F.min(parse_stamp("extraction_datetime")).alias("first")).collect()}
    assert all(first[r.track_id] == r.first_seen for r in keys)
    by_run = {}
    for r in keys:
        lo, hi = by_run.get(r.first_seen, (n + 1, 0))
        by_run[r.first_seen] = (min(lo, r.track_sk), max(hi, r.track_sk))
    ranges = [by_run[s] for s in sorted(by_run)]
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    again = incremental.surrogate_key_stability(tracks, os.path.join(scratch, "k")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, keys))


def _stored_run(records, previous):
    """One run that stores each level of tables, as the jobs do."""
    return warehouse_run(records, previous, lambda tables: {name: cut_lineage(df) for name, df in tables.items()})


def test_three_batches_of_fixture(spark):
    art, alb = fixtures.artists(), fixtures.albums()
    b1 = fixtures.records(spark, art, alb, fixtures.tracks_batch1())
    s1 = _stored_run(b1, None)
    none = fixtures.records(spark, [], [], fixtures.tracks_batch2())
    s2 = _stored_run(none, s1)
    assert sorted(r.id for r in s2["staging_tracks"].collect()) == ["t1", "t2", "t3", "t4", "t5"]
    keys1 = {r.track_id: r.track_sk for r in s1["dim_track"].collect()}
    keys2 = {r.track_id: r.track_sk for r in s2["dim_track"].collect()}
    assert all(keys2[t] == k for t, k in keys1.items()) and keys2["t5"] == 5
    assert s2["track_fact"].count() == 9
    h2 = s2["track_history"].collect()
    assert len(h2) == 8 and sum(r.is_current for r in h2) == 7
    b3 = fixtures.records(spark, [], [], fixtures.tracks_batch3())
    s3 = _stored_run(b3, s2)
    h3 = s3["track_history"].collect()
    assert len(h3) == 9 and sum(r.is_current for r in h3) == 7
    t1 = sorted((r for r in h3 if r.track_id == "t1"), key=lambda r: r.valid_from)
    assert t1[0].scd_id == t1[2].scd_id != t1[1].scd_id
    replay = _stored_run(b3, s3)
    for name in ("staging_tracks", "dim_track", "track_fact", "track_history", "dim_genre"):
        assert _rows(replay[name]) == _rows(s3[name]), name


def _staged(df):
    return sorted(tuple(r) for r in df.drop("change").collect())


def test_crawl_enters_once_and_refresh_forgets_a_run(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    roots = {"state_root": os.path.join(scratch, "w"), "raw_root": os.path.join(scratch, "raw")}
    first = jobs.crawl_to_warehouse(spark, base, **roots)
    assert_matches(first, duck(base), incremental.INCREMENTAL_SQL["crawl_to_warehouse"])
    again = jobs.crawl_to_warehouse(spark, base, **roots)
    assert _staged(again) == _staged(first)
    assert [r.change for r in again.select("change").distinct().collect()] == ["kept"]
    later = jobs.crawl_to_warehouse(spark, base, crawled_at="2025-07-01T06:00:00", **roots)
    assert {r.change for r in later.select("change").distinct().collect()} == {"kept", "updated"}

    undone = jobs.warehouse_full_refresh(spark, base, state_root=roots["state_root"])
    assert_matches(undone, duck(base), incremental.INCREMENTAL_SQL["warehouse_full_refresh"])
    records = read_records(spark, base)
    held = incremental.incremental_warehouse(records, roots["state_root"])
    last = incremental.run_stamps(*records.values())[-1][0]
    expected = build_models({k: v.where(parse_stamp("extraction_datetime") < F.lit(str(last)).cast("timestamp_ntz"))
                             for k, v in records.items()})
    for name in ("staging_artists", "staging_albums", "staging_tracks", "dim_genre", "dim_date", "track_fact",
                 "bridge_album_artists"):
        assert sorted(map(repr, held[name].collect())) == sorted(map(repr, expected[name].collect())), name
    for name, key in (("dim_track", "track_sk"), ("all_artists_data", "artist_sk"), ("dim_albums", "album_sk")):
        keys = sorted(r[0] for r in held[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1)) and len(keys) == expected[name].count(), name


def test_first_start_by_a_crawl_keeps_every_genre(spark, odd_dir, scratch):
    roots = {"state_root": os.path.join(scratch, "w"), "raw_root": os.path.join(scratch, "raw")}
    jobs.crawl_to_warehouse(spark, odd_dir, **roots)
    held = incremental.incremental_warehouse(read_records(spark, odd_dir), roots["state_root"])["dim_genre"]
    wanted = duck(odd_dir).sql(incremental.INCREMENTAL_SQL["incremental_warehouse_run"]).fetchall()
    assert {tuple(r) for r in wanted} <= {tuple(r) for r in held.select("genre_id", "artist_id", "genre").collect()}
