"""The warehouse models on a small hand-made catalogue with known answers."""

import hashlib

import pytest

from cadence.plans.warehouse import build_models
from tests import fixtures


@pytest.fixture(scope="module")
def models(spark):
    recs = fixtures.records(spark, fixtures.artists(), fixtures.albums(), fixtures.tracks_batch1())
    return build_models(recs)


def test_raw_and_staging(models):
    b2 = models["staging_albums"].where("id = 'b2'").first()
    assert b2.artists_array == ["Cy", "Jr.", "Bo"]
    assert b2.artists_ids_array == ["a3", "a2"]
    b3 = models["staging_albums"].where("id = 'b3'").first()
    assert b3.artists_array == [] and b3.tracks_ids_array is None
    assert models["staging_artists"].where("id = 'a2'").first().genres_array == []
    t1 = models["staging_tracks"].where("id = 't1'").first()
    assert (t1.extract_year, t1.extract_month, t1.extract_date, t1.extract_time) == (2025, 1, 1, "08:00:00")


def test_roster_and_keys(models):
    roster = models["all_artists_data"].collect()
    assert len(roster) == 6
    assert sorted(r.artist_sk for r in roster) == list(range(1, 7))
    credit_only = sorted(r.name for r in roster if r.artist_id is None)
    assert credit_only == ["Cy", "Guest", "Jr."]
    assert models["dim_artists"].count() == 3
    for name, n in (("dim_albums", 3), ("dim_track", 4)):
        keys = sorted(r[0] for r in models[name].collect())
        assert keys == list(range(1, n + 1))


def test_bridges(models):
    assert models["bridge_album_artists"].count() == 4
    assert models["bridge_tracks_artists"].count() == 5


def test_genres(models):
    rows = models["dim_genre"].collect()
    assert len(rows) == 3 and len({r.genre_id for r in rows}) == 2
    pop = [r.genre_id for r in rows if r.genre == "pop"][0]
    assert pop == "b21afc54fb48d153c19101658f4a2a48" == hashlib.md5(b"pop").hexdigest()


def test_calendar(models):
    cal = models["dim_date"].collect()
    assert len(cal) == 369
    last = cal[-1]
    assert (last.date_id, last.year, last.day_of_week, last.week_of_year) == (20210103, 2021, 0, 53)
    assert [r.date for r in cal] == sorted(r.date for r in cal)


def test_fact_and_scd2(models):
    fact = models["track_fact"].collect()
    per_track = {}
    for r in fact:
        per_track[r.track_id] = per_track.get(r.track_id, 0) + 1
    assert per_track == {"t1": 2, "t2": 3, "t3": 2, "t4": 1}
    guest = [r for r in fact if r.artist_id == "a9"]
    assert len(guest) == 1 and guest[0].artist_name is None
    scd = models["scd2_model"].collect()
    assert len(scd) == 8 and sum(r.is_current for r in scd) == 6
    t1 = {r.scd_id for r in scd if r.track_id == "t1"}
    assert t1 == {"6d7553f0a35b0cc9292c7e5c9d616ca0"}
