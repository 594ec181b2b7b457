"""Related artists and recordings match SQL that compares every pair; the forecast beats the previous value."""

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.plans import forecast, similar
from cadence.sources.tables import read_records
from tests.fixtures import T1, T2, records, track
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("widest", [8, 2])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_related_artists(spark, request, which, widest):
    base = request.getfixturevalue(which)
    assert_matches(similar.related_artists(jobs.staging_artists(spark, base), widest=widest), duck(base),
                   similar.RELATED_ARTISTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_same_recordings(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(jobs.same_recordings(spark, base), duck(base), similar.SAME_RECORDINGS_SQL)


def test_recordings_follow_chains(spark):
    # Invented tracks: t1 to t3 are a chain by length, t4 has another artist, t5 links it by both credits.
    rows = [("t1", " Song", ["x"], 1000, "b1"), ("t2", "song ", ["x"], 3000, "b2"), ("t3", "SONG", ["x"], 5000, "b2"),
            ("t4", "song", ["y"], 1000, None), ("t5", "song", ["y", "x"], 1500, "b3"), ("t6", "song", [""], 1000, "b4"),
            ("t7", "song", None, 1000, "b4"), ("t8", "song", ["x"], 7001, "b1")]
    tracks = spark.createDataFrame(
        rows, "id string, name string, artists_ids_array array<string>, duration_ms int, album_id string")
    found = {r.track_id: (r.recording_id, r.tracks, r.albums) for r in similar.same_recordings(tracks).collect()}
    assert found == {**{t: ("t1", 5, 3) for t in ("t1", "t2", "t3", "t4", "t5")},
                     **{t: (t, 1, 1) for t in ("t6", "t7", "t8")}}


def test_forecast_beats_the_previous_value(spark, sf001):
    tracks = read_records(spark, sf001)["tracks"]
    rows = forecast.popularity_forecast(tracks).collect()
    known = [r for r in rows if r.previous_popularity is not None]
    assert len({r.track_id for r in rows}) == len(rows) and all(0 <= r.predicted <= 100 for r in rows)
    assert (sum((r.popularity - r.predicted) ** 2 for r in known)
            < sum((r.popularity - r.previous_popularity) ** 2 for r in known))
    # Other popularities in the latest run, and repeated records, change no prediction.
    newest = tracks.agg(F.max("extraction_datetime")).first()[0]
    shifted = tracks.withColumn("popularity", F.when(F.col("extraction_datetime") == newest, F.lit(1)).otherwise(F.col("popularity")))
    again = {r.track_id: r.predicted for r in forecast.popularity_forecast(shifted.unionByName(shifted)).collect()}
    assert again == {r.track_id: r.predicted for r in rows}


def test_forecast_of_few_rows(spark):
    one = records(spark, [], [], [track("t1", "One", [("a1", "Ada")], None, 1000, False, 60, T1)])["tracks"]
    assert [r.predicted for r in forecast.popularity_forecast(one).collect()] == [50.0]
    two = one.unionByName(records(spark, [], [], [
        track("t1", "One", [("a1", "Ada")], None, 1000, False, 10, T2),
        track("t2", "Two", [("a1", "Ada")], None, 1000, False, 10, T2),
        track("t3", "Three", [], None, 1000, False, 10, T2)])["tracks"])
    assert {r.track_id: r.predicted for r in forecast.popularity_forecast(two).collect()} == {"t1": 60, "t2": 60, "t3": 60}
    assert forecast.popularity_forecast(one.limit(0)).count() == 0
