"""The fact that follows every change equals a full build after each run."""

import os

import pytest
from cadence.plans import current
from cadence.plans.current import current_track_fact
from cadence.plans.facts import TRACK_FACT_SQL
from cadence.plans.incremental import run_stamps
from cadence.schemas import ALBUM_RECORDS, ARTIST_RECORDS, TRACK_RECORDS
from tests.oracle import _norm, duck

ENTITIES = ("artist_records", "album_records", "track_records")


def full_builds(base, stamps):
    """Rows by track after the last stamp, each with the stamp of the last build that changed the track."""
    held = {}
    for stamp in stamps:
        con = duck(base)
        for name in ENTITIES:
            path = os.path.join(base, f"{name}.parquet")
            con.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}') "
                    f"WHERE CAST(extraction_datetime AS TIMESTAMP) <= TIMESTAMP '{stamp}'")
        tracks = {}
        for row in con.sql(TRACK_FACT_SQL).fetchall():
            tracks.setdefault(row[0], []).append(tuple(_norm(v) for v in row))
        for track, rows in tracks.items():
            rows = sorted(rows, key=repr)
            if held.get(track, (None,))[0] != rows:
                held[track] = rows, stamp
    return held


def made_up_runs(spark, runs):
    """Records made up for these tests: of each run its artists (id, genres), albums (id, popularity), tracks (id, album, artists)."""
    found = {"artists": [], "albums": [], "tracks": []}
    for day, (artists, albums, tracks) in enumerate(runs, 1):
        meta = {"extraction_datetime": f"2025-01-0{day}T00:00:00", "source": "s", "data_version": "1", "timezone": "UTC"}
        found["artists"] += [{"id": i, "name": f"artist {i}", "genres": genres, "popularity": 1, **meta} for i, genres in artists]
        found["albums"] += [{"id": i, "name": f"album {i}", "release_date": "2020", "total_tracks": 1, "popularity": popularity,
                             **meta} for i, popularity in albums]
        found["tracks"] += [{"id": i, "name": f"track {i}", "artist": [{"id": a, "name": a} for a in artists],
                             "album": album and {"id": album, "name": album}, "duration_ms": 1, "explicit": False, "popularity": 1,
                             **meta} for i, album, artists in tracks]
    schemas = {"artists": ARTIST_RECORDS, "albums": ALBUM_RECORDS, "tracks": TRACK_RECORDS}
    return {name: spark.createDataFrame([tuple(row.get(f) for f in schemas[name].fieldNames()) for row in rows], schemas[name])
            for name, rows in found.items()}


RUNS = [
    ([("a", ["x", "y"])], [("A", 1), ("B", 1)], [("1", "A", ["a"]), ("2", "A", ["b"]), ("3", None, ["a", "b"]), ("4", "C", []),
                                                 ("5", "B", ["a", "a"])]),
    ([("b", ["z"])], [], [("1", "B", ["a"])]),          # a later artist record; a track moves to another album
    ([("a", ["y"])], [("A", 2), ("C", 1)], []),         # a lost genre, a changed and a later album; no track delivered
    ([("a", ["y"])], [("A", 2)], [("1", "B", ["a"])]),  # nothing new but the track's stamp
]


def test_stored_rows_are_not_shuffled(spark, scratch):
    fact = current_track_fact(made_up_runs(spark, RUNS[:2]), scratch)
    assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("few", [500_000, 0])
def test_changes_reach_tracks_that_were_not_delivered(spark, scratch, monkeypatch, few):
    monkeypatch.setattr(current, "BROADCAST_ROWS", few)
    monkeypatch.setattr(current, "MOST_BATCHES", 1)   # the third and fourth run find the stored batches merged into one
    for runs in (RUNS[:2], RUNS[:3], RUNS):
        for table in spark.catalog.listTables("cadence_state") if spark.catalog.databaseExists("cadence_state") else []:
            if table.name.startswith("current_"):   # a new application knows the files only
                spark.sql(f"DROP TABLE cadence_state.`{table.name}`")
        fact = current_track_fact(made_up_runs(spark, runs), scratch)
    found = {(r.track_id, r.album_popularity, r.artist_id, r.artist_name, r.genre, r.changed_at.day) for r in fact.collect()}
    assert found == {
        ("1", 1, "a", "artist a", "y", 4), ("2", 2, "b", "artist b", "z", 3), ("3", None, "a", "artist a", "y", 3),
        ("3", None, "b", "artist b", "z", 3), ("4", 1, None, None, None, 3), ("5", 1, "a", "artist a", "y", 3)}
    assert fact.count() == 7   # one track credits its artist twice
