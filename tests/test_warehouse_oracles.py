"""Warehouse models match independently written DuckDB SQL, on regular and odd tables."""

import pytest

from cadence import jobs
from cadence.plans import bridges, dims, facts, load, roster, staging
from tests.oracle import assert_matches, duck

CASES = [
    (jobs.load_raw_artists, load.LOAD_RAW_ARTISTS_SQL, ()),
    (jobs.load_raw_albums, load.LOAD_RAW_ALBUMS_SQL, ()),
    (jobs.load_raw_tracks, load.LOAD_RAW_TRACKS_SQL, ()),
    (jobs.required_fields_check, load.REQUIRED_FIELDS_CHECK_SQL, ()),
    (jobs.flatten_array_columns, load.FLATTEN_ARRAY_COLUMNS_SQL, ()),
    (jobs.staging_artists, staging.STAGING_ARTISTS_SQL, ()),
    (jobs.staging_albums, staging.STAGING_ALBUMS_SQL, ()),
    (jobs.staging_tracks, staging.STAGING_TRACKS_SQL, ()),
    (jobs.bridge_album_artists, bridges.BRIDGE_ALBUM_ARTISTS_SQL, ()),
    (jobs.bridge_tracks_artists, bridges.BRIDGE_TRACKS_ARTISTS_SQL, ()),
    (jobs.all_artists_data, roster.ALL_ARTISTS_DATA_SQL, ("artist_sk",)),
    (jobs.dim_albums, dims.DIM_ALBUMS_SQL, ("album_sk",)),
    (jobs.dim_artists, dims.DIM_ARTISTS_SQL, ("artist_sk",)),
    (jobs.dim_track, dims.DIM_TRACK_SQL, ("track_sk",)),
    (jobs.dim_genre, dims.DIM_GENRE_SQL, ()),
    (jobs.track_fact, facts.TRACK_FACT_SQL, ()),
    (jobs.scd2_model, facts.SCD2_MODEL_SQL, ()),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, request, which, job, sql, drop):
    base = request.getfixturevalue(which)
    found = job(spark, base).cache() if drop else job(spark, base)
    assert_matches(found, duck(base), sql, drop)
    for key in drop:  # surrogate keys count from 1 without gaps
        assert sorted(r[0] for r in found.select(key).collect()) == list(range(1, found.count() + 1))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_dim_date_ordered(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(jobs.dim_date(spark, base), duck(base), dims.DIM_DATE_SQL, ordered=True)
