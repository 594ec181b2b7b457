"""Streaming results equal the batch answers whatever the split, order or restarts."""

import os

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.functions.timestamps import parse_stamp
from cadence.plans.incremental import run_stamps
from cadence.sources.tables import read_records
from cadence.streaming import tracks
from tests.oracle import assert_matches, duck

JOBS = {
    "stream_latest_tracks": (tracks.latest_tracks, "tracks"),
    "stream_track_history": (tracks.track_history_stream, "tracks"),
    "stream_new_artists": (tracks.new_artists, "artists"),
    "stream_daily_track_counts": (tracks.daily_track_counts, "tracks"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_single_file_stream_matches_oracle(spark, odd_dir, scratch, name):
    df = getattr(jobs, name)(spark, odd_dir, os.path.join(scratch, "out"))
    assert_matches(df, duck(odd_dir), tracks.STREAM_SQL[name])


def _land_newest_first(df, folder):
    """One file per run, newest run first, so older records arrive late."""
    stamps = [s for s, _ in run_stamps(df)]
    paths = []
    for i, s in enumerate(reversed(stamps)):
        path = os.path.join(folder, f"part-{i:03d}")
        df.where(parse_stamp("extraction_datetime") == F.lit(s)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("name", sorted(JOBS))
def test_split_late_and_restarted_stream(spark, data_root, scratch, name):
    base = os.path.join(data_root, "sf0.001")
    fn, entity = JOBS[name]
    records = read_records(spark, base)[entity]
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    paths = _land_newest_first(records, staged)
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    half = len(paths) // 2
    for p in paths[:half]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    fn(spark, landing + "/*", out, max_files_per_trigger=1)
    for p in paths[half:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    result = fn(spark, landing + "/*", out, max_files_per_trigger=1)
    assert_matches(result, duck(base), tracks.STREAM_SQL[name])
