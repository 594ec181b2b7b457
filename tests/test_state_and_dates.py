"""State that outlives a run, refreshes that last, and dates and stamps in odd forms."""

import os

import pytest
from pyspark.sql import functions as F

from cadence import __main__ as cli
from cadence.functions.dates import parse_date_strict
from cadence.functions.timestamps import parse_stamp
from cadence.plans import extract, incremental
from cadence.session import measured_broadcasts
from cadence.sources.tables import read_payloads, read_records
from tests import fixtures


@pytest.fixture()
def tracks(spark, data_root):
    return read_records(spark, os.path.join(data_root, "sf0.001"))["tracks"]


def _popularity(df):
    return {r.id: r.popularity for r in df.select("id", "popularity").collect()}


def test_refresh_over_fewer_corrected_runs_lasts(tracks, scratch):
    stamps = [s for s, _ in incremental.run_stamps(tracks)]
    incremental.staging_tracks_incremental(tracks, scratch)
    corrected = (tracks.where(parse_stamp("extraction_datetime") <= F.lit(stamps[2]))
                 .withColumn("popularity", F.lit(1).cast("long")))
    incremental.staging_tracks_incremental(corrected, scratch, full_refresh=True)
    again = _popularity(incremental.staging_tracks_incremental(corrected, scratch))
    assert set(again) == {r.id for r in corrected.select("id").collect()} and set(again.values()) == {1}


def test_empty_inputs(spark, tracks, data_root, scratch):
    assert incremental.surrogate_key_stability(tracks.limit(0), scratch).count() == 0
    records = read_records(spark, os.path.join(data_root, "sf0.001"))
    none = incremental.incremental_warehouse({k: v.limit(0) for k, v in records.items()}, os.path.join(scratch, "w"))
    assert none["dim_genre"].count() == 0 and none["track_fact"].count() == 0


@pytest.mark.parametrize("text", ["2021-05-04 junk", "202012", "2021-13-01", "2021"])
def test_unreadable_dates_fail(spark, text):
    with pytest.raises(Exception, match="unreadable date"):
        spark.range(1).select(parse_date_strict(F.lit(text))).collect()


def test_tracks_are_joined_once_and_stamped(spark, data_root):
    payloads = read_payloads(spark, os.path.join(data_root, "sf0.001"))
    found = extract.extract_tracks(payloads, extract.RunStamp(extraction_datetime="2025-07-01T00:00:00"))
    assert [r[0] for r in found.select("extraction_datetime").distinct().collect()] == ["2025-07-01T00:00:00"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("duration_ms#") and \
        found._jdf.queryExecution().executedPlan().toString().count("track_payloads.parquet") == 1


def test_command_line_rejects_unknown_arguments():
    with pytest.raises(SystemExit):
        cli.main(["extract_tracks", "in", "out", "--set", "colour=blue"])


def test_joins_broadcast_only_measured_sides(spark):
    def plan():
        return spark.range(9).join(spark.range(5), "id")._jdf.queryExecution().sparkPlan().toString()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan()
    with measured_broadcasts(spark):
        assert "SortMergeJoin" in plan()
    assert "BroadcastHashJoin" in plan()
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == limit


def test_large_runs_give_the_same_warehouse(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "BROADCAST_ROWS", 0)
    used = []
    monkeypatch.setattr(incremental, "measured_broadcasts", lambda s: used.append(1) or measured_broadcasts(s))
    records = fixtures.records(spark, fixtures.artists(), fixtures.albums(), fixtures.tracks_batch1() + fixtures.tracks_batch2())
    fact = incremental.incremental_warehouse(records, scratch)["track_fact"]
    found = {r.track_id: r.track_popularity for r in fact.collect()}
    assert len(used) == 2 and (found["t1"], found["t2"], found["t5"]) == (55, 40, 10)
