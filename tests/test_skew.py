"""A hot artist (on a third of all tracks) and many keyless tracks, with
broadcast joins off and skew splitting forced: results stay exact."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators.relational import as_of_join, splittable_join
from cadence.plans import facts, reports
from cadence.schemas import ALBUM_RECORDS, ARTIST_RECORDS, TRACK_RECORDS
from tests.oracle import assert_matches, duck

STAMPS = ["2025-01-01T08:00:00.000001", "2025-01-15T08:00:00"]


def _records(rng):
    """Made-up catalogue: artist h0t is credited on a third of the tracks."""
    def meta(stamp):
        return (stamp, "test-source", None, "1.0", "UTC")
    artists = [(f"ar{i}", f"Artist {i}", [f"g{i % 5}", f"G{i % 3}, g{i % 2}"] if i % 4 else None,
                81 + i % 19, *meta(STAMPS[i % 2])) for i in range(40)]
    artists.append(("h0t", "Various Artists", ["compilation"], 99, *meta(STAMPS[0])))
    albums, tracks = [], []
    for a in range(60):
        listed = [(f"t{a}_{k}", f"Song {a}.{k}") for k in range(8)]
        albums.append((f"al{a}", f"Album {a}", ["2020", "2021-03", "2022-05-17"][a % 3], 8, a % 100,
                       [(f"ar{a % 40}", f"Artist {a % 40}")], listed, *meta(STAMPS[a % 2])))
        for k, (tid, name) in enumerate(listed):
            if k % 3 == 0:
                credits = [("h0t", "Various Artists"), (f"ar{rng.randrange(40)}", "x")]
            elif k % 3 == 1:
                credits = []
            else:
                credits = [(f"ar{rng.randrange(40)}", "y")]
            album = None if k == 7 else (f"al{a}", f"Album {a}")
            for s in STAMPS:
                tracks.append((tid, name, credits, album, 1000 * (k + 1), k % 2 == 0, rng.randrange(101),
                               *meta(s)))
    return artists, albums, tracks


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("hot"))
    artists, albums, tracks = _records(random.Random(11))
    for name, rows, schema in (("artist_records", artists, ARTIST_RECORDS),
                               ("album_records", albums, ALBUM_RECORDS),
                               ("track_records", tracks, TRACK_RECORDS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.fixture()
def forced_skew(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
            # A partition is split between the tasks that wrote it, so small data must keep several.
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name,sql", [
    ("track_fact", facts.TRACK_FACT_SQL),
    ("genre_track_stats", reports.REPORTS_SQL["genre_track_stats"]),
    ("top_tracks_per_artist", reports.REPORTS_SQL["top_tracks_per_artist"]),
    ("collaboration_pairs", reports.REPORTS_SQL["collaboration_pairs"]),
])
def test_hot_artist_results_exact(spark, hot_dir, forced_skew, name, sql):
    assert_matches(getattr(jobs, name)(spark, hot_dir), duck(hot_dir), sql)


def _splits(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["genre_track_stats", "explicit_share_by_genre", "genre_year_cube"])
def test_hot_artist_is_split(spark, hot_dir, forced_skew, name):
    assert _splits(getattr(jobs, name)(spark, hot_dir))


@pytest.fixture()
def hot_rows(spark):
    """A key on half of 20,000 rows, and a table already grouped by it."""
    rows = spark.range(20000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"),
                                     F.col("id").alias("at"), F.concat(F.lit("r"), "id").alias("row"))
    return rows, rows.groupBy("k").agg(F.min("at").alias("first"))


def test_grouped_side_does_not_prevent_splitting(forced_skew, hot_rows):
    rows, grouped = hot_rows
    joined = splittable_join(rows, grouped, "k")
    assert _splits(joined) and joined.count() == 20000


def test_as_of_join_splits_hot_keys(forced_skew, hot_rows):
    rows, _ = hot_rows
    versions = rows.where("at % 5000 = 0").select("k", "at", F.col("at").alias("seen"))
    joined = as_of_join(rows, versions, "k", "at", spread_by=F.col("row"))
    assert _splits(joined)
    assert joined.where("k = 'hot' AND seen = floor(at / 5000) * 5000").count() == 10000
    assert joined.where("k <> 'hot' AND seen IS NULL").count() == 10000
