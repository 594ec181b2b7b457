"""Run-over-run views of the catalogue: how genres and album deliveries change per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import split_pieces
from cadence.functions.timestamps import parse_stamp
from cadence.plans.history import album_versions, artist_versions


def genre_popularity_trend(artist_records: DataFrame) -> DataFrame:
    """Per run stamp and genre: artists holding it and their popularity range.

    Each artist counts once per run, from its version chosen by the staging
    tie rule; genres are split, trimmed and case-sensitive as in the genre
    dimension.
    """
    v = artist_versions(artist_records)
    held = v.select("id", "_stamp", "popularity",
                    F.explode(F.array_distinct(split_pieces("genres_array", ","))).alias("genre"))
    return (held.groupBy(F.col("_stamp").alias("run_stamp"), "genre")
            .agg(F.count(F.lit(1)).alias("artists"),
                 F.avg("popularity").alias("avg_popularity"),
                 F.min("popularity").alias("min_popularity"),
                 F.max("popularity").alias("max_popularity")))


def album_completeness_by_run(album_records: DataFrame, track_records: DataFrame) -> DataFrame:
    """Per run: albums delivered, and how many have a track record for every listed track.

    An album's listed tracks are its version's track ids (null list: none);
    a listed track is found when a track record with that id carries the same
    stamp. Albums listing no track count as complete.
    """
    albums = album_versions(album_records)
    listed = albums.select(F.col("id").alias("album_id"), "_stamp",
                           F.explode("tracks_ids_array").alias("track_id"))
    delivered = (track_records.select(F.col("id").alias("track_id"),
                                      parse_stamp("extraction_datetime").alias("_stamp"))
                 .distinct().withColumn("_found", F.lit(1)))
    per_album = (listed.join(delivered, ["track_id", "_stamp"], "left")
                 .groupBy("album_id", "_stamp")
                 .agg(F.count(F.lit(1)).alias("listed"), F.count("_found").alias("found")))
    every = (albums.select(F.col("id").alias("album_id"), "_stamp")
             .join(per_album, ["album_id", "_stamp"], "left")
             .select("_stamp", F.coalesce("listed", F.lit(0)).alias("listed"),
                     F.coalesce("found", F.lit(0)).alias("found")))
    return (every.groupBy(F.col("_stamp").alias("run_stamp"))
            .agg(F.count(F.lit(1)).alias("albums"),
                 F.count(F.when(F.col("listed") == F.col("found"), 1)).alias("complete_albums"),
                 F.sum("listed").cast("bigint").alias("listed_tracks"),
                 F.sum("found").cast("bigint").alias("found_tracks"))
            .withColumn("completeness", F.col("complete_albums") / F.col("albums")))


def _trends_sql():
    from cadence.plans.staging import with_staging_sql
    return {
        "genre_popularity_trend": with_staging_sql("""
SELECT _ts AS run_stamp, genre, count(*) AS artists, avg(popularity) AS avg_popularity,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM (SELECT DISTINCT id, _ts, popularity, g AS genre
      FROM (SELECT id, _ts, popularity, trim(unnest(string_split(e, ','))) AS g
            FROM (SELECT id, _ts, popularity, unnest(genres_array) AS e FROM artist_versions))
      WHERE g <> '')
GROUP BY _ts, genre"""),
        "album_completeness_by_run": with_staging_sql("""
SELECT _ts AS run_stamp, count(*) AS albums, count(*) FILTER (WHERE listed = found) AS complete_albums,
       CAST(sum(listed) AS BIGINT) AS listed_tracks, CAST(sum(found) AS BIGINT) AS found_tracks,
       (count(*) FILTER (WHERE listed = found)) / count(*) AS completeness
FROM (SELECT a.id, a._ts, count(l.track_id) AS listed, count(d.track_id) AS found
      FROM album_versions a
      LEFT JOIN (SELECT id, _ts, unnest(tracks_ids_array) AS track_id FROM album_versions) l
        ON l.id = a.id AND l._ts = a._ts
      LEFT JOIN (SELECT DISTINCT id AS track_id, CAST(extraction_datetime AS TIMESTAMP) AS _ts
                 FROM track_records) d ON d.track_id = l.track_id AND d._ts = l._ts
      GROUP BY a.id, a._ts)
GROUP BY _ts"""),
    }


TRENDS_SQL = _trends_sql()
