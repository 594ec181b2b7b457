"""Extract: landed crawl payloads -> nested artist, album and track records.

The crawl itself (HTTP, retries, pacing) is outside Spark; what it lands is
five payload tables. This module re-expresses the crawl's data logic as
joins: follow popular search hits to artist payloads, each artist's first
five albums to album payloads, and each album's track list to track payloads.
A missing payload drops that item (and its children), never its parent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.dedup import least_per_key
from cadence.operators.keys import global_row_number

POPULARITY_THRESHOLD = 80   # strictly above counts as popular
HITS_PER_TERM = 50          # only the first 50 hits of a term count
ALBUMS_PER_ARTIST = 5       # the first five listings of group 'album'


@dataclass(frozen=True)
class RunStamp:
    """Run metadata copied unchanged into every extracted record."""
    extraction_datetime: str = "2025-06-09T08:00:00.000000"
    source: str = "Catalog API v1"
    extractor: str = "catalog-sync"
    data_version: str = "1.1"
    timezone: str = "UTC"

    def columns(self) -> list:
        return [F.lit(self.extraction_datetime).alias("extraction_datetime"),
                F.lit(self.source).alias("source"), F.lit(self.extractor).alias("extractor"),
                F.lit(self.data_version).alias("data_version"), F.lit(self.timezone).alias("timezone")]


def crawl_candidates(search_results: DataFrame) -> DataFrame:
    """Popular hits (popularity > 80, null as 0) among each term's first 50,
    first occurrence per artist over terms in crawl order, numbered."""
    hits = (search_results
            .select("term_rank", F.posexplode("artists.items").alias("_pos", "hit"))
            .select("term_rank", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("hit.id").alias("artist_id"), F.col("hit.popularity").alias("popularity"))
            .where((F.col("position") <= HITS_PER_TERM) & F.col("artist_id").isNotNull()
                   & (F.coalesce("popularity", F.lit(0)) > POPULARITY_THRESHOLD))
            .select("artist_id", "term_rank", "position"))
    first = least_per_key(hits, ["artist_id"], ["term_rank", "position"])
    return global_row_number(first, "term_rank", ["position", "artist_id"], "crawl_order") \
        .select("artist_id", "term_rank", "position", "crawl_order")


def extract_artists(search_results: DataFrame, artist_payloads: DataFrame,
                    stamp: RunStamp = RunStamp()) -> DataFrame:
    """Candidates with an artist payload whose popularity (null as 0) is above 80."""
    ids = crawl_candidates(search_results).select(F.col("artist_id").alias("id"))
    kept = ids.join(artist_payloads, "id").where(
        F.coalesce("popularity", F.lit(0)) > POPULARITY_THRESHOLD)
    return kept.select("id", "name", "genres", "popularity", *stamp.columns())


def taken_albums(artists: DataFrame, album_lists: DataFrame) -> DataFrame:
    """(artist_id, album_id): the first five 'album' listings of each artist, repeats skipped.

    Works on each artist's own listing array, so no shuffle or group is needed.
    """
    albums_only = F.filter("items", lambda x: x["album_group"] == "album")
    first = F.array_distinct(F.transform(F.slice(albums_only, 1, ALBUMS_PER_ARTIST), lambda x: x["id"]))
    listed = album_lists.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    return listed.select("artist_id", F.explode(first).alias("album_id"))


def album_track_rows(album_payloads: DataFrame, track_payloads: DataFrame) -> DataFrame:
    """(album_id, position, track payload fields) for listed tracks that were fetched."""
    items = album_payloads.select(F.col("id").alias("album_id"),
                                  F.posexplode("tracks.items").alias("position", "item"))
    tracks = track_payloads.select(F.col("id").alias("track_id"), F.col("name").alias("track_name"),
                                   "artists", "duration_ms", "explicit", "popularity")
    return items.select("album_id", "position", F.col("item.id").alias("track_id")).join(tracks, "track_id")


def extract_albums(payloads: dict[str, DataFrame], stamp: RunStamp = RunStamp()) -> DataFrame:
    """One row per (kept artist, taken album with payload); tracks in album order, [] when none."""
    artists = extract_artists(payloads["search_results"], payloads["artist_payloads"], stamp)
    taken = taken_albums(artists, payloads["album_lists"])
    albums = payloads["album_payloads"].join(taken.select(F.col("album_id").alias("id")).distinct(),
                                             "id", "left_semi")
    rows = album_track_rows(albums, payloads["track_payloads"])
    # One album's fetched tracks, bounded by its own track list, sorted by position.
    listed = rows.groupBy("album_id").agg(F.array_sort(F.collect_list(
        F.struct("position", F.col("track_id").alias("id"), F.col("track_name").alias("name")))).alias("_t"))
    tracks = F.coalesce(F.transform("_t", lambda t: F.struct(t["id"].alias("id"), t["name"].alias("name"))),
                        F.array().cast("array<struct<id:string,name:string>>"))
    per_album = (albums.join(listed, albums["id"] == listed["album_id"], "left")
                 .select("id", "name", "release_date", "total_tracks", "popularity", "artists",
                         tracks.alias("tracks")))
    return (taken.join(per_album, taken["album_id"] == per_album["id"])
            .select("id", "name", "release_date", "total_tracks", "popularity", "artists", "tracks",
                    *stamp.columns()))


def extract_tracks(payloads: dict[str, DataFrame], stamp: RunStamp = RunStamp()) -> DataFrame:
    """One row per track element of every extracted album row (duplicates kept).

    ``album`` is the parent album's {id, name}, not the track payload's.
    """
    artists = extract_artists(payloads["search_results"], payloads["artist_payloads"], stamp)
    taken = taken_albums(artists, payloads["album_lists"])
    # One row per artist that took the album and listed track, then the tracks' only join.
    wanted = (taken.join(payloads["album_payloads"], F.col("album_id") == F.col("id"))
              .select(F.struct("id", "name").alias("album"), F.explode("tracks.items.id").alias("id")))
    tracks = payloads["track_payloads"].withColumnRenamed("artists", "artist")
    return wanted.join(tracks, "id").select("id", "name", "artist", "album", "duration_ms", "explicit",
                                            "popularity", *stamp.columns())


def missing_details(payloads: dict[str, DataFrame]) -> DataFrame:
    """Ids the crawl wanted but has no payload for, per level (artist, album, track)."""
    cands = crawl_candidates(payloads["search_results"]).select(F.col("artist_id").alias("id"))
    artist = cands.join(payloads["artist_payloads"], "id", "left_anti")
    artists = extract_artists(payloads["search_results"], payloads["artist_payloads"])
    taken = (taken_albums(artists, payloads["album_lists"]).select(F.col("album_id").alias("id"))
             .where(F.col("id").isNotNull()))
    album = taken.join(payloads["album_payloads"], "id", "left_anti")
    fetched = payloads["album_payloads"].join(taken, "id", "left_semi")
    wanted = fetched.select(F.explode("tracks.items.id").alias("id")).where(F.col("id").isNotNull())
    track = wanted.join(payloads["track_payloads"], "id", "left_anti")
    return (artist.select(F.lit("artist").alias("level"), "id")
            .unionByName(album.select(F.lit("album").alias("level"), "id"))
            .unionByName(track.select(F.lit("track").alias("level"), "id"))
            .distinct())


def extract_catalog(payloads: dict[str, DataFrame], out_root: str,
                    stamp: RunStamp = RunStamp()) -> DataFrame:
    """Write artists, albums and tracks as nested JSON under ``out_root``.

    Each output replaces an earlier one. Returns (entity, rows, distinct_ids)
    counted from what was written and read back.
    """
    from cadence.sources.json_files import write_json, read_json
    from cadence.schemas import ALBUM_RECORDS, ARTIST_RECORDS, TRACK_RECORDS
    spark = payloads["search_results"].sparkSession
    artists = extract_artists(payloads["search_results"], payloads["artist_payloads"], stamp)
    albums = extract_albums(payloads, stamp)
    counts = []
    for entity, df, schema in (("artists", artists, ARTIST_RECORDS), ("albums", albums, ALBUM_RECORDS)):
        path = write_json(df, f"{out_root.rstrip('/')}/{entity}")
        back = read_json(spark, path, schema)
        counts.append(back.agg(F.lit(entity).alias("entity"), F.count(F.lit(1)).alias("rows"),
                               F.countDistinct("id").alias("distinct_ids")))
    tracks = extract_tracks(payloads, stamp)
    path = write_json(tracks, f"{out_root.rstrip('/')}/tracks")
    back = read_json(spark, path, TRACK_RECORDS)
    counts.append(back.agg(F.lit("tracks").alias("entity"), F.count(F.lit(1)).alias("rows"),
                           F.countDistinct("id").alias("distinct_ids")))
    result = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return spark.createDataFrame(result.collect(), "entity string, rows bigint, distinct_ids bigint")


# Reference SQL (DuckDB) over the payload tables, with the default run stamp.
def extract_sql_ctes(s: RunStamp = RunStamp()) -> str:
    """CTEs of one crawl's records: x_artists, x_albums, x_tracks and what they build on."""
    meta = (f"'{s.extraction_datetime}' AS extraction_datetime, '{s.source}' AS source, "
            f"'{s.extractor}' AS extractor, '{s.data_version}' AS data_version, '{s.timezone}' AS timezone")
    return f"""
hits AS (
  SELECT term_rank, CAST(pos AS INTEGER) AS position, artists.items[pos].id AS artist_id,
         artists.items[pos].popularity AS popularity
  FROM (SELECT term_rank, artists, unnest(range(1, len(artists.items) + 1)) AS pos FROM search_results)),
firsts AS (
  SELECT artist_id, term_rank, position FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY term_rank, position) AS rn
    FROM hits WHERE position <= {HITS_PER_TERM} AND artist_id IS NOT NULL
                AND coalesce(popularity, 0) > {POPULARITY_THRESHOLD})
  WHERE rn = 1),
candidates AS (
  SELECT artist_id, term_rank, position,
         row_number() OVER (ORDER BY term_rank, position, artist_id) AS crawl_order FROM firsts),
x_artists AS (
  SELECT p.id, p.name, p.genres, p.popularity, {meta}
  FROM candidates c JOIN artist_payloads p ON p.id = c.artist_id
  WHERE coalesce(p.popularity, 0) > {POPULARITY_THRESHOLD}),
taken AS (
  SELECT DISTINCT artist_id, album_id FROM (
    SELECT artist_id, unnest(list_slice(list_filter(items, lambda x: x.album_group = 'album'),
                                        1, {ALBUMS_PER_ARTIST})).id AS album_id
    FROM album_lists WHERE artist_id IN (SELECT id FROM x_artists))),
album_items AS (
  SELECT id AS album_id, pos, tracks.items[pos].id AS track_id
  FROM (SELECT id, tracks, unnest(range(1, len(tracks.items) + 1)) AS pos FROM album_payloads)),
album_tracks AS (
  SELECT i.album_id, list({{'id': t.id, 'name': t.name}} ORDER BY i.pos) AS tracks
  FROM album_items i JOIN track_payloads t ON t.id = i.track_id GROUP BY i.album_id),
x_albums AS (
  SELECT a.id, a.name, a.release_date, a.total_tracks, a.popularity, a.artists,
         coalesce(atr.tracks, []) AS tracks, {meta}
  FROM taken k JOIN album_payloads a ON a.id = k.album_id
  LEFT JOIN album_tracks atr ON atr.album_id = a.id),
x_tracks AS (
  SELECT t.id, t.name, t.artists AS artist, {{'id': a.id, 'name': a.name}} AS album, t.duration_ms,
         t.explicit, t.popularity, {meta}
  FROM (SELECT id, name, unnest(tracks).id AS track_id FROM x_albums) a
  JOIN track_payloads t ON t.id = a.track_id)"""


def _extract_sql():
    ctes = extract_sql_ctes()
    missing = f"""WITH {ctes}
SELECT DISTINCT * FROM (
  SELECT 'artist' AS level, artist_id AS id FROM candidates
  WHERE artist_id NOT IN (SELECT id FROM artist_payloads)
  UNION ALL
  SELECT 'album', album_id FROM taken WHERE album_id NOT IN (SELECT id FROM album_payloads)
  UNION ALL
  SELECT 'track', track_id FROM album_items
  WHERE album_id IN (SELECT album_id FROM taken) AND track_id NOT IN (SELECT id FROM track_payloads))"""
    return {
        "crawl_candidates": f"WITH {ctes} SELECT * FROM candidates",
        "extract_artists": f"WITH {ctes} SELECT * FROM x_artists",
        "extract_albums": f"WITH {ctes} SELECT * FROM x_albums",
        "extract_tracks": f"WITH {ctes} SELECT * FROM x_tracks",
        "missing_details": missing,
        "extract_catalog": f"""WITH {ctes}
SELECT 'artists' AS entity, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM x_artists
UNION ALL SELECT 'albums', count(*), count(DISTINCT id) FROM x_albums
UNION ALL SELECT 'tracks', count(*), count(DISTINCT id) FROM x_tracks""",
    }


EXTRACT_SQL = _extract_sql()
