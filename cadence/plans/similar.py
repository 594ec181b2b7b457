"""Likeness between rows of the catalogue: related artists, and tracks that are one recording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import split_pieces
from cadence.operators.dedup import first_n_per_group
from cadence.operators.graph import connected_components
from cadence.operators.relational import splittable_join
from cadence.plans.staging import with_staging_sql
from cadence.session import cut_lineage


def _subsets(items: str) -> Column:
    """Every non-empty subset of a sorted list, each sorted."""
    grown = F.aggregate(items, F.array(F.array().cast("array<string>")),
                        lambda found, item: F.concat(found, F.transform(found, lambda s: F.array_append(s, item))))
    return F.filter(grown, lambda s: F.size(s) > 0)


def related_artists(staging_artists: DataFrame, k: int = 10, widest: int = 8) -> DataFrame:
    """Each artist's ``k`` most similar others by genre: shared genres over all genres of the two.

    Equal similarities go by popularity, then by id. Artists with equal genres
    have equal neighbours, so sets of genres are compared, each with its ``k + 1``
    most popular artists. An index holds, for every subset of genres and every
    number of genres, the ``k + 1`` most popular artists that have them all. A
    neighbour is found there under exactly the genres it shares; whoever is
    missing has ``k`` better ones ahead. So no two artists are ever paired for
    sharing a common genre. Sets of more than ``widest`` genres have too many
    subsets; those few are compared with every set that shares a genre.
    """
    best = [F.desc_nulls_last("popularity"), F.asc("related_id")]
    artists = (staging_artists.select(F.col("id").alias("related_id"), "popularity",
                                      F.array_sort(F.array_distinct(split_pieces("genres_array"))).alias("genres"))
               .where("size(genres) > 0"))
    members = cut_lineage(first_n_per_group(artists, ["genres"], best, k + 1))
    sets = members.where("rank = 1").select("genres")
    narrow = F.size("genres") <= widest

    index = members.where(narrow).select("related_id", "popularity", F.size("genres").alias("width"),
                                         F.explode(_subsets("genres")).alias("shared"))
    index = first_n_per_group(index, ["shared", "width"], best, k + 1)
    looked_up = splittable_join(sets.where(narrow).select("genres", F.explode(_subsets("genres")).alias("shared")),
                                index, "shared")
    by_subset = looked_up.select("genres", "related_id", "popularity", F.expr(
        "size(shared) / (size(genres) + width - size(shared))").alias("similarity"))

    held = sets.select("genres", F.explode("genres").alias("genre"))
    pairs = splittable_join(held.where(~narrow), held.withColumnRenamed("genres", "others"), "genre")
    pairs = pairs.select("genres", "others").unionByName(
        pairs.select(F.col("others").alias("genres"), F.col("genres").alias("others"))).distinct()
    by_set = splittable_join(pairs, members.withColumnRenamed("genres", "others"), "others").select(
        "genres", "related_id", "popularity",
        (F.size(F.array_intersect("genres", "others")) / F.size(F.array_union("genres", "others"))).alias("similarity"))

    # A neighbour is also found under parts of what it shares; the greatest similarity is the true one.
    found = by_subset.unionByName(by_set).groupBy("genres", "related_id").agg(
        F.max("similarity").alias("similarity"), F.first("popularity").alias("popularity"))
    nearest = (first_n_per_group(found, ["genres"], [F.desc("similarity"), *best], k + 1).groupBy("genres")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "related_id", "similarity"))).alias("nearest")))
    others = F.filter("nearest", lambda other: other["related_id"] != F.col("artist_id"))
    return (splittable_join(artists.select(F.col("related_id").alias("artist_id"), "genres"), nearest, "genres")
            .select("artist_id", F.posexplode(F.slice(others, 1, k)).alias("place", "other"))
            .select("artist_id", (F.col("place") + 1).cast("int").alias("position"), "other.related_id",
                    "other.similarity"))


def same_recordings(staging_tracks: DataFrame, tolerance_ms: int = 2000) -> DataFrame:
    """Each current track with its recording: the smallest id among tracks that are the same one.

    Tracks match when trimmed, lower-cased names are equal, an artist is credited
    on both and their lengths differ by ``tolerance_ms`` at most; chains of matches
    are one recording. Among the tracks of one name and artist, sorted by length,
    links between neighbours already join all that match, so a common name gives
    as many links as tracks and not all their pairs.
    """
    tracks = cut_lineage(staging_tracks.select(
        F.col("id").alias("track_id"), "album_id", "duration_ms", F.lower(F.trim("name")).alias("title"),
        F.array_distinct("artists_ids_array").alias("artists")))
    credits = (tracks.select("track_id", "title", "duration_ms", F.explode("artists").alias("artist"))
               .where("artist <> '' and title is not null and duration_ms is not null"))
    # Tracks of equal length link to the first of them, so that only different lengths are sorted.
    same = ["title", "artist", "duration_ms"]
    firsts = credits.groupBy(*same).agg(F.min("track_id").alias("first_id"))
    key = F.struct(*same).alias("key")
    equal = (splittable_join(credits.select("track_id", key), firsts.select("first_id", key), "key")
             .select(F.col("track_id").alias("a"), F.col("first_id").alias("b")))
    by_length = Window.partitionBy("title", "artist").orderBy("duration_ms")
    near = (firsts.withColumns({"b": F.lag("first_id").over(by_length),
                                "gap": F.col("duration_ms") - F.lag("duration_ms").over(by_length)})
            .where(F.col("gap") <= tolerance_ms).select(F.col("first_id").alias("a"), "b"))
    found = connected_components(tracks.select(F.col("track_id").alias("node")), equal.unionByName(near))
    members = tracks.join(found.withColumnsRenamed({"node": "track_id", "component": "recording_id"}), "track_id")
    sizes = members.groupBy("recording_id").agg(F.count(F.lit(1)).alias("tracks"),
                                                F.countDistinct("album_id").alias("albums"))
    return splittable_join(members.select("track_id", "recording_id"), sizes, "recording_id").select(
        "track_id", "recording_id", "tracks", "albums")


# Reference SQL (DuckDB) over the record tables: every pair is compared.
def _related_sql() -> str:
    from cadence.plans.dims import GENRE_PAIRS_SQL_CTE
    return with_staging_sql("""
SELECT artist_id, CAST(position AS INTEGER) AS position, related_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, popularity DESC, related_id) AS position
  FROM (SELECT p.artist_id, p.related_id, s.popularity, p.shared / (a.n + b.n - p.shared) AS similarity
        FROM (SELECT x.artist_id, y.artist_id AS related_id, count(*) AS shared
              FROM genre_pairs x JOIN genre_pairs y ON x.genre = y.genre AND x.artist_id <> y.artist_id
              GROUP BY 1, 2) p
        JOIN genre_counts a ON a.artist_id = p.artist_id
        JOIN genre_counts b ON b.artist_id = p.related_id
        JOIN staging_artists s ON s.id = p.related_id))
WHERE position <= 10""", f"""{GENRE_PAIRS_SQL_CTE},
genre_counts AS (SELECT artist_id, count(*) AS n FROM genre_pairs GROUP BY artist_id)""")


RELATED_ARTISTS_SQL = _related_sql()

SAME_RECORDINGS_SQL = with_staging_sql("""
SELECT r.track_id, r.recording_id, s.tracks, s.albums
FROM recordings r
JOIN (SELECT recording_id, count(*) AS tracks, count(DISTINCT album_id) AS albums
      FROM recordings JOIN staging_tracks ON id = track_id GROUP BY recording_id) s USING (recording_id)""", """
matches AS (
  SELECT a.id AS a, b.id AS b FROM staging_tracks a JOIN staging_tracks b
    ON lower(trim(a.name)) = lower(trim(b.name)) AND abs(a.duration_ms - b.duration_ms) <= 2000
  WHERE len(list_filter(list_intersect(a.artists_ids_array, b.artists_ids_array), lambda x: x <> '')) > 0),
reach(track_id, other) AS (
  SELECT id, id FROM staging_tracks
  UNION
  SELECT r.track_id, m.b FROM reach r JOIN matches m ON m.a = r.other),
recordings AS (SELECT track_id, min(other) AS recording_id FROM reach GROUP BY track_id)""").replace(
    "WITH ", "WITH RECURSIVE ", 1)
