"""Catalogue reports over current tracks, credits and genres.

Current tracks are the staged tracks; a track's credited artists are the
distinct ids of its credit list, so a track crediting an artist twice counts
once. Genres are the (genre, artist) pairs of the genre dimension. All counts
are written so that the credit x genre fan-out never double counts a track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.arrays import unordered_pairs
from cadence.functions.dates import normalize_partial_date, parse_date_strict
from cadence.functions.text import split_pieces
from cadence.operators.dedup import first_n_per_group
from cadence.operators.relational import lookup_join, splittable_join


def track_credits(staging_tracks: DataFrame) -> DataFrame:
    """(track_id, artist_id, album_id, explicit, duration_ms, popularity), one row per distinct credit."""
    return staging_tracks.select(
        F.col("id").alias("track_id"), F.explode(F.array_distinct("artists_ids_array")).alias("artist_id"),
        "album_id", "explicit", "duration_ms", "popularity")


def artist_track_counts(staging_tracks: DataFrame) -> DataFrame:
    """Per credited artist: current tracks, distinct albums and explicit tracks."""
    return track_credits(staging_tracks).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.countDistinct("album_id").alias("albums"),
        F.count(F.when(F.col("explicit"), 1)).alias("explicit_tracks"))


def genre_tracks(staging_tracks: DataFrame, genre_pairs: DataFrame) -> DataFrame:
    """Distinct (genre, track) memberships: a track is in a genre when any credit holds it."""
    credits = track_credits(staging_tracks).select("track_id", "artist_id", "explicit", "duration_ms")
    return (splittable_join(credits, genre_pairs.select("artist_id", "genre"), "artist_id")
            .select("genre", "track_id", "explicit", "duration_ms").distinct())


def genre_track_stats(staging_tracks: DataFrame, genre_pairs: DataFrame) -> DataFrame:
    """Per genre: artists, distinct current tracks and mean duration over those tracks."""
    artists = genre_pairs.groupBy("genre").agg(F.countDistinct("artist_id").alias("artists"))
    tracks = genre_tracks(staging_tracks, genre_pairs).groupBy("genre").agg(
        F.count(F.lit(1)).alias("tracks"), F.avg("duration_ms").alias("avg_duration_ms"))
    return (artists.join(tracks, "genre", "left")
            .select("genre", "artists", F.coalesce("tracks", F.lit(0)).alias("tracks"),
                    F.col("avg_duration_ms").cast("double").alias("avg_duration_ms")))


def explicit_share_by_genre(staging_tracks: DataFrame, genre_pairs: DataFrame) -> DataFrame:
    """Per genre with tracks: distinct tracks, explicit ones and their share."""
    return (genre_tracks(staging_tracks, genre_pairs).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("tracks"),
                 F.count(F.when(F.col("explicit"), 1)).alias("explicit_tracks"))
            .withColumn("explicit_share", F.col("explicit_tracks") / F.col("tracks")))


def top_tracks_per_artist(staging_tracks: DataFrame, n: int = 5) -> DataFrame:
    """Each credited artist's ``n`` most popular current tracks (ties by track id)."""
    ranked = first_n_per_group(track_credits(staging_tracks), ["artist_id"],
                               [F.col("popularity").desc(), F.col("track_id").asc()], n)
    return ranked.select("artist_id", F.col("rank").cast("int"), "track_id", "popularity")


def top_artists_per_genre(staging_artists: DataFrame, genre_pairs: DataFrame, n: int = 10) -> DataFrame:
    """Each genre's ``n`` most popular staged artists (ties by artist id)."""
    pop = staging_artists.select(F.col("id").alias("artist_id"), "popularity")
    ranked = first_n_per_group(genre_pairs.select("genre", "artist_id").join(pop, "artist_id"),
                               ["genre"], [F.col("popularity").desc(), F.col("artist_id").asc()], n)
    return ranked.select("genre", F.col("rank").cast("int"), "artist_id", "popularity")


def collaboration_pairs(staging_tracks: DataFrame) -> DataFrame:
    """Pairs of different artists credited on the same current track, with shared tracks."""
    pairs = staging_tracks.select(F.explode(unordered_pairs("artists_ids_array", "artist_a", "artist_b"))
                                  .alias("p")).select("p.*")
    return pairs.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared_tracks"))


def genre_cooccurrence(staging_artists: DataFrame) -> DataFrame:
    """Pairs of different genres held by one artist, with the number of artists holding both.

    The pairs come from each staged artist's own genre list (one row per
    artist), so no group of rows is ever collected.
    """
    genres = split_pieces("genres_array", ",")
    pairs = staging_artists.select(F.explode(unordered_pairs(genres, "genre_a", "genre_b")).alias("p"))
    return pairs.select("p.*").groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("artists"))


def genre_year_cube(staging_tracks: DataFrame, staging_albums: DataFrame, genre_pairs: DataFrame) -> DataFrame:
    """Tracks, explicit share, mean length and popularity per genre and release year, with subtotals.

    ``level`` tells the grain: 'genre_year', 'genre', 'year' or 'all'. A track
    counts once per row; one without genres belongs to the null genre, one
    without a known album to the null year. Each track sends one row to each of
    its cells, which partial aggregation folds before the only shuffle by cell.
    """
    years = staging_albums.select(F.col("id").alias("album_id"), F.year(parse_date_strict(
        normalize_partial_date("release_date"))).alias("release_year"))
    measures = ["explicit", "duration_ms", "popularity"]
    tracks = lookup_join(staging_tracks.select("id", "album_id", "artists_ids_array", *measures), years,
                         "album_id", spread_by=F.col("id"))
    credits = tracks.select("id", F.explode(F.array_distinct("artists_ids_array")).alias("artist_id"))
    held = (splittable_join(credits, genre_pairs.select("artist_id", "genre"), "artist_id")
            .groupBy("id").agg(F.collect_set("genre").alias("genres")))

    def cell(level, genre=None, year=None):
        return F.struct(F.lit(level).alias("level"), F.lit(genre).cast("string").alias("genre"),
                        F.lit(year).cast("int").alias("release_year"))

    year = F.col("release_year")
    by_genre = F.transform(F.coalesce("genres", F.array(F.lit(None).cast("string"))),
                           lambda g: F.array(cell("genre_year", g, year), cell("genre", g)))
    cells = F.concat(F.array(cell("all"), cell("year", None, year)), F.flatten(by_genre))
    return (tracks.join(held, "id", "left").select(F.explode(cells).alias("cell"), *measures)
            .groupBy("cell.level", "cell.genre", "cell.release_year")
            .agg(F.count(F.lit(1)).alias("tracks"), F.avg(F.col("explicit").cast("int")).alias("explicit_share"),
                 F.avg("duration_ms").alias("avg_duration_ms"), F.avg("popularity").alias("avg_popularity")))


# Reference SQL (DuckDB) over the record tables.
REPORT_SQL_CTES = """
track_credits AS (
  SELECT DISTINCT id AS track_id, unnest(artists_ids_array) AS artist_id, album_id, explicit,
         duration_ms, popularity
  FROM staging_tracks),
genre_tracks AS (
  SELECT DISTINCT g.genre, c.track_id, c.explicit, c.duration_ms
  FROM track_credits c JOIN genre_pairs g ON c.artist_id = g.artist_id)"""


def _report_sql():
    from cadence.plans.dims import GENRE_PAIRS_SQL_CTE
    from cadence.plans.staging import with_staging_sql
    ctes = f"{GENRE_PAIRS_SQL_CTE}, {REPORT_SQL_CTES}"

    def q(select):
        return with_staging_sql(select, ctes)

    return {
        "artist_track_counts": q("""
SELECT artist_id, count(*) AS tracks, count(DISTINCT album_id) AS albums,
       count(*) FILTER (WHERE explicit) AS explicit_tracks
FROM track_credits GROUP BY artist_id"""),
        "genre_track_stats": q("""
SELECT a.genre, a.artists, coalesce(t.tracks, 0) AS tracks, t.avg_duration_ms
FROM (SELECT genre, count(DISTINCT artist_id) AS artists FROM genre_pairs GROUP BY genre) a
LEFT JOIN (SELECT genre, count(*) AS tracks, avg(duration_ms) AS avg_duration_ms
           FROM genre_tracks GROUP BY genre) t ON a.genre = t.genre"""),
        "explicit_share_by_genre": q("""
SELECT genre, count(*) AS tracks, count(*) FILTER (WHERE explicit) AS explicit_tracks,
       (count(*) FILTER (WHERE explicit)) / count(*) AS explicit_share
FROM genre_tracks GROUP BY genre"""),
        "top_tracks_per_artist": q("""
SELECT artist_id, CAST(rank AS INTEGER) AS rank, track_id, popularity FROM (
  SELECT artist_id, track_id, popularity,
         row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC, track_id) AS rank
  FROM track_credits) WHERE rank <= 5"""),
        "top_artists_per_genre": q("""
SELECT genre, CAST(rank AS INTEGER) AS rank, artist_id, popularity FROM (
  SELECT g.genre, g.artist_id, s.popularity,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.popularity DESC, g.artist_id) AS rank
  FROM genre_pairs g JOIN staging_artists s ON g.artist_id = s.id) WHERE rank <= 10"""),
        "collaboration_pairs": q("""
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.track_id) AS shared_tracks
FROM track_credits a JOIN track_credits b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
GROUP BY 1, 2"""),
        "genre_cooccurrence": q("""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.artist_id) AS artists
FROM genre_pairs a JOIN genre_pairs b ON a.artist_id = b.artist_id AND a.genre < b.genre
GROUP BY 1, 2"""),
        "genre_year_cube": q(f"""
SELECT CASE WHEN by_genre AND by_year THEN 'genre_year' WHEN by_genre THEN 'genre'
            WHEN by_year THEN 'year' ELSE 'all' END AS level,
       genre, release_year, count(*) AS tracks, avg(CAST(explicit AS INTEGER)) AS explicit_share,
       avg(duration_ms) AS avg_duration_ms, avg(popularity) AS avg_popularity
FROM (SELECT DISTINCT f.by_genre, f.by_year, t.id, t.explicit, t.duration_ms, t.popularity,
             CASE WHEN f.by_genre THEN g.genre END AS genre,
             CASE WHEN f.by_year THEN CAST(left(a.release_date, 4) AS INTEGER) END AS release_year
      FROM staging_tracks t
      LEFT JOIN staging_albums a ON a.id = t.album_id
      LEFT JOIN genre_tracks g ON g.track_id = t.id
      CROSS JOIN (VALUES (true, true), (true, false), (false, true), (false, false)) f(by_genre, by_year))
GROUP BY by_genre, by_year, genre, release_year"""),
    }


REPORTS_SQL = _report_sql()
