"""Dimensions: albums, artists, tracks, genres (artist grain) and the calendar.

Every dimension with a surrogate key keeps keys stable across runs: rows of
known natural keys take the new attributes with their old key, new natural
keys are numbered after the largest existing key, nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import calendar_parts, date_key, normalize_partial_date, parse_date_strict
from cadence.functions.hashing import surrogate_hash
from cadence.functions.text import split_pieces
from cadence.operators.keys import extend_keys
from cadence.operators.merge import merge_upsert


def _keyed_dimension(rows: DataFrame, key: str, sk: str, existing: DataFrame | None,
                     columns: list[str], changes_only: bool = False) -> DataFrame:
    prior = existing.select(key, sk) if existing is not None else None
    keyed = extend_keys(prior, rows, [key], sk, nullable=False).select(*columns)
    if changes_only:
        return keyed
    return merge_upsert(existing.select(*columns) if existing is not None else None, keyed, [key])


def album_rows(staging_albums: DataFrame) -> DataFrame:
    """Album dimension attributes without the surrogate key."""
    return staging_albums.select(
        F.col("id").alias("album_id"), F.col("name").alias("album_name"),
        F.col("release_date").alias("album_release_date"),
        F.col("total_tracks").alias("album_total_tracks"),
        F.col("popularity").alias("album_popularity"))


def artist_rows(roster: DataFrame) -> DataFrame:
    """Artist dimension attributes without the surrogate key (roster rows with an id)."""
    return (roster.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("name").alias("artist_name")))


def dim_albums(staging_albums: DataFrame, existing: DataFrame | None = None, changes_only: bool = False) -> DataFrame:
    """One row per staged album; the release date stays unnormalised text.

    Here and in the other keyed dimensions ``changes_only`` leaves out the
    existing rows that the staged ones don't replace.
    """
    rows = album_rows(staging_albums)
    cols = ["album_sk", "album_id", "album_name", "album_release_date",
            "album_total_tracks", "album_popularity"]
    return _keyed_dimension(rows, "album_id", "album_sk", existing, cols, changes_only)


def dim_artists(roster: DataFrame, existing: DataFrame | None = None, changes_only: bool = False) -> DataFrame:
    """One row per roster artist with an id; credit-only names are absent."""
    rows = artist_rows(roster)
    return _keyed_dimension(rows, "artist_id", "artist_sk", existing,
                            ["artist_sk", "artist_id", "artist_name"], changes_only)


def dim_track(staging_tracks: DataFrame, existing: DataFrame | None = None, changes_only: bool = False) -> DataFrame:
    """One row per staged track, name untrimmed."""
    rows = staging_tracks.select(F.col("id").alias("track_id"), F.col("name").alias("track_name"))
    return _keyed_dimension(rows, "track_id", "track_sk", existing,
                            ["track_sk", "track_id", "track_name"], changes_only)


def genre_pairs(staging_artists: DataFrame) -> DataFrame:
    """Distinct (genre, artist) pairs: list elements split on ',', trimmed, empties dropped.

    ``genre_id`` is the MD5 of the genre alone, so it repeats across artists.
    Case matters: 'Pop' and 'pop' are different genres.
    """
    pairs = (staging_artists
             .select(F.col("id").alias("artist_id"),
                     F.explode(split_pieces("genres_array", ",")).alias("genre"))
             .distinct())
    return pairs.select(surrogate_hash("genre").alias("genre_id"), "artist_id", "genre")


def dim_genre(staging_artists: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Genre dimension at (genre, artist) grain; later runs add pairs, never delete."""
    return merge_upsert(existing, genre_pairs(staging_artists), ["artist_id", "genre"])


def release_dates(staging_albums: DataFrame) -> DataFrame:
    """Normalised release dates of staged albums (4 chars: Jan 1; 7 chars: day 1).

    A date that cannot be read fails the job.
    """
    return (staging_albums.where(F.col("release_date").isNotNull())
            .select(parse_date_strict(normalize_partial_date("release_date")).alias("date")))


def dim_date(staging_albums: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every day from the earliest to the latest release date, ordered by date.

    Only the two bounds reach the driver; the days are generated by a
    distributed ``range`` whose size depends on the calendar span, not on the
    number of albums.
    """
    spark = staging_albums.sparkSession
    lo, hi = release_dates(staging_albums).agg(F.min("date"), F.max("date")).first()
    cols = ["date_id", "date", "year", "month", "day", "day_of_week",
            "day_of_year", "week_of_year", "quarter"]
    if lo is None:
        days = spark.createDataFrame([], "date date")
    else:
        n = (hi - lo).days + 1
        days = spark.range(n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("date"))
    cal = days.select(date_key("date").alias("date_id"), "date", *calendar_parts("date"))
    cal = cal.select(*[F.col(c).cast("int") if c not in ("date",) else F.col(c) for c in cols])
    return merge_upsert(existing, cal, ["date_id"]).orderBy("date")


# Reference SQL (DuckDB) over the record tables, for the key-free dimensions.
GENRE_PAIRS_SQL_CTE = """
genre_pairs AS (
  SELECT DISTINCT md5(g) AS genre_id, id AS artist_id, g AS genre
  FROM (SELECT id, trim(unnest(string_split(e, ','))) AS g
        FROM (SELECT id, unnest(genres_array) AS e FROM staging_artists))
  WHERE g <> '')"""


def _dim_sql():
    from cadence.plans.staging import with_staging_sql
    genre = with_staging_sql("SELECT * FROM genre_pairs", GENRE_PAIRS_SQL_CTE)
    date = with_staging_sql("""
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) AS INTEGER) AS day_of_week,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
      FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM release_days) WHERE lo IS NOT NULL)
ORDER BY date""", """
release_days AS (
  SELECT CAST(CASE WHEN length(release_date) = 4 THEN release_date || '-01-01'
                   WHEN length(release_date) = 7 THEN release_date || '-01'
                   ELSE release_date END AS DATE) AS dt
  FROM staging_albums WHERE release_date IS NOT NULL)""")
    return genre, date


def _keyed_dim_sql():
    from cadence.plans.roster import ROSTER_SQL_CTE
    from cadence.plans.staging import with_staging_sql
    albums = with_staging_sql("""
SELECT id AS album_id, name AS album_name, release_date AS album_release_date, total_tracks AS album_total_tracks,
       popularity AS album_popularity
FROM staging_albums""")
    artists = with_staging_sql("SELECT artist_id, name AS artist_name FROM roster WHERE artist_id IS NOT NULL", ROSTER_SQL_CTE)
    tracks = with_staging_sql("SELECT id AS track_id, name AS track_name FROM staging_tracks")
    return albums, artists, tracks


DIM_GENRE_SQL, DIM_DATE_SQL = _dim_sql()
# Without the surrogate keys, whose order is free.
DIM_ALBUMS_SQL, DIM_ARTISTS_SQL, DIM_TRACK_SQL = _keyed_dim_sql()
