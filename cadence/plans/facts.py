"""The track fact and its single-run history model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.hashing import NULL_SENTINEL, surrogate_hash
from cadence.operators.history import add_validity
from cadence.operators.relational import lookup_join

FACT_COLUMNS = [
    "track_id", "track_name", "album_id", "album_name", "album_release_date",
    "album_total_tracks", "album_popularity", "artist_id", "artist_name", "genre",
    "duration_ms", "explicit", "track_popularity", "extraction_datetime", "source", "timezone",
]

SCD2_COLUMNS = [
    "scd_id", "track_id", "track_name", "album_id", "album_name", "album_release_date",
    "album_total_tracks", "album_popularity", "artist_id", "artist_name", "duration_ms",
    "explicit", "track_popularity", "valid_from", "valid_to", "source", "timezone", "is_current",
]

# Attributes hashed into scd_id, in order.
TRACKED = ["track_id", "artist_id", "album_id", "duration_ms", "explicit", "track_popularity"]


def artist_attributes(dim_artists: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """(artist_id, artist_name, genre): one row per genre, or one null genre.

    Joining artists to their genres once, at artist grain, lets the fact do a
    single lookup per credit instead of two fan-out joins at credit grain.
    """
    names = dim_artists.select("artist_id", "artist_name")
    genres = dim_genre.select("artist_id", "genre")
    return names.join(genres, "artist_id", "full")


def track_fact(staging_tracks: DataFrame, dim_albums: DataFrame, dim_artists: DataFrame,
               dim_genre: DataFrame) -> DataFrame:
    """One row per staged track x credited artist id x genre; every track appears.

    Album attributes are looked up at track grain before the fan-out. A track
    with no credit keeps one row with a null artist. Keyless rows join on
    their track id (flagged so they never match), so tracks without album or
    credits spread across partitions; adaptive execution splits the partition
    of a hot artist (a compilation credited on a large share of tracks).
    Measures repeat across credits and genres: plain sums overcount.
    """
    tracks = staging_tracks.select(
        F.col("id").alias("track_id"), F.col("name").alias("track_name"), "album_id",
        "duration_ms", "explicit", F.col("popularity").alias("track_popularity"),
        "extraction_datetime", "source", "timezone", "artists_ids_array")
    albums = dim_albums.select("album_id", "album_name", "album_release_date",
                               "album_total_tracks", "album_popularity")
    with_album = lookup_join(tracks, albums, "album_id", spread_by=F.col("track_id"))
    return credit_rows(with_album, artist_attributes(dim_artists, dim_genre))


def credit_rows(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows of ``tracks`` that carry their album's attributes: one per credit and row of ``artists``."""
    credits = tracks.withColumn("artist_id", F.explode_outer("artists_ids_array")).drop("artists_ids_array")
    return lookup_join(credits, artists, "artist_id", spread_by=F.col("track_id")).select(*FACT_COLUMNS)


def scd2_model(fact: DataFrame) -> DataFrame:
    """Validity-stamped copy of the fact, genre dropped, with a hash of tracked attributes.

    Within each (track, artist) group (null artist being one group) rows are
    ordered by ``valid_from``; each is valid until the next one. Within one
    run a group's rows differ only by genre, so k genres give k-1 rows of
    zero length and one current row.
    """
    valid = add_validity(fact.drop("genre"), ["track_id", "artist_id"], "extraction_datetime")
    # Hashed last: hashes don't compress, so they would weigh heavily in the shuffle.
    return valid.withColumn("scd_id", surrogate_hash(*TRACKED)).select(*SCD2_COLUMNS)


# Reference SQL (DuckDB) over the record tables.
FACT_SQL_CTES = """
fact_albums AS (
  SELECT id AS album_id, name AS album_name, release_date AS album_release_date,
         total_tracks AS album_total_tracks, popularity AS album_popularity FROM staging_albums),
fact_artists AS (SELECT id AS artist_id, trim(name) AS artist_name FROM staging_artists),
fact_credits AS (
  SELECT t.*, c.artist_id FROM staging_tracks t
  LEFT JOIN (SELECT id, unnest(artists_ids_array) AS artist_id FROM staging_tracks) c ON t.id = c.id),
track_fact AS (
  SELECT t.id AS track_id, t.name AS track_name, t.album_id, a.album_name, a.album_release_date,
         a.album_total_tracks, a.album_popularity, t.artist_id, ar.artist_name, g.genre,
         t.duration_ms, t.explicit, t.popularity AS track_popularity, t.extraction_datetime,
         t.source, t.timezone
  FROM fact_credits t
  LEFT JOIN fact_albums a ON t.album_id = a.album_id
  LEFT JOIN fact_artists ar ON t.artist_id = ar.artist_id
  LEFT JOIN genre_pairs g ON t.artist_id = g.artist_id)"""


def _hash_sql(cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '{NULL_SENTINEL}')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _fact_sql():
    from cadence.plans.dims import GENRE_PAIRS_SQL_CTE
    from cadence.plans.staging import with_staging_sql
    ctes = f"{GENRE_PAIRS_SQL_CTE}, {FACT_SQL_CTES}"
    fact = with_staging_sql("SELECT * FROM track_fact", ctes)
    scd2 = with_staging_sql(f"""
SELECT {_hash_sql(TRACKED)} AS scd_id, track_id, track_name, album_id, album_name, album_release_date,
       album_total_tracks, album_popularity, artist_id, artist_name, duration_ms, explicit,
       track_popularity, extraction_datetime AS valid_from,
       lead(extraction_datetime) OVER (PARTITION BY track_id, artist_id ORDER BY extraction_datetime) AS valid_to,
       source, timezone,
       lead(extraction_datetime) OVER (PARTITION BY track_id, artist_id ORDER BY extraction_datetime) IS NULL AS is_current
FROM track_fact""", ctes)
    return fact, scd2


TRACK_FACT_SQL, SCD2_MODEL_SQL = _fact_sql()
