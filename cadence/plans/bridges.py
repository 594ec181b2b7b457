"""Bridge tables from albums and tracks to their credited artists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.operators.relational import unnest


def bridge_album_artists(staging_albums: DataFrame) -> DataFrame:
    """One row per credited name of each staged album, as is (not trimmed).

    Names went through the ', ' text round trip, so a name containing ', '
    appears as its pieces.
    """
    return unnest(staging_albums.withColumnRenamed("id", "album_id"), "artists_array", "artist_name",
                  ["album_id"])


def bridge_tracks_artists(staging_tracks: DataFrame) -> DataFrame:
    """One row per credited artist of each staged track.

    The column is called ``artist_name`` for compatibility with the
    warehouse's published layout, but it holds the credited artist **id**.
    """
    return unnest(staging_tracks.withColumnRenamed("id", "track_id"), "artists_ids_array", "artist_name",
                  ["track_id"])


# Reference SQL (DuckDB) over the record tables.
def _sql():
    from cadence.plans.staging import with_staging_sql
    return (with_staging_sql("SELECT id AS album_id, unnest(artists_array) AS artist_name FROM staging_albums"),
            with_staging_sql("SELECT id AS track_id, unnest(artists_ids_array) AS artist_name FROM staging_tracks"))


BRIDGE_ALBUM_ARTISTS_SQL, BRIDGE_TRACKS_ARTISTS_SQL = _sql()
