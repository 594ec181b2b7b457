"""Staging: typed, one row per id, the latest record winning.

Each model takes the raw (flat) table and an optional previous state. With a
state, only records strictly newer than the state's high-water mark enter and
are upserted by id; nothing is deleted. Without one, the whole input is
staged. Within the rows that enter, the record with the latest stamp wins and
ties go to the greatest row by the output columns left to right, so replaying
records or loading runs one by one in stamp order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import split_list
from cadence.functions.timestamps import parse_stamp, split_timestamp
from cadence.operators.dedup import greatest_per_key
from cadence.operators.merge import high_water_filter, merge_upsert
from cadence.plans.load import RAW_TABLES_SQL_CTES

STAMP = "extraction_datetime"


STAMP_PARTS = ["extract_year", "extract_month", "extract_date", "extract_time"]


def _latest(typed: DataFrame) -> DataFrame:
    cols = typed.columns
    # The stamp's parts follow from the stamp, so they decide no tie and need no shuffle.
    ranked = typed.drop(*STAMP_PARTS).withColumn("_stamp", parse_stamp(STAMP))
    order = ["_stamp", *[c for c in cols if c != "id" and c not in STAMP_PARTS]]
    latest = greatest_per_key(ranked, ["id"], order)
    return latest.select("*", *split_timestamp(STAMP, "extract")).select(*cols)


def type_artists(raw: DataFrame) -> DataFrame:
    """Typed artist columns (extractor dropped)."""
    return raw.select(
        "id", "name", split_list("genres").alias("genres_array"),
        F.col("popularity").cast("int").alias("popularity"), STAMP,
        *split_timestamp(STAMP, "extract"), "source", "data_version", "timezone")


def type_albums(raw: DataFrame) -> DataFrame:
    """Typed album columns; credits and tracks become parallel text lists."""
    return raw.select(
        "id", "name", "release_date",
        F.col("total_tracks").cast("int").alias("total_tracks"),
        F.col("popularity").cast("int").alias("popularity"),
        split_list("artist_names").alias("artists_array"),
        split_list("artist_ids").alias("artists_ids_array"),
        split_list("track_names").alias("tracks_array"),
        split_list("track_ids").alias("tracks_ids_array"),
        STAMP, *split_timestamp(STAMP, "extract"),
        "source", "extractor", "data_version", "timezone")


def type_tracks(raw: DataFrame) -> DataFrame:
    """Typed track columns (extractor and data_version dropped)."""
    return raw.select(
        "id", "name",
        split_list("artist_names").alias("artists_array"),
        split_list("artist_ids").alias("artists_ids_array"),
        "album_name", "album_id",
        F.col("duration_ms").cast("int").alias("duration_ms"),
        F.col("explicit").cast("boolean").alias("explicit"),
        F.col("popularity").cast("int").alias("popularity"),
        STAMP, *split_timestamp(STAMP, "extract"), "source", "timezone")


def stage_artists(raw: DataFrame) -> DataFrame:
    """The latest typed row of every artist in ``raw``."""
    return _latest(type_artists(raw))


def stage_albums(raw: DataFrame) -> DataFrame:
    """The latest typed row of every album in ``raw``."""
    return _latest(type_albums(raw))


def stage_tracks(raw: DataFrame) -> DataFrame:
    """The latest typed row of every track in ``raw``."""
    return _latest(type_tracks(raw))


def _stage(raw: DataFrame, typer, target: DataFrame | None, align=None) -> DataFrame:
    fresh = _latest(typer(high_water_filter(raw, target, STAMP)))
    if align is not None:
        fresh = align(fresh)
    return merge_upsert(target, fresh, ["id"])


def staging_artists(raw_artists: DataFrame, target: DataFrame | None = None, align=None) -> DataFrame:
    """Staged artists; ``align`` may hash-partition the entering rows like a bucketed target."""
    return _stage(raw_artists, type_artists, target, align)


def staging_albums(raw_albums: DataFrame, target: DataFrame | None = None, align=None) -> DataFrame:
    """Staged albums; ``align`` may hash-partition the entering rows like a bucketed target."""
    return _stage(raw_albums, type_albums, target, align)


def staging_tracks(raw_tracks: DataFrame, target: DataFrame | None = None, align=None) -> DataFrame:
    """Staged tracks; ``align`` may hash-partition the entering rows like a bucketed target."""
    return _stage(raw_tracks, type_tracks, target, align)


# Reference SQL (DuckDB) for the staged tables, built on the raw-table CTEs.
def _split(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({expr}, ', ') END")


def _stamp_parts(ts: str) -> str:
    return (f"CAST(year({ts}) AS INTEGER) AS extract_year, CAST(month({ts}) AS INTEGER) AS extract_month, "
            f"CAST(day({ts}) AS INTEGER) AS extract_date, strftime({ts}, '%H:%M:%S') AS extract_time")


def _latest_sql(name: str, typed_select: str, source: str, cols: list[str],
                per_stamp: bool = False) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c != "id")
    keep = ", ".join(cols + (["_ts"] if per_stamp else []))
    part = "id, _ts" if per_stamp else "id"
    return f"""
{name} AS (
  SELECT {keep} FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY _ts DESC NULLS LAST, {order}) AS _rn
    FROM (SELECT {typed_select}, CAST(extraction_datetime AS TIMESTAMP) AS _ts
          FROM (SELECT *, CAST(extraction_datetime AS TIMESTAMP) AS _t FROM {source})))
  WHERE _rn = 1)"""


_ARTIST_COLS = ["id", "name", "genres_array", "popularity", "extraction_datetime", "extract_year",
                "extract_month", "extract_date", "extract_time", "source", "data_version", "timezone"]
_ALBUM_COLS = ["id", "name", "release_date", "total_tracks", "popularity", "artists_array",
               "artists_ids_array", "tracks_array", "tracks_ids_array", "extraction_datetime",
               "extract_year", "extract_month", "extract_date", "extract_time", "source",
               "extractor", "data_version", "timezone"]
_TRACK_COLS = ["id", "name", "artists_array", "artists_ids_array", "album_name", "album_id",
               "duration_ms", "explicit", "popularity", "extraction_datetime", "extract_year",
               "extract_month", "extract_date", "extract_time", "source", "timezone"]

_TYPED_TRACKS_SQL = f"""id, name, {_split('artist_names')} AS artists_array,
        {_split('artist_ids')} AS artists_ids_array, album_name, album_id,
        CAST(duration_ms AS INTEGER) AS duration_ms, explicit, CAST(popularity AS INTEGER) AS popularity,
        extraction_datetime, {_stamp_parts('_t')}, source, timezone"""

_TYPED_ARTISTS_SQL = f"""id, name, {_split('genres')} AS genres_array,
        CAST(popularity AS INTEGER) AS popularity, extraction_datetime, {_stamp_parts('_t')},
        source, data_version, timezone"""

_TYPED_ALBUMS_SQL = f"""id, name, release_date, CAST(total_tracks AS INTEGER) AS total_tracks,
        CAST(popularity AS INTEGER) AS popularity, {_split('artist_names')} AS artists_array,
        {_split('artist_ids')} AS artists_ids_array, {_split('track_names')} AS tracks_array,
        {_split('track_ids')} AS tracks_ids_array, extraction_datetime, {_stamp_parts('_t')},
        source, extractor, data_version, timezone"""

STAGING_SQL_CTES = ",".join([
    _latest_sql("staging_artists", _TYPED_ARTISTS_SQL, "raw_artists", _ARTIST_COLS),
    _latest_sql("staging_albums", _TYPED_ALBUMS_SQL, "raw_albums", _ALBUM_COLS),
    _latest_sql("artist_versions", _TYPED_ARTISTS_SQL, "raw_artists", _ARTIST_COLS, per_stamp=True),
    _latest_sql("album_versions", _TYPED_ALBUMS_SQL, "raw_albums", _ALBUM_COLS, per_stamp=True),
    _latest_sql("staging_tracks", _TYPED_TRACKS_SQL, "raw_tracks", _TRACK_COLS),
    _latest_sql("track_versions", _TYPED_TRACKS_SQL, "raw_tracks", _TRACK_COLS, per_stamp=True),
])

STAGING_ARTISTS_SQL = f"WITH {RAW_TABLES_SQL_CTES}, {STAGING_SQL_CTES} SELECT * FROM staging_artists"
STAGING_ALBUMS_SQL = f"WITH {RAW_TABLES_SQL_CTES}, {STAGING_SQL_CTES} SELECT * FROM staging_albums"
STAGING_TRACKS_SQL = f"WITH {RAW_TABLES_SQL_CTES}, {STAGING_SQL_CTES} SELECT * FROM staging_tracks"


def with_staging_sql(select: str, extra_ctes: str = "") -> str:
    """Wrap a DuckDB ``SELECT`` so it can read raw_* and staging_* CTEs."""
    extra = f", {extra_ctes}" if extra_ctes else ""
    return f"WITH {RAW_TABLES_SQL_CTES}, {STAGING_SQL_CTES}{extra} {select}"
