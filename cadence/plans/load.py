"""Load: nested records -> flat raw tables (lists joined as ``', '`` text).

The flat layout is kept as the warehouse's raw contract even though a name
containing ``', '`` cannot survive the round trip; staging splits it back.
No shuffle happens here: each is a narrow projection of its input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import join_list, pluck
from cadence.operators.checks import missing_fields
from cadence.schemas import OPTIONAL_FIELDS
from cadence.sources.catalog import write_layer_table

log = logging.getLogger(__name__)

def _meta() -> list:
    return [F.col("extraction_datetime"), F.col("source"),
            F.coalesce(F.col("extractor"), F.lit("unknown")).alias("extractor"),
            F.col("data_version"), F.col("timezone")]


def flatten_artists(records: DataFrame) -> DataFrame:
    """raw.artists: genres joined as text; a null or empty list gives ''."""
    return records.select("id", "name", join_list("genres").alias("genres"), "popularity", *_meta())


def flatten_albums(records: DataFrame) -> DataFrame:
    """raw.albums: credits joined ('' when absent); track lists null when absent."""
    return records.select(
        "id", "name", "release_date", "total_tracks", "popularity",
        join_list(pluck("artists", "name")).alias("artist_names"),
        join_list(pluck("artists", "id")).alias("artist_ids"),
        join_list(pluck("tracks", "id"), null_list=None).alias("track_ids"),
        join_list(pluck("tracks", "name"), null_list=None).alias("track_names"),
        *_meta())


def flatten_tracks(records: DataFrame) -> DataFrame:
    """raw.tracks: credits joined as text, the album struct unpacked."""
    return records.select(
        "id", "name",
        join_list(pluck("artist", "name")).alias("artist_names"),
        join_list(pluck("artist", "id")).alias("artist_ids"),
        F.col("album.id").alias("album_id"), F.col("album.name").alias("album_name"),
        "duration_ms", "explicit", "popularity", *_meta())


FLATTENERS = {"albums": flatten_albums, "artists": flatten_artists, "tracks": flatten_tracks}


def flatten_array_columns(df: DataFrame, sep: str = ", ") -> DataFrame:
    """Every ``array<string>`` column joined with ``sep``; other columns untouched.

    A null list stays null, an empty list gives '' and null elements are skipped.
    """
    cols = []
    for field in df.schema.fields:
        dt = field.dataType.simpleString()
        if dt == "array<string>":
            cols.append(join_list(field.name, sep, null_element=None, null_list=None).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def required_fields_report(records: dict[str, DataFrame]) -> DataFrame:
    """Input rows lacking a mandatory field, naming the missing fields.

    Empty text is not missing; only nulls (absent keys) are reported.
    """
    out = None
    for entity in ("artists", "albums", "tracks"):
        df = missing_fields(records[entity], OPTIONAL_FIELDS[entity])
        part = (df.where(F.col("missing") != "")
                .select(F.lit(entity).alias("entity"), "id", "extraction_datetime", "missing"))
        out = part if out is None else out.unionByName(part)
    return out


def load_raw_table(records: DataFrame, entity: str, root: str | None = None,
                   layer: str = "raw") -> DataFrame:
    """Flatten one entity's records and replace ``layer.entity``; returns the stored table.

    Records lacking a mandatory field are reported, not dropped: they are
    written to ``layer.<entity>_issues`` (replaced on every load) and counted
    in a warning, and still loaded as they are.
    """
    spark = records.sparkSession
    issues = missing_fields(records, OPTIONAL_FIELDS[entity]).where(F.col("missing") != "") \
        .select("id", "extraction_datetime", "missing")
    stored_issues = spark.table(write_layer_table(issues, layer, f"{entity}_issues", root))
    bad = stored_issues.count()
    if bad:
        log.warning("%d %s records lack a mandatory field; see %s.%s_issues", bad, entity, layer, entity)
    return spark.table(write_layer_table(FLATTENERS[entity](records), layer, entity, root))


def load_raw_tables(records: dict[str, DataFrame], root: str | None = None,
                    layer: str = "raw") -> DataFrame:
    """Write raw.albums, raw.artists and raw.tracks, replacing earlier tables.

    Each table is loaded independently. Returns one row per table with its
    row count, read back from the table.
    """
    spark = records["tracks"].sparkSession
    rows = [(name, load_raw_table(records[name], name, root, layer).count())
            for name in ("albums", "artists", "tracks")]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# Reference SQL (DuckDB, over the record tables as views) for the raw tables.
def _joined(expr: str) -> str:
    return f"coalesce(array_to_string(list_transform({expr}, lambda x: coalesce(x, '')), ', '), '')"


RAW_TABLES_SQL_CTES = f"""
raw_artists AS (
  SELECT id, name, {_joined('genres')} AS genres, popularity, extraction_datetime, source,
         coalesce(extractor, 'unknown') AS extractor, data_version, timezone
  FROM artist_records),
raw_albums AS (
  SELECT id, name, release_date, total_tracks, popularity,
         {_joined("list_transform(artists, lambda a: a.name)")} AS artist_names,
         {_joined("list_transform(artists, lambda a: a.id)")} AS artist_ids,
         CASE WHEN tracks IS NULL THEN NULL ELSE {_joined("list_transform(tracks, lambda t: t.id)")} END AS track_ids,
         CASE WHEN tracks IS NULL THEN NULL ELSE {_joined("list_transform(tracks, lambda t: t.name)")} END AS track_names,
         extraction_datetime, source, coalesce(extractor, 'unknown') AS extractor, data_version, timezone
  FROM album_records),
raw_tracks AS (
  SELECT id, name,
         {_joined("list_transform(artist, lambda a: a.name)")} AS artist_names,
         {_joined("list_transform(artist, lambda a: a.id)")} AS artist_ids,
         album.id AS album_id, album.name AS album_name, duration_ms, explicit, popularity,
         extraction_datetime, source, coalesce(extractor, 'unknown') AS extractor, data_version, timezone
  FROM track_records)"""

LOAD_RAW_ARTISTS_SQL = f"WITH {RAW_TABLES_SQL_CTES} SELECT * FROM raw_artists"
LOAD_RAW_ALBUMS_SQL = f"WITH {RAW_TABLES_SQL_CTES} SELECT * FROM raw_albums"
LOAD_RAW_TRACKS_SQL = f"WITH {RAW_TABLES_SQL_CTES} SELECT * FROM raw_tracks"

FLATTEN_ARRAY_COLUMNS_SQL = """
SELECT id, name, array_to_string(genres, ', ') AS genres, popularity, extraction_datetime,
       source, extractor, data_version, timezone
FROM artist_records"""

REQUIRED_FIELDS_CHECK_SQL = """
WITH m AS (
  SELECT 'artists' AS entity, id, extraction_datetime, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN popularity IS NULL THEN 'popularity' END,
    CASE WHEN extraction_datetime IS NULL THEN 'extraction_datetime' END,
    CASE WHEN source IS NULL THEN 'source' END, CASE WHEN data_version IS NULL THEN 'data_version' END,
    CASE WHEN timezone IS NULL THEN 'timezone' END) AS missing
  FROM artist_records
  UNION ALL
  SELECT 'albums', id, extraction_datetime, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN release_date IS NULL THEN 'release_date' END,
    CASE WHEN total_tracks IS NULL THEN 'total_tracks' END,
    CASE WHEN popularity IS NULL THEN 'popularity' END,
    CASE WHEN extraction_datetime IS NULL THEN 'extraction_datetime' END,
    CASE WHEN source IS NULL THEN 'source' END, CASE WHEN data_version IS NULL THEN 'data_version' END,
    CASE WHEN timezone IS NULL THEN 'timezone' END)
  FROM album_records
  UNION ALL
  SELECT 'tracks', id, extraction_datetime, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN duration_ms IS NULL THEN 'duration_ms' END,
    CASE WHEN explicit IS NULL THEN 'explicit' END,
    CASE WHEN popularity IS NULL THEN 'popularity' END,
    CASE WHEN extraction_datetime IS NULL THEN 'extraction_datetime' END,
    CASE WHEN source IS NULL THEN 'source' END, CASE WHEN data_version IS NULL THEN 'data_version' END,
    CASE WHEN timezone IS NULL THEN 'timezone' END)
  FROM track_records)
SELECT * FROM m WHERE missing <> ''"""

LOAD_RAW_TABLES_SQL = """
SELECT 'albums' AS table_name, count(*) AS rows FROM album_records
UNION ALL SELECT 'artists', count(*) FROM artist_records
UNION ALL SELECT 'tracks', count(*) FROM track_records"""
