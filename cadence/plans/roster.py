"""The artist roster: staged artists plus names only ever seen as credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.keys import extend_keys
from cadence.operators.relational import anti_join

ROSTER_COLUMNS = ["artist_sk", "artist_id", "name", "popularity"]


def credit_names(staging_albums: DataFrame, staging_tracks: DataFrame) -> DataFrame:
    """Every credited name of staged albums and tracks, trimmed (repeats kept)."""
    trimmed = F.explode(F.transform("artists_array", lambda n: F.trim(n))).alias("name")
    a = staging_albums.select(trimmed)
    t = staging_tracks.select(trimmed)
    return a.unionByName(t)


def roster_rows(staging_artists: DataFrame, staging_albums: DataFrame,
                staging_tracks: DataFrame) -> DataFrame:
    """Staged artists (trimmed names) and credit-only names with null id and popularity.

    Credit-only names match no staged trimmed name exactly; their credited ids
    are not kept. Staged rows are unique by id and credit-only rows are
    distinct names with a null id, so the union is already distinct.
    """
    staged = staging_artists.select(F.col("id").alias("artist_id"),
                                    F.trim("name").alias("name"), "popularity")
    names = credit_names(staging_albums, staging_tracks).distinct()
    only = (anti_join(names, staged.select("name"), "name")
            .select(F.lit(None).cast("string").alias("artist_id"), "name",
                    F.lit(None).cast("int").alias("popularity")))
    return staged.unionByName(only)


def all_artists_data(staging_artists: DataFrame, staging_albums: DataFrame,
                     staging_tracks: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Roster with ``artist_sk``.

    An artist is identified by its id, or by its name when the id is null;
    known artists keep their key and take the new attributes, new ones get
    keys after the largest existing one.
    """
    rows = roster_rows(staging_artists, staging_albums, staging_tracks)
    ident = rows.withColumn("_ident_name", F.when(F.col("artist_id").isNull(), F.col("name")))
    prev = None
    if existing is not None:
        prev = existing.withColumn("_ident_name",
                                   F.when(F.col("artist_id").isNull(), F.col("name")))
    keyed = extend_keys(prev.select("artist_id", "_ident_name", "artist_sk") if prev is not None
                        else None, ident, ["artist_id", "_ident_name"], "artist_sk")
    if prev is not None:
        keyed = _upsert_null_safe(prev, keyed, ["artist_id", "_ident_name"])
    return keyed.select(*ROSTER_COLUMNS)


def _upsert_null_safe(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    t, s = target.alias("t"), source.select(*keys).alias("s")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    kept = t.join(s, cond, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


# Reference SQL (DuckDB) over the record tables; the surrogate key is left out, as its order is free.
def _sql():
    from cadence.plans.staging import with_staging_sql
    return with_staging_sql("SELECT * FROM roster", ROSTER_SQL_CTE)


ROSTER_SQL_CTE = """
credited AS (
  SELECT trim(unnest(artists_array)) AS name FROM staging_albums
  UNION SELECT trim(unnest(artists_array)) FROM staging_tracks),
roster AS (
  SELECT id AS artist_id, trim(name) AS name, popularity FROM staging_artists
  UNION SELECT NULL, name, NULL FROM credited c
  WHERE NOT EXISTS (SELECT 1 FROM staging_artists a WHERE trim(a.name) = c.name))"""

ALL_ARTISTS_DATA_SQL = _sql()

