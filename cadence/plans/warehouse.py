"""Full transform run: records -> staging -> roster -> bridges -> dimensions -> fact.

:func:`build_models` composes every model lazily from the record tables (one
Catalyst plan per model). :func:`warehouse_build` writes the models layer by
layer in dependency order and reads each written table back, so every
upstream layer is computed once and downstream models scan stored Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.operators.checks import assert_primary_key
from cadence.plans.bridges import bridge_album_artists, bridge_tracks_artists
from cadence.plans.dims import album_rows, artist_rows, dim_albums, dim_artists, dim_date, dim_genre, dim_track
from cadence.plans.facts import scd2_model, track_fact
from cadence.plans.load import flatten_albums, flatten_artists, flatten_tracks
from cadence.plans.roster import all_artists_data, roster_rows
from cadence.plans.staging import staging_albums, staging_artists, staging_tracks
from cadence.sources.catalog import write_layer_table

# (layer, model) in dependency order.
LAYOUT = [
    ("staging", "staging_artists"), ("staging", "staging_albums"), ("staging", "staging_tracks"),
    ("intermediate", "all_artists_data"),
    ("bridge", "bridge_album_artists"), ("bridge", "bridge_tracks_artists"),
    ("dim", "dim_albums"), ("dim", "dim_artists"), ("dim", "dim_track"),
    ("dim", "dim_genre"), ("dim", "dim_date"),
    ("fact", "track_fact"), ("fact", "scd2_model"),
]

# Tables of one level depend only on earlier levels and are written together.
LEVELS = [
    ["staging_artists", "staging_albums", "staging_tracks"],
    ["all_artists_data", "bridge_album_artists", "bridge_tracks_artists", "dim_albums", "dim_track",
     "dim_genre", "dim_date"],
    ["dim_artists"],
    ["track_fact"],
    ["scd2_model"],
]

#: A track has a few rows in the fact, so a bucket holds about half a million of them.
TRACKS_PER_BUCKET = 250_000


class Models(dict):
    """Model name -> DataFrame, built on first access so unused models cost nothing."""

    def __init__(self, builders):
        super().__init__()
        self._builders = builders

    def __missing__(self, name):
        df = self._builders[name](self)
        self[name] = df
        return df


def build_models(records: dict[str, DataFrame]) -> Models:
    """Lazily composed models of one full run over the record tables."""
    builders = {
        "staging_artists": lambda m: staging_artists(flatten_artists(records["artists"])),
        "staging_albums": lambda m: staging_albums(flatten_albums(records["albums"])),
        "staging_tracks": lambda m: staging_tracks(flatten_tracks(records["tracks"])),
        "all_artists_data": lambda m: all_artists_data(
            m["staging_artists"], m["staging_albums"], m["staging_tracks"]),
        "bridge_album_artists": lambda m: bridge_album_artists(m["staging_albums"]),
        "bridge_tracks_artists": lambda m: bridge_tracks_artists(m["staging_tracks"]),
        "dim_albums": lambda m: dim_albums(m["staging_albums"]),
        "dim_artists": lambda m: dim_artists(m["all_artists_data"]),
        "dim_track": lambda m: dim_track(m["staging_tracks"]),
        "dim_genre": lambda m: dim_genre(m["staging_artists"]),
        "dim_date": lambda m: dim_date(m["staging_albums"]),
        # The fact reads dimension attributes only, so in a lazily composed
        # plan it skips key assignment altogether.
        "track_fact": lambda m: track_fact(
            m["staging_tracks"],
            m["dim_albums"] if "dim_albums" in m else album_rows(m["staging_albums"]),
            m["dim_artists"] if "dim_artists" in m else artist_rows(
                roster_rows(m["staging_artists"], m["staging_albums"], m["staging_tracks"])),
            m["dim_genre"]),
        "scd2_model": lambda m: scd2_model(m["track_fact"]),
    }
    return Models(builders)


def warehouse_build(records: dict[str, DataFrame], root: str | None = None) -> DataFrame:
    """Rebuild all 13 tables from scratch as ``layer.table``; keys restart at 1.

    Layers are created when absent and earlier tables replaced. The roster's
    key is checked unique and non-null before it is written. Returns
    (layer, table_name, rows) per written table.
    """
    from cadence.session import cut_lineage
    from cadence.sources.state import run_concurrently
    spark = records["tracks"].sparkSession
    models = build_models(records)
    layer_of = {name: layer for layer, name in LAYOUT}
    counts = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        # The history model orders the fact's rows by track: kept that way, they are not shuffled again.
        by_track = {"buckets": -(-counts["staging_tracks"] // TRACKS_PER_BUCKET) or 1,
                    "keys": ["track_id"]} if name == "track_fact" else {}
        stored = spark.table(write_layer_table(df, layer_of[name], name, root, **by_track))
        counts[name] = stored.count()
        return stored

    for level in LEVELS:
        built = {name: models[name] for name in level}
        if "all_artists_data" in built:
            # The key is checked on rows that are settled but not yet published.
            roster = cut_lineage(built["all_artists_data"])
            assert_primary_key(roster, ["artist_sk"], "all_artists_data")
            built["all_artists_data"] = store("all_artists_data", roster)
        todo = {n: (lambda n=n, d=d: store(n, d)) for n, d in built.items() if n != "all_artists_data"}
        stored = run_concurrently(todo)
        stored.update({n: d for n, d in built.items() if n == "all_artists_data"})
        # Downstream models read the stored tables instead of recomputing them.
        models.update(stored)
    rows = [(layer, name, counts[name]) for layer, name in LAYOUT]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def _warehouse_sql():
    from cadence.plans.dims import DIM_DATE_SQL, GENRE_PAIRS_SQL_CTE
    from cadence.plans.facts import FACT_SQL_CTES
    from cadence.plans.quality import QUALITY_SQL_CTES
    from cadence.plans.staging import with_staging_sql
    calendar = DIM_DATE_SQL.replace("ORDER BY date", "")
    counts = {
        "staging_artists": "SELECT count(*) FROM staging_artists",
        "staging_albums": "SELECT count(*) FROM staging_albums",
        "staging_tracks": "SELECT count(*) FROM staging_tracks",
        "all_artists_data": """SELECT (SELECT count(*) FROM staging_artists) + (
            SELECT count(DISTINCT name) FROM credit_names c
            WHERE NOT EXISTS (SELECT 1 FROM staging_artists s WHERE trim(s.name) = c.name))""",
        "bridge_album_artists": "SELECT count(*) FROM (SELECT unnest(artists_array) FROM staging_albums)",
        "bridge_tracks_artists": "SELECT count(*) FROM (SELECT unnest(artists_ids_array) FROM staging_tracks)",
        "dim_albums": "SELECT count(*) FROM staging_albums",
        "dim_artists": "SELECT count(*) FROM staging_artists",
        "dim_track": "SELECT count(*) FROM staging_tracks",
        "dim_genre": "SELECT count(*) FROM genre_pairs",
        "dim_date": "SELECT count(*) FROM calendar",
        "track_fact": "SELECT count(*) FROM track_fact",
        "scd2_model": "SELECT count(*) FROM track_fact",
    }
    layer = dict((name, lay) for lay, name in LAYOUT)
    body = " UNION ALL ".join(
        f"SELECT '{layer[n]}' AS layer, '{n}' AS table_name, ({q}) AS rows" for n, q in counts.items())
    return with_staging_sql(body, f"{GENRE_PAIRS_SQL_CTE}, {FACT_SQL_CTES}, {QUALITY_SQL_CTES}"), calendar


def _warehouse_build_sql() -> str:
    body, calendar = _warehouse_sql()
    return f"WITH calendar AS ({calendar}), counts AS ({body}) SELECT * FROM counts"


WAREHOUSE_BUILD_SQL = _warehouse_build_sql()
