"""Run-by-run maintenance of staging, keys and the whole warehouse.

Runs are the groups of records with equal stamp (read as zone-less times),
applied in ascending order. After each run what it changed in the maintained
tables is written to a new state folder and committed (:class:`RunState`), so a job
stopped after any run restarts from the last committed one, and replaying a
run changes nothing because only records strictly newer than the state's
high-water mark enter.
"""

from __future__ import annotations

from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadence.functions.timestamps import parse_stamp
from cadence.operators.dedup import greatest_per_key
from cadence.operators.keys import assign_keys
from cadence.operators.merge import high_water_filter, merge_replace_groups
from cadence.plans import staging as stg
from cadence.plans.bridges import bridge_album_artists, bridge_tracks_artists
from cadence.plans.dims import dim_albums, dim_artists, dim_date, dim_track, genre_pairs
from cadence.plans.facts import track_fact
from cadence.plans.history import artist_versions, track_history, track_versions
from cadence.plans.load import flatten_albums, flatten_artists, flatten_tracks
from cadence.plans.roster import all_artists_data
from cadence.session import measured_broadcasts, scratch_path
from cadence.sources.state import BROADCAST_ROWS, RunState

STAMP = "extraction_datetime"


def run_stamps(*frames: DataFrame) -> list[tuple]:
    """Ascending (stamp, [texts]) of all runs found in the frames.

    Only the distinct stamp texts reach the driver (one per run and
    spelling), so a run is selected with an ``IN`` filter on the raw text
    that the Parquet scan can push down.
    """
    texts = None
    for df in frames:
        t = df.select(STAMP).distinct()
        texts = t if texts is None else texts.unionByName(t)
    rows = (texts.distinct().where(F.col(STAMP).isNotNull())
            .select(STAMP, parse_stamp(STAMP).alias("ts")).collect())
    runs: dict = {}
    for r in rows:
        runs.setdefault(r.ts, []).append(r[STAMP])
    return sorted(runs.items())


def pending_runs(records: dict[str, DataFrame], last) -> list[tuple]:
    """Ascending (stamp, records) of the runs later than the ``last`` committed one (None: all).

    A single run is filtered from the input. Several are first stored apart, so
    that the input is read once and not once for each of them.
    """
    runs = [(stamp, texts) for stamp, texts in run_stamps(*records.values()) if last is None or stamp > last.stamp]
    if len(runs) < 2:
        return [(stamp, {name: df.where(F.col(STAMP).isin(texts)) for name, df in records.items()})
                for stamp, texts in runs]
    first = F.lit(str(runs[0][0])).cast("timestamp_ntz")
    apart = {}
    for name, df in records.items():
        path = scratch_path(df.sparkSession, f"runs-{name}")
        (df.where(parse_stamp(STAMP) >= first).withColumn("_run", parse_stamp(STAMP).cast("string"))
         .write.partitionBy("_run").parquet(path))
        schema = StructType([*df.schema.fields, StructField("_run", StringType())])
        apart[name] = df.sparkSession.read.schema(schema).parquet(path)
    return [(stamp, {name: df.where(F.col("_run") == F.lit(str(stamp)).cast("timestamp_ntz").cast("string")).drop("_run")
                     for name, df in apart.items()}) for stamp, _ in runs]


def _fresh(raw: DataFrame, typer, target: DataFrame | None) -> DataFrame:
    return stg._latest(typer(high_water_filter(raw, target, STAMP)))


def _first(raw: DataFrame, typer, align) -> DataFrame:
    """The latest rows for a table that nothing is stored of, shuffled once: to where the table keeps them."""
    typed = typer(raw)
    return stg._latest(align(typed) if align else typed)


def staging_tracks_incremental(track_records: DataFrame, state_root: str,
                               full_refresh: bool = False) -> DataFrame:
    """Maintain staging tracks run by run; returns the final state.

    ``full_refresh`` rebuilds from all records; the result replaces earlier state once it is complete.
    """
    state = RunState(track_records.sparkSession, state_root, {"staging_tracks": ["id"]},
                     input_rows=track_records.count(), refresh=full_refresh, changed_share=4)
    last = state.last()
    current = state.read_run(last, "staging_tracks") if last else None
    # Rows only give way to newer ones, so the greatest stamp needs no merged table.
    stamps = state.every_row("staging_tracks", state.parts(last, "staging_tracks"), STAMP) if last else None
    run_id = last.run_id if last else 0
    for stamp, records in pending_runs({"tracks": track_records}, last):
        run_id += 1
        writer = state.begin(run_id)
        current = writer.change("staging_tracks", _fresh(flatten_tracks(records["tracks"]), stg.type_tracks, stamps), ["id"])
        stamps = state.every_row("staging_tracks", writer.tables["staging_tracks"], STAMP)
        writer.commit(stamp)
    state.publish()
    if current is None:
        current = stg.staging_tracks(flatten_tracks(track_records.limit(0)))
    return current


def surrogate_key_stability(track_records: DataFrame, state_root: str) -> DataFrame:
    """Track keys assigned run by run: a key never changes and later tracks get larger keys."""
    state = RunState(track_records.sparkSession, state_root, {"track_keys": ["track_id"]},
                     input_rows=track_records.count())
    last = state.last()
    keys = state.read_run(last, "track_keys") if last else None
    run_id = last.run_id if last else 0
    for stamp, records in pending_runs({"tracks": track_records}, last):
        seen = (records["tracks"].select(F.col("id").alias("track_id")).distinct()
                .withColumn("first_seen", F.lit(stamp).cast("timestamp_ntz")))
        if keys is None:
            new = assign_keys(seen, ["track_id"], "track_sk")
        else:
            new = state.align(seen, "track_keys").join(keys.select("track_id"), "track_id", "left_anti")
            top = keys.select(F.coalesce(F.max("track_sk"), F.lit(0))).scalar()
            new = assign_keys(new, ["track_id"], "track_sk", offset=top)
        run_id += 1
        writer = state.begin(run_id)
        keys = writer.change("track_keys", new.select("track_id", "track_sk", "first_seen"), ["track_id"])
        writer.commit(stamp)
    if keys is None:
        return track_records.sparkSession.createDataFrame([], "track_id string, track_sk bigint, first_seen timestamp_ntz")
    return keys.select("track_id", "track_sk", "first_seen")


# Keyed state tables are stored bucketed by the key their next merge joins on.
WAREHOUSE_BUCKETS = {
    "staging_artists": ["id"], "staging_albums": ["id"], "staging_tracks": ["id"],
    "dim_albums": ["album_id"], "dim_track": ["track_id"], "dim_artists": ["artist_id"],
    "track_fact": ["track_id"], "_track_versions": ["id"],
}

STAGED = {"artists": "staging_artists", "albums": "staging_albums", "tracks": "staging_tracks"}

WAREHOUSE_TABLES = [
    "staging_artists", "staging_albums", "staging_tracks", "all_artists_data",
    "bridge_album_artists", "bridge_tracks_artists", "dim_albums", "dim_artists", "dim_track",
    "dim_genre", "dim_date", "track_fact", "track_history",
]


def warehouse_run(records: dict[str, DataFrame], prev: dict[str, DataFrame] | None,
                  put_all=None, change_all=None, versions: DataFrame | None = None,
                  genres_of: DataFrame | None = None, align=None) -> dict[str, DataFrame]:
    """One run's next warehouse state from the run's records and the previous state.

    ``put_all(tables)`` stores a level of independent tables and returns them
    read back; levels are stored in dependency order so each later table
    scans stored files instead of recomputing its inputs. ``change_all(changes)``
    does the same with changes to stored tables (see :meth:`RunWriter.change_all`);
    without it, whole tables are stored. ``versions`` are the
    track versions for the history, by default the run's own; ``genres_of`` the artist
    rows whose genres the run adds, by default its own as well. ``align(rows, table)``
    partitions a first run's rows as the table is stored (see :meth:`RunState.align`).
    """
    p = prev or {}
    put_all = put_all or (lambda tables: tables)

    def merged(changes: dict[str, tuple]) -> dict[str, DataFrame]:
        return put_all({name: merge_replace_groups(p.get(name), rows, keys, *cleared)
                        for name, (rows, keys, *cleared) in changes.items()})
    change_all = change_all or merged
    raw = {"artists": flatten_artists(records["artists"]), "albums": flatten_albums(records["albums"]),
           "tracks": flatten_tracks(records["tracks"])}
    typers = {"artists": stg.type_artists, "albums": stg.type_albums, "tracks": stg.type_tracks}
    if prev is None:
        # All rows enter, so the staged tables are the run's entering rows. Track
        # versions hold the latest row of each track.
        def first(entity: str) -> DataFrame:
            if entity == "tracks" and versions is not None:
                return greatest_per_key(versions, ["id"], ["_stamp"]).drop("_stamp")
            place = (lambda rows: align(rows, STAGED[entity])) if align else None
            return _first(raw[entity], typers[entity], place)
        out = change_all({table: (first(entity), ["id"]) for entity, table in STAGED.items()})
        fresh_ar, fresh_al, fresh_tr = (out[table] for table in STAGED.values())
    else:
        # The run's entering rows feed several tables, so they are stored first
        # (their write is the last stage of a shuffle, which adaptive execution
        # coalesces) and read back by every later table of the run.
        fresh = put_all({f"_fresh_{entity}": _fresh(raw[entity], typers[entity], p[table])
                         for entity, table in STAGED.items()})
        fresh_ar, fresh_al, fresh_tr = (fresh[f"_fresh_{entity}"] for entity in STAGED)
        out = change_all({table: (fresh[f"_fresh_{entity}"], ["id"]) for entity, table in STAGED.items()})
    s_ar, s_al, s_tr = out["staging_artists"], out["staging_albums"], out["staging_tracks"]
    roster = all_artists_data(s_ar, s_al, s_tr, existing=p.get("all_artists_data"))
    history, versions = p.get("track_history"), (
        fresh_tr.withColumn("_stamp", parse_stamp(STAMP)) if versions is None else versions)
    if history is not None:
        roster = roster.subtract(p["all_artists_data"])
        history = history.join(versions.select(F.col("id").alias("track_id")).distinct(), "track_id", "left_semi")
    genres = genre_pairs(fresh_ar if genres_of is None else genres_of)
    out.update(change_all({
        "all_artists_data": (roster, ["artist_sk"]),
        "bridge_album_artists": (bridge_album_artists(fresh_al), ["album_id"], fresh_al.select(F.col("id").alias("album_id"))),
        "bridge_tracks_artists": (bridge_tracks_artists(fresh_tr), ["track_id"], fresh_tr.select(F.col("id").alias("track_id"))),
        "dim_albums": (dim_albums(fresh_al, p.get("dim_albums"), changes_only=True), ["album_id"]),
        "dim_track": (dim_track(fresh_tr, p.get("dim_track"), changes_only=True), ["track_id"]),
        "dim_genre": (genres, ["artist_id", "genre"]),
        "track_history": (track_history(versions, history=history), ["track_id"]),
    }))
    out.update(put_all({"dim_date": dim_date(s_al, existing=p.get("dim_date"))}))
    entered = out["all_artists_data"].join(fresh_ar.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    out.update(change_all({"dim_artists": (dim_artists(entered, p.get("dim_artists"), changes_only=True), ["artist_id"])}))
    refreshed = track_fact(fresh_tr, out["dim_albums"], out["dim_artists"], out["dim_genre"])
    out.update(change_all({"track_fact": (refreshed, ["track_id"])}))
    return out


def incremental_warehouse(records: dict[str, DataFrame], state_root: str,
                          full_refresh: bool = False) -> dict[str, DataFrame]:
    """Apply every not yet committed run; returns the final state's tables.

    ``full_refresh`` rebuilds everything from the records, keys included; the
    result replaces earlier state once it is complete.
    """
    spark = records["tracks"].sparkSession
    state = RunState(spark, state_root, WAREHOUSE_BUCKETS, input_rows=records["tracks"].count(), refresh=full_refresh)
    last = state.last()
    current = {t: state.read_run(last, t) for t in WAREHOUSE_TABLES} if last else None
    run_id = last.run_id if last else 0
    for stamp, batch in pending_runs(records, last):
        run_id += 1
        writer = state.begin(run_id)
        many = batch["tracks"].count() > BROADCAST_ROWS
        with measured_broadcasts(spark) if many else nullcontext():
            current = warehouse_run(batch, current, writer.put_all, writer.change_all, align=state.align)
        writer.commit(stamp)
    state.publish()
    return current or warehouse_run({k: v.limit(0) for k, v in records.items()}, None)


def load_at_once(records: dict[str, DataFrame], state: RunState, upto, every_genre: bool = False) -> dict[str, DataFrame]:
    """Store the warehouse of all ``records`` as the first run of ``state``, keys from 1; later runs start after ``upto``.

    The genre dimension holds the latest genres of every artist, or with
    ``every_genre`` those of all its versions, as if the runs had come one by one.
    """
    writer = state.begin(1)
    stamped = {name: rows.where(F.col(STAMP).isNotNull()) for name, rows in records.items()}
    # Stored by track, the versions give both the history and the staged tracks without another shuffle.
    versions = writer.put("_track_versions", track_versions(
        stamped["tracks"], align=lambda rows: state.align(rows, "_track_versions")))
    built = warehouse_run(stamped, None, writer.put_all, writer.change_all, versions=versions,
                          genres_of=artist_versions(stamped["artists"]) if every_genre else None, align=state.align)
    if upto is not None:
        writer.commit(upto)
        state.publish()
    return built


def add_crawl(records: dict[str, DataFrame], crawl: dict[str, DataFrame], state_root: str) -> DataFrame:
    """Take a crawl's records into the warehouse as its latest run; report every entity held.

    Runs of ``records`` that the state lacks are applied first; where nothing is
    stored yet, all of them are built in one go. An entity's
    crawled records enter only if they are newer than all it holds, so taking
    the same crawl again changes nothing. ``change`` compares with the state
    before the crawl: 'new', 'updated' or 'kept'.
    """
    spark = records["tracks"].sparkSession
    state = RunState(spark, state_root, WAREHOUSE_BUCKETS, input_rows=records["tracks"].count())
    if state.last():
        before = incremental_warehouse(records, state_root)
    else:
        stamps = run_stamps(*records.values())
        before = load_at_once(records, state, stamps[-1][0] if stamps else None, every_genre=True)
    last = state.last()
    after = before
    crawled = run_stamps(*crawl.values())
    if crawled:
        stamp = crawled[-1][0]
        writer = state.begin(last.run_id + 1 if last else 1)
        after = warehouse_run(crawl, before if last else None, writer.put_all, writer.change_all, align=state.align)
        writer.commit(max(stamp, last.stamp) if last else stamp)
    reports = []
    for entity, table in STAGED.items():
        old = before[table].select("id", parse_stamp(STAMP).alias("_old"))
        change = (F.when(F.col("_old").isNull(), "new").when(parse_stamp(STAMP) > F.col("_old"), "updated")
                  .otherwise("kept"))
        reports.append(after[table].select("id", "name", "popularity", STAMP).join(old, "id", "left").select(
            F.lit(entity).alias("entity"), "id", "name", "popularity", STAMP, change.alias("change")))
    return reduce(DataFrame.unionByName, reports)


def rebuild_without(records: dict[str, DataFrame], state_root: str, withdrawn: list[str] | None = None) -> DataFrame:
    """Rebuild the stored warehouse without some runs; report the entities whose latest record they held.

    ``withdrawn`` lists the stamps of the runs (default: the latest one). All
    other records are built in one go, with keys from 1, and replace the old
    state once everything is stored. Later runs start after the latest stamp
    seen here, so the withdrawn runs do not come back; their corrected records
    need a stamp of their own.
    """
    spark = records["tracks"].sparkSession
    stamps = [stamp for stamp, _ in run_stamps(*records.values())]
    bad = [F.lit(str(s)).cast("timestamp_ntz") for s in (withdrawn or stamps[-1:])]
    at = parse_stamp(STAMP)
    is_bad = F.coalesce(at.isin(bad), F.lit(False)) if bad else F.lit(False)
    left = {entity: df.where(~is_bad) for entity, df in records.items()}
    state = RunState(spark, state_root, WAREHOUSE_BUCKETS, input_rows=left["tracks"].count(), refresh=True)
    built = load_at_once(left, state, stamps[-1] if stamps else None)
    reports = []
    for entity, table in STAGED.items():
        latest = (records[entity].groupBy("id")
                  .agg(F.max(at).alias("withdrawn_stamp"), F.max(F.when(~is_bad, at)).alias("restored_stamp"))
                  .where(F.col("restored_stamp").isNull() | (F.col("restored_stamp") < F.col("withdrawn_stamp"))))
        reports.append(latest.join(built[table].select("id", "popularity"), "id", "left").select(
            F.lit(entity).alias("entity"), "id", "withdrawn_stamp", "restored_stamp", "popularity"))
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB): the state equals staging over all records, and the
# genre dimension holds the pairs of every artist version (per id and stamp).
def _crawl_sql():
    from cadence.plans.extract import RunStamp, extract_sql_ctes
    from cadence.plans.staging import with_staging_sql
    crawl = extract_sql_ctes(RunStamp(extraction_datetime="2025-06-09T06:00:00"))
    entered = ", ".join(f"""
entered_{e}s AS (
  SELECT * FROM x_{e}s WHERE CAST(extraction_datetime AS TIMESTAMP) >
    (SELECT coalesce(max(CAST(extraction_datetime AS TIMESTAMP)), '-infinity') FROM main.{e}_records)),
{e}_records AS (
  SELECT * FROM main.{e}_records UNION ALL BY NAME SELECT * FROM entered_{e}s)""" for e in ("artist", "album", "track"))
    rows = " UNION ALL ".join(f"""
SELECT '{e}s' AS entity, id, name, popularity, extraction_datetime,
       CASE WHEN id NOT IN (SELECT id FROM entered_{e}s) THEN 'kept'
            WHEN id IN (SELECT id FROM main.{e}_records) THEN 'updated' ELSE 'new' END AS change
FROM staging_{e}s""" for e in ("artist", "album", "track"))
    return with_staging_sql(rows).replace("WITH ", f"WITH {crawl}, {entered}, ", 1)


def _refresh_sql():
    from cadence.plans.staging import with_staging_sql
    tables = ("artist", "album", "track")
    stamps = " UNION ALL ".join(f"SELECT CAST(extraction_datetime AS TIMESTAMP) AS s FROM main.{e}_records" for e in tables)
    left = ", ".join(f"""
{e}_records AS (
  SELECT * FROM main.{e}_records WHERE CAST(extraction_datetime AS TIMESTAMP) <> (SELECT s FROM withdrawn))"""
                     for e in tables)
    rows = " UNION ALL ".join(f"""
SELECT DISTINCT '{e}s' AS entity, r.id, w.s AS withdrawn_stamp,
       CAST(k.extraction_datetime AS TIMESTAMP) AS restored_stamp, k.popularity
FROM main.{e}_records r JOIN withdrawn w ON CAST(r.extraction_datetime AS TIMESTAMP) = w.s
LEFT JOIN staging_{e}s k ON k.id = r.id""" for e in tables)
    return with_staging_sql(rows).replace("WITH ", f"WITH withdrawn AS (SELECT max(s) AS s FROM ({stamps})), {left}, ", 1)


def _incremental_sql():
    from cadence.plans.dims import GENRE_PAIRS_SQL_CTE
    from cadence.plans.staging import with_staging_sql
    pairs = GENRE_PAIRS_SQL_CTE.replace("genre_pairs AS", "version_pairs AS").replace(
        "FROM staging_artists", "FROM artist_versions")
    return {
        "staging_tracks_incremental": with_staging_sql(
            "SELECT id, popularity, extraction_datetime FROM staging_tracks"),
        "incremental_warehouse_run": with_staging_sql(
            "SELECT * FROM version_pairs", pairs),
        "crawl_to_warehouse": _crawl_sql(),
        "warehouse_full_refresh": _refresh_sql(),
    }


INCREMENTAL_SQL = _incremental_sql()
