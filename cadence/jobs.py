"""Runnable jobs: each takes ``(spark, base_dir)`` where ``base_dir`` holds the
input tables as ``<name>.parquet``, and returns the job's result DataFrame.

These are the entry points a scheduler (or a notebook) calls; each is a thin
composition of the plans in :mod:`cadence.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.checks import assert_primary_key
from cadence.plans import load
from cadence.plans.warehouse import build_models
from cadence.sources.tables import read_records


def _models(spark: SparkSession, base_dir: str):
    return build_models(read_records(spark, base_dir))


def staging_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed staging table of artists: latest record per id."""
    return _models(spark, base_dir)["staging_artists"]


def staging_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed staging table of albums: latest record per id."""
    return _models(spark, base_dir)["staging_albums"]


def staging_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed staging table of tracks: latest record per id."""
    return _models(spark, base_dir)["staging_tracks"]


def all_artists_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist roster with surrogate keys, checked unique and non-null."""
    from cadence.session import cut_lineage
    # Materialised once so the key check and the caller read the same rows.
    roster = cut_lineage(_models(spark, base_dir)["all_artists_data"])
    assert_primary_key(roster, ["artist_sk"], "all_artists_data")
    return roster


def bridge_album_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bridge from each staged album to each credited artist name."""
    return _models(spark, base_dir)["bridge_album_artists"]


def bridge_tracks_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bridge from each staged track to each credited artist id."""
    return _models(spark, base_dir)["bridge_tracks_artists"]


def dim_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Album dimension with surrogate keys."""
    return _models(spark, base_dir)["dim_albums"]


def dim_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist dimension: roster artists that have an id, with surrogate keys."""
    return _models(spark, base_dir)["dim_artists"]


def dim_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track dimension with surrogate keys."""
    return _models(spark, base_dir)["dim_track"]


def dim_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre dimension at (genre, artist) grain with an MD5 id of the genre."""
    return _models(spark, base_dir)["dim_genre"]


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar from the earliest to the latest album release, ordered by date."""
    return _models(spark, base_dir)["dim_date"]


def track_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track x credited artist x genre fact with album and artist attributes."""
    return _models(spark, base_dir)["track_fact"]


def scd2_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-run validity-stamped copy of the fact."""
    return _models(spark, base_dir)["scd2_model"]


def _load_one(spark: SparkSession, base_dir: str, entity: str, root: str | None) -> DataFrame:
    return load.load_raw_table(read_records(spark, base_dir)[entity], entity,
                               root)


def load_raw_artists(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace raw.artists with the flattened artist records; returns the stored table."""
    return _load_one(spark, base_dir, "artists", root)


def load_raw_albums(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace raw.albums with the flattened album records; returns the stored table."""
    return _load_one(spark, base_dir, "albums", root)


def load_raw_tracks(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace raw.tracks with the flattened track records; returns the stored table."""
    return _load_one(spark, base_dir, "tracks", root)


def required_fields_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records lacking a mandatory field, naming the missing fields."""
    return load.required_fields_report(read_records(spark, base_dir))


def flatten_array_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist records with every list-of-text column joined as text."""
    return load.flatten_array_columns(read_records(spark, base_dir)["artists"])


# Catalogue reports -------------------------------------------------------

def _genre_pairs(models):
    from cadence.plans.dims import genre_pairs
    return genre_pairs(models["staging_artists"])


def artist_track_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credited artist: current tracks, albums and explicit tracks."""
    from cadence.plans import reports
    return reports.artist_track_counts(_models(spark, base_dir)["staging_tracks"])


def genre_track_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: artists, current tracks and mean duration without fan-out double counting."""
    from cadence.plans import reports
    m = _models(spark, base_dir)
    return reports.genre_track_stats(m["staging_tracks"], _genre_pairs(m))


def explicit_share_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of explicit current tracks per genre."""
    from cadence.plans import reports
    m = _models(spark, base_dir)
    return reports.explicit_share_by_genre(m["staging_tracks"], _genre_pairs(m))


def top_tracks_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most popular current tracks of every credited artist."""
    from cadence.plans import reports
    return reports.top_tracks_per_artist(_models(spark, base_dir)["staging_tracks"])


def top_artists_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most popular staged artists of every genre."""
    from cadence.plans import reports
    m = _models(spark, base_dir)
    return reports.top_artists_per_genre(m["staging_artists"], _genre_pairs(m))


def collaboration_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist pairs credited together on current tracks."""
    from cadence.plans import reports
    return reports.collaboration_pairs(_models(spark, base_dir)["staging_tracks"])


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre pairs held by the same artists."""
    from cadence.plans import reports
    return reports.genre_cooccurrence(_models(spark, base_dir)["staging_artists"])


def genre_year_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks, explicit share, length and popularity per genre and release year, with subtotals."""
    from cadence.plans import reports
    m = _models(spark, base_dir)
    return reports.genre_year_cube(m["staging_tracks"], m["staging_albums"], _genre_pairs(m))


# Audits --------------------------------------------------------------------

def credit_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credited names paired with the credited id at the same position."""
    from cadence.plans import quality
    m = _models(spark, base_dir)
    return quality.credit_pairs(m["staging_albums"], m["staging_tracks"])


def credit_only_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credited names matching no staged artist, with credit counts."""
    from cadence.plans import quality
    m = _models(spark, base_dir)
    return quality.credit_only_artists(m["staging_artists"], m["staging_albums"], m["staging_tracks"])


def homonym_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that stand for more than one artist id."""
    from cadence.plans import quality
    m = _models(spark, base_dir)
    return quality.homonym_artists(m["staging_artists"], m["staging_albums"], m["staging_tracks"])


def orphan_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged tracks whose album is missing or not staged."""
    from cadence.plans import quality
    m = _models(spark, base_dir)
    return quality.orphan_tracks(m["staging_tracks"], m["staging_albums"])


def name_split_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows whose credit names and ids no longer pair up."""
    from cadence.plans import quality
    m = _models(spark, base_dir)
    return quality.name_split_mismatch(m["staging_albums"], m["staging_tracks"])


def album_track_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged albums whose declared and listed track counts differ."""
    from cadence.plans import quality
    return quality.album_track_gaps(_models(spark, base_dir)["staging_albums"])


def album_release_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged albums released per calendar month."""
    from cadence.plans import quality
    m = _models(spark, base_dir)
    return quality.album_release_counts(m["staging_albums"], m["dim_date"])


def high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest extraction stamp of each record table."""
    from cadence.plans import quality
    return quality.high_water_marks(read_records(spark, base_dir))


def record_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once in one run, or with a null id."""
    from cadence.plans import quality
    return quality.record_key_check(read_records(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct tracks delivered per extraction stamp."""
    from cadence.plans import quality
    return quality.run_summary(read_records(spark, base_dir))


def artist_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last extraction and popularity range of every artist."""
    from cadence.plans import quality
    return quality.artist_first_last_seen(read_records(spark, base_dir)["artists"])


def credit_id_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist ids credited under each name that only credits know."""
    from cadence.plans import quality
    m = _models(spark, base_dir)
    names = quality.credit_only_artists(m["staging_artists"], m["staging_albums"], m["staging_tracks"])
    return quality.credit_id_repair(names, read_records(spark, base_dir), m["staging_artists"])


def split_credit_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credited id with its whole name, also where the flat layout cut the name apart."""
    from cadence.plans import names
    m = _models(spark, base_dir)
    return names.split_credit_repair({"albums": m["staging_albums"], "tracks": m["staging_tracks"]},
                                     read_records(spark, base_dir)["artists"])


def near_name_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credited names that differ from a staged artist's only by a typing error, accents or case."""
    from cadence.plans import names, quality
    m = _models(spark, base_dir)
    only = quality.credit_only_artists(m["staging_artists"], m["staging_albums"], m["staging_tracks"])
    return names.near_name_artists(only, m["staging_artists"])


def warehouse_tests(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse, then count the rows that break its key and link rules."""
    from cadence.plans import quality
    built = warehouse_build(spark, base_dir, root).collect()
    return quality.warehouse_tests({r.table_name: spark.table(f"{r.layer}.{r.table_name}") for r in built})


# Versions and history -----------------------------------------------------

def popularity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a track's popularity between consecutive runs."""
    from cadence.plans import history
    return history.popularity_changes(read_records(spark, base_dir)["tracks"])


def current_catalog_as_of(spark: SparkSession, base_dir: str,
                          as_of: str = "2025-04-01 00:00:00") -> DataFrame:
    """Every track as it stood at ``as_of``."""
    from cadence.plans import history
    return history.current_catalog_as_of(read_records(spark, base_dir)["tracks"], as_of)


def track_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """True type-2 history of each track and credited artist over all runs."""
    from cadence.plans import history
    return history.track_history(history.track_versions(read_records(spark, base_dir)["tracks"]))


def point_in_time_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track facts of every run with the album and artist attributes known at that moment."""
    from cadence.plans import history
    r = read_records(spark, base_dir)
    return history.point_in_time_facts(r["tracks"], r["albums"], r["artists"])


# Extraction ----------------------------------------------------------------

def _payloads(spark: SparkSession, base_dir: str):
    from cadence.sources.tables import read_payloads
    return read_payloads(spark, base_dir)


def _crawl_stamp(crawled_at: str | None):
    """The run metadata of a crawl; ``crawled_at`` is its time, as ISO-8601 text."""
    from cadence.plans.extract import RunStamp
    return RunStamp(extraction_datetime=crawled_at) if crawled_at else RunStamp()


def crawl_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist ids a crawl follows, in crawl order."""
    from cadence.plans import extract
    return extract.crawl_candidates(_payloads(spark, base_dir)["search_results"])


def extract_artists(spark: SparkSession, base_dir: str, crawled_at: str | None = None) -> DataFrame:
    """Nested artist records of one crawl."""
    from cadence.plans import extract
    p = _payloads(spark, base_dir)
    return extract.extract_artists(p["search_results"], p["artist_payloads"], _crawl_stamp(crawled_at))


def extract_albums(spark: SparkSession, base_dir: str, crawled_at: str | None = None) -> DataFrame:
    """Nested album records of one crawl."""
    from cadence.plans import extract
    return extract.extract_albums(_payloads(spark, base_dir), _crawl_stamp(crawled_at))


def extract_tracks(spark: SparkSession, base_dir: str, crawled_at: str | None = None) -> DataFrame:
    """Nested track records of one crawl."""
    from cadence.plans import extract
    return extract.extract_tracks(_payloads(spark, base_dir), _crawl_stamp(crawled_at))


def missing_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids the crawl wanted but found no payload for."""
    from cadence.plans import extract
    return extract.missing_details(_payloads(spark, base_dir))


def extract_catalog(spark: SparkSession, base_dir: str, out_root: str | None = None,
                    crawled_at: str | None = None) -> DataFrame:
    """Whole extract job; writes JSON under ``out_root`` (default: a fresh folder
    below the session's checkpoint folder) and reports counts."""
    from cadence.plans import extract
    from cadence.session import scratch_path
    return extract.extract_catalog(_payloads(spark, base_dir),
                                   out_root or scratch_path(spark, "extract"), _crawl_stamp(crawled_at))


# Sinks ----------------------------------------------------------------------

def json_sink(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the three record tables as nested JSON; return albums as read back."""
    from cadence.schemas import ALBUM_RECORDS
    from cadence.session import scratch_path
    from cadence.sources.json_files import read_json, write_json
    root = (out_root or scratch_path(spark, "json-sink")).rstrip("/")
    records = read_records(spark, base_dir)
    for entity, df in records.items():
        write_json(df, f"{root}/{entity}")
    return read_json(spark, f"{root}/albums", ALBUM_RECORDS)


def load_raw_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace raw.albums, raw.artists and raw.tracks; report their row counts."""
    return load.load_raw_tables(read_records(spark, base_dir), root)


def warehouse_build(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every warehouse table by layer; report row counts."""
    from cadence.plans.warehouse import warehouse_build as build
    return build(read_records(spark, base_dir), root)


# Incremental runs -----------------------------------------------------------

def staging_tracks_incremental(spark: SparkSession, base_dir: str, state_root: str | None = None,
                               full_refresh: bool = False) -> DataFrame:
    """Staging tracks maintained run by run with committed state."""
    from cadence.plans import incremental
    from cadence.session import scratch_path
    state = incremental.staging_tracks_incremental(
        read_records(spark, base_dir)["tracks"], state_root or scratch_path(spark, "staging-tracks"),
        full_refresh)
    return state.select("id", "popularity", "extraction_datetime")


def surrogate_key_stability(spark: SparkSession, base_dir: str, state_root: str | None = None) -> DataFrame:
    """Track surrogate keys assigned run by run."""
    from cadence.plans import incremental
    from cadence.session import scratch_path
    return incremental.surrogate_key_stability(read_records(spark, base_dir)["tracks"],
                                               state_root or scratch_path(spark, "track-keys"))


def incremental_warehouse_run(spark: SparkSession, base_dir: str, state_root: str | None = None,
                              full_refresh: bool = False) -> DataFrame:
    """Warehouse maintained run by run; returns the final genre dimension."""
    from cadence.plans import incremental
    from cadence.session import scratch_path
    tables = incremental.incremental_warehouse(read_records(spark, base_dir),
                                               state_root or scratch_path(spark, "warehouse-runs"), full_refresh)
    return tables["dim_genre"]


def incremental_track_fact(spark: SparkSession, base_dir: str, state_root: str | None = None,
                           full_refresh: bool = False) -> DataFrame:
    """Track fact after run-by-run maintenance (rows reflect each track's last refresh)."""
    from cadence.plans import incremental
    from cadence.session import scratch_path
    tables = incremental.incremental_warehouse(read_records(spark, base_dir),
                                               state_root or scratch_path(spark, "warehouse-runs"), full_refresh)
    return tables["track_fact"]


def current_track_fact(spark: SparkSession, base_dir: str, state_root: str | None = None,
                       full_refresh: bool = False) -> DataFrame:
    """Track fact kept equal to a full build after every run, with the run that last changed each track."""
    from cadence.plans import current
    from cadence.session import scratch_path
    return current.current_track_fact(read_records(spark, base_dir),
                                      state_root or scratch_path(spark, "current-fact"), full_refresh)


def crawl_to_warehouse(spark: SparkSession, base_dir: str, crawled_at: str = "2025-06-09T06:00:00",
                       state_root: str | None = None, out_root: str | None = None,
                       raw_root: str | None = None) -> DataFrame:
    """Extract a landed crawl, load it and take it into the stored warehouse; reports every entity held."""
    from cadence.plans import extract, incremental
    from cadence.schemas import ALBUM_RECORDS, ARTIST_RECORDS, TRACK_RECORDS
    from cadence.session import scratch_path
    from cadence.sources.json_files import read_json
    out = (out_root or scratch_path(spark, "crawl")).rstrip("/")
    extract.extract_catalog(_payloads(spark, base_dir), out, _crawl_stamp(crawled_at))
    crawl = {entity: read_json(spark, f"{out}/{entity}", schema) for entity, schema in
             (("artists", ARTIST_RECORDS), ("albums", ALBUM_RECORDS), ("tracks", TRACK_RECORDS))}
    load.load_raw_tables(crawl, raw_root)
    return incremental.add_crawl(read_records(spark, base_dir), crawl,
                                 state_root or scratch_path(spark, "warehouse-runs"))


def warehouse_full_refresh(spark: SparkSession, base_dir: str, withdrawn: str | None = None,
                           state_root: str | None = None) -> DataFrame:
    """Rebuild the stored warehouse without withdrawn runs (stamps, comma-separated; default: the latest)."""
    from cadence.plans import incremental
    from cadence.session import scratch_path
    return incremental.rebuild_without(read_records(spark, base_dir), state_root or scratch_path(spark, "warehouse-runs"),
                                       withdrawn.split(",") if withdrawn else None)


# Streams --------------------------------------------------------------------

def _stream_args(spark: SparkSession, base_dir: str, table: str, out_root: str | None, label: str):
    from cadence.session import scratch_path
    # A one-name glob lets the file stream source watch a single Parquet file.
    return "%s/{%s.parquet}" % (base_dir.rstrip("/"), table), out_root or scratch_path(spark, label)


def stream_latest_tracks(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Latest version of every track, maintained from a stream of track records."""
    from cadence.streaming import tracks
    src, out = _stream_args(spark, base_dir, "track_records", out_root, "stream-latest")
    return tracks.latest_tracks(spark, src, out)


def stream_track_history(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Track and artist version history, maintained from a stream of track records."""
    from cadence.streaming import tracks
    src, out = _stream_args(spark, base_dir, "track_records", out_root, "stream-history")
    return tracks.track_history_stream(spark, src, out)


def stream_new_artists(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Each artist announced once, when first extracted."""
    from cadence.streaming import tracks
    src, out = _stream_args(spark, base_dir, "artist_records", out_root, "stream-artists")
    return tracks.new_artists(spark, src, out)


def stream_daily_track_counts(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Track records and distinct tracks per extraction day, from a stream."""
    from cadence.streaming import tracks
    src, out = _stream_args(spark, base_dir, "track_records", out_root, "stream-daily")
    return tracks.daily_track_counts(spark, src, out)


# Network, sketches and learning --------------------------------------------

def collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of co-credited artists on current tracks."""
    from cadence.plans import network
    return network.collaboration_components(_models(spark, base_dir)["staging_tracks"])


def genre_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested genres for credited artists without genres, from co-credited artists."""
    from cadence.plans import network
    m = _models(spark, base_dir)
    credits = m["staging_tracks"].select("artists_ids_array").unionByName(m["staging_albums"].select("artists_ids_array"))
    return network.genre_suggestions(credits, _genre_pairs(m))


def approx_distinct_tracks_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tracks per credited artist over all records."""
    from cadence.plans import sketches
    return sketches.approx_distinct_tracks_per_artist(read_records(spark, base_dir)["tracks"])


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile track length per credited artist."""
    from cadence.plans import sketches
    return sketches.approx_duration_quantiles(_models(spark, base_dir)["staging_tracks"])


def approx_top_credited_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty artists credited on the most records."""
    from cadence.plans import sketches
    return sketches.top_credited_artists(read_records(spark, base_dir)["tracks"])


def related_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten artists most like each one by genre."""
    from cadence.plans import similar
    return similar.related_artists(_models(spark, base_dir)["staging_artists"])


def same_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tracks grouped into recordings that were released under several ids."""
    from cadence.plans import similar
    return similar.same_recordings(_models(spark, base_dir)["staging_tracks"])


def popularity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each track's popularity in the latest run, as earlier runs foretell it."""
    from cadence.plans import forecast
    return forecast.popularity_forecast(read_records(spark, base_dir)["tracks"])


def explicit_flag_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a classifier of the explicit flag."""
    from cadence.plans import learning
    m = _models(spark, base_dir)
    return learning.explicit_flag_model(m["staging_tracks"], m["staging_albums"])


# Run-over-run trends ---------------------------------------------------------

def genre_popularity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and genre: artists holding it and their popularity range."""
    from cadence.plans import trends
    return trends.genre_popularity_trend(read_records(spark, base_dir)["artists"])


def album_completeness_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: albums delivered and how many arrived with every listed track."""
    from cadence.plans import trends
    r = read_records(spark, base_dir)
    return trends.album_completeness_by_run(r["albums"], r["tracks"])
