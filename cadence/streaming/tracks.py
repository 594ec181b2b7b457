"""Streaming maintenance of tracks and artists as records arrive.

Every job is a keyed streaming aggregation whose state lives in the query's
checkpoint. In update mode each micro-batch emits the keys it changed; a
``foreachBatch`` sink writes them to ``changes/batch=<id>`` with overwrite,
so a batch replayed after a restart rewrites the same folder instead of
duplicating rows. The result is the change log reduced per key with the same
monotone rule the state uses (a later emission always supersedes an earlier
one), so it does not depend on how the input was split into micro-batches.

No watermark is set: late records must still count, so state is kept for
every key (a disk-backed state store keeps this scalable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.functions.timestamps import parse_stamp
from cadence.operators.dedup import greatest_per_key
from cadence.plans.history import track_history
from cadence.plans.load import flatten_tracks
from cadence.plans.staging import type_tracks
from cadence.schemas import ARTIST_RECORDS, TRACK_RECORDS

EPOCH = "1970-01-01 00:00:00"


def read_record_stream(spark: SparkSession, path: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run_to_change_log(updates: DataFrame, out_root: str, name: str) -> str:
    """Run an update-mode aggregation until the available input is consumed."""
    changes = f"{out_root.rstrip('/')}/{name}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out_root.rstrip('/')}/{name}/checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return changes


def _read_changes(spark: SparkSession, changes: str, schema: StructType) -> DataFrame:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(changes).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _typed_track_versions_agg(stream: DataFrame, keys: list[str]) -> DataFrame:
    typed = type_tracks(flatten_tracks(stream))
    cols = typed.columns
    keyed = typed.withColumn("_stamp", parse_stamp("extraction_datetime"))
    return greatest_per_key(keyed, keys, ["_stamp", *[c for c in cols if c not in keys]],
                            method="aggregate")


def latest_tracks(spark: SparkSession, source: str, out_root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest record of every track (ties by the staging rule), maintained as a stream.

    An older record arriving late never replaces a newer one, because the
    state keeps the greatest (stamp, columns...) per id.
    """
    stream = read_record_stream(spark, source, TRACK_RECORDS, max_files_per_trigger)
    updates = _typed_track_versions_agg(stream, ["id"])
    changes = _run_to_change_log(updates, out_root, "latest_tracks")
    log = _read_changes(spark, changes, updates.schema)
    latest = greatest_per_key(log, ["id"], ["_stamp", *[c for c in log.columns if c not in ("id", "_stamp")]])
    return latest.select(F.col("id").alias("track_id"), F.col("name").alias("track_name"), "album_id",
                         F.col("popularity").cast("bigint"), F.col("_stamp").alias("stamp"))


def track_history_stream(spark: SparkSession, source: str, out_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Track and artist version history from a stream of track records.

    The stream keeps one version per (track, stamp) by the staging tie rule;
    the history is derived from those versions, so late records that fall
    between existing versions are placed by stamp.
    """
    stream = read_record_stream(spark, source, TRACK_RECORDS, max_files_per_trigger)
    updates = _typed_track_versions_agg(stream, ["id", "_stamp"])
    changes = _run_to_change_log(updates, out_root, "track_versions")
    log = _read_changes(spark, changes, updates.schema)
    versions = greatest_per_key(log, ["id", "_stamp"],
                                [c for c in log.columns if c not in ("id", "_stamp")])
    return track_history(versions)


def new_artists(spark: SparkSession, source: str, out_root: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Each artist once, with its earliest stamp and the greatest name of that stamp."""
    stream = read_record_stream(spark, source, ARTIST_RECORDS, max_files_per_trigger)
    ts = parse_stamp("extraction_datetime")
    # Greatest (-stamp, name): the earliest stamp, then the greatest name.
    neg = -F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)
    updates = stream.groupBy("id").agg(F.max(F.struct(neg.alias("neg_us"), F.col("name"),
                                                      ts.alias("first_seen"))).alias("best"))
    changes = _run_to_change_log(updates, out_root, "new_artists")
    log = _read_changes(spark, changes, updates.schema)
    best = log.groupBy("id").agg(F.max("best").alias("best"))
    return best.select("id", F.col("best.first_seen").alias("first_seen"), F.col("best.name").alias("name"))


def daily_track_counts(spark: SparkSession, source: str, out_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Track records and distinct tracks per calendar day of the stamp."""
    stream = read_record_stream(spark, source, TRACK_RECORDS, max_files_per_trigger)
    day = F.to_date(parse_stamp("extraction_datetime")).alias("day")
    updates = stream.groupBy(day, "id").agg(F.count(F.lit(1)).alias("rows"))
    changes = _run_to_change_log(updates, out_root, "daily_tracks")
    log = _read_changes(spark, changes, updates.schema)
    per_track = log.groupBy("day", "id").agg(F.max("rows").alias("rows"))
    return per_track.groupBy("day").agg(F.sum("rows").cast("bigint").alias("track_rows"),
                                        F.count(F.lit(1)).alias("distinct_tracks"))


# Reference SQL (DuckDB): the streams' final results equal these batch queries.
def _stream_sql():
    from cadence.plans.history import HISTORY_SQL
    from cadence.plans.staging import with_staging_sql
    return {
        "stream_latest_tracks": with_staging_sql("""
SELECT id AS track_id, name AS track_name, album_id, CAST(popularity AS BIGINT) AS popularity,
       CAST(extraction_datetime AS TIMESTAMP) AS stamp FROM staging_tracks"""),
        "stream_track_history": HISTORY_SQL["track_history"],
        "stream_new_artists": """
WITH a AS (SELECT id, name, CAST(extraction_datetime AS TIMESTAMP) AS ts FROM artist_records),
f AS (SELECT id, min(ts) AS first_seen FROM a GROUP BY id)
SELECT f.id, f.first_seen, max(a.name) AS name
FROM f JOIN a ON a.id = f.id AND a.ts = f.first_seen GROUP BY f.id, f.first_seen""",
        "stream_daily_track_counts": """
SELECT CAST(CAST(extraction_datetime AS TIMESTAMP) AS DATE) AS day, count(*) AS track_rows,
       count(DISTINCT id) AS distinct_tracks
FROM track_records GROUP BY 1""",
    }


STREAM_SQL = _stream_sql()
