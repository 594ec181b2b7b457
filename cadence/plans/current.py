"""The track fact kept equal to a full build, run after run.

A new value of an album, artist or genre reaches every track that shows it, also
tracks that the run did not deliver. Each run finds those tracks, works out
their rows anew and stores the ones that differ; all other rows stay as they are.

Tracks and fact rows are stored by track, albums and the tracks on them by
album. So a run moves only the ids of reached tracks to their albums and
the albums' attributes back; stored rows are never shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.dedup import greatest_per_key
from cadence.plans.dims import genre_pairs
from cadence.plans.facts import FACT_COLUMNS, credit_rows
from cadence.plans.incremental import run_stamps
from cadence.plans.load import flatten_albums, flatten_artists, flatten_tracks
from cadence.plans.staging import STAMP, STAMP_PARTS, type_albums, type_artists, type_tracks
from cadence.sources.batches import BATCH, BatchTable
from cadence.sources.state import BROADCAST_ROWS, MOST_BATCHES, RunState

FACT = "current_fact_rows"
#: Stored tables: columns and the key that they lie by.
TABLES = {
    "current_artists": ("id string, name string, genres_array array<string>", "id"),
    "current_albums": ("id string, name string, release_date string, total_tracks int, popularity int", "id"),
    "current_tracks": ("id string, name string, artists_ids_array array<string>, album_id string, duration_ms int, "
                       "explicit boolean, popularity int, extraction_datetime string, source string, timezone string", "id"),
    "current_album_tracks": ("album_id string, track_id string", "album_id"),
    FACT: ("track_id string, track_name string, album_id string, album_name string, album_release_date string, "
           "album_total_tracks int, album_popularity int, artist_id string, artist_name string, genre string, "
           "duration_ms int, explicit boolean, track_popularity int, extraction_datetime string, source string, "
           "timezone string, changed_at timestamp_ntz", "track_id"),
}
#: A bucket's rows are sorted in a task's memory.
ROWS_PER_BUCKET = 150_000


#: What the fact calls an album's columns.
ALBUM_COLUMNS = {"id": "album_id", "name": "album_name", "release_date": "album_release_date",
                 "total_tracks": "album_total_tracks", "popularity": "album_popularity"}


def changed_rows(rows: DataFrame, before: DataFrame) -> DataFrame:
    """The fact rows of every track whose rows, taken together, differ from those ``before``."""
    def by_track(fact: DataFrame, name: str) -> DataFrame:
        # A track has a row per credit and genre, so its group is small.
        return fact.groupBy("track_id").agg(F.sort_array(F.collect_list(F.struct(*FACT_COLUMNS))).alias(name))
    both = by_track(rows, "rows").join(by_track(before, "old"), "track_id", "left")
    return both.where(~F.col("rows").eqNullSafe(F.col("old"))).select(F.inline("rows")).select(*FACT_COLUMNS)


def newest(versions: DataFrame, batch: str) -> DataFrame:
    """The last version of every id; ``_changed`` where ``batch`` brought it and it differs from the one before."""
    shown = F.struct(*[c for c in versions.columns if c != BATCH])
    order = Window.partitionBy("id").orderBy(BATCH)
    return (versions.withColumns({"_next": F.lead(BATCH).over(order), "_old": F.lag(shown).over(order)})
            .where(F.col("_next").isNull())
            .withColumn("_changed", (F.col(BATCH) == batch) & ~shown.eqNullSafe(F.col("_old"))).drop("_next", "_old", BATCH))


class CurrentFact:
    """The stored tables of one state folder, and the batches of them that count."""

    def __init__(self, state: RunState, buckets: int, batches: list[str]):
        self.state, self.buckets, self.batches = state, buckets, list(batches)
        root = f"{state.root}/batches{state.generation and '-' + state.generation}"
        self.tables = {name: BatchTable(state.spark, root, name, schema, key,
                                        buckets if name != "current_artists" else -(-buckets // 16), stored=bool(batches))
                       for name, (schema, key) in TABLES.items()}

    def renewed(self, buckets: int, batch: str) -> "CurrentFact":
        """The same rows in other buckets, as a single batch."""
        new = CurrentFact(self.state, buckets, [])
        for name, table in self.tables.items():
            more = ["track_id"] if name == "current_album_tracks" else []
            rows = table.latest(self.batches, *more).withColumn(BATCH, F.lit(batch))
            new.tables[name].add(new.tables[name].align(rows))
        new.batches = [batch]
        return new

    def stage(self, records: dict[str, DataFrame], batch_of: Column) -> None:
        """Store the latest artists, albums and tracks of every run that ``batch_of`` names, each shuffled once."""
        typed = {"current_artists": type_artists(flatten_artists(records["artists"])),
                 "current_albums": type_albums(flatten_albums(records["albums"])),
                 "current_tracks": type_tracks(flatten_tracks(records["tracks"])).drop(*STAMP_PARTS)}
        for name, rows in typed.items():
            table = self.tables[name]
            rows = rows.withColumn(BATCH, batch_of).where(F.col(BATCH).isNotNull())
            if name != "current_tracks":
                # Ties go by the columns from left to right, so those after the stored ones decide nothing that is stored.
                rows = rows.select(*table.columns)
            order = [c for c in rows.columns if c not in ("id", BATCH)]
            table.add(greatest_per_key(table.align(rows), ["id", BATCH], order))

    def take_in(self, batch: str, stamp) -> None:
        """Bring the fact up to date with the staged ``batch``."""
        held, now = self.batches, [*self.batches, batch]
        fact, links = self.tables[FACT], self.tables["current_album_tracks"]
        artists = newest(self.tables["current_artists"].read(now), batch)
        albums = newest(self.tables["current_albums"].read(now), batch).withColumnsRenamed(ALBUM_COLUMNS)
        few_artists = artists.count() <= BROADCAST_ROWS

        def to_tasks(rows: DataFrame) -> DataFrame:
            return F.broadcast(rows) if few_artists else rows

        # Delivered tracks and those by changed artists ask for their albums; a changed album answers all its tracks.
        tracks = self.tables["current_tracks"].latest(now).withColumn("_asks", F.col(BATCH) == batch).drop(BATCH)
        if held:
            changed = artists.where("_changed").select(F.col("id").alias("artist_id"))
            reached = (tracks.select("id", F.explode("artists_ids_array").alias("artist_id"))
                       .join(to_tasks(changed), "artist_id", "left_semi").select("id").distinct())
            if not few_artists:
                reached = fact.align(reached.withColumnRenamed("id", "track_id")).withColumnRenamed("track_id", "id")
            tracks = (tracks.join(reached.withColumn("_reached", F.lit(True)), "id", "left")
                      .withColumn("_asks", F.col("_asks") | F.col("_reached").isNotNull()).drop("_reached"))
        links.add(links.align(tracks.where("_asks and album_id is not null")
                              .select("album_id", F.col("id").alias("track_id"), F.lit(batch).alias(BATCH))))
        answers = (links.latest(now, "track_id").join(albums, "album_id")
                   .where((F.col(BATCH) == batch) | F.col("_changed")).select("track_id", *ALBUM_COLUMNS.values()))
        answers = (fact.align(answers).groupBy("track_id")
                   .agg(F.collect_list(F.struct(*ALBUM_COLUMNS.values())).alias("_albums")))

        # A track that moved to another album may also get an answer of its former one.
        album = F.get(F.filter("_albums", lambda a: a["album_id"] == F.col("album_id")), F.lit(0))
        with_album = (tracks.withColumnsRenamed({"id": "track_id", "name": "track_name", "popularity": "track_popularity"})
                      .join(answers, "track_id", "left").withColumn("_album", album)
                      .where(F.col("_asks") | F.col("_album").isNotNull())
                      .withColumns({c: F.col("_album")[c] for c in ALBUM_COLUMNS.values() if c != "album_id"})
                      .drop("_albums", "_album", "_asks"))
        genres = genre_pairs(artists).groupBy("artist_id").agg(F.collect_list("genre").alias("genre"))
        named = artists.select(F.col("id").alias("artist_id"), F.trim("name").alias("artist_name")).join(genres, "artist_id", "left")
        rows = credit_rows(with_album, to_tasks(named))
        if not few_artists:
            rows = fact.align(rows)
        rows = rows.withColumn("genre", F.explode_outer("genre"))
        if held:
            rows = changed_rows(rows, fact.latest(held))
        fact.add(rows.withColumns({"changed_at": F.lit(str(stamp)).cast("timestamp_ntz"), BATCH: F.lit(batch)}))
        self.batches = now

    def rows(self) -> DataFrame:
        return self.tables[FACT].latest(self.batches).select(*FACT_COLUMNS, "changed_at")

    def parts(self, run_id: int) -> dict:
        """What the commit log keeps of these tables."""
        return {FACT: {"run": run_id, "buckets": self.buckets, "keys": ["track_id"], "files": self.batches, "rows": []}}


def current_track_fact(records: dict[str, DataFrame], state_root: str, full_refresh: bool = False) -> DataFrame:
    """Take in every run that the stored fact lacks; returns its rows with ``changed_at``.

    ``changed_at`` is the stamp of the last run that changed a track's rows. A
    job that stopped goes on after the last finished run; runs already taken in
    change nothing.
    """
    spark = records["tracks"].sparkSession
    size = {"input_rows": records["tracks"].count(), "rows_per_bucket": ROWS_PER_BUCKET}
    state = RunState(spark, state_root, refresh=full_refresh, **size)
    last = state.last()
    if last and FACT not in (last.tables or {}):   # stored in another layout, by an earlier release
        state = RunState(spark, state_root, refresh=True, **size)
        last = None
    held = last.tables[FACT] if last else None
    fact = CurrentFact(state, held.buckets if held else state.buckets, held.files if held else [])
    runs = [(stamp, texts) for stamp, texts in run_stamps(*records.values()) if last is None or stamp > last.stamp]
    if runs:
        # Batches sort by run; those of a job that stopped have another ending.
        first, ending = last.run_id if last else 0, uuid.uuid4().hex[:8]
        if held and (len(held.files) > MOST_BATCHES or held.buckets != state.buckets):
            fact = fact.renewed(state.buckets, f"{first:09d}-{ending}")
        batches = [f"{first + n:09d}-{ending}" for n in range(1, len(runs) + 1)]
        names = [F.lit(v) for batch, (_, texts) in zip(batches, runs) for text in texts for v in (text, batch)]
        fact.stage(records, F.create_map(*names)[F.col(STAMP)])
        for n, (batch, (stamp, _)) in enumerate(zip(batches, runs), first + 1):
            fact.take_in(batch, stamp)
            writer = state.begin(n)
            writer.tables = fact.parts(n)
            writer.commit(stamp)
    state.publish()
    return fact.rows()
