"""Checks and audits of the records and the staged tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import normalize_partial_date, parse_date_strict
from cadence.functions.timestamps import parse_stamp
from cadence.operators.merge import FLOOR_STAMP
from cadence.operators.relational import anti_join, splittable_join, union_distinct, zip_by_position
from cadence.plans.roster import credit_names

RECORD_TABLES = ["artist_records", "album_records", "track_records"]


def credit_pairs(staging_albums: DataFrame, staging_tracks: DataFrame) -> DataFrame:
    """Credited name i paired with credited id i (both trimmed); extra names get a null id."""
    def one(df, entity):
        return zip_by_position(df, "artists_array", "artists_ids_array", ["id"]) \
            .select(F.lit(entity).alias("entity"), "id", "position", "artist_name", "artist_id")
    return one(staging_albums, "albums").unionByName(one(staging_tracks, "tracks"))


def credit_only_artists(staging_artists: DataFrame, staging_albums: DataFrame,
                        staging_tracks: DataFrame) -> DataFrame:
    """Credited names (trimmed) matching no staged trimmed name, with their credit counts."""
    staged = staging_artists.select(F.trim("name").alias("name"))
    counts = credit_names(staging_albums, staging_tracks).groupBy("name").agg(
        F.count(F.lit(1)).alias("credits"))
    return anti_join(counts, staged, "name")


def credit_id_repair(names: DataFrame, records: dict[str, DataFrame], staging_artists: DataFrame) -> DataFrame:
    """The artist ids credited under each of ``names`` (column ``name``), so that a roster can keep them.

    Ids come from the nested credits of all track and album records, which the
    text round trip has not cut yet. A name that nobody is credited under, such
    as a piece of a longer name, keeps one row without an id.
    """
    def credited(entity, column):
        return records[entity].select(F.lit(entity).alias("entity"), "id", F.explode(column).alias("credit"))

    credits = (credited("tracks", "artist").unionByName(credited("albums", "artists"))
               .select("entity", "id", F.trim("credit.name").alias("name"), F.col("credit.id").alias("artist_id"))
               .where(F.col("name").isNotNull() & F.col("artist_id").isNotNull()).distinct())

    def count(entity):
        return F.count(F.when(F.col("entity") == entity, 1)).alias(entity)

    names = names.select("name")
    ids = splittable_join(credits, names, "name").groupBy("name", "artist_id").agg(count("tracks"), count("albums"))
    candidates = ids.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"))
    staged = staging_artists.select(F.col("id").alias("artist_id"), F.lit(True).alias("staged"))
    found = ids.join(candidates, "name").join(staged, "artist_id", "left")
    return (names.join(found, "name", "left").fillna(0, ["tracks", "albums", "candidates"])
            .select("name", "artist_id", "tracks", "albums", "candidates",
                    F.coalesce("staged", F.lit(False)).alias("staged")))


WAREHOUSE_KEYS = [("all_artists_data", "artist_sk"), ("dim_albums", "album_id"), ("dim_artists", "artist_id"),
                  ("dim_track", "track_id"), ("dim_date", "date_id")]

# (table, column) and the table and column that must hold its values. The
# track bridge's artist_name column holds ids.
WAREHOUSE_LINKS = [(("track_fact", "album_id"), ("dim_albums", "album_id")),
                   (("track_fact", "artist_id"), ("dim_artists", "artist_id")),
                   (("bridge_album_artists", "artist_name"), ("all_artists_data", "name")),
                   (("bridge_tracks_artists", "artist_name"), ("dim_artists", "artist_id")),
                   (("dim_genre", "artist_id"), ("dim_artists", "artist_id"))]


def warehouse_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break each rule on the warehouse's keys and links, 0 where all is well.

    Equal values are counted before anything is joined, so a value on a large
    share of all rows is one row there.
    """
    def counted(table, column):
        return tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    def results(values, table, column, rules):
        failing = values.agg(*[rows_where(broken).alias(rule) for rule, broken in rules.items()])
        return failing.unpivot([], list(rules), "rule", "failing_rows").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rule", "failing_rows")

    known = F.col("value").isNotNull()
    tests = [results(counted(table, column), table, column,
                     {"not null": ~known, "unique": known & (F.col("rows") > 1)})
             for table, column in WAREHOUSE_KEYS]
    for (table, column), (target, key) in WAREHOUSE_LINKS:
        lost = anti_join(counted(table, column), tables[target].select(F.col(key).alias("value")), "value")
        tests.append(results(lost, table, column, {"relationship": known}))
    return reduce(DataFrame.unionByName, tests)


def homonym_artists(staging_artists: DataFrame, staging_albums: DataFrame,
                    staging_tracks: DataFrame) -> DataFrame:
    """Trimmed names standing for two or more distinct ids, and how many are staged."""
    staged = staging_artists.select(F.trim("name").alias("name"), F.col("id").alias("artist_id"))
    credited = (credit_pairs(staging_albums, staging_tracks)
                .where(F.col("artist_id").isNotNull())
                .select(F.col("artist_name").alias("name"), "artist_id"))
    named = union_distinct(staged, credited)
    staged_ids = staging_artists.select(F.col("id").alias("artist_id"), F.lit(1).alias("_staged")).distinct()
    return (named.join(staged_ids, "artist_id", "left")
            .groupBy("name").agg(F.count(F.lit(1)).alias("ids"),
                                 F.count("_staged").alias("staged_ids"))
            .where(F.col("ids") >= 2))


def orphan_tracks(staging_tracks: DataFrame, staging_albums: DataFrame) -> DataFrame:
    """Staged tracks whose album is null ('no album') or not staged ('unknown album')."""
    no_album = staging_tracks.where(F.col("album_id").isNull()).select(
        F.col("id").alias("track_id"), "album_id", F.lit("no album").alias("reason"))
    unknown = (staging_tracks.where(F.col("album_id").isNotNull())
               .join(staging_albums.select(F.col("id").alias("album_id")), "album_id", "left_anti")
               .select(F.col("id").alias("track_id"), "album_id", F.lit("unknown album").alias("reason")))
    return no_album.unionByName(unknown)


def name_split_mismatch(staging_albums: DataFrame, staging_tracks: DataFrame) -> DataFrame:
    """Staged rows whose credit name and id lists differ in length after the text round trip."""
    def one(df, entity):
        return (df.select(F.lit(entity).alias("entity"), "id",
                          F.size("artists_array").alias("names"), F.size("artists_ids_array").alias("ids"))
                .where(F.col("names") != F.col("ids")))
    return one(staging_albums, "albums").unionByName(one(staging_tracks, "tracks"))


def album_track_gaps(staging_albums: DataFrame) -> DataFrame:
    """Staged albums whose declared track count differs from the listed tracks."""
    listed = F.coalesce(F.size("tracks_ids_array"), F.lit(0)).cast("int")
    return (staging_albums.select(F.col("id").alias("album_id"), "total_tracks",
                                  listed.alias("listed_tracks"))
            .where(F.col("total_tracks") != F.col("listed_tracks")))


def album_release_counts(staging_albums: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Staged albums released per (year, month) of the calendar, 0 when none."""
    released = (staging_albums.where(F.col("release_date").isNotNull())
                .select(parse_date_strict(normalize_partial_date("release_date")).alias("d"))
                .groupBy(F.year("d").alias("year"), F.month("d").alias("month"))
                .agg(F.count(F.lit(1)).alias("albums")))
    months = dim_date.select("year", "month").distinct()
    return (months.join(released, ["year", "month"], "left")
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.coalesce("albums", F.lit(0)).alias("albums")))


def high_water_marks(records: dict[str, DataFrame]) -> DataFrame:
    """Each record table's latest stamp (as a time), or the floor when it has none."""
    out = None
    for entity, table in zip(["artists", "albums", "tracks"], RECORD_TABLES):
        part = records[entity].agg(
            F.coalesce(F.max(parse_stamp("extraction_datetime")),
                       F.lit(FLOOR_STAMP).cast("timestamp_ntz")).alias("high_water_mark")) \
            .select(F.lit(table).alias("table_name"), "high_water_mark")
        out = part if out is None else out.unionByName(part)
    return out


def record_key_check(records: dict[str, DataFrame]) -> DataFrame:
    """Keys (id, stamp text) that are null or delivered more than once in a table.

    ``differing`` compares the least and greatest full row of the key, which
    aggregates map-side instead of gathering the copies.
    """
    out = None
    for entity, table in zip(["artists", "albums", "tracks"], RECORD_TABLES):
        df = records[entity]
        row = F.struct(*[F.col(c) for c in df.columns])
        part = (df.groupBy("id", "extraction_datetime")
                .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
                .where(F.col("id").isNull() | (F.col("copies") > 1))
                .select(F.lit(table).alias("table_name"), "id", "extraction_datetime", "copies",
                        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing")))
        out = part if out is None else out.unionByName(part)
    return out


def run_summary(records: dict[str, DataFrame]) -> DataFrame:
    """Per stamp text: artist, album and track rows, and distinct tracks (0 when none)."""
    key = "extraction_datetime"
    a = records["artists"].groupBy(key).agg(F.count(F.lit(1)).alias("artist_rows"))
    b = records["albums"].groupBy(key).agg(F.count(F.lit(1)).alias("album_rows"))
    t = records["tracks"].groupBy(key).agg(F.count(F.lit(1)).alias("track_rows"),
                                           F.countDistinct("id").alias("distinct_tracks"))
    joined = a.join(b, key, "full").join(t, key, "full")
    return joined.select(key, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                ["artist_rows", "album_rows", "track_rows", "distinct_tracks"]])


def artist_first_last_seen(artist_records: DataFrame) -> DataFrame:
    """Per artist id: first and last stamp, distinct stamps and popularity range."""
    ts = parse_stamp("extraction_datetime")
    return artist_records.groupBy("id").agg(
        F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
        F.countDistinct(ts).alias("runs"),
        F.min("popularity").alias("min_popularity"), F.max("popularity").alias("max_popularity"))


# Reference SQL (DuckDB) over the record tables.
QUALITY_SQL_CTES = """
credit_pairs AS (
  SELECT entity, id, CAST(pos AS INTEGER) AS position, trim(names[pos]) AS artist_name,
         trim(ids[pos]) AS artist_id
  FROM (SELECT 'albums' AS entity, id, artists_array AS names, artists_ids_array AS ids,
               unnest(range(1, len(artists_array) + 1)) AS pos FROM staging_albums
        UNION ALL
        SELECT 'tracks', id, artists_array, artists_ids_array,
               unnest(range(1, len(artists_array) + 1)) FROM staging_tracks)),
credit_names AS (
  SELECT trim(unnest(artists_array)) AS name FROM staging_albums
  UNION ALL SELECT trim(unnest(artists_array)) FROM staging_tracks),
nested_credits AS (
  SELECT trim(c.name) AS name, c.id AS artist_id, track, album
  FROM (SELECT unnest(artist) AS c, id AS track, NULL AS album FROM track_records
        UNION ALL SELECT unnest(artists), NULL, id FROM album_records)
  WHERE c.id IS NOT NULL AND c.name IS NOT NULL)"""


def _key_check_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, id, extraction_datetime, count(*) AS copies,
       count(DISTINCT r) > 1 AS differing
FROM {table} r GROUP BY id, extraction_datetime
HAVING id IS NULL OR count(*) > 1"""


def _quality_sql():
    from cadence.plans.dims import DIM_DATE_SQL, GENRE_PAIRS_SQL_CTE
    from cadence.plans.facts import FACT_SQL_CTES
    from cadence.plans.staging import with_staging_sql

    def q(select):
        return with_staging_sql(select, f"{QUALITY_SQL_CTES}, {GENRE_PAIRS_SQL_CTE}, {FACT_SQL_CTES}")

    calendar = DIM_DATE_SQL.replace("ORDER BY date", "")
    return {
        "credit_pairs": q("SELECT * FROM credit_pairs"),
        "credit_only_artists": q("""
SELECT name, count(*) AS credits FROM credit_names c
WHERE NOT EXISTS (SELECT 1 FROM staging_artists s WHERE trim(s.name) = c.name)
GROUP BY name"""),
        "credit_id_repair": q("""
SELECT o.name, c.artist_id, count(DISTINCT c.track) AS tracks, count(DISTINCT c.album) AS albums,
       (SELECT count(DISTINCT artist_id) FROM nested_credits d WHERE d.name = o.name) AS candidates,
       coalesce(c.artist_id IN (SELECT id FROM staging_artists), false) AS staged
FROM (SELECT DISTINCT name FROM credit_names n
      WHERE NOT EXISTS (SELECT 1 FROM staging_artists s WHERE trim(s.name) = n.name)) o
LEFT JOIN nested_credits c ON c.name = o.name GROUP BY o.name, c.artist_id"""),
        "warehouse_tests": q("""
SELECT * FROM (VALUES ('all_artists_data', 'artist_sk'), ('dim_albums', 'album_id'), ('dim_artists', 'artist_id'),
                      ('dim_track', 'track_id'), ('dim_date', 'date_id')) k(table_name, column_name)
CROSS JOIN (VALUES ('not null', 0), ('unique', 0)) r(rule, failing_rows)
UNION ALL
SELECT table_name, column_name, 'relationship', count(*) FILTER (WHERE lost) FROM (
  SELECT 'track_fact' AS table_name, 'album_id' AS column_name,
         album_id IS NOT NULL AND album_id NOT IN (SELECT id FROM staging_albums) AS lost FROM track_fact
  UNION ALL
  SELECT 'track_fact', 'artist_id',
         artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM staging_artists) FROM track_fact
  UNION ALL
  SELECT 'bridge_album_artists', 'artist_name', name IS NOT NULL AND name <> trim(name)
         AND name NOT IN (SELECT trim(name) FROM staging_artists)
  FROM (SELECT unnest(artists_array) AS name FROM staging_albums)
  UNION ALL
  SELECT 'bridge_tracks_artists', 'artist_name', id NOT IN (SELECT id FROM staging_artists)
  FROM (SELECT unnest(artists_ids_array) AS id FROM staging_tracks)
  UNION ALL
  SELECT 'dim_genre', 'artist_id', false FROM genre_pairs)
GROUP BY table_name, column_name"""),
        "homonym_artists": q("""
SELECT name, count(DISTINCT artist_id) AS ids,
       count(DISTINCT artist_id) FILTER (WHERE artist_id IN (SELECT id FROM staging_artists)) AS staged_ids
FROM (SELECT trim(name) AS name, id AS artist_id FROM staging_artists
      UNION SELECT artist_name, artist_id FROM credit_pairs WHERE artist_id IS NOT NULL)
GROUP BY name HAVING count(DISTINCT artist_id) >= 2"""),
        "orphan_tracks": q("""
SELECT id AS track_id, album_id,
       CASE WHEN album_id IS NULL THEN 'no album' ELSE 'unknown album' END AS reason
FROM staging_tracks t
WHERE album_id IS NULL OR NOT EXISTS (SELECT 1 FROM staging_albums a WHERE a.id = t.album_id)"""),
        "name_split_mismatch": q("""
SELECT * FROM (
  SELECT 'albums' AS entity, id, CAST(len(artists_array) AS INTEGER) AS names,
         CAST(len(artists_ids_array) AS INTEGER) AS ids FROM staging_albums
  UNION ALL
  SELECT 'tracks', id, CAST(len(artists_array) AS INTEGER), CAST(len(artists_ids_array) AS INTEGER)
  FROM staging_tracks) WHERE names <> ids"""),
        "album_track_gaps": q("""
SELECT id AS album_id, total_tracks, CAST(coalesce(len(tracks_ids_array), 0) AS INTEGER) AS listed_tracks
FROM staging_albums WHERE total_tracks <> coalesce(len(tracks_ids_array), 0)"""),
        "album_release_counts": f"""
WITH cal AS ({calendar}),
rel AS ({with_staging_sql('''
  SELECT CAST(CASE WHEN length(release_date) = 4 THEN release_date || '-01-01'
                   WHEN length(release_date) = 7 THEN release_date || '-01'
                   ELSE release_date END AS DATE) AS d
  FROM staging_albums WHERE release_date IS NOT NULL''')})
SELECT m.year, m.month, count(r.d) AS albums
FROM (SELECT DISTINCT year, month FROM cal) m
LEFT JOIN rel r ON year(r.d) = m.year AND month(r.d) = m.month
GROUP BY m.year, m.month""",
        "high_water_marks": " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, coalesce(max(CAST(extraction_datetime AS TIMESTAMP)), "
            f"TIMESTAMP '1900-01-01 00:00:00') AS high_water_mark FROM {t}" for t in RECORD_TABLES),
        "record_key_check": " UNION ALL ".join(_key_check_sql(t) for t in RECORD_TABLES),
        "run_summary": """
WITH s AS (SELECT extraction_datetime FROM artist_records UNION SELECT extraction_datetime FROM album_records
           UNION SELECT extraction_datetime FROM track_records)
SELECT s.extraction_datetime,
       (SELECT count(*) FROM artist_records a WHERE a.extraction_datetime = s.extraction_datetime) AS artist_rows,
       (SELECT count(*) FROM album_records a WHERE a.extraction_datetime = s.extraction_datetime) AS album_rows,
       (SELECT count(*) FROM track_records a WHERE a.extraction_datetime = s.extraction_datetime) AS track_rows,
       (SELECT count(DISTINCT id) FROM track_records a WHERE a.extraction_datetime = s.extraction_datetime)
         AS distinct_tracks
FROM s""",
        "artist_first_last_seen": """
SELECT id, min(CAST(extraction_datetime AS TIMESTAMP)) AS first_seen,
       max(CAST(extraction_datetime AS TIMESTAMP)) AS last_seen,
       count(DISTINCT CAST(extraction_datetime AS TIMESTAMP)) AS runs,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM artist_records GROUP BY id""",
    }


QUALITY_SQL = _quality_sql()
