"""Declared schemas of the inputs and raw tables.

Readers always pass these instead of inferring, so a drifted input fails
loudly and JSON/Parquet scans prune nested columns.
"""

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
BOOL = T.BooleanType()

CREDIT = T.StructType([T.StructField("id", STRING), T.StructField("name", STRING)])
CREDITS = T.ArrayType(CREDIT)

# The five run-metadata fields every extracted record carries.
META_FIELDS = ["extraction_datetime", "source", "extractor", "data_version", "timezone"]
META = [T.StructField(name, STRING) for name in META_FIELDS]

ARTIST_RECORDS = T.StructType([
    T.StructField("id", STRING),
    T.StructField("name", STRING),
    T.StructField("genres", T.ArrayType(STRING)),
    T.StructField("popularity", LONG),
    *META,
])

ALBUM_RECORDS = T.StructType([
    T.StructField("id", STRING),
    T.StructField("name", STRING),
    T.StructField("release_date", STRING),
    T.StructField("total_tracks", LONG),
    T.StructField("popularity", LONG),
    T.StructField("artists", CREDITS),
    T.StructField("tracks", CREDITS),
    *META,
])

TRACK_RECORDS = T.StructType([
    T.StructField("id", STRING),
    T.StructField("name", STRING),
    T.StructField("artist", CREDITS),
    T.StructField("album", CREDIT),
    T.StructField("duration_ms", LONG),
    T.StructField("explicit", BOOL),
    T.StructField("popularity", LONG),
    *META,
])

SEARCH_RESULTS = T.StructType([
    T.StructField("term", STRING),
    T.StructField("term_rank", T.IntegerType()),
    T.StructField("artists", T.StructType([
        T.StructField("items", T.ArrayType(T.StructType([
            T.StructField("id", STRING), T.StructField("popularity", LONG)])))])),
])

ARTIST_PAYLOADS = T.StructType([
    T.StructField("id", STRING),
    T.StructField("name", STRING),
    T.StructField("genres", T.ArrayType(STRING)),
    T.StructField("popularity", LONG),
])

ALBUM_LISTS = T.StructType([
    T.StructField("artist_id", STRING),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", STRING), T.StructField("album_group", STRING)]))),
])

ALBUM_PAYLOADS = T.StructType([
    T.StructField("id", STRING),
    T.StructField("name", STRING),
    T.StructField("release_date", STRING),
    T.StructField("total_tracks", LONG),
    T.StructField("popularity", LONG),
    T.StructField("artists", CREDITS),
    T.StructField("tracks", T.StructType([
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", STRING)])))])),
])

TRACK_PAYLOADS = T.StructType([
    T.StructField("id", STRING),
    T.StructField("name", STRING),
    T.StructField("artists", CREDITS),
    T.StructField("duration_ms", LONG),
    T.StructField("explicit", BOOL),
    T.StructField("popularity", LONG),
])

SCHEMAS = {
    "artist_records": ARTIST_RECORDS,
    "album_records": ALBUM_RECORDS,
    "track_records": TRACK_RECORDS,
    "search_results": SEARCH_RESULTS,
    "artist_payloads": ARTIST_PAYLOADS,
    "album_lists": ALBUM_LISTS,
    "album_payloads": ALBUM_PAYLOADS,
    "track_payloads": TRACK_PAYLOADS,
}

# Fields a record may lack; every other column is mandatory for the load.
OPTIONAL_FIELDS = {
    "artists": ["genres", "extractor"],
    "albums": ["artists", "tracks", "extractor"],
    "tracks": ["artist", "album", "extractor"],
}
