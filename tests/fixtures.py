"""Small hand-made catalogue: three runs of invented artists, albums and tracks.

All names and ids are made up for the tests. T1..T3 are consecutive days.
"""

from cadence.schemas import ALBUM_RECORDS, ARTIST_RECORDS, TRACK_RECORDS

T1, T2, T3 = ("2025-01-01T08:00:00.000001", "2025-01-02T08:00:00.000001",
              "2025-01-03T08:00:00.000001")


def meta(stamp):
    return (stamp, "test-source", None, "1.0", "UTC")


def artists(stamp=T1):
    return [
        ("a1", "Ada", ["pop", "sierreño"], 90, *meta(stamp)),
        ("a2", "Bo", [], 81, *meta(stamp)),
        ("a3", "Cy, Jr.", ["pop"], 85, *meta(stamp)),
    ]


def albums(stamp=T1):
    return [
        ("b1", "First", "2020", 2, 70, [("a1", "Ada")], [("t1", "One"), ("t2", "Two")], *meta(stamp)),
        ("b2", "Second", "2020-12", 1, 60, [("a3", "Cy, Jr."), ("a2", "Bo")], [("t3", "Three")],
         *meta(stamp)),
        ("b3", "Third", "2021-01-03", 4, 50, [], None, *meta(stamp)),
    ]


def track(tid, name, credits, album, dur, explicit, pop, stamp):
    return (tid, name, credits, album, dur, explicit, pop, *meta(stamp))


def tracks_batch1():
    return [
        track("t1", "One", [("a1", "Ada")], ("b1", "First"), 1000, False, 50, T1),
        track("t2", "Two", [("a1", "Ada"), ("a9", "Guest")], ("b1", "First"), 2000, True, 40, T1),
        track("t3", "Three", [("a3", "Cy, Jr."), ("a2", "Bo")], ("b2", "Second"), 3000, False, 30, T1),
        track("t4", "Four", [], None, 4000, False, 20, T1),
    ]


def tracks_batch2():
    t5 = track("t5", "Five", [("a2", "Bo")], ("b2", "Second"), 5000, False, 10, T2)
    return [
        track("t1", "One", [("a1", "Ada")], ("b1", "First"), 1000, False, 55, T2),
        track("t3", "Three", [("a3", "Cy, Jr."), ("a2", "Bo")], ("b2", "Second"), 3000, False, 30, T2),
        t5, t5,
        track("t6", "Six", [("a1", "Ada")], ("b1", "First"), 6000, False, 5, T1),
    ]


def tracks_batch3():
    return [track("t1", "One", [("a1", "Ada")], ("b1", "First"), 1000, False, 50, T3)]


def records(spark, artist_rows, album_rows, track_rows):
    return {
        "artists": spark.createDataFrame(artist_rows, ARTIST_RECORDS),
        "albums": spark.createDataFrame(album_rows, ALBUM_RECORDS),
        "tracks": spark.createDataFrame(track_rows, TRACK_RECORDS),
    }
