"""Extraction stamps: naive local ISO-8601 text compared as zone-less times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_stamp(text: Column | str) -> Column:
    """Read an ``extraction_datetime`` text as ``timestamp_ntz``.

    Stamps with and without a fraction then compare as times, not as text.
    Under ANSI mode an unreadable stamp fails the job.
    """
    c = F.col(text) if isinstance(text, str) else text
    return c.cast("timestamp_ntz")


def split_timestamp(text: Column | str, alias: str) -> list[Column]:
    """Year, month, day of month (as ints) and ``HH:mm:ss`` text of a stamp.

    Every part is read from the zone-less value itself, so the session time
    zone (and its daylight-saving gaps) never shifts the wall-clock time.
    """
    ts = parse_stamp(text)
    return [
        F.year(ts).alias(f"{alias}_year"),
        F.month(ts).alias(f"{alias}_month"),
        F.dayofmonth(ts).alias(f"{alias}_date"),
        F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)).alias(f"{alias}_time"),
    ]
