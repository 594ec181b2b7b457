"""One large JSON array read by many tasks.

A file is cut after closing braces, wherever its blocks end, so a task does not
know at first whether its block starts inside a string or how deep in brackets. It
sums up the block for both cases; running totals over the blocks of a file, one
row each, then tell every task where it starts. Records are parsed where they
lie, only those that cross a block's edge are put together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.session import ship_package

#: A backslash only stands in strings, so an escaped quote is none whether or not a string is known to be open.
ESCAPED = re.compile(r"\\.?", re.DOTALL)
#: What stands before a record and after the last one, by the depth there: 0 at the file's start, 1 within the array.
BEFORE_RECORD = (re.compile(r"[ \t\r\n]*\[[ \t\r\n]*(?=\{)"), re.compile(r"[ \t\r\n]*,[ \t\r\n]*(?=\{)"))
END_OF_ARRAY = (re.compile(r"[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*"), re.compile(r"[ \t\r\n]*\][ \t\r\n]*"))


def scan(piece: str, inside: bool) -> tuple[bool, int]:
    """Whether a piece that ended at a brace ends inside a string, and how much deeper in brackets it ends.

    ``inside`` tells whether it starts inside a string. The brace itself is not part of the piece.
    """
    if "\\" in piece:
        piece = ESCAPED.sub("", piece)
    parts = piece.split('"')
    outside = "".join(parts[inside::2])
    inside ^= len(parts) % 2 == 0
    return inside, outside.count("{") + outside.count("[") - outside.count("]") - (not inside)


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[tuple]]]:
    """The rows of a task by (file, block), in the order of the file."""
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in batch.schema.names))
    return groupby(rows(), key=lambda row: row[:2])


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, for a start outside and inside a string: how it ends and how much deeper."""
    for (file, block), rows in by_block(batches):
        ends = [[False, 0], [True, 0]]
        for *_, piece in rows:
            for end in ends:
                end[0], deeper = scan(piece, end[0])
                end[1] += deeper
        (inside_0, deeper_0), (inside_1, deeper_1) = ends
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "inside_0": inside_0, "deeper_0": deeper_0,
                                           "inside_1": inside_1, "deeper_1": deeper_1}])


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each block as text, or their part here, with whether they start and end here.

    Fails where anything but an array of objects shows.
    """
    for (file, block), rows in by_block(batches):
        texts: list[tuple[str, bool, bool]] = []
        parts: list[str] = []
        depth, starts, closed, last_block = None, False, False, False
        for _, _, at_depth, at_inside, last_block, piece in rows:
            if depth is None:
                depth, inside = at_depth, at_inside
            if depth < 2:
                before = None if closed or depth < 0 else BEFORE_RECORD[depth].match(piece)
                if before is None:
                    closed = not closed and depth >= 0 and bool(END_OF_ARRAY[depth].fullmatch(piece))
                    if closed:
                        continue
                    raise ValueError(f"MALFORMED array of JSON objects in {file}, near {piece[:40]!r}")
                starts = True
                inside, deeper = scan(piece, False)
                piece = piece[before.end():]
            else:
                inside, deeper = scan(piece, inside)
            depth += deeper
            parts.append(piece + "}")
            if depth < 2:
                texts.append(("".join(parts), starts, True))
                parts = []
        if last_block and not closed:
            raise ValueError(f"MALFORMED array of JSON objects in {file}: it does not end")
        if parts:
            texts.append(("".join(parts), starts, False))
        for at in range(0, len(texts), 1000):
            text, start, end = zip(*texts[at:at + 1000])
            yield pa.RecordBatch.from_pydict({"file": [file] * len(text), "block": [block] * len(text),
                                              "text": text, "starts": start, "ends": end})


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The objects of JSON array files (UTF-8) with a declared schema; any malformed file fails the job.

    Large files are read by several tasks each. Absent keys read as null. A file
    without any text holds no records.
    """
    ship_package(spark)
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    ends = pieces.mapInArrow(summaries, "file string, block long, inside_0 boolean, deeper_0 long, inside_1 boolean, deeper_1 long")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # A block turns the state inside a string around or not, whatever it is; its depth depends on the state.
    inside = F.coalesce(F.sum(F.col("inside_0").cast("int")).over(before), F.lit(0)) % 2 == 1
    starts = (ends.withColumn("inside", inside)
              .withColumn("depth", F.coalesce(F.sum(F.when(F.col("inside"), F.col("deeper_1")).otherwise(F.col("deeper_0"))).over(before), F.lit(0)))
              .withColumn("last", F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull())
              .select("file", "block", "depth", "inside", "last"))
    # One row per block of a file; the broadcast join also leaves the pieces in order.
    placed = pieces.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "depth", "inside", "last", "value")
    found = placed.mapInArrow(records, "file string, block long, text string, starts boolean, ends boolean")

    parts = found.where("not (starts and ends)").withColumn(
        "number", F.sum(F.col("starts").cast("int")).over(Window.partitionBy("file").orderBy("block", "starts")))
    joined = parts.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "starts", "text"))).alias("parts"))
    texts = found.where("starts and ends").select("text").union(
        joined.select(F.array_join(F.transform("parts", lambda part: part.text), "")))
    return texts.select(F.from_json("text", schema, {"mode": "FAILFAST"}).alias("record")).select("record.*")
