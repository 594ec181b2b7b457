"""Nested JSON inputs and outputs.

Two layouts exist: one (indented) JSON array per file, as the extraction job
leaves it, and one object per line, as Spark writes it. The reader must be
told which: parsing lines as whole-file documents would silently keep only
the first object of each file. A declared schema and ``FAILFAST`` make
malformed input fail the read instead of yielding null rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadence.sources.json_arrays import read_json_array

LAYOUTS = ("array", "lines")


def _reader(spark: SparkSession, layout: str):
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    return spark.read.option("multiLine", layout == "array").option("mode", "FAILFAST")


def read_json(spark: SparkSession, path: str, schema: StructType, layout: str = "lines") -> DataFrame:
    """Read JSON with a declared schema; any malformed file fails the job.

    Absent keys read as null; nesting and element order are kept.
    """
    if layout == "array":
        return read_json_array(spark, path, schema)
    return _reader(spark, layout).schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Read JSON letting the reader infer column names and types (exploration only)."""
    return _reader(spark, layout).json(path)


def write_json(df: DataFrame, path: str) -> str:
    """Replace the JSON output at ``path`` (one object per line, nesting and order kept)."""
    df.write.mode("overwrite").json(path)
    return path
