"""Intermediate tables in the shared folder, so that each is worked out once and outlives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.session import scratch_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet below ``spark.checkpoint.dir`` and read them back."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
