"""Parquet inputs read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.schemas import SCHEMAS


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; known inputs use their declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class LazyTables(dict):
    """Name -> DataFrame, each table opened on first use only."""

    def __init__(self, spark: SparkSession, base_dir: str, names: dict[str, str]):
        super().__init__()
        self._spark, self._base, self._names = spark, base_dir, names

    def __missing__(self, key: str) -> DataFrame:
        df = read_input(self._spark, self._base, self._names[key])
        self[key] = df
        return df

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def keys(self):
        return list(self._names)

    def values(self):
        return [self[k] for k in self._names]

    def items(self):
        return [(k, self[k]) for k in self._names]


def read_records(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three extraction-record tables keyed by entity (opened on first use)."""
    return LazyTables(spark, base_dir, {"artists": "artist_records", "albums": "album_records",
                                        "tracks": "track_records"})


def read_payloads(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five landed crawl-payload tables (opened on first use)."""
    names = ["search_results", "artist_payloads", "album_lists", "album_payloads", "track_payloads"]
    return LazyTables(spark, base_dir, {n: n for n in names})
