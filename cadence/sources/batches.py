"""Stored tables that grow by batches and lie by their key.

Each batch has a partition of its own, in the same buckets as all others. So
neither finding the latest rows of every key nor joining tables that lie by the
same key shuffles what is stored; only new rows move, once, to their bucket.

Nothing is overwritten: readers name the batches that count, and one left by a
job that stopped is never named.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.sources.catalog import COMPRESSION, ensure_namespace
from cadence.sources.state import STATE_NAMESPACE

BATCH = "_batch"


class BatchTable:
    """A table below ``root`` with the columns of ``schema`` (DDL), kept by ``key`` in a number of ``buckets``.

    ``stored`` tells that it has batches already.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str, key: str, buckets: int,
                 stored: bool = False):
        self.spark, self.key, self.buckets = spark, key, buckets
        path = f"{root}/{name}-{buckets}"
        self.table = f"`{STATE_NAMESPACE}`.`{name}_{hashlib.sha1(path.encode()).hexdigest()[:16]}`"
        if not spark.catalog.tableExists(self.table.replace("`", "")):
            ensure_namespace(spark, STATE_NAMESPACE)
            spark.sql(f"CREATE TABLE {self.table} ({schema}, {BATCH} string) USING parquet "
                      f"OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({BATCH}) "
                      f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
        if stored and spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true":
            # The catalog lists the partitions; another application may have added some.
            spark.catalog.recoverPartitions(self.table)
        self.columns = spark.table(self.table).columns

    def align(self, rows: DataFrame) -> DataFrame:
        """``rows`` partitioned as the table is."""
        return rows.repartition(self.buckets, self.key)

    def add(self, rows: DataFrame) -> None:
        """Store rows, which name their batch; they should be partitioned by the key already."""
        rows.select(*self.columns).write.insertInto(self.table)

    def read(self, batches: list[str]) -> DataFrame:
        return self.spark.table(self.table).where(F.col(BATCH).isin(batches))

    def latest(self, batches: list[str], *more_keys: str) -> DataFrame:
        """Of every key, the rows of the last batch that has it."""
        last = F.max(BATCH).over(Window.partitionBy(self.key, *more_keys))
        return self.read(batches).withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).drop("_last")
