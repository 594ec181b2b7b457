"""Validity intervals and type-2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_validity(df: DataFrame, keys: Sequence[str], order_col: str,
                 valid_from: str = "valid_from", valid_to: str = "valid_to",
                 current: str = "is_current") -> DataFrame:
    """``valid_to`` is the next row's ``order_col`` within the key (null last)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_last())
    return (df.withColumn(valid_to, F.lead(order_col).over(w))
            .withColumns({valid_from: F.col(order_col), current: F.col(valid_to).isNull()}))


def history_from_versions(versions: DataFrame, keys: Sequence[str], hash_col: str,
                          stamp_col: str) -> DataFrame:
    """Collapse versions into half-open intervals.

    Per key, in stamp order, a version whose hash equals the previous
    version's is dropped; each kept version is valid until the next kept one.
    A key holds one version per stamp, so groups are as small as the number of
    runs and hash-partitioning on the key spreads them evenly.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(stamp_col).asc_nulls_last())
    kept = (versions.withColumn("_prev", F.lag(hash_col).over(w))
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(hash_col)))
            .drop("_prev"))
    return (kept.withColumn("valid_to", F.lead(stamp_col).over(w))
            .withColumnRenamed(stamp_col, "valid_from")
            .withColumn("is_current", F.col("valid_to").isNull()))


def extend_history(history: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                   hash_col: str, stamp_col: str) -> DataFrame:
    """Add a batch of versions, all newer than the history, to a history.

    The kept versions are read as versions again and collapsed together with the
    batch. That leaves keys without a new version as they were, so callers pass
    the part of a long history that the batch can reach.
    """
    if history is None:
        return history_from_versions(batch, keys, hash_col, stamp_col)
    kept = history.drop("valid_to", "is_current").withColumnRenamed("valid_from", stamp_col)
    redone = history_from_versions(kept.unionByName(batch.select(*kept.columns)), keys, hash_col, stamp_col)
    return redone.select(*history.columns)
