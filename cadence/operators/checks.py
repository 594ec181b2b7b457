"""Data checks that report violations as rows instead of failing silently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null or occur more than once, with their counts."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where((F.col("copies") > 1) | any_null))


def assert_primary_key(df: DataFrame, keys: Sequence[str], label: str) -> None:
    """Fail when ``keys`` is not unique and non-null in ``df``."""
    bad = primary_key_violations(df, keys).limit(5).collect()
    if bad:
        raise ValueError(f"{label}: key {list(keys)} violated, e.g. {bad}")


def missing_fields(df: DataFrame, optional: Sequence[str]) -> DataFrame:
    """Adds ``missing``: mandatory columns that are null, in column order, joined by ','."""
    mandatory = [c for c in df.columns if c not in optional]
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in mandatory]))
    return df.withColumn("missing", F.array_join(names, ","))
