"""Picking one row per key, and the first rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], greatest: bool,
                  method: str) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    rest = [c for c in others if c not in order]
    if method == "window":
        direction = ((lambda c: F.col(c).desc_nulls_last()) if greatest
                     else (lambda c: F.col(c).asc_nulls_first()))
        w = Window.partitionBy(*keys).orderBy(*[direction(c) for c in [*order, *rest]])
        return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
    if method != "aggregate":
        raise ValueError(f"method must be 'window' or 'aggregate', got {method!r}")
    payload = F.struct(*[F.col(c) for c in [*order, *rest]])
    best = (F.max if greatest else F.min)(payload).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col("_best")[c].alias(c) for c in others]) \
        .select(*df.columns)


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     method: str = "aggregate") -> DataFrame:
    """One row per key: the greatest row comparing ``order`` then every other
    column left to right (nulls lowest, arrays element-wise).

    ``aggregate`` (the default) is ``max(struct(...))``: partial aggregation
    folds a key holding a large share of all rows map-side, sorting by the
    key only; streaming queries support it too. ``window`` is
    ``row_number() = 1``, which Spark plans with a partial group limit
    before the shuffle.
    """
    return _pick_per_key(df, keys, order, True, method)


def least_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  method: str = "aggregate") -> DataFrame:
    """One row per key: the least row by ``order`` then the other columns (nulls lowest)."""
    return _pick_per_key(df, keys, order, False, method)


def first_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a huge group sends at most ``n`` rows per map partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
