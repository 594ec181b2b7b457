"""Incremental maintenance: high-water marks and keyed merges on immutable files.

Parquet has no in-place MERGE. A merge returns the next state as a DataFrame,
which callers write to a new location; or batches of changes are stored beside
their base table and merged when read (see ``cadence.sources.state``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timestamps import parse_stamp

FLOOR_STAMP = "1900-01-01 00:00:00"


def high_water_mark(target: DataFrame | None, stamp_col: str = "extraction_datetime",
                    floor: str = FLOOR_STAMP) -> Column:
    """The target's greatest stamp as a scalar-subquery column (floor when empty).

    One mark per table, not per key.
    """
    if target is None:
        return F.lit(floor).cast("timestamp_ntz")
    return target.select(
        F.coalesce(F.max(parse_stamp(stamp_col)), F.lit(floor).cast("timestamp_ntz"))).scalar()


def high_water_filter(source: DataFrame, target: DataFrame | None,
                      stamp_col: str = "extraction_datetime") -> DataFrame:
    """Rows strictly newer than the target's mark; all rows when there is no target."""
    if target is None:
        return source
    return source.where(parse_stamp(stamp_col) > high_water_mark(target, stamp_col))


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key the source holds, insert the rest, delete nothing.

    Null keys never match, so such source rows are always inserted.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(source)


def merge_replace_groups(target: DataFrame | None, source: DataFrame,
                         keys: Sequence[str], cleared: DataFrame | None = None) -> DataFrame:
    """Replace every target row of each key group present in the source.

    Unlike :func:`merge_upsert` the key may span many rows on both sides
    (a fact's rows per track). Groups whose keys are in ``cleared`` go even if the source
    has no row for them.
    """
    if target is None:
        return source
    replaced = source.select(*keys)
    if cleared is not None:
        replaced = replaced.unionByName(cleared.select(*keys))
    kept = target.join(replaced.distinct(), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(source)


def merge_changes(base: DataFrame, changes: DataFrame, keys: Sequence[str], many: bool = False) -> DataFrame:
    """``base`` with batches of changes applied, as one table.

    ``changes`` holds the columns of ``base``, the number of each row's batch
    (``_batch``) and ``_cleared``. The latest batch that has a key replaces all older
    rows of it; a row that is ``_cleared`` only removes them. Null keys never
    match, so such rows stay. With ``many`` changes their keys are shuffled, never broadcast.
    """
    named = F.lit(True)
    for key in keys:
        named &= F.col(key).isNotNull()
    last = F.max("_batch").over(Window.partitionBy(*keys))
    latest = changes.withColumn("_last", last).where(~named | (F.col("_batch") == F.col("_last")))
    replaced = latest.select(*keys).distinct()
    kept = base.join(replaced.hint("merge") if many else replaced, list(keys), "left_anti").select(*base.columns)
    return kept.unionByName(latest.where("not _cleared").select(*base.columns))


def append(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Add the batch to the target without matching."""
    return source if target is None else target.unionByName(source)
