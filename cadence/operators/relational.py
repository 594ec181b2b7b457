"""Unnesting, positional pairing, lookups and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unnest(df: DataFrame, array_col: str, out_col: str, keep: Sequence[str],
           outer: bool = False) -> DataFrame:
    """One row per element (repeats kept). Null or empty lists give no row,
    or one null row when ``outer``."""
    gen = F.explode_outer if outer else F.explode
    return df.select(*keep, gen(array_col).alias(out_col))


def unnest_with_position(df: DataFrame, array_col: str, out_col: str, keep: Sequence[str],
                         pos_col: str = "position") -> DataFrame:
    """One row per element with its 1-based position."""
    return (df.select(*keep, F.posexplode(array_col).alias("_pos", out_col))
            .withColumn(pos_col, (F.col("_pos") + 1).cast("int")).drop("_pos"))


def zip_by_position(df: DataFrame, names_col: str, ids_col: str, keep: Sequence[str],
                    name_out: str = "artist_name", id_out: str = "artist_id",
                    pos_col: str = "position", trim: bool = True) -> DataFrame:
    """Pair element i of ``names_col`` with element i of ``ids_col``.

    The names decide the row count: a name beyond the ids gets a null id and
    extra ids are dropped. Null or empty name lists give no row.
    """
    rows = df.select(*keep, F.posexplode(names_col).alias("_pos", "_name"),
                     F.col(ids_col).alias("_ids"))
    name = F.col("_name")
    ident = F.get(F.col("_ids"), F.col("_pos"))
    if trim:
        name, ident = F.trim(name), F.trim(ident)
    return rows.select(*keep, (F.col("_pos") + 1).cast("int").alias(pos_col),
                       name.alias(name_out), ident.alias(id_out))


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None,
                spread_by: Column | None = None) -> DataFrame:
    """Left equi-join; a miss gives null attributes and null keys never match.

    With ``spread_by`` the null-key rows join on that value instead (flagged
    so they still cannot match), so a large share of keyless rows is hashed
    across all partitions rather than piling into the one holding null.
    """
    right_key = right_key or left_key
    if spread_by is None:
        if right_key == left_key:
            return left.join(right, left_key, "left")
        return left.join(right, left[left_key] == right[right_key], "left")
    lk = F.coalesce(F.col(left_key).cast("string"), spread_by.cast("string"))
    left2 = left.withColumn("_jk", lk).withColumn("_jnull", F.col(left_key).isNull())
    right2 = (right.where(F.col(right_key).isNotNull())
              .withColumn("_jk", F.col(right_key).cast("string")).withColumn("_jnull", F.lit(False)))
    return left2.join(right2.drop(right_key) if right_key == left_key else right2,
                      ["_jk", "_jnull"], "left").drop("_jk", "_jnull")


def splittable_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` whose hot keys adaptive execution can split.

    It splits a partition only when both sides are shuffled for the join itself.
    A side that a group or window already partitioned by the key would be
    joined as it lies; the key's hash as a second join column prevents that.
    """
    hashed = F.xxhash64(key)
    return (left.withColumn("_hash", hashed).join(right.withColumn("_hash", hashed), [key, "_hash"], how)
            .drop("_hash"))


def as_of_join(left: DataFrame, versions: DataFrame, key: str, stamp: str, spread_by: Column) -> DataFrame:
    """Left join to the key's latest version at or before the row's ``stamp``.

    ``versions`` holds one row per key and stamp, under the same two names as
    in ``left``. Rows without a version so far get nulls, and so do rows with a
    null key, which are spread over the partitions by ``spread_by``. Hot keys
    can be split, as in :func:`splittable_join`.
    """
    until = F.lead(stamp).over(Window.partitionBy(key).orderBy(stamp))
    right = (versions.where(F.col(key).isNotNull()).withColumn("_until", until)
             .withColumnsRenamed({key: "_key", stamp: "_from"}).withColumn("_hash", F.xxhash64("_key")))
    rows = (left.withColumn("_row_key", F.coalesce(key, spread_by.cast("string")))
            .withColumn("_row_hash", F.xxhash64("_row_key")))
    found = ((F.col("_row_key") == F.col("_key")) & (F.col("_row_hash") == F.col("_hash"))
             & F.col(key).isNotNull() & (F.col(stamp) >= F.col("_from"))
             & (F.col("_until").isNull() | (F.col(stamp) < F.col("_until"))))
    return rows.join(right, found, "left").drop("_key", "_hash", "_from", "_until", "_row_key", "_row_hash")


def anti_join(df: DataFrame, other: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` with no match in ``other``."""
    return df.join(other, on, "left_anti")


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Distinct rows of the union, matched by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def union_null_padded(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Distinct union; columns missing from ``narrow`` become null."""
    return wide.unionByName(narrow, allowMissingColumns=True).distinct()
