"""Surrogate keys: dense integers assigned without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_keys(df: DataFrame, natural_key: Sequence[str], sk_col: str,
                offset: Column | int = 0, buckets: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``offset + 1 .. offset + n``.

    Rows are hashed on the natural key into buckets and numbered by the key
    inside each bucket; each bucket's start comes from a cumulative count
    over the (bucket-sized, broadcast) count table. The result is
    deterministic, so a recomputed partition gets the same keys, and no task
    ever holds more than one bucket. ``natural_key`` must be unique in ``df``.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(buckets)).cast("int")
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key)))
    # Bucket sizes are counted before the shuffle, which so moves one row per
    # bucket and task. At most `buckets` rows result: a proven bound, so
    # broadcasting the start table is safe.
    counts = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (numbered.join(F.broadcast(starts), "_bucket")
            .withColumn(sk_col, (off + F.col("_start") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_start"))


def extend_keys(existing: DataFrame | None, rows: DataFrame, natural_key: Sequence[str],
                sk_col: str, nullable: bool = True) -> DataFrame:
    """Keys for ``rows``: known natural keys keep their key, new ones continue
    after the largest existing key. With no ``existing`` numbering starts at 1.

    ``existing`` holds ``natural_key`` and ``sk_col``; ``rows`` holds the
    natural key and attributes (no key column). If no part of the natural key
    can be null, ``nullable=False`` lets stored rows that are bucketed by it
    stay where they are.
    """
    if existing is None:
        return assign_keys(rows, natural_key, sk_col)
    known = existing.select(*natural_key, sk_col)
    top = existing.select(F.coalesce(F.max(sk_col), F.lit(0)).cast("bigint")).scalar()
    # A null part of the natural key still identifies a row.
    r, k = rows.alias("r"), known.alias("k")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) if nullable else F.col(f"r.{c}") == F.col(f"k.{c}")
            for c in natural_key]
    matched = r.join(k, cond, "left").select("r.*", F.col(f"k.{sk_col}").alias(sk_col))
    old = matched.where(F.col(sk_col).isNotNull())
    new = matched.where(F.col(sk_col).isNull()).drop(sk_col)
    return old.unionByName(assign_keys(new, natural_key, sk_col, offset=top))


def running_offsets(counts: DataFrame, order_col: str, count_col: str,
                    block: int = 1 << 16) -> DataFrame:
    """(order_col, _start): the sum of ``count_col`` over rows with a smaller ``order_col``.

    A two-level prefix sum: running totals inside blocks of ``block``
    consecutive order values, plus each block's start from the block totals.
    No task sorts more than one block, and the single-partition step only
    sees one row per block. ``order_col`` is integral and unique.
    """
    before = Window.unboundedPreceding
    per = counts.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    within = per.select(order_col, "_blk", F.coalesce(F.sum(count_col).over(
        Window.partitionBy("_blk").orderBy(order_col).rowsBetween(before, -1)), F.lit(0)).alias("_in"))
    blocks = per.groupBy("_blk").agg(F.sum(count_col).alias("_bn"))
    starts = blocks.select("_blk", F.coalesce(F.sum("_bn").over(
        Window.orderBy("_blk").rowsBetween(before, -1)), F.lit(0)).alias("_bs"))
    return within.join(starts, "_blk").select(order_col, (F.col("_bs") + F.col("_in")).alias("_start"))


def global_row_number(df: DataFrame, group_col: str, order_cols: Sequence[str],
                      out_col: str) -> DataFrame:
    """1-based row number over ``(group_col, *order_cols)`` without one global task.

    Rows are numbered inside each group; each group's start is the running
    total of the per-group counts (:func:`running_offsets`). ``group_col``
    is integral; a group must be small enough to sort in one task (here:
    one search term's hits).
    """
    inner = df.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols)))
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    starts = running_offsets(counts, group_col, "_n")
    return (inner.join(starts, group_col)
            .withColumn(out_col, (F.col("_start") + F.col("_rn")).cast("bigint"))
            .drop("_rn", "_start"))
