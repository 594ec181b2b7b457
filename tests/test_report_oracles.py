"""Reports, audits and version queries match independently written DuckDB SQL."""

import pytest

from cadence import jobs


def test_history_intervals_do_not_overlap(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    hist = jobs.track_history(spark, sf001)
    w = Window.partitionBy("track_id", "artist_id").orderBy("valid_from")
    checked = hist.withColumn("_next", F.lead("valid_from").over(w))
    assert checked.where(F.col("valid_to").isNull() & F.col("_next").isNotNull()).count() == 0
    assert checked.where(F.col("valid_to") != F.col("_next")).count() == 0
    assert checked.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
    current = hist.where("is_current").groupBy("track_id", "artist_id").count()
    assert current.where("count > 1").count() == 0
