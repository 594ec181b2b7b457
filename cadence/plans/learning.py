"""A classifier for the explicit flag of tracks, trained with Spark ML.

Features are built by Spark ML stages and joins (no Python per row): hashed
title words, hashed credited ids, hashed album id, album attributes, the log
of the duration and each track's smoothed explicit rate of its credited
artists, learned from the training tracks only. Tracks are split into
training and held-out sets by a hash of the track id, so the split is stable
across runs and partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.relational import splittable_join
from cadence.session import store_once

HELD_OUT_PERCENT = 20


def track_features(staging_tracks: DataFrame, staging_albums: DataFrame) -> DataFrame:
    """One row per current track with raw feature columns and the label."""
    albums = staging_albums.select(F.col("id").alias("album_id"),
                                   F.col("total_tracks").cast("double").alias("album_tracks"),
                                   F.col("popularity").cast("double").alias("album_popularity"))
    tracks = staging_tracks.select(
        F.col("id").alias("track_id"), F.coalesce("name", F.lit("")).alias("title"),
        F.coalesce("artists_ids_array", F.array().cast("array<string>")).alias("credits"),
        F.array(F.coalesce("album_id", F.lit(""))).alias("album"), "album_id",
        F.log1p(F.coalesce(F.col("duration_ms"), F.lit(0)).cast("double")).alias("log_duration"),
        F.col("explicit").cast("double").alias("label"))
    split = (F.pmod(F.xxhash64("track_id"), F.lit(100)) < HELD_OUT_PERCENT)
    return (tracks.join(albums, "album_id", "left").drop("album_id")
            .fillna(0.0, ["album_tracks", "album_popularity"])
            .withColumn("held_out", split))


def explicit_model_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="words", pattern="\\W+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="title_tf", numFeatures=1 << 12),
        HashingTF(inputCol="credits", outputCol="credit_tf", numFeatures=1 << 14, binary=True),
        HashingTF(inputCol="album", outputCol="album_tf", numFeatures=1 << 14, binary=True),
        VectorAssembler(inputCols=["title_tf", "credit_tf", "album_tf", "log_duration",
                                   "album_tracks", "album_popularity", "credit_rate"],
                        outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.2, elasticNetParam=0.0),
    ])


def with_credit_rate(data: DataFrame, smoothing: float = 10.0, folds: int = 5) -> DataFrame:
    """Adds ``credit_rate``: the mean smoothed explicit rate of a track's credited
    artists over the training tracks (the overall rate for unseen artists).

    A training track's own fold does not count for it, so its label is not in its rate.
    """
    train = data.where(~F.col("held_out"))
    prior = train.select(F.avg("label")).scalar()
    fold = F.when(~F.col("held_out"), F.pmod(F.xxhash64("track_id", F.lit("fold")), F.lit(folds))).otherwise(-1)
    credits = data.select("track_id", fold.alias("fold"), "held_out", "label", F.explode("credits").alias("artist"))
    by_fold = (credits.where(~F.col("held_out")).groupBy("artist", "fold")
               .agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")))
    # One row per artist, with its few folds in a map, so that a credit needs a single lookup.
    counts = by_fold.groupBy("artist").agg(
        F.sum("pos").alias("all_pos"), F.sum("n").alias("all_n"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("pos", "n")))).alias("by_fold"))
    own = F.try_element_at("by_fold", F.col("fold"))
    rate = ((F.col("all_pos") - F.coalesce(own["pos"], F.lit(0.0)) + smoothing * prior)
            / (F.col("all_n") - F.coalesce(own["n"], F.lit(0)) + smoothing))
    per_track = (splittable_join(credits.select("track_id", "artist", "fold"), counts, "artist")
                 .groupBy("track_id").agg(F.avg(rate).alias("credit_rate")))
    return (data.join(per_track, "track_id", "left")
            .withColumn("credit_rate", F.coalesce(F.col("credit_rate"), prior)))


def explicit_flag_model(staging_tracks: DataFrame, staging_albums: DataFrame) -> DataFrame:
    """Fit on the training tracks; return held-out tracks with predictions.

    Columns: track_id, explicit, predicted, probability (of explicit). The
    features are stored once; the rates, every pass of the fit and the
    predictions read them instead of staging the records again.
    """
    features = store_once(track_features(staging_tracks, staging_albums).where(F.col("label").isNotNull()), "track-features")
    data = store_once(with_credit_rate(features), "rated-tracks")
    model = explicit_model_pipeline().fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    from pyspark.ml.functions import vector_to_array
    return scored.select("track_id", (F.col("label") == 1.0).alias("explicit"),
                         (F.col("prediction") == 1.0).alias("predicted"),
                         vector_to_array("probability")[1].alias("probability"))
