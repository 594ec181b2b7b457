"""A forecast of track popularity from what earlier runs recorded."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.relational import splittable_join
from cadence.plans.history import track_versions
from cadence.session import cut_lineage

FEATURES = ["previous_popularity", "earlier_mean"]


def artist_levels(tracks: DataFrame, earlier: DataFrame, smoothing: float = 10.0) -> DataFrame:
    """(id, artist_level): mean earlier popularity of the artists credited on each track, drawn to the overall mean.

    Both inputs have id and credits, ``earlier`` popularity as well. Tracks whose
    artists are all unknown get no row.
    """
    overall = earlier.select(F.avg("popularity")).scalar()
    known = (earlier.select(F.explode("credits").alias("artist"), "popularity").groupBy("artist")
             .agg(F.sum("popularity").alias("total"), F.count("popularity").alias("n")))
    level = (F.col("total") + smoothing * overall) / (F.col("n") + smoothing)
    return (splittable_join(tracks.select("id", F.explode("credits").alias("artist")), known, "artist")
            .groupBy("id").agg(F.avg(level).alias("artist_level")))


def popularity_forecast(track_records: DataFrame) -> DataFrame:
    """Forecast the popularity of every track of the latest run: track_id, popularity, previous_popularity, predicted.

    A linear model of the previous popularity and the mean of all earlier ones
    learns from every earlier version that has a predecessor. Tracks seen for the
    first time take the level of their credited artists, or else the overall mean
    (50 where there are no earlier runs). The latest run's popularities are never
    read for it.
    """
    by_time = Window.partitionBy("id").orderBy("_stamp")
    versions = cut_lineage(
        track_versions(track_records).where("_stamp is not null")
        .select("id", "_stamp", "popularity", F.array_distinct("artists_ids_array").alias("credits"),
                F.lag("popularity").over(by_time).alias("previous_popularity"),
                F.avg("popularity").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_mean")))
    is_latest = F.col("_stamp") == versions.select(F.max("_stamp")).scalar()
    latest, earlier = versions.where(is_latest), versions.where(~is_latest & F.col("popularity").isNotNull())

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    examples = vectors.transform(earlier.dropna(subset=FEATURES))
    forecast = F.col("previous_popularity").cast("double")
    if examples.count() > len(FEATURES):
        model = LinearRegression(labelCol="popularity", solver="normal", regParam=1e-6).fit(examples)
        forecast = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)), F.lit(model.intercept))
    overall = earlier.select(F.avg("popularity")).scalar()
    levels = artist_levels(latest.where("previous_popularity is null"), earlier)
    predicted = F.coalesce(forecast, "artist_level", overall, F.lit(50.0))
    # Sums depend on the order of rows in their last digits; rounding keeps reruns equal.
    return latest.join(levels, "id", "left").select(
        F.col("id").alias("track_id"), "popularity", "previous_popularity",
        F.round(F.greatest(F.lit(0.0), F.least(F.lit(100.0), predicted)), 6).alias("predicted"))
