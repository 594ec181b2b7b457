"""How the fields of landed JSON records change type or go missing between data versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a value's type in a variant column starts, and the JSON type it stands for.
JSON_TYPES = {"STRING": "text", "BOOLEAN": "boolean", "ARRAY": "list", "OBJECT": "object", "VOID": "null"}


def read_variants(spark: SparkSession, path: str) -> DataFrame:
    """JSON objects, one per line, as a column ``record`` that keeps every value in the type it was written in."""
    return (spark.read.option("mode", "FAILFAST").option("singleVariantColumn", "record").format("json").load(path))


def schema_drift_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(entity, data_version, field, type, records) over the files of every entity (entity -> path).

    ``type`` is the JSON type of a top-level field's value, or 'missing' where an object
    lacks a field that another object of the entity has. Each object counts.
    """
    version = F.variant_get("record", "$.data_version", "string").alias("data_version")
    reports = []
    for entity, path in paths.items():
        objects = read_variants(spark, path)
        kind = F.regexp_extract(F.schema_of_variant("value"), r"^\w+", 0)
        named = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
        fields = (objects.select(version, "record").lateralJoin(spark.tvf.variant_explode(F.col("record").outer()))
                  .select("data_version", F.col("key").alias("field"), F.coalesce(F.try_element_at(named, kind), F.lit("number")).alias("type"))
                  .groupBy("data_version", "field", "type").agg(F.count("*").alias("records")))
        # From here on there is one row per version and field.
        sizes = objects.select(version).groupBy("data_version").agg(F.count("*").alias("objects"))
        present = fields.groupBy("data_version", "field").agg(F.sum("records").alias("present"))
        every = fields.agg(F.collect_set("field")).scalar()
        absent = (sizes.select(F.col("data_version").alias("v"), "objects", F.explode(every).alias("f"))
                  .join(present, F.col("v").eqNullSafe(F.col("data_version")) & (F.col("f") == F.col("field")), "left")
                  .select(F.col("v").alias("data_version"), F.col("f").alias("field"), F.lit("missing").alias("type"),
                          (F.col("objects") - F.coalesce("present", F.lit(0))).alias("records")).where("records > 0"))
        reports.append(fields.unionByName(absent).select(F.lit(entity).alias("entity"), "data_version", "field", "type", "records"))
    return reduce(DataFrame.unionByName, reports)
