"""From raw documents to training sequences, stage by stage.

Every stage takes (spark, docs, base_dir) and returns the documents that it
keeps, as it leaves them; the last one returns packed sequences. Between stages
the documents are stored in the folder that ``spark.checkpoint.dir`` names.

    spark-submit --py-files cadence.zip corpus_pipeline.py BASE_DIR OUTPUT
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import host_quality, mixture, packing, repeats, simhash
from cadence.llm.storage import stored
from cadence.sources.tables import read_input


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return host_quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut strings of 100 bytes from all documents but the first that has them."""
    return repeats.keep_first_strings(docs, length=100)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and sample documents until every source meets its share."""
    mixed = mixture.mix_sources(docs)
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``base_dir``."""
    docs = read_input(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from cadence.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
