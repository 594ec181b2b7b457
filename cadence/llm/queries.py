"""Ready-made runs of the operators over whole tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the tables as ``<name>.parquet``. Tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (chat, host_quality, lexical, markov, mixture, packing, page_text, placement, repeats, runs, simhash,
                         token_files, vectors)
from cadence.session import scratch_path
from cadence.sources.tables import read_input

SHARDS = [f"shard-{number:03d}" for number in range(128)]


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Store all documents as token-id files and return each one's place and checksum, read from the files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_input(spark, base_dir, "documents"), path,
                                  _tokenizer(tokenizers, "word_bpe_49k.json"), end_id=1, special_tokens=True)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document, and whether the rules and its host's verdict keep it."""
    return host_quality.judge(read_input(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source", "host_rate")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_input(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes stay only where they come first."""
    found = repeats.remove_repeats(read_input(spark, base_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select("row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def conversation_format(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and return, for each, what reads back from the result."""
    return chat.digest_conversations(conversations)


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a Markov model of nine tenths of them; the rest is held out by its id's CRC-32."""
    id_hash = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return markov.score_texts(read_input(spark, base_dir, "documents"), held_out=F.pmod(id_hash, F.lit(10)) == 0)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return every piece's place and checksum."""
    pieces = packing.pack_documents(read_input(spark, base_dir, "documents"),
                                    _tokenizer(tokenizers, "byte_bpe_50k.json"), end_id=0, special_tokens=True)
    return pieces.drop("token_ids")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vectors.nearest(read_input(spark, base_dir, "embeddings"), is_query="vec_id % 50 = 0", best=5)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    mixed = mixture.mix_sources(read_input(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    documents = read_input(spark, base_dir, "documents").select("doc_id")
    return placement.place_rows(documents, SHARDS, F.col("doc_id"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = page_text.main_text(read_input(spark, base_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.best_documents(read_input(spark, base_dir, "documents"), read_input(spark, base_dir, "benchmark"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """How many periodic runs every document has, its strongest one, and digests of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return runs.find_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
