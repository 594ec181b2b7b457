"""Token-id files: a corpus as Parquet lists of ids, made for selective reads.

``tokens/`` holds one row per document in ascending id order, ``shards/`` the
position of each file's first token in the corpus. Ids are dictionary-encoded,
numbers that only grow are delta-encoded, row groups are small and every page
has an index entry, so a reader takes single columns or a range of documents
without touching the rest.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, int_lists, list_blobs, map_batches, utf8
from cadence.llm.encoding import encoder, share_definition

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",      # delta encoding where a dictionary does not pay
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      keeps_spaces: bool = False, special_tokens: bool = False) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and store it below ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows come in ascending ``doc_id`` order, null ids first, repeated ids by
    text. Other columns of ``documents`` are not stored. Strings of special
    tokens inside a text are ordinary text, unless ``special_tokens`` is true.
    """
    shared = share_definition(documents.sparkSession, tokenizer_file)
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        shard, position = TaskContext.get().partitionId(), 0
        encode_texts = encoder(shared.value, keeps_spaces, special_tokens).encode
        for batch in by_size(batches):
            blobs = [ids + end for ids in encode_texts(utf8(batch.column("text")))]
            lengths = [len(b) // 4 for b in blobs]
            starts = []
            for length in lengths:
                starts.append(position)
                position += length
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shard] * len(blobs), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), int_lists(blobs)],
                names=["doc_id", "shard", "shard_start", "n_tokens", "token_ids"])

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (map_batches(ordered, encode, "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>")
     .write.options(**LAYOUT).parquet(f"{path}/tokens"))
    # One row per file: the running total is over the number of files only.
    stored = documents.sparkSession.read.parquet(f"{path}/tokens")
    (stored.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
     .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first_token"))
     .coalesce(1).write.parquet(f"{path}/shards"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids."""
    return (spark.read.parquet(f"{path}/tokens").join(spark.read.parquet(f"{path}/shards"), "shard")
            .select("doc_id", (F.col("first_token") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c != "token_ids"]

    def digest(batches):
        for batch in batches:
            sums = [zlib.crc32(blob) for blob in list_blobs(batch.column("token_ids"))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(sums, pa.int64())],
                                             names=[*kept, "ids_crc32"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "token_ids"]
    return map_batches(tokens, digest, ", ".join([*fields, "ids_crc32 long"]))
