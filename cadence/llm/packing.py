"""Best-fit packing of tokenized documents into sequences of equal length.

Documents are dealt at random into groups of bounded size. Within a group they
are placed longest first, each into the open sequence that it fills best; a
segment tree over the free lengths finds that sequence in logarithmic time. A
group leaves at most a few sequences part empty, whatever the corpus size.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, int_lists, map_batches, utf8
from cadence.llm.encoding import encoder, share_definition

GROUP_BYTES = 48 << 20

PACKED = ("doc_id long, piece int, start long, length long, token_ids array<int>, "
          "sequence_id long, offset long, ids_crc32 long")


class FreeLengths:
    """Open sequences by free length, over a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: dict[int, list[int]] = defaultdict(list)

    def _add(self, free: int, change: int) -> None:
        node = free + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, free: int) -> None:
        self.open[free].append(sequence)
        self._add(free, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least free length of at least ``length``, and that length."""
        node, count = length + self.size, self.count
        while not count[node]:
            while node & 1:            # a right child: what is larger lies beyond the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self.size
        self._add(free, -1)
        return self.open[free].pop(), free


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each length, given from the longest to the shortest."""
    free_lengths, placed, sequences = FreeLengths(capacity), [], 0
    for length in lengths:
        found = free_lengths.take_tightest(length) if length < capacity else None
        if found is None:
            found, sequences = (sequences, capacity), sequences + 1
        sequence, free = found
        placed.append((sequence, capacity - free))
        if free > length:
            free_lengths.put(sequence, free - length)
    return placed


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, after one shorter piece if need be."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
                   keeps_spaces: bool = True, special_tokens: bool = False,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pieces of every document of ``documents`` (doc_id, text) with their place in a sequence.

    A document is its ids and ``end_id``; a null or empty text is that id alone.
    Only documents over ``capacity`` tokens are cut. ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's ids before it,
    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit integers.
    Rows with equal or null ``doc_id`` are packed as documents of their own.
    """
    shared = share_definition(documents.sparkSession, tokenizer_file)
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        encode = encoder(shared.value, keeps_spaces, special_tokens).encode
        pieces = []  # (length, document, piece, start, ids)
        for batch in by_size(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(utf8(batch.column("text")))):
                ids += end
                pieces += [(length, doc_id, k, start, ids[4 * start:4 * (start + length)])
                           for k, (start, length) in enumerate(cut(len(ids) // 4, capacity))]
        # A total order, so that a task that runs again packs alike.
        pieces.sort(key=lambda p: (-p[0], p[1] is None, p[1] or 0, p[2], p[4]))
        placed = best_fit_decreasing([p[0] for p in pieces], capacity)
        first = TaskContext.get().partitionId() << 32
        for at in range(0, len(pieces), 1000):
            part = pieces[at:at + 1000]
            length, doc_id, piece, start, ids = zip(*part)
            sequence, offset = np.array(placed[at:at + 1000], dtype=np.int64).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), int_lists(ids), pa.array(first + sequence), pa.array(offset),
                 pa.array(list(map(zlib.crc32, ids)), pa.int64())],
                names=["doc_id", "piece", "start", "length", "token_ids", "sequence_id", "offset", "ids_crc32"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // group_bytes
    return map_batches(rows.repartition(groups, F.xxhash64("doc_id", "text")), pack, PACKED)
