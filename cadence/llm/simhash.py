"""Near duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint of 64 bits is cut into fewer segments than two bits each would
need to use up the allowed distance, so two linked fingerprints have a segment
that differs by one bit at most. Each segment is indexed once per bit with that
bit left out: equal variants are candidates, and their whole fingerprints are
compared. Equal fingerprints count once, and a variant's fingerprints are joined
by a tree of links rather than by all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, map_batches, utf8, whole_groups
from cadence.llm.components import connected_components
from cadence.llm.storage import stored

SEED = 42


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the 64-bit hashes; 0 for none."""
    ones = np.zeros(64, dtype=np.int64)
    low = np.uint64(0x0101010101010101)
    for bit in range(8):
        # One bit of each byte at a time: a byte can add up 255 of them.
        bits = (hashes >> np.uint64(bit)) & low
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255)) if len(bits) else bits
        ones[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.dot((2 * ones > len(hashes)).astype(np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)))


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, joined by spaces, letters A-Z lowered; of all words if fewer."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= length:
        return np.array([xxh64_intdigest(joined, SEED)] if words else [], dtype=np.uint64)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    return np.array([xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[length:])], dtype=np.uint64)


def add_fingerprints(documents: DataFrame, shingle: int, *more: Column) -> DataFrame:
    """(doc_id, bits): the fingerprint of every whole text as a signed long; 0 for a null or one without words.

    Columns of ``more`` stand between the two.
    """
    rows = documents.select(F.col("doc_id").cast("long"), *more, "text")
    kept = rows.columns[:-1]

    def compute(batches):
        for batch in by_size(batches):
            bits = [fingerprint(shingle_hashes(text, shingle)) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))],
                                             names=[*kept, "bits"])

    return map_batches(rows, compute, ", ".join(f"{c} {kind}" for c, kind in rows.dtypes[:-1]) + ", bits long")


def variants(bits: Column, distance: int) -> Column:
    """The one-wildcard variants of every segment, each marked with its segment and wildcard."""
    segments = distance // 2 + 1
    edges = [64 * k // segments for k in range(segments + 1)]
    if edges[1] - edges[0] > 58 - 6:
        raise ValueError("the distance must be 2 at least")
    found = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        # The wildcard's place in the fingerprint names the segment as well.
        found += [F.shiftleft(segment.bitwiseAND(F.lit(~(1 << (wild - low)))), 6).bitwiseOR(F.lit(wild).cast("long"))
                  for wild in range(low, high)]
    return F.array(*found)


def link_within(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever a chain of steps of up to ``distance`` bits connects, one per fingerprint at most."""
    left, ends = bits, ([], [])
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            node, front = front[0], front[1:]
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                reached, left = left[near], left[~near]
                ends[0].append(np.full(len(reached), node))
                ends[1].append(reached)
                front = np.concatenate([front, reached])
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *ends[0]]), np.concatenate([none, *ends[1]])


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(a, b): verified links between distinct fingerprints (bits) that connect each group of near ones."""
    def verify(batches):
        for table in whole_groups(batches, "variant"):
            variant, bits = table.column("variant").to_numpy(), table.column("bits").to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
            sizes = np.diff(np.r_[starts, len(variant)])
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= distance]
            found = [(bits[pairs], bits[pairs + 1])]
            found += [link_within(bits[at:at + size], distance) for at, size in zip(starts[sizes > 2], sizes[sizes > 2])]
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    indexed = fingerprints.select("bits", F.explode(variants(F.col("bits"), distance)).alias("variant"))
    # Sorted by Spark, which spills, so that a task holds some variants at a time and not its whole share.
    indexed = indexed.repartition("variant").sortWithinPartitions("variant", "bits")
    return map_batches(indexed, verify, "a long, b long").distinct()


def add_components(distinct: DataFrame, distance: int) -> DataFrame:
    """Add to distinct fingerprints (bits) the component that their links connect."""
    grouped = connected_components(stored(links(distinct, distance), "simhash-links"))
    return distinct.join(grouped, F.col("bits") == F.col("node"), "left").select(
        *distinct.columns, F.coalesce("component", "bits").alias("component"))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, bits, component_id) of every row of ``documents`` (doc_id, text).

    Rows are linked when their fingerprints differ in ``distance`` bits or fewer;
    ``component_id`` is the least ``doc_id`` that links reach. Repeated rows and
    empty texts (fingerprint 0) are linked like any other; a null id never names a component
    unless there is no other.
    """
    marked = stored(add_fingerprints(documents, shingle), "simhash-fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    classes = add_components(distinct, distance)
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(classes.join(named, "component").select("bits", "component_id"), "simhash-components")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_first(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near duplicates, that with the least id, with its columns as they are.

    Rows that share an id are told apart by their text; a row without an id stays
    only where its group has no other.
    """
    tie = F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tie")).alias("first")
    distinct = stored(add_fingerprints(documents, shingle, tie).groupBy("bits").agg(least), "simhash-distinct")

    def named(doc_id: Column) -> Column:
        return F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63))).alias("document")

    kept = (add_components(distinct, distance).groupBy("component").agg(F.min("first").alias("first"))
            .select(named(F.col("first.doc_id")), "first.tie"))
    rows = documents.select(named(F.col("doc_id")), tie, F.struct("*").alias("row"))
    return (rows.join(kept, ["document", "tie"], "left_semi").dropDuplicates(["document", "tie"])
            .select(*(F.col(f"row.`{c}`").alias(c) for c in documents.columns)))
