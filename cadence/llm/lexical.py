"""Ranked lexical search: the documents that match a text best, by weighted terms.

Documents are searched in segments of bounded size. A segment holds, for every
term that a query asks for, the documents that have it with their impact, and a
sparse table that gives the largest impact of any stretch of that list at once.
A query starts with all documents of the segment as one interval. The sum of its
terms' largest impacts bounds every score in the interval. The interval with the
highest bound is split at the document of the largest impact, which is scored,
and what is left on both sides gets bounds of its own. Intervals that can't
reach the best scores known so far are dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, map_batches, utf8
from cadence.llm.storage import stored

#: Letters, digits and all bytes beyond ASCII make up terms, A-Z lowered; other bytes part them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SEGMENT_BYTES = 8 << 20
#: Texts of queries that one pass over the documents answers.
QUERY_BYTES = 4 << 20
#: Queries that are searched side by side, which bounds the memory of their intervals.
SIDE_BY_SIDE = 256
#: Intervals of a query that are split at once, at least.
ROUND = 8
NO_ID = np.iinfo(np.int64).max


def terms_of(texts: list[bytes]) -> pa.ListArray:
    """The terms of each text in order, repeats included."""
    cleaned = pa.array([text.translate(TERM_BYTES).strip() or None for text in texts], pa.large_binary())
    return pc.ascii_split_whitespace(cleaned.view(pa.large_string()))


class Queries:
    """Texts to search for, as distinct terms with how often each query has them."""

    def __init__(self, rows: list[tuple[int | None, str | None]]):
        counts = [Counter(found or []) for found in terms_of([(text or "").encode() for _, text in rows]).to_pylist()]
        numbers = {term: k for k, term in enumerate(sorted(set().union(*counts)))}
        self.item_ids = [item_id for item_id, _ in rows]
        self.terms = pa.array(list(numbers), pa.large_string())
        self.sizes = np.array([len(c) for c in counts])
        self.term = np.array([numbers[t] for c in counts for t in c], dtype=np.int64)
        self.times = np.array([n for c in counts for n in c.values()], dtype=np.int64)


def occurrences(queries: Queries, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text; and sorted keys (term * texts + text) with how often each occurs."""
    found = terms_of(texts)
    lengths = np.asarray(pc.fill_null(pc.list_value_length(found), 0), dtype=np.int64)
    codes = pc.index_in(found.flatten(), value_set=queries.terms)
    known = np.asarray(codes.is_valid())
    owners = np.repeat(np.arange(len(texts)), lengths)[known]
    keys = np.asarray(codes.drop_null(), dtype=np.int64) * len(texts) + owners
    return lengths, *np.unique(keys, return_counts=True)


def corpus_counts(documents: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms of all documents, and for each query term the documents that have it."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def count(batches):
        having, n, total = np.zeros(len(shared.value.terms), dtype=np.int64), 0, 0
        for batch in by_size(batches, most=SEGMENT_BYTES):
            lengths, keys, _ = occurrences(shared.value, utf8(batch.column("text")))
            having += np.bincount(keys // len(lengths), minlength=len(having))
            n, total = n + np.count_nonzero(lengths), total + int(lengths.sum())
        held = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *held.tolist()], pa.int32()), pa.array([n, total, *having[held].tolist()], pa.int64())],
            names=["term", "n"])

    # One row per term of the queries comes back, however many documents there are.
    rows = map_batches(documents.select("text"), count, "term int, n long").groupBy("term").agg(F.sum("n")).collect()
    sums = dict(map(tuple, rows))
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(k, 0) for k in range(len(queries.terms))], dtype=np.int64)


class Segment:
    """Documents with their impacts by term, and a sparse table over each term's list.

    An entry of the table is the largest impact of 2^level documents of a list,
    with the document that has it in the lower 32 bits.
    """

    def __init__(self, queries: Queries, texts: list[bytes], n: int, total: int):
        self.size = len(texts)
        lengths, keys, times = occurrences(queries, texts)
        # Documents of like length lie side by side, so that an interval's bound is close to its scores.
        self.order = np.argsort(lengths, kind="stable")
        place = np.empty_like(self.order)
        place[self.order] = np.arange(self.size)
        term, owner = np.divmod(keys, self.size)
        damping = 75 + 25 * lengths[owner] * n // max(total, 1)
        impact = 1_000_000_000 * times // (1000 * times + 12 * damping)
        keys = term * self.size + place[owner]
        sort = np.argsort(keys)
        self.keys = keys[sort]
        self.starts = np.searchsorted(self.keys, np.arange(len(queries.terms) + 1) * self.size)
        levels = [(impact[sort] << 32) | (self.keys % max(self.size, 1))]
        width = 1
        while 2 * width <= np.diff(self.starts).max(initial=0):
            below = levels[-1]
            levels.append(np.concatenate([np.maximum(below[:-width], below[width:]), below[-width:]]))
            width *= 2
        self.table = np.stack(levels)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The table's entry for the postings from ``low`` to before ``high``, which lie in one list."""
        level = np.frexp(high - low)[1] - 1
        return np.maximum(self.table[level, low], self.table[level, high - (1 << level)])


class Best:
    """The best (score, document) of every query so far; equal scores go to the smaller document id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.item = self.score = self.doc_id = np.zeros(0, dtype=np.int64)
        self.least = np.ones(queries, dtype=np.int64)   # what a score must reach to count

    def add(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        good = score >= self.least[item]
        item, score, doc_id = (np.concatenate([old, new[good]]) for old, new in
                               zip((self.item, self.score, self.doc_id), (item, score, doc_id)))
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.most
        self.item, self.score, self.doc_id = item[kept], score[order[kept]], doc_id[order[kept]]
        last = rank[kept] == self.most - 1
        self.least[self.item[last]] = self.score[last]


class Intervals:
    """Stretches of a segment's documents, each with one entry per term that still occurs in it.

    Entries (term, weight, low, high) of one interval lie together; ``low`` and
    ``high`` bound its stretch of the term's list.
    """

    def __init__(self, segment: Segment, item: np.ndarray, sizes: np.ndarray, entries: np.ndarray):
        held = entries[3] > entries[2]
        before = np.r_[0, np.cumsum(held)]
        ends = np.cumsum(sizes)
        filled = before[ends] - before[ends - sizes]
        self.item, self.sizes, self.entries = item[filled > 0], filled[filled > 0], entries[:, held]
        if not len(self.item):
            self.bound = self.middle = self.item
            return
        first = np.r_[0, np.cumsum(self.sizes)[:-1]]
        top = segment.largest(self.entries[2], self.entries[3])
        gain = self.entries[1] * (top >> 32)
        self.bound = np.add.reduceat(gain, first)
        strongest = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, first), self.sizes))
        # The document to split at has the largest part of the bound.
        self.middle = top[strongest[np.searchsorted(strongest, first)]] & 0xFFFFFFFF

    def take(self, chosen: np.ndarray) -> "Intervals":
        part = object.__new__(Intervals)
        part.item, part.sizes, part.bound, part.middle = (x[chosen] for x in (self.item, self.sizes, self.bound, self.middle))
        part.entries = self.entries[:, np.repeat(chosen, self.sizes)]
        return part

    def join(self, other: "Intervals") -> "Intervals":
        both = object.__new__(Intervals)
        for name in ("item", "sizes", "bound", "middle", "entries"):
            setattr(both, name, np.concatenate([getattr(self, name), getattr(other, name)], axis=-1))
        return both


def search(segment: Segment, doc_ids: np.ndarray, queries: Queries, weights: np.ndarray, items: range, best: Best) -> None:
    """Add to ``best`` what the segment has for the queries numbered ``items``."""
    ends = np.r_[0, np.cumsum(queries.sizes)]
    part = slice(ends[items.start], ends[items.stop])
    term = queries.term[part]
    waiting = Intervals(segment, np.arange(items.start, items.stop), queries.sizes[items.start:items.stop],
                        np.stack([term, weights[part], segment.starts[term], segment.starts[term + 1]]))
    while True:
        waiting = waiting.take(waiting.bound >= best.least[waiting.item])
        if not len(waiting.item):
            return
        order = np.lexsort((-waiting.bound, waiting.item))
        ordered = waiting.item[order]
        start = np.searchsorted(ordered, ordered)
        size = np.searchsorted(ordered, ordered, side="right") - start
        chosen = np.zeros(len(order), dtype=bool)
        chosen[order] = np.arange(len(order)) - start < np.maximum(ROUND, size // 4)
        now = waiting.take(chosen)
        term, weight, low, high = now.entries
        wanted = term * segment.size + np.repeat(now.middle, now.sizes)
        middle = np.searchsorted(segment.keys, wanted)
        hit = (middle < high) & (segment.keys[np.minimum(middle, len(segment.keys) - 1)] == wanted)
        impact = segment.table[0, np.minimum(middle, len(segment.keys) - 1)] >> 32
        score = np.add.reduceat(np.where(hit, weight * impact, 0), np.r_[0, np.cumsum(now.sizes)[:-1]])
        best.add(now.item, score, doc_ids[segment.order[now.middle]])
        left = Intervals(segment, now.item, now.sizes, np.stack([term, weight, low, middle]))
        right = Intervals(segment, now.item, now.sizes, np.stack([term, weight, middle + hit, high]))
        waiting = waiting.take(~chosen).join(left).join(right)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The rows of ``queries`` (item_id, text) in blocks of bounded size."""
    rows, size = [], 0
    for row in queries.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").toLocalIterator():
        rows.append(tuple(row))
        size += len(row.text or "") + 100
        if size > QUERY_BYTES:
            yield Queries(rows)
            rows, size = [], 0
    if rows:
        yield Queries(rows)


def best_documents(documents: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` documents (doc_id, text) that score highest for each of ``queries`` (item_id, text).

    A score adds, for every occurrence of a term in the query, the term's weight
    times its share in the document, damped for long documents. Documents without a term
    of the query aren't returned. Equal scores go by ascending ``doc_id``, null ids
    last. Every row of either table counts by itself, repeated ones as well;
    a query without terms finds nothing.
    """
    found = [_best_of_block(documents, block, most) for block in query_blocks(queries)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def _best_of_block(documents: DataFrame, queries: Queries, most: int) -> DataFrame:
    n, total, having = corpus_counts(documents, queries)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in having.tolist()], dtype=np.int64)
    weights = weight[queries.term] * queries.times
    shared = documents.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches):
        queries, weights = shared.value
        best = Best(len(queries.sizes), most)
        for batch in by_size(batches, most=SEGMENT_BYTES):
            segment = Segment(queries, utf8(batch.column("text")), n, total)
            doc_ids = np.asarray(pc.fill_null(batch.column("doc_id"), NO_ID))
            for start in range(0, len(queries.sizes), SIDE_BY_SIDE):
                search(segment, doc_ids, queries, weights, range(start, min(start + SIDE_BY_SIDE, len(queries.sizes))), best)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc_id), pa.array(best.score)],
                                         names=["item", "doc_id", "score"])

    rows = map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, "item long, doc_id long, score long")
    # Rows equal in score and id are copies, so that their order does not matter.
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    names = documents.sparkSession.createDataFrame(list(enumerate(queries.item_ids)), "item long, item_id long")
    return stored(ranked.where(F.col("rank") <= most).join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"), "lexical-search")
