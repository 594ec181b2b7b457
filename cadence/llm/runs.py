"""Periodic runs: stretches of a text that repeat the same words over and over.

A run's shortest period shows as a Lyndon word: a word sequence smaller than all
its own endings. The longest one from every position follows from the first
phase of a linear suffix sorter, which groups suffixes by it. Taken under an
order of the words and under the reverse order, these roots meet every run; each
is extended to both sides as far as the text repeats.

Only stretches made of word windows that occur twice in the text can hold a run,
so the sorter works on those alone.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, map_batches, utf8

Run = tuple[int, int, int]  # start, length, period


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """For every position the length of the longest Lyndon word that starts there.

    ``symbols`` are numbers from 0 on without gaps. Groups of positions whose
    words found so far are equal are handled from the greatest to the least. Every
    position of a group lengthens the word of the nearest position before it that
    has not been handled; positions lengthened alike leave their group for a greater one.
    """
    size = len(symbols)
    lengths, group = [1] * size, list(symbols)
    members: list[list[int]] = [[] for _ in range(max(symbols, default=-1) + 1)]
    for at, symbol in enumerate(symbols):
        members[symbol].append(at)
    # The groups as a list that is linked both ways; the last place stands for its ends.
    greater = [*range(1, len(members) + 1), 0]
    less = [len(members), *range(len(members))]
    end = len(members)
    members.append([])
    if not size:
        return lengths
    open_before = list(range(-1, size - 1))
    handled = bytearray(size)
    now = less[end]
    while now != end:
        alike = [at for at in members[now] if group[at] == now]
        for at in alike:
            handled[at] = 1
        reached: dict[int, int] = {}
        for at in alike:
            before = open_before[at]
            while before >= 0 and handled[before]:
                before = open_before[before]
            # Shorten the way for those that come later.
            step = at
            while step != before and open_before[step] != before:
                open_before[step], step = before, open_before[step]
            if before >= 0:
                reached[before] = reached.get(before, 0) + 1
        if reached:
            length = lengths[alike[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for at, times in reached.items():
                lengths[at] += times * length
                moved.setdefault((times, group[at]), []).append(at)
            for times, old in sorted(moved, reverse=True):
                new, above = len(members), greater[old]
                members.append(moved[times, old])
                greater.append(above)
                less.append(old)
                less[above] = greater[old] = new
                for at in members[new]:
                    group[at] = new
        now = less[now]
    return lengths


def common_extension(symbols: np.ndarray, low: int, high: int, step: int) -> int:
    """How many symbols from ``low`` and from ``high`` on are equal, going by ``step`` (1 or -1)."""
    most = len(symbols) - high if step > 0 else low + 1
    equal, width = 0, 16
    while equal < most:
        width = min(width, most - equal)
        if step > 0:
            differ = symbols[low + equal:low + equal + width] != symbols[high + equal:high + equal + width]
        else:
            differ = (symbols[low - equal - width + 1:low - equal + 1] != symbols[high - equal - width + 1:high - equal + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return equal + first
        equal += width
        width *= 4
    return equal


def runs_of(symbols: np.ndarray, least_length: int, least_repeats: int) -> set[Run]:
    """All runs of a sequence that are long enough and repeat often enough."""
    dense = np.unique(symbols, return_inverse=True)[1]
    found = set()
    for order in (dense, dense.max(initial=0) - dense):
        values = order.tolist()
        seen: dict[int, int] = {}   # by period, the end of the last stretch that has it
        for at, period in enumerate(lyndon_lengths(values)):
            after = at + period
            if after <= seen.get(period, 0):
                continue
            start = at - common_extension(order, at - 1, after - 1, -1) if at and values[at - 1] == values[after - 1] else at
            stop = after + common_extension(order, at, after, 1) if after < len(values) and values[at] == values[after] else after
            seen[period] = stop
            if stop - start >= max(least_length, least_repeats * period):
                found.add((start, stop - start, period))
    return found


def repeated_stretches(codes: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches covered by windows that occur twice in their text.

    ``codes`` are the words of all texts in a row, ``owner`` the text of each.
    Windows are told apart by a hash: equal ones are never missed, and a chance
    collision only adds a stretch.
    """
    starts = len(codes) - window + 1
    if starts < 1:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = owner[:starts].astype(np.uint64)
    for k in range(window):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + mixed[k:k + starts]
    inside = np.flatnonzero(owner[:starts] == owner[window - 1:])
    order = inside[np.argsort(hashes[inside])]
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = order[np.r_[same, False] | np.r_[False, same]]
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + window, -1)
    covered = np.cumsum(change)[:-1] > 0
    fresh = np.r_[True, owner[1:] != owner[:-1]]
    begins = covered & (fresh | ~np.r_[False, covered[:-1]])
    ends = covered & (np.r_[fresh[1:], True] | ~np.r_[covered[1:], False])
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    dropped = np.zeros(len(words), dtype=bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return b" ".join([word for word, gone in zip(words, dropped.tolist()) if not gone])


def most_repeated(runs: list[Run]) -> Run | None:
    """The run with the most repeats; among equals the first one, then that with the shorter period."""
    return max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)


def find_runs(documents: DataFrame, least_length: int = 24, least_repeats: int = 3) -> DataFrame:
    """(doc_id, runs, strongest, collapsed) of every row of ``documents`` (doc_id, text).

    ``runs`` lists (start, length, period), in words, of every stretch of at least
    ``least_length`` words that repeats its shortest period ``least_repeats`` times
    or more and can't be made longer, by start and period. ``strongest`` is that with the most
    repeats, null where there is none. ``collapsed`` holds the text's words joined by single
    spaces, of each run only the first period. A null text has no words.
    Repeated rows and null ids are rows like any other.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its period twice at least")
    window = max(1, least_length * (least_repeats - 1) // least_repeats)
    run_type = "struct<start:bigint,length:bigint,period:bigint>"
    arrow_run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def named(run: Run | None) -> dict | None:
        return run and dict(zip(("start", "length", "period"), run))

    def search(batches):
        for batch in by_size(batches):
            texts = utf8(batch.column("text"))
            words = pc.ascii_split_whitespace(pa.array([t.strip() or None for t in texts], pa.large_binary()).view(pa.large_string()))
            sizes = np.asarray(pc.fill_null(pc.list_value_length(words), 0), dtype=np.int64)
            codes = np.asarray(words.flatten().dictionary_encode().indices)
            first = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(texts)), sizes)
            found: list[list[Run]] = [[] for _ in texts]
            for start, stop in zip(*repeated_stretches(codes, owner, window)):
                text = int(owner[start])
                shift = int(start - first[text])
                found[text] += [(shift + at, length, period)
                                for at, length, period in runs_of(codes[start:stop], least_length, least_repeats)]
            found = [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]
            collapsed = [collapse(text.split(), runs) if runs else b" ".join(text.split()) for text, runs in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[named(run) for run in runs] for runs in found], pa.list_(arrow_run)),
                 pa.array([named(most_repeated(runs)) for runs in found], arrow_run),
                 pa.array(collapsed, pa.binary()).view(pa.string())],
                names=["doc_id", "runs", "strongest", "collapsed"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), search,
                       f"doc_id long, runs array<{run_type}>, strongest {run_type}, collapsed string")
