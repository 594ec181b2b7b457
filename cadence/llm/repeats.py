"""Removal of long strings that repeat within a corpus, keeping each string's first occurrence.

The longest-previous-factor array of a text says, for every position, how long
the longest match is that starts earlier. In suffix order that match is next to
the closest suffix above or below with a smaller position. A byte goes if a
match of ``length`` bytes that starts earlier covers it.

No machine holds the corpus, so suffixes are first brought together by content.
Each window of ``length`` bytes names an anchor in it, the 32 bytes with the
least hash; equal windows name equal anchors. An anchor that occurs once needs
no more work, nor does one whose surroundings are all alike: every occurrence
but the first goes. Only around the others, the edges of repeats, suffixes are
put in order. Hashes select what is compared; matches are found in the bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, map_batches, texts_of, utf8, whole_groups
from cadence.llm.storage import stored

GRAM = 32
#: An anchor with more different surroundings than this is dealt out window by window.
CROWD = 20_000
#: Anchors that a task gathers before it hands them on, the copies among them settled.
GATHERED = 1_000_000

#: Places are (document, start): the document's id, and below its text's hash the byte's position.
PLACED = ("document", "place", "windows")
MARKS = "anchor long, around long, document long, place long, windows long, wide boolean, settled boolean"


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from every position on."""
    word = text.astype(np.uint64)
    for size in (1, 2, 4):
        word = word[:-size] | (word[size:] << np.uint64(8 * size))
    word = _mix(word)
    for size in (8, 16):
        word = _mix(word[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + word[size:])
    return word


def window_hashes(grams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each start on."""
    found = grams[starts]
    for at in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        found = _mix(found * np.uint64(0xC2B2AE3D27D4EB4F) + grams[starts + at])
    return found


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def find_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor, around) of every run of windows that share an anchor.

    ``start`` is the first window's position, ``windows`` their number, ``anchor``
    and ``around`` are hashes of the anchor and of all bytes that the windows cover.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if not (sizes >= length).any():
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    grams = gram_hashes(joined)
    at = np.arange(len(grams), dtype=np.uint64)
    least = sliding_least((grams & np.uint64(0xFFFFFFFF00000000)) | at, length - GRAM + 1)
    whole = np.ones(len(joined), dtype=bool)  # windows that end in their text
    for end, size in zip(ends.tolist(), sizes.tolist()):
        whole[end - min(size, length - 1):end] = False
    starts = np.flatnonzero(whole[:len(least)])
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    windows = np.diff(np.r_[first, len(chosen)])
    start, anchor = starts[first], chosen[first]
    around = _mix(window_hashes(grams, start, length) * np.uint64(31) + window_hashes(grams, start + windows - 1, length)
                  + (windows * 128 + anchor - start).astype(np.uint64))
    text = np.searchsorted(ends, start, side="right")
    return text, start - (ends - sizes)[text], windows, grams[anchor].view(np.int64), around.view(np.int64)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def settle_copies(anchor, around, document, place, windows) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of anchor, surroundings and place, and which of them repeat an earlier place's surroundings."""
    order = np.lexsort((place, document, around, anchor))
    anchor, around, document, place = (c[order] for c in (anchor, around, document, place))
    group = _runs(anchor, around)
    first = np.flatnonzero(group)[np.cumsum(group) - 1] if len(order) else order
    return order, (document != document[first]) | (place != place[first])


def _marks(anchor, around, document, place, windows, wide, settled):
    for at in range(0, len(anchor), 100_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[at:at + 100_000]) for c in (anchor, around, document, place, windows, wide, settled)],
            names=["anchor", "around", "document", "place", "windows", "wide", "settled"])


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """The closest earlier index with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    todo = np.flatnonzero(found >= 0)
    while len(todo):
        todo = todo[values[found[todo]] >= values[todo]]
        # All between an index and its candidate are no smaller, so the candidate's own candidate comes next.
        found[todo] = found[found[todo]]
        todo = todo[found[todo] >= 0]
    return found


def match_earlier(strings: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which suffixes, given by their first bytes, match one with a smaller position in all those bytes."""
    order = np.argsort(strings, kind="stable")
    strings, position = strings[order], position[order]
    above = previous_smaller(position)
    below = len(position) - 1 - previous_smaller(position[::-1])[::-1]
    found = np.zeros(len(order), dtype=bool)
    for other in (above, below):
        there = np.flatnonzero((other >= 0) & (other < len(order)))
        found[there] |= strings[there] == strings[other[there]]
    matched = np.zeros(len(order), dtype=bool)
    matched[order] = found
    return matched


def _earlier_windows(pieces: list[bytes], document, place, windows, length: int):
    """(document, place) of every window of the pieces that an earlier place also has."""
    joined = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    begins = np.cumsum([0] + [len(p) for p in pieces[:-1]])
    piece = np.repeat(np.arange(len(pieces)), windows)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = begins[piece] + within
    hashes = window_hashes(gram_hashes(joined), starts, length)
    order = np.argsort(hashes, kind="stable")
    new = _runs(hashes[order])
    sizes = np.diff(np.r_[np.flatnonzero(new), len(order)])
    order = order[np.repeat(sizes > 1, sizes)]  # a window with a hash of its own has no match
    cuts, hashes = [0], hashes[order]
    while cuts[-1] < len(order):  # some 200,000 suffixes at a time, never parting equal hashes
        last = min(cuts[-1] + 200_000, len(order)) - 1
        cuts.append(int(np.searchsorted(hashes, hashes[last], side="right")))
    for low, high in zip(cuts, cuts[1:]):
        own = order[low:high]
        strings = joined[starts[own][:, None] + np.arange(length)].view(f"S{length}").ravel()
        documents, places = document[piece[own]], place[piece[own]] + within[own]
        by_place = np.lexsort((places, documents))
        position = np.empty(len(own), dtype=np.int64)
        position[by_place] = np.cumsum(_runs(documents[by_place], places[by_place]))
        found = match_earlier(strings, position)
        yield documents[found], places[found]


def mark_repeats(documents: DataFrame, length: int, crowd: int) -> DataFrame:
    """(document, place, windows): runs of windows of ``documents`` (document, tie, row) that repeat earlier ones."""
    def anchors(batches):
        gathered, count = [], 0

        def hand_on():
            rows = [np.concatenate(c) for c in zip(*gathered)]
            order, copies = settle_copies(*rows)
            anchor, around, document, place, windows = (c[order] for c in rows)
            # Settled rows no longer need their anchor; they are spread by place.
            spread = _mix((document * 31 + place).view(np.uint64)).view(np.int64)
            return _marks(np.where(copies, spread, anchor), around, document, place, windows,
                          np.zeros(len(order), dtype=bool), copies)

        for batch in by_size(batches, most=2 << 20):
            text, start, windows, anchor, around = find_anchors(utf8(batch.column("text")), length)
            document, tie = (batch.column(c).to_numpy() for c in ("document", "tie"))
            gathered.append((anchor, around, document[text], (tie[text] << 32) + start, windows))
            count += len(text)
            if count > GATHERED:
                yield from hand_on()
                gathered, count = [], 0
        if gathered:
            yield from hand_on()

    def settle(batches):
        for table in whole_groups(batches, "anchor"):
            *rows, _, settled = (table.column(k).to_numpy() for k in range(7))
            yield from _marks(*(c[settled] for c in rows), settled[settled], settled[settled])
            rows = [c[~settled] for c in rows]
            if not len(rows[0]):
                continue
            order, copies = settle_copies(*rows)
            anchor, around, document, place, windows = (c[order] for c in rows)
            new = _runs(anchor)
            kinds = np.add.reduceat(_runs(anchor, around).astype(np.int64), np.flatnonzero(new))[np.cumsum(new) - 1]
            kept = copies | (kinds > 1)
            yield from _marks(*(c[kept] for c in (anchor, around, document, place, windows, kinds > crowd, copies)))

    def surroundings(batches):
        for batch in by_size(batches, "row.text"):
            rows = []
            for text, marks in zip(utf8(texts_of(batch, "row.text")), batch.column("_marks").to_pylist()):
                for m in marks:
                    start, windows = m["place"] & 0xFFFFFFFF, m["windows"]
                    if m["wide"]:
                        rows += [(None, text[at:at + length], m["document"], m["place"] + at - start, 1)
                                 for at in range(start, start + windows)]
                    else:
                        rows.append((m["anchor"], text[start:start + windows - 1 + length], m["document"], m["place"], windows))
            yield pa.RecordBatch.from_pylist([dict(zip(("anchor", "piece", "document", "place", "windows"), r)) for r in rows],
                                             schema=pieces_schema)

    def compare(batches):
        for table in whole_groups(batches, "anchor", 100_000):
            places = (table.column(k).to_numpy() for k in PLACED)
            for found, at in _earlier_windows(table.column("piece").to_pylist(), *places, length):
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(at), pa.array(np.ones(len(found), dtype=np.int64))],
                                                 names=PLACED)

    def by_anchor(rows):
        """Rows of equal anchor in one task, in order, so that it holds some anchors at a time."""
        return rows.repartition("anchor").sortWithinPartitions("anchor")

    pieces_schema = pa.schema([("anchor", pa.int64()), ("piece", pa.binary()), ("document", pa.int64()),
                               ("place", pa.int64()), ("windows", pa.int64())])
    marks = map_batches(documents.select("document", "tie", F.col("row.text").alias("text")), anchors, MARKS)
    marks = stored(map_batches(by_anchor(marks), settle, MARKS), "repeat-marks")
    piece_type = "anchor long, piece binary, document long, place long, windows long"
    repeats = marks.where("settled").select(*PLACED)
    near = map_batches(_with_marks(documents, marks.where("not settled and not wide"), "inner"), surroundings, piece_type)
    repeats = repeats.union(map_batches(by_anchor(near), compare, "document long, place long, windows long"))
    if marks.where("wide and not settled").isEmpty():
        return repeats
    # Around a crowded anchor the windows go by their own bytes, and the earliest place of each is found by aggregation.
    single = map_batches(_with_marks(documents, marks.where("wide and not settled"), "inner"), surroundings, piece_type)
    single = stored(single.select("piece", F.struct("document", "place").alias("at")), "repeat-windows")
    first = stored(single.groupBy("piece").agg(F.min("at").alias("first")), "repeat-firsts")
    return repeats.union(single.join(first, "piece").where("at > first").selectExpr("at.document", "at.place", "1L as windows"))


def _with_marks(documents: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """``documents`` with the list of their marks."""
    mark = F.struct("anchor", "document", "place", "windows", "wide")
    lists = (marks.groupBy("document", F.shiftright("place", 32).alias("tie")).agg(F.collect_list(mark).alias("_marks")))
    return documents.join(lists, ["document", "tie"], how)


def remove_repeats(documents: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """(row, kept, removed): every row of ``documents`` (doc_id, text), its remaining bytes and the removed spans.

    A byte goes if a string of ``length`` bytes covers it that also starts
    earlier: in a document with a smaller ``doc_id``, or before in the same one.
    Strings are judged on the texts as they are given, and never cross
    documents. A null text is empty; a null id comes before all others. Rows
    that share an id are told apart by their text; rows equal in both are one
    document and fare alike. ``removed`` holds (start, stop) in bytes.
    """
    def cut(batches):
        for batch in by_size(batches, "row.text"):
            kept, removed = [], []
            for text, marks in zip(utf8(texts_of(batch, "row.text")), batch.column("_marks").to_pylist()):
                spans: list[list[int]] = []
                for start, windows in sorted((m["place"] & 0xFFFFFFFF, m["windows"]) for m in marks or ()):
                    stop = start + windows - 1 + length
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(stop, spans[-1][1])
                    else:
                        spans.append([start, stop])
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "stop": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                names=["row", "kept", "removed"])

    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    dealt = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("document"),
                             text_hash.bitwiseAND(F.lit((1 << 31) - 1)).alias("tie"), F.struct("*").alias("row"))
    found = mark_repeats(dealt, length, crowd)
    found = found.select(F.lit(None).cast("long").alias("anchor"), *PLACED, F.lit(False).alias("wide"))
    row = documents.schema.simpleString()
    return map_batches(_with_marks(dealt, found, "left"), cut,
                       f"row {row}, kept binary, removed array<struct<start: long, stop: long>>")


def keep_first_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """``documents`` with the repeated strings removed from ``text`` and ``n_chars`` counted anew.

    A character that a string's edge cuts in two goes as a whole, and so do
    marks of characters lost before.
    """
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return remove_repeats(documents, length).select(
        *(new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in documents.columns))
