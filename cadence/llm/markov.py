"""A hidden Markov language model, trained by Baum-Welch on a whole corpus.

The most frequent words are symbols of their own, all others share one with the
words of the same ending, so the model's size does not depend on the corpus.
Each task runs the forward and backward recursions over its texts and adds up
the expected counts; their sums over all tasks give the next model. A text's
score is its exact likelihood by the scaled forward recursion, times each word's
share of its symbol. Words not met in training share what single words suggest.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.arrow import by_size, map_batches, utf8
from cadence.llm.storage import stored

OWN = 8_192          # words with a symbol of their own
ENDINGS = 2_048      # symbols for the others, by their last three bytes
LISTED = 60_000      # words that every task knows; the counts of the rest are joined
END = b"\n"          # the end of a text; no word has a line end
STRETCH = 256        # texts are trained on in stretches of so many tokens
PARTS = 12           # parts of the corpus; the model is updated after each
RECENT = 4           # parts whose counts make up the model during the first pass
PRIOR = 0.1


@dataclass
class Model:
    """Start, transition and emission probabilities; ``emits`` has a row per symbol."""
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def in_steps(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order from longest to shortest, the number of sequences at each step, and all symbols step by step."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    offsets = np.cumsum(np.r_[0, active[:-1]]) if len(active) else active
    symbols = np.empty(int(lengths.sum()), dtype=np.int64)
    for k, i in enumerate(order):
        symbols[offsets[:lengths[i]] + k] = sequences[i]
    return order, active, symbols


def forward(sequences: list[np.ndarray], model: Model, keep: bool = False):
    """log10 likelihood of each sequence; with ``keep`` also what the backward recursion needs."""
    order, active, symbols = in_steps(sequences)
    logs = np.zeros(len(sequences))
    ahead, scales, at = [], [], 0
    belief = np.broadcast_to(model.start, (len(sequences), len(model.start)))
    for step, n in enumerate(active.tolist()):
        belief = (belief[:n] @ model.moves if step else belief[:n]) * model.emits[symbols[at:at + n]]
        scale = belief.sum(axis=1)
        belief = belief / scale[:, None]
        logs[:n] += np.log10(scale)
        at += n
        if keep:
            ahead.append(belief)
            scales.append(scale)
    found = np.empty(len(sequences))
    found[order] = logs
    return (found, active, symbols, ahead, scales) if keep else found


def expected_counts(sequences: list[np.ndarray], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state is expected to start, to follow another and to emit each symbol."""
    _, active, symbols, ahead, scales = forward(sequences, model, keep=True)
    states = len(model.start)
    moves, behind, at = np.zeros((states, states)), np.ones((len(sequences), states)), len(symbols)
    weights = np.empty((len(symbols), states))
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at -= n
        weights[at:at + n] = ahead[step] * behind[:n]
        if step:
            coming = model.emits[symbols[at:at + n]] * behind[:n] / scales[step][:, None]
            moves += ahead[step - 1][:n].T @ coming
            behind[:n] = coming @ model.moves.T
    emits = np.stack([np.bincount(symbols, weights[:, k], len(model.emits)) for k in range(states)], axis=1)
    return weights[:active[0]].sum(axis=0), moves * model.moves, emits


def next_model(start: np.ndarray, moves: np.ndarray, emits: np.ndarray, usual: np.ndarray) -> Model:
    """The model that expected counts suggest, with a little of the ``usual`` distribution in every state."""
    emits = emits + 100 * usual[:, None]
    return Model((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def batches_of(sequences, most: int = 250_000):
    """Lists of sequences of some ``most`` symbols together."""
    held, size = [], 0
    for sequence in sequences:
        held.append(sequence)
        size += len(sequence)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def stretches(symbols: bytes) -> list[np.ndarray]:
    whole = np.frombuffer(symbols, dtype="<u2")
    return [whole[at:at + STRETCH] for at in range(0, len(whole), STRETCH)]


def train(texts: DataFrame, usual: np.ndarray, states: int, passes: int) -> Model:
    """Baum-Welch over all ``texts`` (row, symbols), whole ones, in ``passes`` rounds.

    The texts are dealt into ``PARTS``. The expected counts of one part replace those of its
    last round and are added to the other parts' latest ones, which gives the next part a better model at once.
    """
    count, context = len(usual), texts.sparkSession.sparkContext
    names = [f"s{k}" for k in range(states)]

    def count_part(model: Model, part: int) -> np.ndarray:
        shared = context.broadcast(model)

        def counts(batches):
            total = np.zeros((1 + states + count, states))
            for together in batches_of(s for b in batches for text in b.column("symbols").to_pylist() for s in stretches(text)):
                total += np.vstack(expected_counts(together, shared.value))
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *(pa.array(total[some, k]) for k in range(states))],
                                             names=["row", *names])

        # A row for each symbol: the result is as large as the model, whatever the corpus.
        summed = (map_batches(texts.where(F.pmod(F.xxhash64("row"), F.lit(PARTS)) == part).select("symbols"), counts,
                              "row int, " + ", ".join(f"{n} double" for n in names))
                  .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
        total = np.zeros((1 + states + count, states))
        total[summed["row"]] = summed[names]
        return total

    random = np.random.default_rng(0)
    model = next_model(np.ones(states), np.eye(states) * 20, random.random((count, states)) * usual[:, None] * 1e4, usual)
    latest: dict[int, np.ndarray] = {}
    for step in range(passes * PARTS):
        found = count_part(model, step % PARTS)
        if not found.any():   # a part without texts says nothing
            continue
        latest[step % PARTS] = found
        if step < PARTS:
            # Counts under the first, hardly trained models are soon left behind.
            latest = dict(list(latest.items())[-RECENT:])
        carried = sum(latest.values()) * (PARTS / len(latest))
        model = next_model(carried[0], carried[1:1 + states], carried[1 + states:], usual)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all ``texts`` (text), letters A-Z lowered, the ends of texts included."""
    def count(batches):
        seen: Counter = Counter()
        for batch in by_size(batches):
            for text in utf8(batch.column("text")):
                seen.update(text.lower().split())
            seen[END] += batch.num_rows
            if len(seen) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "count"])
                seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "count"])

    return map_batches(texts.select("text"), count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def most_frequent(words: DataFrame, size: int) -> list:
    """The first ``size`` of ``words`` (word, count) by count and then by word.

    Counts by power of two show which words can be among them, so that tasks
    send little more than is asked for.
    """
    powers = words.groupBy(F.floor(F.log2("count")).alias("power")).count().orderBy(F.desc("power")).collect()
    above, least = 0, 1
    for row in powers:
        above, least = above + row["count"], 1 << row.power
        if above >= size:
            break
    return words.where(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(size).collect()


def score_texts(documents: DataFrame, held_out: Column, states: int = 8, passes: int = 3) -> DataFrame:
    """Score every whole text of ``documents`` (doc_id, text) by a model of those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (met in training), train_tokens,
    base_score (by word frequencies alone) and score, both log10 likelihoods.
    Tokens are the words, letters A-Z lowered, and one end. A null text is empty.
    Repeated rows and null ids are scored like others.
    """
    marked = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    words = stored(count_words(marked.where("not held_out")), "words")
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = words.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    room = tokens + PRIOR * (kinds + 1)
    others = words.where(F.col("word") != F.lit(END))
    listed = most_frequent(others, LISTED)

    def beyond(size: int) -> DataFrame:
        """The words after the first ``size`` in order of frequency."""
        if len(listed) < size:
            return others.where("false")
        last = listed[size - 1]
        return others.where((F.col("count") < last[1]) | (F.col("count") == last[1]) & (F.col("word") > F.lit(bytes(last[0]))))

    ending = F.pmod(F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")), F.lit(ENDINGS)).cast("int")
    classes = stored(beyond(OWN).groupBy(ending.alias("ending")).agg(
        F.sum("count").alias("total"), F.sum((F.col("count") == 1).cast("long")).alias("single")), "word-endings")
    totals = np.zeros(ENDINGS)
    single = 0
    for row in classes.collect():
        totals[row.ending] = row.total
        single += row.single
    unseen = (single + 1) / (totals.sum() + 2)

    size = OWN + ENDINGS + 1
    counts = np.array([r[1] for r in listed], dtype=float)
    endings = np.array([zlib.crc32(bytes(r[0])[-3:]) % ENDINGS for r in listed], dtype=np.int64)
    own = np.arange(len(listed)) < OWN
    symbol = np.where(own, np.arange(len(listed)), OWN + endings).astype("<u2")
    inside = np.where(own, 0.0, np.log10((1 - unseen) * counts / np.maximum(totals[endings], 1)))
    alone = np.log10((counts + PRIOR) / room)
    usual = np.zeros(size)
    usual[:min(OWN, len(listed))] = counts[:OWN]
    usual[OWN:-1], usual[-1] = totals, ends
    usual = (usual + 0.01) / (usual + 0.01).sum()
    place = {bytes(r[0]): k for k, r in enumerate(listed)}
    shared = documents.sparkSession.sparkContext.broadcast((place, symbol, inside, alone))

    def encode(batches):
        from xxhash import xxh64_intdigest
        place, symbol, inside, alone = shared.value
        row = TaskContext.get().partitionId() << 33
        end, end_alone = np.array([size - 1], dtype="<u2"), float(np.log10((ends + PRIOR) / room))
        for batch in by_size(batches):
            lengths, known, alones, insides, symbols, rare = [], [], [], [], [], []
            for text in utf8(batch.column("text")):
                found = text.lower().split()
                at = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                other = np.flatnonzero(at < 0)
                said = symbol[at] if len(symbol) else np.zeros(len(at), dtype="<u2")
                said[other] = [OWN + zlib.crc32(found[k][-3:]) % ENDINGS for k in other.tolist()]
                at = at[at >= 0]
                lengths.append(len(found) + 1)
                known.append(len(at) + (ends > 0))
                alones.append(float(alone[at].sum()) + end_alone)
                insides.append(float(inside[at].sum()))
                symbols.append(np.concatenate([said, end]).tobytes())
                rare.append(np.array([xxh64_intdigest(found[k], 42) for k in other.tolist()], dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(lengths))), batch.column("doc_id"), batch.column("held_out"), pa.array(lengths, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(alones), pa.array(insides), pa.array(symbols, pa.binary()), pa.array(rare, pa.list_(pa.int64()))],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "alone", "inside", "symbols", "rare"])
            row += len(lengths)

    texts = stored(map_batches(marked, encode, "row long, doc_id long, held_out boolean, n_tokens long, known long, alone double, "
                                               "inside double, symbols binary, rare array<long>"), "word-symbols")
    model = documents.sparkSession.sparkContext.broadcast(train(texts.where("not held_out"), usual, states, passes))

    def likelihood(batches):
        for batch in batches:
            rows, at = [np.frombuffer(s, dtype="<u2") for s in batch.column("symbols").to_pylist()], 0
            scores = np.concatenate([forward(part, model.value) for part in batches_of(rows, 1_000_000)]) if rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], names=[*kept, "likelihood"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "known", "alone", "inside"]
    scored = map_batches(texts.select(*kept, "symbols"), likelihood, "row long, doc_id long, held_out boolean, n_tokens long, known long, "
                                                                     "alone double, inside double, likelihood double")
    # Words beyond the list: each text's are joined with their counts by hash and added up.
    rest = (beyond(LISTED).withColumn("ending", ending).join(classes, "ending")
            .select(F.xxhash64("word").alias("rare"), F.log10((F.col("count") + PRIOR) / room).alias("word_alone"),
                    F.log10((1 - unseen) * F.col("count") / F.col("total")).alias("word_inside")))
    added = (texts.select("row", F.explode("rare").alias("rare")).join(rest, "rare", "left").groupBy("row").agg(
        F.count("word_alone").alias("more_known"), F.sum(F.coalesce("word_alone", F.lit(float(np.log10(PRIOR / room))))).alias("more_alone"),
        F.sum(F.coalesce("word_inside", F.lit(float(np.log10(unseen))))).alias("more_inside")))
    zero = F.lit(0.0)
    return scored.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("alone") + F.coalesce("more_alone", zero)).alias("base_score"),
        (F.col("likelihood") + F.col("inside") + F.coalesce("more_inside", zero)).alias("score"))
