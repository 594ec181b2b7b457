"""Quality rules, source mixture and placement: counts by plain Python, laws on odd rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.llm import host_quality, mixture, placement


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("table", ["corpus", "documents"])
def test_measures(request, table):
    docs = request.getfixturevalue(table).select("doc_id", "text", "source")
    for r in host_quality.measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text)


def test_only_bad_hosts_face_the_stricter_rules(spark):
    good, poor = " ".join(f"word{k}" for k in range(40)), " ".join(f"w{k}$$" for k in range(40))
    rows = [(k, good, "fine") for k in range(40)] + [(40, poor, "fine")] + [(k, "too short", "bad") for k in range(50, 90)]
    rows += [(90, poor, "bad"), (91, good, "bad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_quality.keep_good(docs).collect()}
    assert kept == {*range(41), 91}


def test_hosts_of_symbols_or_repeated_lines_are_bad(spark):
    # Junk texts made up for the test; all of them pass the basic rules.
    good, symbols = " ".join(f"word{k}" for k in range(40)), " ".join(f"w{k}$$" for k in range(40))
    lines = "\n".join(f"one two three\na{k} b{k} c{k}" for k in range(4))
    rows = [(k, good, "fine") for k in range(40)] + [(k, symbols, "signs") for k in range(50, 90)] + [(90, good, "signs")]
    rows += [(k, lines, "lines") for k in range(100, 140)] + [(140, good, "lines")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = host_quality.judge(docs).collect()
    assert {r.doc_id for r in judged if r.kept} == {*range(40), 90, 140} and not any(r.base_failed for r in judged)


def test_odd_rows_keep_their_columns(corpus):
    kept = host_quality.keep_good(corpus)
    judged = host_quality.judge(corpus)
    assert kept.columns == corpus.columns and kept.count() == judged.where("kept").count()
    assert judged.count() == corpus.count() and host_quality.keep_good(corpus.limit(0)).count() == 0


def fill(sizes, weights, share, most):
    """Targets by sharing excess again until none is above its cap."""
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in sizes if s not in full]
        left = total - sum(full.values())
        target = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        above = [s for s in rest if target[s] > most * sizes[s]]
        if not above:
            return full | target
        full |= {s: most * sizes[s] for s in above}


def test_mixture_meets_its_targets(documents):
    rows = mixture.mix_sources(documents).collect()
    sizes = Counter()
    for r in rows:
        assert r.size == measures(r.text)[0] and 0 <= r.copies <= 2
        sizes[r.source] += r.size
    wanted = fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes))}, 1.5, 2)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == size and own[0].target == pytest.approx(wanted[source])
        assert abs(sum(r.size * r.copies for r in own) - wanted[source]) <= max(r.size for r in own) / 2
    again = {r.doc_id: r.copies for r in mixture.mix_sources(documents.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_longer_documents_come_more_often(spark):
    short, long = "one two three four", " ".join(f"w{k}" for k in range(60))
    rows = [(k, long if k % 2 else short, "only") for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mixed = mixture.mix_sources(docs, weights=(1.0,), share=0.5, length_power=0.25)
    taken = {r.size: r.mean for r in mixed.groupBy("size").agg(F.avg("copies").alias("mean")).collect()}
    # Lengths 4 and 60 are three classes apart: 2 ** 0.75 times the copies, half of all words in total.
    ratio = 2 ** 0.75
    expected = 0.5 * 64 / (4 + 60 * ratio)
    assert taken[4] == pytest.approx(expected, abs=0.03) and taken[60] == pytest.approx(expected * ratio, abs=0.03)
    even = mixture.mix_sources(docs, weights=(1.0,), share=0.5, length_power=0)
    assert {round(r.mean, 1) for r in even.groupBy("size").agg(F.avg("copies").alias("mean")).collect()} == {0.5}


@pytest.mark.parametrize("share", [1.0, 2.0])
def test_a_target_of_whole_copies_takes_every_document(documents, share):
    mixed = mixture.mix_sources(documents, weights=(1.0,), share=share, most=share)
    assert {r.copies for r in mixed.where("size > 0").collect()} == {int(share)}


def test_mixture_of_odd_rows(corpus):
    mixed = mixture.mix_sources(corpus)
    assert mixed.count() == corpus.count() and {r.copies for r in mixed.collect()} <= {0, 1, 2}
    assert mixture.mix_sources(corpus.limit(0)).count() == 0


def test_shards_claim_equal_shares_and_keep_their_slots():
    names = [f"s{k}" for k in range(10)]
    table = placement.fill_table(names, 4099)
    assert set(Counter(table).values()) <= {409, 410}
    fewer = placement.fill_table(names[:-1], 4099)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.1 * 4099
    heavy = Counter(placement.fill_table(names, 4099, {"s0": 2}))
    assert heavy[0] == pytest.approx(2 * heavy[1], abs=2)
    for wrong in (["a", "a"], []):
        with pytest.raises(ValueError):
            placement.fill_table(wrong, 4099)
    with pytest.raises(ValueError):
        placement.fill_table(names, 4100)


def test_every_row_has_a_shard(corpus):
    placed = placement.place_rows(corpus, ["x", "y", "z"], F.col("doc_id"), 101)
    rows = placed.collect()
    assert len(rows) == corpus.count() and {r.shard for r in rows} <= {"x", "y", "z"}
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert placement.place_rows(corpus.limit(0), ["x"], F.col("doc_id"), 101).count() == 0
