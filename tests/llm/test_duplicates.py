"""Near duplicates and repeated strings against brute force."""

import numpy as np
import pytest

import pyarrow as pa

from cadence.llm import components, repeats, simhash
from cadence.llm.arrow import whole_groups


def groups(rows):
    """Components by repeated comparison of all fingerprints."""
    bits = np.array([r.bits for r in rows]).view(np.uint64)
    names = np.array([r.doc_id if r.doc_id is not None else 1 << 60 for r in rows])
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    while True:
        least = np.where(near, names[None, :], 1 << 60).min(axis=1)
        if (least == names).all():
            return [None if n == 1 << 60 else int(n) for n in names]
        names = least


@pytest.mark.parametrize("table", ["corpus", "documents"])
def test_near_duplicates(request, table):
    docs = request.getfixturevalue(table)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count() and [r.component_id for r in rows] == groups(rows)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    bits = {(r.doc_id, r.text): simhash.fingerprint(simhash.shingle_hashes((r.text or "").encode(), 4)) for r in docs.collect()}
    left = [(r.doc_id, bits[r.doc_id, r.text]) for r in kept.collect()]
    assert {i for i, _ in left} - {None} == {r.component_id for r in rows} - {None}
    # Every text has one kept document that a chain of near ones leads to.
    for start in set(bits.values()):
        reached, front = {start}, {start}
        while front:
            front = {b for b in bits.values() if any((a ^ b).bit_count() <= 4 for a in front)} - reached
            reached |= front
        assert sum(b in reached for _, b in left) == 1


def test_one_row_of_each_group_stays(spark):
    # Texts made up for the test: two share an id, and near copies have none.
    near = [" ".join(f"word{k}" for k in range(400)) + end for end in ("", " more")]
    rows = [(1, "a text of its own"), (2, near[0]), (1, near[1]), (None, "no id but said twice"), (None, "No id  but said twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_first(docs).collect()]
    assert len(kept) == 3 and {(1, "a text of its own"), (1, near[1])} < set(kept)


def test_fingerprint_counts_bits(spark):
    from xxhash import xxh64_intdigest
    text = "One two  three\tfour five ONE"
    words = ["one", "two", "three", "four", "five", "one"]
    hashes = [xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(3)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(simhash.shingle_hashes(text.encode(), 4)) == wanted
    many = np.random.default_rng(0).integers(0, 1 << 63, 1000, dtype=np.uint64)
    assert simhash.fingerprint(many) == sum(1 << b for b in range(64) if 2 * int((many >> np.uint64(b) & np.uint64(1)).sum()) > 1000)


def test_a_dense_group_is_linked_by_a_tree(spark):
    bits = [(1 << a) ^ (1 << b) for a in range(40) for b in range(a)]
    table = spark.createDataFrame([(b,) for b in bits], "bits long")
    found = simhash.links(table, 4)
    joined = components.connected_components(found)
    assert joined.select("component").distinct().count() == 1 and joined.count() == len(bits)
    assert found.count() < 64 * len(bits)


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    assert {(r.node, r.component) for r in components.connected_components(chain).collect()} == \
        {(k, 0) for k in range(301)} | {(1000, 1000), (1001, 1000)}


def removed(rows, length):
    """Every byte under a string that also starts earlier; equal rows count once."""
    seen, left = set(), {}
    order = sorted({(r.doc_id if r.doc_id is not None else -1, r.text or "") for r in rows})
    for doc_id, text in order:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(data[at:at + length])
        left[doc_id, text] = bytes(b for b, g in zip(data, gone) if not g)
    return left


@pytest.mark.parametrize("crowd", [1, repeats.CROWD])
@pytest.mark.parametrize("table", ["corpus", "documents"])
def test_repeated_strings(request, table, crowd):
    docs = request.getfixturevalue(table)
    if table == "corpus":  # which of two texts with one id comes first is not set
        docs = docs.where("doc_id is null or doc_id != 11")
    wanted = removed(docs.collect(), 100)
    for r in repeats.remove_repeats(docs, crowd=crowd).collect():
        key = (r.row.doc_id if r.row.doc_id is not None else -1, r.row.text or "")
        assert bytes(r.kept) == wanted[key]
        assert sum(s.stop - s.start for s in r.removed) == len(key[1].encode()) - len(r.kept)


@pytest.mark.parametrize("most", [1, 7, 1000])
def test_equal_keys_stay_together(most):
    keys = np.sort(np.random.default_rng(2).zipf(1.5, 500) % 40)
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[k:k + 9]), pa.array(np.arange(k, min(k + 9, 500)))], names=["key", "row"])
               for k in range(0, 500, 9)]
    tables = list(whole_groups(iter([batches[0].slice(0, 0), *batches]), "key", most))
    assert [r for t in tables for r in t.column("row").to_pylist()] == list(range(500))
    seen = [set(t.column("key").to_pylist()) for t in tables]
    assert sum(map(len, seen)) == len(set(keys.tolist()))
    assert most > 500 or len(tables) > 5
    assert not list(whole_groups(iter([]), "key"))


def test_results_do_not_depend_on_what_a_task_holds(documents, monkeypatch):
    def few(batches, key, most=0):
        return whole_groups(batches, key, 50)

    near = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    kept = {(r.row.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(documents).collect()}
    monkeypatch.setattr(simhash, "whole_groups", few)
    monkeypatch.setattr(repeats, "whole_groups", few)
    assert near == {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert kept == {(r.row.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(documents).collect()}


def test_nothing_in_nothing_out(corpus):
    assert simhash.near_duplicates(corpus.limit(0)).count() == 0
    assert repeats.keep_first_strings(corpus.limit(0)).columns == corpus.columns
