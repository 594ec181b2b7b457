"""Name repairs against brute force."""

import random
import unicodedata
from itertools import combinations

import pytest

from cadence import jobs
from cadence.plans import names
from cadence.plans.load import flatten_albums, flatten_tracks
from cadence.plans.staging import staging_albums, staging_tracks
from cadence.sources.tables import read_records


def all_readings(pieces, known):
    """Every way to join the pieces into one name per position."""
    if not known or len(pieces) < len(known):
        return []
    cuts = [(0, *c, len(pieces)) for c in combinations(range(1, len(pieces)), len(known) - 1)]
    found = [[", ".join(pieces[a:b]) for a, b in zip(cut, cut[1:])] for cut in cuts]
    return [names for names in found if all(not k or n in k for n, k in zip(names, known))]


def only_one(readings, position):
    possible = {reading[position] for reading in readings}
    return possible.pop() if len(possible) == 1 else None


def test_readings():
    choose = random.Random(3)
    for _ in range(3000):
        pieces = [choose.choice("aabc") for _ in range(choose.randrange(7))]
        known = [{", ".join(choose.choice("aabc") for _ in range(choose.randint(1, 3))) for _ in range(choose.randrange(3))}
                 for _ in range(choose.randint(1, 4))]
        readings = all_readings(pieces, known)
        assert names.read_names(pieces, known) == [only_one(readings, k) for k in range(len(known))], (pieces, known)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cut_credits(spark, request, which):
    base = request.getfixturevalue(which)
    records = read_records(spark, base)
    rows = [(entity, r.id, r.artists_array or [], r.artists_ids_array or [])
            for entity, table in (("albums", staging_albums(flatten_albums(records["albums"]))),
                                  ("tracks", staging_tracks(flatten_tracks(records["tracks"])))) for r in table.collect()]
    known = {}
    for r in records["artists"].select("id", "name").collect():
        known.setdefault(r.id, set()).add(r.name)
    for _, _, pieces, ids in rows:
        if pieces and len(ids) == 1:
            known.setdefault(ids[0], set()).add(", ".join(pieces))
    wanted = {}
    for entity, row_id, pieces, ids in rows:
        readings = None if len(pieces) == len(ids) else all_readings(pieces, [known.get(i, set()) for i in ids])
        for k, artist_id in enumerate(ids):
            name = pieces[k] if readings is None else only_one(readings, k)
            status = "whole" if readings is None else "unclear" if name is None else "restored"
            wanted[entity, row_id, k + 1] = artist_id, name, status
    found = {(r.entity, r.id, r.position): (r.artist_id, r.name, r.status) for r in jobs.split_credit_repair(spark, base).collect()}
    assert found == wanted
    # The nested records, which were never cut, tell whether the restored names are right.
    nested = {(c.id, c.name) for name, column in (("tracks", "artist"), ("albums", "artists"))
              for r in records[name].select(column).collect() for c in r[0] or []}
    restored = [(artist_id, name) for artist_id, name, status in found.values() if status == "restored"]
    assert restored and sum(pair in nested for pair in restored) > 0.95 * len(restored)


def fold(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if not 0x300 <= ord(c) <= 0x36F).lower()


def one_edit(a, b):
    """Whether one insertion, deletion, replacement or swap of neighbours turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) == len(a) + 1:
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    differ = [k for k in range(len(a)) if a[k] != b[k]] if len(a) == len(b) else [0] * 9
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]


def test_near_names(spark):
    choose = random.Random(7)
    made = {"", "a", "É", "e", "Ba", "ab", "İx", "ix", "字", "字字", "😀b", "b😀", "x" * 400, "x" * 401}
    made |= {"".join(choose.choice("abÁ ") for _ in range(choose.randint(1, 6))) for _ in range(150)}
    left, right = sorted(made)[::2], sorted(made)[1::2] + ["a", "É"]
    table = [spark.createDataFrame([(n,) for n in part], "name string") for part in (left, right)]
    found = sorted(map(tuple, names.near_names(*table).collect()))
    wanted = {(a, b, int(fold(a) != fold(b))) for a in left for b in right if fold(a) == fold(b) or one_edit(fold(a), fold(b))}
    assert found == sorted(wanted)


def test_near_artists(spark, odd_dir):
    only = {r.name: r.credits for r in jobs.credit_only_artists(spark, odd_dir).collect()}
    staged = {}
    for r in jobs.staging_artists(spark, odd_dir).collect():
        staged[r.name.strip(" ")] = staged.get(r.name.strip(" "), 0) + 1
    wanted = {(a, b, int(fold(a) != fold(b)), only[a], staged[b]) for a in only if a is not None for b in staged
              if fold(a) == fold(b) or one_edit(fold(a), fold(b))}
    assert set(map(tuple, jobs.near_name_artists(spark, odd_dir).collect())) == wanted
