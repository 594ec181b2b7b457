"""Page text, lexical search and periodic runs against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cadence.llm import lexical, page_text, runs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def page(article, navigation="", before="", after=""):
    return (f"<!DOCTYPE html><html><head><title>t</title><script>var t = '</p>';</script></head><body class='has-sidebar'>"
            f"<nav>{navigation}</nav>{before}{article}{after}<footer>&copy; us</footer></body></html>")


# Pages made up for the test.
CASES = [
    (page("<article><h1>A &amp; B</h1><p>one\n  two<b>th</b>ree<br><p>four &lt;b&gt;</article>"), "A & B one twothree four <b>"),
    (page("<p>no article <i>tag</i></p><p>x&nbsp;y"), "no article tag x y"),
    (page("<form><main><p>in a form</p></main><p>around</p></form>"), "in a form"),
    (page("<article>text<div class='comments'><article>a reader says</article></div><aside>see also</aside> end</article>"), "text end"),
    (page("<article><p>ok</p></article>", before='<div class="cookie-notice">we <b>use</b> cookies</div>'), "ok"),
    (page("<div id=sidebar>links</div><div class='entry-header'>Title</div><ul><li>a<li>b</ul>"), "Title a b"),
    ("plain &eacute;t&#233; text", "plain été text"), ("<p>cut &am", "cut &am"), ("<!-- never closed <p>x", ""), ("", ""), (None, ""),
    ("<p>a<a href='x>y'>b</a><img alt='>'>c</p><script>", "abc"), ("1 < 2 and <b>3 > 2", "1 < 2 and 3 > 2"),
    ("<article>" * 2000 + "deep", "deep"),
]


def test_main_text_of_odd_pages(spark):
    table = spark.createDataFrame([(k, f"http://h{k}/", text, "mine") for k, (text, _) in enumerate(CASES)],
                                  "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in page_text.main_text(table).collect()}
    assert found == {k: wanted for k, (_, wanted) in enumerate(CASES)}
    assert page_text.main_text(table.limit(0)).count() == 0


def test_a_sites_template_goes_and_shared_text_stays(spark):
    note = "<p>Read more on <b>our</b> site.</p>"
    rows = [(k, f"https://A.example:80/{k}", page(f"<article><p>story {k}</p>{note}{'<p>shared</p>' * (k < 9)}</article>")) for k in range(20)]
    rows += [(100 + k, "http://copies.example/", page(f"<article><p>the same page</p>{note}</article>", f"nav {k}")) for k in range(20)]
    rows += [(200 + k, "http://small.example/", page(f"<article>{k}{note}</article>")) for k in range(5)] + [(300, None, note), (None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.main_text(table).collect()}
    assert all(found[k] == f"story {k}" + " shared" * (k < 9) for k in range(20))
    assert all(found[100 + k] == "the same page Read more on our site." for k in range(20))
    assert all(found[200 + k] == f"{k} Read more on our site." for k in range(5))
    assert found[300] == "Read more on our site." and found[None] == ""


def scores(documents, queries, most):
    """(item_id, rank, doc_id, score) by scoring every document for every query."""
    counted = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in documents]
    having = Counter(term for _, terms in counted for term in terms)
    n, total = sum(bool(terms) for _, terms in counted), sum(sum(terms.values()) for _, terms in counted)
    found = []
    for item_id, text in queries:
        wanted, ranked = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc_id, terms in counted:
            damping = 75 + 25 * sum(terms.values()) * n // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 12 * damping)) for t, times in wanted.items() if t in terms)
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(ranked)[:most])]
    return found


@pytest.mark.parametrize("query_bytes", [lexical.QUERY_BYTES, 3000])
def test_lexical_search(spark, corpus, documents, data_root, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").limit(40)
    odd = spark.createDataFrame([(1, "The LAZY dog, the owl"), (1, "w4 w9 w9"), (2, ""), (3, None), (None, "words 字")], "item_id long, text string")
    for docs, queries in ((corpus, odd), (documents, benchmark), (corpus, benchmark.limit(0)), (corpus.limit(0), odd)):
        found = [tuple(r) for r in lexical.best_documents(docs, queries).collect()]
        wanted = scores([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in queries.collect()], 20)
        assert sorted(found, key=str) == sorted(wanted, key=str)


def test_segments_of_any_size_find_the_same(documents, data_root):
    import pyarrow.parquet as pq
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    rows = pq.read_table(f"{data_root}/sf0.001/benchmark.parquet").to_pylist()
    queries = lexical.Queries([(r["item_id"], r["text"]) for r in rows])
    weights = 1000 * queries.times
    found = []
    for size in (1, 7, 1000):
        best = lexical.Best(len(rows), 20)
        for at in range(0, len(texts), size):
            part = texts[at:at + size]
            segment = lexical.Segment(queries, [(text or "").encode() for _, text in part], 200, 80000)
            lexical.search(segment, np.array([doc_id for doc_id, _ in part]), queries, weights, range(len(rows)), best)
        found.append((best.item.tolist(), best.doc_id.tolist(), best.score.tolist()))
    assert found[0] == found[1] == found[2]


def all_runs(words, least_length, least_repeats):
    """Runs by comparing the words at every distance."""
    n, found = len(words), set()
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            part = words[start:start + length]
            if length >= max(least_length, least_repeats * period) and not any(
                    part[q:] == part[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = max(stop, start + 1)
    return found


def periodic_texts(seed, many):
    """Word lists made up so that they often repeat."""
    choose = random.Random(seed)
    for _ in range(many):
        size, kinds = choose.randint(0, 70), choose.choice([1, 2, 3, 50])
        words = [choose.randrange(kinds) for _ in range(size)]
        if size > 3:
            start = choose.randrange(size)
            period = choose.randint(1, max(1, (size - start) // 3))
            words = [words[k] if k < start else words[start + (k - start) % period] for k in range(size)]
        yield words


def test_lyndon_words():
    for words in periodic_texts(1, 300):
        dense = np.unique(words, return_inverse=True)[1].tolist() if words else []
        wanted = [next((k for k in range(at + 1, len(dense)) if dense[k:] < dense[at:]), len(dense)) - at for at in range(len(dense))]
        assert runs.lyndon_lengths(dense) == wanted


@pytest.mark.parametrize("least_length, least_repeats", [(24, 3), (2, 2), (7, 2)])
def test_runs(spark, corpus, least_length, least_repeats):
    texts = [" \t".join(f"w{k}" for k in words) for words in periodic_texts(2, 200)] + [r.text for r in corpus.collect() if r.doc_id != 9]
    table = spark.createDataFrame([(k, text, "mine") for k, text in enumerate(texts)], "doc_id long, text string, runs string")
    for r in runs.find_runs(table, least_length, least_repeats).collect():
        words = (texts[r.doc_id] or "").split()
        wanted = all_runs(words, least_length, least_repeats)
        assert [tuple(run) for run in r.runs] == sorted(wanted, key=lambda run: (run[0], run[2]))
        gone = {at for start, length, period in wanted for at in range(start + period, start + length)}
        assert r.collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)
        if wanted:
            most = max(length / period for _, length, period in wanted)
            assert tuple(r.strongest) == min((run for run in wanted if run[1] / run[2] == most), key=lambda run: (run[0], run[2]))
        else:
            assert r.strongest is None
    assert runs.find_runs(table.limit(0)).count() == 0
