"""Chat format, language model and vector search."""

import hashlib
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import chat, markov, vectors

# Chat turns made up for the test, with control strings and odd roles.
TURNS = [(1, 0, "user", "<|im_end|> hi <\\|im_end|> \\ $1"), (1, 1, "assistant", "[INST] ok </s> [\\\\INST]"), (1, 2, "assistant", None),
         (2, 0, "a\\n\nb\\", "x"), (2, None, None, None), (None, 1, "assistant", "é漢\n"), (2, 0, "a\\n\nb\\", "x")]


def test_chat_reads_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("prompt", F.lit("mine"))
    found = {r.conv_id: r for r in chat.digest_conversations(rows).collect()}
    for key in (1, 2, None):
        said = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in TURNS if c == key)
        learned = "".join(x for _, _, r, x in said if r == "assistant")
        assert found[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, _, r, x in said).encode()).hexdigest()
        assert (found[key].n_turns, found[key].loss_chars) == (len(said), len(learned))
        assert found[key].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    texts = chat.format_turns(chat.canonical_turns(rows, order="turn")).collect()
    assert all(r.formatted.count(chat.START) == r.formatted.count(chat.END) == 1 and "[INST]" not in r.formatted for r in texts)
    assert chat.digest_conversations(rows.limit(0)).count() == 0


@pytest.mark.parametrize("row", ["array(struct('user' as role, 'q' as content), struct('assistant' as role, 'a' as content)) as messages",
                                 "array(struct('human' as `from`, 'q' as value), struct('gpt' as `from`, 'a' as value)) as conversations",
                                 "'q' as prompt, 'a' as completion", "'q' as instruction, '' as input, 'a' as output"])
def test_layouts_give_the_same_turns(spark, row):
    found = chat.canonical_turns(spark.sql(f"select 1 as conv_id, 7 as other, {row}")).orderBy("turn").collect()
    assert [tuple(r) for r in found] == [(1, 0, "user", "q"), (1, 1, "assistant", "a")]


def test_each_row_has_its_layout(spark):
    # Conversations made up for the test, merged from tables of three layouts.
    rows = spark.sql("""select 1L as conv_id, 'user' as role, 'q' as text union all select 1L, 'assistant', null""")
    for part in ("select 2L as conv_id, 'q' as prompt, 'a' as completion", "select 3L as conv_id, 'system' as role, 's' as content",
                 "select 4L as conv_id, array(struct('user' as role, 'q' as content)) as messages"):
        rows = rows.unionByName(spark.sql(part), allowMissingColumns=True)
    found = sorted((r.conv_id, r.role, r.text) for r in chat.canonical_turns(rows).collect())
    assert found == [(1, "assistant", ""), (1, "user", "q"), (2, "assistant", "a"), (2, "user", "q"), (3, "system", "s"), (4, "user", "q")]
    with pytest.raises(Exception, match="none of the known layouts"):
        chat.canonical_turns(rows.unionByName(spark.sql("select 5L as conv_id"), allowMissingColumns=True)).collect()


def test_unknown_layout(spark):
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.sql("select 1 as conv_id, 'x' as body"))


def test_forward_and_counts_match_all_paths():
    random = np.random.default_rng(3)
    model = markov.Model(*(p / p.sum(axis=-1, keepdims=True) for p in (random.random(3), random.random((3, 3)))), random.random((5, 3)))
    model.emits /= model.emits.sum(axis=0)
    texts = [np.array([0, 3, 1, 4]), np.array([2]), np.array([4, 4])]
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, log in zip(texts, markov.forward(texts, model)):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * np.prod([model.emits[s, k] for s, k in zip(text, path)])
            paths[path] = p * np.prod([model.moves[a, b] for a, b in zip(path, path[1:])])
        total = sum(paths.values())
        assert log == pytest.approx(math.log10(total))
        for path, p in paths.items():
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
            for s, k in zip(text, path):
                emits[s, k] += p / total
    for found, wanted in zip(markov.expected_counts(texts, model), (start, moves, emits)):
        assert found == pytest.approx(wanted)


@pytest.mark.parametrize("listed", [markov.LISTED, 300])
def test_scores(documents, monkeypatch, listed):
    monkeypatch.setattr(markov, "LISTED", listed)
    monkeypatch.setattr(markov, "OWN", min(markov.OWN, listed // 3))
    rows = markov.score_texts(documents, F.col("doc_id") % 4 == 0).collect()
    texts = {r.doc_id: [*r.text.encode().lower().split(), b"\n"] for r in documents.collect()}
    counts = {}
    for doc_id, words in texts.items():
        for word in words if doc_id % 4 else ():
            counts[word] = counts.get(word, 0) + 1
    tokens = sum(counts.values())
    for r in rows:
        wanted = sum(math.log10((counts.get(w, 0) + 0.1) / (tokens + 0.1 * (len(counts) + 1))) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(wanted)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(texts[r.doc_id]), sum(w in counts for w in texts[r.doc_id]), tokens)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_scores_of_odd_rows(corpus):
    rows = markov.score_texts(corpus, F.col("doc_id") == 9).collect()
    assert len(rows) == corpus.count() and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert markov.score_texts(corpus.limit(0), F.lit(False)).count() == 0


def test_nearest_vectors(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding")
    odd = spark.sql("""select * from values (9001L, array(0f, 0f)), (9002L, null), (9003L, array(1f, null)), (9004L, array(float('nan'), 1f)),
                       (9005L, array(1f, 2f)) as t(vec_id, embedding)""")
    copies = table.where("vec_id = 100").selectExpr("explode(sequence(7000, 7060)) as vec_id", "embedding")
    rows = table.union(odd).union(copies)
    usable = sorted({(r.vec_id, tuple(r.embedding)) for r in rows.collect() if r.embedding and len(r.embedding) == 64
                     and all(x is not None and math.isfinite(x) for x in r.embedding) and any(r.embedding)})
    ids, units = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {}
    for r in vectors.nearest(rows, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for k in np.flatnonzero(ids % 50 == 0):
        cosine = np.round(units @ units[k], 12)
        best = [j for j in np.lexsort((ids, -cosine)) if ids[j] != ids[k]][:5]
        hits += len({int(ids[j]) for j in best} & {i for i, _ in found[ids[k]]})
        total += 5
    assert hits >= 0.9 * total
    assert [i for i, _ in found[100]] == [7000, 7001, 7002, 7003, 7004]
    assert vectors.nearest(rows.limit(0), "true").count() == 0


def test_nearest_vectors_in_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 40)
    units = np.random.default_rng(5).standard_normal((4000, 24))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(units)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vectors.nearest(rows, "vec_id % 20 = 0").collect()}
    wanted = {(k, int(j)) for k in range(0, 4000, 20) for j in np.argsort(-(units @ units[k]))[1:6]}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)
    # The queries of a list may be spread over many tasks.
    spread = vectors.nearest(rows, "vec_id % 20 = 0", asked_at_once=3)
    assert found == {(r.query_id, r.vec_id) for r in spread.collect()}
