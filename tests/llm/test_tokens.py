"""Token files and packing: exact against the tokenizers themselves."""

import zlib
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from cadence.llm import packing, token_files
from cadence.llm.encoding import Encoder

ODD = ["a  b\n\n c", " x ", "", "a\xa0  b !\x1c! \x1c", "don't I'LL it'S. ''s  \t go\n", "x² 1½ ٣٤ 漢字。 İx Å é É", "<|endoftext|> hi",
       " \n\n \tA1b2  $$x ", "Σας ΟΔΟΣ 'S", "　 x", "a   b"]


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[("word_bpe_49k.json", False, 1), ("byte_bpe_50k.json", True, 0)])
def vocabulary(request, tokenizers):
    name, keeps_spaces, end = request.param
    tokenizer = Tokenizer.from_file(f"{tokenizers}/{name}")
    tokenizer.encode_special_tokens = True
    return f"{tokenizers}/{name}", tokenizer, keeps_spaces, end


def test_cached_encoding_is_exact(vocabulary, documents):
    path, tokenizer, keeps_spaces, _ = vocabulary
    texts = ODD + [r.text or "" for r in documents.select("text").collect()]
    found = Encoder(open(path, encoding="utf-8").read(), keeps_spaces).encode([t.encode() for t in texts])
    assert found == [array("I", ids(tokenizer, t)).tobytes() for t in texts]


def test_token_files_round_trip(spark, corpus, vocabulary, scratch):
    path, tokenizer, keeps_spaces, end = vocabulary
    token_files.write_token_files(corpus, f"{scratch}/t", path, end, keeps_spaces)
    rows = token_files.read_token_files(spark, f"{scratch}/t").orderBy("start").collect()
    wanted = sorted((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "") for r in corpus.collect())
    assert [list(r.token_ids) for r in rows] == [ids(tokenizer, w[3]) + [end] for w in wanted]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    sums = {r.start: r.ids_crc32 for r in token_files.with_checksum(token_files.read_token_files(spark, f"{scratch}/t")).collect()}
    assert all(sums[r.start] == zlib.crc32(array("I", r.token_ids).tobytes()) for r in rows)


def test_token_files_of_nothing(spark, corpus, vocabulary, scratch):
    token_files.write_token_files(corpus.limit(0), f"{scratch}/t", vocabulary[0], 1)
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0


def test_packing_keeps_every_token_and_leaves_no_gap(corpus, vocabulary):
    path, tokenizer, keeps_spaces, end = vocabulary
    pieces = packing.pack_documents(corpus, path, end, capacity=64, keeps_spaces=keeps_spaces).collect()
    sequences, texts = defaultdict(list), []
    for p in pieces:
        assert len(p.token_ids) == p.length <= 64 and p.ids_crc32 == zlib.crc32(array("I", p.token_ids).tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.piece == 0:
            texts.append(p.length)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    wanted = [ids(tokenizer, r.text) + [end] for r in corpus.collect()]
    assert sum(p.length for p in pieces) == sum(map(len, wanted)) and len(texts) == len(wanted)
    own = {r.doc_id: ids(tokenizer, r.text) + [end] for r in corpus.collect()}
    long = sorted((p for p in pieces if p.doc_id == 9), key=lambda p: p.start)
    assert [t for p in long for t in p.token_ids] == own[9] and all(p.length == 64 for p in long[1:])
    assert packing.pack_documents(corpus.limit(0), path, end).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    lengths, capacity = sorted([7, 6, 5, 4, 4, 3, 2, 2, 1, 10], reverse=True), 10
    free, wanted = [], []
    for length in lengths:
        fits = [f for f in free if f >= length]
        if not fits:
            free.append(capacity)
            fits = [capacity]
        free[free.index(min(fits))] -= length
        wanted.append(capacity - min(fits))
    assert [offset for _, offset in packing.best_fit_decreasing(lengths, capacity)] == wanted


def test_special_tokens_in_texts_are_recognised_on_request(vocabulary):
    path, _, keeps_spaces, _ = vocabulary
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + ["a <|endoftext|>b", "<|endoftext|>"]
    found = Encoder(open(path, encoding="utf-8").read(), keeps_spaces, special_tokens=True).encode([t.encode() for t in texts])
    assert found == [array("I", ids(tokenizer, t)).tobytes() for t in texts]


def test_what_a_worker_remembers_is_bounded_by_bytes():
    from cadence.llm.encoding import Remembered
    upper = Remembered(bytes.upper, most=5000)
    words = [b"w%d" % (i * i % 97) for i in range(1000)] + [b"x" * 3000]
    assert [upper[w] for w in words] == [w.upper() for w in words]
    assert upper.held <= 5000 and len(upper) < 40
