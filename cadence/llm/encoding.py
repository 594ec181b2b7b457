"""Exact, cached encoding of whole texts with a public tokenizer file.

These tokenizers cut a text into pieces (a run of letters, of digits, of
punctuation) and encode every piece by itself, so a text's ids are those of its
words in a row. A batch of texts is cut into words at once and every distinct
word is looked up once. Each worker process remembers the words and pieces that
it has met, up to a number of bytes; beyond it, it starts anew.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cadence.llm.arrow import int_lists

#: How the tokenizer files cut a text, over UTF-8 bytes. Right wherever all characters beyond ASCII are letters.
PUNCTUATION = rb"!-/:-@\[-`{-~\x00-\x08\x0e-\x1f\x7f"
CONTRACTIONS = rb"'s|'t|'re|'ve|'m|'ll|'d"
SPACED_PIECES = re.compile(CONTRACTIONS + rb"| ?[A-Za-z\x80-\xff]+| ?[0-9]+| ?[" + PUNCTUATION + rb"]+|\s+(?!\S)|\s+")
BARE_PIECES = re.compile(CONTRACTIONS + rb"|[A-Za-z\x80-\xff]+|[0-9]|[" + PUNCTUATION + rb"]+")
#: White space that would share a token with the space after it: ASCII, and the other kinds in UTF-8.
SPACE_PAIRS = (b"  ", b"\n ", b"\t ", b"\r ", b"\x0b ", b"\x0c ")
OTHER_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: Marks that often end a word and are a piece by themselves after letters.
ENDINGS = (b".", b",", b";", b":", b"!", b"?")
#: Bytes that a worker remembers of words and of pieces, and what an entry takes beside its text and ids.
WORD_BYTES = 160 << 20
PIECE_BYTES = 48 << 20
ENTRY_BYTES = 180

#: The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_ALPHABET = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_encoders: dict[int, "Encoder"] = {}


class Remembered(dict):
    """Answers of a function by argument. When they take more than ``most`` bytes it starts anew."""

    def __init__(self, function: Callable[[bytes], bytes], most: int):
        super().__init__()
        self.function, self.most, self.held = function, most, 0

    def __missing__(self, key: bytes) -> bytes:
        value = self.function(key)
        size = len(key) + len(value) + ENTRY_BYTES
        if self.held + size > self.most:
            self.clear()
            self.held = 0
        if size <= self.most:
            self[key] = value
            self.held += size
        return value


class Encoder:
    """Turns UTF-8 texts into token ids, as little-endian unsigned 32-bit integers.

    ``keeps_spaces`` is true for a byte-level tokenizer whose ids depend on
    spaces and letter case, false for one that drops both. Strings of special
    tokens inside a text are ordinary text, unless ``special_tokens`` is true.
    """

    def __init__(self, definition: str, keeps_spaces: bool, special_tokens: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()
                        ] if special_tokens else []
        self.keeps_spaces = keeps_spaces
        self.words = Remembered(self._word, WORD_BYTES)
        self.pieces = Remembered(self._piece, PIECE_BYTES)

    def whole(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, straight from the tokenizer."""
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts],
                                                 add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _model_ids(self, written: str) -> bytes:
        """The ids of a run of letters in the byte-level alphabet, with a space before it where spaces count."""
        return array("I", [token.id for token in self.tokenizer.model.tokenize(written)]).tobytes()

    def _piece(self, piece: bytes) -> bytes:
        """The ids of one piece."""
        letters = piece.decode("utf-8", "replace").lstrip(" ")
        lowered = letters if self.keeps_spaces else unicodedata.normalize("NFC", letters).lower()
        if lowered.isalpha() and max(lowered) < "\u0250":
            encoded = piece if self.keeps_spaces else lowered.encode()
            return self._model_ids(encoded.decode("latin-1").translate(BYTE_ALPHABET))
        return self.whole([piece])[0]

    def _stretch(self, text: bytes) -> bytes:
        """The ids of a stretch of text that no token leaves."""
        if text.isascii() or all(c.isalpha() for c in text.decode("utf-8", "replace") if c > "\x7f"):
            if self.keeps_spaces:
                return b"".join(map(self.pieces.__getitem__, SPACED_PIECES.findall(text)))
            if b"'" not in text:
                return b"".join(map(self.pieces.__getitem__, BARE_PIECES.findall(text)))
        return self.whole([text])[0]

    def _word(self, word: bytes) -> bytes:
        """The ids of a word after white space."""
        if word.isalpha() and (self.keeps_spaces or word.islower()):
            written = word.decode("ascii")
            return self._model_ids(BYTE_ALPHABET[32] + written if self.keeps_spaces else written)
        if word[-1:] in ENDINGS and word[:-1].isalpha():
            return self.words[word[:-1]] + self.pieces[word[-1:]]
        return self._stretch(b" " + word if self.keeps_spaces else word)

    def _split(self, text: bytes) -> tuple[bytes, bytes | None]:
        """The ids of the text's beginning, and the rest, which can be cut at white space; None if nothing is left."""
        if any(token in text for token in self.special):
            return self.whole([text])[0], None
        if not self.keeps_spaces:
            # Contractions are cut before letters are lowered, so a capital one is another piece.
            return b"", text if b"'" in text else text.lower()
        if any(pair in text for pair in SPACE_PAIRS) or not text.isascii() and OTHER_SPACE.search(text):
            return self._stretch(text), None
        first, space, rest = text.partition(b" ")
        return self._stretch(first), rest if space else None

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        if not texts:
            return []
        begins, rests = zip(*map(self._split, texts))
        rests = pa.array(rests, pa.large_binary()).view(pa.large_string())
        words = pc.split_pattern(rests, " ") if self.keeps_spaces else pc.ascii_split_whitespace(rests)
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.view(pa.large_binary()).to_pylist()
        # White space at the ends of a text leaves empty words; without spaces they have no ids.
        ids = int_lists(list(map(self.words.__getitem__, distinct))).take(coded.indices)
        view = memoryview(np.ascontiguousarray(np.asarray(ids.values, dtype="<i4"))).cast("B")
        ends = (np.asarray(ids.offsets)[np.asarray(words.offsets)] * 4).tolist()
        return [begin + view[a:b] for begin, a, b in zip(begins, ends, ends[1:])]


def encoder(definition: str, keeps_spaces: bool, special_tokens: bool = False) -> Encoder:
    """This process's encoder for a tokenizer definition, made on first use."""
    key = hash((definition, keeps_spaces, special_tokens))
    if key not in _encoders:
        _encoders[key] = Encoder(definition, keeps_spaces, special_tokens)
    return _encoders[key]


def share_definition(spark: SparkSession, path: str):
    """Broadcast a tokenizer file (a few MB), so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
