"""Small text helpers that run inside tasks."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once inside a task, whatever the number of rows in a batch.
CHUNK_BYTES = 1 << 20
# Words whose ids one worker remembers; about 60 MB.
CACHED_WORDS = 300_000
# Words of lower-case Latin letters in UTF-8, and words that end in one full stop or comma.
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch
CLOSED_WORD = re.compile(rb".*[a-z0-9][.,]", re.DOTALL).fullmatch
# Byte-level vocabularies write a byte as its own character where that is printable, and
# the others in order from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that one holds about ``size`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype="int64") // size
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of a text column; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


# Western European text in lower case: white space, digits, and runs of marks or the ends of short forms.
_BLANK = "\t\n\x0b\x0c\r \x85\xa0"
_DIGITS = "0123456789\xb2\xb3\xb9\xbc\xbd\xbe"
_MARKS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[^a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff{_DIGITS}{_BLANK}]+")
_APART = str.maketrans({c: " " for c in _BLANK} | {d: f" {d} " for d in _DIGITS})


def is_western(text: str) -> bool:
    """Whether all characters lie below U+0100."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder:
    """Token ids of texts, for a lower-casing byte-level tokenizer that drops white space
    and splits letters from marks.

    Such a tokenizer never joins characters across white space, so the ids of a text are
    the ids of its words in order. Texts in Western European letters are cut into words here
    and encoded as a whole: the space after each word plays the part of its end mark. In
    other texts each distinct word is encoded once per worker: a form with capitals or a
    closing mark through its plain form, and plain letters directly by the merge rules.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        letters = {chr(BYTE_LETTERS.get(x, x)): x for x in range(256)}
        ranks = {bytes(letters[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.western = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode_new(self, words: set[bytes]) -> None:
        """Encode plain forms that are not known yet."""
        rest = []
        for word in words:
            if PLAIN_WORD(word):
                tokens = self.merge(word.decode("latin-1").translate(BYTE_LETTERS))
                self.known[word] = np.array([t.id for t in tokens], "<u4").tobytes()
            else:
                rest.append(word)
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.known.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(rest, coded))

    def learn(self, words: set[bytes]) -> None:
        """Make the ids of ``words`` known; words not seen lately are forgotten."""
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.older = {}, self.known
        new = words - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        plain = {}
        for word in new - again:
            form = word if b"<|" in word else word.lower()
            mark = form[-1:] if CLOSED_WORD(form) else b""
            plain[word] = (form[:-1] if mark else form, mark)
        needed = {part for forms in plain.values() for part in forms if part}
        self._encode_new(needed - self.known.keys())
        self.known[b""] = b""
        self.known.update((w, self.known[form] + self.known[mark]) for w, (form, mark) in plain.items())

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        plain = [t.decode() for t in texts]
        whole = [is_western(t) and "<|" not in t for t in plain]
        split = [[] if w else t.split() for t, w in zip(texts, whole)]
        self.learn(set().union(*split))
        for text, western, words in zip(plain, whole, split):
            if western:
                parts = _MARKS.sub(r" \g<0> ", text.lower()).translate(_APART) + " "
                yield np.array(self.western.encode_ordinary(parts), "<u4").tobytes()
            else:
                yield b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder; it outlives a task."""
    return WordEncoder(path)


_LOWER = np.arange(256, dtype="uint8")
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype="uint64") * np.uint64(2) + np.uint64(1)
_CODES[_SPACE] = 0
_STEP = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case; words end at ASCII white space."""
    data = _LOWER[np.frombuffer(text, "uint8")]
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1]))) if len(data) else np.empty(0, "int64")
    if not starts.size:
        return np.empty(0, "uint64")
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.full(int(place.max()) + 1, _STEP, "uint64")
    powers[0] = 1
    return mix(np.add.reduceat(_CODES[data[starts[0]:]] * np.multiply.accumulate(powers)[place], starts - starts[0]))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width``-word runs; a shorter text is one run of all its words."""
    words = word_hashes(text)
    runs = max(1, len(words) - width + 1) if len(words) else 0
    joined = np.zeros(runs, "uint64")
    for k in range(min(width, len(words))):
        joined = mix(joined * np.uint64(_STEP) + words[k:k + runs])
    return np.unique(joined)
