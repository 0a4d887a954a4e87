"""Sampled SentencePiece segmentations that decode to exactly the text they came from.

All ways to write a word in pieces form a lattice. A forward pass sums the weights of the
ways to reach each character, and a backward pass draws pieces in proportion to them. Both
passes run over many words of one length at once. The draws come from the row's own key, so a
row is cut the same way wherever it is processed.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from engagekit.llm.text import text_chunks

SEED, ALPHA = 5, 1.0
# Words up to this length share passes; lattice entries held at once, 8 bytes each.
SHORT_WORD, ENTRIES = 32, 1 << 18
# Bytes of text that are sampled at once: its words share their lattices. Takes some 40 times as much memory.
SAMPLED_BYTES = 1 << 21
# Slots of a table of pieces; small enough to stay in a core's cache.
SLOTS = 1 << 18
# No piece goes on after a line break, or after a space that follows a letter.
UNITS = re.compile(r"\n| *[^ \n]+| +").findall
_STEP, _PRIME = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Numbers from 0 to below 1, fixed by the seed and 64-bit ``keys``."""
    x = np.full(1, SEED, "uint64")
    for key in keys:
        x = (x + np.asarray(key).astype("uint64")) * _STEP + _PRIME
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return (x >> np.uint64(11)).astype("float64") * 2.0**-53


def slots(hashes: np.ndarray, turn: int) -> np.ndarray:
    """A slot for each hash, another one in each turn."""
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93 + 2 * turn * 0x2545F491) >> np.uint64(46)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each row of characters, the empty one first."""
    found = np.zeros((len(codes), codes.shape[1] + 1), "uint64")
    for i in range(codes.shape[1]):
        found[:, i + 1] = found[:, i] * _STEP + (codes[:, i].astype("uint64") + np.uint64(1)) * _PRIME
    return found


class Lattice:
    """The pieces of a SentencePiece model file with weights.

    A BPE model has ranks in place of probabilities: the piece of rank r weighs
    ``(r + 1) ** -alpha``. Characters without a piece are written as their bytes.
    """

    def __init__(self, path: str, alpha: float):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.weights: dict[str, tuple[float, int]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
                continue
            text = piece.replace("▁", " ")
            self.bytes_of.append(text.encode())
            if not (model.is_control(i) or model.is_unknown(i)) and " " not in text.lstrip(" ") and "\n" not in text:
                self.weights[text] = (float(len(self.weights) + 1) ** -alpha, i)
        self.longest = max(map(len, self.weights))
        self.fallback = float(len(self.weights) + 1) ** -alpha
        hashed = {0: (0.0, 0)} | {int(prefix_hashes(np.array([[*map(ord, text)]]))[0, -1]): entry for text, entry in self.weights.items()}
        self.hashes = np.array(sorted(hashed), "uint64")
        self.hashed_weights, self.hashed_ids = (np.array([hashed[h][k] for h in self.hashes.tolist()]) for k in (0, 1))
        # Each piece has a slot of a table. A slot that several want is negative, and the others have one in a second table.
        every, own = np.arange(len(self.hashes), dtype="int32"), slots(self.hashes, 0)
        self.first, self.second = np.zeros((2, SLOTS), "int32")
        self.first[own] = every
        lost = every[self.first[own] != every]
        self.first[own[lost]] = -np.abs(self.first[own[lost]])
        self.turn = next(t for t in itertools.count(1) if len(np.unique(slots(self.hashes[lost], t))) == len(lost))
        self.second[slots(self.hashes[lost], self.turn)] = lost
        self.powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(self.longest, _STEP))))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``hashes`` among the pieces, and which of them are there."""
        at = self.first[slots(hashes, 0)]
        shared = np.nonzero(at < 0)
        at[shared] *= -1
        other = self.hashes[at[shared]] != hashes[shared]
        at[shared] = np.where(other, self.second[slots(hashes[shared], self.turn)], at[shared])
        return at, self.hashes[at] == hashes

    def own_bytes(self, character: str) -> list[int]:
        """The ids of a character that has no piece."""
        return [self.byte_ids[b] for b in character.encode()]

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length, given as rows of characters: (chances, ids) by end, word and
        length of the piece that closes there. Chances add up from the shortest piece on; the
        id of a character without a piece is its code, negative."""
        words, length = codes.shape
        widest = min(length, self.longest)
        chances, ids = np.ones((length + 1, words, widest), "float32"), np.zeros((length + 1, words, widest), "int32")
        hashes, reach = prefix_hashes(codes), np.ones((words, length + 1))
        for end in range(1, length + 1):
            # All pieces that close here, the shortest first.
            widths = np.arange(1, min(end, widest) + 1)
            at, known = self.find(hashes[:, end, None] - hashes[:, end - widths] * self.powers[widths])
            weights, own = self.hashed_weights[at] * known, self.hashed_ids[at]
            bare = np.flatnonzero(~known[:, 0])
            if bare.size:
                code = codes[bare, end - 1].astype("int64")
                weights[bare, 0] = self.fallback ** (1 + (code > 0x7F) + (code > 0x7FF).astype(int) + (code > 0xFFFF))
                own[bare, 0] = -code - 1
            ids[end, :, :len(widths)] = own
            total = np.cumsum(reach[:, end - widths] * weights, axis=1)
            reach[:, end] = total[:, -1]
            chances[end, :, :len(widths)] = total / total[:, -1:]
            # Only ratios matter, and only among the starts still in reach.
            small = np.flatnonzero(reach[:, end] < 1e-100)
            reach[small, max(0, end + 1 - widest):end + 1] *= 1e100
        return chances, ids

    def long_word(self, word: str, draws: Iterator[float]) -> list[int]:
        """Sampled ids of one word of any length, character by character."""
        reach, steps = [1.0], [[]]
        for end in range(1, len(word) + 1):
            total, found = 0.0, []
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                weight, own = self.weights.get(word[start:end], (0.0, -1))
                if end - start == 1 and not weight:
                    weight = self.fallback ** len(word[start].encode())
                if weight and reach[start]:
                    total += reach[start] * weight
                    found.append((total, start, own))
            steps.append(found)
            reach.append(total)
            if total < 1e-150:
                # Only ratios matter, and only among the starts still in reach.
                low = max(0, end + 1 - self.longest)
                reach[low:] = [r * 1e150 for r in reach[low:]]
        end, found = len(word), []
        while end:
            draw = next(draws) * steps[end][-1][0]
            _, start, own = next((s for s in steps[end] if draw < s[0]), steps[end][-1])
            found.append([own] if own >= 0 else self.own_bytes(word[start]))
            end = start
        return [i for ids in reversed(found) for i in ids]

    def sample_texts(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Ids of each text, the same for the same text and key."""
        split = [UNITS(" " + t) for t in texts]
        counts, units = np.array([len(x) for x in split]), [*itertools.chain.from_iterable(split)]
        place = {w: i for i, w in enumerate(dict.fromkeys(units))}
        word, row = np.fromiter(map(place.__getitem__, units), "int64", len(units)), np.repeat(np.arange(len(texts)), counts)
        number = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        words, lengths = [*place], np.fromiter(map(len, place), "int64", len(place))
        sizes = np.minimum(lengths, SHORT_WORD + 1).astype("uint8")[word]
        order = np.argsort(sizes, kind="stable")
        edges = np.searchsorted(sizes[order], np.arange(SHORT_WORD + 2))
        found = []  # (place of the word, first character, id)
        for length in range(1, SHORT_WORD + 1):
            own, used = np.flatnonzero(lengths == length), order[edges[length]:edges[length + 1]]
            used = used[np.argsort(word[used])]
            block = max(1, ENTRIES // (length * min(length, self.longest)))
            for low in range(0, len(own), block):
                part = own[low:low + block]
                codes = np.frombuffer("".join([words[i] for i in part.tolist()]).encode("utf-32-le", "surrogatepass"), "uint32").reshape(-1, length)
                chances, ids = self.forward(codes)
                here = used[slice(*np.searchsorted(word[used], (part[0], part[-1] + 1)))]
                at, end = np.searchsorted(part, word[here]), np.full(len(here), length)
                while len(here):
                    draw = uniform(keys[row[here]], number[here], end)
                    width = np.minimum((chances[end, at] <= draw[:, None]).sum(1), chances.shape[2] - 1)
                    found.append((here, end - width - 1, ids[end, at, width]))
                    end = end - width - 1
                    left = end > 0
                    here, at, end = here[left], at[left], end[left]
        special: list[list[int]] = []
        for i in order[edges[-1]:].tolist():
            draws = (float(uniform(keys[row[i]], number[i], k)[0]) for k in itertools.count())
            special.append(self.long_word(words[word[i]], draws))
            found.append((np.array([i]), np.zeros(1, "int64"), np.array([-0x110000 - len(special)])))
        if not found:
            return [np.empty(0, "int32")] * len(texts)
        where, start, ids = (np.concatenate([f[k] for f in found]) for k in range(3))
        ids = ids[np.argsort(where * (SHORT_WORD + 1) + start)].astype("int64")
        cuts = np.cumsum(np.bincount(row[where], minlength=len(texts)))[:-1]
        return [x.astype("int32") if x.min(initial=0) >= 0 else np.array([i for own in x.tolist() for i in (
            (own,) if own >= 0 else special[-own - 0x110001] if own < -0x110000 else self.own_bytes(chr(-own - 1)))], "int32")
            for x in np.split(ids, cuts)]

    def sample(self, text: str, key: int) -> list[int]:
        """Ids of ``text``; the same for the same ``key``."""
        return self.sample_texts([text], np.array([key]))[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` came from."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


@functools.lru_cache(maxsize=1)
def lattice(path: str, alpha: float) -> Lattice:
    """The worker's lattice; it outlives a task."""
    return Lattice(path, alpha)


def sample_pieces(docs: DataFrame, model: str, alpha: float = ALPHA) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): piece_ids, n_pieces and lossless (whether decoding
    them gave the text again).

    A null text gives null ids, an empty one the id of its leading space. Rows with the same
    doc_id and text are cut alike; other columns are ignored.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model, alpha)
        for batch in text_chunks(batches, size=SAMPLED_BYTES):
            texts, keys = batch.column("text").to_pylist(), batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy()
            ids = [None if t is None else i for t, i in zip(texts, pieces.sample_texts([t or "" for t in texts], keys))]
            same = [None if t is None else pieces.decode(i.tolist()) == t for t, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([None if i is None else len(i) for i in ids], pa.int64()), pa.array(same, pa.bool_())],
                ["doc_id", "piece_ids", "n_pieces", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(
        sample, "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return sample_pieces(spark.read.parquet(f"{base}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
