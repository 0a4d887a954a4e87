"""Aligning two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same byte, the text
falls apart, and the tokens between two such ends form a group. A range of bytes yields a
fragment: its tokens in order and how many of each side lie between common ends. The first
and the last count are open, because their groups may go on in the neighbouring ranges; all
others are closed. Joining two fragments adds the last counts of the left to the first of
the right, which is associative, so the ranges of a very long text are read in many
tasks and joined in a tree.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import BYTE_LETTERS, text_chunks
from engagekit.operators.ordering import materialize

# Bytes of a text that are read at once; longer texts are divided.
RANGE_BYTES = 1 << 16
# Fragments that one step of the tree joins.
FAN = 16
# Links of pairs with more than this share of all links are counted without a shuffle. There are at most 1 / share.
FREQUENT = 1 / 200_000
# Where byte-level tokenizers of this kind cut a text before they join bytes.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Neither tokenizer joins characters across a space between two other characters.
BREAK = re.compile(rb"(?<=[!-~]) (?=[!-~])")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<long>"


class Fragment(NamedTuple):
    """Token ids of both sides, and how many of each lie between common ends: one count more than ends."""

    a: np.ndarray
    b: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray

    def join(self, right: Fragment) -> Fragment:
        """This range and the one that follows it as one."""
        def counts(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.concatenate((x[:-1], [x[-1] + y[0]], y[1:]))
        return Fragment(np.concatenate((self.a, right.a)), np.concatenate((self.b, right.b)),
                        counts(self.a_counts, right.a_counts), counts(self.b_counts, right.b_counts))


def fragment(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of tokens ``a`` and ``b`` that end at the given bytes."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    counts = [np.diff(np.concatenate(([0], np.searchsorted(ends, common, "right"), [len(ends)]))) for ends in (a_ends, b_ends)]
    return Fragment(a, b, *counts)


class TokenizerPair:
    """A byte-level tokenizer that gets a space before the text, and a SentencePiece model that adds its own."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        letters = {chr(BYTE_LETTERS.get(x, x)): x for x in range(256)}
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in Tokenizer.from_file(byte_level).get_vocab(with_added_tokens=False).items()}
        # The ids follow the order of the merges, so they can serve as ranks; this encoder is four times as fast.
        self.byte_level = Encoding("byte_level", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=pieces)
        words = {i: token for token, i in ranks.items()}
        self.a_bytes = [words.get(i, b"") for i in range(max(words) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(len(self.pieces)) for p in [self.pieces.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        # How a token is written inside its group, and as the last of its side there.
        self.written = [str(i) + end for t, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(t)) for end in ends]

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Token ids of texts that begin with a space; None where they don't give back the text."""
        plain = [t.decode("utf-8", "replace") for t in texts]
        for text, a, b in zip(texts, map(self.byte_level.encode_ordinary, plain),
                              self.pieces.encode([t[1:] for t in plain], num_threads=1)):
            same = (b"".join(map(self.a_bytes.__getitem__, a)) == text == b"".join(map(self.b_bytes.__getitem__, b)))
            yield (np.array(a, "int64"), np.array(b, "int64")) if same and len(text) > 1 else None

    def fragments(self, texts: list[bytes]) -> tuple[Fragment, np.ndarray]:
        """One fragment of whole ``texts`` behind each other, and where each one's groups end in it.
        Texts without tokens have no groups."""
        found = list(self.encode(texts))
        kept = [x for x in found if x]
        sides = [np.concatenate([np.empty(0, "int64"), *[x[k] for x in kept]]) for k in (0, 1)]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip((self.a_sizes, self.b_sizes), sides)]
        common = np.intersect1d(*ends, assume_unique=True)
        lengths = [len(t) if x else 0 for t, x in zip(texts, found)]
        return fragment(*sides, *ends), np.searchsorted(common, np.cumsum(lengths), "right")


@functools.lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The worker's tokenizers; they outlive a task."""
    return TokenizerPair(byte_level, pieces)


def distinct_counts(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order and the sum of ``times`` of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def links(found: Fragment, group_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, id of a, id of b, times) of the links in closed groups, which lie in the given documents."""
    na, nb = found.a_counts[:-1], found.b_counts[:-1]
    group_a, group_b = (np.repeat(np.arange(len(n)), n) for n in (na, nb))
    single = (na == 1) & (nb == 1)
    one_a, one_b = single[group_a], single[group_b]
    # In larger groups equal ids are counted first, so a long run of one token stays small.
    (key_a, times_a), (key_b, times_b) = (
        distinct_counts(group[~one] << 32 | ids[~one], np.ones((~one).sum(), "int64"))
        for group, one, ids in ((group_a, one_a, found.a), (group_b, one_b, found.b)))
    low, high = (np.searchsorted(key_b >> 32, key_a >> 32, side) for side in ("left", "right"))
    left = np.repeat(np.arange(len(key_a)), high - low)
    right = np.arange(len(left)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[left]
    ids = (1 << 32) - 1
    doc = group_doc[np.concatenate((group_a[one_a], key_a[left] >> 32))]
    a, b = np.concatenate((found.a[one_a], key_a[left] & ids)), np.concatenate((found.b[one_b], key_b[right] & ids))
    times = np.concatenate((np.ones(one_a.sum(), "int64"), times_a[left] * times_b[right]))
    keys, times = distinct_counts(doc << 40 | a << 20 | b, times)
    return keys >> 40, keys >> 20 & 0xFFFFF, keys & 0xFFFFF, times


def aligned(found: Fragment, ends: np.ndarray, pair: TokenizerPair) -> pa.RecordBatch:
    """One row per document of a fragment, whose closed groups end at ``ends``."""
    rows = len(ends)
    na, nb = found.a_counts[:-1], found.b_counts[:-1]
    n_groups = np.diff(ends, prepend=0)
    doc, a, b, times = links(found, np.repeat(np.arange(rows), n_groups))
    cuts = np.searchsorted(doc, np.arange(rows + 1)).astype("int32")

    def per_doc(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values)))[ends], prepend=0)

    # Tokens in the order in which they are written: by group, side a first.
    place = np.concatenate([np.repeat(np.arange(len(n)) * 2 + side, n) for side, n in enumerate((na, nb))])
    last = np.zeros(len(place), "int64")
    last[np.cumsum(na) - 1] = 1
    last[len(found.a) + np.cumsum(nb) - 1] = 1
    codes = np.concatenate((found.a, found.b + len(pair.a_bytes))) * 2 + last
    written = map(pair.written.__getitem__, codes[np.argsort(place, kind="stable")].tolist())
    tokens_a, tokens_b = per_doc(na), per_doc(nb)
    groups = ["".join(itertools.islice(written, n))[:-1] for n in (tokens_a + tokens_b).tolist()]
    return pa.RecordBatch.from_arrays(
        [pa.array(tokens_a), pa.array(tokens_b), pa.array(n_groups.astype("int64")), pa.array(per_doc(na * nb)), pa.array(groups),
         *[pa.ListArray.from_arrays(cuts, pa.array(x, t)) for x, t in ((a, pa.int32()), (b, pa.int32()), (times, pa.int64()))]],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"])


def text_ranges(text: bytes, size: int) -> Iterator[tuple[bytes, int, int]]:
    """Ranges of about ``size`` bytes of a text that begins with a space: the words around each
    range, and where it begins and ends in them.

    A range ends anywhere, also within a word; the whole word is read on both sides then. No
    range ends inside a stretch without a break that is longer than ``size``."""
    edges, spaces = [(0, 0, 0)], iter([m.start() for m in BREAK.finditer(text)])
    before, after = 0, next(spaces, len(text))
    for edge in range(size, len(text), size):
        while after <= edge and after < len(text):
            before, after = after, next(spaces, len(text))
        if after - before <= size:
            edges.append((before, edge, after))
    edges.append((len(text), len(text), len(text)))
    for (start, low, _), (_, high, stop) in zip(edges, edges[1:]):
        yield text[start:stop], low - start, high - start


def long_texts(texts: DataFrame, byte_level: str, pieces: str, size: int) -> DataFrame:
    """``aligned`` rows of ``texts`` (key, text), whose ranges are read and joined across tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                for part, (words, low, high) in enumerate(text_ranges(b" " + text, size)):
                    yield pa.RecordBatch.from_pylist([{"key": key, "part": part, "words": words, "low": low, "high": high}])

    fields = ["key", "part", "whole", *Fragment._fields]
    schema = "key string, part long, whole boolean, a binary, b binary, a_counts binary, b_counts binary"

    def row(key: str, part: int, found: Fragment | None) -> dict:
        return dict(zip(fields, (key, part, found is not None, *[x.astype("int64").tobytes() for x in found or ()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for r in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            ids, found = next(pair.encode([r["words"]])), None
            if ids:
                ends = [np.cumsum(sizes[x]) for sizes, x in zip((pair.a_sizes, pair.b_sizes), ids)]
                inside = [(e > r["low"]) & (e <= r["high"]) for e in ends]
                found = fragment(*[x[i] for x, i in zip(ids, inside)], *[e[i] for e, i in zip(ends, inside)])
            yield pa.RecordBatch.from_pylist([row(r["key"], r["part"], found)], pa_schema)

    def join(rows: pa.Table) -> pa.Table:
        parts = sorted(rows.to_pylist(), key=lambda r: r["part"])
        found = None
        if all(r["whole"] for r in parts):
            found = functools.reduce(Fragment.join, (Fragment(*[np.frombuffer(r[f], "int64") for f in Fragment._fields]) for r in parts))
        return pa.Table.from_pylist([row(parts[0]["key"], parts[0]["part"] // FAN, found)], pa_schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, none = tokenizer_pair(byte_level, pieces), np.empty(0, "int64")
        for r in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            found = Fragment(*[np.frombuffer(r[f], "int64") for f in Fragment._fields]) if r["whole"] else Fragment(none, none, *[np.zeros(1, "int64")] * 2)
            out = aligned(found, np.array([len(found.a_counts) - 1]), pair)
            yield pa.RecordBatch.from_arrays([pa.array([r["key"]]), *out.columns], ["key", *out.schema.names])

    pa_schema = pa.schema([("key", pa.string()), ("part", pa.int64()), ("whole", pa.bool_()), *[(f, pa.binary()) for f in Fragment._fields]])
    longest = texts.agg(F.max(F.octet_length("text"))).first()[0] or 0
    ranges = texts.mapInArrow(cut, "key string, part long, words binary, low long, high long")
    found = ranges.repartition("key", "part").mapInArrow(read, schema)
    parts = longest // size + 1
    while parts > 1:
        found = found.groupBy("key", F.floor(F.col("part") / FAN)).applyInArrow(join, schema)
        parts = -(-parts // FAN)
    return found.mapInArrow(finish, f"key string, {ALIGNED}")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, size: int = RANGE_BYTES) -> DataFrame:
    """Tokens of both tokenizers for each row of ``docs`` (doc_id, text), in groups that end at a common byte.

    Returns doc_id, n_a, n_b, n_groups, n_links (pairs of tokens that share a group),
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and the linked pairs of ids as three lists:
    ``a``, ``b`` and how many ``times`` they are linked. ``byte_level`` is a byte-level
    BPE tokenizer file whose ids follow its merges, and ``pieces`` a SentencePiece model; the
    ids of both lie below 2**20, and names of special tokens in a text are plain text.
    Texts that are null or empty, or whose tokens don't give back their bytes, have no
    tokens: zeros, an empty text and empty lists. Repeated rows and rows without a doc_id
    are kept; other columns are ignored; no rows give no rows.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for batch in text_chunks(batches, size=4 * RANGE_BYTES):
            texts = [b" " + t for t in batch.column("text").cast(pa.binary()).to_pylist()]
            out = aligned(*pair.fragments(texts), pair)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out.columns], ["doc_id", *out.schema.names])

    short = rows.where(F.octet_length("text") <= size).mapInArrow(read, f"doc_id {doc_type}, {ALIGNED}")
    # Equal long texts are read once; only their digests travel with the documents.
    long = rows.where(F.octet_length("text") > size).withColumn("key", F.sha2("text", 256))
    found = long_texts(long.groupBy("key").agg(F.first("text").alias("text")), byte_level, pieces, size)
    return short.unionByName(long.select("doc_id", "key").join(found, "key").drop("key"))


def count_links(rows: DataFrame) -> DataFrame:
    """Per ``row`` of ``rows`` (row, a, b, times) with links: count_sum, the documents that hold
    a link's pair of ids, added up over its links; and n_best, its links whose pair has the
    highest count of all pairs with the same ``a``."""
    linked = rows.select("row", F.inline(F.arrays_zip("a", "b", "times")))
    counts = linked.groupBy("a", "b").agg(F.count("*").alias("docs"))
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = materialize(counts.join(best, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")))
    least = (counts.agg(F.sum("docs")).first()[0] or 0) * FREQUENT
    often, rare = counts.where(F.col("docs") > least), counts.where(F.col("docs") <= least)
    met = linked.join(F.broadcast(often), ["a", "b"], "left")
    sums = [F.sum(F.col("times") * F.col("docs")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")]
    seldom = met.where("docs is null").select("row", "a", "b", "times").join(rare, ["a", "b"])
    both = met.where("docs is not null").groupBy("row").agg(*sums).union(seldom.groupBy("row").agg(*sums))
    return both.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Aligned tokens of all documents: counts, a digest of the groups, and how common the links are in the whole table."""
    folder = os.environ["TOKENIZER_DIR"]
    rows = align_tokens(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = materialize(rows.withColumn("groups_sha256", digest).withColumn("row", F.monotonically_increasing_id()).drop("groups"))
    return rows.join(count_links(rows), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
