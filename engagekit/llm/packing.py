"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into full sequences and one remainder. Only the histogram of remainder
lengths, at most one entry per length, decides the packing: lengths are placed longest
first, each into the emptiest pack that has room ("shortest pack first"), and packs with
the same content are one pattern with a count. Documents then take their places by their
rank among the remainders of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm.text import as_bytes, text_chunks, word_encoder
from engagekit.operators.ordering import materialize

SEQUENCE = 2048
END_ID = 1
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "task long, local_rank long")

Pattern = tuple[int, tuple[tuple[int, int], ...]]


def pack_histogram(histogram: dict[int, int], size: int) -> list[Pattern]:
    """Patterns ``(count, ((length, copies), ...))`` that hold every length of ``histogram``.

    >>> pack_histogram({5: 1, 3: 2}, 8)
    [(1, ((5, 1), (3, 1))), (1, ((3, 1),))]
    """
    opened: dict[int, list[Pattern]] = {}
    full: list[Pattern] = []

    def put(space: int, pattern: Pattern) -> None:
        (opened.setdefault(space, []) if space else full).append(pattern)

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max(opened, default=0)
            if space < length:
                put(size - length, (left, ((length, 1),)))
                left = 0
                continue
            count, items = opened[space].pop()
            if not opened[space]:
                del opened[space]
            fit = min(space // length, max(1, left // count))
            used = min(count, left // fit)
            if used < count:
                put(space, (count - used, items))
            put(space - fit * length, (used, (*items, (length, fit))))
            left -= used * fit
    return full + [p for group in opened.values() for p in group]


def slots(patterns: list[Pattern]) -> pd.DataFrame:
    """Where the remainders of each length go: from rank ``first`` on, one per sequence
    from ``sequence`` on, at ``offset``. Sorted by length and first rank."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for count, items in patterns:
        offset = 0
        for length, copies in items:
            for _ in range(copies):
                rows.append((length, taken[length], sequence, offset))
                taken[length] += count
                offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "first"], ignore_index=True)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """One row per piece, ranked within its task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in text_chunks(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(as_bytes(batch))):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start:4 * (start + size)]
                    length = len(piece) // 4
                    rows.append((doc, start, length, zlib.crc32(piece), total, task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "local_rank"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in sequences of at most ``size`` tokens.

    One row per piece: doc_id, start (its document's ids before it), length, ids_crc32 (of
    the little-endian 32-bit ids), doc_tokens (with the end id 1), sequence_id, offset in
    the sequence. ``tokenizer`` is a tokenizer file that drops white space. A null or empty
    text is its end id alone; equal rows are packed once each; other columns are ignored;
    an empty table gives no rows.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer, size))
    counts = materialize(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = slots(pack_histogram(histogram, size))
    scale = 1 + max(histogram.values(), default=0)
    keys = places["length"].to_numpy() * scale + places["first"].to_numpy()
    first, sequence, offset = (places[c].to_numpy() for c in ("first", "sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = np.searchsorted(keys, rows["length"].to_numpy() * scale + rows["rank"].to_numpy(), "right") - 1
            rows["sequence_id"] = sequence[at] + rows["rank"].to_numpy() - first[at]
            rows["offset"] = offset[at]
            yield rows.drop(columns="rank")

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["task", "length"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("earlier") + F.col("local_rank")).alias("rank"))
    return ranked.mapInPandas(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                     "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
