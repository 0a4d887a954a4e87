"""Removing passages that occur more than once in a corpus, by suffix arrays.

Every window of ``LENGTH`` bytes has an anchor: the run of ``GRAM`` bytes in it with the
smallest hash. Equal windows have equal anchors, so windows are dealt to tasks by anchor,
neighbours with the same anchor together. Equal stretches are settled at once; where an
anchor has different surroundings, a suffix array over blocks counted from the anchor finds
the windows that still agree. An anchor with more surroundings than one array should hold
has its windows dealt out again, each by its own content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.suffix_array import suffix_array
from engagekit.llm.text import as_bytes, mix, text_chunks
from engagekit.operators.ordering import materialize

LENGTH, GRAM, BLOCK = 200, 32, 20
# Bytes of surroundings under one suffix array.
ARRAY_BYTES = 2 << 20
# Surroundings of several anchors share one array up to this size: comparing them takes some 70 times as much memory.
SHARED_BYTES = 256 << 10
_STEP = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    values, width = mix((data.astype("uint64") + np.uint64(1)) * _STEP), 1
    while width < GRAM:
        values = values[:-width] * _STEP + mix(values[width:])
        width *= 2
    return mix(values)


def anchored_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and end of bytes of each run of windows with one anchor."""
    grams = gram_hashes(np.frombuffer(text, "uint8"))
    least, width, reach = grams, 1, LENGTH - GRAM + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:])
    # A run ends where the smallest hash changes, or where its first occurrence falls out.
    new = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])
    first = np.flatnonzero(np.concatenate(([True], new)))
    return least[first].view("int64"), first, np.append(first[1:], len(least)) - 1 + LENGTH


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor and content: those with a twin (``repeated``), and one of
    each content where the anchor has several (``compared``)."""
    columns = ["anchor", "content", "text_key", "start", "stop"]
    rows = np.zeros((5, 0), "int64")
    before: tuple = (None, None)
    pending = None  # the first run of the latest content: its row, twin, whether others precede it

    def advance(rows: np.ndarray) -> pa.RecordBatch:
        nonlocal before, pending
        anchor, content = rows[0], rows[1]
        known = before[0] is not None
        near = np.concatenate(([known and anchor[0] == before[0]], anchor[1:] == anchor[:-1]))
        twin = near & np.concatenate(([known and content[0] == before[1]], content[1:] == content[:-1]))
        repeated = (twin | np.append(twin[1:], False))[:-1]
        leads = np.flatnonzero(~twin[:-1])
        settled = []
        if pending is not None and (leads.size or not twin[-1]):
            follows = near[leads[0]] if leads.size else near[-1]
            if pending[2] or follows:
                settled.append(np.append(pending[0], [pending[1], 1]))
            pending = None
        if leads.size:
            follows = np.append(near[leads[1:]], near[-1] and not twin[-1])
            more = near[leads] | follows
            open_ = twin[-1]  # the last content may go on
            closed = leads[:-1] if open_ else leads
            chosen = closed[more[:len(closed)]]
            settled += list(np.vstack((rows[:, chosen], repeated[chosen], np.ones(len(chosen), "int64"))).T)
            if open_:
                pending = (rows[:, leads[-1]], True, bool(near[leads[-1]]))
        twins = np.flatnonzero(repeated)
        found = np.vstack((rows[:, twins], np.ones((1, len(twins)), "int64"), np.zeros((1, len(twins)), "int64")))
        if settled:
            found = np.hstack((found, np.array(settled, "int64").T))
        if rows.shape[1] > 1:
            before = (anchor[-2], content[-2])
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c) for c in found[:5]), pa.array(found[5].astype(bool)), pa.array(found[6].astype(bool))],
            [*columns, "repeated", "compared"])

    for batch in batches:
        if batch.num_rows:
            rows = np.hstack((rows[:, -1:], np.array([batch.column(c).to_numpy() for c in columns])))
            yield advance(rows)
    if rows.shape[1]:
        last = rows[:, -1:]
        yield advance(np.hstack((last, last + np.array([[1], [0], [0], [0], [0]]))))


def common_windows(texts: list[bytes], anchors: np.ndarray) -> list[np.ndarray]:
    """For each text around an anchor, which of its windows occur again in ``texts``."""
    data, sizes = np.frombuffer(b"".join(texts), "uint8"), np.array([len(t) for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    owner = np.repeat(np.arange(len(texts)), sizes)
    grams = gram_hashes(data)
    hits = np.flatnonzero((grams == anchors.view("uint64")[owner[:len(grams)]]) & (owner[:len(grams)] == owner[GRAM - 1:]))
    _, firsts = np.unique(owner[hits], return_index=True)
    phase = (hits[firsts] - begins) % BLOCK

    # One symbol per block of each text, and a separator of its own after each text.
    counts = (sizes - phase) // BLOCK
    heads = np.concatenate(([0], np.cumsum(counts + 1)[:-1]))
    of = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[of] + phase[of] + BLOCK * number
    codes = np.zeros(len(at), "uint64")
    for k in range(BLOCK):
        codes = mix(codes * _STEP + data[at + k])
    symbols = np.empty(int((counts + 1).sum()), "int64")
    symbols[heads + counts] = np.arange(len(texts))
    symbols[heads[of] + number] = np.unique(codes, return_inverse=True)[1] + len(texts)

    # Neighbours in the suffix array that agree in all whole blocks of a window form a class.
    blocks = LENGTH // BLOCK - 1
    order = suffix_array(symbols)
    padded = np.append(symbols, np.full(blocks, -1))
    same = np.ones(len(order) - 1, bool)
    for k in range(blocks):
        same &= padded[order[1:] + k] == padded[order[:-1] + k]
    classes = np.empty(len(order), "int64")
    classes[order] = np.cumsum(np.concatenate(([0], ~same)))

    # The bytes before the first and after the last whole block complete a window.
    windows = sizes - LENGTH + 1
    of = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    lead = (phase[of] - offset) % BLOCK
    keys = mix(classes[heads[of] + (offset + lead - phase[of]) // BLOCK].astype("uint64") * _STEP + lead.astype("uint64"))
    at = begins[of] + offset
    for k in range(BLOCK):
        keys = mix(keys * _STEP + data[at + k + np.where(k >= lead, LENGTH - BLOCK, 0)])
    ordered = np.sort(keys)
    again = np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]])
    return np.split(again, np.cumsum(windows)[:-1])


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the texts around anchors as a run of its own."""
    for batch in batches:
        for low in range(0, batch.num_rows, 1024):
            rows = batch.slice(low, 1024)
            texts = rows.column("around").to_pylist()
            anchor, key, start = (rows.column(c).to_numpy() for c in ("anchor", "text_key", "start"))
            sizes = np.array([len(t) for t in texts])
            windows = sizes - LENGTH + 1
            of = np.repeat(np.arange(len(texts)), windows)
            offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
            grams, at = gram_hashes(np.frombuffer(b"".join(texts), "uint8")), (np.cumsum(sizes) - sizes)[of] + offset
            content = np.zeros(len(at), "uint64")
            for step in (*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM):
                content = mix(content * _STEP + grams[at + step])
            first = start[of] + offset
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor[of], content.view("int64"), key[of], first, first + LENGTH)],
                                             ["anchor", "content", "text_key", "start", "stop"])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows from texts sorted by anchor."""
    held: list[tuple] = []
    size = 0

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = []
        for (_, key, start, repeated, _), again in zip(rows, common_windows(
                [r[4] for r in rows], np.array([r[0] for r in rows], "int64"))):
            if not repeated and again.any():
                edges = np.flatnonzero(np.diff(np.concatenate(([False], again, [False])).astype("int8"))) + start
                found += [(key, a, b - 1 + LENGTH) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))],
                                          ["text_key", "start", "stop"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "text_key", "start", "repeated", "around"))):
            if size > SHARED_BYTES and row[0] != held[-1][0]:
                yield spans(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield spans(held)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_key, spans) of the texts with bytes to remove; ``docs`` has text_key, doc_id, text."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in text_chunks(batches):
            found = []
            for key, text in zip(batch.column("text_key").to_pylist(), as_bytes(batch)):
                # Two copies tell as much as any number of them.
                if len(text) < LENGTH or seen.get(key, 0) > 1:
                    continue
                seen[key] = seen.get(key, 0) + 1
                anchor, start, stop = anchored_runs(text)
                content = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), stop.tolist())),
                                      "uint64", len(start))
                found.append(np.vstack((anchor, content.view("int64"), np.full(len(start), key), start, stop)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack(found)],
                                                 ["anchor", "content", "text_key", "start", "stop"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = [(r["anchor"], key, r["start"], r["repeated"], text[r["start"]:r["stop"]])
                    for key, text, own in zip(batch.column("text_key").to_pylist(), as_bytes(batch), batch.column("runs").to_pylist())
                    for r in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
                ["anchor", "text_key", "start", "repeated", "around"])

    fields = "anchor long, content long, text_key long, start long, stop long"
    found = materialize(docs.select("text_key", "text").mapInArrow(runs, fields).repartition("anchor")
                        .sortWithinPartitions("anchor", "content", "text_key", "start")
                        .mapInArrow(settle, f"{fields}, repeated boolean, compared boolean"))
    compared = found.where("compared")
    large = materialize(compared.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("size"))
                        .where(F.col("size") > ARRAY_BYTES).select("anchor"))
    # Of equal texts, one is enough.
    one = docs.groupBy("text_key").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("one"))

    def around(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "stop", "repeated")).alias("runs"))
        texts = docs.select("text_key", "text", F.coalesce("doc_id", F.lit(-1)).alias("one")).join(
            wanted.join(one, "text_key"), ["text_key", "one"])
        return texts.select("text_key", "text", "runs").mapInArrow(
            surroundings, "anchor long, text_key long, start long, repeated boolean, around binary")

    partial = around(compared.join(large, "anchor", "left_anti")).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "text_key long, start long, stop long")
    single = (around(compared.join(large, "anchor", "left_semi")).mapInArrow(single_windows, fields)
              .repartition("anchor", "content").sortWithinPartitions("anchor", "content", "text_key", "start")
              .mapInArrow(settle, f"{fields}, repeated boolean, compared boolean"))
    return (found.union(single).where("repeated and not compared").select("text_key", "start", "stop").union(partial)
            .groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def cut(text: Column | str, spans: Column | str, characters: bool = False) -> Column:
    """Struct of what is left of ``text`` without ``spans`` (kept), the bytes removed and
    the number of separate stretches removed. With ``characters``, nothing is left of a
    character that was cut in half."""

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            text, kept, end, runs = text or b"", [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in own or ()):
                if start > end or not runs:
                    kept.append(text[end:start])
                    runs += 1
                end = max(end, stop)
            left = b"".join([*kept, text[end:]])
            rows.append({"kept": left.decode(errors="ignore").encode() if characters and runs else left,
                         "n_removed": len(text) - len(left), "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return remove(text, spans)


def remove_repeats(docs: DataFrame, characters: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, ...): ``row`` with its columns, and ``repeats`` with
    the text's bytes outside all 200-byte strings that also start elsewhere, in any document
    or the same.

    Null and short texts lose nothing; overlapping occurrences count; equal texts of 200
    bytes or more lose everything; strings never cross documents. With ``characters``, what is
    kept has no halves of characters.
    """
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("text_key"))
    spans = repeated_spans(keyed.select("text_key", "row.doc_id", "text"))
    return keyed.join(spans, "text_key", "left").select("row", cut("text", "spans", characters).alias("repeats"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text`` and ``n_chars`` counted anew.
    A character cut in half goes as a whole."""
    # A second Python function after the first would keep twice the workers, with all their memory.
    left = remove_repeats(docs, characters=True)
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept").cast("string")).otherwise(F.col("row.text"))
    left = left.select("row.*", text.alias("__left")).drop("text").withColumnRenamed("__left", "text")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated 200-byte strings, in how many
    stretches, and the SHA-256 of the others."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
