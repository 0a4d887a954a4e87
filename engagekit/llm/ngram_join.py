"""Similarity join of documents on their sets of word n-grams, by prefix trees.

Sets that can be similar share a signature, made of their least n-grams in several random
orders; sets that only have a passage in common rarely do. Groups of such sets are joined by
a prefix tree over their n-grams, most frequent first: near copies share a long trunk, its
overlap with a set is counted once, and a branch is left as soon as the lengths that remain
cannot reach the threshold.

A large group is cut into blocks. Only components matter, so each block is joined on its own
first, then one set of each component and block with the others like it. Most groups are one
component by then; what is still apart is compared with all blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.components import components
from engagekit.llm.text import as_bytes, mix, shingle_hashes, text_chunks
from engagekit.operators.ordering import materialize

WIDTH, PERCENT = 5, 80
# Orders that must agree for a shared signature, below a similarity of 90 % and from there on,
# and the chance of a similar pair to share no signature.
AGREE, MISSED = (6, 12), 1e-6
# N-grams in one block of a group; a tree and the sets that search it are one block each.
BLOCK_GRAMS = 500_000
# Rows of 64 marks each in the filter that spares texts a shuffle; every task may hold them, about 30 MB.
MARK_ROWS = 1 << 19


def differences(sizes: int | np.ndarray, percent: int) -> int | np.ndarray:
    """In how many elements two sets of ``sizes`` elements together may differ when
    100 * intersection >= percent * union."""
    return sizes * (100 - percent) // (100 + percent)


@functools.cache
def orders(percent: int) -> np.ndarray:
    """Random orders of the n-grams as odd multipliers, one row per signature.

    The least n-grams of two sets agree in one order with the chance of their similarity.
    There are so many signatures that the chance of a similar pair to share none is below
    ``MISSED``.
    """
    agree = AGREE[percent >= 90]
    alike = (percent / 100) ** agree
    rows = int(np.ceil(np.log(MISSED) / np.log1p(-alike))) if alike < 1 else 1
    return np.random.default_rng(2).integers(2**31, size=(rows, agree), dtype="uint32") * np.uint32(2) + np.uint32(1)


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two similar sets share one at least."""
    if not len(grams):
        return grams
    turns, short = orders(percent), grams.astype("uint32")
    least = np.full(turns.size, 2**32 - 1, "uint32")
    for low in range(0, len(short), 2048):
        np.minimum(least, np.multiply.outer(turns.ravel(), short[low:low + 2048]).min(axis=1), out=least)
    found = np.arange(len(turns), dtype="uint64")
    for column in least.reshape(turns.shape).T:
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + column)
    return found


def with_partners(sets: list[np.ndarray], percent: int) -> list[int]:
    """Positions of the sets that share enough n-grams with the others, taken together, to be
    similar to one of them."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes, left = np.bincount(owner, minlength=len(sets)), len(sets) + 1
    while True:
        held = np.bincount(owner, np.bincount(grams)[grams] > 1, len(sets))
        stay = (100 * held >= percent * sizes) & (held > 0)
        if stay.sum() == left or not stay.any():
            return np.flatnonzero(stay).tolist()
        left, kept = stay.sum(), stay[owner]
        owner, grams = owner[kept], grams[kept]


def prefix_tree(rows: list[tuple[int, np.ndarray]]) -> list[tuple[np.ndarray, int, int, list[int], list[int]]]:
    """Nodes (n-grams, smallest set, largest set, children, sets that end here) over ``rows``
    (position, sorted n-gram ranks). The root comes first."""
    rows = sorted(rows, key=lambda r: r[1].astype(">u4").tobytes())
    sizes = np.array([len(r[1]) for r in rows])
    nodes: list[tuple[np.ndarray, int, int, list[int], list[int]]] = []
    todo = [(0, len(rows), 0, -1)]
    while todo:
        low, high, depth, parent = todo.pop()
        a, b = rows[low][1], rows[high - 1][1]
        both = min(len(a), len(b))
        apart = np.flatnonzero(a[depth:both] != b[depth:both])
        end = depth + int(apart[0]) if apart.size else both
        here = low
        while here < high and sizes[here] == end:
            here += 1
        if parent >= 0:
            nodes[parent][3].append(len(nodes))
        own = len(nodes)
        nodes.append((a[depth:end], int(sizes[low:high].min()), int(sizes[low:high].max()), [], [r[0] for r in rows[low:here]]))
        while here < high:
            first, start = rows[here][1][end], here
            while here < high and rows[here][1][end] == first:
                here += 1
            todo.append((start, here, end, own))
    return nodes


def tree_links(sets: list[np.ndarray], left: list[int], right: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that join the components of the similar pairs between ``left`` and ``right``
    positions of ``sets``.

    The tree holds the left sets. All right sets walk it together: a node adds to the
    overlap of each, and those that its lengths rule out go no further.
    """
    able = set(with_partners(sets, percent))
    left, right = [i for i in left if i in able], [i for i in right if i in able]
    if not left or not right:
        return []
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), "int64")
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ranked = [np.sort(x) for x in np.split(rank[places], np.cumsum([len(s) for s in sets])[:-1])]
    nodes = prefix_tree([(i, ranked[i]) for i in left])

    # The right sets by n-gram; an n-gram that only one set has matches nothing.
    searching, several = np.array(right), int((counts > 1).sum())
    sizes = np.array([len(ranked[i]) for i in right])
    begins, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(right)), sizes)
    grams = np.concatenate([ranked[i] for i in right])
    order = np.argsort(grams, kind="stable")
    holders, edges = owner[order], np.searchsorted(grams[order], np.arange(several + 1)).tolist()
    places = owner * len(values) + grams

    component, links = np.arange(len(sets)), []
    todo = [(0, 0, np.arange(len(right)), np.zeros(len(right), "int64"))]
    while todo:
        at, depth, active, shared = todo.pop()
        own, smallest, largest, children, ends = nodes[at]
        size = sizes[active]
        near = (100 * np.minimum(size, largest) >= percent * np.maximum(size, smallest))
        if len(own):
            depth += len(own)
            found = [holders[edges[g]:edges[g + 1]] for g in own[:np.searchsorted(own, several)].tolist()]
            if found:
                shared = shared + np.bincount(np.concatenate(found), minlength=len(right))[active]
            passed = np.searchsorted(places, active * len(values) + own[-1], "right") - begins[active]
            near &= depth + passed - 2 * shared <= differences(size + largest, percent)
        active, shared, size = active[near], shared[near], size[near]
        if not active.size:
            continue
        for j in ends:
            similar = searching[active[100 * shared >= percent * (size + depth - shared)]]
            joined = np.setdiff1d(component[similar], component[j])
            if joined.size:
                links += [(j, i) for i in joined.tolist()]
                component[np.isin(component, joined)] = component[j]
        todo += [(child, depth, active, shared) for child in children]
    return links


def marked(rows: DataFrame, key: Column, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``key`` (a long) may be one of the keys in ``wanted``, its only column: all
    that are, and a few others. With ``left_anti``, all other rows. Nothing of ``rows`` is shuffled."""

    def place(k: Column) -> tuple[Column, Column]:
        spread = F.xxhash64(k)
        return F.pmod(spread, F.lit(MARK_ROWS)), F.pmod(F.shiftright(spread, 32), F.lit(64)).cast("int")

    at, bit = place(F.col(wanted.columns[0]))
    marks = wanted.select(at.alias("__at"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__bit")).groupBy(
        "__at").agg(F.bit_or("__bit").alias("__bits"))
    at, bit = place(key)
    return rows.join(F.broadcast(marks), (at == F.col("__at")) & (F.getbit("__bits", bit) == 1), how)


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles and component_id.

    Two documents are linked when 100 * |A and B| >= percent * |A or B| over their sets of
    ``width``-word shingles; component_id is the smallest doc_id reachable by links. A text
    shorter than one shingle is one shingle of all its words; null, empty and blank texts
    are linked with nothing. Equal sets are joined once for all their documents. Rows with a
    null doc_id link others but get a null component unless a numbered document is linked;
    rows that share a doc_id are documents of their own.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_chunks(batches):
            digests, sizes, keys = [], [], []
            for text in as_bytes(batch):
                grams = shingle_hashes(text, width)
                digest = int(mix(np.add.reduce(mix(grams), dtype="uint64", keepdims=True)).view("int64")[0]) if len(grams) else None
                new = digest is not None and digest not in seen
                if new:
                    seen.add(digest)
                digests.append(digest)
                sizes.append(len(grams))
                keys.append(signatures(grams, percent) if new else grams[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_key"), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype("int32"), np.concatenate(keys).view("int64"))],
                ["doc_id", "text_key", "digest", "n_shingles", "keys"])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = materialize(texts.mapInArrow(sets, "doc_id long, text_key long, digest long, n_shingles long, keys array<long>"))
    members = found.select("doc_id", "digest", "n_shingles")

    # Neighbours among the sets that share a signature, in the order of their digests.
    spread = found.select("digest", F.explode("keys").alias("key")).repartition("key").sortWithinPartitions("key", "digest")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = np.zeros(1, "int64"), np.zeros(1, "int64")
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, digests = (batch.column(c).to_numpy() for c in ("key", "digest"))
            if not first:
                keys, digests = np.concatenate((key, keys)), np.concatenate((digest, digests))
            first = False
            key, digest = keys[-1:], digests[-1:]
            near = (keys[1:] == keys[:-1]) & (digests[1:] != digests[:-1])
            pairs = np.unique(np.column_stack((digests[:-1][near], digests[1:][near])), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    groups = components(spread.mapInArrow(neighbours, "a long, b long"))
    least = F.min(F.struct("doc_id", "text_key"))
    chosen = found.groupBy("digest").agg(least.alias("one"), F.max("n_shingles").alias("n"))
    chosen = materialize(chosen.join(groups, chosen.digest == groups.node).select("digest", "component", "n", "one.*"))
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("blocks"))
    placed = materialize(chosen.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks")))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_chunks(batches):
            # Rows with the same text and doc_id are one set.
            fresh = [d not in seen and not seen.add(d) for d in batch.column("digest").to_pylist()]
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            held = [shingle_hashes(t, width).tobytes() for t in as_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("cells"), pa.array(held, pa.binary())],
                                             ["digest", "cells", "grams"])

    def join(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(g, "uint64") for g in rows.column("grams").to_pylist()]
        digests, side = rows.column("digest").to_numpy(), rows.column("side").to_numpy()
        left, right = (np.flatnonzero(side != k).tolist() for k in (1, 0))
        links = tree_links(sets, left, right, percent) if left and right else []
        a, b = (np.array([digests[pair[k]] for pair in links], "int64") for k in (0, 1))
        return pa.table({"a": a, "b": b})

    def joined(rows: DataFrame, cells: Column) -> DataFrame:
        """Links within the ``cells`` (component, x, y, side) of each set. Side 0 is compared with
        side 1 of the same cell, and side 2 with all."""
        own = F.xxhash64("text") == F.col("__key")
        wanted = rows.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "digest", cells.alias("cells"))
        texts = marked(docs.select("doc_id", "text"), F.xxhash64("doc_id", F.xxhash64("text")), wanted.select(F.xxhash64("__id", "__key")))
        # The same join at every size: the texts in question are spread by document.
        held = (texts.join(wanted.hint("merge"), own & F.col("doc_id").eqNullSafe(F.col("__id"))).select("digest", "cells", "text")
                .mapInArrow(grams, "digest long, cells array<struct<component: long, x: long, y: long, side: int>>, grams binary"))
        return held.select("digest", "grams", F.inline("cells")).groupBy("component", "x", "y").applyInArrow(join, "a long, b long")

    def cell(x: Column, y: Column, side: int) -> Column:
        return F.struct("component", x.cast("long").alias("x"), y.cast("long").alias("y"), F.lit(side).alias("side"))

    def numbers(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    def labelled(links: DataFrame) -> DataFrame:
        """The sets of the groups with several blocks, with their components so far."""
        return (placed.where("blocks > 1").join(components(links).select(F.col("node").alias("digest"), F.col("component").alias("label")),
                                                "digest", "left").withColumn("label", F.coalesce("label", "digest")))

    links = materialize(joined(placed, F.array(cell(F.col("block"), F.lit(0), 2))))
    if not placed.where("blocks > 1").isEmpty():
        # One set of each component in each block stands for it; two such blocks meet once.
        leaders = labelled(links).groupBy("component", "label", "block").agg(
            F.min(F.struct("digest", "n", "doc_id", "text_key")).alias("one")).select("component", "one.*")
        parts = leaders.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("parts"))
        leaders = materialize(leaders.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("digest"), "parts")))
        meetings = F.transform(numbers("parts"), lambda other: F.when(other == F.col("part"), cell(other, other, 2)).when(
            other > F.col("part"), cell(F.col("part"), other, 0)).otherwise(cell(other, F.col("part"), 1)))
        links = materialize(links.union(joined(leaders, meetings)))
        # Sets outside the largest component of their group are compared with all blocks.
        sets_now = materialize(labelled(links))
        sizes = sets_now.groupBy("component", "label").agg(F.count("*").alias("size"), F.sum("n").alias("grams"))
        rest = sizes.groupBy("component").agg(F.max_by("label", F.struct("size", "label")).alias("main"),
                                              (F.sum("grams") - F.max_by("grams", F.struct("size", "label"))).alias("apart")).where("apart > 0")
        last = materialize(sets_now.join(rest.withColumn("parts", F.ceil(F.col("apart") / BLOCK_GRAMS)), "component"))
        part = F.pmod(F.xxhash64("digest"), F.col("parts"))
        inside = F.transform(numbers("parts"), lambda other: cell(F.col("block"), other, 0))
        outside = F.transform(numbers("blocks"), lambda other: cell(other, part, 1))
        links = links.union(joined(last, F.when(F.col("label") == F.col("main"), inside).otherwise(F.concat(inside, outside))))
    linked = components(links).withColumnRenamed("node", "digest")
    classes = members.join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    smallest = classes.where("digest is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return classes.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of linked ones: that with the smallest doc_id, or any
    where none has a doc_id. Rows that share a doc_id, or lack one, count as rows of their own."""
    # Row numbers are written with the rows: they could differ each time the plan runs.
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = similar_documents(rows.select(F.col("__row").alias("doc_id"), "text"), width, percent)
    members = materialize(groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row"))
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("least"))
    dropped = materialize(members.join(kept.select("least.__row"), "__row", "left_anti").select("__row"))
    # Only texts that may be dropped are shuffled.
    doubtful = marked(rows, F.col("__row"), dropped).join(dropped.hint("merge"), "__row", "left_anti")
    return marked(rows, F.col("__row"), dropped, "left_anti").unionByName(doubtful).select(*docs.columns)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_documents(spark.read.parquet(f"{base}/documents.parquet"), width=3, percent=90)
