import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from engagekit.llm import passages
from engagekit.llm.passages import remove_repeats, without_repeats

LENGTH = 200


def brute_force(texts):
    places = {}
    for t in texts:
        for i in range(len(t) - LENGTH + 1):
            places[t[i:i + LENGTH]] = places.get(t[i:i + LENGTH], 0) + 1
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - LENGTH + 1):
            if places[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        yield sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), bytes(b for b, g in zip(t, gone) if not g)


def corpus(seed):
    """Made-up texts: shared passages, overlaps, copies with changes, periodic and short ones."""
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [word(n) for n in (150, 185, 199, 200, 201, 260, 500, 900)]
    texts = [None, "", "ab" * 300, "x" * 450, "x" * 199, "x" * 200, word(700)]
    for _ in range(40):
        texts.append("".join(rng.choice(shared)[rng.randint(0, 30):] if rng.random() < 0.5 else word(rng.randint(1, 300)) for _ in range(5)))
    for _ in range(12):
        t = list(rng.choice(texts[7:]))
        t[rng.randrange(len(t))] = "#"
        texts.append("".join(t))
    return texts + texts[8:11] * 2


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    texts = corpus(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.row.doc_id: r.repeats for r in remove_repeats(docs).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, (removed, spans, kept) in enumerate(brute_force([(t or "").encode() for t in texts])):
        assert (got[i].n_removed, got[i].n_spans) == (removed, spans), i
        assert hashlib.sha256(bytes(got[i].kept)).digest() == hashlib.sha256(kept).digest()


@pytest.mark.parametrize("line", [32, 120, 199, 230])
def test_a_common_line_does_not_fill_one_array(spark, monkeypatch, line):
    limit, compare = 20_000, passages.compare

    def checked(batches):
        sizes = Counter()

        def counted():
            for batch in batches:
                for anchor, text in zip(batch.column("anchor").to_pylist(), batch.column("around").to_pylist()):
                    sizes[anchor] += len(text)
                assert max(sizes.values(), default=0) <= limit
                yield batch

        yield from compare(counted())

    monkeypatch.setattr(passages, "ARRAY_BYTES", limit)
    monkeypatch.setattr(passages, "compare", checked)
    # Made-up texts that share a line; some also share what is next to it.
    rng = random.Random(line)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    common, after = word(line), [word(190) for _ in range(5)]
    texts = [word(300) + common + (rng.choice(after) if i % 4 == 0 else "") + word(300) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.row.doc_id: r.repeats for r in remove_repeats(docs).collect()}
    for i, (removed, spans, kept) in enumerate(brute_force([t.encode() for t in texts])):
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (removed, spans, kept), i


def test_columns_stay_and_halved_characters_go(spark):
    passage = "é" * 120
    docs = spark.createDataFrame([(1, "a" + passage, "en", 0), (2, "b" + passage, None, 0), (None, None, "x", 0)],
                                 "doc_id long, text string, spans string, n_chars long")
    rows = without_repeats(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(None, None, "x", None), (1, "a", "en", 1), (2, "b", None, 1)]
    assert without_repeats(docs.where(F.lit(False))).count() == 0
    # Each Python function of a stage would keep a worker per core.
    assert without_repeats(docs)._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_many_anchors_are_compared_in_little_memory():
    # Made-up texts: each occurs twice, the second time with another last byte.
    rng, rows = np.random.default_rng(0), []
    for i in range(4000):
        text = rng.integers(97, 123, 700, dtype="uint8").tobytes()
        anchors, starts, stops = passages.anchored_runs(text)
        longest = int(np.argmax(stops - starts))
        around = text[starts[longest]:stops[longest]]
        rows += [(int(anchors[longest]), 2 * i, 0, False, around), (int(anchors[longest]), 2 * i + 1, 0, False, around[:-1] + b"!")]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sorted(rows))], ["anchor", "text_key", "start", "repeated", "around"])
    tracemalloc.start()
    found = [(key, stop - start) for spans in passages.compare(iter([batch])) for key, start, stop in zip(*(c.to_pylist() for c in spans.columns))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found) == sorted((key, len(around) - 1) for _, key, _, _, around in rows if len(around) > LENGTH)
    assert peak < 60e6
