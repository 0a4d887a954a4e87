import math
import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from engagekit.llm.pieces import Lattice, lattice, sample_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60), st.integers(-2**63, 2**63 - 1))
def test_decoding_gives_the_text(text, key):
    ids = lattice(MODEL, 1.0).sample(text, key)
    assert lattice(MODEL, 1.0).decode(ids) == text
    assert lattice(MODEL, 1.0).sample(text, key) == ids


def test_negative_keys_differ():
    text = "these words are cut in many ways " * 3
    assert len({tuple(lattice(MODEL, 1.0).sample(text, key)) for key in (-1, -2, -1000, 0, 1)}) == 5


def test_texts_are_cut_alike_alone_and_together():
    texts = ["\U0001f600" * 31, "one two", "these " * 50, "x" * 100 + " é\U0001f600", "\n\n a  b", "one two"]
    keys = np.array([3, -4, 5, 6, 7, 8])
    pieces = lattice(MODEL, 1.0)
    together = [x.tolist() for x in pieces.sample_texts(texts, keys)]
    assert together == [pieces.sample(t, k) for t, k in zip(texts, keys.tolist())]
    assert [pieces.decode(x) for x in together] == texts


def ways(pieces, word):
    if not word:
        yield (), 1.0
    for end in range(1, len(word) + 1):
        if word[:end] in pieces.weights:
            weight, i = pieces.weights[word[:end]]
            for ids, rest in ways(pieces, word[end:]):
                yield (i, *ids), weight * rest


def test_draws_follow_the_weights():
    pieces, n = lattice(MODEL, 1.0), 20_000
    expected = dict(ways(pieces, " these"))
    seen = Counter(tuple(pieces.sample("these", key)) for key in range(n))
    total = sum(expected.values())
    for ids, weight in expected.items():
        share = weight / total
        assert abs(seen[ids] / n - share) < 5 * math.sqrt(share / n) + 1e-3


def test_odd_rows(spark):
    long = "x" * 5000 + "▁ é\U0001f600\r\n"
    docs = spark.createDataFrame([(1, None), (2, ""), (None, long), (4, long), (4, long)], "doc_id long, text string")
    rows = sample_pieces(docs, MODEL).collect()
    assert [r.lossless for r in rows] == [None, True, True, True, True]
    assert rows[3] == rows[4] and sample_pieces(docs.limit(0), MODEL).count() == 0


def test_texts_of_a_megabyte_share_the_lattices_of_their_words(monkeypatch):
    forward, built = Lattice.forward, []
    monkeypatch.setattr(Lattice, "forward", lambda self, codes: built.append(len(codes)) or forward(self, codes))
    # Stands for a table whose only task is run here.
    docs = SimpleNamespace(select=lambda *_: SimpleNamespace(mapInArrow=lambda task, _: task))
    rows = pa.RecordBatch.from_pydict({"doc_id": [*range(100)], "text": ["these words come again " * 450] * 100})
    found = pa.Table.from_batches(sample_pieces(docs, MODEL)(iter([rows])))
    # A text ends in a space, which is a word of its own.
    assert sum(built) == 5 and found.num_rows == 100 and all(found["lossless"].to_pylist())
