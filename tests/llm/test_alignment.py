import functools
import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from engagekit.llm.alignment import Fragment, align_tokens, aligned_documents, count_links, fragment, text_ranges
from engagekit.operators.ordering import materialize

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@functools.lru_cache(1)
def tokenizers():
    a = Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=PIECES)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in printable}
    letters |= {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(printable)))}
    return a, b, letters


def groups(text):
    """Groups of a text as pairs of id lists, one token at a time."""
    a, b, letters = tokenizers()
    if not text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) if i != 50256 else b"<|endoftext|>" for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i in ids_b for p in [b.id_to_piece(i)]]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    out, at_a, at_b, left, right = [], 0, 0, [], []
    while ids_a or ids_b:
        if at_a <= at_b:
            at_a += len(bytes_a.pop(0))
            left.append(ids_a.pop(0))
        else:
            at_b += len(bytes_b.pop(0))
            right.append(ids_b.pop(0))
        if at_a == at_b:
            out.append((left, right))
            left, right = [], []
    return out


def expected(texts):
    """Rows (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of all texts."""
    found = [groups(t) for t in texts]
    linked = [Counter((a, b) for left, right in g for a in left for b in right) for g in found]
    docs = Counter(p for c in linked for p in c)
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(best.get(a, 0), n)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(c.values()),
             sum(n for p, n in c.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in c.items()),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)) for g, c in zip(found, linked)]


# Made-up texts for the test.
TEXTS = ["", None, "a", " ", "Hello world, it's 12345 o'clock.", "  two  spaces \n\n\tand tabs ", "été 日本語 🙂 x", "<|endoftext|> <s> <unk>",
         "▁ marks", "<0x0A>", "same words same words", "Hello world, it's 12345 o'clock.", "x" * 300 + " end", "\x00 nul",
         "Unbelievable counterrevolutionaries! " * 40, "🙂" * 90 + " a" * 50]


@pytest.mark.parametrize("size", [1 << 16, 64, 7])
def test_rows_match_a_plain_version_at_every_range_size(spark, size):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, a int").repartition(3)
    rows = materialize(align_tokens(docs, BYTE_LEVEL, PIECES, size).withColumnRenamed("doc_id", "row"))
    sums = {r.row: (r.n_best, r.count_sum) for r in count_links(rows).collect()}
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, *sums.get(r.row, (0, 0)), r.groups) for r in rows.orderBy("row").collect()]
    assert got == expected(TEXTS)


@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), min_size=1, max_size=30), st.data())
def test_joining_fragments_is_associative_and_gives_the_whole(sizes, data):
    a_ends, b_ends = (np.cumsum([s[k] for s in sizes]) for k in (0, 1))
    ids = np.arange(len(sizes))
    whole = fragment(ids, ids, a_ends, b_ends)
    edges = [0, *sorted(data.draw(st.lists(st.integers(0, 120), min_size=2, max_size=2))), 120]
    parts = []
    for low, high in zip(edges, edges[1:]):
        a, b = ((e > low) & (e <= high) for e in (a_ends, b_ends))
        parts.append(fragment(ids[a], ids[b], a_ends[a], b_ends[b]))
    x, y, z = parts
    for joined in (x.join(y).join(z), x.join(y.join(z))):
        assert all(np.array_equal(p, q) for p, q in zip(joined, whole))
    assert isinstance(joined, Fragment)


@given(st.text("ab \n", max_size=200), st.integers(1, 40))
def test_ranges_cover_a_text_once(text, size):
    text = b" " + text.encode()
    assert b"".join(words[low:high] for words, low, high in text_ranges(text, size)) == text


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_whole_table(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    rows = [(r.doc_id, *e[:-1], hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "")
            for r, e in zip(docs, expected([r.text for r in docs]))]
    assert sorted(map(tuple, aligned_documents(spark, base).collect())) == sorted(rows)


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES).count() == 0
