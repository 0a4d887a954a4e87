import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from engagekit.llm.packing import pack_documents, pack_histogram
from engagekit.llm.text import word_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=12))
def test_patterns_hold_every_length_once(histogram):
    held = {}
    for count, items in pack_histogram(histogram, 40):
        assert sum(length * copies for length, copies in items) <= 40
        for length, copies in items:
            held[length] = held.get(length, 0) + count * copies
    assert held == histogram


@pytest.mark.parametrize("size", [16, 2048])
def test_every_id_lies_in_one_piece(spark, size):
    texts = ["", None, "One two, three.", "One two, three.", "été don't\x1cstop <|endoftext|> x" * 9,
             "word " * 5000, "\t\n ", "<|ENDOFTEXT|> a's"]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string, task long").repartition(3)
    rows = pack_documents(docs, TOKENIZER, size).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own, at = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start), 0
        for r in own:
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert sorted(sequences) == list(range(len(sequences)))


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.fixture(scope="module")
def encoders():
    """Loaded before the examples, whose time is limited."""
    return Tokenizer.from_file(TOKENIZER), word_encoder(TOKENIZER)


@given(st.text("ab'stremvldXÉéßØ÷×µªº²½0 9\t\n\x0b\x1c\x85\xa0.,!-_€ı\x00<|", max_size=20))
def test_ids_equal_the_tokenizers(encoders, text):
    tokenizer, encoder = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(encoder.encode([text.encode()])), "<u4").tolist() == expected
