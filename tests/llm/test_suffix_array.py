import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from engagekit.llm.suffix_array import suffix_array


@settings(max_examples=500)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_order_matches_sorting(values):
    expected = sorted(range(len(values)), key=lambda i: values[i:])
    assert suffix_array(np.array(values, "int64")).tolist() == expected


def test_long_repeats():
    text = np.array(([1, 2, 1] * 300 + [0, 5]) * 4, "int64")
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
