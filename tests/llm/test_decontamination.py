"""Test that the FM-index finds the same n-grams as a brute-force sliding-window search."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm import jobs
from cartlens.llm.structures.fm_index import FmIndex, suffix_array
from tests.llm.brute_force import sha256

ITEMS_SCHEMA = "item_id long, text string"


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FmIndex(np.array(text), 4)
    length = len(pattern)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([length]), np.array([length])
    )
    expected = [
        start for start in range(len(text)) if text[start : start + length] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_suffix_array_sorts_periodic_text():
    text = [*[70_000, 5, 5] * 100, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(301), key=lambda i: text[i:]
    )
