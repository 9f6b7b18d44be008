"""Test cross-parsing phrase counts and language identification on held-out text."""

import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm import jobs
from cartlens.llm.structures.suffix_automaton import PADDING, PhraseParser

LABELLED_SCHEMA = "text string, lang string"


def _is_held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 4 == 2


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("abé", min_size=1, max_size=40), st.text("abéz", max_size=40))
def test_phrase_counts_match_greedy_longest_match_parsing(sample, text):
    sample, remaining = sample.encode(), text.encode()
    counts = PhraseParser.of(sample).parse(
        np.array([*remaining, PADDING, PADDING], np.uint8)[:, None]
    )
    match_lengths = []
    while remaining:
        match_lengths.append(
            max(n for n in range(len(remaining) + 1) if remaining[:n] in sample)
        )
        remaining = remaining[max(1, match_lengths[-1]) :]
    assert np.concatenate(counts).tolist() == [
        len(match_lengths),
        match_lengths.count(0),
    ]
