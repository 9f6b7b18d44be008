"""Test that token counts, token IDs and decoded text match the tokenizers library."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm import jobs
from cartlens.llm.encoding import decode_ids
from cartlens.llm.structures.byte_bpe import load_vocabulary
from cartlens.llm.structures.transducer import compile_transducer, transduce
from cartlens.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import library_tokenizer, sha256, token_ids

TEXT_FRAGMENTS = [
    *" \n\t\u00a0'sStrevmld1٣é工!<|",
    "  ",
    "<|endoftext|>",
    "\U0001f6d2",
    "ab" * 30,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_batched_split_and_merge_matches_library(vocabulary, texts):
    words, word_indices, offsets = vocabulary.split(pa.array(texts))
    ids_per_word = vocabulary.merge(words).take(word_indices)
    actual_ids = [
        ids_per_word[start:end].flatten().to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual_ids == list(map(token_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_transducer_shares_suffixes_and_accepts_only_known_words():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (arcs,) = compile_transducer(
        pa.array(entries), pa.array(entries.values())
    ).to_batches()
    # Expected arcs: three initial letters, a-l-k, three branches, d, n-g and the final end-of-word.
    assert len(arcs) == 13

    queries = [b"", b"wal", b"walke", b"walkeds", b"\xff", *entries]
    accepted_indices, ids = transduce(arcs, pa.array(queries))
    assert dict(zip([queries[i] for i in accepted_indices], ids.to_pylist())) == entries


def test_decoding_malformed_id_lists_matches_library(spark, vocabulary):
    id_lists = [token_ids("工房 \U0001f6d2")[start:-1] for start in range(4)] + [
        [64, 99_999, 50_256]
    ]
    df = create_literal_df(
        spark, zip([*id_lists, None, [None, -1, 64]]), "token_ids array<int>"
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert_rows_equal(
        decode_ids(df, vocabulary).select("decoded"), zip([*expected, "", "a"])
    )
