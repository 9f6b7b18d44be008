"""Byte-level BPE vocabulary with pre-tokenization, merging and decoding."""

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from cartlens.llm.arrays import (
    SPACE_CODE,
    CharacterMap,
    binary_array,
    flatten_bytes,
    flatten_code_points,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Longer pre-tokens are merged individually, using a heap instead of repeated scans.
LONG_WORD_BYTES = 48

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(1, 5)
# Suffixes that form a single pre-token with a leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.uint32).max


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for kind, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return kind
    return _SPACE


_classify_characters = CharacterMap(_classify_character, "u1")


def _pre_token_starts(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts. The ``boundaries`` mask delimits independent segments.

    A pre-token is a contraction, a run of letters, numbers or symbols with an optional leading
    space, or a run of whitespace, which excludes its last character if more text follows.
    """
    classes = _classify_characters(code_points)
    is_space = classes == _SPACE
    starts = boundaries.copy()
    starts[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != SPACE_CODE)
    starts[:-2] |= is_space[:-1] & ~is_space[1:] & ~boundaries[1:-1]
    apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes other than space map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE_CODE
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normaliser, is supported"
        )


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text ``i`` is ``words`` at ``places[offsets[i]:offsets[i + 1]]``."""

    words: pa.Array
    places: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """A parsed tokenizer file, with the bytes of each id in ``tokens`` and the ranked merges."""

    def __init__(self, config: dict):
        _check_supported(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(alphabet).encode("latin-1")
        self.tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = np.array(
            [vocab[chr(c)] for c in sorted(alphabet, key=alphabet.get)], "i4"
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )
        self._merged = np.array([vocab[left + right] for left, right in merges], "i4")
        if not self._pairs.is_unique:
            raise ValueError("the list of merges holds a pair twice")

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens. A special token stays whole and ends the preceding segment."""
        code_points, offsets = flatten_code_points(texts)
        boundaries = np.zeros(len(code_points) + 1, bool)
        boundaries[offsets] = True
        special_spans = self._special_spans(texts, offsets)
        boundaries[special_spans] = True
        starts = _pre_token_starts(code_points, boundaries)
        starts[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        data, byte_offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data), bool)
        is_word_start[data & 0xC0 != 0x80] = starts[:-1]
        word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
        encoded = binary_array(data, word_offsets).dictionary_encode()
        indices = encoded.indices.to_numpy()
        return PreTokens(
            encoded.dictionary, indices, np.searchsorted(word_offsets, byte_offsets)
        )

    def _special_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self.special:
            pattern = "|".join(
                map(re.escape, sorted(self.special, key=len, reverse=True))
            )
            for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
                matches = re.finditer(pattern, texts[row].as_py())
                spans += [np.add(offsets[row], match.span()) for match in matches]
        return np.array(spans, np.int64).reshape(-1, 2)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each pre-token as token ids, applying merges by lowest rank, then leftmost first."""
        data, offsets = flatten_bytes(words)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        byte_lengths = np.diff(offsets)
        token_counts = byte_lengths.copy()

        def store_ids(word_indices: np.ndarray, rows: np.ndarray) -> None:
            ids[starts[word_indices, None] + np.arange(rows.shape[1])] = rows
            token_counts[word_indices] = rows.shape[1]

        # Batch words with the same current length into a matrix; each merge removes one column.
        max_width = byte_lengths[byte_lengths <= LONG_WORD_BYTES].max(initial=1)
        active, rows = np.empty(0, int), np.empty((0, max_width), "i4")
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(byte_lengths == width)
            columns = np.arange(width)
            active = np.concatenate([active, new_indices])
            rows = np.vstack([rows, ids[starts[new_indices, None] + columns]])
            pairs = rows[:, :-1].astype(np.int64) << 32 | rows[:, 1:]
            ranks = (
                self._pairs.get_indexer(pairs.ravel())
                .astype(np.uint32)
                .reshape(pairs.shape)
            )
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), positions]
            done = min_ranks == _NO_MERGE
            store_ids(active[done], rows[done])
            active, rows, positions, min_ranks = (
                values[~done] for values in (active, rows, positions, min_ranks)
            )
            rows[np.arange(len(rows)), positions] = self._merged[min_ranks]
            rows = rows[columns != positions[:, None] + 1].reshape(-1, width - 1)
        store_ids(active, rows)

        for word_index in np.flatnonzero(byte_lengths > LONG_WORD_BYTES):
            merged = self._merge_long(ids[starts[word_index] : offsets[word_index + 1]])
            store_ids(np.array([word_index]), np.array([merged]))
        for token, token_id in self.special.items():
            store_ids(
                np.flatnonzero(pc.equal(words, token.encode())), np.array([[token_id]])
            )
        return list_array(
            ids[concat_ranges(starts, token_counts)], lengths_to_offsets(token_counts)
        )

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 1 << 32): rank
            for rank, pair in enumerate(self._pairs.tolist())
        }

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        # Circular doubly linked list: -1 marks an empty slot, and the last slot is a sentinel.
        ids = array("i", np.append(byte_ids, np.int32(-1)).tobytes())
        size = len(byte_ids) + 1
        prev_pos = array("i", range(-1, size - 1))
        next_pos = array("i", range(1, size + 1))
        next_pos[-1], heap = 0, []

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get((ids[pos], ids[next_pos[pos]]))

        def enqueue_merges(positions: Iterable[int]) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, rank * size + pos)

        enqueue_merges(range(size))
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if get_rank(pos) == rank:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = self._merged[rank], -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                enqueue_merges((prev_pos[pos], pos))
        return [token_id for token_id in ids if token_id >= 0]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list, skipping unknown and null ids. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        data, offsets = flatten_bytes(
            self.tokens.take(pa.array(flat_ids, mask=is_unknown)).fill_null(b"")
        )
        texts = binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


@lru_cache(maxsize=2)
def _parse_vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(json.loads(content))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a local ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    return _parse_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    )
