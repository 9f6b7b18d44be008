"""Vectorised NumPy operations on text batches that avoid Python loops over characters or words."""

import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_CODE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of a string array that has no nulls."""
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


class CharacterMap:
    """Lookup table that memoises a function mapping characters to positive numbers."""

    def __init__(self, map_fn: Callable[[str], int], dtype: str):
        self._value_of = map_fn
        self._values = np.zeros(sys.maxunicode + 1, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._values[code_points]
        if values.all():
            return values
        for code_point in np.unique(code_points[values == 0]).tolist():
            self._values[code_point] = self._value_of(chr(code_point))
        return self._values[code_points]


class TextNormaliser:
    """Lowercases word characters and replaces all others with spaces, preserving positions."""

    def __init__(self, is_word_char: Callable[[str], bool]):
        self._map = CharacterMap(
            lambda c: ord(c.lower()[0]) if is_word_char(c) else SPACE_CODE, "<u4"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = flatten_code_points(texts)
        normalised = str(self._map(code_points), "utf-32-le")
        return pa.array(
            [normalised[start:end] for start, end in pairwise(offsets.tolist())],
            pa.string(),
        )


class Words(NamedTuple):
    """Dictionary-encoded words in text order, each with a ``vocabulary`` id and a source row index."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise strings on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(token_lists.flatten()).to_numpy() > 0
        encoded = token_lists.flatten().filter(is_nonempty).dictionary_encode()
        rows = token_lists.value_parent_indices().to_numpy()[is_nonempty]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows)


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct pairs and their counts for two arrays of small non-negative integers."""
    base = int(second.max(initial=0)) + 1
    pairs, counts = np.unique(
        first.astype(np.int64) * base + second, return_counts=True
    )
    return *np.divmod(pairs, base), counts
