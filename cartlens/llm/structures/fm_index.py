"""FM-index over a sequence of word ids, with vectorised multi-phrase search."""

import numpy as np

from cartlens.llm.arrays import lengths_to_offsets

# Suffix array sampling interval, in text positions. Locating a match takes fewer steps than this.
SAMPLE_STEP = 8

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BITS[positions & 63]
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout, with one bit vector per level.

    Levels run from the least to the most significant bit, so the leaves are in sorted order. A
    symbol's rank therefore already includes the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._levels = []
        for level in range(depth):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of all smaller symbols plus equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            go_right = (
                bits[positions] if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                go_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end in a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while tied.size:
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied] = order[tied[key_order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


class FmIndex:
    """A text's Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, text: np.ndarray, max_symbol: int):
        """Index a text of symbols from 1 to ``max_symbol``. Queries may use any in that range."""
        text = np.append(text.astype(np.int32), np.int32(0))
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._size = len(text)
        self._tree = WaveletTree(text[suffixes - 1], max_symbol.bit_length())
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of rows matching each phrase ``symbols[end - length:end]``.

        Backward search stops for a phrase once it is fully consumed or its range is empty.
        """
        bounds = np.tile([[0], [self._size]], len(ends))
        active, num_consumed = np.arange(len(ends)), 0
        while active.size:
            num_consumed += 1
            new_bounds = self._tree.sorted_rank(
                bounds[:, active], symbols[ends[active] - num_consumed]
            )
            bounds[:, active] = new_bounds
            active = active[
                (new_bounds[0] < new_bounds[1]) & (lengths[active] > num_consumed)
            ]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while active.size:
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._tree.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
