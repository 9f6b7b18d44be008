"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Two words at
distance 1 either decode to the same codeword or lie on the boundaries of adjacent Hamming balls,
and a boundary word is adjacent to only five other balls. One of the two words has odd weight.
Assigning odd-weight words the indices of their own and all adjacent balls, and even-weight words
only their own, therefore guarantees that words within distance 1 share an index.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, either

* one segment is identical and another differs in at most one bit, or
* every segment differs in exactly one bit, so one half of each is identical.

A key combines a codeword index of one segment with the exact bits of another segment, or of one
half of each other segment. This gives ten key types, and fingerprints within distance 3 always
share at least one key.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = _WORD_BITS - _CHECK_BITS
_CORRECTED_BITS = 3

_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def _build_bitmask(*bit_groups: range | tuple[int, ...]) -> int:
    return sum(1 << bit for group in bit_groups for bit in group)


def _split_segment(segment: range) -> tuple[range, range]:
    return segment[: len(segment) // 2], segment[len(segment) // 2 :]


# One entry per key type: (segment to decode, mask of the bits that must match exactly).
_KEY_KINDS = (
    *((fuzzy, _build_bitmask(exact)) for fuzzy, exact in permutations(_SEGMENTS, 2)),
    *(
        (_SEGMENTS[0], _build_bitmask(*exact))
        for exact in product(*map(_split_segment, _SEGMENTS[1:]))
    ),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def _build_syndrome_table() -> np.ndarray:
    weights = range(_CORRECTED_BITS + 1)
    errors = np.array(
        [
            _build_bitmask(bits)
            for n in weights
            for bits in combinations(range(_WORD_BITS), n)
        ]
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_PARITY_TABLE = _compute_syndromes(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the codeword nearest to each 23-bit word."""
    syndromes = _PARITY_TABLE[words >> _CHECK_BITS] ^ (
        words & _build_bitmask(range(_CHECK_BITS))
    )
    return (words ^ _SYNDROME_TABLE[syndromes]) >> _CHECK_BITS


def _nearby_indices(
    fingerprints: np.ndarray, segment: range
) -> tuple[np.ndarray, np.ndarray]:
    words = ((fingerprints & _build_bitmask(segment)) >> segment.start).astype(np.int64)
    flip_masks = np.array([0, *(1 << bit for bit in range(len(segment)))])
    parity = np.bitwise_count(words) & 1
    indices = np.sort(decode(words[:, None] ^ flip_masks * parity[:, None]), axis=1)
    rows, columns = np.nonzero(np.diff(indices, axis=1, prepend=-1))
    return rows, indices[rows, columns].astype(np.uint64)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of hash keys and their source fingerprints.

    Fingerprints must be unsigned and yield about 30 keys each. Unrelated fingerprints collide with
    a probability of about 2**-24.
    """
    indices_by_segment = {
        segment: _nearby_indices(fingerprints, segment) for segment in _SEGMENTS
    }
    keys, sources = [], []
    for key_type, (segment, exact_mask) in enumerate(_KEY_KINDS):
        rows, indices = indices_by_segment[segment]
        sources.append(fingerprints[rows])
        keys.append(
            sources[-1] & exact_mask
            | (key_type << _INDEX_BITS | indices) << segment.start
        )
    return np.concatenate(keys), np.concatenate(sources)
