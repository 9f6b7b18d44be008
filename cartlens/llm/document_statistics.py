"""Language-agnostic text statistics, transformed to be approximately normally distributed."""

import unicodedata

import numpy as np
import pyarrow as pa

from cartlens.llm.arrays import CharacterMap, Words, flatten_code_points, count_pairs

STATISTICS = (
    "log_characters",
    "log_word_length",
    "log_words_per_line",
    "digit_share",
    "capital_share",
    "punctuation_share",
    "symbol_share",
    "repeated_word_share",
    "repeated_pair_share",
    "stutter_share",
    "top_word_share",
)

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_END, _SPACE = range(1, 8)
# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
_SYMBOL_PUNCTUATION = "!#%&*@\\_"
# Smooth proportions with pseudocounts of plain text so that short texts do not look like outliers.
_PRIOR_CHARACTERS = 50
_PRIOR_WORDS = 10


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "P" and character not in _SYMBOL_PUNCTUATION:
        return _PUNCTUATION
    return _DIGIT if category[0] == "N" else _SYMBOL


_classify_characters = CharacterMap(_classify_character, "u1")


def _arcsine_proportion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to ``count / total``."""
    return np.arcsin(np.sqrt(count / total))


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All values are finite, even for empty text."""
    code_points, offsets = flatten_code_points(texts)
    char_classes, char_counts = _classify_characters(code_points), np.diff(offsets)
    class_counts = {
        char_class: np.diff(
            np.searchsorted(np.flatnonzero(char_classes == char_class), offsets)
        )
        for char_class in (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _LINE_END)
    }

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(texts))

    vocabulary, word_ids, rows = Words.of(texts)
    word_counts = count_per_text(rows)
    distinct_word_rows, _, term_frequencies = count_pairs(rows, word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_word_rows, term_frequencies)
    same_text = rows[1:] == rows[:-1]
    rows, left_ids, right_ids = (
        rows[1:][same_text],
        word_ids[:-1][same_text],
        word_ids[1:][same_text],
    )
    distinct_bigram_rows, _, _ = count_pairs(
        rows, left_ids.astype(np.int64) * len(vocabulary) + right_ids
    )

    char_feature_counts = [
        class_counts[char_class] for char_class in (_CAPITAL, _PUNCTUATION, _SYMBOL)
    ]
    word_feature_counts = [
        word_counts - count_per_text(distinct_word_rows),
        count_per_text(rows) - count_per_text(distinct_bigram_rows),
        count_per_text(rows[left_ids == right_ids]),
        top_word_counts,
    ]
    char_counts, word_counts = (
        char_counts + _PRIOR_CHARACTERS,
        word_counts + _PRIOR_WORDS,
    )
    return np.column_stack(
        [
            np.log(char_counts),
            np.log(char_counts / word_counts),
            np.log(word_counts / (class_counts[_LINE_END] + 1)),
            # Most prose has no digits, so a square root would turn one phone number into an outlier.
            class_counts[_DIGIT] / char_counts,
            *[_arcsine_proportion(count, char_counts) for count in char_feature_counts],
            *[_arcsine_proportion(count, word_counts) for count in word_feature_counts],
        ]
    )
