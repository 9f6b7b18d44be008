"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token.

Vocabulary membership is not sufficient, because the merge order can still produce several tokens.
Every vocabulary entry is therefore encoded once before the job starts, and only those that yield a
single token take the fast path. Counting runs in one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartlens.llm.arrays import lengths_to_offsets
from cartlens.llm.structures.byte_bpe import Vocabulary
from cartlens.llm.workers import with_kernel_columns


def find_single_token_words(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary entries that encode as exactly one token when used as a pre-token."""
    token_counts = vocabulary.merge(vocabulary.tokens).value_lengths()
    return vocabulary.tokens.filter(pc.equal(token_counts, 1))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, without truncation.

    No BOS or EOS tokens are added, and a special token in the text counts as one. Null and empty
    texts count as 0. Rows are processed independently, so duplicates are kept and empty input gives
    empty output. Other columns are preserved unless they share a name with an output column.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, find_single_token_words(vocabulary))
    )

    def kernel(texts: pa.Array) -> list:
        tokenizer, single_token_words = broadcast.value
        words, word_idx, offsets = tokenizer.split(texts)
        merge_idx = np.flatnonzero(pc.invert(pc.is_in(words, single_token_words)))
        token_counts = np.ones(len(words), np.int32)
        token_counts[merge_idx] = tokenizer.merge(words.take(merge_idx)).value_lengths()
        return [
            pc.binary_length(texts),
            np.diff(lengths_to_offsets(token_counts[word_idx])[offsets]),
        ]

    return with_kernel_columns(docs, kernel, "n_bytes long, n_tokens long", text_col)
