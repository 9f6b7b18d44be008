"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words.

One pass counts all pre-tokens. The most frequent are merged once and compiled, with their ids, into
a minimal transducer (see ``structures.transducer``) that every worker memory-maps. Other words fall
back to exact BPE merging, so the lexicon affects performance but never the token ids.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import list_array
from cartlens.llm.structures.byte_bpe import LONG_WORD_BYTES, Vocabulary
from cartlens.llm.structures.transducer import compile_transducer, transduce
from cartlens.llm.workers import MappedTable, summarise_batches, with_kernel_columns
from cartlens.workspace import materialize

LEXICON_WORDS = 50_000
# Pre-tokens rarer than 1 in MAX_RARITY are not worth caching. This also caps how many are ranked.
MAX_RARITY = 1_000_000


def build_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    max_words: int = LEXICON_WORDS,
) -> MappedTable:
    """Build a transducer of the ``max_words`` most frequent short pre-tokens, ties in byte order."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pre_tokens(texts: pa.Array) -> list:
        pre_tokens = broadcast_vocab.value.split(texts)
        return [pre_tokens.words, np.bincount(pre_tokens.places)]

    counts = materialize(
        summarise_batches(docs, count_pre_tokens, "word binary, uses long", text)
        .filter(F.length("word") <= LONG_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    frequent = counts.filter(
        F.col("uses") >= counts.agg(F.sum("uses") / MAX_RARITY).scalar()
    )
    top_words = frequent.orderBy(F.desc("uses"), "word").limit(max_words)
    lexicon_words = top_words.toArrow()["word"].combine_chunks()
    arcs = compile_transducer(lexicon_words, vocabulary.merge(lexicon_words))
    return MappedTable.of_block(docs.sparkSession, arcs)


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: MappedTable
) -> pa.ListArray:
    words, word_indices, offsets = vocabulary.split(texts)
    (arcs,) = lexicon.blocks()
    hits, cached_ids = transduce(arcs, words)
    misses = np.delete(np.arange(len(words)), hits)
    ids = pa.concat_arrays([cached_ids, vocabulary.merge(words.take(misses))])
    ordered_ids = ids.take(
        np.argsort(np.concatenate([hits, misses]), kind="stable")[word_indices]
    )
    return list_array(ordered_ids.flatten(), ordered_ids.offsets.to_numpy()[offsets])


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    lexicon: MappedTable | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each text and, if ``round_trip`` is set, the ``decoded`` text.

    The ``lexicon`` is built from ``docs`` unless one for the same vocabulary is given. There is no
    truncation, padding or BOS/EOS insertion, and special tokens in a text get their own ids. Null
    and empty texts have no ids. Rows are encoded independently, so duplicates are preserved and
    empty input stays empty. Other columns pass through unless an output column has the same name.
    """
    lexicon = lexicon or build_lexicon(docs, vocabulary, text)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids = _encode(texts, broadcast_vocab.value, lexicon)
        return [ids, broadcast_vocab.value.decode(ids)] if round_trip else [ids]

    output_schema = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return with_kernel_columns(docs, encode_batch, output_schema, text)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids, including special tokens, into a ``decoded`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(token_ids: pa.ListArray) -> list:
        return [broadcast_vocab.value.decode(token_ids)]

    return with_kernel_columns(df, decode_batch, "decoded string", F.col(ids))
