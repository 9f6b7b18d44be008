"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily, left to right, into the longest phrases found in a language's sample.
Each phrase costs the bits needed for a pointer into the sample, which makes samples of different
sizes comparable. Bits per byte estimate the cross-entropy, and the lowest-cost language is chosen.

Text is normalised to lower-case letters with a single space between words. The whole text is
parsed, split into 256-byte lanes that run through an automaton in a vectorised pass.
"""

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.arrays import TextNormaliser, flatten_bytes, lengths_to_offsets
from cartlens.llm.structures.suffix_automaton import PADDING, PhraseParser
from cartlens.llm.workers import (
    MappedTable,
    ship_package,
    clean_text,
    with_kernel_columns,
)

UNDETERMINED = "und"

# Limits on the training sample for each language.
SAMPLE_TEXTS = 256
SAMPLE_BYTES = 32_000

LANE_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_LITERAL_BITS = 8
# Texts longer than this fraction of the sample are used only if shorter ones are insufficient.
_LONG_TEXT_SHARE = 1 / 16
_MODEL_SCHEMA = (
    "lang string, sample_bytes long, states long, symbols binary, moves binary"
)

_normalise_text = TextNormaliser(
    lambda character: unicodedata.category(character)[0] in "LM"
)


def normalise_letters(texts: pa.Array) -> pa.Array:
    """Normalise texts for parsing: lower-case letters with a single space between words."""
    return pc.binary_join(pc.ascii_split_whitespace(_normalise_text(texts)), " ")


def _pack_lanes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one lane per column, and each text's lane offset."""
    data, offsets = flatten_bytes(texts)
    full_lanes, remainders = np.divmod(np.diff(offsets), LANE_BYTES)
    lane_offsets = lengths_to_offsets(full_lanes + (remainders > 0))
    lane_lengths = np.full(lane_offsets[-1], LANE_BYTES)
    lane_lengths[lane_offsets[1:][remainders > 0] - 1] = remainders[remainders > 0]
    lanes = np.full((lane_offsets[-1], LANE_BYTES), PADDING, np.uint8)
    lanes[np.arange(LANE_BYTES) < lane_lengths[:, None]] = data
    return np.ascontiguousarray(lanes.T), lane_offsets


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, memory-mapped on the workers."""

    parsers: MappedTable

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        sample_texts: int = SAMPLE_TEXTS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "LanguageModel":
        """Fit on at most ``sample_texts`` texts and ``sample_bytes`` bytes per language.

        Texts are hashed by content into ``sample_texts`` buckets and one is sampled from each, so
        duplicates count once. Rows with a null language or no letters are ignored.
        """
        ship_package(docs.sparkSession)

        def build_parser(group: pa.Table) -> pa.Table:
            texts = normalise_letters(group.sort_by("turn")["text"].combine_chunks())
            sample = " ".join(texts.to_pylist()).encode()[:sample_bytes]
            symbols, transitions = PhraseParser.of(sample)
            sizes = {"sample_bytes": [len(sample)], "states": [len(transitions)]}
            buffers = {"symbols": [symbols.tobytes()], "moves": [transitions.tobytes()]}
            return pa.table({"lang": group["lang"][:1], **sizes, **buffers})

        labelled = docs.select(F.col(lang).cast("string"), clean_text(text)).toDF(
            "lang", "text"
        )
        sample_hash = F.shiftrightunsigned(F.xxhash64("text"), 2)
        is_long = F.octet_length("text") > sample_bytes * _LONG_TEXT_SHARE
        candidates = labelled.filter(
            F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
        ).select(
            "lang",
            (sample_hash % sample_texts).alias("lot"),
            (F.shiftleft(is_long.cast("long"), 62) + sample_hash).alias("turn"),
            F.left("text", F.lit(sample_bytes)).alias("text"),
        )
        rank = F.row_number().over(Window.partitionBy("lang", "lot").orderBy("turn"))
        sampled = candidates.withColumn("place", rank).filter(F.col("place") == 1)
        parsers = sampled.groupBy("lang").applyInArrow(build_parser, _MODEL_SCHEMA)
        return cls(MappedTable.of_rows(parsers, F.xxhash64("lang"), F.length("moves")))

    def code_lengths(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the bits per language for each ``normalise_letters`` text. Runs on workers."""
        lanes, lane_offsets = _pack_lanes(texts)
        bits = {}
        for block in self.parsers.blocks():
            for lang, sample_bytes, n_states, symbols, transitions, _ in zip(
                *block.columns
            ):
                buffers = symbols.as_buffer(), transitions.as_buffer()
                counts = PhraseParser.from_buffers(*buffers, n_states.as_py()).parse(
                    lanes
                )
                phrases, literals = (
                    np.diff(lengths_to_offsets(count)[lane_offsets]) for count in counts
                )
                pointer_bits = math.log2(sample_bytes.as_py() + 1)
                bits[lang.as_py()] = phrases * pointer_bits + literals * _LITERAL_BITS
        return bits

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's predicted language and score. Runs on workers."""
        normalised = normalise_letters(texts)
        bits_by_lang = self.code_lengths(normalised)
        if not bits_by_lang:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        languages = sorted(bits_by_lang)
        bits = np.array([bits_by_lang[lang] for lang in languages])
        # Random variation between code lengths grows with the square root of the text length.
        noise_scale = np.sqrt(pc.binary_length(normalised).to_numpy().clip(min=1))
        scores = 1 / np.exp2((bits.min(axis=0) - bits) / noise_scale).sum(axis=0)
        has_letters = np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN))
        predictions = np.array(languages, object)[bits.argmin(axis=0)]
        return [np.where(has_letters, predictions, UNDETERMINED), scores * has_letters]


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1] that grows with its margin over other languages.

    Both depend only on the row's full text, which is never truncated. Ties go to the language that
    sorts first. Texts that are null, empty or have no letters get ``und`` with score 0, as do all
    texts if the model has no languages. Duplicates are preserved and empty input stays empty. Other
    columns pass through unless an output column has the same name.
    """
    return with_kernel_columns(
        docs, model.predict, "lang_pred string, score double", text
    )
