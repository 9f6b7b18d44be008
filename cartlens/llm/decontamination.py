"""Finding and removing benchmark passages in training text, with an FM-index per shard.

A task cuts its documents into shards of bounded size and indexes the words of each (see
``structures.fm_index``). Every window of the benchmark is searched backwards in the index, its
occurrences are located, and those that overlap or touch merge into spans. Words are compared
themselves, not by hash, and the corpus is read once and never shuffled. The benchmark reaches the
workers as mapped blocks of bounded size.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import (
    SPACE_CODE,
    Words,
    binary_array,
    flatten_bytes,
    count_pairs,
    lengths_to_offsets,
    concat_ranges,
)
from cartlens.llm.spans import replace_spans
from cartlens.llm.structures.fm_index import FmIndex
from cartlens.llm.workers import (
    MappedTable,
    split_batches,
    clean_text,
    with_kernel_columns,
)
from cartlens.operators.joins import unique_column_name

WINDOW_WORDS = 10

_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "removal_spans array<struct<start: long, end: long>>"
)
# Words consist of ASCII letters and digits and of everything beyond ASCII.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALISATION_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else SPACE_CODE
    )
    for byte in range(256)
).lower()
_ABSENT, _SEPARATOR, _FIRST_WORD = range(3)
_ITEM_BATCH_BYTES = 1024 * 1024


class Findings(NamedTuple):
    """The results for the documents of a shard, column by column."""

    n_words: np.ndarray
    n_hit: np.ndarray
    item_ids: list[list[str]]
    removal_spans: list[list[tuple[int, int]]]


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of the texts, and how many each text has."""
    data, offsets = flatten_bytes(texts)
    folded = binary_array(data.tobytes().translate(_BYTE_NORMALISATION_TABLE), offsets)
    words = Words.of(folded.view(pa.string()))
    return words, np.bincount(words.rows, minlength=len(texts))


class _ShardIndex:
    """The index of some documents, and what has been found in them so far."""

    def __init__(self, texts: pa.Array):
        words, self.word_counts = _words(texts)
        self._vocabulary = words.vocabulary
        # A separator follows each document, so that no match runs on into the next.
        self._firsts = lengths_to_offsets(self.word_counts + 1)
        symbols = np.full(self._firsts[-1], _SEPARATOR, np.int32)
        symbols[np.arange(len(words.ids)) + words.rows] = words.ids + _FIRST_WORD
        self._index = FmIndex(symbols, _FIRST_WORD + len(words.vocabulary))
        self._cover_changes = np.zeros(len(symbols), np.int64)
        self.item_ids = defaultdict(set)

    def search(self, items: pa.Array, item_ids: pa.Array, window_words: int) -> None:
        """Record all occurrences of the windows of the texts ``items``."""
        words, counts = _words(items)
        known = pc.add(pc.index_in(words.vocabulary, self._vocabulary), _FIRST_WORD)
        symbols = known.fill_null(_ABSENT).to_numpy()[words.ids]
        widths = np.minimum(counts, window_words)
        windows = (counts - widths + 1) * (counts > 0)
        owners = np.repeat(np.arange(len(items)), windows)
        ends = concat_ranges(lengths_to_offsets(counts)[:-1] + widths, windows)
        # Most windows have a word that the shard lacks, and need not be looked for.
        lacking = lengths_to_offsets(symbols == _ABSENT)
        possible = lacking[ends] == lacking[ends - widths[owners]]
        owners, ends = owners[possible], ends[possible]
        low, high = self._index.search(symbols, ends, widths[owners])

        # Windows with the same words are located once, however many items have them.
        found = low < high
        matches = np.stack([low, high - low, widths[owners]])[:, found]
        (low, occurrences, widths), phrases = np.unique(
            matches, axis=1, return_inverse=True
        )
        starts = self._index.locate(concat_ranges(low, occurrences))
        np.add.at(self._cover_changes, starts, 1)
        np.subtract.at(self._cover_changes, starts + np.repeat(widths, occurrences), 1)

        holders = defaultdict(set)
        for phrase, item_id in zip(
            phrases.tolist(), item_ids.take(owners[found]).to_pylist()
        ):
            if item_id is not None:
                holders[phrase].add(item_id)
        rows = np.searchsorted(self._firsts, starts, "right") - 1
        rows, phrases, _ = count_pairs(
            rows, np.repeat(np.arange(len(low)), occurrences)
        )
        for row, phrase in zip(rows.tolist(), phrases.tolist()):
            self.item_ids[row] |= holders[phrase]

    def hit_runs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each document with hits, and the first and past-the-last word of each run of them."""
        covered = self._cover_changes.cumsum() > 0
        runs = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
        rows = np.searchsorted(self._firsts, runs[:, 0], "right") - 1
        rows, firsts = np.unique(rows, return_index=True)
        for row, runs_of_row in zip(rows.tolist(), np.split(runs, firsts[1:])):
            yield row, runs_of_row - self._firsts[row]


@dataclass(frozen=True)
class Benchmark:
    """Test items that must not appear in training text."""

    items: MappedTable
    window_words: int

    @classmethod
    def of(
        cls,
        items: DataFrame,
        item_id: str = "item_id",
        text: str = "text",
        window_words: int = WINDOW_WORDS,
    ) -> "Benchmark":
        """Any ``window_words`` consecutive words of an item are a window; a shorter item is one.

        Null and wordless texts have no window. Rows with the same id are one item. A row without
        an id is searched for all the same, but cannot be named.
        """
        if window_words < 1:
            raise ValueError(f"a window has at least one word, not {window_words}")
        rows = items.select(F.col(item_id).cast("string"), clean_text(text)).toDF(
            "item_id", "text"
        )
        digest = F.xxhash64("item_id", "text")
        size = F.octet_length("text")
        return cls(MappedTable.of_rows(rows.distinct(), digest, size), window_words)

    def search(self, texts: pa.Array) -> Findings:
        """In a task: the results for one shard."""
        shard = _ShardIndex(texts)
        for block in self.items.blocks():
            for columns in split_batches(
                [block["text"], block["item_id"]], _ITEM_BATCH_BYTES
            ):
                shard.search(*columns, self.window_words)
        hits = np.zeros(len(texts), np.int64)
        spans = [[] for _ in range(len(texts))]
        for row, runs in shard.hit_runs():
            places = [
                word.span() for word in _WORD_PATTERN.finditer(texts[row].as_py())
            ]
            hits[row] = np.diff(runs).sum()
            spans[row] = [
                (places[first][0], places[end - 1][1]) for first, end in runs.tolist()
            ]
        item_ids = [sorted(shard.item_ids.get(row, ())) for row in range(len(texts))]
        return Findings(shard.word_counts, hits, item_ids, spans)


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``removal_spans`` for each whole text.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case.
    A word is hit if it lies in an occurrence of a window. ``item_ids`` names the items with such
    windows, sorted as strings, and each span covers one run of hit words, in code points.

    Null and empty texts have no words, and no text is ever divided between two shards. Rows
    are judged one by one, so repeats and empty tables stay as they are; an empty benchmark hits
    nothing. Other columns pass through, unless they have the name of a result.
    """
    return with_kernel_columns(docs, benchmark.search, _FINDINGS_SCHEMA, text)


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """The rows, with all their columns, in which ``find_contamination`` hits no word."""
    hits = unique_column_name(docs, "n_hit")
    counted = with_kernel_columns(
        docs, lambda texts: [benchmark.search(texts).n_hit], f"{hits} long", text
    )
    return counted.filter(F.col(hits) == 0).drop(hits)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """All rows, with the removal spans cut out of ``text``. Other texts and columns stay.

    A cut can bring the words of another window together, so cut texts are searched again.
    """

    def kernel(texts: pa.Array) -> list:
        remains, rows = [None] * len(texts), range(len(texts))
        while len(texts):
            all_spans = benchmark.search(texts).removal_spans
            cut = [
                (row, one, spans)
                for row, one, spans in zip(rows, texts, all_spans)
                if spans
            ]
            for row, one, spans in cut:
                remains[row] = replace_spans(
                    one.as_py(), [(*span, "") for span in spans]
                )
            rows = [row for row, _, _ in cut]
            texts = pa.array([remains[row] for row in rows], pa.string())
        return [remains]

    remainder = unique_column_name(docs, "remainder")
    searched = with_kernel_columns(docs, kernel, f"{remainder} string", text)
    return searched.withColumn(text, F.coalesce(remainder, text)).drop(remainder)
