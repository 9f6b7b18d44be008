"""Text span utilities. ``start`` and ``end`` are code point offsets, and ``end`` is exclusive."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``start, end, replacement`` edits. Overlaps are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def filter_spans_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
