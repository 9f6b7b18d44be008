"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated and self-joined
on their blocking keys (see ``structures.golay``), which produce no false negatives. Each candidate
pair is then verified by Hamming distance. Hot keys are joined in tiles of bounded size, and each
task emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import group_linked_nodes
from cartlens.llm.structures.forest import UnionFind
from cartlens.llm.structures.golay import MAX_DISTANCE, fuzzy_keys
from cartlens.llm.workers import ship_package, with_kernel_columns
from cartlens.operators.joins import skew_aware_lookup
from cartlens.session import FastPathLimit
from cartlens.workspace import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42

# A key's fingerprints are split into parts of roughly this size; each tile contains two parts.
TILE_SIDE = FastPathLimit("spark.cartlens.fingerprintTileSide", 1_024)

_SHINGLE_BATCH_SIZE = 65_536
# Expected number of sampled fingerprints per part when estimating the size of hot keys.
_PROBES_PER_PART = 32


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while block := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each text's 64-bit SimHash as a long column named ``fingerprint``.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates, so a tie gives 0. A text shorter than
    ``shingle_words`` is treated as one shingle. A null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    def kernel(texts: pa.Array) -> list:
        return [
            [
                _compute_simhash(value.as_buffer().to_pybytes(), shingle_words)
                for value in texts
            ]
        ]

    return with_kernel_columns(docs, kernel, "fingerprint long", text)


def _explode_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = fuzzy_keys(batch["node"].to_numpy().view(np.uint64))
            yield pa.record_batch(
                [column.view(np.int64) for column in columns], ["key", "node"]
            )

    return fingerprints.select("node").mapInArrow(generate_keys, "key long, node long")


def _assign_tiles(fingerprints: DataFrame) -> DataFrame:
    """Return ``tile, node`` rows such that any two fingerprints sharing a key also share a tile.

    Sampling only determines how many parts a key is split into, not which fingerprints match.
    """
    part_size = TILE_SIDE.of(fingerprints)
    stride = max(1, part_size // _PROBES_PER_PART)
    sample = _explode_blocking_keys(
        fingerprints.filter(F.pmod(F.xxhash64("node", F.lit(0)), F.lit(stride)) == 0)
    )
    part_counts = sample.groupBy("key").agg(
        F.ceil(F.count("*") * stride / part_size).alias("parts")
    )
    hot_keys = materialize(part_counts.filter(F.col("parts") > 1))

    keyed = skew_aware_lookup(
        _explode_blocking_keys(fingerprints), hot_keys, "key", "parts"
    ).fillna(1, "parts")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other_part = F.pmod(part + F.col("step"), F.col("parts"))
    steps = F.sequence(F.lit(1), F.greatest(F.col("parts") - 1, F.lit(1)))
    return keyed.withColumn("step", F.explode(steps)).select(
        F.xxhash64(
            "key", F.least(part, other_part), F.greatest(part, other_part)
        ).alias("tile"),
        "node",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into ``(2, n)`` arrays without splitting a tile across arrays."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        buffered = rows[:, last_tile_start:]
        yield rows[:, :last_tile_start]
    yield buffered


def _join_and_verify(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    for tiles, nodes in _rebatch_by_tile(batches):
        union_find = UnionFind(len(nodes))
        bits = nodes.view(np.uint64)
        left = np.arange(len(nodes))
        tile_ends = np.searchsorted(tiles, tiles, "right")
        for offset in count(1):
            left = left[left + offset < tile_ends[left]]
            if not left.size:
                break
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= reach]
            union_find.link(matches, matches + offset)
        roots = nodes[union_find.roots]
        yield pa.record_batch(
            [nodes[roots != nodes], roots[roots != nodes]], ["node", "other"]
        )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``node, other`` edges spanning each connected component of similar fingerprints.

    ``fingerprints`` must be materialized and contain distinct fingerprints in its ``node`` column.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    ship_package(fingerprints.sparkSession)
    tiles = (
        _assign_tiles(fingerprints)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return tiles.mapInArrow(
        partial(_join_and_verify, reach=max_distance), "node long, other long"
    )


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key that sorts by id, nulls last, and separates duplicate or null ids by text hash."""
    return F.struct(
        F.isnull(doc_id).alias("anonymous"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text, F.isnull(text)).alias("text_hash"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    rows = docs.select(_row_key(doc_id, text).alias("row"), F.col(text).alias("text"))
    rows = with_fingerprints(rows, "text", shingle_words)
    rows = materialize(rows.select("row", F.col("fingerprint").alias("node")))
    nodes = materialize(
        rows.groupBy("node").agg(
            F.min("row").alias("first"), F.count("*").alias("copies")
        )
    )
    groups = materialize(
        group_linked_nodes(nodes, link_fingerprints(nodes, max_distance))
    )
    return skew_aware_lookup(rows, groups, "node", "copies").select(
        "row",
        F.col("node").alias("fingerprint"),
        F.coalesce("leader", "row").alias("leader"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, group_size`` per row, dropping other columns.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint 0 and are
    matched normally. Every row counts as a document, including duplicate rows and ids. Rows with
    null ids are also matched, but ``component_id`` is null only if all ids in the component are.
    Empty input returns an empty DataFrame.
    """
    return _assign_duplicate_groups(
        docs, doc_id, text, shingle_words, max_distance
    ).select(
        F.col("row.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken deterministically
    by row content. Texts are shuffled, once and without skew, only if the set of rows to drop is
    too large to broadcast.
    """
    grouped = _assign_duplicate_groups(docs, doc_id, text, shingle_words, max_distance)
    duplicate_keys = materialize(
        grouped.filter(F.col("group_size") > 1)
        .groupBy("row", (F.col("row") == F.col("leader")).alias("leads"))
        .agg(F.count("*").alias("copies"))
        .filter(~F.col("leads") | (F.col("copies") > 1))
    )
    keyed_docs = docs.select(
        _row_key(doc_id, text).alias("row"), F.struct("*").alias("content")
    )
    flagged_docs = skew_aware_lookup(keyed_docs, duplicate_keys, "row", "copies")
    unique_docs = flagged_docs.filter(F.isnull("leads")).select("content.*")
    if duplicate_keys.filter("leads").isEmpty():
        return unique_docs
    canonical_row = F.min_by("content", F.xxhash64(F.to_json("content"))).alias(
        "content"
    )
    return unique_docs.union(
        flagged_docs.filter("leads")
        .groupBy("row")
        .agg(canonical_row)
        .select("content.*")
    )
