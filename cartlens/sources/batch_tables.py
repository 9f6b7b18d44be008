"""Crash-safe Parquet tables that are written incrementally, one batch at a time.

Each batch is written to its own ``batch=<n>`` directory and becomes visible once its commit marker
exists. Committed batches are immutable; an uncommitted batch is overwritten on retry. A table
supports a single writer and any number of concurrent ``read_table`` readers.

The commit marker lists the *segments*, the directories that make up the table as of that batch. A
pointer file locates the latest marker, which avoids listing the table directory as it grows. When
there are too many small segments, compaction merges the newest ones, adding older segments while
each is no larger than the total selected so far. Large old segments are thus rarely rewritten.
"""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cartlens.operators.joins import broadcast_if_small, null_safe_join, union_all
from cartlens.operators.ordering import top_per_group
from cartlens.sources.files import StoragePath, claim_output_path
from cartlens.sources.formats import save_rows
from cartlens.sources.literals import create_literal_df

MAX_SEGMENTS = 32
# Append tables do not benefit from compacting segments of this size or larger.
LARGE_SEGMENT_BYTES = 1024**3
# Number of key hash buckets used to cluster and sort upserted rows.
KEY_BUCKETS = 65_536

_LAYOUT_FILE = "_layout.json"
_LATEST_FILE = "_latest.json"
_COMMIT_MARKER = "_FINISHED"
_MERGED = "_merged"
_BUCKET_COLUMN = "key_slot"
# Above this many buckets, predicate pushdown would skip few Parquet pages.
_MAX_PUSHDOWN_BUCKETS = 4_096


class Segment(NamedTuple):
    """The data of one batch or, if ``merged``, of several batches compacted at that batch."""

    batch: int
    merged: bool
    size: int


def _read_json_metadata(spark: SparkSession, path: str):
    """Parse a JSON file, returning None if it is missing or partially written."""
    with suppress(json.JSONDecodeError):
        return json.loads(StoragePath(spark, path).read_text() or "")


class AppendTable:
    """A table consisting of all rows from its committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        max_segments: int = MAX_SEGMENTS,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._max_segments = max_segments
        self._stored_schema = schema
        self._layout = {"schema": schema.jsonValue()}

    def _note(self, name: str, content) -> None:
        StoragePath(self.spark, f"{self.path}/{name}").write_text(json.dumps(content))

    def _head(self) -> tuple[int, list[Segment]]:
        """Return the last committed batch ID (-1 if none) and the segments as of that batch."""
        candidates = None
        # The writer may be overwriting the pointer file. Fall back to a slower, reliable listing.
        with suppress(Py4JJavaError):
            candidates = _read_json_metadata(self.spark, f"{self.path}/{_LATEST_FILE}")
        if candidates is None:
            markers = StoragePath(self.spark, self.path).find(
                f"batch=*/{_COMMIT_MARKER}*"
            )
            if not all(marker.endswith(_COMMIT_MARKER) for marker in markers):
                raise FileExistsError(
                    f"{self.path} was kept by version 0.1; use a new folder"
                )
            candidates = [
                int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
            ]
        for batch_id in sorted(candidates, reverse=True):
            if segments := _read_json_metadata(
                self.spark, f"{self.path}/batch={batch_id}/{_COMMIT_MARKER}"
            ):
                return batch_id, [Segment(*segment) for segment in segments]
        return -1, []

    def _folder(self, batch_id: int, merged: bool) -> str:
        return f"{self._root(merged)}/batch={batch_id}"

    def _root(self, merged: bool) -> str:
        return f"{self.path}/{_MERGED}" if merged else self.path

    def live_folders(self) -> set[str]:
        """Return the batch directories that readers and the writer need. Others can be expired."""
        last_batch_id, segments = self._head()
        required = (
            [(last_batch_id, False), *(segment[:2] for segment in segments)]
            if segments
            else []
        )
        return {self._folder(*folder) for folder in required}

    def next_batch(self) -> int:
        """Return the ID following that of the last committed batch."""
        return self._head()[0] + 1

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Batches are written in ascending ID order."""
        return batch_id < self.next_batch()

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names)

    def _store(self, rows: DataFrame, batch_id: int, merged: bool) -> Segment:
        folder = self._folder(batch_id, merged)
        save_rows(
            self._arranged(rows),
            folder,
            partition_by=self._partition_by,
            mode="overwrite",
        )
        return Segment(batch_id, merged, StoragePath(self.spark, folder).size())

    def _mergeable(self, segments: list[Segment]) -> list[Segment]:
        return [segment for segment in segments if segment.size < LARGE_SEGMENT_BYTES]

    def _merged_rows(
        self, segments: list[Segment], is_full_compaction: bool
    ) -> DataFrame:
        # The scan packs small files into tasks, producing larger files without a shuffle.
        return self._scan(segments)

    def _compacted(self, segments: list[Segment], batch_id: int) -> list[Segment]:
        candidates = self._mergeable(segments)
        selected = []
        if len(candidates) <= self._max_segments:
            return segments
        while candidates and (
            len(selected) < 2 or candidates[-1].size <= sum(s.size for s in selected)
        ):
            selected.append(candidates.pop())
        retained = [segment for segment in segments if segment not in selected]
        return [
            *retained,
            self._store(self._merged_rows(selected, not retained), batch_id, True),
        ]

    def _write(self, batch_id: int, rows: DataFrame, keep_earlier: bool) -> None:
        last_batch_id, segments = self._head()
        if batch_id <= last_batch_id:
            return
        if not segments:
            claim_output_path(self.spark, self.path)
            self._note(_LAYOUT_FILE, self._layout)
        self._note(_LATEST_FILE, [last_batch_id, batch_id])
        segments = [
            *(segments if keep_earlier else []),
            self._store(rows, batch_id, False),
        ]
        self._note(
            f"batch={batch_id}/{_COMMIT_MARKER}", self._compacted(segments, batch_id)
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append rows. Replaying a committed batch is a no-op."""
        self._write(batch_id, rows, keep_earlier=True)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Readers see the change atomically."""
        self._write(batch_id, rows, keep_earlier=False)

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        schema = StructType([*self._stored_schema, StructField("batch", LongType())])
        scans = []
        for merged in (False, True):
            if folders := [
                self._folder(s.batch, merged) for s in segments if s.merged == merged
            ]:
                reader = self.spark.read.schema(schema).option(
                    "basePath", self._root(merged)
                )
                scans.append(reader.parquet(*folders))
        return union_all(scans) if scans else create_literal_df(self.spark, [], schema)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._head()[1]).select(*self.schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one committed batch."""
        return self._scan([Segment(batch_id, False, 0)]).select(*self.schema.names)


class UpsertTable(AppendTable):
    """A merge-on-read table that resolves each key to the row from the latest batch that wrote it.

    Each batch stores only changed rows. If ``listed`` names an array column, it is exploded on
    read, and writing an empty array deletes the key. Key columns that start with an underscore
    only distinguish stored rows and are hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        listed: str | None = None,
        max_segments: int = MAX_SEGMENTS,
    ):
        super().__init__(spark, path, schema, (), max_segments)
        self.keys = keys
        self._listed = listed
        self._stored_schema = StructType(
            [*schema, StructField(_BUCKET_COLUMN, IntegerType())]
        )
        self._layout |= {"keys": list(keys), "listed": listed}

    def _slot(self) -> Column:
        typed_keys = [
            F.col(key).cast(self.schema[key].dataType.simpleString())
            for key in self.keys
        ]
        return (
            F.pmod(F.xxhash64(*typed_keys), F.lit(KEY_BUCKETS))
            .cast("int")
            .alias(_BUCKET_COLUMN)
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        bucketed = rows.select(*self.schema.names, self._slot())
        return bucketed.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return top_per_group(versions, self.keys, [F.desc("batch")], 1).select(
            *self.schema.names
        )

    def _mergeable(self, segments: list[Segment]) -> list[Segment]:
        return list(segments)

    def _merged_rows(
        self, segments: list[Segment], is_full_compaction: bool
    ) -> DataFrame:
        latest = self._latest(self._scan(segments))
        # Tombstones must be retained while an older segment may still contain the key.
        return (
            latest.filter(F.size(self._listed) > 0)
            if self._listed and is_full_compaction
            else latest
        )

    def read(self) -> DataFrame:
        hidden_keys = [key for key in self.keys if key.startswith("_")]
        latest = self._latest(self._scan(self._head()[1])).drop(*hidden_keys)
        return (
            latest.withColumn(self._listed, F.explode(self._listed))
            if self._listed
            else latest
        )

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``lookup_df``, which should be materialized.

        The keys' buckets are pushed down to the scan to skip irrelevant files and pages.
        """
        _, segments = self._head()
        versions = self._scan(segments)
        if segments:
            buckets = lookup_df.select(self._slot()).distinct().collect()
            if len(buckets) <= _MAX_PUSHDOWN_BUCKETS:
                in_list = ", ".join(str(bucket) for (bucket,) in buckets)
                versions = versions.filter(f"{_BUCKET_COLUMN} in ({in_list or -1})")
            keys = broadcast_if_small(lookup_df.select(*self.keys))
            versions = null_safe_join(versions, keys, self.keys, "left_semi")
        return self._latest(versions)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert or replace one row per key."""
        self.append(batch_id, rows)

    def merge(
        self,
        batch_id: int,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union materialized ``updates`` with matching rows, apply ``merge_fn`` and upsert."""
        if not self.holds(batch_id):
            self.upsert(
                batch_id, merge_fn(updates.unionByName(self.read_keys(updates)))
            )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a table maintained by a loader or stream at ``path``."""
    metadata = _read_json_metadata(spark, f"{path}/{_LAYOUT_FILE}")
    if not metadata:
        raise FileNotFoundError(f"no loader or stream keeps a table at {path}")
    schema = StructType.fromJson(metadata["schema"])
    if metadata.get("keys"):
        return UpsertTable(
            spark, path, schema, metadata["keys"], metadata.get("listed")
        ).read()
    return AppendTable(spark, path, schema).read()
