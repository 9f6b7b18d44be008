"""Start streaming queries. Each query stores its checkpoint and tables in one directory."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlens.sources.batch_tables import UpsertTable

# Late events are never dropped, so there is no watermark to evict aggregation state. It must be
# kept on disk rather than on the heap, and checkpointed as changelogs rather than full snapshots.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents a race on these settings when queries are started from multiple threads.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamTarget:
    """The output location and trigger of a streaming query.

    Attributes:
        folder: output and checkpoint directory. Restarting with the same one resumes the query.
        interval: processing-time trigger interval, such as "1 minute". If omitted, the query
            processes all available input and stops.
    """

    folder: str
    interval: str | None = None


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a reader for its table as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store configs the user left unset. A query copies them on start."""
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, target: StreamTarget
) -> StreamingQuery:
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK, _state_store_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{target.folder}/progress"
        )


def start_foreach_batch(
    stream: DataFrame,
    target: StreamTarget,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch in update mode. The last batch may be replayed."""
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_handler)
    return _start_query(stream.sparkSession, writer, target)


def start_append_stream(
    stream: DataFrame, target: StreamTarget, table_name: str
) -> StreamingTable:
    """Append each row of a stateless stream to a Parquet table exactly once."""
    spark = stream.sparkSession
    path = f"{target.folder}/{table_name}"
    query = _start_query(
        spark, stream.writeStream.format("parquet").option("path", path), target
    )
    return StreamingTable(query, lambda: spark.read.schema(stream.schema).parquet(path))


def start_upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    target: StreamTarget,
    table_name: str,
    listed: str | None = None,
) -> StreamingTable:
    """Upsert a streaming aggregation into an ``UpsertTable``, writing only changed groups."""
    path = f"{target.folder}/{table_name}"
    table = UpsertTable(agg_df.sparkSession, path, agg_df.schema, keys, listed)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # The batch is already committed, but must be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    return StreamingTable(start_foreach_batch(agg_df, target, upsert_batch), table.read)
