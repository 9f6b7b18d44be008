"""A table that deduplicates raw events on insert, however late the duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.hashing import content_hash
from cartlens.functions.parsing import parse_clock
from cartlens.operators.cleaning import with_utc_timestamp
from cartlens.operators.ordering import top_per_group
from cartlens.schemas import RAW_COLUMNS
from cartlens.sources.batch_tables import AppendTable

UNKNOWN_MONTH = "unknown"

# Batches covering more days than this skip predicate pushdown and scan all stored keys.
_MAX_PUSHDOWN_DAYS = 2_000


def _event_day(timestamp: Column) -> Column:
    # Use epoch days because dates before 1583 do not round-trip from Python into a query plan.
    return F.unix_date(F.to_date(timestamp)).alias("event_day")


def _event_month(day: Column) -> Column:
    month = F.substring(F.date_from_unix_date(day).cast("string"), 1, len("yyyy-MM"))
    return F.coalesce(month, F.lit(UNKNOWN_MONTH)).alias("event_month")


def event_month() -> Column:
    """Return a raw event's month as ``yyyy-MM``, or 'unknown' if its time cannot be parsed."""
    return _event_month(_event_day(parse_clock(F.col("event_time"))))


def _event_key() -> Column:
    return content_hash(RAW_COLUMNS).alias("event_key")


def _deduplicate_raw_events(indexed: DataFrame) -> DataFrame:
    """Return distinct raw events with key, day and month, sorted by month and day per partition.

    Unlike ``distinct``, the window deduplicates using the sort that the write already needs, so no
    task buffers its rows twice. Keys do not compress, so they are computed after the shuffle.
    """
    dated = indexed.select(_event_month(F.col("event_day")), "event_day", *RAW_COLUMNS)
    deduplicated = top_per_group(dated, dated.columns, ["event_day"], 1)
    return deduplicated.select(_event_key(), *RAW_COLUMNS, "event_day", "event_month")


class EventTable:
    """Stores the selected ``columns`` of each distinct raw event, partitioned by event month.

    Incoming events are deduplicated against the table itself, so no external state is needed.
    Duplicates share the event time of the original, so each batch is compared only with the
    stored keys for the days it covers.
    """

    def __init__(
        self,
        path: str,
        events: DataFrame,
        columns: Sequence[Column | str] = RAW_COLUMNS,
    ):
        """``events`` provides the input schema; ``columns`` may also reference ``clock``."""
        self._columns = columns
        schema = (
            self._indexed(events).select("*", _event_month(F.col("event_day"))).schema
        )
        self._table = AppendTable(events.sparkSession, path, schema, ["event_month"])

    def _indexed(self, events: DataFrame) -> DataFrame:
        return with_utc_timestamp(events).select(
            _event_key(), *self._columns, _event_day(F.col("clock"))
        )

    def _is_first_raw_load(self) -> bool:
        """Check for an initial load of just the raw columns, where duplicates are identical."""
        return (
            tuple(map(str, self._columns)) == RAW_COLUMNS
            and not self._table.next_batch()
        )

    def _stored_keys(self, incoming: DataFrame) -> DataFrame:
        day = F.col("event_day")
        batch_days = incoming.select(day).distinct().select(day, _event_month(day))
        batch_days = batch_days.take(_MAX_PUSHDOWN_DAYS + 1)
        if len(batch_days) > _MAX_PUSHDOWN_DAYS:
            return self._table.read().select("event_key")
        month_filter = F.col("event_month").isin(
            sorted({row.event_month for row in batch_days})
        )
        day_filter = day.isNull() | day.isin(
            sorted({row.event_day for row in batch_days} - {None})
        )
        return self._table.read().filter(month_filter & day_filter).select("event_key")

    def missing(self, events: DataFrame) -> DataFrame:
        """Return deduplicated events not yet in the table, in the schema ``append`` expects.

        Among duplicates within ``events``, the row that sorts first by ``columns`` is kept.
        """
        incoming = self._indexed(events)
        if self._is_first_raw_load():
            return _deduplicate_raw_events(incoming)
        values = F.struct(*incoming.drop("event_key").columns)
        deduplicated = incoming.groupBy("event_key").agg(F.min(values).alias("values"))
        if self._table.next_batch():
            deduplicated = deduplicated.join(
                self._stored_keys(incoming), "event_key", "left_anti"
            )
        return deduplicated.select("event_key", "values.*")

    def append(self, new_events: DataFrame, batch_id: int | None = None) -> None:
        """Append the output of ``missing``. Only adds files, and only to months with new rows."""
        if "event_month" not in new_events.columns:
            new_events = new_events.select("*", _event_month(F.col("event_day")))
        self._table.append(
            self._table.next_batch() if batch_id is None else batch_id,
            new_events.sortWithinPartitions("event_month", "event_day"),
        )

    def insert_missing(
        self, events: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Insert events not yet in the table and return them with their ``event_month``.

        Streaming callers pass ``batch_id`` so that a replayed batch returns the same rows as the
        original run.
        """
        batch_id = self._table.next_batch() if batch_id is None else batch_id
        if not self._table.holds(batch_id):
            new_events = self.missing(events)
            # A full log is already evenly partitioned, so a second shuffle is not worthwhile.
            if not self._is_first_raw_load():
                new_events = new_events.hint("rebalance", "event_day")
            self.append(new_events, batch_id)
        return self._table.read_batch(batch_id).drop("event_key", "event_day")

    def read(self) -> DataFrame:
        """Read all stored events with their ``event_month``."""
        return self._table.read().drop("event_key", "event_day")
