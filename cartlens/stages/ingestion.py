"""Ingest feed deliveries into tables. Every loader is safe to interrupt and rerun."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.parsing import utc_date
from cartlens.operators import feed
from cartlens.operators.joins import union_all
from cartlens.operators.sales import catalog_entries, latest_per_product
from cartlens.schemas import RAW_COLUMNS
from cartlens.sources.batch_tables import UpsertTable
from cartlens.sources.event_table import EventTable, event_month
from cartlens.sources.files import StepTracker, scratch_folder
from cartlens.sources.formats import write_table
from cartlens.workspace import run_actions_concurrently

LINE_KEY = ("file_name", "line_no")


def store_records(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write parsed records to ``raw_events`` and malformed lines to ``quarantine``."""
    parsed = feed.parse_lines(lines)
    raw_events, _ = run_actions_concurrently(
        lines.sparkSession,
        lambda: write_table(
            feed.select_records(parsed).drop("received_at"), f"{output_dir}/raw_events"
        ),
        lambda: write_table(feed.malformed_lines(parsed), f"{output_dir}/quarantine"),
    )
    return raw_events


def _load_date() -> Column:
    return utc_date(F.col("received_at")).alias("load_date")


def _load_pending_days(
    lines: DataFrame,
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    load: Callable[[DataFrame], None],
) -> None:
    """Load each pending delivery day as a separate batch, oldest first.

    ``transform`` turns the parsed lines of all pending days into rows with a ``load_date``.
    These are staged, partitioned by day, so a long backlog is parsed and shuffled only once.
    The tracker records each loaded day with its line count. A day that has since grown, or whose
    load was interrupted, is reprocessed, so ``load`` must be idempotent.
    """
    spark = lines.sparkSession
    tracker = StepTracker(spark, f"{output_dir}/_ledger")
    daily_counts = sorted(lines.groupBy(_load_date().cast("string")).count().collect())
    pending = {
        day: f"{n} lines"
        for day, n in daily_counts
        if not tracker.is_finished(day, f"{n} lines")
    }
    if not pending:
        return

    # A plain timestamp bound can be pushed down, so the scan skips files of completed days.
    is_recent = F.col("received_at") >= F.lit(f"{min(pending)}T00:00:00Z").cast(
        "timestamp_ltz"
    )
    rows = transform(
        feed.parse_lines(lines.filter(is_recent & _load_date().isin(list(pending))))
    )
    with scratch_folder(spark) as staging_dir:
        staged = write_table(rows, f"{staging_dir}/days", partition_by=["load_date"])
        for day, version in pending.items():
            load(staged.filter(F.col("load_date") == day).drop("load_date"))
            tracker.mark_finished(day, version)


def load_daily(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append each delivery day to ``raw_events``, keeping only a record's first delivery.

    Malformed lines go to ``quarantine``.
    """
    spark = lines.sparkSession
    records = feed.select_records(feed.parse_lines(lines))
    table = EventTable(f"{output_dir}/raw_events", records, records.columns)

    def quarantine_and_deduplicate(parsed: DataFrame) -> DataFrame:
        malformed = feed.malformed_lines(parsed)
        quarantine = UpsertTable(
            spark, f"{output_dir}/quarantine", malformed.schema, LINE_KEY
        )
        quarantine.upsert(quarantine.next_batch(), malformed)
        new_events = table.missing(feed.select_records(parsed)).select(
            "*", _load_date()
        )
        return new_events.hint("rebalance", "load_date", "event_day")

    _load_pending_days(lines, output_dir, quarantine_and_deduplicate, table.append)
    return table.read().select(*LINE_KEY, _load_date(), *RAW_COLUMNS)


def merge_deliveries(
    event_log: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Merge feed records into the month-partitioned ``events`` table and report row counts.

    A new table is seeded with the distinct rows of ``event_log``. Returns ``rows_before, offered,
    inserted, rows_after`` for each ``event_month``; all but ``offered`` are counted from storage.
    """
    table = EventTable(f"{output_dir}/events", event_log)
    tracker = StepTracker(event_log.sparkSession, f"{output_dir}/_ledger")
    if not tracker.is_finished("start", "from log"):
        table.insert_missing(event_log)
        tracker.mark_finished("start", "from log")

    incoming = feed.select_records(feed.parse_lines(lines)).select(*RAW_COLUMNS)
    rows_by_metric = {
        "rows_before": table.read(),
        "offered": incoming.distinct().select(event_month()),
        "inserted": table.insert_missing(incoming),
        "rows_after": table.read(),
    }
    tagged = union_all(
        rows.select("event_month", F.lit(name).alias("counted"))
        for name, rows in rows_by_metric.items()
    )
    counts = [
        F.count_if(F.col("counted") == name).alias(name) for name in rows_by_metric
    ]
    return tagged.groupBy("event_month").agg(*counts)


def update_catalog(
    event_log: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Seed the ``catalog`` table from ``event_log`` if it is new, then upsert each delivery day."""
    entries = catalog_entries(event_log)
    catalog = UpsertTable(
        event_log.sparkSession, f"{output_dir}/catalog", entries.schema, ["product_id"]
    )
    catalog.upsert(0, latest_per_product(entries))

    def build_daily_entries(parsed: DataFrame) -> DataFrame:
        records = feed.select_records(parsed).select("*", _load_date())
        return latest_per_product(
            catalog_entries(records, ["load_date"]), ["load_date"]
        )

    def upsert_day(updates: DataFrame) -> None:
        catalog.merge(catalog.next_batch(), updates, latest_per_product)

    _load_pending_days(lines, output_dir, build_daily_entries, upsert_day)
    return catalog.read()
