"""Jobs that ingest the shop's daily CSV feed."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.tables import EVENT_LOG, FEED_LINES
from cartlens.stages import ingestion
from cartlens.workspace import resolve_output_dir


def ingest_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load well-formed feed records and quarantine malformed lines."""
    job_dir = resolve_output_dir(spark, "ingest_event_files", output_dir)
    return ingestion.store_records(FEED_LINES.read(spark, data_dir), job_dir)


def load_feed_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed in daily batches, deduplicating events across redeliveries and restarts."""
    job_dir = resolve_output_dir(spark, "load_feed_incrementally", output_dir)
    return ingestion.load_daily(FEED_LINES.read(spark, data_dir), job_dir)


def merge_late_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and late-arriving events into the event table, updating only affected months."""
    job_dir = resolve_output_dir(spark, "merge_late_events", output_dir)
    event_log = EVENT_LOG.read(spark, data_dir)
    feed_lines = FEED_LINES.read(spark, data_dir)
    return ingestion.merge_deliveries(event_log, feed_lines, job_dir)


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest brand, category path and price.

    A late-arriving event never overwrites values from a newer one.
    """
    job_dir = resolve_output_dir(spark, "upsert_product_catalog", output_dir)
    event_log = EVENT_LOG.read(spark, data_dir)
    feed_lines = FEED_LINES.read(spark, data_dir)
    return ingestion.update_catalog(event_log, feed_lines, job_dir)
