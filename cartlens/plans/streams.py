"""Streaming jobs that process all available files of a table and return the output table.

Rerunning with the same ``output_dir`` resumes the job and reads only unprocessed files.
``batch_bytes`` limits the input size of each micro-batch. To keep a stream running, call the
corresponding function in ``cartlens.streaming`` with a target that sets a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlens.models.purchase import fit_purchase_model, purchase_examples
from cartlens.sources.files import StepTracker
from cartlens.sources.tables import (
    EVENT_BATCH,
    EVENT_HISTORY,
    EVENT_LOG,
    FEED_LINES,
    PRICE_SCORES,
    Table,
)
from cartlens.streaming import baskets, events, scoring
from cartlens.streaming.arrivals import BATCH_BYTES, read_table_stream
from cartlens.streaming.runner import StreamTarget
from cartlens.workspace import resolve_output_dir, materialize

TRAINING_BATCH_BYTES = 256 * 1024**2


def _open_stream(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    output_dir: str | None,
    batch_bytes: int,
) -> tuple[DataFrame, StreamTarget]:
    output_path = resolve_output_dir(spark, f"stream_{table.name}", output_dir)
    return read_table_stream(
        spark, table, data_dir, output_path, batch_bytes
    ), StreamTarget(output_path)


def stream_clean_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean the raw event stream: deduplicate, drop incomplete rows and cast columns."""
    stream, target = _open_stream(spark, EVENT_LOG, data_dir, output_dir, batch_bytes)
    return events.start_clean_events_stream(stream, target).final()


def stream_feed_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count malformed, incomplete and late-arriving lines in each incoming feed file."""
    stream, target = _open_stream(spark, FEED_LINES, data_dir, output_dir, batch_bytes)
    return events.start_feed_audit_stream(stream, target).final()


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally aggregate hourly event counts and price totals per event type."""
    stream, target = _open_stream(spark, EVENT_LOG, data_dir, output_dir, batch_bytes)
    return events.start_hourly_activity_stream(stream, target).final()


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track cart events with no matching purchase within the following hour."""
    stream, target = _open_stream(spark, EVENT_LOG, data_dir, output_dir, batch_bytes)
    return events.start_abandoned_carts_stream(stream, target).final()


def stream_session_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each session's purchase basket from the raw events."""
    stream, target = _open_stream(spark, EVENT_LOG, data_dir, output_dir, batch_bytes)
    return baskets.start_session_baskets_stream(stream, target).final()


def stream_pair_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update association rules for pairs of product names."""
    stream, target = _open_stream(
        spark, EVENT_HISTORY, data_dir, output_dir, batch_bytes
    )
    return baskets.start_pair_rules_stream(stream, target).final()


def stream_score_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score incoming cart and purchase events with a purchase model trained and saved once."""
    stream, target = _open_stream(spark, EVENT_BATCH, data_dir, output_dir, batch_bytes)
    model_path = f"{target.folder}/purchase_model"
    tracker = StepTracker(spark, f"{target.folder}/_ledger")
    if not tracker.is_finished("model", "from history"):
        train_df = materialize(purchase_examples(EVENT_HISTORY.read(spark, data_dir)))
        fit_purchase_model(train_df).save(model_path)
        tracker.mark_finished("model", "from history")
    return scoring.start_purchase_scores_stream(stream, model_path, target).final()


def stream_update_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = TRAINING_BATCH_BYTES,
) -> DataFrame:
    """Score each micro-batch, then use it to update the purchase model (online learning).

    Only this stream's result depends on ``batch_bytes``: smaller batches update the model sooner.
    """
    stream, target = _open_stream(spark, EVENT_BATCH, data_dir, output_dir, batch_bytes)
    return scoring.start_online_learning_stream(
        stream, EVENT_HISTORY.read(spark, data_dir), target
    ).final()


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track each price model's daily error per category as scores arrive."""
    stream, target = _open_stream(
        spark, PRICE_SCORES, data_dir, output_dir, batch_bytes
    )
    return scoring.start_daily_errors_stream(stream, target).final()
