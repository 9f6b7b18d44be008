"""Jobs that clean the raw event log and prepare it for downstream use."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.hashing import DEFAULT_SEED, portable_uniform_hash
from cartlens.operators import cleaning
from cartlens.operators.sampling import in_stratified_sample, to_weighted_rows
from cartlens.schemas import VIEW
from cartlens.sources.formats import PARQUET
from cartlens.sources.tables import EVENT_HISTORY, EVENT_LOG
from cartlens.stages.preparation import (
    PreparationResult,
    RawLog,
    export_events_csv,
    quarantine_invalid_events,
    write_prepared_events,
)
from cartlens.stages.workflow import Settings, Workflow
from cartlens.workspace import resolve_output_dir

# Raw columns hashed to decide whether an event is in the engine-independent sample.
SAMPLE_KEY = ("event_time", "product_id", "user_id", "user_session")
# Raw columns that describe the product rather than the event.
PRODUCT_ATTRIBUTES = ("category_id", "category_code", "brand")


def _prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None, *options
) -> PreparationResult:
    job_dir = resolve_output_dir(spark, "prepare_events", output_dir)
    raw_log = RawLog(spark, *EVENT_LOG.locate(spark, data_dir))
    return write_prepared_events(
        raw_log, f"{job_dir}/prepared", f"{job_dir}/preparation_report", *options
    )


def prepare_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fmt: str = PARQUET,
    view_fraction: float = cleaning.VIEW_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Transform the raw log into the typed event table that downstream jobs read.

    Drops duplicate and incomplete rows and downsamples views to 20%. Writes ``preparation_report``
    and the data directory ``prepared``, whose ``event_history`` table is Parquet, ORC or CSV.
    """
    return _prepare(spark, data_dir, output_dir, fmt, view_fraction, seed).events


def preparation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the raw log and return the report: rows per step, nulls, event types and prices."""
    return _prepare(spark, data_dir, output_dir).report


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build models, rules and chart tables from the raw log, and return the exported itemsets.

    Rerunning with the same ``output_dir`` resumes the workflow, skipping completed stages.
    """
    input_path, fmt = EVENT_LOG.locate(spark, data_dir)
    job_dir = resolve_output_dir(spark, "run_all_stages", output_dir)
    workflow = Workflow(spark, input_path, job_dir, Settings(input_format=fmt))
    workflow.run()
    return workflow.product_itemsets()


def handoff_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export prepared events as CSV to the ``handoff`` directory and read them back losslessly."""
    job_dir = resolve_output_dir(spark, "handoff_round_trip", output_dir)
    return export_events_csv(EVENT_HISTORY.read(spark, data_dir), f"{job_dir}/handoff")


def quarantine_bad_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw events that preparation would drop or leave incomplete, with reason codes.

    Writes ``accepted`` and ``quarantine`` and returns the latter. For CSV input, also writes
    ``malformed_lines``.
    """
    job_dir = resolve_output_dir(spark, "quarantine_bad_events", output_dir)
    return quarantine_invalid_events(
        RawLog(spark, *EVENT_LOG.locate(spark, data_dir)), job_dir
    )


def recover_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing brand and category values from other events for the same product.

    Returns only the imputed events. Append them to the raw log to recover rows that preparation
    would otherwise drop.
    """
    return cleaning.impute_from_product(
        EVENT_LOG.read(spark, data_dir), PRODUCT_ATTRIBUTES
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw events and count the occurrences of each."""
    return to_weighted_rows(EVENT_LOG.read(spark, data_dir))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped per event type due to duplicates, nulls and unparseable values."""
    return cleaning.summarise_cleaning_steps(
        cleaning.cleaning_counts(EVENT_LOG.read(spark, data_dir))
    )


def category_path_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed levels and event count for each raw category path."""
    return cleaning.summarise_category_paths(EVENT_LOG.read(spark, data_dir))


def repeatable_view_sample(
    spark: SparkSession,
    data_dir: str,
    fractions: Mapping[str, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Downsample the raw log using a content hash that selects the same rows on any engine.

    ``fractions`` maps event types to sampling fractions; by default, views are sampled at 20%.
    """
    fractions = {VIEW: cleaning.VIEW_FRACTION} if fractions is None else fractions
    sample_hash = portable_uniform_hash(SAMPLE_KEY, seed)
    return EVENT_LOG.read(spark, data_dir).filter(
        in_stratified_sample("event_type", fractions, sample_hash)
    )
