"""Write prepared events and a data quality report covering each preparation step."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.operators import cleaning
from cartlens.operators.joins import union_all
from cartlens.operators.profiling import (
    numeric_summary,
    metrics_to_report,
    rows_to_report,
)
from cartlens.operators.sampling import to_weighted_rows
from cartlens.schemas import RAW_COLUMNS
from cartlens.sources.formats import CSV, PARQUET, write_table, write_report
from cartlens.sources.tables import EVENT_HISTORY, EVENT_LOG
from cartlens.workspace import materialize, run_actions_concurrently


@dataclass(frozen=True)
class PreparationResult:
    """The written events table, its preparation report and its checkpointed profile."""

    events: DataFrame
    report: DataFrame
    profile: DataFrame


def _profile_types_and_prices(events: DataFrame) -> DataFrame:
    """Compute only the two ``exploration_report`` sections that the preparation report needs."""
    type_counts = rows_to_report(
        events.groupBy("event_type").count(), "event_type", "event_type"
    )
    return type_counts.union(numeric_summary(events, ["price"]))


def _build_preparation_report(counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Combine the ``discard_counts`` with the profile of the rows that passed every step."""
    steps = ("distinct", "complete", "prepared")
    section = F.col("section")
    prepared_counts = profile.filter(section == "event_type").select(
        F.col("item").alias("event_type"),
        *[F.col("value").alias(step) for step in steps],
    )
    step_counts = (
        counts.filter(~F.col("kept"))
        .unionByName(counts.filter("kept").select("raw"), allowMissingColumns=True)
        .unionByName(prepared_counts, allowMissingColumns=True)
    )
    totals = {
        "rows": {step: F.zeroifnull(F.sum(step)) for step in ("raw", *steps)},
        "nulls": {name: F.zeroifnull(F.sum(f"null_{name}")) for name in RAW_COLUMNS},
    }
    before_sampling = (
        step_counts.groupBy("event_type")
        .agg(F.sum("complete").alias("count"))
        .filter("count > 0")
    )
    return union_all(
        [
            metrics_to_report(step_counts, totals),
            rows_to_report(before_sampling, "before_thinning", "event_type"),
            rows_to_report(
                step_counts.filter("prepared > 0"),
                "after_thinning",
                "event_type",
                "prepared",
            ),
            profile.filter(section == "price"),
        ]
    )


@dataclass(frozen=True)
class RawLog:
    """A file or directory of raw events."""

    spark: SparkSession
    path: str
    fmt: str

    def events(self) -> DataFrame:
        return EVENT_LOG.read_path(self.spark, self.path, self.fmt)

    def quarantine_lines(self, output_dir: str) -> DataFrame | None:
        """For a CSV log, write lines that do not have nine fields to ``malformed_lines``."""
        if not EVENT_LOG.has_unchecked_lines(self.fmt):
            return None
        lines = EVENT_LOG.malformed_lines(self.spark, self.path)
        return write_table(lines, f"{output_dir}/malformed_lines")


def write_prepared_events(
    raw_log: RawLog,
    data_dir: str,
    report_path: str,
    fmt: str = PARQUET,
    view_fraction: float = cleaning.VIEW_FRACTION,
    seed: int = DEFAULT_SEED,
    describe: Callable[[DataFrame], DataFrame] = _profile_types_and_prices,
) -> PreparationResult:
    """Overwrite the ``event_history`` table in ``data_dir``, in any format, and write a report.

    The report contains row counts after each step, null counts per raw column, event type counts
    before and after downsampling, and summary statistics for the output prices. Malformed lines
    in a CSV log are also counted, and are quarantined next to the table.

    ``describe`` profiles the output table and supplies the report's event type and price sections.
    Callers that need the full ``exploration_report`` can pass it here to save two scans.
    """
    raw_events = raw_log.events()
    keep_condition = cleaning.is_complete_and_sampled(view_fraction, seed)
    events, counts, malformed = run_actions_concurrently(
        raw_log.spark,
        lambda: EVENT_HISTORY.replace(
            cleaning.prepare_events(raw_events, keep_condition), data_dir, fmt
        ),
        lambda: materialize(cleaning.discard_counts(raw_events, keep_condition)),
        lambda: raw_log.quarantine_lines(data_dir),
    )
    profile = materialize(describe(events))
    report = _build_preparation_report(counts, profile)
    if malformed is not None:
        report = report.union(
            metrics_to_report(malformed, {"rows": {"malformed": F.count("*")}})
        )
    return PreparationResult(events, write_report(report, report_path), profile)


def export_events_csv(events: DataFrame, path: str) -> DataFrame:
    """Write events as CSV, verify the row count and return the data as read back."""
    exported = write_table(events, path, CSV)
    expected_count, actual_count = run_actions_concurrently(
        events.sparkSession, events.count, exported.count
    )
    if actual_count != expected_count:
        raise OSError(
            f"{path} gives {actual_count} rows back, but {expected_count} were written"
        )
    return exported


def quarantine_invalid_events(raw_log: RawLog, output_dir: str) -> DataFrame:
    """Write valid events unchanged and quarantine distinct invalid ones with reasons and counts."""
    validated = cleaning.with_validation_errors(raw_log.events())
    is_valid = F.col("reasons") == ""
    quarantined, *_ = run_actions_concurrently(
        raw_log.spark,
        lambda: write_table(
            to_weighted_rows(validated.filter(~is_valid)), f"{output_dir}/quarantine"
        ),
        lambda: write_table(
            validated.filter(is_valid).drop("reasons"), f"{output_dir}/accepted"
        ),
        lambda: raw_log.quarantine_lines(output_dir),
    )
    return quarantined
