"""Exact and approximate data profiling jobs."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.operators import profiling, sketches
from cartlens.operators.charts import combine_charts, event_charts
from cartlens.operators.sampling import (
    expand_weighted_rows,
    sample_weighted_rows,
    to_weighted_rows,
)
from cartlens.sources.formats import write_table, write_reports
from cartlens.sources.tables import EVENT_BATCH, EVENT_HISTORY, EVENT_LOG, get_table
from cartlens.workspace import resolve_output_dir, materialize


def preview_events(
    spark: SparkSession, data_dir: str, count: int = 20, table: str = EVENT_LOG.name
) -> DataFrame:
    """Return the first rows of a table (the raw log by default) in deterministic order."""
    return profiling.preview(get_table(table).read(spark, data_dir), count)


def profile_raw_log(
    spark: SparkSession, data_dir: str, table: str = EVENT_LOG.name
) -> DataFrame:
    """Report the row count, schema and null counts of a table (the raw log by default)."""
    return profiling.column_profile(get_table(table).read(spark, data_dir))


def profile_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event history's row count, distinct counts, top values and summary statistics."""
    return profiling.exploration_report(EVENT_HISTORY.read(spark, data_dir))


def event_chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five overview chart tables, computed from all events, and return them combined."""
    output_path = resolve_output_dir(spark, "event_chart_tables", output_dir)
    return combine_charts(
        write_reports(event_charts(EVENT_HISTORY.read(spark, data_dir)), output_path)
    )


def chart_event_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the prepared events (1% by default) for plots the chart tables do not cover.

    Sampling is based on row content, so the result is independent of file layout. Identical events
    are counted first, at the cost of a shuffle, so that duplicates are sampled proportionally.
    """
    events = to_weighted_rows(EVENT_HISTORY.read(spark, data_dir))
    return expand_weighted_rows(
        materialize(sample_weighted_rows(events, fraction, seed))
    )


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map brand variants, which models and rules treat as distinct, to the most common spelling."""
    return profiling.spelling_variants(EVENT_HISTORY.read(spark, data_dir), "brand")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature distribution drift between the training history and the new month."""
    history = EVENT_HISTORY.read(spark, data_dir)
    batch = EVENT_BATCH.read(spark, data_dir)
    features = ["event_type", "brand", "category", "hour", "day"]
    return profiling.distribution_drift(history, batch, features)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, sessions, products, brands and categories in one scan."""
    return sketches.estimate_distinct(
        EVENT_HISTORY.read(spark, data_dir), profiling.IDENTIFIER_COLUMNS
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quartiles without sorting the prices."""
    events = EVENT_HISTORY.read(spark, data_dir).dropna(subset="category")
    return sketches.estimate_quartiles(events, "price", ["category"])


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find products, brands, users and sessions that occur in at least ``share`` of raw events."""
    key_columns = ["product_id", "brand", "user_id", "user_session"]
    return sketches.heavy_hitters(EVENT_LOG.read(spark, data_dir), key_columns, share)


def approx_weekly_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day active users from one stored sketch per day.

    The stored ``daily_user_sketches`` can be queried for any date range without rescanning the log;
    see ``sketches.estimate_users_between``.
    """
    output_path = resolve_output_dir(spark, "approx_weekly_active_users", output_dir)
    daily_sketches = sketches.daily_user_sketches(EVENT_LOG.read(spark, data_dir))
    stored_sketches = write_table(daily_sketches, f"{output_path}/daily_user_sketches")
    return sketches.estimate_rolling_users(stored_sketches, 7).withColumnRenamed(
        "trailing_users", "weekly_users"
    )
