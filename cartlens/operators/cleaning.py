"""Clean the raw event log into the typed, prepared table and report on dropped rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.hashing import DEFAULT_SEED, uniform_hash
from cartlens.functions.parsing import (
    calendar_parts,
    parse_clock,
    parse_instant,
    parse_price,
    top_level_category,
    split_category_path,
    path_product_name,
)
from cartlens.operators.joins import broadcast_if_small
from cartlens.operators.sampling import (
    weighted_count,
    in_stratified_sample,
    to_weighted_rows,
)
from cartlens.schemas import EVENT_TYPES, PREPARED_COLUMNS, RAW_COLUMNS, VIEW
from cartlens.workspace import materialize

# Views dominate the log and carry the least signal, so they are downsampled for later stages.
VIEW_FRACTION = 0.2


def is_complete(required: Sequence[str] = RAW_COLUMNS) -> Column:
    """Return a predicate that ``required`` columns (default: all nine raw columns) are non-null."""
    condition = F.lit(True)
    for name in required:
        condition &= F.col(name).isNotNull()
    return condition


def events_with_timestamp(raw: DataFrame) -> DataFrame:
    """Parse ``event_time`` into ``at`` and drop events without a valid timestamp."""
    # Use explode to parse the timestamp once; the filter would re-evaluate a plain column.
    timestamp = F.explode(F.array(parse_instant(F.col("event_time"))))
    return raw.withColumn("at", timestamp).filter(F.col("at").isNotNull())


def with_utc_timestamp(raw: DataFrame) -> DataFrame:
    """Add the UTC event time as ``clock`` so that it is parsed only once."""
    return raw.withColumn("clock", parse_clock(F.col("event_time")))


def typed_columns() -> list[Column]:
    """Return expressions for the twelve prepared columns. Unparseable values become null.

    Requires the ``clock`` column added by ``with_utc_timestamp``.
    """
    derived = {
        "price": parse_price(F.col("price")),
        "product_name": path_product_name(F.col("category_code")),
        "category": top_level_category(F.col("category_code")),
        **calendar_parts(F.col("clock")),
    }
    return [derived.get(name, F.col(name)).alias(name) for name in PREPARED_COLUMNS]


def typed_events(raw: DataFrame) -> DataFrame:
    """Convert raw events to the prepared schema."""
    return with_utc_timestamp(raw).select(*typed_columns())


def is_complete_and_sampled(
    view_fraction: float = VIEW_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects complete raw events and downsamples views.

    Sampling is hash-based, so duplicate rows are either all kept or all dropped.
    """
    sample_hash = uniform_hash(RAW_COLUMNS, seed)
    return is_complete() & in_stratified_sample(
        "event_type", {VIEW: view_fraction}, sample_hash
    )


def prepare_events(raw: DataFrame, keep_condition: Column | None = None) -> DataFrame:
    """Drop incomplete rows, downsample views, deduplicate and convert to the prepared schema.

    ``keep_condition`` is an ``is_complete_and_sampled`` predicate. It is applied before
    deduplication so that only retained rows are shuffled.
    """
    filtered = raw.filter(
        is_complete_and_sampled() if keep_condition is None else keep_condition
    )
    return typed_events(filtered.select(*RAW_COLUMNS).distinct())


def impute_from_product(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in ``columns`` per product and return only the events that become complete.

    Uses each product's most frequent value, breaking ties by lowest value. ``filled`` is a
    comma-separated list of the imputed columns.
    """
    value_counts = (
        to_weighted_rows(
            raw.filter(F.col("product_id").isNotNull()).select("product_id", *columns)
        )
        .unpivot(["product_id", "copies"], list(columns), "column", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("product_id", "column", "value")
        .agg(weighted_count().alias("events"))
    )
    sort_key = F.struct(-F.col("events"), "value")
    product_modes = value_counts.groupBy("product_id").agg(
        *[
            F.min_by("value", F.when(F.col("column") == c, sort_key)).alias(f"_{c}")
            for c in columns
        ]
    )
    imputed_names = [
        F.when(F.isnull(name) & F.isnotnull(f"_{name}"), name) for name in columns
    ]
    return (
        raw.filter(~is_complete(columns))
        .join(broadcast_if_small(materialize(product_modes)), "product_id")
        .withColumn("filled", F.concat_ws(",", *imputed_names))
        .withColumns({name: F.coalesce(name, f"_{name}") for name in columns})
        .filter(is_complete())
        .select(*raw.columns, "filled")
    )


def with_validation_errors(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: comma-separated validation errors, or an empty string for a valid event."""
    event_time = F.col("event_time")
    price = F.col("price")
    error_conditions = {
        "null_field": ~is_complete(),
        "bad_time": event_time.isNotNull() & parse_clock(event_time).isNull(),
        "bad_price": price.isNotNull() & parse_price(price).isNull(),
        "other_type": ~F.col("event_type").isin(*EVENT_TYPES),
        "short_path": ~F.col("category_code").contains("."),
    }
    error_names = [
        F.when(condition, name) for name, condition in error_conditions.items()
    ]
    return raw.withColumn("reasons", F.concat_ws(",", *error_names))


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """Count the ``raw``, ``distinct``, ``complete`` and ``readable`` rows per event type."""
    event_time = parse_clock(F.col("event_time"))
    price = parse_price(F.col("price"))
    return (
        to_weighted_rows(raw.select(*RAW_COLUMNS))
        .groupBy("event_type")
        .agg(
            weighted_count().alias("raw"),
            F.count("*").alias("distinct"),
            F.count_if(is_complete()).alias("complete"),
            F.count_if(
                is_complete() & event_time.isNotNull() & price.isNotNull()
            ).alias("readable"),
        )
    )


def discard_counts(raw: DataFrame, keep_condition: Column) -> DataFrame:
    """Count ``raw``, ``distinct``, ``complete`` and ``null_<column>`` by ``kept`` and event type.

    To reduce shuffle size, discarded events are reduced to their type, a null bitmask and a
    128-bit hash. These fields are null for kept events, so each task shuffles a single row for
    them and ``raw`` holds their count.
    """
    column_bits = {name: 1 << index for index, name in enumerate(RAW_COLUMNS)}
    fingerprint = {
        "event_type": F.col("event_type"),
        "nulls": F.expr(
            " + ".join(
                f"if({name} is null, {bit}, 0)" for name, bit in column_bits.items()
            )
        ),
        **{f"hash_{seed}": F.xxhash64(F.lit(seed), *RAW_COLUMNS) for seed in (1, 2)},
    }
    masked_columns = [
        F.when(~F.col("kept"), value).alias(name) for name, value in fingerprint.items()
    ]
    null_mask = F.col("nulls")
    return (
        to_weighted_rows(
            raw.withColumn("kept", keep_condition).select("kept", *masked_columns)
        )
        .groupBy("kept", "event_type")
        .agg(
            weighted_count().alias("raw"),
            F.count("*").alias("distinct"),
            F.count_if(null_mask == 0).alias("complete"),
            *[
                weighted_count(null_mask.bitwiseAND(column_bits[c]) > 0).alias(
                    f"null_{c}"
                )
                for c in RAW_COLUMNS
            ],
        )
    )


def summarise_cleaning_steps(counts: DataFrame) -> DataFrame:
    """Reshape ``cleaning_counts`` into before, after and removed counts per step and event type."""
    steps = (
        ("duplicates", "raw", "distinct"),
        ("nulls", "distinct", "complete"),
        ("unreadable", "complete", "readable"),
    )
    step_structs = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            "event_type",
            F.col(before).alias("rows_before"),
            F.col(after).alias("rows_after"),
            (F.col(before) - F.col(after)).alias("removed"),
        )
        for step_no, (step, before, after) in enumerate(steps, start=1)
    ]
    return counts.select(F.inline(F.array(*step_structs)))


def summarise_category_paths(raw: DataFrame) -> DataFrame:
    """Return the category, product name, depth and event count for each raw category path."""
    category_code = F.col("category_code")
    return (
        raw.filter(category_code.isNotNull())
        .groupBy(category_code)
        .agg(F.count("*").alias("events"))
        .select(
            category_code,
            top_level_category(category_code).alias("category"),
            path_product_name(category_code).alias("product_name"),
            F.size(split_category_path(category_code)).alias("depth"),
            "events",
        )
    )
