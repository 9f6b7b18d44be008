"""Build point-in-time features and conversion labels for add-to-cart events.

Cart events are never joined to a user's full history. Features use running totals and labels use
two timestamps per period, so a skewed key such as a guest account is spread across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.parsing import SECONDS_PER_HOUR, period_number
from cartlens.operators.cleaning import is_complete, events_with_timestamp
from cartlens.operators.ordering import running_totals
from cartlens.schemas import CART, EVENT_TYPES, PURCHASE, VIEW
from cartlens.workspace import materialize, run_actions_concurrently

CONVERSION_SECONDS = SECONDS_PER_HOUR

# Counts of a user's prior events, for the carted product and across all products.
_PRODUCT_COUNTS = {"product_views": VIEW, "product_carts": CART}
_USER_COUNTS = {"user_purchases": PURCHASE}
HISTORY_COUNTS = (*_PRODUCT_COUNTS, *_USER_COUNTS)


def _prior_event_counts(
    events: DataFrame, by: Sequence[str], features: Mapping[str, str]
) -> DataFrame:
    """Count each group's events by type, strictly before each of its cart timestamps (``at``)."""
    type_col = F.col("event_type")
    counts = [
        F.count_if(type_col == event_type).alias(name)
        for name, event_type in features.items()
    ]
    counts_by_timestamp = (
        events.filter(type_col.isin(CART, *features.values()))
        .groupBy(*by, "at")
        .agg(F.bool_or(type_col == CART).alias("has_cart"), *counts)
    )
    prior_counts = [
        (F.col(f"{name}_running") - F.col(name)).alias(name) for name in features
    ]
    totals = running_totals(counts_by_timestamp, by, ["at"], list(features))
    return totals.filter("has_cart").select(*by, "at", *prior_counts)


def _with_conversion_label(
    carts: DataFrame, purchases: DataFrame, within_seconds: int
) -> DataFrame:
    """Add ``label``: 1 if the session purchases the product 0 to ``within_seconds`` later.

    Time is bucketed into periods of that length, so only the last purchase in the cart event's
    period and the first purchase in the next period need to be checked.
    """
    join_keys = ["user_session", "product_id", "period"]
    timestamp = F.col("at")
    event_period = period_number(timestamp, within_seconds)
    purchase_bounds = (
        purchases.withColumn(
            "period", F.explode(F.array(event_period, event_period - 1))
        )
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(event_period == F.col("period"), timestamp)).alias(
                "last_of_period"
            ),
            F.min(F.when(event_period > F.col("period"), timestamp)).alias(
                "first_of_next"
            ),
        )
    )
    delay_seconds = F.unix_seconds("first_of_next") - F.unix_seconds(timestamp)
    is_converted = (F.col("last_of_period") >= timestamp) | (
        delay_seconds <= within_seconds
    )
    joined = carts.withColumn("period", event_period).join(
        purchase_bounds, join_keys, "left"
    )
    return joined.select(
        *carts.columns, F.when(is_converted, 1).otherwise(0).alias("label")
    )


def label_cart_events(
    raw: DataFrame, within_seconds: int = CONVERSION_SECONDS
) -> DataFrame:
    """Return one row per cart event with its user, product, time, ``HISTORY_COUNTS`` and ``label``.

    The counts cover the user's events strictly before ``carted_at``, across sessions. The label
    is 1 if the same session purchases the product 0 to ``within_seconds`` later, inclusive.
    Duplicates, incomplete events and events with an unparseable timestamp are dropped.
    """
    if within_seconds < 1:
        raise ValueError(
            f"a cart has at least a second to convert, not {within_seconds}"
        )
    type_col = F.col("event_type")
    cart_columns = ["user_id", "user_session", "product_id", "brand"]
    valid_events = events_with_timestamp(
        raw.filter(is_complete() & type_col.isin(*EVENT_TYPES)).distinct()
    )
    events = materialize(valid_events.select(*cart_columns, "at", type_col))
    product_history, user_history = run_actions_concurrently(
        raw.sparkSession,
        lambda: _prior_event_counts(events, ["user_id", "product_id"], _PRODUCT_COUNTS),
        lambda: _prior_event_counts(events, ["user_id"], _USER_COUNTS),
    )
    return (
        _with_conversion_label(
            events.filter(type_col == CART),
            events.filter(type_col == PURCHASE),
            within_seconds,
        )
        .join(user_history, ["user_id", "at"])
        .join(product_history, ["user_id", "at", "product_id"])
        .select(*cart_columns, F.col("at").alias("carted_at"), *HISTORY_COUNTS, "label")
    )
