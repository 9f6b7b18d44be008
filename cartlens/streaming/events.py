"""Streaming jobs over raw events and feed files. Late events are never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.parsing import parse_price, period_number, utc_hour_start
from cartlens.operators.cleaning import (
    is_complete,
    events_with_timestamp,
    typed_columns,
)
from cartlens.operators.feed import audit_files, parse_lines
from cartlens.schemas import CART, PREPARED_COLUMNS, PURCHASE
from cartlens.sources.batch_tables import UpsertTable
from cartlens.sources.event_table import EventTable
from cartlens.streaming.runner import (
    StreamingTable,
    StreamTarget,
    start_foreach_batch,
    start_upsert_stream,
)
from cartlens.workspace import materialize

CHECKOUT_TIMEOUT_SECONDS = 3_600


def start_clean_events_stream(
    raw_events: DataFrame, target: StreamTarget
) -> StreamingTable:
    """Deduplicate and cast complete events, and append them to the ``clean_events`` table."""
    clean_table = EventTable(
        f"{target.folder}/clean_events", raw_events, typed_columns()
    )
    query = start_foreach_batch(
        raw_events.filter(is_complete()), target, clean_table.insert_missing
    )
    return StreamingTable(query, lambda: clean_table.read().select(*PREPARED_COLUMNS))


def start_feed_audit_stream(lines: DataFrame, target: StreamTarget) -> StreamingTable:
    """Upsert line counts for each feed file into the ``feed_audit`` table."""
    return start_upsert_stream(
        audit_files(parse_lines(lines)), ["file_name"], target, "feed_audit"
    )


def start_hourly_activity_stream(
    raw_events: DataFrame, target: StreamTarget
) -> StreamingTable:
    """Maintain event counts and price totals per UTC hour and event type in ``hourly_activity``.

    Each micro-batch is deduplicated against earlier events, then merged into the hourly totals.
    """
    events = events_with_timestamp(raw_events)
    keys = ["hour_start", "event_type"]
    activity_columns = [
        utc_hour_start(F.col("at")).alias("hour_start"),
        F.col("event_type"),
        F.lit(1).cast("long").alias("events"),
        F.zeroifnull(parse_price(F.col("price"))).alias("price_total"),
    ]
    dedup_table = EventTable(
        f"{target.folder}/counted_events", events, activity_columns
    )
    schema = events.select(*activity_columns).schema
    hourly_table = UpsertTable(
        raw_events.sparkSession, f"{target.folder}/hourly_activity", schema, keys
    )

    def sum_metrics(df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("events", "price_total")]
        return df.groupBy(*keys).agg(*totals)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_table.merge(
            batch_id,
            materialize(sum_metrics(dedup_table.insert_missing(batch_df, batch_id))),
            sum_metrics,
        )

    return StreamingTable(
        start_foreach_batch(events, target, merge_batch), hourly_table.read
    )


def _aggregate_open_carts(raw_events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Collect unconverted cart timestamps per session, product and ``timeout_seconds`` period.

    Conversion depends only on the last purchase in the cart's own period and the first purchase
    in the next, so those are the only purchase timestamps each period keeps in state.
    """
    event_time = F.col("at")
    is_cart = F.col("event_type") == CART
    funnel_events = raw_events.filter(F.col("event_type").isin(CART, PURCHASE))
    period_offsets = F.when(is_cart, F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), F.lit(1))
    )

    def is_open(cart_time: Column) -> Column:
        within_timeout = (
            F.unix_seconds("next_purchase") - F.unix_seconds(cart_time)
            <= timeout_seconds
        )
        return ~F.coalesce(
            (F.col("last_purchase") >= cart_time) | within_timeout, F.lit(False)
        )

    return (
        events_with_timestamp(
            funnel_events.dropna(subset=["user_session", "product_id"])
        )
        .withColumn("back", F.explode(period_offsets))
        .withColumn(
            "period", period_number(event_time, timeout_seconds) - F.col("back")
        )
        .groupBy("user_session", "product_id", "period")
        .agg(
            F.collect_set(F.when(is_cart, event_time)).alias("carts"),
            F.max(F.when(~is_cart & (F.col("back") == 0), event_time)).alias(
                "last_purchase"
            ),
            F.min(F.when(F.col("back") == 1, event_time)).alias("next_purchase"),
        )
        .filter(F.size("carts") > 0)
        .withColumn("carted_at", F.filter("carts", is_open))
        .select(
            "user_session", "product_id", F.col("period").alias("_period"), "carted_at"
        )
    )


def start_abandoned_carts_stream(
    raw_events: DataFrame,
    target: StreamTarget,
    timeout_seconds: int = CHECKOUT_TIMEOUT_SECONDS,
) -> StreamingTable:
    """Track cart events with no purchase within ``timeout_seconds`` in ``abandoned_carts``.

    A cart is added immediately and removed when its purchase event arrives, however late. Reading
    the table returns ``user_session, product_id, carted_at``.
    """
    keys = ["user_session", "product_id", "_period"]
    open_carts = _aggregate_open_carts(raw_events, timeout_seconds)
    return start_upsert_stream(
        open_carts, keys, target, "abandoned_carts", listed="carted_at"
    )
