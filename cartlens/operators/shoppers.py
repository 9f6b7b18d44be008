"""Shopper behaviour analytics: sessions, visits, funnels, cart abandonment and retention.

A single guest account can produce a large share of all events. To limit this skew, every
operator aggregates before sorting, so a window partitioned by user or session processes at
most one row per time bucket rather than one per event.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numbers import finite_or_null
from cartlens.functions.parsing import (
    SECONDS_PER_HOUR,
    calendar_parts,
    parse_clock,
    parse_instant,
    parse_price,
    top_level_category,
    path_product_name,
    period_number,
)
from cartlens.operators.cleaning import events_with_timestamp
from cartlens.schemas import CART, EVENT_TYPES, PURCHASE, VIEW

VISIT_GAP_SECONDS = 1_800
TYPE_COUNTS = {"views": VIEW, "carts": CART, "purchases": PURCHASE}


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _type_counts() -> list[Column]:
    return [
        F.count_if(_is_event_type(event_type)).alias(name)
        for name, event_type in TYPE_COUNTS.items()
    ]


def summarise_sessions(raw_events: DataFrame) -> DataFrame:
    """Deduplicate events and return time span, counts, distinct products and revenue by session."""
    event_ts = parse_instant(F.col("event_time"))
    purchase_amount = F.when(_is_event_type(PURCHASE), parse_price(F.col("price")))
    return (
        raw_events.filter(F.col("user_session").isNotNull())
        .distinct()
        .withColumn("at", event_ts)
        .groupBy("user_session")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            F.count("*").alias("events"),
            *_type_counts(),
            F.count_distinct("product_id").alias("products"),
            F.zeroifnull(F.sum(purchase_amount)).alias("revenue"),
        )
    )


def sessionise_visits(
    raw_events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionise each user's events into visits, numbered chronologically.

    A visit ends after ``gap_seconds`` of inactivity. Such a gap cannot fit inside a time bucket of
    that length, so events are pre-aggregated per bucket and only gaps between buckets are checked.
    """
    time_buckets = (
        events_with_timestamp(
            raw_events.filter(F.col("user_id").isNotNull()).distinct()
        )
        .groupBy("user_id", period_number(F.col("at"), gap_seconds).alias("period"))
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_if(_is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    idle_seconds = F.unix_seconds("started_at") - F.unix_seconds(
        F.lag("ended_at").over(user_window)
    )
    return (
        time_buckets.withColumn("after_silence", idle_seconds >= gap_seconds)
        .withColumn("visit_no", F.count_if("after_silence").over(user_window) + 1)
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
    )


def category_funnel(raw_events: DataFrame) -> DataFrame:
    """Count sessions at each step of the ordered view, cart, purchase funnel per category.

    Each session hour is pre-aggregated to four timestamps. These are enough to find the earliest
    cart event at or after the session's first view without rescanning the events.
    """
    event_ts = F.col("at")
    funnel_keys = ["user_session", "category"]
    funnel_events = raw_events.filter(
        F.col("user_session").isNotNull() & F.col("event_type").isin(*EVENT_TYPES)
    )
    carts_after_view = F.filter("carts", lambda cart_ts: cart_ts >= F.col("first_view"))
    hourly_activity = (
        events_with_timestamp(funnel_events)
        .withColumn("category", top_level_category(F.col("category_code")))
        .groupBy(*funnel_keys, period_number(event_ts, SECONDS_PER_HOUR))
        .agg(
            F.min(F.when(_is_event_type(VIEW), event_ts)).alias("first_view"),
            F.collect_set(F.when(_is_event_type(CART), event_ts)).alias("carts"),
            F.max(F.when(_is_event_type(PURCHASE), event_ts)).alias("last_purchase"),
        )
        .select(
            *funnel_keys,
            "first_view",
            F.array_min("carts").alias("first_cart"),
            F.array_min(carts_after_view).alias("first_cart_after_view"),
            "last_purchase",
        )
    )
    viewed_at = F.min("first_view").over(Window.partitionBy(*funnel_keys))
    qualifying_cart_ts = F.when(
        F.col("first_cart") >= F.col("viewed_at"), F.col("first_cart")
    )
    return (
        hourly_activity.withColumn("viewed_at", viewed_at)
        .filter(F.col("viewed_at").isNotNull())
        .groupBy(*funnel_keys)
        .agg(
            F.min(F.coalesce(qualifying_cart_ts, "first_cart_after_view")).alias(
                "carted_at"
            ),
            F.max("last_purchase").alias("last_purchase"),
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("viewed"),
            F.count("carted_at").alias("carted"),
            F.count_if(F.col("last_purchase") >= F.col("carted_at")).alias("purchased"),
        )
        .withColumns(
            {
                "cart_rate": F.col("carted") / F.col("viewed"),
                "purchase_rate": F.try_divide("purchased", "carted"),
            }
        )
    )


def first_views(raw_events: DataFrame) -> DataFrame:
    """Return the first view time per session and product name as ``user_session, item, at``."""
    views = events_with_timestamp(
        raw_events.filter(_is_event_type(VIEW) & F.col("user_session").isNotNull())
    )
    return (
        views.filter(F.col("category_code").contains("."))
        .groupBy(
            "user_session", path_product_name(F.col("category_code")).alias("item")
        )
        .agg(F.min("at").alias("at"))
    )


def count_by_weekday_hour(raw_events: DataFrame) -> DataFrame:
    """Count deduplicated events for each of the 168 UTC hours of the week."""
    counts = (
        raw_events.distinct()
        .withColumn("clock", F.explode(F.array(parse_clock(F.col("event_time")))))
        .withColumns(calendar_parts(F.col("clock")))
        .groupBy("day", "hour")
        .agg(F.count("*").alias("events"), *_type_counts())
    )
    day_hour_grid = raw_events.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("day"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
    )
    return day_hour_grid.join(counts, ["day", "hour"], "left").fillna(0)


def abandonment_by_brand(events: DataFrame) -> DataFrame:
    """Return the count, rate and value of cart items not purchased in their session, by brand."""
    join_keys = ["user_session", "product_id"]
    cart_items = (
        events.filter(_is_event_type(CART))
        .dropna(subset=[*join_keys, "brand"])
        .groupBy(*join_keys, "brand")
        .agg(F.max(finite_or_null(F.col("price"))).alias("value"))
    )
    purchased_items = (
        events.filter(_is_event_type(PURCHASE))
        .select(*join_keys, F.lit(True).alias("bought"))
        .distinct()
    )
    is_abandoned = F.col("bought").isNull()
    return (
        cart_items.join(purchased_items, join_keys, "left")
        .groupBy("brand")
        .agg(
            F.count("*").alias("cart_items"),
            F.count_if(is_abandoned).alias("abandoned"),
            (F.count_if(is_abandoned) / F.count("*")).alias("abandon_rate"),
            F.zeroifnull(F.sum(F.when(is_abandoned, F.col("value")))).alias(
                "abandoned_value"
            ),
        )
    )


def retention_by_cohort(events: DataFrame) -> DataFrame:
    """Compute monthly buyer counts and retention for cohorts defined by first-purchase month."""
    purchases = events.filter(
        _is_event_type(PURCHASE) & F.col("month").between(1, 12)
    ).dropna(subset=["user_id", "year"])
    months_since = (F.col("year").cast("long") - F.col("cohort.year")) * 12 + (
        F.col("month") - F.col("cohort.month")
    )
    cohort_window = Window.partitionBy("cohort_year", "cohort_month").orderBy(
        "months_since"
    )
    return (
        purchases.groupBy("user_id")
        .agg(F.collect_set(F.struct("year", "month")).alias("months"))
        .withColumn("cohort", F.array_min("months"))
        .select("cohort", F.inline("months"))
        .groupBy(
            F.col("cohort.year").alias("cohort_year"),
            F.col("cohort.month").alias("cohort_month"),
            months_since.try_cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("buyers"))
        .withColumn("cohort_size", F.first("buyers").over(cohort_window))
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
    )


def shopper_activity(events: DataFrame) -> DataFrame:
    """Count ``views``, ``carts`` and ``purchases`` for each non-null ``user_id``."""
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*_type_counts())
    )
