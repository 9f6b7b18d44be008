"""Sales and pricing analytics: revenue, top brands, price history and price outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numbers import finite_or_null, is_finite
from cartlens.functions.parsing import SECONDS_PER_DAY, parse_price, period_number
from cartlens.operators.cleaning import events_with_timestamp
from cartlens.operators.distributions import with_iqr_fences
from cartlens.operators.ordering import top_per_group
from cartlens.operators.sampling import to_weighted_rows
from cartlens.schemas import PURCHASE
from cartlens.workspace import materialize


def _filter_priced_events(events: DataFrame, *required_cols: str) -> DataFrame:
    return events.filter(is_finite(F.col("price"))).dropna(subset=list(required_cols))


def revenue_by_period(events: DataFrame) -> DataFrame:
    """Roll up purchases, revenue, buyers and sessions by year, month and category.

    ``level`` is the number of those three columns that a row is grouped by.
    """
    rollup_cols = ["year", "month", "category"]
    return (
        _filter_priced_events(
            events.filter(F.col("event_type") == PURCHASE), *rollup_cols
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("purchases"),
            F.sum("price").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
            F.count_distinct("user_session").alias("sessions"),
        )
        .select("level", *rollup_cols, "purchases", "revenue", "buyers", "sessions")
    )


def top_brands(events: DataFrame, limit: int) -> DataFrame:
    """Return each category's top brands by event count, with event share and mean price."""
    price = finite_or_null(F.col("price"))
    brand_stats = materialize(
        events.dropna(subset=["category", "brand"])
        .groupBy("category", "brand")
        .agg(F.count("*").alias("events"), F.avg(price).alias("mean_price"))
    )
    category_totals = brand_stats.groupBy("category").agg(
        F.sum("events").alias("total")
    )
    return (
        top_per_group(brand_stats, ["category"], [F.desc("events"), "brand"], limit)
        .join(category_totals, "category")
        .withColumn("share", F.col("events") / F.col("total"))
        .select("category", "position", "brand", "events", "share", "mean_price")
    )


def find_price_outliers(events: DataFrame) -> DataFrame:
    """Find product prices that are non-positive or outside their category's IQR fences."""
    price = F.col("price")
    weighted_prices = materialize(
        to_weighted_rows(
            _filter_priced_events(events, "category").select(
                "category", "product_id", price
            )
        )
    )
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price < F.col("low_fence"), "low")
        .when(price > F.col("high_fence"), "high")
    )
    return (
        with_iqr_fences(weighted_prices, "price", ["category"])
        .withColumns({"reason": reason, "events": F.col("copies")})
        .filter(F.col("reason").isNotNull())
        .select("category", "product_id", price, "reason", "events", "q1", "q3")
    )


def price_trends(events: DataFrame, penalty: float) -> DataFrame:
    """Compute each category's closed-form ridge slope of price over months in one aggregation."""
    month_index = F.col("year").cast("long") * 12 + F.col("month")
    has_variance = (F.min(month_index) < F.max(month_index)) & (
        F.min("price") < F.max("price")
    )
    shrinkage = 1 + F.try_divide(F.lit(penalty), F.stddev_pop("price"))
    slope = F.when(has_variance, F.regr_slope("price", month_index) / shrinkage)
    return (
        _filter_priced_events(events, "category", "year", "month")
        .groupBy("category")
        .agg(
            F.count("*").alias("n"),
            F.avg("price").alias("mean_price"),
            F.zeroifnull(slope).alias("slope"),
        )
    )


def price_periods(raw_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: ``product_id, valid_from, valid_to, price``.

    The highest price at each timestamp is used. Changes are detected per product and day to
    spread hot products across tasks. Only a day's first and last periods can merge with those
    of another day, so only they go through the per-product window.
    """
    prices = (
        events_with_timestamp(raw_events.filter(F.col("product_id").isNotNull()))
        .groupBy("product_id", F.col("at").alias("valid_from"))
        .agg(F.max(parse_price(F.col("price"))).alias("price"))
        .filter(F.col("price").isNotNull())
        .withColumn("day", period_number(F.col("valid_from"), SECONDS_PER_DAY))
    )
    daily_window = Window.partitionBy("product_id", "day").orderBy("valid_from")
    periods = (
        prices.withColumn("previous", F.lag("price").over(daily_window))
        .filter(~F.col("price").eqNullSafe(F.col("previous")))
        .withColumn("valid_to", F.lead("valid_from").over(daily_window))
    )
    is_boundary = F.col("previous").isNull() | F.col("valid_to").isNull()
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    merged_periods = (
        periods.filter(is_boundary)
        .withColumns(
            {
                "changed": F.col("price") != F.lag("price").over(product_window),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(product_window)
                ),
            }
        )
        .withColumn("starts", F.col("previous").isNotNull() | F.col("changed"))
        .withColumn("period", F.count_if("starts").over(product_window))
        .groupBy("product_id", "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    columns = ["product_id", "valid_from", "valid_to", "price"]
    return merged_periods.select(*columns).unionByName(
        periods.filter(~is_boundary).select(*columns)
    )


def catalog_entries(raw_events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extract a product catalog entry from each valid raw event, with the ``by`` columns first."""
    return (
        events_with_timestamp(
            raw_events.dropna(subset=["product_id", "brand", "category_code"])
        )
        .withColumns({"first_seen": F.col("at"), "last_seen": F.col("at")})
        .withColumn("price", parse_price(F.col("price")))
        .filter(F.col("price").isNotNull())
        .select(
            *by,
            "product_id",
            "brand",
            "category_code",
            "price",
            "first_seen",
            "last_seen"
        )
    )


def latest_per_product(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate catalog entries per product and group, regardless of row order or duplicates.

    Values come from the latest entry; ties are broken by highest price, brand and category code.
    """
    return (
        entries.groupBy(*by, "product_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", "price", "brand", "category_code")).alias(
                "latest"
            ),
        )
        .select(*by, "product_id", "first_seen", "latest.*")
        .select(*entries.columns)
    )
