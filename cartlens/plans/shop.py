"""Shopper and sales analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.models.examples import PENALTY
from cartlens.models.segments import segment_by_counts
from cartlens.operators import buyers, sales, shoppers
from cartlens.sources.tables import EVENT_HISTORY, EVENT_LOG


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw log by session, with start and end times, event counts and revenue."""
    return shoppers.summarise_sessions(EVENT_LOG.read(spark, data_dir))


def visits_by_inactivity(
    spark: SparkSession, data_dir: str, gap_seconds: int = shoppers.VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionise user events by inactivity gap (30 minutes by default), ignoring session IDs."""
    return shoppers.sessionise_visits(EVENT_LOG.read(spark, data_dir), gap_seconds)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel stage (view, cart, purchase) per category."""
    return shoppers.category_funnel(EVENT_LOG.read(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, rate and value of abandoned cart items per brand."""
    return shoppers.abandonment_by_brand(EVENT_HISTORY.read(spark, data_dir))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, carts and purchases by UTC day of the week and hour."""
    return shoppers.count_by_weekday_hour(EVENT_LOG.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    return shoppers.retention_by_cohort(EVENT_HISTORY.read(spark, data_dir))


def segment_shoppers(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment shoppers by their view, cart and purchase counts."""
    activity = shoppers.shopper_activity(EVENT_HISTORY.read(spark, data_dir))
    return segment_by_counts(activity, list(shoppers.TYPE_COUNTS), segments)


def score_buyer_value(
    spark: SparkSession, data_dir: str, levels: int = buyers.SCORE_LEVELS
) -> DataFrame:
    """Score buyers from 1 to ``levels`` on recency, frequency and monetary value (RFM)."""
    return buyers.score_buyers(EVENT_LOG.read(spark, data_dir), levels)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases, buyers and revenue by year, month and category, with subtotals."""
    return sales.revenue_by_period(EVENT_HISTORY.read(spark, data_dir))


def top_brands_per_category(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each category's most frequent brands with their share and mean price."""
    return sales.top_brands(EVENT_HISTORY.read(spark, data_dir), count)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices that are non-positive or outside their category's IQR fences."""
    return sales.find_price_outliers(EVENT_HISTORY.read(spark, data_dir))


def price_trend_by_category(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Estimate the monthly price change per category using ridge regression."""
    return sales.price_trends(EVENT_HISTORY.read(spark, data_dir), penalty)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each product from its events."""
    return sales.price_periods(EVENT_LOG.read(spark, data_dir))
