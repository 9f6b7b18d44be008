"""Recommendation jobs for products, carts and users."""

from pyspark.sql import DataFrame, SparkSession

from cartlens.models import factors
from cartlens.operators import co_purchase
from cartlens.operators.baskets import BasketSpec, basket_entries
from cartlens.operators.itemsets import PRODUCT_MINING, MiningSpec, mine_itemsets
from cartlens.operators.rules import suggest_items, suggestion_outcomes
from cartlens.schemas import CART
from cartlens.sources.tables import EVENT_BATCH, EVENT_HISTORY
from cartlens.workspace import materialize

_PRODUCT_COLUMN_RENAMES = {"item": "product_id", "partner": "partner_id"}


def _purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_entries(EVENT_HISTORY.read(spark, data_dir), BasketSpec("product_id"))


def _cart_suggestions(
    spark: SparkSession, data_dir: str, spec: MiningSpec
) -> DataFrame:
    mining_result = mine_itemsets(EVENT_HISTORY.read(spark, data_dir), spec)
    carts = basket_entries(
        EVENT_BATCH.read(spark, data_dir), BasketSpec(spec.basket.item, CART)
    )
    return suggest_items(carts, mining_result.itemsets, spec.min_confidence)


def recommend_from_rules(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Recommend product names for the new month's carts using historical association rules."""
    spec = PRODUCT_MINING.changed(**mining)
    return _cart_suggestions(spark, data_dir, spec).withColumnRenamed(
        "item", spec.basket.item
    )


def suggestion_hit_rates(spark: SparkSession, data_dir: str, **mining) -> DataFrame:
    """Compute the same-session purchase rate of rule-based suggestions per product name."""
    spec = PRODUCT_MINING.changed(**mining)
    purchases = basket_entries(EVENT_BATCH.read(spark, data_dir), spec.basket)
    outcomes = suggestion_outcomes(_cart_suggestions(spark, data_dir, spec), purchases)
    return outcomes.withColumnRenamed("item", spec.basket.item)


def bought_together_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """For each product, list the products most often purchased in the same session."""
    co_purchases = co_purchase.top_partners(_purchased_products(spark, data_dir), count)
    return co_purchases.withColumnsRenamed(_PRODUCT_COLUMN_RENAMES)


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the nearest-neighbour co-purchase graph."""
    edges = co_purchase.nearest_neighbours(_purchased_products(spark, data_dir))
    return co_purchase.connected_components(edges).withColumnsRenamed(
        _PRODUCT_COLUMN_RENAMES
    )


def recommend_products_for_users(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Fit latent factors on views, carts and purchases; recommend unpurchased products per user."""
    events = EVENT_HISTORY.read(spark, data_dir)
    interactions = materialize(factors.build_interactions(events))
    latent_factors = factors.with_cold_start_users(
        factors.learn_factors(interactions), events
    )
    return factors.recommend_unpurchased(latent_factors, interactions, count)


def evaluate_recommender(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Evaluate the recommender against a best-seller baseline on the new month's purchases."""
    train_df = materialize(
        factors.build_interactions(EVENT_HISTORY.read(spark, data_dir))
    )
    test_df = factors.build_interactions(EVENT_BATCH.read(spark, data_dir))
    return factors.compare_with_best_sellers(train_df, test_df, count)
