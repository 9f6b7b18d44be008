"""Test that ALS recommends the exact top-k unpurchased products and recalls held-out purchases."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from cartlens.models.factors import Factors, learn_factors, recommend_unpurchased
from cartlens.plans import recommendations
from cartlens.sources.literals import create_literal_df
from tests.shop_data import make_prepared_event, write_tables


@pytest.mark.parametrize("first_block, decimals", [(3, 9), (1_000, 9), (3, 0)])
def test_pruned_search_matches_brute_force(spark, first_block, decimals):
    rng = np.random.default_rng(5)
    user_factors = rng.normal(size=(40, 4)).astype("float32")
    product_factors = (rng.normal(size=(90, 4)) * rng.pareto(1.5, size=(90, 1))).astype(
        "float32"
    )
    user_factors, product_factors = user_factors.round(decimals), product_factors.round(
        decimals
    )
    purchase_mask = rng.random((40, 90)) < 0.1
    purchase_mask[0], purchase_mask[1, 2:] = True, True

    def make_factors_df(id_col, vectors):
        rows = [
            (f"{index:02}", vector.tolist()) for index, vector in enumerate(vectors)
        ]
        return create_literal_df(spark, rows, f"{id_col} string, features array<float>")

    interactions_df = create_literal_df(
        spark,
        [
            (f"{u:02}", f"{p:02}", bool(purchased))
            for (u, p), purchased in np.ndenumerate(purchase_mask)
        ],
        "user_id string, product_id string, bought boolean",
    )
    factors = Factors(
        make_factors_df("user_id", user_factors),
        make_factors_df("product_id", product_factors),
    )
    actual = recommend_unpurchased(factors, interactions_df, 5, first_block).collect()

    scores = user_factors @ product_factors.T
    expected = [
        (f"{user:02}", rank, f"{product:02}")
        for user in range(len(user_factors))
        for rank, product in enumerate(
            [
                p
                for p in np.argsort(-scores[user], stable=True)
                if not purchase_mask[user, p]
            ][:5],
            start=1,
        )
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_equal_norm_factors_are_all_scored_without_collecting(spark, monkeypatch):
    def make_factors_df(id_col, ids):
        rows = [(f"{n:02}", [float(np.cos(n / 5)), float(np.sin(n / 5))]) for n in ids]
        return create_literal_df(spark, rows, f"{id_col} string, features array<float>")

    factors = Factors(
        make_factors_df("user_id", [0, 15, 27]),
        make_factors_df("product_id", range(28)),
    )
    purchases_df = spark.sql(
        "select '27' as user_id, '27' as product_id, true as bought"
    )
    monkeypatch.setattr(
        type(purchases_df), "toArrow", lambda _: pytest.fail("factors were collected")
    )
    result_df = recommend_unpurchased(factors, purchases_df, 1, first_block=6).select(
        "user_id", "product_id"
    )
    assert dict(result_df.collect()) == {"00": "00", "15": "15", "27": "26"}


def test_training_shards_popular_products_and_covers_all_users(spark, monkeypatch):
    pairs = [(u, p) for u in range(60) for p in ("best", f"a{u % 5}", f"b{u % 7}")]
    rows = [(f"{user:02}", product, 1.0) for user, product in pairs]
    interactions_df = create_literal_df(
        spark, rows, "user_id string, product_id string, interest double"
    )
    original_fit, item_counts_per_fit = ALS.fit, []

    def spy_fit(estimator, ratings_df):
        item_counts_per_fit.append(Counter(row.item for row in ratings_df.collect()))
        return original_fit(estimator, ratings_df)

    monkeypatch.setattr(ALS, "fit", spy_fit)
    factors = learn_factors(interactions_df, rank=3, iterations=2, blocks=9)
    assert (
        item_counts_per_fit[0].total() == len(rows)
        and max(item_counts_per_fit[0].values()) < 30
    )
    user_factors = np.array([row.features for row in factors.shoppers.collect()])
    expected = np.linalg.solve(
        5 * user_factors.T @ user_factors + 1.5 * 60 * np.eye(3),
        5 * user_factors.sum(axis=0),
    )
    assert dict(factors.products.collect())["best"] == pytest.approx(expected, abs=1e-5)

    monkeypatch.setattr("cartlens.models.factors.MAX_NUMBERS", 40)
    assert (
        learn_factors(interactions_df, rank=3, iterations=1).shoppers.dropna().count()
        == 60
    )


def test_held_out_purchases_are_recommended(spark, tmp_path):
    rng = random.Random(11)
    history, held_out = [
        make_prepared_event(user_id=None),
        make_prepared_event(product_id=None, user_id="0"),
    ], {}
    for user in range(240):
        held_out[str(user)], *purchased = rng.sample(
            [f"{user % 8}-{n}" for n in range(12)], 7
        )
        history += [
            make_prepared_event(user_id=str(user), product_id=product)
            for product in purchased
        ]
    data_dir = write_tables(tmp_path, event_history=history)

    rows = recommendations.recommend_products_for_users(spark, data_dir).collect()
    recommended_pairs = {(row.user_id, row.product_id) for row in rows}
    assert len(recommended_pairs) == len(rows) == 10 * len(held_out)
    assert not recommended_pairs & {
        (row["user_id"], row["product_id"]) for row in history
    }
    # Ten random recommendations would give a hit rate of 1/9.
    assert len(recommended_pairs & set(held_out.items())) > 0.8 * len(held_out)


def test_cold_start_user_gets_popular_products(spark, tmp_path):
    history = [
        make_prepared_event(user_id=str(user), product_id="liked") for user in range(30)
    ]
    history += [
        make_prepared_event(user_id=str(user), product_id=f"rare-{user}")
        for user in range(12)
    ]
    history += [make_prepared_event(user_id="new", event_type="remove_from_cart")]
    data_dir = write_tables(tmp_path, event_history=history)
    result_df = recommendations.recommend_products_for_users(spark, data_dir).where(
        "user_id = 'new'"
    )
    products = [row.product_id for row in sorted(result_df.collect())]
    assert len(products) == 10 and products[0] == "liked"


def test_als_outperforms_popularity_baseline_on_new_month(spark, tmp_path):
    rng = random.Random(12)
    history = [make_prepared_event(user_id=None)]
    batch = [make_prepared_event(user_id="stranger")]
    purchases_by_user = {}
    for user in map(str, range(160)):
        held_out, *purchases_by_user[user] = rng.sample(
            [f"{int(user) % 8}-{n}" for n in range(10)], 7
        )
        history += [
            make_prepared_event(user_id=user, product_id=product)
            for product in purchases_by_user[user]
        ]
        batch += [
            make_prepared_event(user_id=user, product_id=p)
            for p in (held_out, held_out, purchases_by_user[user][0], None)
        ]
    data_dir = write_tables(tmp_path, event_history=history, event_batch=batch)
    metrics = (
        recommendations.evaluate_recommender(spark, data_dir)
        .toPandas()
        .set_index("method")
    )

    buyer_counts = Counter(
        product for products in purchases_by_user.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for purchase in batch[1::4]:
        candidates = [
            product
            for product in ranking
            if product not in purchases_by_user[purchase["user_id"]]
        ]
        baseline_hits += purchase["product_id"] in candidates[:10]
    assert list(metrics.shoppers) == list(metrics.purchases) == [160, 160]
    assert metrics.hits["best_sellers"] == baseline_hits < 80
    assert metrics.recall["factors"] > 0.8
