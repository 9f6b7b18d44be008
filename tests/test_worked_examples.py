"""Edge case tests for each job, with hand-computed expected results. All data is synthetic."""

from datetime import timedelta

import pytest

from cartlens.plans import mining, recommendations, shop
from tests.helpers import assert_rows_equal
from tests.shop_data import (
    NAN,
    START_TIME,
    make_prepared_event,
    make_raw_event,
    format_event_time,
    write_tables,
)

# The test data starts two hours before midnight.
MIDNIGHT_OFFSET_SECONDS = 7_200


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def raw_event_at(seconds, event_type="view", **overrides):
    return make_raw_event(
        event_time=format_event_time(seconds), event_type=event_type, **overrides
    )


def baskets(*basket_items, **overrides):
    return [
        make_prepared_event(
            user_session=f"s{session_index}", product_name=name, **overrides
        )
        for session_index, product_names in enumerate(basket_items)
        for name in product_names
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_visit_times_out_at_exactly_1800_seconds_of_inactivity(run):
    events = [
        raw_event_at(0),
        raw_event_at(0),
        raw_event_at(1_799, "purchase"),
        raw_event_at(3_599),
        raw_event_at(3_599, "cart"),
    ]
    events += [
        raw_event_at(MIDNIGHT_OFFSET_SECONDS - 1),
        raw_event_at(MIDNIGHT_OFFSET_SECONDS + 1_798),
        raw_event_at(5, user_id=None),
    ]
    assert_rows_equal(
        run(
            shop.visits_by_inactivity,
            event_log=[*events, make_raw_event(event_time="n/a")],
        ),
        [
            ("u1", 1, timestamp_at(0), timestamp_at(1_799), 2, 1),
            ("u1", 2, timestamp_at(3_599), timestamp_at(3_599), 2, 0),
            (
                "u1",
                3,
                timestamp_at(MIDNIGHT_OFFSET_SECONDS - 1),
                timestamp_at(MIDNIGHT_OFFSET_SECONDS + 1_798),
                2,
                0,
            ),
        ],
    )


def test_funnel_allows_timestamp_ties_but_ignores_out_of_order_steps(run):
    sessions = {
        "at once": [(5, "view"), (5, "cart"), (5, "purchase")],
        "cart first": [(4, "cart"), (5, "view"), (6, "purchase")],
        "bought too early": [(1, "cart"), (2, "view"), (3, "purchase"), (4, "cart")],
        "no view": [(1, "cart"), (2, "purchase")],
    }
    events = [
        raw_event_at(*step, user_session=session_id)
        for session_id, steps in sessions.items()
        for step in steps
    ]
    assert_rows_equal(
        run(
            shop.conversion_funnel,
            event_log=[*events, raw_event_at(1, category_code=None)],
        ),
        [("home", 3, 2, 1, 2 / 3, 0.5), (None, 1, 0, 0, 0.0, None)],
    )


def test_price_history_handles_unchanged_and_reverted_prices_across_midnight(run):
    observed_prices = [
        (0, "10"),
        (MIDNIGHT_OFFSET_SECONDS - 2, "10.00"),
        (MIDNIGHT_OFFSET_SECONDS - 1, "9"),
        (MIDNIGHT_OFFSET_SECONDS - 1, "12.5"),
    ]
    observed_prices += [
        (MIDNIGHT_OFFSET_SECONDS, "10.0"),
        (MIDNIGHT_OFFSET_SECONDS + 86_400, "10"),
        (MIDNIGHT_OFFSET_SECONDS + 86_401, "12,50"),
    ]
    assert_rows_equal(
        run(
            shop.product_price_history,
            event_log=[
                raw_event_at(seconds, price=price) for seconds, price in observed_prices
            ],
        ),
        [
            ("1", timestamp_at(0), timestamp_at(MIDNIGHT_OFFSET_SECONDS - 1), 10.0),
            (
                "1",
                timestamp_at(MIDNIGHT_OFFSET_SECONDS - 1),
                timestamp_at(MIDNIGHT_OFFSET_SECONDS),
                12.5,
            ),
            ("1", timestamp_at(MIDNIGHT_OFFSET_SECONDS), None, 10.0),
        ],
    )


def test_session_summary_deduplicates_events_and_counts_malformed_rows(run):
    events = [raw_event_at(9, "purchase")] * 2 + [
        raw_event_at(3, "purchase", price="n/a", product_id="2")
    ]
    events += [
        raw_event_at(1, "VIEW", product_id=None),
        make_raw_event(event_time="n/a", user_session="s2"),
    ]
    assert_rows_equal(
        run(
            shop.session_summary,
            event_log=[*events, raw_event_at(2, user_session=None)],
        ),
        [
            ("s1", timestamp_at(1), timestamp_at(9), 3, 0, 0, 2, 2, 12.5),
            ("s2", None, None, 1, 0, 0, 1, 1, 12.5),
        ],
    )


def test_cohort_retention_counts_months_across_year_boundary(run):
    purchases = [
        ("a", 2023, 12),
        ("a", 2024, 2),
        ("a", 2024, 2),
        ("b", 2023, 12),
        ("b", 2024, 13),
    ]
    history = [
        make_prepared_event(user_id=user_id, year=year, month=month)
        for user_id, year, month in purchases
    ]
    history += [
        make_prepared_event(user_id="c", event_type="cart", year=2023),
        make_prepared_event(user_id="c"),
    ]
    assert_rows_equal(
        run(shop.cohort_retention, event_history=history),
        [(2023, 12, 0, 2, 2, 1.0), (2023, 12, 2, 1, 2, 0.5), (2025, 3, 0, 1, 1, 1.0)],
    )


def test_cart_abandonment_matches_purchases_on_session_and_product(run):
    cart_items = [("1", 3.0), ("2", 5.0), ("2", 7.0), ("3", NAN)]
    history = [
        make_prepared_event(event_type="cart", product_id=product_id, price=price)
        for product_id, price in cart_items
    ]
    history += [
        make_prepared_event(product_id="1", brand="other"),
        make_prepared_event(product_id="2", user_session="s2"),
    ]
    assert_rows_equal(
        run(shop.cart_abandonment, event_history=history), [("acme", 3, 2, 2 / 3, 7.0)]
    )


def test_rollup_sums_revenue_and_counts_distinct_buyers_per_level(run):
    history = [make_prepared_event(price=10.0)] * 2 + [
        make_prepared_event(price=-4.0, category="yard"),
        make_prepared_event(price=NAN),
    ]
    history += [
        make_prepared_event(price=1.0, month=4, user_id=None, user_session="s2"),
        make_prepared_event(category=None),
    ]
    assert_rows_equal(
        run(shop.revenue_rollup, event_history=history),
        [
            (3, 2025, 3, "home", 2, 20.0, 1, 1),
            (3, 2025, 3, "yard", 1, -4.0, 1, 1),
            (3, 2025, 4, "home", 1, 1.0, 0, 1),
            (2, 2025, 3, None, 3, 16.0, 1, 1),
            (2, 2025, 4, None, 1, 1.0, 0, 1),
            (1, 2025, None, None, 4, 17.0, 1, 2),
            (0, None, None, None, 4, 17.0, 1, 2),
        ],
    )


def test_price_equal_to_iqr_fence_is_not_an_outlier(run):
    prices = [0.0, 4.0, 5.0, 20.0, 21.0, 22.0, 25.0, 27.0, 29.0, 30.0, 45.0, 45.5, 45.5]
    assert_rows_equal(
        run(
            shop.price_outliers,
            event_history=[
                make_prepared_event(price=price) for price in [*prices, NAN]
            ],
        ),
        [
            ("home", "1", 0.0, "not_positive", 1, 20.0, 30.0),
            ("home", "1", 4.0, "low", 1, 20.0, 30.0),
            ("home", "1", 45.5, "high", 2, 20.0, 30.0),
        ],
    )


def test_strong_rules_use_exclusive_lift_and_inclusive_confidence_thresholds(run):
    # Every basket contains z, so any rule with z as its sole antecedent or consequent has lift 1.
    history = baskets(*["abz"] * 2, *["az"] * 3, *["cz"] * 5)
    assert_rows_equal(
        run(mining.strong_rules, event_history=history),
        [
            ("a", "b", 0.2, 0.4, 2.0, 1),
            ("a + z", "b", 0.2, 0.4, 2.0, 2),
            ("b", "a", 0.2, 1.0, 2.0, 3),
            ("b + z", "a", 0.2, 1.0, 2.0, 4),
        ],
    )


def test_rule_grid_thresholds_are_inclusive(run):
    # Exactly on a threshold: support(ab) = 0.01, confidence(a -> b) = 0.2, support(a) = 0.05.
    history = baskets(*["ab"] * 1, *["ac"] * 4, *["de"] * 95)
    counts_by_support = {
        0.005: (8, 6, 5, 5),
        0.01: (8, 6, 5, 5),
        0.02: (6, 4, 4, 4),
        0.05: (4, 2, 2, 2),
    }
    assert_rows_equal(
        run(mining.rule_threshold_grid, event_history=history),
        [
            (support, confidence, itemset_count, rule_count, rule_count)
            for support, (itemset_count, *rule_counts) in counts_by_support.items()
            for confidence, rule_count in zip((0.2, 0.3, 0.4), rule_counts)
        ],
    )


def test_recommendations_exclude_items_already_in_cart(run):
    history = baskets(*["abc"] * 3, *["ab"] * 7)
    cart_events = baskets("a", "ab", "abc", "x", event_type="cart")
    assert_rows_equal(
        run(
            recommendations.recommend_from_rules,
            event_history=history,
            event_batch=cart_events,
        ),
        [("s0", "b", 1, 1.0), ("s0", "c", 1, 0.3), ("s1", "c", 3, 0.3)],
    )


def test_productive_rules_require_higher_confidence_than_subrules(run):
    history = baskets(*["abz"] * 2, *["az"] * 3, *["cz"] * 5)
    assert_rows_equal(
        run(mining.productive_rules, event_history=history),
        [("a", "b", 0.2, 0.4, 2.0, 0.2), ("b", "a", 0.2, 1.0, 2.0, 0.5)],
    )


def test_rule_significance_for_2x2_contingency_table(run):
    result_df = run(
        mining.rule_significance, event_history=baskets("ab", "ab", "ab", "ac", "cd")
    )
    assert_rows_equal(
        result_df.filter("consequent_str in ('a', 'b')"),
        [
            ("a", "b", 0.6, 0.75, 1.25, 0.12, 1.6, 1.875),
            ("b", "a", 0.6, 1.0, 1.25, 0.12, None, 1.875),
            ("c", "a", 0.2, 0.5, 0.625, -0.12, 0.4, 1.875),
        ],
    )


def test_tied_buyers_get_equal_rfm_scores_and_spend_is_exact(run):
    def make_purchase(user_id, seconds, price, session_id="s1"):
        return raw_event_at(
            seconds, "purchase", user_id=user_id, price=price, user_session=session_id
        )

    events = [
        make_purchase("a", 0, "0.10"),
        make_purchase("a", MIDNIGHT_OFFSET_SECONDS - 1, "0.20", "s2"),
    ]
    events += [make_purchase("b", 1, "0.3")] * 2 + [
        make_purchase("b", MIDNIGHT_OFFSET_SECONDS, "12,50", "s2")
    ]
    events += [
        make_purchase("c", MIDNIGHT_OFFSET_SECONDS, "-4"),
        make_purchase("d", MIDNIGHT_OFFSET_SECONDS + 2 * 86_400, "9"),
    ]
    events += [make_purchase("e", 2, "1" + "0" * 30), make_purchase("f", 3, "5", None)]
    assert_rows_equal(
        run(shop.score_buyer_value, event_log=events),
        [
            ("a", 3, 2, 0.3, 1, 5, 2),
            ("b", 3, 1, 0.3, 1, 1, 2),
            ("c", 2, 1, -4.0, 4, 1, 1),
            ("d", 0, 1, 9.0, 5, 1, 4),
            ("e", 3, 1, 1e30, 1, 1, 5),
        ],
    )
