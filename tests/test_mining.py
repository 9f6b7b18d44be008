"""Tests for pattern mining on handcrafted baskets, threshold boundaries and very wide baskets."""

import itertools
import random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from cartlens.operators import co_purchase
from cartlens.operators.baskets import (
    BasketSpec,
    Support,
    basket_entries,
    build_mining_baskets,
)
from cartlens.operators.chains import mine_frequent_itemsets
from cartlens.operators.itemsets import MiningSpec, mine_itemsets
from cartlens.operators.sampling import to_weighted_rows
from cartlens.plans import mining, recommendations_sql, streams_sql
from cartlens.sources.literals import create_literal_df
from cartlens.sources.tables import EVENT_HISTORY
from cartlens.streaming.arrivals import read_table_stream
from cartlens.streaming.baskets import start_pair_rules_stream
from cartlens.streaming.runner import StreamTarget
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_table_df,
    read_csv,
    read_report_metrics,
    collect_rows,
    run_sql,
)
from tests.shop_data import (
    make_prepared_event,
    make_raw_event,
    format_event_time,
    write_tables,
)


def purchases(baskets):
    return [
        make_prepared_event(
            user_session=f"s{index}", product_name=item, product_id=item, brand=item
        )
        for index, basket in enumerate(baskets)
        for item in basket
    ]


def test_rules_and_exports_match_worked_example(spark, tmp_path):
    history = [
        *purchases(["abca", "ab", "a", "bc"]),
        make_prepared_event(brand=None),
        make_prepared_event(event_type="view"),
    ]
    data_dir = write_tables(tmp_path / "data", event_history=history)
    output_dir = tmp_path / "out"
    rules_df = mining.mine_product_rules(
        spark,
        data_dir,
        str(output_dir),
        item="brand",
        min_basket_size=1,
        min_support=0.5,
    )
    assert_rows_equal(
        rules_df,
        [
            ("a", "b", 0.5, 2 / 3, 8 / 9),
            ("b", "a", 0.5, 2 / 3, 8 / 9),
            ("b", "c", 0.5, 2 / 3, 4 / 3),
            ("c", "b", 0.5, 1.0, 4 / 3),
        ],
    )
    itemsets = read_csv(spark, output_dir / "product_itemsets")
    frequencies = {row["items_str"]: row["freq"] for row in itemsets}
    assert frequencies == {"a": "3", "b": "3", "c": "2", "a | b": "2", "b | c": "2"}
    assert [list(row) for row in read_csv(spark, output_dir / "product_rules")] == [
        rules_df.columns
    ] * 4
    expected_counts = {"events": 10, "baskets": 4, "itemsets": 5, "rules": 4}
    metrics = read_report_metrics(spark, output_dir / "product_mining_report")
    assert metrics == {
        ("counts", name): count for name, count in expected_counts.items()
    }


def test_association_rules_match_mllib(spark, small_dir):
    baskets_df = mining.session_baskets(spark, small_dir)
    model = FPGrowth(minSupport=0.01, minConfidence=0.3).fit(baskets_df)
    itemset_cols = [
        F.array_join(F.sort_array(name), " + ") for name in ("antecedent", "consequent")
    ]
    expected_df = model.associationRules.select(
        *itemset_cols, "support", "confidence", "lift"
    )
    assert_rows_equal(
        mining.mine_product_rules(spark, small_dir), collect_rows(expected_df)
    )


def test_min_support_threshold_is_inclusive(spark):
    events_df = make_table_df(
        spark, "event_history", purchases(["ab"] * 7 + ["cd"] * 6 + ["ef"] * 87)
    )
    itemsets_df = mine_itemsets(events_df, MiningSpec(min_support=0.07)).itemsets
    assert {"".join(row.items) for row in itemsets_df.collect()} == {
        "a",
        "b",
        "ab",
        "e",
        "f",
        "ef",
    }


def test_prunes_infrequent_items_from_oversized_basket(spark):
    oversized_basket = ["a", "b", *map(str, range(6_000))]
    events_df = make_table_df(
        spark, "event_history", purchases([oversized_basket, "xy", *["ab"] * 200])
    )
    baskets_df = build_mining_baskets(
        basket_entries(events_df, BasketSpec()), 2, Support(0.01)
    )
    assert_rows_equal(baskets_df, [(("a", "b"),)] * 201 + [((),)])


@pytest.mark.parametrize("pairs", [10**6, 8], ids=["whole baskets", "salted baskets"])
def test_mine_frequent_itemsets_matches_mine_itemsets(
    spark, small_dir, monkeypatch, pairs
):
    monkeypatch.setattr("cartlens.operators.chains._PAIRS_PER_TASK", pairs)
    events_df = EVENT_HISTORY.read(spark, small_dir)
    baskets_df = to_weighted_rows(
        build_mining_baskets(basket_entries(events_df, BasketSpec()), 2, Support(0.01))
    )
    assert_rows_equal(
        mine_frequent_itemsets(baskets_df, Support(0.01)),
        collect_rows(mine_itemsets(events_df).itemsets),
    )


def test_monthly_itemsets_match_exhaustive_search_on_wide_baskets(spark, tmp_path):
    rng = random.Random(4)
    catalog = [f"p{index:03}" for index in range(900)]
    baskets = [set(rng.sample(catalog, size)) for size in [70] * 30 + [700] + [2] * 369]

    def enumerate_frequent_itemsets(prefix, prefix_baskets):
        for item in {
            item for basket in prefix_baskets for item in basket if [item] > prefix[-1:]
        }:
            if (
                len(matches := [basket for basket in prefix_baskets if item in basket])
                >= 4
            ):
                items = [*prefix, item]
                yield 2025, 3, " | ".join(items), len(matches), len(matches) / 400, len(
                    items
                )
                yield from enumerate_frequent_itemsets(items, matches)

    expected = list(enumerate_frequent_itemsets([], baskets))
    assert max(row[-1] for row in expected) > 2
    data_dir = write_tables(tmp_path, event_history=purchases(baskets))
    assert_rows_equal(mining.monthly_itemsets(spark, data_dir), expected)


def test_items_first_seen_in_same_second_do_not_form_a_sequence(spark, tmp_path):
    views = [("first", 0), *[(f"tied{n}", 5) for n in range(30)], ("first", 9)]
    events = [
        make_raw_event(
            event_type="view",
            user_session=session,
            category_code=f"x.{name}",
            event_time=format_event_time(seconds),
        )
        for session in "abc"
        for name, seconds in views
    ]
    sequences_df = mining.session_sequences(
        spark, write_tables(tmp_path, event_log=events)
    )
    assert_rows_equal(
        sequences_df, [(f"first > tied{n}", 2, 3, 1.0) for n in range(30)]
    )


@pytest.fixture(
    scope="module", params=[3, 12], ids=["few wide baskets", "many wide baskets"]
)
def wide_dir(request, tmp_path_factory):
    rng = random.Random(request.param)
    catalog = [f"p{index}" for index in range(300)]
    baskets = [
        rng.sample(catalog, rng.randrange(20, 300)) for _ in range(request.param)
    ]
    baskets += [rng.sample(catalog[:120], rng.randrange(1, 5)) for _ in range(250)]
    return write_tables(
        tmp_path_factory.mktemp("wide"), event_history=purchases(baskets)
    )


def test_top_partners_match_reference_query_on_wide_baskets(
    spark, wide_dir, monkeypatch
):
    monkeypatch.setattr(co_purchase, "TILE_SIDE", 100)
    entries_df = basket_entries(
        EVENT_HISTORY.read(spark, wide_dir), BasketSpec("product_id")
    )
    partners_df = co_purchase.top_partners(entries_df, 10, narrow_width=2)
    assert_rows_equal(
        partners_df, run_sql(recommendations_sql.BOUGHT_TOGETHER, wide_dir)[1]
    )
    components_df = co_purchase.connected_components(
        co_purchase.nearest_neighbours(entries_df, narrow_width=2)
    )
    assert_rows_equal(
        components_df, run_sql(recommendations_sql.PRODUCT_FAMILIES, wide_dir)[1]
    )


def test_top_partners_handles_sparse_tiles(spark, monkeypatch):
    monkeypatch.setattr(co_purchase, "TILE_SIDE", 1)
    entries_df = basket_entries(
        make_table_df(spark, "event_history", purchases(["abcde"] * 2)), BasketSpec()
    )
    partners_df = co_purchase.top_partners(entries_df, 1, narrow_width=2).select(
        "item", "partner"
    )
    assert_rows_equal(partners_df, [("a", "b"), *[(item, "a") for item in "bcde"]])


def test_top_partners_avoids_pair_explosion_on_large_overlapping_baskets(spark):
    # Enumerating all item pairs in these three baskets would produce 15 billion rows.
    entries_df = spark.range(100_000).select(
        F.explode(F.lit(["a", "b", "c"])).alias("user_session"),
        F.format_string("%06d", "id").alias("item"),
    )
    partner_counts_df = (
        co_purchase.top_partners(entries_df, 1).groupBy("partner", "together").count()
    )
    assert_rows_equal(partner_counts_df, [("000000", 3, 99_999), ("000001", 3, 1)])


def test_connected_components_handles_long_paths(spark):
    nodes = [f"{index:03}" for index in range(300)]
    edges = [*itertools.pairwise(nodes), (nodes[-1], nodes[-2]), ("x", "y"), ("y", "x")]
    components_df = co_purchase.connected_components(
        create_literal_df(spark, edges, "item string, partner string")
    )
    assert_rows_equal(
        components_df,
        [*[(node, "000", 300) for node in nodes], ("x", "x", 2), ("y", "x", 2)],
    )


def test_streaming_pair_rules_match_reference_query_as_baskets_grow_wide(
    spark, partitioned_dir, tmp_path
):
    events_df = read_table_stream(
        spark, EVENT_HISTORY, partitioned_dir, str(tmp_path), batch_bytes=1
    )
    rules_df = start_pair_rules_stream(
        events_df, StreamTarget(str(tmp_path)), narrow_width=2
    ).final()
    assert assert_matches_sql(rules_df, streams_sql.PAIR_RULES, partitioned_dir)
