"""Test the contents of report directories and that every table respects the settings."""

import pytest

from cartlens.operators.itemsets import CART_BRAND_MINING
from cartlens.plans.preparation import preparation_report
from cartlens.plans.reports import mining_report, publish_full_report
from cartlens.schemas import PREPARED_COLUMNS
from cartlens.sources.files import StepTracker
from cartlens.stages.mining import mine_and_report
from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_rows_equal,
    make_table_df,
    read_csv,
    read_report_metrics,
)
from tests.shop_data import make_prepared_event, make_raw_event, write_tables

MINING_TABLES = """
    basket_size_stats basket_sizes category_itemsets category_rules itemset_size_bar mining_counts
    product_itemsets product_rules rule_confidence_bar rule_lift_bar rule_scatter rule_summary
    strong_rules top_itemsets_by_size""".split()


def make_sessions(*baskets, event_type="cart"):
    """Build synthetic session events. Each letter is a brand, uppercased to give its category."""
    return [
        make_prepared_event(
            event_type=event_type,
            user_session=f"s{index}",
            brand=brand,
            category=brand.upper(),
        )
        for index, brands in enumerate(baskets)
        for brand in brands
    ]


def read_lines_in_file_order(table_dir):
    files = sorted(table_dir.glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()[1:]]


def test_mining_report_for_four_baskets(spark, tmp_path):
    history = make_sessions("ab", "ab", "ac", "cd", "a") + make_sessions(
        "xy", event_type="view"
    )
    history.append(
        make_prepared_event(
            event_type="cart", user_session="s4", brand=None, category="Z"
        )
    )
    data_dir = write_tables(tmp_path / "data", event_history=history)
    output_dir = tmp_path / "out"
    assert_rows_equal(
        mining_report(
            spark, data_dir, str(output_dir), min_support=0.5, category_confidence=1
        ),
        [
            ("basket_sizes", 1, "2", 4.0),
            ("itemset_sizes", 1, "1", 3.0),
            ("itemset_sizes", 2, "2", 1.0),
            ("top_itemsets", 1, "a", 3.0),
            ("top_itemsets", 2, "a | b", 2.0),
            ("top_itemsets", 3, "b", 2.0),
            ("top_itemsets", 4, "c", 2.0),
            ("top_rules", 1, "b > a", 1.0),
            ("top_rules", 2, "a > b", 2 / 3),
            ("strong_rules", 1, "a > b", 4 / 3),
            ("strong_rules", 2, "b > a", 4 / 3),
            ("category_rules", 1, "D > C", 2.0),
            ("category_rules", 2, "B > A", 4 / 3),
        ],
    )
    assert all(read_lines_in_file_order(output_dir / name) for name in MINING_TABLES)
    counts = read_report_metrics(spark, output_dir / "mining_counts")
    assert {name: count for (_, name), count in counts.items()} == {
        "events_of_type": 10,
        "filtered_events": 9,
        "baskets": 4,
        "itemsets": 4,
        "rules": 2,
        "strong_rules": 2,
        "category_baskets": 4,
    }


def test_all_sections_respect_settings_and_break_ties_by_label(spark, tmp_path):
    history = make_sessions("abc", "de", event_type="view")
    settings = {
        "item": "category",
        "event_type": None,
        "min_basket_size": 3,
        "strong_lift": 0.5,
    }
    report_df = mining_report(
        spark, write_tables(tmp_path, event_history=history), **settings
    )
    rows = report_df.orderBy("position").collect()
    assert [row.label for row in rows if row.section == "basket_sizes"] == ["3"]
    for section in ("top_rules", "strong_rules", "category_rules"):
        labels = [row.label for row in rows if row.section == section]
        assert len(labels) == 9 and labels[:3] == ["A + B > C", "A + C > B", "A > B"]


@pytest.mark.parametrize(
    "limits", [{}, LARGE_DATA_CONFIG], ids=["small", "as if large"]
)
def test_all_mining_passes_share_one_scan(
    spark, tmp_path, settings, pinned_plans, limits
):
    settings(limits | {"spark.sql.maxMetadataStringLength": "1000"})
    mining_report(
        spark, write_tables(tmp_path, event_history=make_sessions("ab", "ac"))
    )
    (scan,) = [
        line
        for plan in pinned_plans
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert "EqualTo(event_type,cart)" in scan
    assert (
        "struct<event_type:string,brand:string,user_session:string,category:string>"
        in scan
    )


@pytest.mark.parametrize(
    "category_type, counts",
    [("cart", (1, 7, 5)), ("view", (1, 2, 2)), (None, (1, 10, 8))],
)
def test_duplicate_and_incomplete_events_are_counted_per_mining_level(
    spark, tmp_path, category_type, counts
):
    first, second = make_sessions("ab")
    null_overrides = [
        {"user_session": None},
        {"brand": None},
        {"category": None},
        {"event_type": None},
    ]
    history = [
        first,
        first,
        second,
        {**first, "brand": ""},
        *[first | override for override in null_overrides],
    ]
    events_df = make_table_df(
        spark, "event_history", history + make_sessions("xy", event_type="view")
    )
    category_config = CART_BRAND_MINING.changed(
        item="Category", event_type=category_type
    )
    report = mine_and_report(
        events_df, CART_BRAND_MINING, category_config, str(tmp_path)
    )
    for actual, expected in ((report.found, (1, 7, 5)), (report.of_categories, counts)):
        assert (actual.baskets, actual.events, actual.entries) == expected
    assert_rows_equal(report.basket_sizes, [(1, 3, 1)])


def test_published_report_preserves_row_order_across_files(spark, tmp_path, settings):
    settings(LARGE_DATA_CONFIG)
    raw_events = [
        make_raw_event(
            user_session=f"s{size}", category_code=f"home.{size}-{n}", price=f"{n}.50"
        )
        for size in (2, 3, 21)
        for n in range(size)
    ]
    raw_events += [
        raw_events[0],
        make_raw_event(event_type="cart"),
        make_raw_event(event_type="view"),
    ]
    data_dir = write_tables(tmp_path / "data", event_log=raw_events)
    results_dir = tmp_path / "out/results"
    assert_rows_equal(
        publish_full_report(spark, data_dir, str(tmp_path / "out"), min_support=0.5),
        [
            ("event_types", "purchase", 26.0),
            ("event_types", "cart", 1.0),
            *[("basket_sizes", size, 1.0) for size in ("2", "3", "21")],
            ("rule_summary", "conf_avg", None),
            ("rule_summary", "lift_avg", None),
        ],
    )
    assert read_lines_in_file_order(results_dir / "basket_sizes") == [
        "1,2,1",
        "2,3,1",
        "3,21,1",
    ]
    columns = [
        line.split(",")[1]
        for line in read_lines_in_file_order(results_dir / "event_schema")
    ]
    assert columns == list(PREPARED_COLUMNS)
    assert len(read_csv(spark, results_dir / "event_preview")) == 20


def test_prepared_table_is_profiled_once(spark, tmp_path, pinned_plans, written_plans):
    publish_full_report(spark, write_tables(tmp_path, event_log=[make_raw_event()]))
    plans = "\n".join([*pinned_plans, *written_plans.values()])
    # Two scans each for the log, profile and models; one each for mining, charts and preview.
    assert plans.count("FileScan parquet") == 9


def test_preparation_report_matches_profile_before_and_after_restart(spark, tmp_path):
    # Synthetic data with a duplicate, an unparseable price, an empty event type and null fields.
    raw_events = [
        make_raw_event(price="1"),
        make_raw_event(price="1"),
        make_raw_event(price="n/a"),
    ]
    raw_events += [
        make_raw_event(event_type="", price="3"),
        make_raw_event(event_type=None),
        make_raw_event(brand=None),
    ]
    data_dir = write_tables(tmp_path / "data", event_log=raw_events)
    output_dir = tmp_path / "out"
    publish_full_report(spark, data_dir, str(output_dir))
    report = read_report_metrics(spark, output_dir / "results/preparation_report")
    profile = read_report_metrics(spark, output_dir / "results/event_profile")

    expected = {
        "rows": {"raw": 6, "distinct": 5, "complete": 3, "prepared": 3},
        "price": {
            "count": 2,
            "mean": 2,
            "stddev": pytest.approx(2**0.5),
            "min": 1,
            "max": 3,
        },
        "after_thinning": {"purchase": 2},
    }
    for section, metrics in expected.items():
        assert {item: report[section, item] for item in metrics} == metrics
    assert {item: profile["price", item] for item in expected["price"]} == expected[
        "price"
    ]
    preparation_report(spark, data_dir, str(tmp_path / "alone"))
    assert read_report_metrics(spark, tmp_path / "alone/preparation_report") == report

    StepTracker(spark, str(output_dir / "_ledger")).mark_pending("profile")
    publish_full_report(spark, data_dir, str(output_dir))
    assert read_report_metrics(spark, output_dir / "results/event_profile") == profile
