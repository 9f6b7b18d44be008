"""Test that preparation retains the expected rows and accounts for dropped and quarantined rows."""

from collections import Counter

import pandas as pd
import pytest

from cartlens.plans import mining, preparation, profiling, streams, streams_sql
from cartlens.schemas import PREPARED_EVENTS_SCHEMA
from cartlens.sources.tables import EVENT_LOG
from tests.helpers import assert_rows_equal, read_report_metrics, collect_rows, run_sql
from tests.shop_data import HEADER, csv_line, make_raw_event, write_tables


def test_only_views_are_downsampled(spark, any_dir):
    result_df = preparation.prepare_events(spark, any_dir)
    prepared_rows = Counter(collect_rows(result_df))
    clean_rows = Counter(run_sql(streams_sql.CLEAN_EVENTS, any_dir)[1])
    assert result_df.schema == PREPARED_EVENTS_SCHEMA
    assert not prepared_rows - clean_rows
    assert {row[0] for row in clean_rows - prepared_rows} == {"view"}
    view_count = sum(count for row, count in clean_rows.items() if row[0] == "view")
    assert (
        abs((clean_rows - prepared_rows).total() - 0.8 * view_count)
        < 5 * (0.16 * view_count) ** 0.5
    )


def test_report_metrics_match_pandas_at_each_step(spark, medium_dir, tmp_path):
    report_df = preparation.preparation_report(spark, medium_dir, str(tmp_path))
    raw_pdf = pd.read_parquet(f"{medium_dir}/event_log.parquet")
    complete_pdf = raw_pdf.drop_duplicates().dropna()
    prepared_pdf = pd.read_parquet(tmp_path / "prepared/event_history.parquet")
    sections = {
        "rows": {
            "raw": len(raw_pdf),
            "distinct": len(raw_pdf.drop_duplicates()),
            "complete": len(complete_pdf),
            "prepared": len(prepared_pdf),
        },
        "nulls": raw_pdf.isna().sum(),
        "before_thinning": complete_pdf.event_type.value_counts(),
        "after_thinning": prepared_pdf.event_type.value_counts(),
        "price": prepared_pdf.price.agg(["count", "mean", "std", "min", "max"]).rename(
            {"std": "stddev"}
        ),
    }
    expected = {
        (section, item): v
        for section, metrics in sections.items()
        for item, v in metrics.items()
    }
    assert {row[:2]: row.value for row in report_df.collect()} == pytest.approx(
        expected
    )
    assert read_report_metrics(spark, tmp_path / "preparation_report") == pytest.approx(
        expected
    )


def test_csv_to_csv_preparation_overwrites_existing_output(spark, small_dir, tmp_path):
    events = [
        make_raw_event(brand='a, "b"', category_code=" Home.Lamp.tall"),
        make_raw_event(brand='a, "b"', category_code="home.lamp"),
        make_raw_event(event_time="n/a", price="12,50", category_code="solo"),
        make_raw_event(brand=None),
    ]
    (tmp_path / "event_log.csv").write_text(
        "\n".join([HEADER, *map(csv_line, events * 2)])
    )
    output_dir = str(tmp_path / "out")
    preparation.prepare_events(spark, small_dir, output_dir, "csv")
    lamp_row = (
        "purchase",
        "1",
        'a, "b"',
        12.5,
        "u1",
        "s1",
        "lamp",
        "home",
        9,
        1,
        3,
        2025,
    )
    unparsed_row = (
        "purchase",
        "1",
        "acme",
        None,
        "u1",
        "s1",
        None,
        "solo",
        None,
        None,
        None,
        None,
    )
    assert_rows_equal(
        preparation.prepare_events(spark, str(tmp_path), output_dir, "csv"),
        [lamp_row, lamp_row, unparsed_row],
    )


def test_accepted_and_quarantined_rows_reconcile_with_input(spark, tmp_path):
    invalid_event = make_raw_event(
        brand=None, event_time="", price="", event_type="VIEW", category_code="solo"
    )
    data_dir = write_tables(
        tmp_path / "data", event_log=[make_raw_event(), invalid_event] * 2
    )
    quarantined_df = preparation.quarantine_bad_events(
        spark, data_dir, str(tmp_path / "out")
    )
    reasons = "null_field,bad_time,bad_price,other_type,short_path"
    assert_rows_equal(quarantined_df, [(*invalid_event.values(), reasons, 2)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/accepted")),
        [make_raw_event().values()] * 2,
    )


def test_prepared_table_format_can_change_between_runs(spark, tmp_path):
    for fmt, product_name in (("parquet", "rug"), ("csv", "vase"), ("parquet", "pan")):
        events = [
            make_raw_event(),
            make_raw_event(category_code=f"home.{product_name}"),
        ]
        data_dir = write_tables(tmp_path / "data", event_log=events)
        preparation.prepare_events(spark, data_dir, str(tmp_path), fmt)
        baskets_df = mining.session_baskets(spark, str(tmp_path / "prepared"))
        assert_rows_equal(baskets_df, [("s1", ("lamp", product_name), 2)])
    preview_df = profiling.preview_events(
        spark, str(tmp_path / "prepared"), 1, "event_history"
    )
    assert_rows_equal(preview_df.select("position", "product_name"), [(1, "lamp")])


def test_lines_with_wrong_field_count_are_quarantined_and_counted(spark, tmp_path):
    valid_line = csv_line(make_raw_event())
    # Synthetic malformed input: an unquoted comma and a truncated line.
    malformed_lines = [valid_line.replace("acme", "acme, inc"), valid_line[:40]]
    (tmp_path / "event_log.csv").write_text(
        "\n".join([HEADER, valid_line, *malformed_lines])
    )
    report_df = preparation.preparation_report(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    counts = {
        row.item: row.value for row in report_df.where("section = 'rows'").collect()
    }
    assert counts == {
        "malformed": 2,
        "raw": 1,
        "distinct": 1,
        "complete": 1,
        "prepared": 1,
    }
    quarantined_df = spark.read.parquet(str(tmp_path / "out/prepared/malformed_lines"))
    assert_rows_equal(
        quarantined_df, [("event_log.csv", line) for line in malformed_lines]
    )
    assert EVENT_LOG.read(spark, str(tmp_path)).count() == 1
    assert streams.stream_clean_events(spark, str(tmp_path)).count() == 1


def test_recovers_only_events_complete_after_imputation(spark, tmp_path):
    events = [
        make_raw_event(),
        make_raw_event(brand=None, user_id="u2"),
        make_raw_event(brand=None, user_id=None),
    ]
    recovered_df = preparation.recover_incomplete_events(
        spark, write_tables(tmp_path, event_log=events)
    )
    assert_rows_equal(recovered_df, [(*make_raw_event(user_id="u2").values(), "brand")])
