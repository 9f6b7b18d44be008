"""Test that loaders, streams and the workflow produce the same results after a restart."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartlens.plans import ingestion, preparation_sql, streams
from cartlens.plans.common_sql import FEED_RECORDS_CTE
from cartlens.sources.batch_tables import read_table
from cartlens.sources.files import StoragePath
from cartlens.sources.tables import FEED_LINES
from cartlens.stages.workflow import STAGES, Settings, Workflow
from cartlens.streaming.arrivals import read_table_stream
from cartlens.streaming.events import start_feed_audit_stream
from cartlens.streaming.runner import StreamTarget
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    with_batch_bytes,
    read_csv,
    collect_rows,
    list_data_files,
)
from tests.shop_data import (
    add_file,
    generate_edge_case_tables,
    csv_line,
    make_delivery,
    make_prepared_event,
    make_raw_event,
    format_event_time,
    write_tables,
)
from tests.statements import REFERENCE_QUERIES

MALFORMED_LINES_SQL = f"""
with {FEED_RECORDS_CTE}
select file_name, line_no, line_text from checked_lines where status = 'malformed'
"""


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def stop_before(monkeypatch):
    """Crash the job once, just before it writes a marker whose path contains the given text."""
    original_write_text = StoragePath.write_text

    def inject_crash(path_substring):
        def write_or_crash(storage_path, text=""):
            if path_substring in storage_path.path and text != "pending\n":
                monkeypatch.setattr(StoragePath, "write_text", original_write_text)
                raise SimulatedCrash(storage_path.path)
            original_write_text(storage_path, text)

        monkeypatch.setattr(StoragePath, "write_text", write_or_crash)

    return inject_crash


@pytest.mark.parametrize(
    "job, markers",
    [
        (
            ingestion.load_feed_incrementally,
            ["raw_events/batch=1", "_ledger/2025-03-02"],
        ),
        (
            ingestion.upsert_product_catalog,
            ["catalog/batch=0", "batch=2", "_ledger/2025-03-02"],
        ),
        (ingestion.merge_late_events, ["batch=0", "_ledger/start", "batch=2"]),
        (streams.stream_clean_events, ["batch=1"]),
        (streams.stream_feed_audit, ["batch=1"]),
        (
            streams.stream_hourly_activity,
            ["counted_events/batch=1", "hourly_activity/batch=1"],
        ),
        (streams.stream_abandoned_carts, ["batch=2"]),
        (streams.stream_session_baskets, ["batch=1"]),
        (
            streams.stream_pair_rules,
            ["counts/batch=1", "baskets/batch=1", "pair_rules/batch=2"],
        ),
        (streams.stream_model_monitor, ["batch=1"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_resumes_after_crash(
    spark, partitioned_dir, tmp_path, stop_before, job, markers
):
    run_job = partial(with_batch_bytes(job, 1), spark, partitioned_dir, str(tmp_path))
    for marker in markers:
        stop_before(marker)
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=marker):
            run_job()
    assert_matches_sql(run_job(), REFERENCE_QUERIES[job], partitioned_dir)


def test_single_file_source_allows_appends_but_rejects_deletes(
    spark, tmp_path, stop_before
):
    scores = generate_edge_case_tables()["price_scores"]
    job = streams.stream_model_monitor
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    for rows in (scores[:300], [*scores, *scores[:10]]):
        write_tables(data_dir, price_scores=rows)
        for marker in ("_ledger/backlog", "daily_errors/batch="):
            stop_before(marker)
            with pytest.raises((SimulatedCrash, StreamingQueryException), match=marker):
                job(spark, data_dir, output_dir)
        assert_matches_sql(
            job(spark, data_dir, output_dir), REFERENCE_QUERIES[job], data_dir
        )
    with pytest.raises(ValueError, match="lost rows"):
        job(spark, write_tables(data_dir, price_scores=scores[1:]), output_dir)


def test_small_files_in_nested_directories_are_batched_by_size(spark, tmp_path):
    source_dir = add_file(
        tmp_path, "price_scores", generate_edge_case_tables()["price_scores"][:1]
    )
    source_file = Path(source_dir, "price_scores.parquet/part-0.parquet")
    output_dir = tmp_path / "out"
    for index in range(1_000):
        link_path = (
            tmp_path
            / f"data/price_scores.parquet/{index % 2}/{index % 10}/{index}.parquet"
        )
        link_path.parent.mkdir(parents=True, exist_ok=True)
        link_path.hardlink_to(source_file)
    batch_bytes = 500 * source_file.stat().st_size
    errors_df = streams.stream_model_monitor(
        spark, str(tmp_path / "data"), str(output_dir), batch_bytes
    )
    assert errors_df.first().scored == 1_000
    assert len(list(output_dir.glob("daily_errors/batch=*"))) == 2


@pytest.mark.parametrize(
    "job, table",
    [
        (streams.stream_model_monitor, "price_scores"),
        (streams.stream_hourly_activity, "event_log"),
        (streams.stream_pair_rules, "event_history"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path, job, table):
    rows = generate_edge_case_tables()[table]
    output_dir = tmp_path / "out"
    data_dir = add_file(tmp_path / "data", table, rows[::2])
    job(spark, data_dir, str(output_dir))
    for commit_file in (output_dir / "progress/commits").iterdir():
        commit_file.unlink()
    job(spark, data_dir, str(output_dir))
    add_file(data_dir, table, rows[1::2])
    assert_matches_sql(
        job(spark, data_dir, str(output_dir)), REFERENCE_QUERIES[job], data_dir
    )


def test_late_purchase_retracts_matching_abandoned_carts(spark, tmp_path):
    def process_events(*event_specs):
        new_events = [
            make_raw_event(event_type=event_type, event_time=format_event_time(offset))
            for event_type, offset in event_specs
        ]
        data_dir = add_file(tmp_path / "data", "event_log", new_events)
        carts_df = streams.stream_abandoned_carts(
            spark, data_dir, str(tmp_path / "out")
        )
        stored_df = read_table(spark, str(tmp_path / "out/abandoned_carts"))
        assert stored_df.columns == ["user_session", "product_id", "carted_at"]
        assert_rows_equal(stored_df, collect_rows(carts_df))
        return sorted(f"{carted_at} UTC" for _, _, carted_at in collect_rows(carts_df))

    assert (
        len(process_events(*[("cart", offset) for offset in (99, 100, 3_700, 3_701)]))
        == 4
    )
    assert process_events(("view", 900_000), ("purchase", 3_700)) == [
        format_event_time(99),
        format_event_time(3_701),
    ]


def test_running_stream_updates_are_visible_to_readers(spark, tmp_path):
    data_dir = add_file(tmp_path / "data", "feed_lines", [])
    output_dir = str(tmp_path / "out")
    feed_lines = read_table_stream(spark, FEED_LINES, data_dir, output_dir)
    audit_stream = start_feed_audit_stream(
        feed_lines, StreamTarget(output_dir, interval="100 milliseconds")
    )
    try:
        for line_count, line in enumerate(make_delivery("open.csv", 1, ["x"]), start=1):
            staging_dir = add_file(
                tmp_path / f"staged-{line_count}", "feed_lines", [line]
            )
            # Publish the file atomically so the stream cannot read a partial write.
            target_path = Path(
                data_dir, f"feed_lines.parquet/part-{line_count}.parquet"
            )
            target_path.hardlink_to(
                Path(staging_dir, "feed_lines.parquet/part-0.parquet")
            )
            # The first call may return after a directory listing begun before the file arrived.
            for _ in range(2):
                audit_stream.query.processAllAvailable()
            assert (
                read_table(spark, f"{output_dir}/feed_audit").first().line_count
                == line_count
            )
    finally:
        audit_stream.query.stop()


def test_incremental_load_ingests_late_lines_for_completed_day(spark, tmp_path):
    lines = generate_edge_case_tables()["feed_lines"]
    job = ingestion.load_feed_incrementally
    data_dir = add_file(tmp_path / "data", "feed_lines", lines)
    output_dir = tmp_path / "out"
    job(spark, data_dir, str(output_dir))
    files_before = list_data_files(output_dir)
    job(spark, data_dir, str(output_dir))
    assert list_data_files(output_dir) == files_before

    late_lines = make_delivery(
        "later.csv", 4, [csv_line(make_raw_event(brand="z")), "x"]
    )
    add_file(data_dir, "feed_lines", late_lines)
    assert_matches_sql(
        job(spark, data_dir, str(output_dir)), REFERENCE_QUERIES[job], data_dir
    )
    quarantine_df = read_table(spark, str(output_dir / "quarantine"))
    assert_matches_sql(quarantine_df, MALFORMED_LINES_SQL, data_dir)


def test_ingestion_quarantines_malformed_lines(spark, awkward_dir, tmp_path):
    ingestion.ingest_event_files(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert assert_matches_sql(quarantine_df, MALFORMED_LINES_SQL, awkward_dir)


def test_merge_writes_only_month_partitions_with_new_rows(spark, tmp_path):
    january, february = (
        make_raw_event(event_time=f"2025-0{month}-10 08:00:00") for month in (1, 2)
    )
    data_dir = write_tables(tmp_path / "data", event_log=[january, february, february])
    output_dir = tmp_path / "out"
    ingestion.merge_late_events(spark, data_dir, str(output_dir))
    files_before = list_data_files(output_dir)

    lines = [csv_line(january), csv_line({**february, "brand": "late"})]
    write_tables(data_dir, feed_lines=make_delivery("late.csv", 1, lines))
    merged_df = ingestion.merge_late_events(spark, data_dir, str(output_dir))
    assert_rows_equal(merged_df, [("2025-01", 1, 1, 0, 1), ("2025-02", 1, 1, 1, 2)])
    files_after = list_data_files(output_dir)
    assert files_before.items() <= files_after.items()
    assert {path.parent.name for path in files_after.keys() - files_before} == {
        "event_month=2025-02"
    }
    rerun_df = ingestion.merge_late_events(spark, data_dir, str(output_dir))
    assert_rows_equal(rerun_df, [("2025-01", 1, 1, 0, 1), ("2025-02", 2, 1, 0, 2)])


def test_online_learning_adapts_to_new_brands_and_resumes(spark, tmp_path, stop_before):
    data_dir = add_file(
        tmp_path / "data", "event_history", generate_edge_case_tables()["event_history"]
    )
    positives = [make_prepared_event(brand="new", hour=hour) for hour in range(24)]
    negatives = [
        make_prepared_event(brand="other", event_type="cart", hour=hour)
        for hour in range(24)
    ]
    for _ in range(3):
        add_file(
            data_dir,
            "event_batch",
            [*positives, *negatives, make_prepared_event(price=None)],
        )
    update_model = partial(
        streams.stream_update_purchase_model, spark, data_dir, batch_bytes=1
    )
    scores_df = update_model(str(tmp_path / "unbroken"))

    errors_df = scores_df.groupBy("model_version").agg(
        F.count("*"), F.avg(F.abs(F.col("label") - F.col("probability")))
    )
    versions, counts, errors = zip(*sorted(errors_df.collect()))
    assert (versions, counts) == ((0, 1, 2), (48, 48, 48))
    assert errors[0] - 0.02 > errors[1] > errors[2] + 0.02

    stop_before("purchase_model/batch=2")
    with pytest.raises(StreamingQueryException):
        update_model(str(tmp_path / "stopped"))
    resumed_df = update_model(str(tmp_path / "stopped"))
    assert_rows_equal(resumed_df, collect_rows(scores_df))


def test_scoring_resumes_with_stored_model(spark, tmp_path):
    history = [
        make_prepared_event(),
        make_prepared_event(),
        make_prepared_event(),
        make_prepared_event(event_type="cart"),
    ]
    data_dir = add_file(tmp_path / "data", "event_history", history)
    for _ in range(2):
        add_file(data_dir, "event_batch", [make_prepared_event()])
        scores_df = streams.stream_score_purchases(
            spark, data_dir, str(tmp_path / "out")
        )
        add_file(
            data_dir, "event_history", [make_prepared_event(event_type="cart")] * 50
        )
    assert [row.probability for row in scores_df.collect()] == pytest.approx(
        [0.75, 0.75], abs=1e-3
    )


def test_workflow_resumes_and_overwrites_stale_results(
    spark, awkward_dir, tmp_path, stop_before
):
    log_path = tmp_path / "log.parquet"
    output_dir = tmp_path / "out"
    shutil.copy(Path(awkward_dir) / "event_log.parquet", log_path)

    def make_workflow(**overrides):
        return Workflow(
            spark,
            str(log_path),
            str(output_dir),
            Settings(prepared_format="csv", **overrides),
        )

    stop_before("_ledger/rules")
    with pytest.raises(SimulatedCrash):
        make_workflow().run()
    with pytest.raises(RuntimeError, match="no finished rules"):
        make_workflow().product_itemsets()
    prepared_files = list_data_files(output_dir / "prepared")
    assert make_workflow().run() == ["rules"]
    assert make_workflow().run() == []
    assert list_data_files(output_dir / "prepared") == prepared_files
    itemsets_df = make_workflow().product_itemsets()
    assert_matches_sql(itemsets_df, preparation_sql.RAW_LOG_ITEMSETS, awkward_dir)
    table_dirs = sorted((output_dir / "results").glob("[!_]*"))
    assert all(read_csv(spark, table_dir) for table_dir in table_dirs)
    assert make_workflow(seed=1).unfinished() == list(STAGES)
    assert make_workflow(penalty=5.0).unfinished() == ["models"]

    stale_files = list_data_files(output_dir / "results")
    shutil.copy(Path(write_tables(tmp_path / "none")) / "event_log.parquet", log_path)
    assert make_workflow().run() == list(STAGES)
    assert not stale_files.keys() & list_data_files(output_dir / "results").keys()
    assert make_workflow().product_itemsets().isEmpty()
