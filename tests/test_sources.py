"""Tests for lossless file round trips and batch table recovery after interrupted writes."""

import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens import workspace
from cartlens.schemas import PREPARED_COLUMNS
from cartlens.sources.batch_tables import AppendTable, UpsertTable, read_table
from cartlens.sources.event_table import EventTable
from cartlens.sources.files import StoragePath, scratch_folder
from cartlens.sources.formats import FORMATS, write_table
from cartlens.sources.literals import create_literal_df
from cartlens.sources.tables import EVENT_HISTORY, EVENT_LOG
from cartlens.stages.preparation import export_events_csv
from tests.helpers import assert_rows_equal, make_table_df, collect_rows
from tests.shop_data import (
    INF,
    NAN,
    EDGE_CASE_TEXTS,
    make_prepared_event,
    make_raw_event,
)

COUNTS_SCHEMA = "key string, n long"


def _make_edge_case_events():
    characters = ["a", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "\0", "\N{BOM}"]
    texts = [
        "".join(text)
        for n in (1, 2, 3)
        for text in itertools.product(characters, repeat=n)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        None,
        "null",
        "\\N",
        '""""',
        "event_type",
        "long " * 20_000,
    ]
    prices = [0.1 + 0.2, 1e-300, 1.7976931348623157e308, NAN, INF, -INF, None]
    return [
        *[
            make_prepared_event(event_type=text, brand=text, category=text)
            for text in texts
        ],
        *[make_prepared_event(price=price) for price in prices],
        *[dict.fromkeys(PREPARED_COLUMNS)] * 2,
    ]


@pytest.mark.parametrize("fmt", FORMATS)
def test_tables_round_trip(spark, tmp_path, fmt):
    events_df = make_table_df(
        spark, "event_history", _make_edge_case_events()
    ).repartition(3)
    for _ in range(2):
        write_table(events_df, str(tmp_path / f"event_history.{fmt}"), fmt)
    assert_rows_equal(EVENT_HISTORY.read(spark, str(tmp_path)), collect_rows(events_df))


def test_csv_export_row_count_check_handles_multiline_values(spark, tmp_path):
    events_df = make_table_df(spark, "event_history", _make_edge_case_events())
    exported_df = export_events_csv(events_df, str(tmp_path / "handoff"))
    assert_rows_equal(
        exported_df.select("brand"), collect_rows(events_df.select("brand"))
    )


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_externally_written_table_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "theirs")
    spark.range(3).write.parquet(path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), path)
    with pytest.raises(FileExistsError):
        AppendTable(spark, path, spark.range(1).schema).append(0, spark.range(1))
    assert spark.read.parquet(path).count() == 3


def test_table_containing_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "ours"))
    (tmp_path / "ours/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / "ours"))


def test_scratch_folder_deletes_only_its_own_directory(spark):
    with scratch_folder(spark) as outer_dir:
        with pytest.raises(KeyError), scratch_folder(spark) as inner_dir:
            write_table(spark.range(1), f"{inner_dir}/rows")
            raise KeyError
        assert (
            StoragePath(spark, outer_dir).exists()
            and not StoragePath(spark, inner_dir).exists()
        )


def test_read_raises_on_missing_table_or_header_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="event_log"):
        EVENT_LOG.read(spark, str(tmp_path))
    (tmp_path / "event_log.csv").write_text("a,b,c,d,e,f,g,h,i\n1,2,3,4,5,6,7,8,9\n")
    with pytest.raises(Exception, match="event_log.csv"):
        EVENT_LOG.read(spark, str(tmp_path)).collect()


def test_uncommitted_batches_are_ignored_and_committed_batches_are_immutable(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA))
    assert table.read().isEmpty()
    table.append(0, create_literal_df(spark, [("a", 1)], COUNTS_SCHEMA))
    create_literal_df(spark, [("half", 1)], COUNTS_SCHEMA).write.parquet(
        str(tmp_path / "batch=1")
    )
    assert_rows_equal(table.read(), [("a", 1)])
    for key in ("b", "again"):
        table.append(1, create_literal_df(spark, [(key, 2)], COUNTS_SCHEMA))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(read_table(spark, str(tmp_path)), collect_rows(table.read()))


def test_upserts_write_changed_rows_and_compact_segments(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA), ["key"], max_segments=3
    )
    for batch_id, keys in enumerate(
        [["a", "b", None], ["a", "a"], [None], ["c"], ["a"]]
    ):
        for _ in range(2):
            table.merge(
                batch_id,
                create_literal_df(spark, [(key, 1) for key in keys], COUNTS_SCHEMA),
                sum_by_key,
            )
    assert_rows_equal(table.read(), [("a", 4), ("b", 1), ("c", 1), (None, 2)])
    assert_rows_equal(table.read_batch(4), [("a", 4)])
    assert table.live_folders() == {
        f"{tmp_path}/_merged/batch=3",
        f"{tmp_path}/batch=4",
    }
    assert_rows_equal(read_table(spark, str(tmp_path)), collect_rows(table.read()))


def _make_numbered_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("string(id) as key", "id as n")


def test_compacting_small_batches_does_not_rewrite_large_segment(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA), ["key"], max_segments=2
    )
    table.upsert(0, _make_numbered_df(spark, 20_000))
    for batch_id in (1, 2, 3):
        table.upsert(
            batch_id, create_literal_df(spark, [("7", -batch_id)], COUNTS_SCHEMA)
        )
    assert f"{tmp_path}/batch=0" in table.live_folders()
    assert_rows_equal(table.read().filter("key in ('7', '8')"), [("7", -3), ("8", 8)])


def test_read_keys_skips_files_with_predicate_pushdown(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA), ["key"]
    )
    table.upsert(0, _make_numbered_df(spark, 400_000))
    settings({"spark.sql.adaptive.enabled": "false"})
    result_df = table.read_keys(create_literal_df(spark, [("7",)], "key string"))
    assert result_df.collect() == [("7", 7)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "EqualTo(key_slot" in scan.metadata().apply("PushedFilters")
    assert scan.metrics().apply("numOutputRows").value() < 400_000 / 7


def test_append_avoids_directory_listing_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(
        spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA), ["n"], max_segments=3
    )
    for batch_id in range(10):
        table.append(
            batch_id,
            create_literal_df(spark, [(str(batch_id), batch_id % 2)], COUNTS_SCHEMA),
        )
        monkeypatch.setattr(
            StoragePath, "find", lambda *_: pytest.fail("the table was listed")
        )
        assert len(table.live_folders()) <= 4
    assert_rows_equal(
        table.read(), [(str(batch_id), batch_id % 2) for batch_id in range(10)]
    )
    assert len(table.read().inputFiles()) < 10

    monkeypatch.undo()
    StoragePath(spark, f"{tmp_path}/_latest.json").write_text("[8, ")
    assert table.next_batch() == 10


def test_upserting_empty_array_deletes_key(spark, tmp_path):
    array_schema = "key string, n array<int>"
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(array_schema), ["key"], "n", 2
    )
    for batch_id, rows in enumerate(
        [[("a", [1]), ("b", [2, 3])], [("a", [])], [("c", [4])]]
    ):
        table.upsert(batch_id, create_literal_df(spark, rows, array_schema))
    assert_rows_equal(read_table(spark, str(tmp_path)), [("b", 2), ("b", 3), ("c", 4)])
    assert spark.read.parquet(f"{tmp_path}/_merged/batch=2").count() == 2


def test_reads_table_partitioned_by_schema_columns(spark, tmp_path):
    events_df = make_table_df(
        spark,
        "event_history",
        [make_prepared_event(), make_prepared_event(event_type="cart", year=None)],
    )
    events_df.write.partitionBy("event_type", "year").parquet(
        f"{tmp_path}/event_history.parquet"
    )
    assert_rows_equal(EVENT_HISTORY.read(spark, str(tmp_path)), collect_rows(events_df))


def test_replayed_insert_returns_same_new_events(spark, tmp_path):
    first_batch_df = make_table_df(
        spark, "event_log", [make_raw_event(), make_raw_event(brand=None)]
    )
    second_batch_df = make_table_df(
        spark,
        "event_log",
        [make_raw_event(brand=None), *[make_raw_event(brand="")] * 2],
    )
    table = EventTable(str(tmp_path), first_batch_df, ["brand"])
    table.insert_missing(first_batch_df, 0)
    for _ in range(2):
        assert_rows_equal(table.insert_missing(second_batch_df, 1), [("", "2025-03")])
    assert_rows_equal(table.read().select("brand"), [("acme",), (None,), ("",)])


def test_initial_and_incremental_loads_store_same_rows(spark, tmp_path):
    null_event = dict.fromkeys(make_raw_event())
    timestamp_events = [
        make_raw_event(event_time=time)
        for time in (None, "", "never", "2025-01-10 08:00:00")
    ]
    distinct_events = [
        null_event,
        *timestamp_events,
        *[make_raw_event(brand=brand) for brand in (None, "", "a", "A", "a ")],
    ]
    events_df = make_table_df(spark, "event_log", distinct_events * 3)
    initial_table, incremental_table = (
        EventTable(str(tmp_path / name), events_df) for name in ("first", "later")
    )
    assert incremental_table.insert_missing(
        make_table_df(spark, "event_log", [])
    ).isEmpty()
    for table in (initial_table, incremental_table):
        assert [table.insert_missing(events_df).count() for _ in range(2)] == [
            len(distinct_events),
            0,
        ]
    actual_df, expected_df = (
        read_table(spark, str(tmp_path / name)) for name in ("first", "later")
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize(
    "day", ["0001-01-01", "1582-10-10", "1970-01-01", "9999-12-31", "never"]
)
def test_deduplicates_events_with_boundary_or_invalid_dates(spark, tmp_path, day):
    events_df = make_table_df(
        spark, "event_log", [make_raw_event(event_time=f"{day} 00:00:00")]
    )
    table = EventTable(str(tmp_path), events_df)
    assert [table.insert_missing(events_df).count() for _ in range(2)] == [1, 0]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_outputs_default_to_shared_dir(spark, settings, tmp_path):
    workspace.get_shared_dir(spark)
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert workspace.resolve_output_dir(spark, "job").startswith(
        f"{tmp_path}/cartlens/job-"
    )
