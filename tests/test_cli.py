"""Tests for running jobs, SQL queries and the workflow from the CLI."""

import pytest

from cartlens.cli import get_all_jobs, main
from cartlens.operators.charts import size_bar_chart
from cartlens.sources.formats import read_folder
from tests.helpers import assert_rows_equal, read_csv, read_report_metrics, collect_rows
from tests.shop_data import (
    HEADER,
    generate_edge_case_tables,
    csv_line,
    make_raw_event,
    write_tables,
)


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(get_all_jobs())
    assert "preview_events [count=] [table=]" in lines
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_accepts_options_and_does_not_overwrite_output(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "preview"
    command = [
        "run",
        "preview_events",
        awkward_dir,
        "count=3",
        f"--save={output_dir}",
        "--format=csv",
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert [row["position"] for row in read_csv(spark, output_dir)] == ["1", "2", "3"]


@pytest.mark.parametrize("option", ["rows=3", "count"])
def test_run_rejects_invalid_options(awkward_dir, option):
    with pytest.raises(SystemExit):
        main(["run", "preview_events", awkward_dir, option])


def test_sql_queries_available_tables(spark, tmp_path, capsys):
    (tmp_path / "event_log.csv").write_text(f"{HEADER}\n,,,,,acme,,,\n")
    main(["sql", str(tmp_path), "select upper(brand) from event_log"])
    assert "ACME" in capsys.readouterr().out


def test_read_shows_persisted_table(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", event_log=[make_raw_event(brand="kept")])
    main(["run", "upsert_product_catalog", data_dir, f"output_dir={tmp_path}"])
    main(["read", str(tmp_path / "catalog")])
    assert capsys.readouterr().out.count("kept") == 2
    with pytest.raises(FileNotFoundError):
        main(["read", data_dir])


def test_workflow_runs_end_to_end_from_csv(spark, tmp_path, capsys):
    events = generate_edge_case_tables()["event_log"]
    csv_path = tmp_path / "events.csv"
    csv_path.write_text("\n".join([HEADER, *map(csv_line, events)]), encoding="utf-8")
    command = [
        "workflow",
        str(csv_path),
        str(tmp_path / "out"),
        "item=brand",
        "event_type=cart",
    ]
    command += ["--view-fraction=1", "--train-share=.5"]
    main(command)
    main(command)
    first_output, second_output = capsys.readouterr().out.splitlines()
    assert "prepare, models, rules, charts" in first_output and "none" in second_output

    preparation_metrics = read_report_metrics(
        spark, tmp_path / "out/results/preparation_report"
    )
    assert preparation_metrics["rows", "raw"] == len(events)
    assert (
        preparation_metrics["rows", "prepared"]
        == preparation_metrics["rows", "complete"]
    )
    regression_metrics = read_report_metrics(
        spark, tmp_path / "out/results/regression_report"
    )
    assert regression_metrics["rows", "train"] == pytest.approx(
        regression_metrics["rows", "test"], rel=0.15
    )

    def read_report(name):
        return read_csv(spark, tmp_path / "out/results" / name)

    mining_options = {"item": "brand", "event_type": "cart"}
    for name, job_name, options in [
        ("event_profile", "profile_event_history", {}),
        ("basket_sizes", "basket_size_distribution", mining_options),
        ("top_itemsets_by_size", "top_itemsets_by_size", mining_options),
        ("rule_summary", "rule_metric_summary", mining_options),
        ("strong_rules", "strong_rules", mining_options),
    ]:
        expected_df = get_all_jobs()[job_name](
            spark, str(tmp_path / "out/prepared"), **options
        )
        expected_df = (
            size_bar_chart(expected_df) if name == "basket_sizes" else expected_df
        )
        schema = expected_df.select(*read_report(name)[0]).schema
        stored_df = read_folder(
            spark, str(tmp_path / "out/results" / name), schema, "csv"
        )
        assert_rows_equal(
            stored_df.select(*expected_df.columns), collect_rows(expected_df)
        )
    for name in ("category_bar", "brand_bar"):
        counts = [int(row["count"]) for row in read_report(name)]
        assert counts == sorted(counts, reverse=True)

    main(["sql", str(tmp_path / "out/prepared"), "select count(*) from event_history"])
    assert f"{preparation_metrics['rows', 'prepared']:.0f}|" in capsys.readouterr().out
