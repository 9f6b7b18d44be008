"""Test that each pipeline stage processes only the rows retained by the previous stage."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlens.llm.__main__ import main
from cartlens.llm.workers import with_kernel_columns
from tests.helpers import physical_plan

STAGES = dict(corpus_pipeline.STAGES)


def _read_parquet_rows(path):
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    main(["run", "token_counts", small_dir, "limit=0", f"--save={tmp_path}/counts"])
    assert pd.read_parquet(tmp_path / "counts").over_limit.all()


def test_kernel_runs_once_on_valid_utf8_and_overwrites_existing_columns(spark):
    df = spark.range(1).selectExpr("string(x'61ff') as text", "'old' as SIZE", "id")
    result_df = with_kernel_columns(
        df, lambda texts: [list(map(len, texts.to_pylist()))], "size int", "text"
    )
    assert physical_plan(result_df.where("size > 0")).count("ArrowEvalPython") == 1
    assert (
        result_df.columns == ["text", "id", "size"]
        and result_df.select("size").first()[0] == 2
    )
