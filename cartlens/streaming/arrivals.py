"""Streaming file sources for the shop's tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.batch_tables import AppendTable
from cartlens.sources.files import StepTracker, StoragePath, listing_fingerprint
from cartlens.sources.formats import PARQUET
from cartlens.sources.tables import Table

# Input size limit per micro-batch (at least one file is read). Bounds the work lost on restart.
BATCH_BYTES = 4 * 1024**3


def read_file_stream(
    spark: SparkSession,
    table: Table,
    input_dir: str,
    batch_bytes: int,
    fmt: str = PARQUET,
) -> DataFrame:
    """Stream rows from existing and new files at any depth under ``input_dir``.

    If the data is partitioned by a schema column, a partition must exist when the stream starts.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return table.load(spark, reader, input_dir, fmt)


def _copy_new_rows(df: DataFrame, path: str, work_dir: str, batch_bytes: int) -> str:
    """Append new rows of ``df``, read from ``path``, to a staging table and return its path."""
    spark = df.sparkSession
    staging_table = AppendTable(spark, f"{work_dir}/backlog", df.schema)
    tracker = StepTracker(spark, f"{work_dir}/_ledger")
    version = listing_fingerprint(spark, path)
    if not tracker.is_finished("backlog", version):
        num_batches = math.ceil(StoragePath(spark, path).size() / batch_bytes)
        needs_repartition = df.rdd.getNumPartitions() < num_batches
        if batch_id := staging_table.next_batch():
            if not staging_table.read().exceptAll(df).isEmpty():
                raise ValueError(
                    f"{path} has lost rows that {work_dir} took in; use a new folder"
                )
            df = df.exceptAll(staging_table.read())
        staging_table.append(
            batch_id, df.repartition(num_batches) if needs_repartition else df
        )
        tracker.mark_finished("backlog", version)
    return staging_table.path


def read_table_stream(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    work_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream all rows of a table in micro-batches of about ``batch_bytes``.

    A directory is read in place, and files added later are picked up. Spark cannot stream a
    single file, so a single-file table is staged in ``work_dir``. Rows added to that file are
    picked up on the next start; if any rows were removed, ``ValueError`` is raised.
    """
    path, fmt = table.locate(spark, data_dir)
    if not StoragePath(spark, path).is_folder():
        df = table.read_path(spark, path, fmt)
        path = _copy_new_rows(df, path, work_dir, batch_bytes)
        fmt = PARQUET
    return read_file_stream(spark, table, path, batch_bytes, fmt)
