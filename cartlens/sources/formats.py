"""Readers and writers for directories of Parquet, ORC or CSV (with header) files."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens.sources.files import StoragePath, claim_output_path
from cartlens.workspace import map_concurrently

PARQUET = "parquet"
ORC = "orc"
CSV = "csv"
FORMATS = (PARQUET, ORC, CSV)

# With the default charToEscapeQuoteEscaping, the reader drops NUL characters from quoted fields.
_RFC_4180 = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# External CSV: one record per line, so that Spark can split large files.
INPUT_CSV_OPTIONS = {**_RFC_4180, "enforceSchema": "false"}

# CSV written by cartlens: null is an empty field, an empty string is "", and fields may span lines.
# Multiline files are not splittable, so their size is capped on write.
_LOSSLESS_CSV_WRITE_OPTIONS = {
    **_RFC_4180,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": 2_000_000,
}
LOSSLESS_CSV_READ_OPTIONS = {
    **INPUT_CSV_OPTIONS,
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
    # Spark reads "" as null unless nullValue is a sentinel that never appears in the data.
    "nullValue": uuid.uuid4().hex,
}

_TABLE_ENTRIES_GLOB = "{part-*,_*,.*,*=*}"


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = PARQUET,
    csv_options: Mapping[str, str] = LOSSLESS_CSV_READ_OPTIONS,
) -> DataFrame:
    """Read a file or directory with an explicit schema."""
    options = csv_options if fmt == CSV else {}
    return spark.read.schema(schema).format(fmt).options(**options).load(path)


def save_rows(
    df: DataFrame,
    path: str,
    fmt: str = PARQUET,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` so that it round-trips losslessly through ``read_folder``."""
    options = dict(_LOSSLESS_CSV_WRITE_OPTIONS) if fmt == CSV else {}
    if max_records_per_file:
        options["maxRecordsPerFile"] = max_records_per_file
    df.write.save(path, fmt, mode, list(partition_by) or None, **options)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = PARQUET,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads it back.

    Overwrites a table previously written this way. Raises if the path contains anything else.
    """
    spark = df.sparkSession
    claim_output_path(spark, path)
    target = StoragePath(spark, path)
    if target.exists() and target.count_entries() > target.count_entries(
        _TABLE_ENTRIES_GLOB
    ):
        raise FileExistsError(f"{path} holds files that do not belong to the table")
    save_rows(df, path, fmt, partition_by, max_records_per_file, mode="overwrite")
    return read_folder(spark, path, df.schema, fmt)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report as globally sorted CSV, in as few files as its size allows."""
    return write_table(df.orderBy(*df.columns), path, CSV)


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each report to ``<folder>/<name>``."""
    spark = next(iter(reports.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_report(reports[name], f"{folder}/{name}"), reports
    )
    return dict(zip(reports, written))


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report written by ``write_reports``, with string columns named by its header."""
    return spark.read.options(**LOSSLESS_CSV_READ_OPTIONS).csv(f"{folder}/{name}")
