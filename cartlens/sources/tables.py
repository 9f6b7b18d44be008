"""Definitions of the shop's tables and helpers to locate them in a data directory."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from cartlens import schemas
from cartlens.sources.files import StoragePath, is_claimed
from cartlens.sources.formats import (
    CSV,
    INPUT_CSV_OPTIONS,
    LOSSLESS_CSV_READ_OPTIONS,
    FORMATS,
    PARQUET,
    write_table,
)

_RETIRED_MARKER = "_RETIRED"
_CORRUPT_RECORD_COLUMN = "line_text"
# Disable column pruning: Spark validates a line's field count only if it parses every field.
_CORRUPT_RECORD_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class Table:
    """A table stored as the file or directory ``<name>.parquet``, ``<name>.orc`` or ``<name>.csv``.

    A directory may be partitioned, even by columns outside the schema, or contain arbitrarily
    nested subdirectories. Reads return only the columns in the schema.
    """

    name: str
    schema: StructType
    csv_options: Mapping[str, str]

    def path_in(self, data_dir: str, fmt: str = PARQUET) -> str:
        """Return the table's path under ``data_dir`` for the given format."""
        return f"{data_dir}/{self.name}.{fmt}"

    def _formats_in(self, spark: SparkSession, data_dir: str) -> list[str]:
        def is_active(location: StoragePath) -> bool:
            if location.is_folder():
                return not StoragePath(
                    spark, f"{location.path}/{_RETIRED_MARKER}"
                ).exists()
            return location.exists()

        return [
            fmt
            for fmt in FORMATS
            if is_active(StoragePath(spark, self.path_in(data_dir, fmt)))
        ]

    def locate(self, spark: SparkSession, data_dir: str) -> tuple[str, str]:
        """Return the table's path and format."""
        formats = self._formats_in(spark, data_dir)
        if not formats:
            raise FileNotFoundError(
                f"{data_dir} has no {self.name} table ({', '.join(FORMATS)})"
            )
        if len(formats) > 1:
            raise ValueError(
                f"{data_dir} has {self.name} more than once: as {' and '.join(formats)}"
            )
        return self.path_in(data_dir, formats[0]), formats[0]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_path(spark, *self.locate(spark, data_dir))

    def read_path(
        self, spark: SparkSession, path: str, fmt: str = PARQUET
    ) -> DataFrame:
        """Read an arbitrary path using this table's schema."""
        return self.load(spark, spark.read, path, fmt)

    def has_unchecked_lines(self, fmt: str) -> bool:
        """Return whether the table in this format is external CSV that may have malformed lines."""
        return fmt == CSV and self.csv_options == INPUT_CSV_OPTIONS

    def _scan(
        self, spark: SparkSession, reader: Reader, path: str, fmt: str
    ) -> DataFrame:
        # Partition discovery and recursive file lookup are mutually exclusive in Spark.
        location = StoragePath(spark, path)
        recursive = location.is_folder() and not location.count_entries("*=*")
        schema = self.schema
        options = dict(self.csv_options) if fmt == CSV else {}
        if self.has_unchecked_lines(fmt):
            schema = StructType(
                [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
            )
            options |= _CORRUPT_RECORD_OPTIONS
        return reader.load(path, fmt, schema, recursiveFileLookup=recursive, **options)

    def load(
        self, spark: SparkSession, reader: Reader, path: str, fmt: str
    ) -> DataFrame:
        """Load rows with a batch or streaming ``reader``, dropping malformed lines."""
        rows = self._scan(spark, reader, path, fmt)
        if self.has_unchecked_lines(fmt):
            rows = rows.filter(~self._is_malformed())
        return rows.select(*self.schema.names)

    def _is_malformed(self) -> Column:
        # Spark rejects scans that reference only the corrupt record column.
        return F.isnotnull(_CORRUPT_RECORD_COLUMN) & (
            F.length(F.concat_ws(",", *self.schema.names, _CORRUPT_RECORD_COLUMN)) > 0
        )

    def malformed_lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Return ``file_name, line_text`` for input CSV lines with the wrong number of fields."""
        lines = self._scan(spark, spark.read, path, CSV).filter(self._is_malformed())
        return lines.select("_metadata.file_name", _CORRUPT_RECORD_COLUMN)

    def replace(self, rows: DataFrame, data_dir: str, fmt: str = PARQUET) -> DataFrame:
        """Overwrite the table with ``rows`` and retire earlier versions in other formats.

        Retired versions stay on disk with a marker that tells readers to skip them.
        """
        spark = rows.sparkSession
        written = write_table(rows, self.path_in(data_dir, fmt), fmt)
        for other_fmt in set(self._formats_in(spark, data_dir)) - {fmt}:
            if is_claimed(spark, path := self.path_in(data_dir, other_fmt)):
                StoragePath(spark, f"{path}/{_RETIRED_MARKER}").write_text()
        return written


EVENT_LOG = Table("event_log", schemas.RAW_EVENTS_SCHEMA, INPUT_CSV_OPTIONS)
FEED_LINES = Table("feed_lines", schemas.FEED_LINES_SCHEMA, LOSSLESS_CSV_READ_OPTIONS)
EVENT_HISTORY = Table(
    "event_history", schemas.PREPARED_EVENTS_SCHEMA, LOSSLESS_CSV_READ_OPTIONS
)
EVENT_BATCH = Table(
    "event_batch", schemas.PREPARED_EVENTS_SCHEMA, LOSSLESS_CSV_READ_OPTIONS
)
PRICE_SCORES = Table(
    "price_scores", schemas.PRICE_SCORES_SCHEMA, LOSSLESS_CSV_READ_OPTIONS
)
PURCHASE_SCORES = Table(
    "purchase_scores", schemas.PURCHASE_SCORES_SCHEMA, LOSSLESS_CSV_READ_OPTIONS
)
TABLES = (
    EVENT_LOG,
    FEED_LINES,
    EVENT_HISTORY,
    EVENT_BATCH,
    PRICE_SCORES,
    PURCHASE_SCORES,
)


def get_table(name: str) -> Table:
    """Look up a table in ``TABLES`` by name."""
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(f"{name} is none of {', '.join(table.name for table in TABLES)}")


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in ``data_dir`` as a temporary view and return the view names."""
    view_names = []
    for table in TABLES:
        with suppress(FileNotFoundError):
            table.read(spark, data_dir).createOrReplaceTempView(table.name)
            view_names.append(table.name)
    return view_names
