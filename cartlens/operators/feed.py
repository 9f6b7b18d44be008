"""Parsing, classification and per-file auditing of incoming CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.csv_lines import field_value, split_fields
from cartlens.functions.parsing import SECONDS_PER_HOUR, parse_instant
from cartlens.operators.cleaning import is_complete
from cartlens.schemas import RAW_COLUMNS

HEADER_LINE = ",".join(RAW_COLUMNS)
LATE_AFTER_HOURS = 48

RECORD = "record"
SKIPPED = "skipped"
MALFORMED = "malformed"


def _has_status(status: str) -> Column:
    return F.col("status") == status


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, for records, the columns of the raw event schema.

    Empty lines and headers are skipped anywhere in the file. A line is a record if its quoting
    is valid and its field count matches the schema; any other line is malformed.
    """
    line = F.col("line_text")
    status = (
        F.when(line.isin("", HEADER_LINE), SKIPPED)
        .when(F.array_size("_fields") == len(RAW_COLUMNS), RECORD)
        .otherwise(MALFORMED)
    )
    field_exprs = {
        name: F.when(_has_status(RECORD), field_value(F.get("_fields", index)))
        for index, name in enumerate(RAW_COLUMNS)
    }
    # Wrap the split in a generator so it runs once per line, not again in every status filter.
    split_df = lines_df.withColumn("_fields", F.explode(F.array(split_fields(line))))
    return (
        split_df.withColumn("status", status).withColumns(field_exprs).drop("_fields")
    )


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Return well-formed records with their ingestion metadata and nine raw columns."""
    return parsed_df.filter(_has_status(RECORD)).select(
        "received_at", "file_name", "line_no", *RAW_COLUMNS
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their file name, line number and text."""
    return parsed_df.filter(_has_status(MALFORMED)).select(
        "file_name", "line_no", "line_text"
    )


def audit_files(
    parsed_df: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count lines by status, incomplete records and late records per file. Supports streaming."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros(
        parse_instant(F.col("event_time"))
    )
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(_has_status(SKIPPED)).alias("skipped"),
        F.count_if(_has_status(RECORD)).alias("records"),
        F.count_if(_has_status(MALFORMED)).alias("malformed"),
        F.count_if(_has_status(RECORD) & ~is_complete()).alias("incomplete"),
        F.count_if(
            delay_micros > late_after_hours * SECONDS_PER_HOUR * 1_000_000
        ).alias("late"),
    )
