"""Exact data profiling for any table. Each profile covers all its columns in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import finite_or_null
from cartlens.operators.joins import union_all, join_group_aggregates
from cartlens.operators.ordering import number_rows, top_per_group, top_rows
from cartlens.operators.sampling import to_weighted_rows
from cartlens.sources.literals import create_literal_df
from cartlens.workspace import materialize

# Columns used for distinct counts, top values and numeric summaries in the exploration report.
IDENTIFIER_COLUMNS = ("user_id", "user_session", "product_id", "brand", "category")
RANKED_COLUMNS = ("category", "brand")
NUMERIC_COLUMNS = ("price", "hour", "day", "month")
TOP_VALUE_COUNT = 10


def _report_struct(section: Column | str, item: Column | str, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(item).cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def metrics_to_report(
    df: DataFrame, sections: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate named metrics or aggregates on ``df`` as ``section, item, value`` report rows."""
    report_structs = [
        _report_struct(section, item, value)
        for section, metrics in sections.items()
        for item, value in metrics.items()
    ]
    return df.select(F.array(*report_structs).alias("lines")).select(F.inline("lines"))


def rows_to_report(
    df: DataFrame, section: Column | str, item_col: str, value_col: str = "count"
) -> DataFrame:
    """Convert each row to a report row using ``item_col`` and ``value_col``."""
    return df.select(
        _report_struct(section, F.col(item_col), F.col(value_col)).alias("line")
    ).select("line.*")


def preview(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return a deterministic preview: the first rows sorted by all columns, nulls last."""
    order_by = [F.asc_nulls_last(name) for name in df.columns]
    return top_rows(df, order_by, limit).select("position", *df.columns)


def column_types(df: DataFrame) -> DataFrame:
    """Return the position, name and type of every column without scanning the data."""
    rows = [(position, *column) for position, column in enumerate(df.dtypes, start=1)]
    schema = "position int, column_name string, data_type string"
    return create_literal_df(df.sparkSession, rows, schema)


def column_profile(df: DataFrame) -> DataFrame:
    """Return the position, name, type, row count and null count of every column."""
    profile_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*profile_structs).alias("lines")).select(F.inline("lines"))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the count, mean, sample standard deviation, min and max of the finite values."""
    statistics = {
        "count": F.count,
        "mean": F.avg,
        "stddev": F.stddev,
        "min": F.min,
        "max": F.max,
    }
    finite_df = df.select(
        *[finite_or_null(F.col(c).cast("double")).alias(c) for c in columns]
    )
    sections = {
        name: {item: statistic(name) for item, statistic in statistics.items()}
        for name in columns
    }
    return metrics_to_report(finite_df, sections)


def _cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    string_df = df.select(*id_cols, *[F.col(name).cast("string") for name in columns])
    return string_df.unpivot(list(id_cols), list(columns), "column_name", "value")


def _fill_missing_column_counts(
    stats_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    names_df = create_literal_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, list(count_cols))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, frequency`` for each value in ``columns``, including null."""
    return to_weighted_rows(_cells(df, columns)).withColumnRenamed(
        "copies", "frequency"
    )


def top_values(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return each column's top ``value_counts``, breaking ties by ascending value, nulls first."""
    return top_per_group(
        counts_df, ["column_name"], [F.desc("frequency"), "value"], limit
    )


def index_values(counts_df: DataFrame) -> DataFrame:
    """Add a 0-based ``label_index`` to each column's ``value_counts``, most frequent first."""
    numbered_df = number_rows(
        counts_df, ["column_name"], [F.desc("frequency"), "value"]
    )
    index = (F.col("position") - 1).cast("int")
    return numbered_df.select(*counts_df.columns, index.alias("label_index"))


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find string values that differ from a more frequent one only in case or surrounding spaces.

    Each row has the variant's count (``events``), the canonical spelling (``usual``) and its count
    (``usual_events``). The most frequent spelling is canonical; ties are broken by ascending value.
    """
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("events"))
        .withColumn("_folded", F.trim(F.lower(column)))
    )
    canonical_df = top_per_group(
        counts_df, ["_folded"], [F.desc("events"), column], 1
    ).select(
        "_folded", F.col(column).alias("usual"), F.col("events").alias("usual_events")
    )
    return (
        counts_df.join(canonical_df, "_folded")
        .filter(F.col(column) != F.col("usual"))
        .drop("_folded")
    )


def exploration_report(events: DataFrame) -> DataFrame:
    """Report the row count, distinct counts, top values and numeric summaries of prepared events.

    Null counts as a value. Uses one scan for the string columns and one for the numeric columns.
    """
    column_name = F.col("column_name")
    breakdown_cols = ("event_type", *RANKED_COLUMNS)
    counts_df = materialize(
        value_counts(events, ["event_type", *IDENTIFIER_COLUMNS])
        .groupBy(
            column_name,
            F.when(column_name.isin(*breakdown_cols), F.col("value")).alias("value"),
        )
        .agg(F.count("*").alias("count"), F.sum("frequency").alias("frequency"))
    )

    def sum_for_column(measure: str, name: str) -> Column:
        return F.zeroifnull(F.sum(F.when(column_name == name, F.col(measure))))

    row_count = sum_for_column("frequency", "event_type")
    event_types_df = counts_df.filter(column_name == "event_type")
    distinct_counts = {
        name: sum_for_column("count", name) for name in IDENTIFIER_COLUMNS
    }
    top_values_df = top_values(
        counts_df.filter(column_name.isin(*RANKED_COLUMNS)), TOP_VALUE_COUNT
    )
    return union_all(
        [
            metrics_to_report(
                counts_df, {"rows": {"all": row_count}, "distinct": distinct_counts}
            ),
            rows_to_report(event_types_df, column_name, "value", "frequency"),
            rows_to_report(top_values_df, column_name, "value", "frequency"),
            numeric_summary(events, NUMERIC_COLUMNS),
        ]
    )


def distribution_drift(
    history_df: DataFrame, batch_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure the drift in each column's non-null values from ``history_df`` to ``batch_df``.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for no overlap.
    """
    combined_df = history_df.withColumn("_new", F.lit(False)).unionByName(
        batch_df.withColumn("_new", F.lit(True))
    )
    counts_df = materialize(
        _cells(combined_df, columns, ["_new"])
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new"))
    )
    totals_df = materialize(
        counts_df.groupBy("column_name").agg(
            F.sum("old").alias("history_rows"), F.sum("new").alias("batch_rows")
        )
    )
    is_unseen = F.col("old") == 0
    abs_diff = F.abs(
        F.try_divide("old", "history_rows") - F.try_divide("new", "batch_rows")
    )
    drift_df = (
        join_group_aggregates(counts_df, totals_df, ["column_name"])
        .groupBy(*totals_df.columns)
        .agg(
            F.count_if(is_unseen).alias("unseen_values"),
            F.sum(F.when(is_unseen, F.col("new"))).alias("unseen_rows"),
            F.when(F.sum(abs_diff) > 2, 1.0)
            .otherwise(F.sum(abs_diff) / 2)
            .alias("distance"),
        )
    )
    count_cols = ["history_rows", "batch_rows", "unseen_values", "unseen_rows"]
    return _fill_missing_column_counts(drift_df, columns, count_cols).withColumnRenamed(
        "column_name", "feature"
    )
