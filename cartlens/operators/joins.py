"""Joins between large tables and lookup tables whose size is known only at run time."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cartlens.session import BROADCAST_BYTES_LIMIT
from cartlens.workspace import materialize

# A hot key occurs in over 1 / HOT_KEY_RATIO of rows, so there are fewer than HOT_KEY_RATIO of them.
HOT_KEY_RATIO = 10_000

_WORD_BYTES = 8


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _size_estimate_sql(name: str, dtype: DataType) -> str:
    """Build SQL that estimates a value's in-row size in bytes. Most types use a constant size."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"{_WORD_BYTES} + zeroifnull(octet_length({name}))"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"{_WORD_BYTES} * (3 + zeroifnull(array_size({name})))"
    if isinstance(dtype, (ArrayType, MapType)):
        return f"{_WORD_BYTES} + zeroifnull(octet_length(to_json({name})))"
    if isinstance(dtype, StructType):
        sizes = (
            _size_estimate_sql(f"{name}.`{field.name}`", field.dataType)
            for field in dtype
        )
        return " + ".join([str(_WORD_BYTES), *sizes])
    return str(_WORD_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a pinned or stored table against ``spark.cartlens.broadcastLimitBytes``."""
    size_sql = f"zeroifnull(sum({_size_estimate_sql('measured', df.schema)}))"
    return df.alias("measured").selectExpr(size_sql).first()[
        0
    ] <= BROADCAST_BYTES_LIMIT.of(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or stored table if it fits the broadcast limit.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, freq_col: str
) -> DataFrame:
    """Left join a materialized ``lookup_df``, unique on ``key``, without shuffling hot keys.

    ``freq_col`` is a lookup column proportional to each key's row count in ``df``. If the lookup
    is too large to broadcast, rows with a hot or null key are joined separately against the few
    hot lookup rows, avoiding a shuffle. Only the remaining, evenly distributed rows are shuffled,
    at the cost of scanning ``df`` twice.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    hot_lookup_df = materialize(
        lookup_df.filter(
            F.col(freq_col) > lookup_df.agg(F.sum(freq_col) / HOT_KEY_RATIO).scalar()
        )
    )
    if not df.schema[key].nullable and hot_lookup_df.isEmpty():
        return df.join(lookup_df, key, "left")
    hash_col = unique_column_name(df, "hot_key")
    hot_hashes_df = F.broadcast(
        hot_lookup_df.select(F.xxhash64(key).alias(hash_col)).distinct()
    )
    tagged_df = df.join(hot_hashes_df, F.xxhash64(key) == F.col(hash_col), "left")
    is_hot_or_null = F.isnotnull(hash_col) | F.isnull(key)
    skewed_df = (
        tagged_df.filter(is_hot_or_null)
        .drop(hash_col)
        .join(broadcast_if_small(hot_lookup_df), key, "left")
    )
    return skewed_df.union(
        tagged_df.filter(~is_hot_or_null).drop(hash_col).join(lookup_df, key, "left")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys``, treating nulls as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group in ``aggregates_df``, a materialized aggregate keyed on ``by``.

    Unlike a window over the group, this does not require a group's rows to be in a single task.
    """
    if by:
        return null_safe_join(df, broadcast_if_small(aggregates_df), by)
    return df.withColumn("_all", aggregates_df.select(F.struct("*")).scalar()).select(
        *df.columns, "_all.*"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
