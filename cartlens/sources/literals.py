"""Build small DataFrames and literal columns from Python values."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def double_array_literal(values: np.ndarray) -> Column:
    """Build a nested array literal of finite doubles in one JVM call instead of one per value."""

    def to_sql(value: list | float) -> str:
        return (
            f"array({', '.join(map(to_sql, value))})"
            if isinstance(value, list)
            else f"{value}D"
        )

    return F.expr(to_sql(values.tolist()))
