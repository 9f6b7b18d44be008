"""Build sparse MLlib vectors from plain columns.

Spark cannot cast to a vector, but its readers can deserialize a struct with the vector's schema.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_SPARSE_VECTOR_TYPE = 0


def sparse_vector_struct(size: int, indices: Column, values: Column) -> Column:
    """Build a struct with the sparse vector schema. ``indices`` must be strictly increasing."""
    return F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def struct_to_vector(vector_struct: Column) -> Column:
    """Convert a ``sparse_vector_struct`` to a vector via JSON, without leaving the JVM."""
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]
