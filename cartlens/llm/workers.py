"""Run vectorised Python on executors, with size-bounded text batches and memory-mapped tables."""

import io
import math
import posixpath
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cartlens
from cartlens.llm.arrays import lengths_to_offsets
from cartlens.operators.joins import unique_column_name
from cartlens.session import FastPathLimit
from cartlens.sources.files import StoragePath
from cartlens.workspace import new_shared_path, materialize

# Bytes of text a worker processes at once. This is a soft limit: a single text is never split.
MAX_BATCH_BYTES = FastPathLimit("spark.cartlens.textSliceBytes", 2 * 1024 * 1024)
# Target size of each MappedTable file, which bounds how much a task sorts or decompresses at once.
BLOCK_BYTES = FastPathLimit("spark.cartlens.mappedBlockBytes", 16 * 1024 * 1024)

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 16
_shipped_to = weakref.WeakSet()

Kernel = Callable[..., Sequence]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(cartlens.__file__).parent
    if sc in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_shared_path(spark, 'package')}.zip"
    StoragePath(spark, path).write_bytes(buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc)


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_batches(columns: Sequence[pa.Array], limit: int) -> Iterator[list[pa.Array]]:
    """Yield batches that end once the first column reaches ``limit`` bytes or list elements."""
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(columns[0].type)
        else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(columns[0]).fill_null(0).to_numpy())
    start = 0
    while start < len(columns[0]):
        end = max(start + 1, np.searchsorted(offsets, offsets[start] + limit))
        yield [column[start:end] for column in columns]
        start = end


def _make_batch_runner(df: DataFrame, kernel: Kernel, schema: StructType) -> Callable:
    """Return a function that applies ``kernel`` to the column batches of one partition of ``df``.

    By default Spark sends 64 MiB Arrow batches, and the JVM and the worker each hold several
    copies. Unless the session already sets the Arrow batch size, set it to the kernel batch size
    (at least ``MAX_BATCH_BYTES.default``).
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(schema)
    limit = MAX_BATCH_BYTES.of(df)
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, max(limit, MAX_BATCH_BYTES.default))

    def cast_column(column: Sequence, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(column, pa.Array)
        return column.cast(field.type) if is_arrow else pa.array(column, field.type)

    def evaluate(batches: Iterable[Sequence[pa.Array]]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in split_batches(batch, limit):
                arrays = starmap(
                    cast_column, zip(kernel(*columns), arrow_schema, strict=True)
                )
                yield pa.RecordBatch.from_arrays(list(arrays), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return evaluate


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, schema_ddl: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``kernel`` to batches of ``inputs``.

    The kernel returns one list or array per column. Inputs passed by name go through
    ``clean_text``. Only the inputs are serialised to Python, and existing columns that share a
    name with an output column are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    run_batches = _make_batch_runner(df, kernel, schema)

    @F.arrow_udf(schema)
    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result_batch in run_batches(batch.flatten() for batch in batches):
            yield result_batch.to_struct_array()

    result_col = unique_column_name(df, "computed_fields")
    input_struct = F.struct(
        *[clean_text(col) if isinstance(col, str) else col for col in inputs]
    )
    # Exploding a single-element array stops Catalyst from duplicating the UDF in later filters.
    result_struct = F.explode(F.array(evaluate(input_struct)))
    result_df = df.withColumn(result_col, result_struct).drop(*schema.names)
    return result_df.select("*", f"{result_col}.*").drop(result_col)


def summarise_batches(
    df: DataFrame, kernel: Kernel, schema_ddl: str, text_col: str
) -> DataFrame:
    """Return the rows ``kernel`` produces per batch of ``text_col``, such as partial counts."""
    schema = StructType.fromDDL(schema_ddl)
    run_batches = _make_batch_runner(df, kernel, schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run_batches(batch.columns for batch in batches)

    return df.select(clean_text(text_col).alias("text")).mapInArrow(evaluate, schema)


def _serialise_arrow(block: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, block.schema) as writer:
        columns = [column.combine_chunks() for column in block.columns]
        writer.write_batch(pa.record_batch(columns, schema=block.schema))
    return sink.getvalue().to_pybytes()


def _distribute_block(spark: SparkSession, block: pa.Table) -> str:
    path = f"{new_shared_path(spark, 'block')}.arrow"
    StoragePath(spark, path).write_bytes(_serialise_arrow(block))
    spark.sparkContext.addFile(path)
    return posixpath.basename(path)


def _distribute_blocks(df: DataFrame, num_blocks: int) -> tuple[str | None, ...]:
    """Write and distribute one sorted file per ``digest % num_blocks``; return the file names."""
    spark = df.sparkSession
    partition_id = F.pmod("digest", F.lit(num_blocks)).cast("int")
    output_dir = new_shared_path(spark, "blocks")
    partitioned_df = df.repartitionById(num_blocks, partition_id).sortWithinPartitions(
        "digest"
    )
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
        output_dir, compression="snappy"
    )
    file_names = [None] * num_blocks
    for name in map(
        posixpath.basename, StoragePath(spark, output_dir).find("part-*.parquet")
    ):
        spark.sparkContext.addFile(f"{output_dir}/{name}")
        # Spark names output files part-<partition id>-<write id>.
        file_names[int(name.split("-")[1])] = name
    return tuple(file_names)


def _memory_map_block(file_name: str) -> pa.RecordBatch:
    """Memory-map a block on an executor, converting Parquet to Arrow IPC on first access."""
    local_path = Path(SparkFiles.get(file_name))
    arrow_path = local_path.with_suffix(".arrow")
    if not arrow_path.exists():
        # Rename atomically so that other workers never map a partially written file.
        temp_path = local_path.with_suffix(f".{uuid.uuid4().hex}")
        with pq.ParquetFile(local_path) as parquet_file:
            temp_path.write_bytes(
                _serialise_arrow(parquet_file.read(use_threads=False))
            )
        temp_path.replace(arrow_path)
    return pa.ipc.open_file(pa.memory_map(str(arrow_path))).get_batch(0)


@dataclass(frozen=True)
class MappedTable:
    """A read-only table that is memory-mapped so all workers on an executor share one copy.

    Each block is a file in the shared directory. Spark distributes the files to every executor,
    including replacements for lost ones. The first block always has a file; later blocks have none
    if they are empty.
    """

    files: tuple[str | None, ...]

    @classmethod
    def of_block(cls, spark: SparkSession, block: pa.Table) -> "MappedTable":
        """Distribute an Arrow table as a single block. Its size must already be bounded."""
        return cls((_distribute_block(spark, block),))

    @classmethod
    def of_rows(cls, df: DataFrame, digest: Column, row_bytes: Column) -> "MappedTable":
        """Distribute a DataFrame, deriving the block count from the ``row_bytes`` size estimate.

        Rows are partitioned by ``digest`` modulo the number of blocks. Each block includes a
        ``digest`` column and is sorted by it.
        """
        df = materialize(df.withColumn("digest", digest))
        total_bytes = df.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        return cls(
            _distribute_blocks(df, max(1, math.ceil(total_bytes / BLOCK_BYTES.of(df))))
        )

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """Yield the blocks in order, loading memory pages only on access. Runs on executors."""
        for name in self.files:
            yield (
                _memory_map_block(name)
                if name
                else _memory_map_block(self.files[0]).slice(0, 0)
            )
