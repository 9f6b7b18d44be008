"""Deterministic sampling, train/test splits and helpers for frequency-weighted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.hashing import DEFAULT_SEED, uniform_hash

TRAIN = "train"
TEST = "test"
TRAIN_SHARE = 0.8


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not {fraction}")


def in_stratified_sample(
    column: str, fractions: Mapping[str, float], random_value: Column
) -> Column:
    """Build a predicate that samples each listed value of ``column`` at its given fraction.

    Unlisted values are kept in full, and nulls are dropped. ``random_value`` must provide
    a number in [0, 1) for each row.
    """
    predicate = F.col(column).isNotNull()
    for stratum, fraction in fractions.items():
        _validate_fraction(fraction)
        predicate &= (F.col(column) != stratum) | (random_value < fraction)
    return predicate


def to_weighted_rows(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def ensure_weighted(df: DataFrame) -> DataFrame:
    """Add a ``copies`` weight of 1 if the column is missing."""
    return df if "copies" in df.columns else df.withColumn("copies", F.lit(1))


def weighted_count(condition: Column | None = None) -> Column:
    """Build a row count aggregate weighted by ``copies``, optionally filtered by ``condition``."""
    copies = F.col("copies")
    return F.zeroifnull(
        F.sum(copies if condition is None else F.when(condition, copies))
    )


def weighted_mean(value: Column) -> Column:
    """Build a mean aggregate weighted by ``copies``. ``value`` must be non-null."""
    return F.sum(F.col("copies") * value) / F.sum("copies")


def expand_weighted_rows(weighted_df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Invert ``to_weighted_rows``. Rows with large weights are expanded in chunks across tasks."""
    copies = F.col("copies")
    num_partitions = weighted_df.sparkSession.sparkContext.defaultParallelism
    chunks = (
        weighted_df.filter(copies > chunk)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(chunk))))
        .repartition(num_partitions, "_start", *weighted_df.columns)
        .withColumn("copies", F.least(F.lit(chunk), copies - F.col("_start")))
        .drop("_start")
    )
    return (
        weighted_df.filter(copies <= chunk)
        .unionByName(chunks)
        .withColumn("copies", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .drop("copies")
    )


def _sampled_count(weighted_df: DataFrame, fraction: float, seed: int) -> Column:
    """Return ``copies * fraction``, stochastically rounded using a seeded hash of the row."""
    _validate_fraction(fraction)
    return F.floor(
        F.col("copies") * fraction
        + uniform_hash(weighted_df.drop("copies").columns, seed)
    )


def sample_weighted_rows(
    weighted_df: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    ignoring: Sequence[str] = (),
) -> DataFrame:
    """Sample weighted rows, keeping each copy with probability ``fraction``.

    Exclude computed columns from the hash via ``ignoring``, as their last digits may vary by run.
    """
    sampled_df = weighted_df.withColumn(
        "copies", _sampled_count(weighted_df.drop(*ignoring), fraction, seed)
    )
    return sampled_df.filter(F.col("copies") > 0)


def split_weighted_rows(
    weighted_df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Divide each row's copies between 'train' and 'test', labelled in the ``split`` column.

    Each copy is assigned to training with probability ``train_fraction``. Weights are divided
    rather than assigned whole, so even a row making up a third of the data cannot skew the split.
    """
    train_count = _sampled_count(weighted_df, train_fraction, seed)
    splits = F.array(
        F.struct(F.lit(TRAIN).alias("split"), train_count.alias("copies")),
        F.struct(
            F.lit(TEST).alias("split"), (F.col("copies") - train_count).alias("copies")
        ),
    )
    split_df = weighted_df.select(*weighted_df.drop("copies").columns, F.inline(splits))
    return split_df.filter(F.col("copies") > 0)


def select_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == TRAIN)


def select_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == TEST)
