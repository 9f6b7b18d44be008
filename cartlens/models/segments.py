"""Behavioural user segmentation with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.models.convergence import warn_not_converged
from cartlens.operators.sampling import to_weighted_rows
from cartlens.workspace import materialize

MAX_ITERATIONS = 200
# Seeded initialisation depends on partitioning, so the partition count must not vary with data size.
PARTITIONS = 8

_KMEANS_RESTARTS = 10


def segment_by_counts(
    df: DataFrame,
    count_cols: Sequence[str],
    num_segments: int,
    seed: int = DEFAULT_SEED,
    num_partitions: int = PARTITIONS,
) -> DataFrame:
    """Add a ``segment`` column from k-means on ``ln(1 + count)``; segment 0 is the least active.

    Many users have identical counts, so k-means runs on deduplicated, weighted points. These are
    partitioned and sorted by value to make reruns deterministic. Emits a ``ConvergenceWarning``
    if the fit does not converge within ``MAX_ITERATIONS``.
    """
    df = materialize(df)
    points = materialize(to_weighted_rows(df.select(*count_cols)))
    num_points = points.count()
    if num_points < 2:
        return df.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*[F.log1p(name) for name in count_cols]))
    train_df = materialize(
        points.repartition(num_partitions, *count_cols)
        .sortWithinPartitions(*count_cols)
        .withColumn("features", features)
    )
    num_clusters = min(num_segments, num_points)
    kmeans = KMeans(
        k=num_clusters,
        weightCol="copies",
        initSteps=3,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
    )
    # A cluster can end up empty; if so, retry with a different seed.
    for attempt in range(_KMEANS_RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    else:
        warn_not_converged(
            "the search for a start that fills every segment", _KMEANS_RESTARTS
        )
    if model.summary.numIter >= MAX_ITERATIONS:
        warn_not_converged("k-means", MAX_ITERATIONS)

    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda index: centroids[index].sum()
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    predictions = model.transform(df.withColumn("features", features))
    return predictions.select(*df.columns, segment.cast("int").alias("segment"))
