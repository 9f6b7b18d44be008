"""SparkSession setup and session-configurable size limits."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, so jobs can also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Iterative and streaming jobs repeat the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class FastPathLimit:
    """Maximum input size for a fast path. Larger inputs use a fallback with the same result."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the SparkSession of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES_LIMIT = FastPathLimit(
    "spark.cartlens.broadcastLimitBytes", 32 * 1024 * 1024
)
SMALL_VOCABULARY_LIMIT = FastPathLimit("spark.cartlens.smallVocabularyItems", 4_096)
FP_TREE_ITEMS_LIMIT = FastPathLimit("spark.cartlens.treeLimitItems", 5_000_000)
DIRECT_CATEGORIES_LIMIT = FastPathLimit("spark.cartlens.directCategories", 512)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; memory, cores and ``master`` normally come from spark-submit."""
    builder = SparkSession.builder.appName("cartlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
