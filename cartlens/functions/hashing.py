"""Deterministic pseudorandom numbers and hash keys derived only from row content.

Even with a seed, ``sample`` and ``randomSplit`` can select different rows when the partitioning
changes or a task is retried. Hash-based sampling always selects the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
PORTABLE_HASH_BUCKETS = 1_000

_DOUBLE_BITS = 53
# The probability of any hash collision among a trillion distinct rows is below one in 10**14.
_KEY_BYTES = 16


def uniform_hash(columns: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed number in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def portable_uniform_hash(columns: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Compute an engine-independent variant of ``uniform_hash`` with a resolution of 0.001.

    The seed and the non-null values are concatenated with ``|``. The bucket is the first eight
    hexadecimal digits of the MD5 digest, modulo 1000.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *columns))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        % PORTABLE_HASH_BUCKETS
        / PORTABLE_HASH_BUCKETS
    )


def content_hash(columns: Sequence[str]) -> Column:
    """Return a cryptographic hash of the full string ``columns``, distinguishing null from empty."""
    return F.substring(
        F.unhex(F.sha2(F.to_json(F.array(*columns)), 256)), 1, _KEY_BYTES
    )
