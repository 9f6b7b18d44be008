"""Shuffle-free URL filtering with allowlists and blocklists of any size.

Spark compiles the rules into sorted arrays of 64-bit digests, which workers memory-map and binary
search. The full key is stored with each digest, so a hash collision never blocks a page. Each URL
costs one lookup per domain suffix of its host, plus one per distinct rule path length for each of
those domains that has rules.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import concat_ranges
from cartlens.llm.workers import MappedTable, clean_text, with_kernel_columns
from cartlens.workspace import materialize

ALLOW = "allow"
BLOCK = "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The seed used by Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """A string-keyed lookup table that is searched directly in memory-mapped files."""

    table: MappedTable

    @classmethod
    def of(cls, entries: DataFrame) -> "DigestArray":
        """Build the lookup table from ``key`` and ``value`` columns. Keys must be unique."""
        row_bytes = F.octet_length(F.to_json(F.struct("key", "value")))
        return cls(
            MappedTable.of_rows(
                entries.select("key", "value"), F.xxhash64("key"), row_bytes
            )
        )

    def find(self, keys: list[str]) -> Iterator[tuple[int, object]]:
        """Yield the index in ``keys`` and the stored value for each key that is found."""
        hashes = map(xxhash.xxh64_intdigest, map(str.encode, keys), repeat(_SEED))
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        query_keys = pa.array(keys, pa.string())
        for block_id, block in enumerate(self.table.blocks()):
            query_idx = np.flatnonzero(digests % len(self.table.files) == block_id)
            block_digests = block["digest"].to_numpy()
            starts = np.searchsorted(block_digests, digests[query_idx], "left")
            counts = (
                np.searchsorted(block_digests, digests[query_idx], "right") - starts
            )
            query_idx = np.repeat(query_idx, counts)
            entries = block.take(concat_ranges(starts, counts))
            matches = np.flatnonzero(
                pc.equal(entries["key"], query_keys.take(query_idx))
            )
            yield from zip(
                query_idx[matches].tolist(), entries["value"].take(matches).to_pylist()
            )


def _domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host's parent domains and the host itself, up to ``max_length`` characters long."""
    dot = len(host)
    while dot >= 0:
        dot = host.rfind(".", 0, dot)
        if len(host) - dot - 1 > max_length:
            return
        yield host[dot + 1 :]


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRules:
    """Compiled URL rules: the rule path lengths for each host and the verdict for each rule."""

    path_lengths: DigestArray
    verdicts: DigestArray
    longest_host: int

    @classmethod
    def compile(cls, rules: DataFrame) -> "UrlRules":
        """Compile rules from ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) columns.

        A null or empty path matches every path; any other must start with ``/``. Rules with a null
        host or verdict are ignored. If two rules differ only in verdict, ``block`` takes precedence.
        """
        columns = (
            _ascii_lower("host").alias("host"),
            clean_text("path").alias("path"),
            "verdict",
        )
        rules = materialize(rules.dropna(subset=["host", "verdict"]).select(*columns))
        is_valid = F.col("verdict").isin(ALLOW, BLOCK) & ~F.col("path").rlike("^[^/]")
        first_invalid = F.min(F.when(~is_valid, F.to_json(F.struct("*"))))
        max_host_length, invalid_rule = rules.agg(
            F.max(F.length("host")), first_invalid
        ).first()
        if invalid_rule:
            raise ValueError(
                f"a rule must allow or block a path that starts with /: {invalid_rule}"
            )
        lengths = rules.groupBy("host").agg(F.collect_set(F.length("path")))
        verdicts = rules.groupBy(F.concat("host", "path")).agg(F.max("verdict"))
        lookups = (
            DigestArray.of(entries.toDF("key", "value"))
            for entries in (lengths, verdicts)
        )
        return cls(*lookups, max_host_length or 0)

    def judge(self, hosts: pa.Array, paths: pa.Array) -> list[list[str | None]]:
        """Return each URL's longest matching rule and its verdict, or nulls. Runs on executors."""
        hosts = hosts.to_pylist()
        domains_by_host = {
            host: list(_domain_suffixes(host, self.longest_host)) for host in set(hosts)
        }
        domains = list(
            {domain for domains in domains_by_host.values() for domain in domains}
        )
        lengths_by_domain = {
            domains[i]: lengths for i, lengths in self.path_lengths.find(domains)
        }
        candidates = [
            (len(domain) + length, len(domain), row, domain + path[:length])
            for row, (host, path) in enumerate(zip(hosts, paths.to_pylist()))
            for domain in domains_by_host[host]
            for length in lengths_by_domain.get(domain, ())
            if length <= len(path)
        ]
        matches = self.verdicts.find([rule for *_, rule in candidates])
        rules = [None] * len(hosts)
        verdicts = [None] * len(hosts)
        for (*_, row, rule), verdict in sorted(
            (candidates[i], verdict) for i, verdict in matches
        ):
            rules[row], verdicts[row] = rule, verdict
        return [rules, verdicts]


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    Rows are processed independently, so duplicates are kept and empty input gives empty output.
    Other columns are preserved unless they share a name with an output column.
    """
    host, path = (
        F.regexp_extract(clean_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    verdicts_df = with_kernel_columns(
        parsed_df, rules.judge, "rule string, verdict string", "host", "path"
    )
    return verdicts_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
