"""Finding credentials, and telling live ones from examples by who holds them.

A pattern cannot tell a leaked key from the one in a tutorial, but the corpus can: an example turns
up with many owners, and a real credential with one. Candidates are hashed where they are found,
and the distinct repositories and owners of each hash are counted over all documents.

Everything is built-in functions. The texts are read once, and only hashes and positions are stored
or shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.joins import skew_aware_lookup
from cartlens.workspace import materialize


class SecretPattern(NamedTuple):
    """A pattern whose ``group``, the secret itself, ends the match and has a least length."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0


# A keyword with a value, a cloud access key and a long hexadecimal number.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Any long run that mixes digits with both cases. It is reported only if it turns out to be live.
OPAQUE_TOKEN_PATTERN = SecretPattern(
    "opaque",
    r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[a-z0-9_+-]*+[A-Z])(?=[A-Z0-9_+-]*+[a-z])[\w+-]{20,}",
)
SECRET_PATTERNS = (*KNOWN_PATTERNS, OPAQUE_TOKEN_PATTERN)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# A fork or a mirror makes a second owner.
MAX_OWNERS = 2
MAX_REPOSITORIES = 20

# What people write where a secret is meant to go.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|12345678"
)
_DISTINCT_CHARACTER_THRESHOLD = 10


def _extract_matches(kind: SecretPattern) -> Column:
    """Each match's secret and length, and the ``step`` from the end of the previous one to its."""

    def describe(match: Column, gap: Column) -> Column:
        secret = (
            F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        )
        return F.struct(
            F.lit(SECRET_PATTERNS.index(kind)).alias("kind"),
            (F.length(gap) + F.length(match)).alias("step"),
            F.length(match).alias("length"),
            F.when(F.length(secret) >= kind.min_length, secret).alias("secret"),
        )

    gaps = F.slice(F.split("text", kind.pattern), 1, F.size(kind.name))
    return F.when(
        F.size(kind.name) > 0, F.zip_with(kind.name, gaps, describe)
    ).otherwise(F.array())


def _is_likely_live(secret: Column) -> Column:
    characters = F.size(F.array_distinct(F.split(secret, "")))
    varied = characters >= F.least(
        F.length(secret) / 2, F.lit(_DISTINCT_CHARACTER_THRESHOLD)
    )
    mixed = secret.rlike("[0-9]") | (secret.rlike("[a-z]") & secret.rlike("[A-Z]"))
    return varied & mixed & ~secret.rlike(_PLACEHOLDER_PATTERN)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """One row for each match, and one with a null ``place`` for each document without any."""
    found = {
        kind.name: F.regexp_extract_all("text", F.lit(kind.pattern), 0)
        for kind in SECRET_PATTERNS
    }
    # The row numbers are arbitrary, but the checkpoint fixes them.
    numbered = docs.withColumns({"row": F.monotonically_increasing_id(), **found})
    matches = F.posexplode_outer(
        F.concat(*map(_extract_matches, SECRET_PATTERNS))
    ).alias("place", "match")
    rows = numbered.select("row", "doc_id", "repository", "owner", matches).select(
        "*", "match.*"
    )
    traits = {
        "sha256": F.sha2("secret", 256),
        "secret_length": F.length("secret"),
        "looks_live": _is_likely_live(F.col("secret")),
    }
    return materialize(rows.withColumns(traits).drop("match", "secret"))


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """``n_repositories`` and ``n_owners`` of each hash.

    Each step reduces its rows before it shuffles them, so a key found everywhere is no hot spot.
    """
    holdings = (
        candidates.filter(F.isnotnull("sha256"))
        .groupBy("sha256", "owner", "repository")
        .agg(F.count("*").alias("uses"))
        .groupBy("sha256", "owner")
        .agg(F.sum("uses").alias("uses"), F.count("repository").alias("n_repositories"))
    )
    return holdings.groupBy("sha256").agg(
        F.sum("uses").alias("uses"),
        F.sum("n_repositories").alias("n_repositories"),
        F.count("owner").alias("n_owners"),
    )


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    doc_id: str = "doc_id",
    text: str = "text",
    max_owners: int = MAX_OWNERS,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """``doc_id`` and the ``findings`` in the whole text, for each row; other columns are ignored.

    A finding has the ``kind``, ``start`` and ``end`` of its match, in code points, and the
    ``secret_start``, ``sha256``, ``n_repositories``, ``n_owners`` and ``verdict`` of its secret:

    * ``example`` if more than ``max_owners`` hold it, or if it is in more than
      ``max_repositories`` repositories that are not all one owner's;
    * otherwise ``live`` if it looks random, and ``placeholder`` if not.

    Matches of one kind are leftmost and do not overlap. Findings are sorted by start, and ties by
    the order of ``KINDS``. Null and empty texts have none. A null owner or repository is not
    counted, and a repeated row adds neither but keeps its own result. No rows give no rows.
    """
    columns = (
        F.col(doc_id),
        F.col(repository),
        F.col(owner),
        F.coalesce(text, F.lit("")),
    )
    candidates = _find_candidates(
        docs.select(*columns).toDF("doc_id", "repository", "owner", "text")
    )
    matches = candidates.filter(F.isnotnull("place"))
    owned = skew_aware_lookup(
        matches,
        materialize(_count_repositories_and_owners(candidates)),
        "sha256",
        "uses",
    )

    owners = F.col("n_owners")
    copied = (owners > max_owners) | (
        (owners != 1) & (F.col("n_repositories") > max_repositories)
    )
    verdict = (
        F.when(copied, EXAMPLE).when(F.col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    in_order = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum("step").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    judged = owned.repartition("row").withColumns({"end": end, "verdict": verdict})

    start = F.col("end") - F.col("length")
    finding = F.struct(
        F.get(F.lit([kind.name for kind in SECRET_PATTERNS]), "kind").alias("kind"),
        start.alias("start"),
        "end",
        (F.col("end") - F.col("secret_length")).alias("secret_start"),
        *("sha256", "n_repositories", "n_owners", "verdict"),
    )
    known_form = F.col("kind") < len(KNOWN_PATTERNS)
    reported = F.isnotnull("sha256") & (known_form | (F.col("verdict") == LIVE))
    ranked = F.collect_list(
        F.when(reported, F.struct(start, "kind", finding.alias("finding")))
    )
    found = judged.groupBy("row", "doc_id").agg(
        F.sort_array(ranked)["finding"].alias("findings")
    )
    clean = candidates.filter(F.isnull("place")).select(
        "doc_id", F.array().alias("findings")
    )
    return found.drop("row").unionByName(clean)


def secret_spans(findings: Column | str) -> Column:
    """The span of each match of a known form, and a ``live`` span over each live secret.

    They are sorted by start, and ties by the order of ``KNOWN_FORMS`` with ``live`` last.
    """
    kinds = [*(kind.name for kind in KNOWN_PATTERNS), LIVE]

    def span(kind: Column, start: Column, end: Column) -> Column:
        place = F.array_position(F.lit(kinds), kind).alias("place")
        return F.struct(
            start.alias("start"), place, end.alias("end"), kind.alias("kind")
        )

    def spans_of(finding: Column) -> Column:
        match = span(finding["kind"], finding["start"], finding["end"])
        secret = span(F.lit(LIVE), finding["secret_start"], finding["end"])
        is_live = finding["verdict"] == LIVE
        return F.array(
            F.when(finding["kind"].isin(kinds), match), F.when(is_live, secret)
        )

    spans = F.sort_array(F.array_compact(F.flatten(F.transform(findings, spans_of))))
    # Two forms may find the same secret. Comparing neighbours keeps this linear in long lists.
    before = F.concat(F.array(F.lit(None)), spans)
    return F.array_compact(
        F.zip_with(spans, before, lambda a, b: F.when(~a.eqNullSafe(b), a))
    )
