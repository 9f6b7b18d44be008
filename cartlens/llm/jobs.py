"""Audit jobs for the corpus in a data directory, with one summary row per document, vector or page.

Large results, such as token ids and spans, are reported as SHA-256 digests, so that two runs or two
engines can be compared cheaply. The underlying operators return the full values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import quality
from cartlens.llm.decontamination import Benchmark, find_contamination
from cartlens.llm.embedding_dedup import near_duplicate_vectors
from cartlens.llm.encoding import encode_texts
from cartlens.llm.identifiers import IDENTIFIER_KINDS
from cartlens.llm.language_id import LanguageModel, identify_languages
from cartlens.llm.sanitisation import find_personal_data
from cartlens.llm.secret_scan import KNOWN_PATTERNS, LIVE, scan_secrets, secret_spans
from cartlens.llm.simhash import near_duplicate_groups
from cartlens.llm.spans import format_spans, filter_spans_by_kind
from cartlens.llm.structures.byte_bpe import load_vocabulary
from cartlens.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from cartlens.llm.token_counts import count_tokens
from cartlens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, UrlRules, apply_url_rules
from cartlens.operators.joins import fits_broadcast
from cartlens.sources.literals import create_literal_df
from cartlens.workspace import materialize

CONTEXT_TOKENS = 1_024

# Default URL rules as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Folds held out from training, as (fold index, number of folds).
_LANGUAGE_TEST_FOLD = (2, 4)
_QUALITY_TEST_FOLD = (1, 3)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``; null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _span_report_columns(spans: str, kinds: Sequence[str]) -> list[Column]:
    """Return a span count for each of ``kinds``, a digest of those spans, and all spans as text."""
    return [
        *[
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans_by_kind(spans, kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors by cosine similarity and mark one per group as kept."""
    return near_duplicate_vectors(EMBEDDINGS.read(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), load_vocabulary(tokenizer))
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, allowing it if none matches."""
    compiled_rules = UrlRules.compile(create_literal_df(spark, rules, RULE_SCHEMA))
    return apply_url_rules(PAGES.read(spark, data_dir), compiled_rules).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training.

    Documents with a null id are in neither the training nor the test set; ``held_out`` is null.
    """
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", _in_fold(*_LANGUAGE_TEST_FOLD)
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain benchmark passages, with the matching items and spans."""
    benchmark = Benchmark.of(BENCHMARK.read(spark, data_dir))
    return find_contamination(DOCUMENTS.read(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "removal_spans",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and count those that appear to be live.

    Each document is treated as a repository, with its source as the owner.
    """
    scanned = scan_secrets(
        DOCUMENTS.read(spark, data_dir), repository="doc_id", owner="source"
    )
    return scanned.withColumn("found", secret_spans("findings")).select(
        "doc_id",
        *_span_report_columns("found", [pattern.name for pattern in KNOWN_PATTERNS]),
        F.size(filter_spans_by_kind("found", [LIVE])).cast("long").alias("n_live"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's direct identifiers and the terms that would allow re-identification."""
    scanned = find_personal_data(DOCUMENTS.read(spark, data_dir))
    return scanned.select(
        "doc_id", *_span_report_columns("pii_spans", IDENTIFIER_KINDS)
    )


def encoding_report_columns() -> list[Column]:
    """Return token count and digest columns for ``encode_texts`` output with ``round_trip=True``."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and decoded text."""
    docs = DOCUMENTS.read(spark, data_dir)
    vocabulary = load_vocabulary(tokenizer)
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id", *encoding_report_columns()
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        LABELS.read(spark, data_dir).filter(~_in_fold(*_QUALITY_TEST_FOLD)).distinct()
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on labelled documents, excluding the held-out third.

    Text is never shuffled: if the labels are too large to broadcast, statistics are joined instead.
    """
    docs = DOCUMENTS.read(spark, data_dir).filter(~_in_fold(*_QUALITY_TEST_FOLD))
    labels = materialize(_read_training_labels(spark, data_dir))
    if fits_broadcast(labels):
        examples = quality.with_statistics(docs.join(F.broadcast(labels), "doc_id"))
    else:
        examples = quality.with_statistics(docs).join(labels, "doc_id")
    return quality.QualityModel.fit(examples)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` third from training.

    Labels are deduplicated, and a document with both labels counts towards both classes. Documents
    with a null id are in neither the training nor the test set; ``held_out`` is null.
    """
    docs = quality.with_statistics(DOCUMENTS.read(spark, data_dir))
    features = materialize(docs.select("doc_id", "statistics"))
    model = quality.QualityModel.fit(
        features.join(_read_training_labels(spark, data_dir), "doc_id")
    )
    return quality.score_statistics(features, model).select(
        "doc_id",
        _in_fold(*_QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


JOBS = (
    simhash_near_duplicates,
    embedding_near_duplicates,
    token_counts,
    url_verdicts,
    document_languages,
    benchmark_contamination,
    secret_findings,
    personal_data,
    bpe_round_trip,
    quality_scores,
)
