"""Redact PII and the correlated terms that could be used to re-identify it.

Masking an address is not enough if a rare surname appears next to it. Following Sanchez and Batet
(C-sanitized, 2016), each identifier is a protected entity ``e``, and a term ``t`` has disclosure risk

    PMI(e, t) / IC(e)  =  log(p(e, t) / (p(e) p(t))) / -log p(e)

which is 0 if the two are independent and 1 if the term only occurs with the entity. Probabilities
are document frequencies relative to the whole corpus. A high-risk term is generalised to its prefix
(its stem), or removed if the stem is also high-risk.

Co-occurrence is measured per document. Two lossless optimisations limit the number of pairs. First,
a term co-occurs with an entity in at most the entity's ``n`` documents out of ``N``, so it cannot
meet the threshold if its document frequency exceeds ``n * (N / n) ** (1 - threshold)`` (the
``reach`` column). Second, entities that occur in exactly the same texts, as in an address list, are
disclosed by the same terms and are deduplicated. Only texts that may contain an identifier can be
shuffled.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import TextNormaliser, Words, count_pairs
from cartlens.llm.identifiers import (
    IDENTIFIER_KINDS,
    NUMBER_PREFILTER_PATTERN,
    Span,
    normalise_identifier,
    find_identifiers,
)
from cartlens.llm.spans import replace_spans
from cartlens.llm.workers import summarise_batches, clean_text, with_kernel_columns
from cartlens.operators.joins import skew_aware_lookup, unique_column_name
from cartlens.workspace import materialize

# Span kinds for an identifier detected only after masking its neighbour, and for redacted terms.
EXPOSED = "exposed"
GENERALISED = "generalised"
REMOVED = "removed"
SPAN_KINDS = (*IDENTIFIER_KINDS, EXPOSED, GENERALISED, REMOVED)

_MASKS = {kind: f"[{kind.upper()}]" for kind in (*IDENTIFIER_KINDS, REMOVED)}
_STEM_LETTERS = 3
_WILDCARD = "*"
_TERM_PATTERN = re.compile(r"[^ ]+")
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

_normalise_text = TextNormaliser(str.isalnum)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine whether a term discloses an entity.

    The term must co-occur with the entity in at least ``min_texts`` distinct texts, at any distance,
    and disclose at least the fraction ``threshold`` of the entity's information content. One text is
    enough by default, because searching the original documents for a rare word reveals the entity.
    Increase ``min_texts`` to redact only terms that repeatedly co-occur with it.
    """

    threshold: float = 0.8
    min_texts: int = 1


def _stem(term: str) -> str | None:
    """Return the term's prefix followed by a wildcard, or None if the term is too short."""
    return term[:_STEM_LETTERS] + _WILDCARD if len(term) > _STEM_LETTERS else None


def _extract_context(text: str, folded: str) -> tuple[list[bytes], list[str]]:
    """Return a text's entity hashes and, if it has any, its distinct terms and stems."""
    entities = {normalise_identifier(text, span) for span in find_identifiers(text)}
    terms = set(_TERM_PATTERN.findall(folded)) if entities else set()
    stems = set(filter(None, map(_stem, terms)))
    return sorted(xxhash.xxh128_digest(entity.encode()) for entity in entities), sorted(
        terms | stems
    )


def _extract_context_batch(texts: pa.Array) -> list:
    return list(
        zip(
            *map(
                _extract_context, texts.to_pylist(), _normalise_text(texts).to_pylist()
            )
        )
    )


def _count_document_frequencies(texts: pa.Array) -> list:
    """Return each term and stem in a batch with its document frequency."""
    terms, ids, rows = Words.of(_normalise_text(texts))
    rows, ids, _ = count_pairs(rows, ids)
    stems = pc.utf8_slice_codeunits(terms, 0, _STEM_LETTERS).dictionary_encode()
    has_stem = (pc.utf8_length(terms).to_numpy() > _STEM_LETTERS)[ids]
    _, stem_ids, _ = count_pairs(
        rows[has_stem], stems.indices.to_numpy()[ids[has_stem]]
    )
    stems = pc.binary_join_element_wise(stems.dictionary, _WILDCARD, "")
    counts = [
        np.bincount(ids, minlength=len(terms)),
        np.bincount(stem_ids, minlength=len(stems)),
    ]
    return [pa.concat_arrays([terms, stems]), np.concatenate(counts)]


def _text_key(text: str) -> Column:
    """Return a hash of the text if it may contain an identifier, otherwise null."""
    return F.when(
        F.col(text).contains("@") | F.col(text).rlike(NUMBER_PREFILTER_PATTERN),
        F.xxhash64(text),
    )


def _build_contexts(texts: DataFrame) -> DataFrame:
    """Return ``text_key, entities, terms, copies`` for each distinct text containing an entity."""
    candidates = texts.withColumn("text_key", _text_key("text")).dropna(
        subset="text_key"
    )
    schema = "entities array<binary>, terms array<string>"
    contexts = with_kernel_columns(
        candidates, _extract_context_batch, schema, "text"
    ).filter(F.size("entities") > 0)
    return materialize(
        contexts.groupBy("text_key", "entities", "terms").agg(
            F.count("*").alias("copies")
        )
    )


def _build_entity_mentions(
    contexts: DataFrame, total_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``text_key, entity, with_entity, reach``, merging entities with identical text sets."""
    mentions = contexts.select(
        "text_key", "copies", F.explode("entities").alias("entity")
    )
    # Identify each set of texts by a 128-bit hash, as with entities.
    text_set_hash = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(salt), "text_key")) for salt in range(2)]
    )
    entities = materialize(
        mentions.groupBy("entity").agg(
            F.sum("copies").alias("with_entity"), text_set_hash.alias("text_set")
        )
    )
    entity_frequency = F.col("with_entity")
    # Round up to keep terms that fall exactly on the bound.
    max_term_frequency = F.ceil(
        entity_frequency * (total_docs / entity_frequency) ** (1 - policy.threshold)
    )
    return materialize(
        skew_aware_lookup(mentions, entities, "entity", "with_entity")
        .select(
            "text_key",
            F.col("text_set").alias("entity"),
            entity_frequency,
            max_term_frequency.alias("reach"),
        )
        .distinct()
    )


def _count_term_documents(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Count the ``contexts`` and corpus documents (``with_term``) containing each context term."""
    counts = summarise_batches(
        texts, _count_document_frequencies, "term string, documents long", "text"
    )
    totals = counts.groupBy("term").agg(F.sum("documents").alias("with_term"))
    terms = contexts.select(F.explode("terms").alias("term"))
    return materialize(
        totals.join(terms.groupBy("term").agg(F.count("*").alias("contexts")), "term")
    )


def _build_entity_term_pairs(
    texts: DataFrame, total_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Pair entities and terms per distinct text, pruning document frequencies above ``reach``."""
    contexts = _build_contexts(texts)
    mentions = _build_entity_mentions(contexts, total_docs, policy)
    frequency_bounds = mentions.groupBy("text_key").agg(F.max("reach").alias("widest"))
    terms = contexts.join(frequency_bounds, "text_key").select(
        "text_key", "copies", "widest", F.explode("terms").alias("term")
    )
    terms_with_counts = skew_aware_lookup(
        terms, _count_term_documents(texts, contexts), "term", "contexts"
    )
    rare_terms = materialize(
        terms_with_counts.filter(F.col("with_term") <= F.col("widest")).drop("widest")
    )
    return rare_terms.join(mentions, "text_key").filter(
        F.col("with_term") <= F.col("reach")
    )


def _find_disclosing_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each text's terms and stems that disclose an entity, as ``text_key, copies, terms``."""
    total_docs = texts.count()
    cooccurrences = _build_entity_term_pairs(texts, total_docs, policy)
    pair_counts = (
        cooccurrences.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
    )

    information_content = F.log(total_docs / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
    is_disclosing = F.try_divide(pmi, information_content) >= policy.threshold
    pair = F.struct("entity", "term").alias("pair")
    disclosing_pairs = materialize(
        pair_counts.filter(is_disclosing).select(pair, "texts")
    )
    return materialize(
        skew_aware_lookup(
            cooccurrences.select("*", pair), disclosing_pairs, "pair", "texts"
        )
        .filter(F.isnotnull("texts"))
        .groupBy("text_key")
        .agg(F.max("copies").alias("copies"), F.collect_set("term").alias("terms"))
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each character in the spans with NUL, which no term or identifier can contain."""
    characters = list(text)
    for _, start, end in spans:
        characters[start:end] = "\0" * (end - start)
    return "".join(characters)


def _sanitise(text: str, disclosing_terms: set[str]) -> tuple[list[Span], str | None]:
    """Return the redacted spans and the sanitised text, which is None if nothing changes."""
    spans = find_identifiers(text)
    if not spans:
        return [], None
    masked = _mask_spans(text, spans)
    while exposed := find_identifiers(masked):
        spans += [span._replace(kind=EXPOSED) for span in exposed]
        masked = _mask_spans(masked, exposed)
    edits = [
        (start, end, _MASKS.get(kind, _MASKS[REMOVED])) for kind, start, end in spans
    ]

    for match in _TERM_PATTERN.finditer(
        _normalise_text(pa.array([masked]))[0].as_py() if disclosing_terms else ""
    ):
        if match[0] in disclosing_terms:
            stem = _stem(match[0])
            can_generalise = stem is not None and stem not in disclosing_terms
            spans.append(
                Span(GENERALISED if can_generalise else REMOVED, *match.span())
            )
            edits.append((*match.span(), stem if can_generalise else _MASKS[REMOVED]))
    spans.sort(key=lambda span: (SPAN_KINDS.index(span.kind), span.start))
    return spans, replace_spans(text, edits)


def _sanitise_batch(texts: pa.Array, terms: pa.Array) -> list:
    rows = zip(texts.to_pylist(), terms.to_pylist())
    return list(
        zip(
            *(
                _sanitise(text, set(disclosing_terms or ()))
                for text, disclosing_terms in rows
            )
        )
    )


def _with_spans(
    docs: DataFrame,
    text: str,
    policy: DisclosurePolicy,
    spans_col: str,
    sanitised_col: str,
) -> DataFrame:
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("text_key", "copies", "terms", "edited")
    ]
    key_col, copies_col, terms_col, edited_col = temp_cols
    disclosing_terms = _find_disclosing_terms(
        docs.select(F.col(text).alias("text")), policy
    )
    keyed_docs = docs.withColumn(key_col, _text_key(text))
    rows = skew_aware_lookup(
        keyed_docs,
        disclosing_terms.toDF(key_col, copies_col, terms_col),
        key_col,
        copies_col,
    )
    candidate_text = clean_text(F.when(F.isnotnull(key_col), F.col(text)))
    schema = f"{spans_col} {_SPANS_SCHEMA}, {edited_col} string"
    rows = with_kernel_columns(
        rows, _sanitise_batch, schema, candidate_text, F.col(terms_col)
    )
    return rows.withColumn(sanitised_col, F.coalesce(edited_col, text)).drop(*temp_cols)


def find_personal_data(
    docs: DataFrame, text: str = "text", policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Scan each text in full and add the ``pii_spans`` and ``sanitised_text`` columns.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted in
    ``SPAN_KINDS`` order, then by start. Identifiers are masked as ``[EMAIL]``, ``[IP]``, ``[CARD]``
    or ``[PHONE]``, and overlapping ones are merged. A term at or above the policy's threshold is
    redacted throughout each text containing the entity, regardless of the distance between them.

    Null texts and texts without an identifier are unchanged. Duplicate rows count as separate
    documents but as one distinct text. An entity present in every document carries no information,
    so no term discloses it. Empty input returns an empty DataFrame. Other columns are preserved
    unless they share a name with an output column.
    """
    return _with_spans(docs, text, policy, "pii_spans", "sanitised_text")


def sanitise_texts(
    docs: DataFrame, text: str = "text", policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Sanitise the ``text`` column as in ``find_personal_data``, keeping all rows and columns."""
    spans_col = unique_column_name(docs, "pii_spans")
    return _with_spans(docs, text, policy, spans_col, text).drop(spans_col)
