"""Brute-force reference implementations that share no code with the operators under test."""

import hashlib
import math
import os
import re
from functools import cache

import xxhash
from tokenizers import Tokenizer


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


@cache
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def connected_components(num_nodes, has_edge):
    """Return each node's connected component in the graph defined by ``has_edge``."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                components[i] |= components[j]
                for node in components[j]:
                    components[node] = components[i]
    return components


def smallest_id(ids, group):
    return min((ids[i] for i in group if ids[i] is not None), default=None)


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def simhash_groups(ids, texts):
    fingerprints = list(map(simhash, texts))
    groups = connected_components(
        len(ids), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return [
        (doc_id, f"{fingerprint:016x}", smallest_id(ids, group), len(group))
        for doc_id, fingerprint, group in zip(ids, fingerprints, groups)
    ]


def vector_neighbors(vectors, labels, min_cosine=0.98):
    """For each row, return the other same-label rows with cosine similarity >= ``min_cosine``."""

    def is_valid(vector):
        return (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    norms = {i: math.hypot(*v) for i, v in enumerate(vectors) if is_valid(v)}
    neighbors = [set() for _ in vectors]
    for a in norms:
        for b in norms:
            comparable = labels[a] == labels[b] is not None and len(vectors[a]) == len(
                vectors[b]
            )
            if a < b and comparable:
                dot_product = math.fsum(
                    x / norms[a] * y for x, y in zip(vectors[a], vectors[b])
                )
                if dot_product / norms[b] >= min_cosine:
                    neighbors[a].add(b)
                    neighbors[b].add(a)
    return neighbors


def vector_groups(ids, vectors, labels, min_cosine=0.98):
    adjacency = vector_neighbors(vectors, labels, min_cosine)
    groups = connected_components(len(ids), lambda a, b: b in adjacency[a])
    canonical_ids = [smallest_id(ids, group) for group in groups]
    return [
        (
            vec_id,
            len(neighbors),
            canonical_id,
            vec_id is not None and vec_id == canonical_id,
        )
        for vec_id, neighbors, canonical_id in zip(ids, adjacency, canonical_ids)
    ]


def _tokenize_benchmark_text(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def find_contamination(texts, benchmark_items):
    """Yield each text's word count, matched word count, matched item IDs and spans to remove."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = tuple(match[0] for match in _tokenize_benchmark_text(text))
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for text in texts:
        matches = _tokenize_benchmark_text(text)
        words, hit_positions, matched_ids = (
            tuple(match[0] for match in matches),
            set(),
            set(),
        )
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := words[start : start + size]) in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        starts = [
            matches[i].start()
            for i in sorted(hit_positions)
            if i - 1 not in hit_positions
        ]
        ends = [
            matches[i].end()
            for i in sorted(hit_positions)
            if i + 1 not in hit_positions
        ]
        spans = tuple({"start": start, "end": end} for start, end in zip(starts, ends))
        yield len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        ), spans


def _extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def _is_card_number(match):
    digits = _extract_digits(match[0])[::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
IDENTIFIER_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match[0])) <= 15,
    ),
}


def find_rule_spans(text, rules):
    """Return ``(kind, start, end)`` for each valid match, in rule order and then by start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def span_report(spans, rules):
    counts = [sum(kind == span[0] for span in spans) for kind in rules]
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )


def secret_report(text):
    return span_report(
        sorted(find_rule_spans(text, SECRET_RULES), key=lambda s: s[1]), SECRET_RULES
    )


def identifier_report(text):
    return span_report(find_rule_spans(text, IDENTIFIER_RULES), IDENTIFIER_RULES)
