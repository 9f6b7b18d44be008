"""Test that only identifiers and terms disclosing them are redacted. All people are fictional."""

import math
import random
import re
import time
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm import jobs
from cartlens.llm.identifiers import NUMBER_PREFILTER_PATTERN, find_identifiers
from tests.llm.brute_force import IDENTIFIER_RULES, find_rule_spans

TEXT_FRAGMENTS = [
    *"@.+- ()aé1",
    "x.y",
    "0",
    "255",
    "256",
    "0001",
    "1.2.3",
    "4111",
    "1" * 12,
    "+15550",
]

# The surname occurs only with the email address, but its prefix also appears elsewhere. The
# village name and its prefix are unique to these texts. "wrote" and "near" appear in every text.
SENSITIVE_TEXTS = [
    "Kowalczyk near Qyzmir wrote k@example.org"
    + " and so on" * 5
    + ", said KOWALCZYK.",
    "k@example.org wrote: Kowalczyk, near Qyzmir",
]
BACKGROUND_TEXTS = [
    f"Kowtow {n} wrote near k example org and so on said" for n in range(30)
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_identifiers(text) == find_rule_spans(text, IDENTIFIER_RULES)
    assert (
        "@" in text
        or re.search(NUMBER_PREFILTER_PATTERN, text)
        or not find_identifiers(text)
    )


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "@a", "+1", "a.", "@.a"])
def test_repetitive_input_does_not_take_quadratic_time(unit):
    start_time = time.process_time()
    assert find_identifiers(unit * 300_000) == []
    assert time.process_time() - start_time < 10


def sanitise_brute_force(texts, policy):
    """Yield redacted texts, scoring each term-entity pair by brute force.

    Texts must contain only lowercase words and email addresses separated by whitespace.
    """
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        terms = re.findall(r"\w+", text)
        prefixes = [f"{term[:3]}*" for term in terms if len(term) > 3]
        for token in [*terms, *prefixes, *text.split()]:
            inverted_index[token].add(doc_id)

    def discloses(term, entity):
        shared_doc_ids = inverted_index[term] & inverted_index[entity]
        info_content = math.log(len(texts) / len(inverted_index[entity]))
        disclosure_ratio = (
            info_content + math.log(len(shared_doc_ids) / len(inverted_index[term]))
        ) / info_content
        return (
            disclosure_ratio >= policy.threshold
            and len({texts[doc_id] for doc_id in shared_doc_ids}) >= policy.min_texts
        )

    def redact_word(word, entities):
        if word in entities:
            return "[EMAIL]"
        for candidate in [word, f"{word[:3]}*"] if len(word) > 3 else [word]:
            if not any(discloses(candidate, entity) for entity in entities):
                return candidate
        return "[REMOVED]"

    for words in map(str.split, texts):
        entities = {word for word in words if "@" in word}
        yield " ".join(redact_word(word, entities) for word in words)
