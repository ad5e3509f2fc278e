"""Naive reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import split_lowercase_words, words

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def shingles(text, size):
    tokens = split_lowercase_words(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_similar_pairs(shingle_sets, similarity):
    for left, right in combinations(
        [id_ for id_ in shingle_sets if id_ is not None and shingle_sets[id_]], 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= similarity.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            yield left, right


def brute_force_groups(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in find_similar_pairs(shingle_sets, similarity):
        if components[left] != components[right]:
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id]) for doc_id, _ in rows
    )


def brute_force_join(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    link_counts = Counter(
        doc_id
        for pair in find_similar_pairs(shingle_sets, similarity)
        for doc_id in pair
    )
    groups = brute_force_groups(rows, similarity)
    return Counter((*row, link_counts[row[0]]) for row in groups.elements())


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    ]
    return sum(number // 10 + number % 10 for number in weighted_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))
