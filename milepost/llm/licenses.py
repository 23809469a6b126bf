"""Licence detection by sentence matching.

Each text is split into sentences. Those with legal keywords are normalised and mapped to the
identifiers of known licence sentences, and the resulting sequence is matched against ordered rules
(German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files", 2010). Matching therefore ignores line wrapping, comment markers, case and
punctuation, but is sensitive to missing or added clauses.

Uses only built-in Spark expressions and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from milepost.llm.license_rules import COMMON_LICENSES, TERMS, Rulebook
from milepost.llm.texts import sanitise_text

# Sentence id for legal text that matches no known pattern.
UNKNOWN = "unknown"

# A sentence ends at a blank line, or at terminal punctuation followed by whitespace (except the
# "v." of a version). A single line break is not a boundary, because notices are often wrapped.
_SENTENCE_END = r"[.!?\n](?:(?<!\n)(?<!\bv\.)\s|(?<=\n)[ \t\r#*/;-]*+\n)"

# (pattern, replacement) pairs, applied in order to normalise a lower-cased sentence.
# Each licence in an SPDX expression becomes a separate declaration.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    (
        r" (?:and|or) (?!later)(?<=spdx-license-identifier:.{0,200})",
        " spdx-license-identifier: ",
    ),
    (r"(?<=\d)\+", " or later "),
    ("©", " copyright "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
)


def scan_licenses(docs: DataFrame, rulebook: Rulebook = COMMON_LICENSES) -> DataFrame:
    """Detect licences in the full ``text`` of each ``doc_id``.

    Returns the distinct ``licenses`` in order of appearance, their most restrictive ``terms``, the
    ``sentence_ids`` as evidence, and ``n_unknown``, the number of unrecognised legal sentences that
    may need review. If an SPDX line offers a choice of licences, all are listed and the most
    restrictive determines the terms.

    Text that is null, empty or has no notice yields no licences and null terms. If several rules
    match at the same position, the first takes precedence. Each input row produces one output row,
    including duplicates and rows with a null id, so empty input produces empty output. Texts may be
    of any length; other columns are ignored.
    """
    keyword_pattern = "|".join(map(re.escape, rulebook.keywords))
    sentences = split(lower(sanitise_text("text")), _SENTENCE_END)
    legal_sentences = transform(
        F.filter(sentences, lambda sentence: sentence.rlike(keyword_pattern)),
        _normalise,
    )

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = _lookup_by_indices(
            rulebook.sentences,
            _find_pattern_indices(sentence, list(rulebook.sentences.values())),
        )
        ids_with_fallback = array_append(matched_ids, UNKNOWN)
        return F.filter(
            ids_with_fallback,
            lambda sentence_id, index: (sentence_id != UNKNOWN) | (index == 0),
        )

    id_sequence = concat(lit("<"), array_join("sentence_ids", "><"), lit(">"))
    rules = rulebook.rules
    rule_indices = col("rules")
    restriction_ranks = _lookup_by_indices(
        (TERMS.index(rule.terms) for rule in rules), rule_indices
    )
    return (
        docs.select(
            "doc_id",
            flatten(transform(legal_sentences, classify_sentence)).alias(
                "sentence_ids"
            ),
        )
        .withColumn(
            "rules",
            _find_pattern_indices(id_sequence, [rule.pattern for rule in rules]),
        )
        .select(
            "doc_id",
            array_distinct(
                _lookup_by_indices((rule.license for rule in rules), rule_indices)
            ).alias("licenses"),
            get(lit(list(TERMS)), array_max(restriction_ranks)).alias("terms"),
            "sentence_ids",
            size(
                F.filter("sentence_ids", lambda sentence_id: sentence_id == UNKNOWN)
            ).alias("n_unknown"),
        )
    )


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _find_pattern_indices(text: Column, patterns: Sequence[str]) -> Column:
    """Return the pattern index of each whole-word match, from left to right."""
    combined_pattern = rf"(?<!\w)(?:{'|'.join(patterns)})(?!\w)"

    def find_first_pattern_index(matched_text: Column) -> Column:
        cases = (
            when(matched_text.rlike(f"^(?:{pattern})$"), i)
            for i, pattern in enumerate(patterns)
        )
        return coalesce(*cases)

    return transform(
        regexp_extract_all(text, lit(combined_pattern), 0), find_first_pattern_index
    )


def _lookup_by_indices(values: Iterable[str | int], indices: Column) -> Column:
    return transform(indices, lambda index: get(lit(list(values)), index))
