"""Text style statistics that are independent of language and topic."""

from __future__ import annotations

from math import log1p
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from milepost.llm.batches import map_slices
from milepost.llm.texts import (
    CONTROL,
    DIGIT,
    KINDS,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    character_kinds,
    code_points,
    sanitise_text,
)


class Statistics(NamedTuple):
    """Text features: log-scaled sizes, and fractions of letters, characters, words or lines."""

    size: float
    word_size: float
    line_size: float
    capitals: float
    digits: float
    punctuation: float
    symbols: float
    doubled_signs: float
    short_words: float
    words_opening_without_letter: float
    words_ending_without_letter: float
    commonest_word: float
    stuttered_words: float
    repeated_triples: float
    repeated_lines: float


def text_statistics(text: Column | str) -> Column:
    """Return the :class:`Statistics` of the full text as an array, or null if it has no words."""
    kind_lookup = character_kinds()
    return_type = pa.list_(pa.float32())

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_statistics(content, kind_lookup) for content in texts.to_pylist()],
            return_type,
        )

    return map_slices(sanitise_text(text), compute_batch, return_type)


def compute_statistics(text: str, kind_lookup: np.ndarray) -> Statistics | None:
    """Compute the statistics of one text, using a lookup from code point to character kind."""
    if not text.strip():
        return None
    characters = code_points(f" {text} ")
    kinds = kind_lookup.take(characters)
    kind_counts = np.bincount(kinds, minlength=len(KINDS)).tolist()
    is_punct_or_symbol = (kinds == PUNCTUATION) | (kinds == SYMBOL)
    word_boundaries = np.flatnonzero(np.diff(kinds == SPACE)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_hashes = np.fromiter(map(crc32, text.encode().lower().split()), np.uint64)
    trigram_hashes = np.sort(
        (word_hashes[:-2] << 32) + (word_hashes[1:-1] << 16) + word_hashes[2:]
    )
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return Statistics(
        size=log1p(len(starts)),
        word_size=log1p((len(characters) - kind_counts[SPACE]) / len(starts)),
        line_size=log1p(len(starts) / len(lines)),
        capitals=kind_counts[UPPER] / max(1, kind_counts[UPPER] + kind_counts[LOWER]),
        digits=kind_counts[DIGIT] / len(text),
        punctuation=kind_counts[PUNCTUATION] / len(text),
        symbols=(kind_counts[SYMBOL] + kind_counts[CONTROL]) / len(text),
        doubled_signs=_fraction_true(
            is_punct_or_symbol[1:] & (characters[1:] == characters[:-1])
        ),
        short_words=_fraction_true((ends - starts <= 3) & (kinds[starts] <= UPPER)),
        words_opening_without_letter=_fraction_true(kinds[starts] > UPPER),
        words_ending_without_letter=_fraction_true(kinds[ends - 1] >= DIGIT),
        commonest_word=(np.unique(word_hashes, return_counts=True)[1].max() - 1)
        / len(word_hashes),
        stuttered_words=_fraction_true(word_hashes[1:] == word_hashes[:-1]),
        repeated_triples=_fraction_true(trigram_hashes[1:] == trigram_hashes[:-1]),
        repeated_lines=1 - len(set(lines)) / len(lines),
    )


def _fraction_true(mask: np.ndarray) -> float:
    return np.count_nonzero(mask) / max(1, len(mask))
