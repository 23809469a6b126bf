"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams in rank order. A document is assigned the language whose
profile has the smallest out-of-place distance to its own (Cavnar and Trenkle, "N-Gram-Based Text
Categorization", 1994). N-grams are one to three characters long and come from lowercased words
padded with a space on each side. Digits, punctuation and symbols act only as word separators.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    row_number,
    struct,
)

from milepost.llm.batches import map_slices, concat_ranges, split_batches
from milepost.llm.texts import MARK, UPPER, character_kinds, code_points, sanitise_text

UNDETERMINED = "und"

# Limits the data collected to the driver and sent to tasks if the label column holds free text.
MAX_LANGUAGES = 1000

# Three code points fit in a 64-bit integer, so n-grams are counted exactly, without hashing.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64()}
)


class LanguageProfiles:
    """Ranked n-grams per language. An n-gram missing from a profile has a distance of ``size``."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int) -> None:
        self.languages = sorted(ranked_ngrams)
        self.size = size
        entries = sorted(
            (ngram, language_idx, rank)
            for language_idx, language in enumerate(self.languages)
            for rank, ngram in enumerate(ranked_ngrams[language])
        )
        self._grams, self._owners, self._ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def closeness(self, doc_profile: np.ndarray) -> np.ndarray:
        """Return the similarity to each language: 1 minus the normalized out-of-place distance."""
        starts = np.searchsorted(self._grams, doc_profile)
        match_counts = np.searchsorted(self._grams, doc_profile, side="right") - starts
        match_idx = concat_ranges(starts, match_counts)
        distances = np.abs(
            self._ranks[match_idx]
            - np.repeat(np.arange(len(doc_profile)), match_counts)
        )
        scores = np.bincount(
            self._owners[match_idx], self.size - distances, len(self.languages)
        )
        return scores / (self.size * len(doc_profile))


def fit_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count n-grams in the full ``text`` by ``lang`` and keep the top ``size`` per language.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by shorter n-gram first, then by lower code points.
    """
    char_kinds = character_kinds()

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for language in batch["lang"].unique().to_pylist():
                texts = batch.filter(pc.field("lang") == language)["text"].to_pylist()
                ngrams, counts = count_ngrams(" ".join(texts), char_kinds)
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})

    labelled = docs.filter(col("lang").isNotNull())
    rank_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    profiles = (
        labelled.select(col("lang").cast("string"), sanitise_text("text").alias("text"))
        .mapInArrow(count_batch_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(array_sort(collect_list(struct("rank", "gram")))["gram"])
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(dict(profiles), size)


def identify_language(
    text: Column | str, profiles: LanguageProfiles, document_size: int = 300
) -> Column:
    """Predict the language from the ``document_size`` most frequent n-grams of the full text.

    Returns a struct of ``lang_pred``, its similarity ``score`` from 0 to 1, and its ``margin`` over
    the runner-up. Ties go to the language that sorts first. The result is ``und`` with score 0 if
    the text is null or has no letters, or if there are no profiles. Rows of any length are scored
    independently, so duplicate rows, extra columns and empty tables need no special handling.
    """
    char_kinds = character_kinds()
    top_k = min(document_size, profiles.size)

    def predict(content: str) -> tuple[str, float, float]:
        ngrams, counts = count_ngrams(content, char_kinds)
        if not len(ngrams) or not profiles.languages:
            return UNDETERMINED, 0.0, 0.0
        scores = profiles.closeness(ngrams[np.argsort(-counts, kind="stable")[:top_k]])
        *_, second_best, best = sorted([0.0, *scores.tolist()])
        return profiles.languages[scores.argmax()], best, best - second_best

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [predict(content) for content in texts.to_pylist()], _PREDICTION_TYPE
        )

    return map_slices(sanitise_text(text), predict_batch, _PREDICTION_TYPE)


def count_ngrams(text: str, char_kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, packed as integers in ascending order, and their counts."""
    chars = code_points(f" {text.lower()} ")
    kinds = char_kinds.take(chars)
    if kinds.min() > UPPER:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    in_word = kinds <= MARK
    prev_in_word = np.append(True, in_word[:-1])
    unigrams = np.where(in_word, chars, _SPACE_CODE_POINT)[
        in_word | prev_in_word
    ].astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = np.concatenate(
        [
            unigrams[unigrams != _SPACE_CODE_POINT],
            bigrams,
            trigrams[unigrams[1:-1] != _SPACE_CODE_POINT],
        ]
    )
    return np.unique(ngrams, return_counts=True)
