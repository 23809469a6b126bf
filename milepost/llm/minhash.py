"""Shingle hashing, MinHash LSH banding, and odd sketches of MinHash signatures.

An odd sketch flips one bit per MinHash sample, so samples shared by two documents cancel in the XOR
of their sketches. The remaining set bits estimate the number of differences, and the estimate is
most precise at high similarity (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High
Similarities using Odd Sketches", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, bit_count, lit, zip_with
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from milepost.llm.batches import split_batches

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_high": pa.int64(),
        "set_low": pa.int64(),
        "buckets": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
    }
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles permuted at a time, chosen so that the products fit in the CPU cache.
_SHINGLES_PER_CHUNK = 128


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their shingle sets (``shingle_words`` words per shingle)
    have a Jaccard similarity of at least ``percent``. With the defaults, a pair exactly at the
    threshold has a 1 in 400,000 chance of sharing no band, and an even lower chance that its sketch
    distance exceeds the mean by more than ``deviations`` standard deviations.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    samples: int = 512
    sketch_bits: int = 1024
    deviations: float = 5.0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must be 1 to 100, and a shingle needs a word")
        if not 0 < self.bands * self.band_rows <= self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit the samples, and sketches have 64-bit words"
            )

    @property
    def max_differing_bits(self) -> float:
        """The odd-sketch Hamming distance above which a pair is rejected as dissimilar."""
        jaccard_distance = 1 - self.percent / 100
        expected_flips = 2 * self.samples * jaccard_distance
        parity_bias = exp(-2 * expected_flips / self.sketch_bits)
        sampling_variance = (
            4
            * self.samples
            * jaccard_distance
            * (1 - jaccard_distance)
            * parity_bias**2
        )
        collision_variance = (
            self.sketch_bits / 4 * (1 - parity_bias**2)
            - expected_flips * parity_bias**2
        )
        expected_distance = self.sketch_bits / 2 * (1 - parity_bias)
        return expected_distance + self.deviations * sqrt(
            sampling_variance + collision_variance
        )

    def is_reached(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the exact Jaccard threshold, where ``total_size`` is the sum of both set sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingles of a text as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = _mix_bits(shingles) + word_hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def sketch_texts(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute a sketch of the binary ``text`` of each ``doc_id``.

    Returns ``n_shingles``, a 128-bit hash of the shingle set as ``set_high`` and ``set_low``, the
    LSH ``buckets`` (one per band), and the odd sketch ``parity``. All of these except
    ``n_shingles`` are null if the text has no words.
    """
    salts = np.array(
        [xxh3_64_intdigest(b"%d" % i) for i in range(config.samples)], np.uint64
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sketches = [
                _compute_sketch(text, salts, config)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                [batch["doc_id"], *zip(*sketches)], schema=_SKETCH_SCHEMA
            )

    return texts.mapInArrow(sketch_partition, from_arrow_schema(_SKETCH_SCHEMA))


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Count the bits that differ between two odd sketches."""
    bit_counts = zip_with(left_col, right_col, lambda a, b: bit_count(a.bitwiseXOR(b)))
    return aggregate(bit_counts, lit(0), lambda acc, x: acc + x)


def _compute_sketch(text: bytes, salts: np.ndarray, config: MinHashConfig) -> tuple:
    shingles = hash_shingles(text, config.shingle_words)
    if not len(shingles):
        return 0, None, None, None, None
    signature = _mix_bits(_mix_bits(_compute_minhashes(shingles, salts) + salts))
    bands = signature[: config.bands * config.band_rows].reshape(config.bands, -1)
    bit_indices = (signature >> np.uint64(32)).astype(np.int64) % config.sketch_bits
    parity = np.packbits(np.bincount(bit_indices, minlength=config.sketch_bits) & 1)
    buckets = bands.sum(axis=1).view(np.int64)
    set_hash = np.frombuffer(xxh3_128_digest(shingles), ">i8").tolist()
    return len(shingles), *set_hash, buckets, parity.view(np.int64)


def _compute_minhashes(shingles: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation.

    Multiplying by an odd factor permutes the odd 32-bit integers.
    """
    hashes = shingles.astype(np.uint32) | 1
    factors = salts.astype(np.uint32) | 1
    minhashes = np.full(len(salts), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        products = hashes[start : start + _SHINGLES_PER_CHUNK, None] * factors
        np.minimum(minhashes, products.min(axis=0), out=minhashes)
    return minhashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _ODD_MULTIPLIER
