"""FracMinHash fingerprints: keep every shingle hash below a fixed fraction of the hash range.

All documents sample the same fraction of the hash space, so a fingerprint grows with its text. This
makes it possible to detect a short text within a much longer one, where fixed-size sketches would
barely overlap. It also makes a corpus's fingerprint the union of its document fingerprints.

This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    avg,
    coalesce,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from milepost.llm.texts import sanitise_text
from milepost.operators.joins import look_up
from milepost.sources.scratch import materialize

_HASH_BITS = 60


@dataclass(frozen=True)
class FingerprintConfig:
    """Fingerprint settings: sample one in ``scale`` shingles, each ``shingle_words`` words long."""

    scale: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if min(self.scale, self.shingle_words) < 1:
            raise ValueError(f"both settings must be positive: {self}")

    @property
    def threshold(self) -> int:
        """The exclusive upper bound for sampled hashes."""
        return 2**_HASH_BITS // self.scale


def fingerprint(
    text: Column | str, config: FingerprintConfig = FingerprintConfig()
) -> Column:
    """Return the sampled shingle hashes of the full text, deduplicated and sorted ascending.

    Text is lowercased and split on whitespace, and a text with too few words forms one shingle. If
    no hash is below the threshold, the minimum hash is kept so that short texts stay
    distinguishable. Null text or text with no words has an empty fingerprint. Fingerprints are
    deterministic and grow with text length. Rows are processed independently, so duplicate rows,
    extra columns and empty tables need no special handling.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.slice(
            words, 1, greatest(size(words) - config.shingle_words + 1, lit(1))
        )

        def hash_shingle_at(_: Column, start: Column) -> Column:
            shingle = (
                get(words, start + offset) for offset in range(config.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle), 64 - _HASH_BITS)

        return transform(starts, hash_shingle_at)

    words = regexp_extract_all(lower(sanitise_text(text)), lit(r"\S+"), 0)
    return downsample_fingerprint(_evaluate_once(words, hash_shingles), config)


def downsample_fingerprint(hashes: Column, config: FingerprintConfig) -> Column:
    """Downsample a fingerprint to a larger scale. Equivalent to recomputing it from the text."""

    def sample_hashes(all_hashes: Column) -> Column:
        below_threshold = F.filter(all_hashes, lambda value: value < config.threshold)
        min_hash = array_compact(array(array_min(all_hashes)))
        return sort_array(array_union(below_threshold, min_hash))

    return _evaluate_once(hashes, sample_hashes)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``, from 0 to 1.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def merge(
    first: Column | str,
    second: Column | str,
    config: FingerprintConfig = FingerprintConfig(),
) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingles."""
    return downsample_fingerprint(concat(first, second), config)


def merge_fingerprints(fingerprints: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union the ``fingerprint`` arrays by key, returning one row per key and distinct ``hash``.

    Storing hashes as rows keeps a corpus of any size distributed across the cluster.
    """
    return fingerprints.select(*keys, explode("fingerprint").alias("hash")).distinct()


def compute_containment(fingerprints: DataFrame, corpus_hashes: DataFrame) -> DataFrame:
    """Compute the ``containment`` of each ``doc_id`` in a corpus from :func:`merge_fingerprints`.

    Documents with no words score 0.
    """
    lookup = corpus_hashes.select("hash", lit(1.0).alias("found")).distinct()
    doc_hashes = fingerprints.select(
        "doc_id", explode_outer("fingerprint").alias("hash")
    )
    joined = look_up(doc_hashes, materialize(lookup, "hashes"), ["hash"], "left")
    return joined.groupBy("doc_id").agg(avg(zeroifnull("found")).alias("containment"))


def to_hex_string(hashes: Column | str) -> Column:
    """Serialize a fingerprint as a string with 15 hexadecimal digits per hash."""
    hex_hashes = transform(
        hashes, lambda value: lpad(F.hex(value), _HASH_BITS // 4, "0")
    )
    return array_join(hex_hashes, "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so Spark does not recompute it for each use in ``func``."""
    return transform(array(value), lambda x: func(x))[0]
