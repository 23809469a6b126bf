r"""Pre-tokenization: split a batch of texts into the words within which BPE merges apply.

Words are the matches of the standard byte-level pattern, computed from the classes of adjacent
characters rather than with a regular expression::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from milepost.llm.texts import code_points

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes that are split off as separate words, listed without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the same Unicode version as ``tokenizers``."""
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        classes[
            code_points(Replace(Regex(negated_pattern), "").normalize_str(chars))
        ] = char_class
    return classes


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their start offsets, plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_word_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    classes: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the starting byte offset of each word, plus the final end offset.

    A special token is a single word, and the text on either side of it is split independently.
    """
    raw = data.tobytes()
    chars = code_points(raw.decode() + "\0")
    offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    spans = np.searchsorted(
        offsets, list(_find_special_token_spans(raw, text_offsets, special_tokens))
    )
    is_boundary = np.zeros(len(chars), bool)
    is_boundary[np.searchsorted(offsets, text_offsets)] = is_boundary[spans] = True

    is_start = _find_word_starts(chars, classes.take(chars), is_boundary)
    for start, end in spans:
        is_start[start + 1 : end] = False
    return offsets[np.flatnonzero(is_start)]


def _find_special_token_spans(
    raw: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    found_tokens = sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    )
    if found_tokens:
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        for start, end in pairwise(text_offsets.tolist()):
            yield from (match.span() for match in pattern.finditer(raw, start, end))


def _find_word_starts(
    chars: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    is_start = is_boundary.copy()
    is_start[1:] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; if it is a space, it prefixes the next word.
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:]
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (chars[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, start=1):
            matches = matches[
                (chars[matches + step] == ord(letter)) & ~is_boundary[matches + step]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
