"""Unicode sanitisation and character classification."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

# Character kinds. LOWER covers every letter that is not uppercase.
KINDS = LOWER, UPPER, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE, CONTROL = range(8)

_KIND_OF_CATEGORY = {
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "C": CONTROL,
}


def sanitise_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup from code point to character kind. Build it once and pass it to the tasks."""
    return np.fromiter(
        map(_classify_character, map(chr, range(sys.maxunicode + 1))), np.uint8
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    category = unicodedata.category(character)
    return UPPER if category == "Lu" else _KIND_OF_CATEGORY[category[0]]
