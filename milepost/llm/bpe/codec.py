"""Encode text to token IDs and decode it back, matching the ``tokenizers`` library.

Both operations are column functions and need no shuffle. Each distinct word is encoded once per
slice of texts, using :mod:`milepost.llm.bpe.merging`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from milepost.llm.batches import map_slices
from milepost.llm.bpe.merging import encode_words, find_unreachable_tokens
from milepost.llm.bpe.vocabulary import NO_TOKEN, Vocabulary, read_vocabulary
from milepost.llm.bpe.words import (
    character_classes,
    unflatten_bytes,
    flatten_bytes,
    find_word_offsets,
)
from milepost.llm.texts import sanitise_text

# Binary format of token IDs: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary and the character classes used to split words. See :func:`load_tokenizer`."""

    vocabulary: Vocabulary
    classes: np.ndarray

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = find_word_offsets(
            data, text_offsets, self.classes, self.vocabulary.specials
        )
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = encode_words(words.dictionary, self.vocabulary).take(words.indices)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(first_word_idx), ids.values)

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= self.vocabulary.size))
        data, offsets = flatten_bytes(self.vocabulary.spellings.take(valid_ids))
        list_offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        texts = unflatten_bytes(data, offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE file on the driver; see :func:`read_vocabulary`."""
    vocabulary = read_vocabulary(path)
    # A single-token word has no pair to verify, so the trie must only match reachable tokens.
    trie_tokens = vocabulary.token_of_node
    trie_tokens[np.isin(trie_tokens, find_unreachable_tokens(vocabulary))] = NO_TOKEN
    return Tokenizer(vocabulary, character_classes())


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text as an ``array<int>`` of token IDs, without truncating or adding tokens.

    Null or empty text yields an empty array. A special token that appears in the text maps to its
    own ID, and identical pairs merge leftmost first. Rows of any length are encoded independently,
    so duplicate rows, extra columns and empty tables need no special handling.
    """
    return map_slices(sanitise_text(text), tokenizer.encode_batch, pa.list_(pa.int32()))


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token IDs to text, including special tokens.

    Null and unknown IDs are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    e.g. from IDs truncated mid-character, is replaced with U+FFFD.
    """
    ids_col = col(ids) if isinstance(ids, str) else ids
    return map_slices(ids_col, tokenizer.decode_batch, pa.string())


def round_trip(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return a struct of the token ``ids``, packed as ``ID_TYPE`` bytes, and the ``decoded`` text.

    Equivalent to :func:`encode` followed by :func:`decode`, using one Python worker per task.
    """
    return_type = pa.struct({"ids": pa.binary(), "decoded": pa.string()})

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_batch(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64) * ID_TYPE.itemsize
        packed = unflatten_bytes(ids.values.to_numpy().astype(ID_TYPE), offsets).cast(
            pa.binary()
        )
        return pa.StructArray.from_arrays(
            [packed, tokenizer.decode_batch(ids)], type=return_type
        )

    return map_slices(sanitise_text(text), encode_and_decode, return_type)
