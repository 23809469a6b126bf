"""A byte-level BPE vocabulary stored as flat arrays for vectorized lookups."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa

DEFAULT_FILE = "byte_bpe_50k.json"

NO_TOKEN = -1
NO_MERGE = 2**31 - 1


class IntMap:
    """An immutable hash table with linear probing that maps non-negative integers to integers."""

    def __init__(self, entries: Mapping[int, int], default: int) -> None:
        self._bits = max(4 * len(entries), 2).bit_length()
        keys = np.fromiter(entries, np.int64, len(entries))
        values = np.fromiter(entries.values(), np.int32, len(entries))
        order = np.argsort(self._home(keys), kind="stable")
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys[order]) - indices) + indices
        capacity = slots.max(initial=1 << self._bits) + 2
        self._keys = np.full(capacity, -1, np.int64)
        self._values = np.full(capacity, default, np.int32)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        active = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(active):
            slots[active] += 1
            slot_keys = self._keys[slots[active]]
            active = active[(slot_keys != keys[active]) & (slot_keys >= 0)]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)


class Vocabulary:
    """A tokenizer's tokens and merge rules, with a trie for longest-prefix matching.

    ``id_to_bytes`` maps each token ID to its bytes, ``merges`` lists ID pairs in rank order, and
    ``special_ids`` identifies the special tokens, which match wherever their text occurs.
    """

    def __init__(
        self,
        id_to_bytes: Mapping[int, bytes],
        merges: list[tuple[int, int]],
        special_ids: set[int],
    ) -> None:
        bytes_to_id = {
            token_bytes: i
            for i, token_bytes in id_to_bytes.items()
            if i not in special_ids
        }
        if any(bytes([byte]) not in bytes_to_id for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )
        self.lengths = np.array(
            [len(id_to_bytes.get(i, b"")) for i in range(self.size)]
        )
        self.specials = {id_to_bytes[i]: i for i in special_ids}
        self.token_of_byte = np.array(
            [bytes_to_id[bytes([byte])] for byte in range(256)], np.int32
        )

        merged_ids = [
            bytes_to_id[id_to_bytes[left] + id_to_bytes[right]]
            for left, right in merges
        ]
        self.token_of_rank = np.array(merged_ids, np.int32)
        self.rank_of_token = np.full(self.size, -1, np.int32)
        self.rank_of_token[self.token_of_rank] = np.arange(len(merges))
        merge_pairs = np.full((2, self.size), NO_TOKEN, np.int32)
        merge_pairs[:, self.token_of_rank] = np.reshape(merges, (-1, 2)).T
        self.left_half, self.right_half = merge_pairs
        out_of_order = self.rank_of_token[
            merge_pairs[:, self.token_of_rank]
        ] >= np.arange(len(merges))
        if len(set(merged_ids)) < len(merged_ids) or out_of_order.any():
            raise ValueError(
                "each token must come from one merge, after those of its halves"
            )
        self._ranks = IntMap(
            {a * self.size + b: n for n, (a, b) in enumerate(merges)}, NO_MERGE
        )
        self._edges, self.token_of_node = _build_trie(
            {id_to_bytes[i]: i for i in merged_ids}
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE``."""
        return self._ranks[left.astype(np.int64) * self.size + right]

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the next byte, or -1. Nodes 0-255 are single bytes."""
        return self._edges[nodes.astype(np.int64) << 8 | next_bytes]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` JSON file, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``.

    Raises ``ValueError`` for anything but plain byte-level BPE, to avoid encoding text differently
    from ``tokenizers``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    unicode_to_byte = _build_unicode_to_byte_map()
    id_to_bytes = {
        i: token.translate(unicode_to_byte).encode("latin-1")
        for token, i in ids.items()
    }
    special_tokens = {
        added["id"]: added["content"].encode() for added in config["added_tokens"]
    }
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    return Vocabulary(
        id_to_bytes | special_tokens,
        [(ids[a], ids[b]) for a, b in pairs],
        set(special_tokens),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, model_options))
        and not any(
            added[name] for added in config["added_tokens"] for name in token_options
        )
    )


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map U+0100 onward to the bytes with no visible Latin-1 character, as tokenizer files do."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


def _build_trie(tokens: Mapping[bytes, int]) -> tuple[IntMap, np.ndarray]:
    edges, terminal_nodes = {}, []
    for token_bytes in tokens:
        node = token_bytes[0]
        for byte in token_bytes[1:]:
            node = edges.setdefault(node << 8 | byte, 256 + len(edges))
        terminal_nodes.append(node)
    token_of_node = np.full(256 + len(edges), NO_TOKEN, np.int32)
    token_of_node[terminal_nodes] = list(tokens.values())
    return IntMap(edges, -1), token_of_node
