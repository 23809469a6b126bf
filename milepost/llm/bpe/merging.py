"""Vectorized BPE encoding: tokenize greedily, verify, and fall back to exact merging on failure.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is the encoding of
its own bytes. A cheap greedy result can therefore be verified pairwise, without replaying merges.

Words are ranges in a single byte array. Tokens are stored in ``token_at``, which has one entry per
byte: the token that starts at that offset, or ``NO_TOKEN``.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from milepost.llm.batches import concat_ranges
from milepost.llm.bpe.vocabulary import NO_MERGE, NO_TOKEN, Vocabulary
from milepost.llm.bpe.words import flatten_bytes

# The vectorized path takes one pass per token of the longest word, so longer words use a heap.
MAX_BATCHED_WORD_BYTES = 256


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each word as a list of token IDs."""
    data, offsets = flatten_bytes(words)
    starts, ends = offsets[:-1], offsets[1:]
    token_at = np.full(len(data), NO_TOKEN, np.int32)

    is_regular = np.ones(len(words), bool)
    for token_bytes, token in vocabulary.specials.items():
        if (word_idx := words.index(token_bytes).as_py()) >= 0:
            token_at[starts[word_idx]], is_regular[word_idx] = token, False
    is_batched = is_regular & (ends - starts <= MAX_BATCHED_WORD_BYTES)
    tokenize_greedily(data, starts[is_batched], ends[is_batched], token_at, vocabulary)
    needs_fallback = flag_incompatible_words(token_at, offsets, vocabulary)
    merge_exactly(
        data, starts[needs_fallback], ends[needs_fallback], token_at, vocabulary
    )
    for start, end in zip(
        starts[is_regular & ~is_batched], ends[is_regular & ~is_batched]
    ):
        token_at[start:end] = _merge_long_word(data[start:end], vocabulary)

    has_token = token_at != NO_TOKEN
    token_offsets = np.append(0, np.cumsum(has_token))
    return pa.ListArray.from_arrays(
        token_offsets[offsets].astype(np.int32), token_at[has_token]
    )


def tokenize_greedily(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    token_at: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Tokenize each word left to right by longest match, updating ``token_at`` in place."""
    while len(starts):
        token_at[starts] = tokens = _match_longest_tokens(
            data, starts, ends, vocabulary
        )
        starts = starts + vocabulary.lengths[tokens]
        active = np.flatnonzero(starts < ends)
        starts, ends = starts[active], ends[active]


def flag_incompatible_words(
    token_at: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a mask of the words that contain an incompatible pair of adjacent tokens."""
    positions = np.flatnonzero(token_at != NO_TOKEN)
    tokens = token_at[positions]
    word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[positions]
    pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
    mask = np.zeros(len(offsets) - 1, bool)
    mask[
        word_idx[
            pair_idx[
                ~are_compatible(tokens[pair_idx], tokens[pair_idx + 1], vocabulary)
            ]
        ]
    ] = True
    return mask


def are_compatible(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a mask of the token pairs whose concatenated bytes encode to the same two tokens.

    The tokens' merges are undone in reverse rank order. A pair is incompatible if, at any step, the
    two subtokens at the boundary would have merged before the merge that was just undone.
    """
    compatible = np.ones(len(left), bool)
    pair_idx = np.arange(len(left))
    rank_limit = np.full(len(left), NO_MERGE)
    while len(pair_idx):
        has_boundary_merge = vocabulary.rank(left, right) < rank_limit
        compatible[pair_idx[has_boundary_merge]] = False
        left_rank = vocabulary.rank_of_token[left]
        right_rank = vocabulary.rank_of_token[right]
        left_is_later = left_rank > right_rank
        # Equal-rank merges apply left to right, so the boundary wins a tie with the right token.
        rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
        left = np.where(left_is_later, vocabulary.right_half[left], left)
        right = np.where(left_is_later, right, vocabulary.left_half[right])
        active = np.flatnonzero(~has_boundary_merge & (right != NO_TOKEN))
        pair_idx = pair_idx[active]
        left = left[active]
        right = right[active]
        rank_limit = rank_limit[active]
    return compatible


def merge_exactly(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    token_at: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Run exact BPE on all words at once: from bytes, repeatedly merge each lowest-rank pair."""
    lengths = ends - starts
    positions = concat_ranges(starts, lengths)
    token_at[positions] = tokens = vocabulary.token_of_byte[data[positions]]
    ranks = vocabulary.rank(tokens, np.roll(tokens, -1)).astype(np.int64)
    while len(lengths):
        last_idx = np.cumsum(lengths) - 1
        ranks[last_idx] = NO_MERGE
        best_pairs = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ranks)), last_idx - lengths + 1
        )
        can_merge = best_pairs >> 32 != NO_MERGE
        merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
        token_at[positions[merge_idx]] = merged = vocabulary.token_of_rank[
            ranks[merge_idx]
        ]
        ranks[merge_idx] = vocabulary.rank(
            merged, token_at[positions.take(merge_idx + 2, mode="wrap")]
        )
        ranks[merge_idx - 1] = vocabulary.rank(
            token_at[positions[merge_idx - 1]], merged
        )
        token_at[positions[merge_idx + 1]] = NO_TOKEN

        is_active = np.repeat(can_merge, lengths)
        is_active[merge_idx + 1] = False
        active = np.flatnonzero(is_active)
        positions = positions[active]
        ranks = ranks[active]
        lengths = lengths[can_merge] - 1


def find_unreachable_tokens(vocabulary: Vocabulary) -> np.ndarray:
    """Return the tokens that BPE never produces, even when encoding their own bytes."""
    data, offsets = flatten_bytes(vocabulary.spellings)
    tokens = vocabulary.token_of_rank
    token_at = np.full(len(data), NO_TOKEN, np.int32)
    merge_exactly(data, offsets[tokens], offsets[tokens + 1], token_at, vocabulary)
    return tokens[token_at[offsets[tokens]] != tokens]


def _match_longest_tokens(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    nodes = data[starts]
    longest = vocabulary.token_of_byte[nodes]
    word_idx = np.arange(len(starts))
    positions = starts + 1
    while len(word_idx):
        nodes = vocabulary.descend(nodes, data.take(positions, mode="clip"))
        active = np.flatnonzero((nodes >= 0) & (positions < ends))
        word_idx = word_idx[active]
        nodes = nodes[active]
        positions = positions[active]
        ends = ends[active]
        tokens = vocabulary.token_of_node[nodes]
        match_idx = np.flatnonzero(tokens != NO_TOKEN)
        longest[word_idx[match_idx]] = tokens[match_idx]
        positions += 1
    return longest


def _merge_long_word(word: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Encode one word using a min-heap of ranks, applying all merges of a rank in one pass."""
    length = len(word)
    token_at = vocabulary.token_of_byte[word]
    prev_pos = np.arange(-1, length)
    next_pos = np.arange(1, length + 1)
    heap: list[int] = []
    positions_by_rank: dict[int, list[int]] = {}

    def enqueue_pairs(positions: np.ndarray) -> None:
        positions = positions[(positions >= 0) & (next_pos[positions] < length)]
        ranks = vocabulary.rank(token_at[positions], token_at[next_pos[positions]])
        for rank, position in zip(ranks.tolist(), positions.tolist()):
            if rank not in positions_by_rank:
                heapq.heappush(heap, rank)
            positions_by_rank.setdefault(rank, []).append(position)

    enqueue_pairs(np.arange(length))
    while heap and (rank := heapq.heappop(heap)) != NO_MERGE:
        token = vocabulary.token_of_rank[rank]
        changed = []
        merge_pair = vocabulary.left_half[token], vocabulary.right_half[token]
        for left in sorted(set(positions_by_rank.pop(rank))):
            right = next_pos[left]
            if right < length and (token_at[left], token_at[right]) == merge_pair:
                token_at[left], token_at[right] = token, NO_TOKEN
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                changed += [prev_pos[left], left]
        enqueue_pairs(np.array(changed, np.int64))
    return token_at
