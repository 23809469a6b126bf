"""Parse chat transcripts into turns with a hidden Markov model, and render them as ChatML.

Each line's hidden state is the speaker's role and whether the line starts or continues a turn. The
observations are its speaker marker, if any, and its layout. Viterbi decoding resolves ambiguities
that a regex cannot: whether "Note:" or a quoted "User:" starts a turn, and which role "Alice" has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    format_string,
    regexp_replace,
    transform,
)

from milepost.llm.batches import map_slices, split_batches
from milepost.llm.texts import sanitise_text
from milepost.sources.scratch import materialize

ROLES = ("user", "assistant", "system", "tool")

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

# An optional timestamp, then a name as in "Name:", "### Name:", "**Name:**", "[Name]", "<|Name|>"
# or "<|im_start|>Name". A full-width colon does not require a trailing space.
_MARKER = re.compile(
    r"(?P<time>\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    r"(?P<open>(?P<chatml><\|im_start\|>)|#{1,4} |\*\*|\[|<\|?(?!im_end)|)"
    r"(?P<name>[^\W\d_][\w.-]{0,23}(?: \w{1,16})?)"
    r"(?P<close>(?(chatml)$|(?::\*\*|\*\*:|\]:?|\|?>|[:：])))(?: |$|(?<=：))"
)
_START, _END = "<|im_start|>", "<|im_end|>"
_CODE_FENCE = "```"

# Transitions are counted as a pseudo-feature whose value is the previous state.
_AFTER = "after"

# Pseudocount added to every allowed transition.
_SMOOTHING = 0.1

# Weight of the state-independent distribution in each emission. This bounds the evidence from one
# line, so that correlated layout features cannot outweigh the markers.
_INTERPOLATION_WEIGHTS = {
    "marker": 1e-9,
    "speaker": 1e-3,
    "before": 0.1,
    "shape": 0.1,
    "length": 0.1,
}


class Line(NamedTuple):
    """A transcript line with its marker length and observed ``(feature, value)`` pairs."""

    text: str
    marker_length: int
    features: list[tuple[str, str]]


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2r`` starts a turn of role ``r``; ``2r + 1`` continues it.

    The last row of ``transitions`` is the initial state distribution. In ``emissions``, the value
    ``None`` is the fallback for a feature's out-of-vocabulary values, such as personal names.
    """

    roles: Sequence[str]
    transitions: np.ndarray
    emissions: dict[tuple[str, str | None], np.ndarray]

    def best_states(self, lines: Sequence[Line]) -> list[int]:
        """Return the most likely state sequence for the lines, using the Viterbi algorithm."""
        path_scores = self.transitions[-1:]
        backpointers = []
        for line in lines:
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + sum(
                map(self._emission, line.features)
            )
            path_scores = best_scores[:, None] + self.transitions[:-1]
        states = [best_scores.argmax()] if lines else []
        for prev_states in backpointers[:0:-1]:
            states.append(prev_states[states[-1]])
        return states[::-1]

    def _emission(self, observation: tuple[str, str]) -> np.ndarray | int:
        return self.emissions.get(
            observation, self.emissions.get((observation[0], None), 0)
        )


def fit_transcript_model(
    labelled: DataFrame,
    roles: Sequence[str] = ROLES,
    min_count: int = 3,
    max_values: int = 10_000,
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in each labelled ``transcript``.

    ``openings`` holds the labels: a struct of zero-based ``line`` and ``role`` for each turn. Null
    column values and turns whose role is null or not in ``roles`` are ignored; rows are not
    deduplicated. The ``max_values`` most frequent values that occur at least ``min_count`` times
    get their own probabilities, and the rest share an out-of-vocabulary probability. With no
    training data, the model parses a transcript as a single turn.
    """
    states = range(2 * len(roles))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts = Counter(
                event
                for row in batch.to_pylist()
                for event in _extract_training_events(roles, **row)
            )
            if counts:
                columns = [*zip(*counts), list(counts.values())]
                yield pa.record_batch(columns, ["feature", "value", "state", "n"])

    events = labelled.select(
        sanitise_text("transcript").alias("transcript"), "openings"
    ).mapInArrow(
        count_partition, "feature string, value string, state bigint, n bigint"
    )
    events = materialize(events, "events")
    state_counts = array(
        *(F.sum(col("n") * (col("state") == s).cast("int")) for s in states)
    )
    is_transition = col("feature") == _AFTER
    totals = {
        name: np.array(n)
        for name, n in events.groupBy("feature").agg(state_counts).collect()
    }
    top_values = (
        events.groupBy("feature", "value")
        .agg(state_counts.alias("counts"), F.sum("n").alias("n"))
        .filter(is_transition | (col("n") >= min_count))
        .orderBy(~is_transition, desc("n"), "feature", "value")
        .take(len(states) + 1 + max_values)
    )
    return _estimate_model(
        roles, {(r.feature, r.value): np.array(r.counts) for r in top_values}, totals
    )


def parse_transcript(transcript: Column | str, model: TranscriptModel) -> Column:
    """Parse a full transcript into an array of turns, each a struct of ``role`` and ``text``.

    Only turn start and end markers and the blank lines around each turn are stripped. A null or
    blank transcript has no turns, and the first line starts a turn even without a marker. Ties
    between roles go to the one listed first. Each row is parsed independently regardless of length,
    so duplicate rows, extra columns and empty tables need no special handling.
    """

    def parse(content: str) -> list[tuple[str, str]]:
        lines = _read_lines(content.strip("\r\n"))
        turns = []
        for line, state in zip(lines, model.best_states(lines)):
            role_index, is_continuation = divmod(state, 2)
            if is_continuation:
                turns[-1][1].append(line.text)
            else:
                turns.append(
                    (model.roles[role_index], [line.text[line.marker_length :]])
                )
        return [(role, "\n".join(texts).strip("\n")) for role, texts in turns]

    def parse_batch(transcripts: pa.Array) -> pa.Array:
        return pa.array(
            [parse(content) for content in transcripts.to_pylist()], _TURNS_TYPE
        )

    return map_slices(sanitise_text(transcript), parse_batch, _TURNS_TYPE)


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping control tokens in the text by inserting a space."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(?=im_(?:start|end)\|>)", "< |")
        return format_string(f"{_START}%s\n%s{_END}\n", turn["role"], text)

    return array_join(transform(turns, render_turn), "")


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add the parsed ``turns`` and the canonical ``chat`` for each ``transcript``.

    Existing columns with those names are overwritten. All other columns and all rows are preserved.
    """
    parsed = transcripts.withColumn("turns", parse_transcript("transcript", model))
    return parsed.withColumn("chat", render_chat("turns"))


def _read_lines(transcript: str) -> list[Line]:
    raw_lines = (
        transcript.replace("\r\n", "\n").split("\n") if transcript.strip() else []
    )
    if transcript.startswith(_START):
        raw_lines = [text.removesuffix(_END) for text in raw_lines]
    lines = []
    first_style = None
    fenced_lines = _find_fenced_lines(raw_lines)
    prev_shape = "start"
    for line_index, text in enumerate(raw_lines):
        shape = _classify_line_shape(text)
        features = [("shape", shape), ("length", str(len(text).bit_length()))]
        if marker := None if line_index in fenced_lines else _MARKER.match(text):
            style = bool(marker["time"]), marker["open"], marker["close"]
            first_style = first_style or style
            features += [
                ("marker", "usual" if style == first_style else "unusual"),
                ("speaker", marker["name"].lower()),
                ("before", prev_shape),
            ]
        else:
            features.append(("marker", "none"))
        lines.append(Line(text, marker.end() if marker else 0, features))
        prev_shape = shape
    return lines


def _find_fenced_lines(raw_lines: Sequence[str]) -> set[int]:
    """Return the indices of lines inside fenced code blocks.

    Only a fence with no other text closes a block, and unclosed blocks are ignored.
    """
    fenced_lines, fence_start = set(), None
    for line_index, text in enumerate(raw_lines):
        if text.count(_CODE_FENCE) != 1:
            continue
        marker = _MARKER.match(text)
        if fence_start is not None and not text.strip("` \t"):
            fenced_lines.update(range(fence_start + 1, line_index))
            fence_start = None
        elif text.startswith(_CODE_FENCE, marker.end() if marker else 0):
            fence_start = line_index
    return fenced_lines


def _classify_line_shape(line: str) -> str:
    last_char = line.rstrip()[-1:]
    return last_char if last_char in ".?!:" else "other"


def _extract_training_events(
    roles: Sequence[str], transcript: str, openings: list[dict | None] | None
) -> Iterator[tuple[str, str, int]]:
    turn_starts = {
        opening["line"]: opening["role"] for opening in openings or [] if opening
    }
    role, prev_state = None, 2 * len(roles)
    for line_index, line in enumerate(_read_lines(transcript)):
        role = turn_starts.get(line_index, role)
        state = (
            2 * roles.index(role) + (line_index not in turn_starts)
            if role in roles
            else None
        )
        if state is not None:
            yield from ((feature, value, state) for feature, value in line.features)
            if prev_state is not None:
                yield _AFTER, str(prev_state), state
        prev_state = state


def _estimate_model(
    roles: Sequence[str], counts: dict[tuple, np.ndarray], totals: dict[str, np.ndarray]
) -> TranscriptModel:
    states = np.arange(2 * len(roles))
    sources = np.arange(len(states) + 1)
    transition_counts = np.array(
        [counts.pop((_AFTER, str(source)), 0 * states) for source in sources]
    )
    # Only the same role can continue a turn, and a role unseen in training cannot start one.
    is_continuation = (states % 2 == 1) & (sources[:, None] // 2 == states // 2)
    allowed = is_continuation | ((states % 2 == 0) & transition_counts.any(axis=0))
    allowed[-1, 0] |= not allowed[-1].any()
    transition_counts = (transition_counts + _SMOOTHING) * allowed
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    transitions = np.log(
        transition_probs, out=np.full(transition_probs.shape, -np.inf), where=allowed
    )

    emissions = {}
    for feature in totals.keys() - {_AFTER}:
        value_counts = {key: n for key, n in counts.items() if key[0] == feature}
        value_counts[feature, None] = totals[feature] - sum(value_counts.values())
        emission_probs = _smoothed_emissions(
            np.array(list(value_counts.values())), _INTERPOLATION_WEIGHTS[feature]
        )
        emissions |= zip(value_counts, np.log(emission_probs))
    return TranscriptModel(roles, transitions, emissions)


def _smoothed_emissions(counts: np.ndarray, pooled_weight: float) -> np.ndarray:
    """Interpolate emissions with the pooled distribution so that unseen values favour no state."""
    pooled = counts.sum(axis=1, keepdims=True) + 1
    pooled = pooled / pooled.sum()
    per_state = np.where(
        counts.any(axis=0), counts / np.maximum(counts.sum(axis=0), 1), pooled
    )
    return (1 - pooled_weight) * per_state + pooled_weight * pooled
