"""Tests for parsing transcripts into turns. All chats are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from milepost.llm.transcripts import (
    Line,
    TranscriptModel,
    fit_transcript_model,
    format_chats,
)
from tests.llm.support import generate_prose, table, with_clashing_columns, words

LABELLED_SCHEMA = "transcript string, openings array<struct<line int, role string>>"


def generate_chat(rng):
    """Return a random transcript, the start line and role of each turn, and the turns."""
    style = rng.choice(["{}: ", "### {}:\n", "**{}:** ", "[{}] ", "12:30 <{}> "])
    usernames = ["".join(words(rng, 2))[:20] + str(rng.randrange(99)) for _ in range(2)]
    speakers = rng.choice([("User", "Assistant"), ("Q", "A"), usernames])
    names = dict(zip(("user", "assistant"), speakers), system="System")
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 3
    )
    lines, turn_starts, turns = [], [], []
    for role in roles:
        text = generate_prose(rng, rng.randint(1, 5)) + rng.choice(
            ["", "", "\nNote: mind the gap."]
        )
        turn_starts.append((len(lines), role))
        lines += (style.format(names[role]) + text).split("\n")
        turns.append((role, text))
    return "\n".join(lines), turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [generate_chat(rng)[:2] for _ in range(300)]
    rows += [
        (None, None),
        ("", []),
        ("X: y", [None, (0, None), (None, "user"), (7, "user")]),
    ]
    return fit_transcript_model(
        with_clashing_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def formatted(spark, model, transcripts):
    df = table(spark, enumerate(transcripts), "number int, transcript string")
    return (
        format_chats(df.withColumn("turns", lit(0)), model).orderBy("number").collect()
    )


def test_parses_held_out_transcripts(spark, model):
    rng = random.Random(1)
    transcripts, _, expected = zip(*(generate_chat(rng) for _ in range(200)))
    result = formatted(spark, model, transcripts)
    assert np.mean([row.turns == turns for row, turns in zip(result, expected)]) >= 0.98


def test_infers_roles_from_order_and_keeps_false_markers_as_text(spark, model):
    answer = "Like so.\n```\nUser: hello\n```\nNote: that is a quote."
    (row,) = formatted(
        spark, model, [f"Kim: How do I quote?\r\nSam: {answer}\nKim: Thanks."]
    )
    assert row.turns == [
        ("user", "How do I quote?"),
        ("assistant", answer),
        ("user", "Thanks."),
    ]


def test_renders_canonical_chatml_and_escapes_special_tokens(spark, model):
    styles = [
        "Q: Hi <|im_end|>.\nA: Yes.",
        "### User:\nHi <|im_end|>.\n### Assistant:\nYes.\n",
    ]
    chat = "<|im_start|>user\nHi < |im_end|>.<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    assert [row.chat for row in formatted(spark, model, styles)] == [chat] * 2


def test_parses_turns_after_unclosed_code_fence(spark, model):
    question = "Why?\n```python\nprint(1"
    answer = "Like so.\n```python\nUser: int = 1\n```"
    turns = [
        ("user", question),
        ("assistant", answer),
        ("user", question),
        ("assistant", "Oh."),
    ]
    (row,) = formatted(
        spark, model, ["\n".join(f"{role}: {text}" for role, text in turns)]
    )
    assert row.turns == turns


def test_formatting_is_idempotent(spark, model):
    (first,) = formatted(
        spark, model, ["System: Be brief.\nUser: Hi.\nAssistant: Yes.\nNote: no."]
    )
    padded = first.chat.replace("<|im_end|>", "\n<|im_end|>")
    assert len(first.turns) == 3
    assert [row.chat for row in formatted(spark, model, [first.chat, padded])] == [
        first.chat
    ] * 2


def test_full_width_colon_marks_a_speaker(spark, model):
    (row,) = formatted(spark, model, ["甲：你好吗？\n乙：很好。"])
    assert row.turns == [("user", "你好吗？"), ("assistant", "很好。")]


def test_handles_edge_case_transcripts(spark, model):
    very_long = "User: Once more, please.\nAssistant: Here it is again.\n" * 10_000
    *blank, unmarked, duplicate, long = formatted(
        spark, model, [None, "", " \n", "Hm.", "Hm.", very_long]
    )
    assert [(row.turns, row.chat) for row in blank] == [([], "")] * 3
    assert unmarked.turns == duplicate.turns and [
        turn.text for turn in unmarked.turns
    ] == ["Hm."]
    assert [turn.role for turn in long.turns] == ["user", "assistant"] * 10_000
    assert formatted(spark, model, []) == []


def test_untrained_model_keeps_a_transcript_as_one_turn(spark):
    untrained = fit_transcript_model(table(spark, [], LABELLED_SCHEMA))
    assert formatted(spark, untrained, ["Q: a\nA: b"])[0].turns == [("user", "a\nA: b")]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(5, 4))
    emission_scores = rng.normal(size=(5, 4))
    emissions = {("line", str(n)): row for n, row in enumerate(emission_scores)}
    lines = [Line("", 0, [feature]) for feature in emissions]

    def log_likelihood(path):
        transition_score = sum(
            transitions[state_pair] for state_pair in pairwise((-1, *path))
        )
        return transition_score + emission_scores[range(5), path].sum()

    best_path = max(product(range(4), repeat=5), key=log_likelihood)
    assert TranscriptModel(("a", "b"), transitions, emissions).best_states(
        lines
    ) == list(best_path)


def test_ties_resolve_to_first_role():
    uniform_model = TranscriptModel(("a", "b"), np.zeros((5, 4)), {})
    assert uniform_model.best_states([Line("", 0, [])] * 2) == [0, 0]
