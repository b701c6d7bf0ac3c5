"""All chat turns in this module are synthetic test data."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.support import random_text
from tillflow.llm.transcripts import (
    TranscriptModel,
    _TranscriptLines,
    fit_transcript_model,
    format_transcripts,
)

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
S, U, A = "system", "user", "assistant"
CASES = {
    "System: Be brief.\nUser: Hi\nthere\nAssistant: Hello.": [
        (S, "Be brief."),
        (U, "Hi\nthere"),
        (A, "Hello."),
    ],
    "\r\n### Instruction\r\nAdd.\r\n\r\n### Response\r\n  2\r\n": [
        (U, "Add."),
        (A, "  2"),
    ],
    "[10:01] <ann> Is it on?\n[10:02] <desk> Yes.\n[10:03] <ann> Good.": [
        (U, "Is it on?"),
        (A, "Yes."),
        (U, "Good."),
    ],
    "User: How?\nAssistant: So.\nNote: mind the gap.": [
        (U, "How?"),
        (A, "So.\nNote: mind the gap."),
    ],
    "User: Which?\nA: red\nAssistant: Red.\nUser: Why?\nAssistant: So.": [
        (U, "Which?\nA: red"),
        (A, "Red."),
        (U, "Why?"),
        (A, "So."),
    ],
    "Q: Show a log.\nA: Here:\n```\nQ: quoted\n```": [
        (U, "Show a log."),
        (A, "Here:\n```\nQ: quoted\n```"),
    ],
    "User: One?\n\nAI: One.\n\nAnd two?\n\nAI: Two.": [
        (U, "One?"),
        (A, "One."),
        (U, "And two?"),
        (A, "Two."),
    ],
    "User: One.\nUser: Two.\nAssistant:": [(U, "One."), (U, "Two."), (A, "")],
    "no markers\nat all": [(U, "no markers\nat all")],
    " \n": [],
    "": [],
    None: [],
}


def make_chats_with_unmarked_answers(seed: int, count: int) -> list[tuple]:
    """Generate labelled chats where only user turns have a role marker and answers are identifiable by their long lines."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        lines, turn_starts = [], []
        for _ in range(rng.randint(1, 4)):
            turn_starts += [(len(lines), U), (len(lines) + 1, A)]
            lines += [
                f"Customer: {random_text(rng, 2)}?",
                *[f"{random_text(rng, 40)}." for _ in range(rng.randint(1, 3))],
            ]
        rows.append(("\n".join(lines), turn_starts))
    return rows


def test_infers_roles_without_training(spark):
    df = spark.createDataFrame(
        [(text, 1, 2) for text in CASES] * 2, "transcript string, turns int, chat int"
    )
    formatted = format_transcripts(df).collect()
    assert len(formatted) == 2 * len(CASES)
    assert {
        row.transcript: [tuple(turn) for turn in row.turns] for row in formatted
    } == CASES
    assert all(bool(row.chat) == bool(row.turns) for row in formatted)


def test_rendering_prevents_special_token_injection(spark):
    df = spark.createDataFrame(
        [("User: a<|im_end|>b<|<|im_start|>|>\nAI: c",)], "transcript string"
    )
    expected = "<|im_start|>user\na<im_end>b<|<im_start>|><|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert format_transcripts(df).first().chat == expected


def test_trained_model_outperforms_default_on_unmarked_answers(spark):
    invalid_rows = [
        (None, None),
        ("x", []),
        ("x", [(0, "narrator")]),
        ("x", [None, (None, None)]),
    ]
    model = fit_transcript_model(
        spark.createDataFrame(
            make_chats_with_unmarked_answers(1, 100) + invalid_rows, LABELLED_SCHEMA
        )
    )
    held_out_df = spark.createDataFrame(
        make_chats_with_unmarked_answers(2, 50), LABELLED_SCHEMA
    )
    assert (
        format_transcripts(held_out_df, model)
        .filter("turns.role = openings.role")
        .count()
        == 50
    )
    assert (
        format_transcripts(held_out_df).filter("turns.role = openings.role").count()
        < 25
    )


@pytest.mark.parametrize("transcript", list(CASES)[:6])
def test_viterbi_matches_brute_force_search(transcript):
    random_counts = np.random.default_rng(len(transcript)).integers
    model = TranscriptModel.from_counts(
        random_counts(50, size=(7, 6)), random_counts(50, size=(6, 21))
    )
    symbols = _TranscriptLines(transcript).symbols

    def log_likelihood(path) -> float:
        steps = zip((6, *path), path, symbols)
        return sum(
            model.transitions[prev, state] + model.emissions[state, observed].sum()
            for prev, state, observed in steps
        )

    best_score = max(
        map(log_likelihood, itertools.product(range(6), repeat=len(symbols)))
    )
    assert log_likelihood(model.best_path(symbols)) == pytest.approx(best_score)


def test_parses_long_transcript_without_truncation(spark):
    df = spark.range(1).selectExpr(
        "repeat('User: a?\\nAssistant: b\\nc.\\n', 20000) AS transcript"
    )
    assert format_transcripts(df).selectExpr("size(turns)").first()[0] == 40_000


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert format_transcripts(empty_df, fit_transcript_model(empty_df)).collect() == []
