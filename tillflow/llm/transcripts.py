"""Parse plain-text chat transcripts into role-tagged turns with a hidden Markov model, and render them as ChatML.

Each line has a hidden state: the speaker's role, and whether the line starts or continues a turn. The observations are
features of the line, chiefly its speaker marker. Viterbi decoding combines these with the transition probabilities, so
it can infer roles from bare names, detect turns with no marker, and ignore markers that are only quoted.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    transform,
)

from tillflow.llm.arrays import counts_to_offsets
from tillflow.llm.rows import map_texts, sanitize_utf8

ROLES = ("system", "user", "assistant")
TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# Common speaker labels for each role.
ROLE_WORDS = {
    "system": ("system", "sys", "developer", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "you",
        "me",
        "q",
        "question",
        "instruction",
        "prompt",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "model",
        "agent",
        "a",
        "answer",
        "response",
    ),
}
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24})?)"
_TIMESTAMP_PATTERN = r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?(?: ?[AaPp][Mm])?[\])]? )?"
# Marker formats: a heading, bold text, square or angle brackets, and a plain name with a colon.
_MARKER_PATTERNS = (
    rf"#{{1,4}} {_SPEAKER_PATTERN}(?::|$)",
    rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_PATTERN}\]:?",
    rf"<{_SPEAKER_PATTERN}>",
    rf"{_SPEAKER_PATTERN}[:：]",
)
_MARKER_REGEX = re.compile(
    rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_PATTERNS)})(?: |$|(?<=：))"
)
_ROLE_INDEX_BY_WORD = {
    word: ROLES.index(role) for role, words in ROLE_WORDS.items() for word in words
}

# A line's marker kind is either a role index or one of these values.
_FIRST_NAME, _SECOND_NAME, _STRAY, _UNMARKED, _BLANK = range(3, 8)
# Cardinality of each feature: marker kind, preceding spacing, line length, and final punctuation.
_FEATURE_SIZES = (8, 4, 6, 3)
_FEATURE_OFFSETS = counts_to_offsets(np.array(_FEATURE_SIZES))
# States 0 to 2 start a turn for each role and 3 to 5 continue it. Transitions have an extra row for the initial state.
_NUM_STATES = 2 * len(ROLES)


@dataclass(frozen=True, eq=False)
class TranscriptModel:
    """Transition and emission log-probabilities of the hidden Markov model."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, transitions: np.ndarray | int = 0, emissions: np.ndarray | int = 0
    ) -> "TranscriptModel":
        """Build a model from observed counts plus prior pseudocounts. The prior alone gives a usable parser."""
        prior_transitions, prior_emissions = _prior_counts()
        transitions = np.where(
            prior_transitions > 0, prior_transitions + transitions, 0
        )
        features = np.split(prior_emissions + emissions, _FEATURE_OFFSETS[1:-1], axis=1)
        with np.errstate(divide="ignore"):
            transitions, *features = [
                np.log(t / t.sum(axis=1, keepdims=True))
                for t in (transitions, *features)
            ]
        return cls(transitions, np.hstack(features))

    def parse(self, transcripts: pa.Array) -> pa.Array:
        """Parse each transcript into a list of turns."""
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(
            [self._turns(transcript) for transcript in transcripts.to_pylist()],
            pa.list_(turn_type),
        )

    def best_path(self, symbols: np.ndarray) -> list[int]:
        """Return the most likely state sequence for the observed line features, using the Viterbi algorithm."""
        emission_scores = self.emissions.T[symbols].sum(axis=1)
        scores = self.transitions[_NUM_STATES] + emission_scores[0]
        backpointers = np.zeros(emission_scores.shape, np.int8)
        for line_idx in range(1, len(emission_scores)):
            path_scores = scores[:, None] + self.transitions[:_NUM_STATES]
            backpointers[line_idx], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[line_idx],
            )
        path = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1].tolist():
            path.append(prev_states[path[-1]])
        return path[::-1]

    def _turns(self, transcript: str) -> list[dict]:
        lines = _TranscriptLines(transcript)
        if not lines.texts:
            return []
        turns = []
        for state, text, marker_end in zip(
            self.best_path(lines.symbols), lines.texts, lines.marker_ends
        ):
            if state < len(ROLES):
                turns.append((ROLES[state], [text[marker_end:]]))
            else:
                turns[-1][1].append(text)
        return [
            {"role": role, "text": "\n".join(texts).lstrip("\n").rstrip()}
            for role, texts in turns
        ]


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit a model on all ``(transcript, openings)`` rows; ``openings`` lists the ``(line, role)`` of each turn start.

    Line numbers are zero-based. Each task counts transitions and emissions, and only the totals are collected. A
    transcript is skipped if it has an unknown role or its first non-blank line does not start a turn.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transitions, emissions = (np.zeros_like(table) for table in _prior_counts())
        for transcript, turn_starts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            lines = _TranscriptLines(transcript.as_py())
            if states := lines.states(
                {
                    start["line"]: start["role"]
                    for start in turn_starts.as_py() or ()
                    if start
                }
            ):
                np.add.at(transitions, ([_NUM_STATES, *states[:-1]], states), 1)
                np.add.at(emissions, (np.array(states)[:, None], lines.symbols), 1)
        counts = np.concatenate([transitions.ravel(), emissions.ravel()])
        yield pa.record_batch({"cell": np.arange(len(counts)), "times": counts})

    examples = labelled.select(
        sanitize_utf8("transcript").alias("transcript"), "openings"
    )
    totals = dict(
        examples.mapInArrow(count_partition, "cell long, times double")
        .groupBy("cell")
        .sum("times")
        .collect()
    )
    emissions_offset = (_NUM_STATES + 1) * _NUM_STATES
    counts = np.array(
        [
            totals.get(cell, 0.0)
            for cell in range(emissions_offset + _NUM_STATES * _FEATURE_OFFSETS[-1])
        ]
    )
    return TranscriptModel.from_counts(
        counts[:emissions_offset].reshape(-1, _NUM_STATES),
        counts[emissions_offset:].reshape(_NUM_STATES, -1),
    )


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Parse the ``transcript`` column and add its ``turns`` and canonical ``chat`` text.

    Every non-blank line is assigned to one turn; markers and the blank lines around turns are removed. A null or blank
    transcript has no turns and an empty chat, and one without markers starts with a user turn. Each row is parsed
    independently, in time linear in its length. Existing ``turns`` or ``chat`` columns are overwritten.
    """
    parse = (model or TranscriptModel.from_counts()).parse
    return transcripts.withColumn(
        "turns", map_texts(parse, "transcript", TURNS_SCHEMA)
    ).withColumn("chat", render_chatml("turns"))


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML. Both delimiters are sanitised within the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(
            coalesce(turn["text"], lit("")), r"<\|(im_start|im_end)\|>", "<$1>"
        )
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), text, lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


class _TranscriptLines:
    """A transcript's lines, excluding leading blank ones, with their feature values and marker end offsets."""

    def __init__(self, transcript: str):
        texts = re.split(r"\r?\n", transcript.rstrip())
        self.skipped = next(
            (line_idx for line_idx, text in enumerate(texts) if text.strip()),
            len(texts),
        )
        self.texts = texts[self.skipped :]
        markers = list(self._markers())
        kinds = self._marker_kinds(markers)
        self.marker_ends = [
            marker.end() if kind < _STRAY else 0 for marker, kind in zip(markers, kinds)
        ]

        # A preceding blank line is a strong signal only if the transcript separates its turns with blank lines.
        after_blank = [True] + [kind == _BLANK for kind in kinds[:-1]]
        marker_after_blank = [
            blank for blank, kind in zip(after_blank[1:], kinds[1:]) if kind < _STRAY
        ]
        is_blank_separated = after_blank[0] = 2 * sum(marker_after_blank) >= len(
            marker_after_blank
        )
        features = [
            (
                kind,
                2 * is_blank_separated + blank,
                min(len(text).bit_length() // 2, 5),
                self._ending(text),
            )
            for text, kind, blank in zip(self.texts, kinds, after_blank)
        ]
        self.symbols = (
            np.array(features, np.int64).reshape(-1, len(_FEATURE_SIZES))
            + _FEATURE_OFFSETS[:-1]
        )

    def states(self, turn_starts: dict[int, str]) -> list[int]:
        """Return each line's state given the role at each turn start, or an empty list if the labels are invalid."""
        if self.skipped not in turn_starts or not set(turn_starts.values()) <= set(
            ROLES
        ):
            return []
        states = []
        for line_idx in range(self.skipped, self.skipped + len(self.texts)):
            role = turn_starts.get(line_idx)
            states.append(
                ROLES.index(role) if role else states[-1] % len(ROLES) + len(ROLES)
            )
        return states

    def _markers(self) -> Iterator[re.Match | None]:
        """Match the speaker marker on each line. Lines inside fenced code blocks have none."""
        fences = [
            line_idx
            for line_idx, text in enumerate(self.texts)
            if text.count("```") % 2
        ]
        code_lines = {
            line_idx
            for start, stop in zip(fences[::2], fences[1::2])
            for line_idx in range(start + 1, stop + 1)
        }
        return (
            None if line_idx in code_lines else _MARKER_REGEX.match(text)
            for line_idx, text in enumerate(self.texts)
        )

    def _marker_kinds(self, markers: list[re.Match | None]) -> list[int]:
        """Classify each line's marker, separating real speakers in the dominant marker format from false positives."""
        labels = [
            marker and (marker.lastindex, marker[marker.lastindex].lower())
            for marker in markers
        ]
        label_counts = Counter(filter(None, labels))
        format_scores = Counter()
        for (marker_format, name), count in label_counts.items():
            format_scores[marker_format] += count * (
                4 if name in _ROLE_INDEX_BY_WORD else min(count, 2)
            )
        dominant_format = max(format_scores, key=format_scores.get, default=None)
        speakers = {}
        for label in (
            label
            for label, _ in label_counts.most_common()
            if label[0] == dominant_format and label[1] in _ROLE_INDEX_BY_WORD
        ):
            speakers.setdefault(_ROLE_INDEX_BY_WORD[label[1]], label)
        unassigned_kinds = [
            kind
            for kind, role in ((_FIRST_NAME, 1), (_SECOND_NAME, 2))
            if role not in speakers
        ]
        names = [
            label
            for label, _ in label_counts.most_common()
            if label[0] == dominant_format and label[1] not in _ROLE_INDEX_BY_WORD
        ]
        speakers.update(
            zip(
                unassigned_kinds,
                sorted(names[: len(unassigned_kinds)], key=labels.index),
            )
        )
        kind_by_label = {label: kind for kind, label in speakers.items()} | {
            None: _UNMARKED
        }
        return [
            kind_by_label.get(label, _STRAY) if text.strip() else _BLANK
            for label, text in zip(labels, self.texts)
        ]

    @staticmethod
    def _ending(text: str) -> int:
        text = text.rstrip()
        return (
            1
            if text.endswith(("?", "？"))
            else 2 if text.endswith((".", "!", "。")) else 0
        )


def _prior_counts() -> tuple[np.ndarray, np.ndarray]:
    """Return pseudocounts for a typical chat. Zero forbids a transition: a line can only continue the current turn."""
    turn_transitions = np.array([[0.1, 8, 1], [0.1, 0.5, 9], [0.1, 9, 0.5]])
    line_transitions = np.hstack([turn_transitions, 10 * np.eye(len(ROLES))])
    transitions = np.vstack([line_transitions, line_transitions, [2, 7, 1, 0, 0, 0]])

    markers = np.array(
        [
            [20, 1e-3, 1e-3, 1e-3, 1e-3, 0.05, 1, 1e-6],
            [1e-3, 14, 1e-3, 5, 0.1, 0.05, 1, 1e-6],
            [1e-3, 1e-3, 14, 0.1, 5, 0.05, 1, 1e-6],
            *[[0.01, 0.01, 0.01, 0.01, 0.01, 1, 15, 4]] * len(ROLES),
        ]
    )
    spacing = np.repeat([[9.5, 0.5, 0.2, 9.8], [9, 1, 9.8, 0.4]], len(ROLES), axis=0)
    endings = np.tile([[6, 1, 13], [6, 7, 7], [6, 2, 12]], (2, 1))
    return transitions, np.hstack(
        [markers, spacing, np.full((_NUM_STATES, _FEATURE_SIZES[2]), 3.0), endings]
    )
