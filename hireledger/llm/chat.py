"""Parse raw chat transcripts into turns with roles and render them in a canonical format.

Speaker markers vary in style or may be missing, and ordinary text can look like a marker. Each
non-blank line is therefore treated as an observation in a hidden Markov model (HMM) whose states
encode the role and whether the line starts a turn. Viterbi decoding recovers the turns.

The model is trained from counts over labelled transcripts. Parsing is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_replace,
    size,
    transform,
)

from hireledger.llm.documents import text_or_empty
from hireledger.llm.tasks import arrow_function, map_texts

ROLES = ("system", "user", "assistant")

# Common speaker aliases for each role.
_ROLE_NAMES = (
    ("system", "sys", "developer"),
    (
        "user",
        "human",
        "customer",
        "client",
        "question",
        "q",
        "prompt",
        "instruction",
        "inst",
    ),
    ("assistant", "ai", "bot", "model", "gpt", "agent", "answer", "a", "response"),
)
_ROLE_BY_NAME = {name: role for role, names in enumerate(_ROLE_NAMES) for name in names}
_NAME = r"([^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20})?)"
_MARKER_STYLES = (
    rf"<\|im_start\|>{_NAME}\s*$",
    rf"<\|{_NAME}\|>",
    rf"<{_NAME}>",
    rf"\[{_NAME}\]:?",
    rf"#{{1,4}} {_NAME}(?::|\s*$)",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"{_NAME}:(?!\S)",
)
_MARKER = re.compile(
    rf"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:{'|'.join(_MARKER_STYLES)})[ \t]*"
)
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"

# Speaker categories in addition to the three roles.
_FIRST_NAME, _SECOND_NAME, _OTHER_NAME, _NO_MARKER, _NO_MARKERS_AT_ALL = range(3, 8)
# Cardinality of each feature: (speaker x marker style x preceding gap), length bucket, and final punctuation.
_FEATURE_SIZES = (8 * 2 * 4, 6, 3)
_FEATURE_STARTS = np.cumsum([0, *_FEATURE_SIZES])
# State 2 * role starts a turn, and 2 * role + 1 continues it.
_STATES = 2 * len(ROLES)
_SMOOTHING = 0.01


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition and emission log probabilities. The last transition row is the initial distribution."""

    transitions: np.ndarray
    emissions: np.ndarray

    def likeliest_states(self, features: np.ndarray) -> list[int]:
        """Return the Viterbi path, given one feature row per line. Ties resolve to the lowest state index."""
        emission_scores = self.emissions.T[features].sum(axis=1)
        scores = self.transitions[_STATES] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            candidate_scores = scores[:, None] + self.transitions[:_STATES]
            backpointers.append(candidate_scores.argmax(axis=0))
            scores = candidate_scores.max(axis=0) + line_scores
        path = [int(scores.argmax())]
        for prev_states in reversed(backpointers):
            path.append(int(prev_states[path[-1]]))
        return path[::-1]


def train_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Train the HMM on ``transcript`` and ``openings`` (each turn's zero-based start ``line`` and ``role``).

    Null transcripts, null openings and unknown roles are ignored. Counts are smoothed with a weak
    prior that favours explicit role markers, so a model trained on no rows still parses simple transcripts.
    """
    counts = np.zeros((_STATES + 1, _STATES + _FEATURE_STARTS[-1]))
    cell_counts = map_texts(
        labelled.selectExpr("string(transcript) AS text", "openings"),
        _count_transitions_and_emissions,
        "cell bigint, n bigint",
    )
    for cell, total in cell_counts.groupBy("cell").sum("n").collect():
        counts.flat[cell] = total

    states = np.arange(_STATES)
    transition_mask = (states % 2 == 0) | (
        np.arange(_STATES + 1)[:, None] // 2 == states // 2
    )
    transitions = (counts[:, :_STATES] + 1) * transition_mask
    emissions = counts[:_STATES, _STATES:] + _SMOOTHING
    emissions[:, : _FEATURE_SIZES[0]] += _speaker_priors() / 4
    totals = np.repeat(
        np.add.reduceat(emissions, _FEATURE_STARTS[:-1], axis=1), _FEATURE_SIZES, axis=1
    )
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            np.log(transitions / transitions.sum(axis=1, keepdims=True)),
            np.log(emissions / totals),
        )


def parse_turns(transcript: Column | str, model: TranscriptModel) -> Column:
    """Parse a transcript into (``role``, ``text``) turns, stripping markers and surrounding whitespace.

    A null or blank transcript returns an empty array.
    """
    parse_udf = arrow_function(
        partial(_parse_all, model), "array<struct<role: string, text: string>>"
    )
    return parse_udf(text_or_empty(transcript))


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping its two control tokens in the text by inserting a space."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1|>")
        return concat(
            lit(_TURN_START), turn["role"], lit("\n"), text, lit(f"{_TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``transcript``, returning ``conv_id``, ``n_turns``, ``turns`` and the ChatML ``text``.

    A null or blank transcript produces no turns and empty text. Each input row produces one output
    row, including duplicates and rows with a null id. Other columns are ignored.
    """
    parsed = transcripts.select(
        "conv_id", parse_turns("transcript", model).alias("turns")
    )
    return parsed.select(
        "conv_id",
        size("turns").alias("n_turns"),
        "turns",
        render_chatml("turns").alias("text"),
    )


class _TranscriptFeatures(NamedTuple):
    """All lines of a transcript, plus the line number, marker length and features of each non-blank line."""

    lines: list[str]
    numbers: list[int]
    marker_ends: list[int]
    features: np.ndarray


def _extract_features(transcript: str) -> _TranscriptFeatures:
    lines = transcript.replace("\r\n", "\n").split("\n")
    line_nums = [line_num for line_num, line in enumerate(lines) if line.strip()]
    markers = [_MARKER.match(lines[line_num]) for line_num in line_nums]
    style = next((marker.lastindex for marker in markers if marker), None)
    follows_blank = np.diff(line_nums, prepend=line_nums[:1]) > 1
    features = []
    for i, (line_num, marker, speaker) in enumerate(
        zip(line_nums, markers, _assign_speakers(markers, style))
    ):
        gap = (
            0
            if i == 0
            else (
                1
                if follows_blank[i]
                else 2 if len(line_nums) <= line_nums[-1] - line_nums[0] else 3
            )
        )
        text = lines[line_num][marker.end() if marker else 0 :].rstrip()
        ending = 0 if text.endswith("?") else 1 if text.endswith((".", "!")) else 2
        matches_style = marker is not None and marker.lastindex == style
        features.append(
            (
                speaker * 8 + matches_style * 4 + gap,
                min((len(text).bit_length() + 1) // 2, 5),
                ending,
            )
        )
    ends = [marker.end() if marker else 0 for marker in markers]
    return _TranscriptFeatures(
        lines,
        line_nums,
        ends,
        np.array(features, int).reshape(-1, 3) + _FEATURE_STARTS[:-1],
    )


def _assign_speakers(markers: list[re.Match | None], style: int | None) -> list[int]:
    """Return the speaker category of each line.

    If no marker in ``style`` names the user or assistant role, the first unrecognized name and the
    most frequent remaining one get their own categories.
    """
    names = [marker and marker[marker.lastindex].lower() for marker in markers]
    name_counts = Counter(
        name
        for name, marker in zip(names, markers)
        if marker and marker.lastindex == style
    )
    unknown_names = [name for name in name_counts if name not in _ROLE_BY_NAME]
    speaker_by_name = dict(_ROLE_BY_NAME)
    if not any(_ROLE_BY_NAME.get(name) for name in name_counts):
        if not any(markers[:1]) and max(name_counts.values(), default=0) < 2:
            return [_NO_MARKERS_AT_ALL] * len(markers)
        ranked_names = unknown_names[:1] + sorted(
            unknown_names[1:], key=name_counts.get, reverse=True
        )
        speaker_by_name |= dict(zip(ranked_names, (_FIRST_NAME, _SECOND_NAME)))
    return [
        speaker_by_name.get(name, _OTHER_NAME) if name else _NO_MARKER for name in names
    ]


def _speaker_priors() -> np.ndarray:
    """Return the emission prior for the first feature, as a mask of the values expected in each state."""
    speaker, matches_style, gap = np.unravel_index(
        np.arange(_FEATURE_SIZES[0]), (8, 2, 4)
    )
    unmarked = speaker == _NO_MARKERS_AT_ALL
    continuation_mask = np.where(
        unmarked, gap > 1, (speaker >= _OTHER_NAME) | (matches_style == 0)
    )
    start_masks = [
        np.isin(speaker, speakers) & (matches_style == 1)
        | unmarked & (gap <= 1) & (len(speakers) > 1)
        for speakers in ([0], [1, _FIRST_NAME], [2, _SECOND_NAME])
    ]
    return np.array(
        [mask for start_mask in start_masks for mask in (start_mask, continuation_mask)]
    )


def _count_transitions_and_emissions(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count transitions and emissions, returning the non-zero cells of the flattened count matrix.

    The matrix has one row per state, and one column per next state and per feature value.
    """
    counts = np.zeros((_STATES + 1, _STATES + _FEATURE_STARTS[-1]), np.int64)
    for transcript, openings in zip(
        batch["text"].to_pylist(), batch["openings"].to_pylist()
    ):
        role_by_line = {
            turn["line"]: ROLES.index(turn["role"])
            for turn in openings or ()
            if turn and turn["role"] in ROLES
        }
        observations = _extract_features(transcript or "")
        prev_state = _STATES
        for line_num, features in zip(observations.numbers, observations.features):
            if line_num in role_by_line or prev_state != _STATES:
                state = (
                    2 * role_by_line[line_num]
                    if line_num in role_by_line
                    else prev_state | 1
                )
                counts[prev_state, state] += 1
                counts[state, _STATES + features] += 1
                prev_state = state
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _parse_all(model: TranscriptModel, transcripts: pa.Array) -> pa.Array:
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(
        [_parse(model, transcript) for transcript in transcripts.to_pylist()],
        pa.list_(turn_type),
    )


def _parse(model: TranscriptModel, transcript: str) -> list[tuple[str, str]]:
    observations = _extract_features(transcript)
    states = (
        model.likeliest_states(observations.features) if observations.numbers else []
    )
    start_indices = [i for i, state in enumerate(states) if state % 2 == 0]
    end_lines = [
        *(observations.numbers[i] for i in start_indices[1:]),
        len(observations.lines),
    ]
    turns = []
    for i, end in zip(start_indices, end_lines):
        text = "\n".join(observations.lines[observations.numbers[i] : end])[
            observations.marker_ends[i] :
        ]
        turns.append(
            (ROLES[states[i] // 2], text.rstrip().removesuffix(_TURN_END).strip())
        )
    return turns
