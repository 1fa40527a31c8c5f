"""Test transcript parsing. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import product
from statistics import mean

import numpy as np

from hireledger.llm.chat import TranscriptModel, format_chats, train_transcript_model
from tests.llm.support import generate_text, table

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
CHAT_TEMPLATES = [
    ({"system": "System: ", "user": "User: ", "assistant": "AI: "}, "\n"),
    (
        {
            "system": "### System\n",
            "user": "### Instruction:\n",
            "assistant": "### Response:\n",
        },
        "\n\n",
    ),
    (
        {
            "system": "[10:00] System: ",
            "user": "[10:01] Noor: ",
            "assistant": "[10:02] Help Desk: ",
        },
        "\n",
    ),
    ({"user": "", "assistant": ""}, "\n\n"),
]


def generate_conversation(
    seed: int,
) -> tuple[str, list[tuple[int, str]], list[tuple[str, str]]]:
    """Generate a transcript with its turn starts and turns. Some turns contain lines that resemble role markers."""
    rng = random.Random(seed)
    markers, separator = rng.choice(CHAT_TEMPLATES)
    roles = ["system"] * ("system" in markers and rng.random() < 0.3) + [
        "user",
        "assistant",
    ] * rng.randint(2, 4)
    marker_like_lines = {
        rng.randrange(len(roles)): ["Note: keep this line"],
        rng.randrange(len(roles)): ["<b> is bold"],
    }
    transcript, turn_starts, turns = "", [], []
    for index, role in enumerate(roles):
        text = "\n".join(
            [generate_text(rng.random(), 9) + "." for _ in range(rng.randint(1, 3))]
            + marker_like_lines.get(index, [])
        )
        turn_starts.append((transcript.count("\n"), role))
        turns.append((role, text))
        transcript += markers[role] + text + separator
    return transcript, turn_starts, turns


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    model = TranscriptModel(np.log(rng.random((7, 6))), np.log(rng.random((6, 9))))
    features = rng.integers(0, 9, (5, 3))

    def log_likelihood(path: tuple[int, ...]) -> float:
        steps = zip((6, *path), path, features)
        return sum(
            model.transitions[prev_state, state]
            + model.emissions[state, observed].sum()
            for prev_state, state, observed in steps
        )

    assert tuple(model.likeliest_states(features)) == max(
        product(range(6), repeat=5), key=log_likelihood
    )


def test_recovers_turns_from_held_out_transcripts(spark):
    malformed_rows = [
        (None, None),
        ("", [None]),
        ("x", [(0, "narrator"), (None, None)]),
    ]
    labelled_rows = [generate_conversation(seed)[:2] for seed in range(300)]
    model = train_transcript_model(
        spark.createDataFrame(labelled_rows + malformed_rows, LABELLED_SCHEMA)
    )
    held_out = {seed: generate_conversation(seed) for seed in range(1000, 1200)}
    transcripts = [(seed, conversation[0]) for seed, conversation in held_out.items()]

    result_df = format_chats(table(spark, transcripts, "conv_id transcript"), model)

    assert (
        mean(
            list(map(tuple, row.turns)) == held_out[row.conv_id][2]
            for row in result_df.collect()
        )
        >= 0.97
    )


def test_untrained_model_formats_plain_edge_case_and_long_transcripts(spark):
    model = train_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    plain = "User: Hi\r\nthere\r\n\r\nAssistant: Say <|im_start|> now.\r\n"
    rows = [
        (1, plain),
        (1, plain),
        (2, None),
        (3, " \n"),
        (4, "User: a?\nAssistant: b.\n" * 5000),
        (None, "Hello"),
    ]

    actual = (
        format_chats(table(spark, rows, "conv_id transcript"), model)
        .orderBy("conv_id")
        .collect()
    )

    canonical = "<|im_start|>user\nHi\nthere<|im_end|>\n<|im_start|>assistant\nSay <| im_start|> now.<|im_end|>\n"
    assert [row.n_turns for row in actual] == [1, 2, 2, 0, 0, 10_000]
    assert [row.text for row in actual[:5]] == [
        "<|im_start|>user\nHello<|im_end|>\n",
        canonical,
        canonical,
        "",
        "",
    ]
    assert (
        format_chats(table(spark, [(1, canonical)], "conv_id transcript"), model)
        .first()
        .text
        == canonical
    )
    assert format_chats(table(spark, [], "conv_id transcript"), model).count() == 0
