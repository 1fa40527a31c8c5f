"""Tests for repeated-passage removal against a brute-force reference implementation."""

from __future__ import annotations

from hashlib import sha256

from pyspark import TaskContext

from hireledger.llm import plans
from hireledger.llm.repeats import drop_repeated_passages, remove_repeats
from hireledger.scaling.joins import BROADCAST_LIMIT_CONF
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    brute_force_repeated_spans,
    stored,
    table,
)


def collect_spans(df) -> dict:
    return {row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in df.collect()}


def test_corpus_removal_stats_match_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in stored(corpus)}
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force_repeated_spans(
            texts, 100
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]

    assert sorted(plans.repeat_removal_stats(spark, str(corpus)).collect()) == expected


def test_handles_window_boundaries_overlaps_and_edge_case_rows(spark):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 200_000)
    cases = [
        *(
            passage,
            f"A{passage[:99]}B",
            f"C{passage[:100]}D",
            passage[:100] + passage[300:400],
        ),
        *(
            passage[500:560],
            passage[560:620],
            "x" * 100,
            "y" * 101,
            "ab" * 700,
            "é" * 80,
            "\x00" * 300,
        ),
        *(
            long_text,
            long_text[700_000:705_000],
            replace_random_words(passage, 1, 5),
            passage,
        ),
    ]
    texts = dict(
        zip([2**62, *range(-9, 100)], [passage[200:900], *EDGE_CASE_TEXTS, *cases])
    )
    documents = table(spark, [*texts.items(), (-1, passage), (-1, ""), (None, passage)])

    assert collect_spans(remove_repeats(documents)) == brute_force_repeated_spans(
        texts, 100
    )
    assert remove_repeats(table(spark, [])).count() == 0


def test_removes_shared_line_with_zero_memory_budget_and_broadcast_disabled(
    spark, configure
):
    configure(BROADCAST_LIMIT_CONF, 0)
    texts = {
        seed: f"{generate_text(seed, 8)} {generate_text(1000, 5)} {generate_text(seed % 50, 9)}"
        for seed in range(300)
    }

    result = remove_repeats(
        table(spark, texts.items()), window=40, memory_bytes=0, smallest_crowd=5
    )

    assert collect_spans(result) == brute_force_repeated_spans(texts, 40)


def test_task_retries_do_not_change_result(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    texts = {
        seed: replace_random_words(generate_text(seed % 5, 100), seed, 1)
        for seed in range(30)
    }
    documents = table(spark, texts.items())

    result = remove_repeats(documents.mapInArrow(fail_first_attempt, documents.schema))

    assert collect_spans(result) == brute_force_repeated_spans(texts, 100)


def test_drop_repeated_passages_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(1, 40)
    # é and è share their first UTF-8 byte, so the repeated span ends mid-character in the second document.
    documents = table(
        spark,
        enumerate([f"{passage}é", f"before {passage}è after", passage, None, " "]),
    )

    result = drop_repeated_passages(documents)

    assert result.columns == documents.columns
    assert {row.doc_id: (row.text, row.edges) for row in result.collect()} == {
        0: (f"{passage}é", "clash"),
        1: ("before  after", "clash"),
        3: (None, "clash"),
        4: (" ", "clash"),
    }
