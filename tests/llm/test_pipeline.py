"""Test that the corpus pipeline applies every stage and leaves clean documents unchanged."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    table,
)
from tests.llm.test_packing import expected_segments, sequence_lengths

COLUMNS = "doc_id text lang source"


def test_filters_deduplicates_and_packs_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 150 + 10 * doc_id) for doc_id in range(100)
    }
    unique_text = generate_text(200, 300)
    dirty_texts = {
        100: "too short",
        101: generate_text(
            1, 200, "zu qua xy vok jim pf krz bug wof cyp gm fj uv mok paz".split()
        ),
        102: clean_texts[3],
        103: replace_random_words(clean_texts[50], 1, 3),
        104: f"{unique_text}.{clean_texts[7][:400]}",
    }
    rows = [
        (doc_id, text, None if doc_id == 101 else "en", None)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    table(spark, rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))

    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert {row[:4]: row.ids for row in segments} == expected_segments(
        clean_texts | {104: f"{unique_text}."}, 2048
    )
    assert max(sequence_lengths(segments)) <= 2048


@pytest.mark.parametrize(
    ("number", "kept"),
    [
        (0, [None, 8, 8, 9]),
        (1, [None, 3, 4, 5, 6, 8, 8, 9]),
        (2, [*range(9)]),
        (3, [*range(9)]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, number, kept):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100), generate_text(1, 100)]),
        (8, generate_text(1, 100)),
        (None, generate_text(2, 100)),
    ]
    documents_df = table(
        spark, [(*row, "en", None) for row in rows], COLUMNS
    ).selectExpr("*", "-1L AS n_chars")

    result_df = corpus_pipeline.STAGES[number][1](spark, documents_df, "unused")

    assert result_df.dtypes == documents_df.dtypes
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == kept


def test_empty_input_produces_empty_output(spark, tmp_path):
    table(spark, [], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
