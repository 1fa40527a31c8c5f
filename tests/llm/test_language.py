"""Test language identification: Kneser-Ney smoothing against its formula, and accuracy on held-out texts."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log2
from statistics import mean

import pytest

from hireledger.llm import plans
from hireledger.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_models,
)
from hireledger.scaling.joins import BROADCAST_LIMIT_CONF
from tests.llm.support import generate_text, stored, table

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ri mo tu ne sa".split(),
    "bb": "sch ün ger ach ei tz".split(),
    "cc": "да не ко ли жу".split(),
}
LABELLED_DOCS = [
    (seed, generate_text(seed, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(80)
]


def kneser_ney_bits(training_texts: list[str], text: str) -> float:
    def extract_ngrams(document: str) -> list[str]:
        return [
            f"   {document} "[start : start + 4] for start in range(len(document) + 1)
        ]

    counts = {
        4: Counter(
            ngram for document in training_texts for ngram in extract_ngrams(document)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        context_counts = [
            count
            for candidate, count in counts[len(ngram)].items()
            if candidate[:-1] == ngram[:-1]
        ]
        lower_order_prob = probability(ngram[1:])
        return (
            (
                max(counts[len(ngram)][ngram] - 0.75, 0)
                + 0.75 * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return mean(-log2(probability(ngram)) for ngram in extract_ngrams(text))


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    training_texts = [generate_text(seed, 30) for seed in range(20)]
    texts = [generate_text(99, 20), "zzq thing", "a"]
    models = train_language_models(
        table(spark, [(0, text, "en") for text in training_texts], "doc_id text lang")
    )

    actual = (
        identify_languages(table(spark, enumerate([*texts, " ZZQ, 12 thing!"])), models)
        .orderBy("doc_id")
        .collect()
    )

    expected = [kneser_ney_bits(training_texts, text) for text in [*texts, "zzq thing"]]
    assert [row.cross_entropy for row in actual] == pytest.approx(expected, rel=1e-4)


def test_held_out_documents_are_identified_and_not_rejected(spark, corpus):
    true_labels = {row["doc_id"]: row["lang"] for row in stored(corpus)}

    rows = plans.predicted_languages(spark, str(corpus)).collect()

    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )
    assert mean(row.rejected for row in rows if row.held_out) <= 0.005
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("most_ngrams", [2_000_000, 400])
def test_rejects_unknown_languages_and_edge_case_rows(spark, most_ngrams):
    edge_case_rows = [
        (None, None, "aa"),
        (1, "kari", None),
        (1, "123", "dd"),
        (1, "", "aa"),
    ]
    models = train_language_models(
        table(spark, LABELLED_DOCS + edge_case_rows, "doc_id text lang"),
        most_ngrams=most_ngrams,
    )
    known_lang_texts = [
        generate_text(500, num_words, syllables)
        for syllables, num_words in zip(SYLLABLES.values(), (3, 60, 200_000))
    ]
    documents_df = table(
        spark,
        [
            *enumerate(
                [*known_lang_texts, generate_text(1, 60), None, "", "12 ?! \u0301"]
            ),
            (0, known_lang_texts[0]),
        ],
    )

    actual = identify_languages(documents_df, models).orderBy("doc_id").collect()

    assert (
        sum(
            len(ngram_table.hashes)
            for model in models
            for ngram_table in model.discounted
        )
        <= most_ngrams
    )
    assert [row.lang_pred for row in actual[:4] + actual[5:]] == [
        "aa",
        "aa",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert [row.rejected for row in actual] == [False] * 4 + [True] * 4
    assert [row.score for row in actual[5:]] == [0, 0, 0]
    assert sorted(filter_known_languages(documents_df, models).collect()) == sorted(
        documents_df.filter("doc_id < 3").collect()
    )


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    identical_models = train_language_models(
        table(spark, [(1, "kari", "zz"), (2, "kari", "yy")], "doc_id text lang")
    )
    untrained_models = train_language_models(table(spark, [], "doc_id text lang"))
    document_df = table(spark, [(None, "kari")])

    assert identify_languages(document_df, identical_models).first()[:3] == (
        None,
        "yy",
        0.5,
    )
    assert identify_languages(document_df, untrained_models).first()[:3] == (
        None,
        "und",
        0.0,
    )
    assert identify_languages(table(spark, []), identical_models).count() == 0


def test_non_broadcast_models_match_broadcast_results_and_keep_low_resource_languages(
    spark, configure
):
    low_resource_rows = [
        (0, "wyx qof", "dd"),
        (0, "wyx qof", "ee"),
        (0, "한국어 말하기", "ff"),
    ]
    labelled_df = table(spark, LABELLED_DOCS + low_resource_rows, "doc_id text lang")
    texts = [
        "wyx qof",
        "한국어 말하기",
        LABELLED_DOCS[0][1],
        LABELLED_DOCS[0][1],
        generate_text(500, 60, SYLLABLES["cc"]),
        None,
        "12",
    ]
    documents_df = table(spark, enumerate(texts))
    expected = (
        identify_languages(documents_df, train_language_models(labelled_df))
        .orderBy("doc_id")
        .collect()
    )
    configure(BROADCAST_LIMIT_CONF, 0)

    actual = (
        identify_languages(
            documents_df, train_language_models(labelled_df, most_ngrams=400)
        )
        .orderBy("doc_id")
        .collect()
    )

    assert [row.lang_pred for row in actual] == [
        "dd",
        "ff",
        "aa",
        "aa",
        "cc",
        "und",
        "und",
    ]
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]


def test_rejects_unknown_language_when_unlabelled_or_mislabelled(spark, corpus):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in stored(corpus)
        if row["n_chars"] > 500
    ]
    spanish_ids = [doc_id for doc_id, _, lang in rows if lang == "es"]
    label_overrides = dict.fromkeys(spanish_ids) | dict.fromkeys(spanish_ids[:5], "en")
    documents_df = table(
        spark,
        [
            (doc_id, text, label_overrides.get(doc_id, lang))
            for doc_id, text, lang in rows
        ],
        "doc_id text lang",
    )

    retained_ids = {
        row.doc_id
        for row in filter_known_languages(
            documents_df, train_language_models(documents_df)
        ).collect()
    }

    assert not retained_ids & set(spanish_ids[:5])
    assert mean(doc_id in retained_ids for doc_id in spanish_ids) <= 0.05
    assert (
        mean(doc_id in retained_ids for doc_id, _, lang in rows if lang != "es")
        >= 0.995
    )


def test_foreign_quotes_and_heavy_duplication_cause_no_false_rejections(spark):
    mixed_language_row = (
        0,
        f"{generate_text(600, 80, SYLLABLES['aa'])} {generate_text(601, 25, SYLLABLES['cc'])}",
        None,
    )
    rows = [*LABELLED_DOCS, *LABELLED_DOCS[:1] * 1000, mixed_language_row]
    documents_df = table(spark, rows, "doc_id text lang")

    assert filter_known_languages(
        documents_df, train_language_models(documents_df)
    ).count() == len(rows)
