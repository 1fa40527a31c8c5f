"""Licence detection by sentence matching (German, Manabe and Inoue, "A Sentence-Matching Method for
Automatic License Identification of Source Code Files", 2010).

A text is split into normalised sentences, and those with a legal keyword are mapped to the
identifiers of known sentences. The sequence of identifiers is then matched against ordered rules.
This distinguishes licence variants by their clauses and avoids treating a mention as a grant.

The scan uses only built-in expressions and runs in a single pass, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from hireledger.functions.sql import string_literal
from hireledger.llm.license_rules import (
    CATEGORIES,
    CLAUSES,
    COPYRIGHT_LINE,
    GRANT_PHRASE,
    GRANTS,
    HINTS,
    KEYWORDS,
    RULES,
)

_COMMENT_MARKS = r"(?m)^[ \t]*+[#*/;%>!-]++"
_STANDALONE_NOTICE = r"(?im)^[ \t]*+((?:copyright\W{1,6}(?:c\W{1,3})?\d|©|spdx-license-identifier|licen[cs]e(?=:))):?(.*)$"
_SENTENCE_END = r"(?<=[.!?:])(?<!\b[vV]\.)\s++|\n[ \t\r]*+\n"
_SIGN_AND_YEAR = r"c(?<![a-z0-9]c)[^a-z0-9]++[0-9]{4}"
_NON_WORD = r"[^a-z0-9.]++|(?<![0-9])\.|\.(?![0-9])"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licenses`` in text order, their strictest ``category`` and ``sentence_ids`` for each row.

    ``sentence_ids`` records the evidence: the identifier of each legal sentence, or ``UNKNOWN``. "All rights
    reserved" is reported only if no licence is granted. Texts without a licence, including null and empty
    ones, get empty lists and the category ``none``. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    license_map = f"map({', '.join(f'{string_literal(ids)}, {string_literal(name)}' for name, ids in RULES)})"
    rules_pattern = string_literal(
        rf"(?<!\S)(?:{'|'.join(re.escape(ids) for _, ids in RULES)})(?!\S)"
    )
    known_ids = "array_join(array_remove(sentence_ids, 'UNKNOWN'), ' ')"
    matched_licenses = f"array_distinct(transform(regexp_extract_all({known_ids}, {rules_pattern}, 0), ids -> {license_map}[ids]))"
    category_expr = _case_when(
        (
            f"exists(licenses, name -> name RLIKE {string_literal(pattern)})",
            f"'{category}'",
        )
        for category, pattern in CATEGORIES.items()
    )
    return (
        documents.selectExpr("doc_id", f"{_sentence_ids('text')} AS sentence_ids")
        .selectExpr("*", f"{matched_licenses} AS matched")
        .selectExpr(
            "*",
            "if(size(matched) > 1, array_remove(matched, 'all-rights-reserved'), matched) AS licenses",
        )
        .selectExpr(
            "doc_id",
            "licenses",
            f"coalesce({category_expr}, 'none') AS category",
            "sentence_ids",
        )
    )


def _sentence_ids(text: str) -> str:
    uncommented = f"regexp_replace({text}, {string_literal(_COMMENT_MARKS)}, '')"
    with_notice_breaks = f"regexp_replace({uncommented}, {string_literal(_STANDALONE_NOTICE)}, '\\n\\n$1$2\\n\\n')"
    raw_sentences = f"split({with_notice_breaks}, {string_literal(_SENTENCE_END)})"
    sentences = f"transform({raw_sentences}, raw -> struct({_normalize_sentence('raw')} AS words, contains(raw, '©') AS has_sign))"
    is_legal = f"sentence.has_sign OR {_contains_any('sentence.words', KEYWORDS)}"
    has_hint = (
        f"{_contains_any('sentence.words', HINTS)} OR startswith(sentence.words, ' c ')"
    )
    candidates = f"filter({sentences}, sentence -> {is_legal} OR {has_hint})"
    identifiers = f"filter({_match_identifiers('sentence.words')}, found -> found != 'UNKNOWN' OR {is_legal})"
    return f"if({_may_have_candidates(text)}, flatten(transform({candidates}, sentence -> {identifiers})), array())"


def _may_have_candidates(text: str) -> str:
    """Build a cheap prefilter on the raw text. A phrase's words are matched separately to allow any separator."""
    phrases = (
        sorted(phrase.split(), key=len, reverse=True)
        for phrase in (*KEYWORDS, *HINTS, "licenc", "©")
    )
    has_phrase = " OR ".join(
        " AND ".join(f"contains(lowered, {string_literal(word)})" for word in words)
        for words in phrases
    )
    return f"exists(array(lower({text})), lowered -> {has_phrase} OR lowered RLIKE {string_literal(_SIGN_AND_YEAR)})"


def _contains_any(sentence: str, phrases: Iterable[str]) -> str:
    return " OR ".join(
        f"contains({sentence}, {string_literal(phrase)})" for phrase in phrases
    )


def _normalize_sentence(sentence: str) -> str:
    """Build SQL that normalises a sentence to lower-case words, separated and padded by single spaces."""
    respelled = f"replace(replace(lower({sentence}), 'licenc', 'licens'), '©', ' c ')"
    return f"regexp_replace(concat(' ', regexp_replace({respelled}, {string_literal(_NON_WORD)}, ' '), ' '), ' +', ' ')"


def _match_identifiers(sentence: str) -> str:
    def matches(pattern: str) -> str:
        return f"{sentence} RLIKE {string_literal(f' (?:{pattern}) ')}"

    grant_exprs = ", ".join(
        f"if({matches(f'(?:{GRANT_PHRASE})(?: .{{0,200}}?)? {name_pattern}')}, '{identifier}', NULL)"
        for identifier, name_pattern in GRANTS.items()
    )
    clause_id = _case_when(
        (matches(pattern), f"'{identifier}'") for identifier, pattern in CLAUSES.items()
    )
    fallback_ids = f"array(coalesce({clause_id}, if({matches(COPYRIGHT_LINE)}, 'COPYRIGHT', 'UNKNOWN')))"
    grant_ids = f"if({matches(GRANT_PHRASE)} AND NOT {matches(CLAUSES['DENIAL'])}, array_compact(array({grant_exprs})), array())"
    return f"transform(array({grant_ids}), names -> if(size(names) > 0, names, {fallback_ids}))[0]"


def _case_when(cases: Iterable[tuple[str, str]]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {value}' for condition, value in cases)} END"
