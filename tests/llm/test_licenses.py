"""Test license detection on synthetic files containing public license text."""

from __future__ import annotations

from hireledger.llm import plans
from hireledger.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, stored, table

BSD_LICENSE = """/* Copyright (c) 2020 Example Ltd
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software must display
 *    the following acknowledgement:
"""
ENDORSEMENT_CLAUSE = """ * 4. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\r\nobtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""
CASES = [
    (BSD_LICENSE, ["BSD-2-Clause"], "permissive"),
    (BSD_LICENSE + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD_LICENSE + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (ENDORSEMENT_CLAUSE + BSD_LICENSE, ["BSD-2-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (GNU_NOTICE_TEMPLATE.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Affero ", 3), ["AGPL-3.0-or-later"], "copyleft"),
    ("Distributed under the GPLv2.", ["GPL-2.0-only"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nuse gpl;",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("Licence: CC BY-SA 4.0", ["CC-BY-SA-4.0"], "copyleft"),
    (
        "Available under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 licence.",
        ["CC-BY-NC-ND-4.0"],
        "restricted",
    ),
    (
        "Released under the MIT License. Parts are licensed under the LGPL. " * 2,
        ["MIT", "LGPL"],
        "copyleft",
    ),
    ("© 2021 Example Ltd. ALL RIGHTS RESERVED", ["all-rights-reserved"], "proprietary"),
    ("This file is not licensed under the MIT License.", [], "none"),
    ("The Apache License 2.0 is popular. She renewed her driving licence.", [], "none"),
    (
        f"{generate_text(1, 200_000)}. Released under the MIT License. {'-' * 100_000}",
        ["MIT"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "all-rights-reserved",
}


def test_identifies_licenses_from_sentence_sequences(spark):
    actual = (
        scan_licenses(table(spark, enumerate(text for text, _, _ in CASES)))
        .orderBy("doc_id")
        .collect()
    )

    assert [row[1:3] for row in actual] == [case[1:] for case in CASES]
    assert actual[0].sentence_ids == [
        "COPYRIGHT",
        "RIGHTS_RESERVED",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]


def test_detected_licenses_match_corpus_notices(spark, corpus):
    expected = {
        row["doc_id"]: [
            license_id
            for notice, license_id in NOTICES.items()
            if notice in row["text"]
        ]
        for row in stored(corpus)
    }

    assert {
        row.doc_id: row.licenses
        for row in plans.document_licenses(spark, str(corpus)).collect()
    } == expected


def test_handles_duplicate_rows_and_empty_input(spark):
    rows = [(None, "Released under the MIT License.")] * 2

    assert [row[:2] for row in scan_licenses(table(spark, rows)).collect()] == [
        (None, ["MIT"])
    ] * 2
    assert scan_licenses(table(spark, [])).count() == 0


def test_matches_known_phrases_regardless_of_line_wrapping(spark):
    verbs = "Licensed Released Distributed Available Published Provided".split()
    sentence_ids_by_phrase = {
        **{
            f"{verb} under the GPLv3.": ["GPL", "GPL-3.0"]
            for verb in [*verbs, "Use it"]
        },
        "This dataset is provided under CC BY-NC 4.0.": ["CC-BY-NC", "CC-BY-NC-4.0"],
        "Subject to the terms of the MPL.": ["MPL"],
        "Governed by the EPL.": ["EPL"],
        "All advertising materials mentioning features or use of this software must display it.": [
            "BSD_ADVERTISING"
        ],
        "Not to endorse or promote products derived from this software without specific prior written consent.": [
            "BSD_ENDORSEMENT"
        ],
        "Placed in the public domain.": ["DEDICATION"],
        "You should have received a copy of the GPL.": ["COPY_RECEIVED"],
        'Provided "as is".': ["NO_WARRANTY"],
        'On an "AS IS" basis.': ["NO_WARRANTY"],
        "(C) 2020 Example Ltd": ["COPYRIGHT"],
        "She provided tea and put it under the table.": [],
    }
    cases = [
        (text.replace(" ", separator), ids)
        for text, ids in sentence_ids_by_phrase.items()
        for separator in (" ", "\n", "\r\n# ", " \t")
    ]

    actual = (
        scan_licenses(table(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.sentence_ids for row in actual] == [ids for _, ids in cases]
    assert actual[1][1:3] == (["GPL-3.0-only"], "copyleft")
