"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are Java regular expressions over normalised sentences: lower-cased, using the spelling "license",
with alphanumeric tokens (including inner dots, as in 2.0) separated by single spaces. The wording comes
from the public licence texts and their standard notices. Results are SPDX identifiers where one exists.
"""

from __future__ import annotations

# A normalised sentence containing any of these is a legal sentence, even if no pattern matches it.
KEYWORDS = (
    "licens",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "misrepresent",
    "acknowledg",
    "released under",
    "distributed under",
    "available under",
    "published under",
)
# These also occur in ordinary sentences, so they count only if a pattern matches the sentence.
# Every alternative in CLAUSES and GRANT_PHRASE must contain a hint or a keyword.
HINTS = (
    "provided",
    "it under",
    "subject to the terms of",
    "governed by",
    "advertising materials",
    "endorse or promote",
    "received a copy",
    "as is basis",
)

# Sentences from full licence texts and notices. The first matching pattern determines the identifier.
CLAUSES = {
    "DENIAL": r"(?:not|never|no longer|n t)(?: be| been)? (?:licensed|released|distributed|available|published) under",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "BOOST_GRANT": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "ISC_GRANT": r"permission to use copy modify and(?: or)? distribute this software for any purpose .{0,60}provided",
    "ZERO_GRANT": r"permission to use copy modify and or distribute this software for any purpose",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": r"to endorse or promote products derived from this software without specific prior written",
    "UNLICENSE_GRANT": r"this is free and unencumbered software released into the public domain",
    "DEDICATION": r"(?:released|dedicated|placed) (?:in|into|to) the public domain|this \w+ is in the public domain",
    "COPY_RECEIVED": r"you should have received a copy of the",
    "NO_WARRANTY": r"provided .{0,80}as is|without any warranty|on an as is basis",
    "NO_LIABILITY": r"in no event (?:shall|will) .{0,80} liable",
    "RIGHTS_RESERVED": r"all rights reserved",
}

# A sentence grants a licence if one of these phrases is followed by a licence name. It may grant several.
GRANT_PHRASE = (
    r"(?:licensed|released|distributed|available|published|provided|it) under|subject to the terms of"
    r"|governed by|spdx license identifier|(?<=^ )license"
)

_GNU_NAMES = {
    "AGPL": ("(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": (
        "(?<!lesser |library |affero )(?:general public license|gpl)",
        ("2.0", "3.0"),
    ),
    "GFDL": ("(?:free documentation license|gfdl)", ("1.2", "1.3")),
}
_OTHER_NAMES = {
    "Apache": ("apache", ("1.1", "2.0")),
    "MPL": ("(?:mozilla public|mpl)", ("1.1", "2.0")),
    "EPL": ("(?:eclipse public|epl)", ("1.0", "2.0")),
}
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_NAMES = {
    "-".join(["CC-BY", *terms]): (
        " ".join(["(?:cc by|creative commons attribution)", *map(_CC_TERMS.get, terms)])
        + f"(?! (?:{'|'.join(_CC_TERMS.values())}) )",
        ("3.0", "4.0"),
    )
    for terms in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
}
_VERSIONED = _GNU_NAMES | _OTHER_NAMES | _CC_NAMES
_BEFORE_VERSION = (
    r"(?: software)?(?: license)?(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
    r" ?(?:version |v ?)?"
)


def _version_pattern(version: str) -> str:
    return (
        version.replace(".0", r"(?:[.]0)?")
        if version.endswith(".0")
        else version.replace(".", "[.]")
    )


# Licence names to match within a granting sentence. Each version is listed after its licence family.
GRANTS = {
    "MIT": "(?:mit|expat)(?= license| or | and | $)",
    "ISC": "isc",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSL-1.0": "boost software license",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons zero)",
    **{
        identifier: pattern
        for family, (name_pattern, versions) in _VERSIONED.items()
        for identifier, pattern in [
            (family, rf"{name_pattern}(?:v?[0-9.]+)?"),
            *(
                (
                    f"{family}-{version}",
                    name_pattern + _BEFORE_VERSION + _version_pattern(version),
                )
                for version in versions
            ),
        ]
    },
    "OR_LATER": "(?:any later version|or later)",
}
COPYRIGHT_LINE = r"(?<=^ )(?:copyright|c)(?: c)? [0-9]{4}"

# (licence, sequence of sentence identifiers). At each position, the first matching rule consumes its sentences.
RULES = (
    ("BSD-4-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT"),
    ("BSD-3-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"),
    ("BSD-2-Clause", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    ("BSD-1-Clause", "BSD_GRANT BSD_SOURCE NO_WARRANTY"),
    ("MIT", "MIT_GRANT MIT_NOTICE"),
    ("MIT-0", "MIT_GRANT NO_WARRANTY"),
    ("MIT", "MIT_GRANT"),
    ("BSL-1.0", "BOOST_GRANT"),
    ("ISC", "ISC_GRANT"),
    ("0BSD", "ZERO_GRANT NO_WARRANTY"),
    ("Zlib", "ZLIB_GRANT ZLIB_ORIGIN"),
    ("Unlicense", "UNLICENSE_GRANT"),
    *(
        (f"{family}-{version}{suffix}", f"{family} {family}-{version}{clause}")
        for family, (_, versions) in _VERSIONED.items()
        for version in versions
        for suffix, clause in (
            [("-or-later", " OR_LATER"), ("-only", "")]
            if family in _GNU_NAMES
            else [("", "")]
        )
    ),
    *((name, name) for name in GRANTS if name != "OR_LATER"),
    ("public-domain", "DEDICATION"),
    ("all-rights-reserved", "RIGHTS_RESERVED"),
)

# Licence name patterns for each category, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": "^all-rights-reserved$",
    "restricted": "-NC|-ND",
    "copyleft": "GPL|GFDL|MPL|EPL|-SA",
    "permissive": ".",
}
