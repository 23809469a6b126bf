"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions, matched against normalised sentences: lower case,
American spelling of "license", single spaces, and no punctuation except decimal points.
Rule patterns are regular expressions over sentence identifiers, each written as ``<identifier>``.
In both lists the earlier entry takes precedence when several match at the same position.
"""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)
PUBLIC, PERMISSIVE, COPYLEFT, NO_DERIVATIVES, NON_COMMERCIAL, RESERVED = TERMS


class Rule(NamedTuple):
    """A licence matching rule. ``license`` is an SPDX id if the notice is specific enough."""

    license: str
    terms: str
    pattern: str


class Rulebook(NamedTuple):
    """Detection rules. Sentences are prefiltered by ``keywords``, so each pattern needs one."""

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[Rule, ...]


# Substrings that mark a sentence as legal text.
_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "advertising",
    "commons",
    "domain",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

# Prefix of a licence grant, e.g. "released under the terms of the".
_LICENSED_UNDER = (
    "(?:(?<!not |no longer |previously |formerly )"
    "(?:licensed|released|distributed|available|published|provided|modify it) under"
    "|governed by|subject to|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_VERSION = "(?:version |v ?)?"

# A trailing date distinguishes the title of a full licence text from a passing mention.
_DATE_SUFFIX = r" (?:\d\d? )?[a-z]{3,9} \d{4}"

# GNU licences: identifier, name and versions.
_GNU = (
    ("AGPL", "affero general public license", ("3.0",)),
    ("LGPL", "(?:lesser|library) general public license", ("2.1", "2.0", "3.0")),
    ("GPL", "general public license", ("1.0", "2.0", "3.0")),
    ("GFDL", "free documentation license", ("1.2", "1.3")),
)

# Other versioned licences: identifier, name, terms and versions.
_VERSIONED = (
    ("AFL", "academic free license", PERMISSIVE, ("2.1", "3.0")),
    ("Artistic", "(?<!subject to )artistic license", PERMISSIVE, ("1.0", "2.0")),
    ("BUSL", "business source license", NON_COMMERCIAL, ("1.1",)),
    ("CDDL", "common development and distribution license", COPYLEFT, ("1.0", "1.1")),
    ("EPL", "eclipse public license", COPYLEFT, ("1.0", "2.0")),
    ("EUPL", "european union public license", COPYLEFT, ("1.1", "1.2")),
    ("MPL", "mozilla public license", COPYLEFT, ("1.1", "2.0")),
    ("ODbL", "(?:open data commons )?open database license", COPYLEFT, ("1.0",)),
    ("OFL", "(?:sil )?open font license", COPYLEFT, ("1.1",)),
    ("PSF", "python software foundation license", PERMISSIVE, ("2.0",)),
    ("SSPL", "server side public license", COPYLEFT, ("1.0",)),
)

# Creative Commons conditions with their full names, their combinations, and the versions.
_CC_CONDITIONS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CC_KINDS = {
    "BY-NC-ND": NON_COMMERCIAL,
    "BY-NC-SA": NON_COMMERCIAL,
    "BY-NC": NON_COMMERCIAL,
    "BY-ND": NO_DERIVATIVES,
    "BY-SA": COPYLEFT,
    "BY": PERMISSIVE,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Web pages often include only the licence URL.
_CC_SITE = "creativecommons org"


def _number(version: str) -> str:
    """Build a regex for a version number, treating a trailing ".0" as optional."""
    major, minor = version.split(".")
    return rf"{major}(?:\.0|(?!\.))" if minor == "0" else rf"{major}\.{minor}"


def _build_gnu_rules() -> list[Rule]:
    rules = []
    for family, name, versions in _GNU:
        short_name = family.lower()
        family_pattern = (
            f"{_LICENSED_UNDER}(?:gnu )?(?:{name}(?: {short_name})?|{short_name})"
        )
        publisher = "(?: as published by the free software foundation)?(?: either)? ?"
        for version in versions:
            versioned_pattern = (
                f"{family_pattern}{publisher}{_VERSION}{_number(version)}"
            )
            or_later = "(?: of the license)? or(?: at your option)?(?: any)? later"
            rules.append(
                Rule(
                    f"{family}-{version}-or-later",
                    COPYLEFT,
                    versioned_pattern + or_later,
                )
            )
            rules.append(Rule(f"{family}-{version}-only", COPYLEFT, versioned_pattern))
            title_pattern = f"^gnu {name} version {_number(version)}{_DATE_SUFFIX}"
            rules.append(Rule(f"{family}-{version}", COPYLEFT, title_pattern))
        rules.append(Rule(family, COPYLEFT, family_pattern))
    return rules


def _build_creative_commons_rules() -> list[Rule]:
    rules = []
    for kind, terms in _CC_KINDS.items():
        conditions = (
            f"(?:{part.lower()}|{_CC_CONDITIONS[part]})" for part in kind.split("-")
        )
        prefix = f"(?:{_LICENSED_UNDER}(?:cc|creative commons)|{_CC_SITE} licenses)"
        family_pattern = f"{prefix} {' '.join(conditions)}"
        for version in _CC_VERSIONS:
            versioned_pattern = (
                f"{family_pattern}(?: license)? {_VERSION}{_number(version)}"
            )
            rules.append(Rule(f"CC-{kind}-{version}", terms, versioned_pattern))
        rules.append(Rule(f"CC-{kind}", terms, family_pattern))
    return rules


def _build_versioned_rules() -> list[Rule]:
    rules = []
    for family, name, terms, versions in _VERSIONED:
        short_name = family.lower()
        full_name = f"{name}(?: {short_name})?"
        for version in versions:
            version_suffix = f"{_VERSION}{_number(version)}"
            versioned_pattern = (
                f"{_LICENSED_UNDER}(?:{full_name}|{short_name}) ?{version_suffix}"
            )
            title_pattern = (
                f"^(?:the )?{full_name} {version_suffix}(?:{_DATE_SUFFIX})?$"
            )
            rules.append(
                Rule(
                    f"{family}-{version}", terms, f"{versioned_pattern}|{title_pattern}"
                )
            )
        rules.append(Rule(family, terms, _LICENSED_UNDER + name))
    return rules


_APACHE = f"apache (?:license )?{_VERSION}{_number('2.0')}"
_CC0 = f"{_LICENSED_UNDER}(?:creative commons (?:zero|cc0)|cc0)"
_USE_AND_COPY = "permission to use copy modify and(?: or)? distribute this software"

# Patterns for sentences that name a licence explicitly. The licence id is also the sentence id.
_GRANTS = (
    Rule(
        "Apache-2.0", PERMISSIVE, f"{_LICENSED_UNDER}{_APACHE}|^{_APACHE}{_DATE_SUFFIX}"
    ),
    Rule("MIT-0", PERMISSIVE, rf"{_LICENSED_UNDER}mit 0(?!\.)"),
    Rule("MIT", PERMISSIVE, f"{_LICENSED_UNDER}mit"),
    Rule("ISC", PERMISSIVE, f"{_LICENSED_UNDER}isc"),
    Rule("Zlib", PERMISSIVE, f"{_LICENSED_UNDER}zlib"),
    Rule(
        "0BSD", PERMISSIVE, f"{_LICENSED_UNDER}(?:0bsd|zero clause bsd|bsd zero clause)"
    ),
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_LICENSED_UNDER}(?:bsd 4 clause|(?:4 clause|original) bsd)",
    ),
    Rule(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_LICENSED_UNDER}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    ),
    Rule(
        "BSD-2-Clause",
        PERMISSIVE,
        f"{_LICENSED_UNDER}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    ),
    Rule("BSD", PERMISSIVE, f"{_LICENSED_UNDER}bsd"),
    Rule(
        "BSL-1.0", PERMISSIVE, rf"{_LICENSED_UNDER}(?:boost software license|bsl 1\.0)"
    ),
    Rule(
        "CC0-1.0", PUBLIC, rf"{_CC0}|^cc0 1\.0 universal|{_CC_SITE} publicdomain zero"
    ),
    Rule("Unlicense", PUBLIC, f"{_LICENSED_UNDER}unlicense"),
    *_build_versioned_rules(),
    *_build_gnu_rules(),
    *_build_creative_commons_rules(),
)

# Sentence patterns from licence texts and their standard headers.
_CLAUSES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice.{0,40} shall be included",
    "0bsd-grant": f"{_USE_AND_COPY} for any purpose with or without fee is hereby granted$",
    "isc-grant": f"{_USE_AND_COPY} for any",
    "hpnd-grant": f"{_USE_AND_COPY} and its (?:associated )?documentation for any purpose",
    "boost-grant": "permission is hereby granted free of charge to any person or organization",
    "boost-notice": "the copyright notices in the software and this entire statement",
    "artistic-intent": "the copyright holder maintains some semblance of artistic control",
    "artistic-title": "^the artistic license$",
    "other-work": "other (?:software|programs?|works?)(?: that is| that are)? [a-z]+ed under",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "to endorse or promote products derived from this software",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-see": "see the license for the specific language",
    "gnu-see": "see the gnu.{0,30} license for more details",
    "gnu-copy": "you should have received a copy of the gnu",
    "no-warranty": "(?:provided|distributed).{0,80} as is|without any warranty",
    "no-liability": "in no event (?:shall|will)",
    "unencumbered": "free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:is in|placed in|released into|dedicated to) the public domain",
    "quoted-notice": "notice of copyright.{0,250}? all rights reserved",
    "all-rights-reserved": "all rights reserved",
    "copyright": r"copyright(?: c| copyright)? \d{4}|copyright (?:c|copyright)|^copyright the",
}

# An open licence overrides "all rights reserved" in the copyright lines that precede it.
_HEADING = "(?:<copyright>(?:<all-rights-reserved>)?){0,50}"

_BSD = "<bsd-grant><bsd-source><bsd-binary>"

_OPEN_RULES = (
    Rule("BSD-4-Clause", PERMISSIVE, f"{_BSD}<bsd-advertising><bsd-endorsement>"),
    Rule("BSD-3-Clause", PERMISSIVE, f"{_BSD}<bsd-endorsement>"),
    Rule("BSD-2-Clause", PERMISSIVE, _BSD),
    Rule("MIT", PERMISSIVE, "<mit-grant><mit-notice>"),
    Rule("MIT-0", PERMISSIVE, "<mit-grant><no-warranty>"),
    Rule("ISC", PERMISSIVE, "<isc-grant><no-warranty>"),
    Rule("0BSD", PERMISSIVE, "<0bsd-grant><no-warranty>"),
    Rule("HPND", PERMISSIVE, "<hpnd-grant>"),
    Rule("BSL-1.0", PERMISSIVE, "<boost-grant><boost-notice>"),
    Rule("Artistic-1.0", PERMISSIVE, "<artistic-title><artistic-intent>"),
    Rule("Zlib", PERMISSIVE, "<no-warranty><zlib-grant>"),
    Rule("Unlicense", PUBLIC, "<unencumbered>"),
    Rule("Public-Domain", PUBLIC, "<public-domain>"),
    *(grant._replace(pattern=f"<{grant.license}>") for grant in _GRANTS),
)

COMMON_LICENSES = Rulebook(
    keywords=_KEYWORDS,
    sentences={grant.license: grant.pattern for grant in _GRANTS} | _CLAUSES,
    rules=(
        *(rule._replace(pattern=_HEADING + rule.pattern) for rule in _OPEN_RULES),
        Rule("All-Rights-Reserved", RESERVED, "<all-rights-reserved>"),
    ),
)
