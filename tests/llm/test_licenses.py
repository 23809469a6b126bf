"""Tests for sentence-based license detection. Names and years in the notices are fictional."""

from __future__ import annotations

import textwrap

import pandas as pd
import pytest

from milepost.llm.licenses import scan_licenses
from milepost.llm.queries import document_licenses
from tests.llm.support import (
    has_native_plan,
    get_executed_plan,
    table,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

COPYRIGHT_HEADER = "Copyright (c) 2001 Jo Example. All rights reserved. "
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: "
)
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice. "
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software name us. "
)
ENDORSEMENT_CLAUSE = (
    "3. The name of the author may not be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this work. "
NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or (at your option) any later version."
)

CASES = {
    COPYRIGHT_HEADER
    + BSD
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_HEADER
    + BSD
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD + BINARY_CLAUSE + SOURCE_CLAUSE: ([], None),
    MIT + NOTICE_CLAUSE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT + "No licence is given for use on Sundays. " + NOTICE_CLAUSE: ([], None),
    textwrap.indent(textwrap.fill(GNU, 30), " * "): (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: GPL-2.0-only": (["GPL-2.0-only"], "copyleft"),
    "menu | home\nLICENCED UNDER THE GPLv3": (["GPL-3.0-only"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC-ND 4.0. Released under the MIT License. License: MIT": (
        ["CC-BY-NC-ND-4.0", "MIT"],
        "non-commercial",
    ),
    BSD
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ADVERTISING_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    COPYRIGHT_HEADER.replace("2001 ", "")
    + BSD
    + SOURCE_CLAUSE
    + BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    "SPDX-License-Identifier: (MIT AND GPL-3.0-only)": (
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT-0 OR GPL-2.0+": (
        ["MIT-0", "GPL-2.0-or-later"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT\nIt links with BSD or GPL code": (
        ["MIT"],
        "permissive",
    ),
    "  Apache License\n Version 2.0, January 2004\n\nTERMS": (
        ["Apache-2.0"],
        "permissive",
    ),
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    "MOZILLA PUBLIC LICENSE\n  Version 1.1\n\n1. Definitions.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "Apache License version 2.0 is popular. GNU General Public License version 3 too.": (
        [],
        None,
    ),
    f"{ISC}, provided that this notice appear in all copies. {WARRANTY_DISCLAIMER}": (
        ["ISC"],
        "permissive",
    ),
    f"{ISC}. {WARRANTY_DISCLAIMER}": (["0BSD"], "permissive"),
    "Photo: https://creativecommons.org/licenses/by-nd/2.5/": (
        ["CC-BY-ND-2.5"],
        "no-derivatives",
    ),
    "<https://creativecommons.org/publicdomain/zero/1.0/>": (
        ["CC0-1.0"],
        "public-domain",
    ),
    "Eclipse Public License - v 1.0\n\n1. DEFINITIONS": (["EPL-1.0"], "copyleft"),
    "SPDX-License-Identifier: PSF-2.0 AND BUSL-1.1": (
        ["PSF-2.0", "BUSL-1.1"],
        "non-commercial",
    ),
    "The maps are available under the Open Database License.": (["ODbL"], "copyleft"),
    "Licensed under the EUPL v1.2 or later.": (["EUPL-1.2"], "copyleft"),
    "Released under the Artistic License 2.0.": (["Artistic-2.0"], "permissive"),
    "The dates in this novel are subject to artistic licence.": ([], None),
    "You may combine it with other software that is released under the GPL.": (
        [],
        None,
    ),
    "It was previously distributed under the GPL. License: MIT": (
        ["MIT"],
        "permissive",
    ),
    COPYRIGHT_HEADER
    + ISC.replace("software", "software and its documentation"): (
        ["HPND"],
        "permissive",
    ),
    COPYRIGHT_HEADER: (["All-Rights-Reserved"], "reserved"),
    "This is not licensed under the MIT License.": ([], None),
    "Taxis are licensed under the Mitchell Act. We studied at MIT.": ([], None),
    "word " * 500_000
    + "\n\n" * 9999
    + "Released under the ISC license": (["ISC"], "permissive"),
    "": ([], None),
    None: ([], None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    result = scan_licenses(with_clashing_columns(table(spark, enumerate(CASES))))
    return {row.doc_id: row for row in result.collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_strictest_terms(scanned, number):
    assert (scanned[number].licenses, scanned[number].terms) == list(CASES.values())[
        number
    ]


def test_added_clause_is_reported_as_unknown(scanned):
    assert scanned[5].sentence_ids == ["mit-grant", "unknown", "mit-notice"]
    assert scanned[5].n_unknown == 1


def test_returns_one_row_per_input_row(spark):
    rows = [(1, COPYRIGHT_HEADER), (1, COPYRIGHT_HEADER), (None, COPYRIGHT_HEADER)]
    result = scan_licenses(table(spark, rows)).select("doc_id", "terms")
    assert_rows(result, [(doc_id, "reserved") for doc_id, _ in rows])
    assert_rows(scan_licenses(table(spark, [])), [])


def test_corpus_licenses_match_substring_search(spark, corpus):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0-only": "General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    result = document_licenses(spark, corpus)
    assert has_native_plan(result) and "Exchange" not in get_executed_plan(result)
    joined = pd.read_parquet(f"{corpus}/documents.parquet").merge(
        result.toPandas(), "left"
    )
    for text, licenses in zip(joined.text, joined.licenses):
        assert set(licenses) == {
            name for name, phrase in phrases.items() if phrase in text
        }
