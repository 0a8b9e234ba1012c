"""Tests for license detection on notices and excerpts of public license texts."""

import pytest

from lapwright.llm import queries
from lapwright.llm.license_rules import RULES, SENTENCE_PATTERNS
from lapwright.llm.licenses import scan_licenses
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents_df, make_prose, with_conflicting_columns

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, to deal in the Software without restriction:\n\n"""
MIT_CONDITION = "The above copyright notice and this permission notice shall be\nincluded in all copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD_GRANT = """ * Copyright (c) 2001 Somebody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_ADVERTISING = " * 3. All advertising materials mentioning use of it must display the following acknowledgement: so.\n"
BSD_NO_ENDORSEMENT = " * 4. The name may not be used to endorse or promote products derived from this software.\n"
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify it under
# the terms of the GNU General Public License as published by the Free Software
# Foundation; either version 2 of the License, or (at your option) any later version."""

CASES = {
    MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NO_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_NO_ENDORSEMENT: ["BSD-4-Clause"],
    GPL_HEADER: ["GPL-2.0-or-later"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee.": [
        "ISC"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0. Ask us.": [
        "MPL-2.0"
    ],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Licence.": [
        "CC-BY-NC-SA-3.0"
    ],
    "LICENCED UNDER CC BY 4.0": ["CC-BY-4.0"],
    "This work is in the public domain.": ["Public-Domain"],
    f"{make_prose(0, 30_000)}\nno stop here\nReleased under the MIT License.": ["MIT"],
    "Released under the MIT License. Parts are licensed under GPLv3. License: MIT": [
        "MIT",
        "GPL-3.0-only",
    ],
    "© Somebody. All Rights Reserved.": ["All-Rights-Reserved"],
    MIT_CONDITION + MIT_GRANT: [],
    MIT_GRANT + make_prose(1) + "\n" + MIT_CONDITION: [],
    "We discussed the MIT License and the Apache License, Version 2.0.": [],
    "This is not licensed under the GPL version 3. It isn't released under the MIT License.": [],
}


def test_rules_require_sentence_order_and_proximity(spark):
    rows = scan_licenses(make_documents_df(spark, list(enumerate(CASES)))).collect()
    assert [row.licenses for row in rows] == list(CASES.values())
    assert [(row.license, row.license_category) for row in rows[-6:-1]] == [
        ("GPL-3.0-only", "copyleft"),
        ("All-Rights-Reserved", "proprietary"),
        (None, "unknown"),
        (None, "unknown"),
        (None, "none"),
    ]
    matched_patterns = {name for row in rows for name in row.license_sentences}
    assert {name for name in SENTENCE_PATTERNS if ":" not in name} <= matched_patterns


def test_detects_every_named_license_by_spdx_identifier(spark):
    spdx_ids = [rule.license for rule in RULES if "notice:" in rule.sentences]
    docs = make_documents_df(
        spark,
        [
            (i, f"// SPDX-License-Identifier: {spdx_id}\nint x;")
            for i, spdx_id in enumerate(spdx_ids)
        ],
    )
    assert [row.licenses for row in scan_licenses(docs).collect()] == [
        [spdx_id] for spdx_id in spdx_ids
    ]


def test_license_findings_match_sample_documents_with_notices(
    spark, sample_dir, sample_docs
):
    licensed_df = queries.license_findings(spark, sample_dir).filter(
        "license IS NOT NULL"
    )
    assert (
        collect_sorted(licensed_df, "doc_id")
        == collect_sorted(
            sample_docs.filter("text RLIKE '(?i)licen|rights res'"), "doc_id"
        )
        != []
    )


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_handles_edge_case_rows_and_empty_input(request, table):
    docs = with_conflicting_columns(request.getfixturevalue(table), "license")
    rows = collect_sorted(
        scan_licenses(docs),
        "licenses",
        "license",
        "license_category",
        "license_sentences",
    )
    assert rows == [([], None, "none", [])] * docs.count()
