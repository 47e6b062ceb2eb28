"""Tests for license detection. The notices are synthetic and their copyright holders fictional."""

from rollcall.llm import jobs
from rollcall.llm.licenses import scan_licenses
from tests.helpers import count_rows, get_physical_plan, read_rows
from tests.llm.corpus import documents, generate_text

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice."
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice."
)
NAME = " * 3. No name may be used to endorse or promote products derived from\n * this software."
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software.
#
# The above copyright notice and this permission notice shall be included in all copies."""
GPL = """You can redistribute it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or any later version."""

CASES = {
    "\n".join([BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE]): (
        "BSD-2-Clause",
        "permissive",
    ),
    "\n".join(
        [
            "(c) Ex. All rights reserved.",
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            NAME,
        ]
    ): (
        "BSD-3-Clause",
        "permissive",
    ),
    "\n".join([BSD_BINARY_CLAUSE, BSD_GRANT, BSD_SOURCE_CLAUSE]): ("", "unknown"),
    MIT: ("MIT", "permissive"),
    GPL.format("", 2): ("GPL-2.0", "copyleft"),
    GPL.format("Lesser ", 2.1): ("LGPL-2.1", "weak_copyleft"),
    GPL.format("Affero ", 3): ("AGPL-3.0", "copyleft"),
    "Released under GPLv3": ("GPL-3.0", "copyleft"),
    "It comes under the GPL.": ("GPL", "copyleft"),
    "subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        "MPL-2.0",
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0 MIT", "permissive"),
    "LICENSED UNDER CC BY-NC-SA 4.0.": ("CC-BY-NC-SA-4.0", "restricted"),
    "Creative Commons Attribution-ShareAlike License": ("CC-BY-SA", "copyleft"),
    "Code: MIT License. Pictures: CC BY-NC 3.0.": ("CC-BY-NC-3.0 MIT", "restricted"),
    "All rights reserved.": ("All-Rights-Reserved", "restricted"),
    "This is not licensed under the MIT License.": ("", "unknown"),
    "The public has a right to a fishing licence mit Gebühr.": ("", "none"),
    f"{generate_text(1, 100_000)}. Dedicated to the public domain.": (
        "Public-Domain",
        "public_domain",
    ),
    "": ("", "none"),
    None: ("", "none"),
}


def test_detects_license_notices_and_full_texts(spark):
    rows = scan_licenses(documents(spark, list(CASES))).orderBy("doc_id").collect()
    assert [(" ".join(row.licenses), row.category) for row in rows] == list(
        CASES.values()
    )


def test_keyword_prefilter_does_not_drop_known_licenses(spark):
    notices = {
        "Distributed under the MPL version 2.0": "MPL-2.0",
        "EPL, v. 1.0": "EPL-1.0",
        "Photo: CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Released under the MIT": "MIT",
        "Identifier: MIT": "MIT",
        "Identifier: ISC": "ISC",
    }
    variants = {
        notice.replace(" ", separator): [name]
        for notice, name in notices.items()
        for separator in (" ", "\n", "\N{NO-BREAK SPACE}", "_", "\n * ", "\N{EN DASH}")
    }
    rows = scan_licenses(documents(spark, list(variants))).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == list(variants.values())


def test_report_finds_all_sample_notices_without_udfs_or_shuffles(spark, sample_dir):
    notices = {
        "Apache License, Version 2.0.": "Apache-2.0",
        "under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "GNU General Public License, version 3.": "GPL-3.0",
        "the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    report_df = jobs.license_report(spark, sample_dir)
    assert not any(
        operator in get_physical_plan(report_df) for operator in ("Python", "Exchange")
    )
    assert dict(count_rows(report_df, "doc_id", "licenses").keys()) == {
        row["doc_id"]: ",".join(
            name for notice, name in notices.items() if notice in row["text"]
        )
        for row in read_rows(sample_dir, "documents")
    }


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["MIT license"] * 2, [None] * 2)
    assert count_rows(scan_licenses(docs_df), "doc_id", "category") == {
        (None, "permissive"): 2
    }
    assert scan_licenses(documents(spark, [])).collect() == []
