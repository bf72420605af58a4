import math

import pytest
from pyspark.sql.functions import col

from lendwatch.llm.license_scan import scan_licenses
from lendwatch.llm.queries import read_table
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    sorted_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
)

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
MIT_FILE = """Copyright (c) 2021 Made-up Widgets. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.
"""
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
print("hello")
"""
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def run_license_scan(spark, rows, **options):
    return scan_licenses(
        with_clashing_columns(create_local_dataframe(spark, rows, FILES_SCHEMA)),
        **options,
    )


def test_headers_take_precedence_and_other_files_inherit_the_nearest_license(
    spark, no_broadcasts
):
    cases = {
        ("a", "LICENSE", MIT_FILE): ("MIT", "license_file", "LICENSE"),
        ("a", "main.py", generate_text(1)): ("MIT", "inherited", "LICENSE"),
        ("a", "src/deep/x.py", "She lost her driving licence."): (
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("a", "src/license.py", generate_text(2)): ("MIT", "inherited", "LICENSE"),
        ("a", "src/gpl.py", GPL_HEADER): ("GPL-2.0", "header", "src/gpl.py"),
        ("a", "src/tag.c", "// SPDX-License-Identifier: BSD-3-Clause\nint x;"): (
            "BSD-3-Clause",
            "header",
            "src/tag.c",
        ),
        ("a", "lib/COPYING.txt", "Apache License\nVersion 2.0"): (
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("a", "./lib//sub/y.py", generate_text(3)): (
            "Apache-2.0",
            "inherited",
            "lib/COPYING.txt",
        ),
        ("a", "library/z.py", generate_text(4)): ("MIT", "inherited", "LICENSE"),
        ("a", "odd/LICENCE", "Licensed under the Frob License."): (
            "NOASSERTION",
            "license_file",
            "odd/LICENCE",
        ),
        ("a", "odd/w.py", generate_text(5)): (
            "NOASSERTION",
            "inherited",
            "odd/LICENCE",
        ),
        ("b", "main.py", generate_text(1)): (None, "none", None),
    }
    report = run_license_scan(
        spark, [(n, *file) for n, file in enumerate(cases)]
    ).orderBy("doc_id")
    assert report.select("license", "origin", "license_path").collect() == list(
        cases.values()
    )


def test_uses_weighted_cosine_similarity_and_breaks_ties_by_name(spark):
    template_rows = [("B", "x", "license one"), ("A", "x", "license two")]
    templates = create_local_dataframe(
        spark, template_rows, "license string, category string, text string"
    )
    rows = [(1, "r", "a", "license one acme"), (2, "r", "b", "license")]
    common_weight = 0.3
    rare_weight = math.log(2) + 0.3
    template_norm_sq = common_weight**2 + 2 * rare_weight**2
    report = (
        run_license_scan(spark, rows, templates=templates, min_similarity=0.1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in report] == ["B", "A"]
    expected = [
        template_norm_sq / math.sqrt(template_norm_sq * (template_norm_sq + 2)),
        common_weight / math.sqrt(template_norm_sq),
    ]
    assert [row.similarity for row in report] == pytest.approx(expected, abs=1e-6)


def test_detects_license_notices_in_sample_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").withColumn(
        "path", col("doc_id").cast("string")
    )
    detected_licenses = dict(
        scan_licenses(docs, repository_col="source")
        .select("doc_id", "license")
        .collect()
    )
    for doc in read_rows(sample_dir, "documents"):
        declared_licenses = {
            name for notice, name in NOTICES.items() if notice in doc["text"]
        }
        if declared_licenses or not any(
            word in doc["text"] for word in ("icense", "reserved")
        ):
            assert detected_licenses[doc["doc_id"]] in (declared_licenses or {None})


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "LICENSE", MIT_FILE),
        (2, "a", "x", None),
        (2, "a", "x", None),
        (3, "a", None, ""),
    ]
    rows += [
        (4, "a", "", ""),
        (5, None, "LICENSE", MIT_FILE),
        (None, None, "y", "z"),
        (6, "c", "COPYING", None),
    ]
    rows += [(7, "a", "long", f"{LONG_TEXT}\nLicensed under CC BY-SA 4.0.")]
    expected_licenses = [
        "MIT",
        "MIT",
        "MIT",
        None,
        "MIT",
        "MIT",
        None,
        "NOASSERTION",
        "CC-BY-SA-4.0",
    ]
    report = run_license_scan(spark, rows).select("doc_id", "license").collect()
    assert sorted_rows(report) == sorted_rows(
        (row[0], name) for row, name in zip(rows, expected_licenses, strict=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).count() == 0
