"""Test that licence detection ignores formatting but does not match altered wording."""

import textwrap

from formbook.llm.licence_scan import find_licences, known_licences
from formbook.llm.licence_texts import APACHE_HEADER, BSD, MIT, MPL_HEADER
from formbook.llm.queries import licence_findings
from tests.llm.corpus import (
    TEXT_SCHEMA,
    edge_case_texts,
    generate_text,
    uses_python_udf,
)
from tests.support import assert_same_rows, make_table, read_rows


def test_canonical_form_ignores_formatting_but_not_wording(spark):
    rewrapped = textwrap.indent(
        textwrap.fill(MIT.upper().replace("SUBLICENSE", "SUB-LICENCE"), 17), " * "
    )
    bsd = (
        BSD.format(third_clause="")
        .replace("1.", "(a)")
        .replace("2.", "-")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"/* Copyright (c) 2031 Nobody Ltd.\r\n{rewrapped}\n */": [("MIT", "text", 1)],
        f"© Nobody\nAll rights reserved.\n{bsd.replace(' and ', ' & ')}": [
            ("BSD-2-Clause", "text", 1)
        ],
        APACHE_HEADER.replace("http", "https").replace('"', "“"): [
            ("Apache-2.0", "text", 1)
        ],
        f"{textwrap.indent(MPL_HEADER, '# ')}#\nimport os\n": [
            ("MPL-2.0", "paragraph", 1)
        ],
        f"{generate_text(0, 30_000)}\nRELEASED UNDER THE MIT LICENCE!": [
            ("MIT", "line", 2501)
        ],
        "x\n\ny\nLicensed under CC BY-NC 4.0\n\n\n\nAll rights reserved": [
            ("CC-BY-NC-4.0", "line", 3),
            ("LicenseRef-All-Rights-Reserved", "paragraph", 3),
        ],
        MIT + "The Software shall not be used on Sundays.": [],
        "This is not released under the MIT License.": [],
        "Licensed under the Apache License, Version 1.0": [],
        "Copyright 2031 Nobody": [],
    }
    results = (
        find_licences(make_table(spark, enumerate(cases), TEXT_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.matches)) for row in results] == list(cases.values())
    assert [row.is_licence_text for row in results] == [True] * 3 + [False] * 7


def test_each_catalogue_text_matches_only_its_own_licence(spark):
    catalogue = known_licences(spark)
    results = find_licences(catalogue.withColumnRenamed("licence", "doc_id")).collect()
    assert all(row.licences == [row.doc_id] for row in results)


def test_handles_custom_catalogue_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    entries = [
        ("B", "One!"),
        ("A", "one"),
        ("A", "one"),
        ("Empty", "..."),
        ("Null", None),
        (None, "x" * 70_000),
    ]
    result_df = find_licences(
        odd_docs, make_table(spark, entries, "licence string, text string")
    )
    expected = [
        (doc_id, ["A", "B"] if doc_id in (4, 5) else [])
        for doc_id in dict(edge_case_texts())
    ]
    assert_same_rows(result_df.select("doc_id", "licences"), expected)
    assert find_licences(no_docs).isEmpty()


def test_query_detects_notices_without_python_udfs(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for line, name in notices.items()
                if line in row["text"].split("\n")
            ),
        )
        for row in read_rows(medium_dir, "documents")
    ]
    result_df = licence_findings(spark, medium_dir)
    assert_same_rows(result_df.select("doc_id", "licences"), expected)
    assert not uses_python_udf(result_df)
