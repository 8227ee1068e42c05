import textwrap
from collections import Counter
from importlib.resources import files
from itertools import combinations

from tests.llm.corpus import (
    TextGenerator,
    create_docs_df,
    edge_case_rows,
    get_python_operators,
    with_conflicting_columns,
)
from veiljoin.llm.licence_catalogue import TEXTS
from veiljoin.llm.licences import scan_licences
from veiljoin.storage.tables import create_literal_df

# The copyright holders are fictional.
RESPELT_MIT = (
    TEXTS["MIT"].replace("sublicense", "sub-licence").replace('"', "”").upper()
)
REWORDED_MIT = "The MIT Licence\r\n\r\nCopyright (c) 2031 Nobody In Particular\r\n\r\n"
REWORDED_MIT += textwrap.indent(textwrap.fill(RESPELT_MIT, 43), " * ")
BULLETED = (
    TEXTS["BSD-3-Clause"]
    .replace("1.", "*")
    .replace("2.", "(b)")
    .replace("HOLDER", "OWNER")
)
CASES = [
    (REWORDED_MIT, ["MIT"], "permissive", True),
    (
        f"© 1999 Some Firm. All rights reserved.\n{BULLETED}",
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (f"{TEXTS['GPL-3.0']}\n\nint main() {{}}", ["GPL-3.0"], "copyleft", False),
    (
        f"Intro.\n\n{textwrap.indent(TEXTS['ISC'], '# ')}\n#\n\ncode",
        ["ISC"],
        "permissive",
        False,
    ),
    (
        "Text.\nreleased under the apache licence v2\nMore.",
        ["Apache-2.0"],
        "permissive",
        False,
    ),
    (
        "Text\nCopyright 2020 A. Person. Licensed under the GPLv3.",
        ["GPL-3.0"],
        "copyleft",
        False,
    ),
    (
        "x\n// SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
        False,
    ),
    (
        "Text.\nAll rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "restricted",
        False,
    ),
    (f"Copyright Jane Doe\n{TEXTS['MIT']}", ["MIT"], "permissive", True),
    ("# SPDX-License-Identifier: GPL-2.0-only\ncode", ["GPL-2.0"], "copyleft", False),
    (
        "/* SPDX-License-Identifier: GPL-3.0-or-later */\ncode",
        ["GPL-3.0"],
        "copyleft",
        False,
    ),
    (
        f"#!/bin/sh\n{textwrap.indent(TEXTS['GPL-3.0'], '# ')}\nls",
        ["GPL-3.0"],
        "copyleft",
        False,
    ),
    (f"Home\n{textwrap.fill(TEXTS['MIT'], 9)}\nContact", ["MIT"], "permissive", False),
    (TEXTS["MIT"].replace("free of charge", "for a fee"), [], None, False),
    ("This is not released under the MIT License.", [], None, False),
    ("Licensed under the GPL 30.", [], None, False),
]


def test_detects_variants_and_rejects_changed_terms_without_python_udfs(spark):
    docs = create_docs_df(spark, [text for text, *_ in CASES])
    rows = []
    assert not get_python_operators(
        spark, lambda: rows.extend(scan_licences(docs).collect())
    )
    assert [row[1:] for row in sorted(rows)] == [case[1:] for case in CASES]


def test_identifies_every_standard_licence_text(spark):
    rows = sorted(scan_licences(create_docs_df(spark, list(TEXTS.values()))).collect())
    assert [(row.licences, row.is_licence_text) for row in rows] == [
        ([name], True) for name in TEXTS
    ]


def test_detects_standalone_and_embedded_gnu_notices_and_full_licences(spark):
    gpl_notice = TEXTS["GPL-3.0"]
    lgpl_notice = gpl_notice.replace("General", "Lesser General").replace(
        "program", "library"
    )
    licences = [
        ("GPL-2.0", gpl_notice.replace("version 3", "version 2")),
        ("LGPL-2.1", lgpl_notice.replace("version 3", "version 2.1")),
        ("LGPL-3.0", lgpl_notice),
        ("AGPL-3.0", gpl_notice.replace("General", "Affero General")),
    ]
    licence_files = (files("veiljoin.llm") / "licence_texts").glob("*.txt")
    licences += [
        (file.stem, file.read_text(encoding="utf-8")) for file in licence_files
    ]
    texts = [
        variant
        for _, text in licences
        for variant in (text, f"Intro.\n\n{text}\n\ncode")
    ]
    rows = sorted(scan_licences(create_docs_df(spark, texts)).collect())
    expected = [
        ([licence], standalone)
        for licence, _ in licences
        for standalone in (True, False)
    ]
    assert [(row.licences, row.is_licence_text) for row in rows] == expected
    assert len(licences) == 14


def test_matches_brute_force_on_generated_documents(spark):
    generator = TextGenerator(6)
    terms = {
        f"L{n}": generator.text(length) for n, length in enumerate([2, 4, 12, 12, 40])
    }
    terms["both"] = f"{terms['L1']} {terms['L2']}"

    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    def generate_document():
        parts = generator.random.choices(
            [*terms.values(), generator.text(3), generator.text(9)], k=4
        )
        words = " ".join(
            generator.edited(part, generator.random.random() < 0.2) for part in parts
        ).split()
        separators = generator.random.choices(
            [" ", ", ", "\n", "\n# ", ".\r\n\n"], k=len(words)
        )
        return "intro\n" + "".join(
            word + separator for word, separator in zip(words, separators)
        )

    def brute_force(text):
        lines = text.split("\n")
        line_spans = {
            normalize("".join(lines[i:j]))
            for i, j in combinations(range(len(lines) + 1), 2)
        }
        return sorted(
            name
            for name, licence_text in terms.items()
            if normalize(licence_text) in line_spans
        )

    texts = [generate_document() for _ in range(150)]
    catalogue_rows = [(n, "odd", t) for n, t in terms.items()]
    catalogue = create_literal_df(
        spark, catalogue_rows, "licence string, category string, text string"
    )
    rows = scan_licences(create_docs_df(spark, texts), catalogue).collect()
    actual = [row.licences for row in sorted(rows)]
    assert actual == list(map(brute_force, texts)) and set().union(*actual) == set(
        terms
    )


def test_handles_edge_cases_with_custom_catalogue(spark):
    terms = f"{TextGenerator(1).text(3000)}\n\n{TextGenerator(2).text(20)}"
    catalogue_rows = [
        ("A", "copyleft", terms),
        ("B", "odd", terms),
        (None, "odd", "one"),
        ("C", None, None),
    ]
    catalogue = create_literal_df(
        spark, catalogue_rows * 2, "licence string, category string, text string"
    )
    rows = edge_case_rows()
    docs = with_conflicting_columns(
        create_docs_df(spark, [*rows, (1, f"{rows[7][1]}\n\n{terms}")])
    )
    result = scan_licences(docs, with_conflicting_columns(catalogue)).collect()
    expected = [
        (1, ("A", "B"), "odd"),
        *((doc_id, (), None) for doc_id, _ in set(rows)),
    ]
    assert Counter(
        (r.doc_id, tuple(r.licences), r.category) for r in result
    ) == Counter(expected)
    assert not any(
        row.licences for row in scan_licences(docs, catalogue.limit(0)).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_docs_df(spark, [])).collect() == []
