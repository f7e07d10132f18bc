"""Tests for license notice detection, cosine similarity scoring and license inheritance."""

import textwrap
from collections import Counter
from math import hypot, log

import pytest
from pyspark.sql import functions as F

from gridgap.llm.license_scan import UNRECOGNISED_LICENSE, scan_licenses
from gridgap.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    build_standard_templates,
)
from tests.llm.corpora import sort_null_safe, prose
from tests.support import create_df, to_sorted_rows

FILES_SCHEMA = "doc_id bigint, path string, text string"
FILLER = " ".join(prose(0, 30_000))


def make_license_header(license_id):
    lines = [
        "Copyright (c) 2021 Some Body. All rights reserved.",
        "",
        *textwrap.wrap(LICENSE_TEXTS[license_id], 72),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nprint('hello')\n"


def test_files_use_own_notice_or_inherit_from_nearest_license_file(spark):
    cases = [
        (
            "repo/LICENSE",
            f"MIT License\n\n(c) Some Body\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "repo/LICENSE",
        ),
        ("repo/a/b/deep.py", FILLER, "MIT", "repo/LICENSE"),
        ("repo/null.py", None, "MIT", "repo/LICENSE"),
        (
            "repo/license.py",
            "A driving license gives permission to drive.",
            "MIT",
            "repo/LICENSE",
        ),
        (
            "repo/lib/COPYING.txt",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "repo/lib/COPYING.txt",
        ),
        ("repo/lib/x/y.c", "", "GPL-2.0", "repo/lib/COPYING.txt"),
        ("repo/library/y.c", "", "MIT", "repo/LICENSE"),
        (
            "repo/odd/LICENSE",
            "Released under the Teapot License.",
            UNRECOGNISED_LICENSE,
            "repo/odd/LICENSE",
        ),
        ("repo/odd/z.py", "", UNRECOGNISED_LICENSE, "repo/odd/LICENSE"),
        ("blank/LICENSE", None, UNRECOGNISED_LICENSE, "blank/LICENSE"),
        (
            "repo/end.txt",
            f"{FILLER}. Licensed under CC BY-NC 4.0. Ba de.",
            "CC-BY-NC-4.0",
            "repo/end.txt",
        ),
        ("spdx.c", "// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", "spdx.c"),
        ("gpl.txt", "THIS WORK IS LICENSED UNDER THE GPLv3!!", "GPL-3.0", "gpl.txt"),
        (
            "reserved.txt",
            "Ba de. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "reserved.txt",
        ),
        ("elsewhere/german.txt", "MIT!!\nKomm doch mit.\nMIT!!", None, None),
        ("terse/LICENSE", "MIT", "MIT", "terse/LICENSE"),
        ("elsewhere/plain.py", "nothing here", None, None),
        (None, "Released under the MIT Licence.", "MIT", None),
        (None, None, None, None),
        *(
            (f"repo/{name}.py", make_license_header(name), name, f"repo/{name}.py")
            for name in LICENSE_TEXTS
        ),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    files = create_df(
        spark, FILES_SCHEMA, [(n, path, text) for n, (path, text, *_) in cases_with_ids]
    )
    scanned = scan_licenses(
        files.withColumns(dict.fromkeys(["file", "license", "passage"], F.lit(0)))
    )
    assert sort_null_safe(
        to_sorted_rows(scanned, "doc_id", "path", "license", "stated_in")
    ) == sort_null_safe(
        (n, path, name, source_path)
        for n, (path, _, name, source_path) in cases_with_ids
    )


def test_similarity_is_tf_idf_cosine_and_root_license_is_inherited(spark):
    templates = {"red": "red red license for all", "blue": "blue license for some"}

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text):
        doc_freq = {
            term: sum(term in count_terms(template) for template in templates.values())
            or 0.2
            for term in count_terms(text)
        }
        return {
            term: (1 + log(n)) * (1 + log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }

    doc_vector = compute_tf_idf("a red license for all all")
    template_vector = compute_tf_idf(templates["red"])
    dot_product = sum(
        weight * template_vector.get(term, 0) for term, weight in doc_vector.items()
    )
    cosine = (
        dot_product / hypot(*doc_vector.values()) / hypot(*template_vector.values())
    )
    files = create_df(
        spark,
        FILES_SCHEMA,
        [(1, "LICENSE", "a red license for all all"), (2, "/a//b/c.py", "")],
    )
    scanned = scan_licenses(
        files, create_df(spark, "license string, text string", templates.items())
    )
    assert (
        to_sorted_rows(scanned, "license", "similarity")
        == [("red", pytest.approx(cosine, abs=1e-6))] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, FILES_SCHEMA)).collect() == []


def test_detects_every_template_embedded_in_source_file(spark):
    templates = to_sorted_rows(build_standard_templates(spark), "license", "text")
    files = create_df(
        spark,
        FILES_SCHEMA,
        [
            (n, "a.py", f"ba de\n# {text}\nki lo")
            for n, (_, text) in enumerate(templates)
        ],
    )
    assert to_sorted_rows(scan_licenses(files), "doc_id", "license") == [
        (n, name) for n, (name, _) in enumerate(templates)
    ]


def test_scan_uses_custom_templates_and_threshold(spark):
    templates = create_df(
        spark,
        "license string, text string",
        [("frei", "Dieses Werk ist für alle frei nutzbar")],
    )
    files = create_df(
        spark,
        FILES_SCHEMA,
        [
            (1, "a.txt", "ba de\nDieses Werk ist für alle frei nutzbar"),
            (2, "b.txt", "ist für"),
        ],
    )
    scanned = scan_licenses(files, templates, min_similarity=0.48)
    assert to_sorted_rows(scanned, "doc_id", "similarity") == [
        (1, 1),
        (2, pytest.approx((3 / 13) ** 0.5, abs=1e-6)),
    ]


def test_wrapped_header_score_is_independent_of_surrounding_text(spark):
    def make_filler(seeds):
        return "".join(
            f"software version {n} sets conditions on {' '.join(prose(n, 9))}\n"
            for n in seeds
        )

    notices = [(name, make_license_header(name)) for name in LICENSE_TEXTS] + [
        ("GPL-3.0", "Released under\n#\nthe GPL-3.0\n")
    ]
    rows = [(n, "short.py", text) for n, (_, text) in enumerate(notices)]
    rows += [
        (n, "long.py", make_filler(range(60)) + text + make_filler(range(60, 120)))
        for n, _, text in rows
    ]
    scanned = to_sorted_rows(
        scan_licenses(create_df(spark, FILES_SCHEMA, rows)),
        "path",
        "doc_id",
        "license",
        "similarity",
    )
    long_results, short_results = (
        [row[2:] for row in scanned if row[0] == path]
        for path in ("long.py", "short.py")
    )
    assert long_results == short_results
    assert [name for name, _ in long_results] == [name for name, _ in notices]
