from __future__ import annotations

import math
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from feedwright.llm.license_templates import (
    LICENSE_TEXTS,
    NOTICES,
    TEMPLATES,
    read_templates,
)
from feedwright.llm.licenses import find_nearest_templates, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan, collect_multiset, create_df

FILES_SCHEMA = "path STRING, text STRING"


def reference_cosine_similarities(text: str) -> list[tuple[float, str]]:
    def count_terms(document: str) -> Counter:
        tokens = re.findall(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)?", document.lower())
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )

    def compute_tfidf(document: str) -> dict:
        idf = {
            term: math.log((1 + len(TEMPLATES)) / max(doc_freq[term], 1))
            for term in count_terms(document)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(document).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query_vector = compute_tfidf(text)
    return [
        (
            sum(
                w * query_vector.get(term, 0)
                for term, w in compute_tfidf(template).items()
            ),
            name,
        )
        for name, template in TEMPLATES
    ]


def test_cosine_similarities_match_reference(spark):
    texts = [
        "this work is licensed under the gnu general public license, version 3.",
        "mit mit license of sorts",
    ]
    texts.append(LICENSE_TEXTS["BSD-3-Clause"].lower()[40:])
    for row in find_nearest_templates(
        create_df(spark, "digest STRING, text STRING", [(t, t) for t in texts]),
        TEMPLATES,
    ).collect():
        cosine, name = max(reference_cosine_similarities(row.digest))
        assert (row.license, row.cosine) == (name, pytest.approx(cosine, abs=1e-6))


def test_detects_license_headers_at_any_position_and_ignores_prose(spark):
    long_text = generate_text(1, 40_000)
    licensed = [
        (name, f"{generate_text(2, 30)}\n{notice}\n{generate_text(3, 30)}")
        for name, notice in NOTICES.items()
    ]
    for name, license_text in LICENSE_TEXTS.items():
        comment = textwrap.indent(textwrap.fill(license_text, 78), "# ")
        licensed.append((name, f"# Copyright 2020 Made Up Ltd\n{comment}\n\nimport os"))
    licensed += [
        ("MIT", f"{long_text}\n// SPDX-License-Identifier: MIT"),
        ("GPL-3.0", NOTICES["GPL-3.0"].upper()),
    ]
    licensed += [
        ("Apache-2.0", f"{long_text}. {NOTICES['Apache-2.0']} Then {long_text}"),
        ("ISC", "# x\n" * 9 + f"# {NOTICES['ISC']}"),
    ]
    unlicensed = [
        (None, text)
        for text in (
            *EDGE_CASE_TEXTS,
            long_text,
            "She lost her driving license under the sofa last May.",
        )
    ]
    files_df = create_df(
        spark, "expected STRING, text STRING", licensed + unlicensed
    ).selectExpr("*", "'a/b' AS path")
    result_df = scan_licenses(files_df)
    assert [
        (row.expected, row.license)
        for row in result_df.collect()
        if row.expected != row.license
    ] == []
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_files_inherit_license_from_nearest_licensed_directory(spark, as_if_large):
    cases = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT", "own", "LICENSE"),
        ("top.py", "", "MIT", "inherited", "LICENSE"),
        (
            "lib/COPYING.txt",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "own",
            "lib/COPYING.txt",
        ),
        ("lib/LICENSE.md", None, "NOASSERTION", "own", "lib/LICENSE.md"),
        ("lib/a/b/deep.c", None, "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("lib/a/b/deep.c", None, "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("lib/a/license.py", "x = 1", "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("lib/own.c", NOTICES["ISC"], "ISC", "own", "lib/own.c"),
        ("library/x.c", "", "MIT", "inherited", "LICENSE"),
        ("vendor/é/licence", "Ask first.", "NOASSERTION", "own", "vendor/é/licence"),
        ("vendor/é/x.c", "", "NOASSERTION", "inherited", "vendor/é/licence"),
        (None, "", None, "none", None),
    ]
    files_df = with_clashing_columns(
        create_df(spark, FILES_SCHEMA, [case[:2] for case in cases]),
        "license",
        "terms",
        "_own",
    )
    result_df = scan_licenses(files_df)
    assert collect_multiset(
        result_df.select("path", "license", "origin", "license_path")
    ) == Counter(c[:1] + c[2:] for c in cases)
    assert_extra_columns_survive(result_df)


SYSTEM_LICENSES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "BSD": "BSD-3-Clause",
    "Artistic": "NOASSERTION",
}


def test_identifies_system_license_files(spark):
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if file.name in SYSTEM_LICENSES
    ]
    if not files:
        pytest.skip("this system keeps no licence texts")
    result_df = scan_licenses(
        create_df(
            spark,
            FILES_SCHEMA,
            [(f"{file.name}/COPYING", file.read_text()) for file in files],
        )
    )
    assert {row.path: row.license for row in result_df.collect()} == {
        f"{file.name}/COPYING": SYSTEM_LICENSES[file.name] for file in files
    }


def test_classifies_texts_that_differ_from_templates(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(generate_text(7, 900))
    lgpl_mention = "You may also use the GNU Lesser General Public License, version 2.1, for parts of a larger work."
    cc_notice = "Shared under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International license"
    bsd_style_header = "// Copyright 2009. All rights reserved.\n// Use of this source code is governed by a BSD-style license."
    cases = [
        (
            "a/LICENSE",
            f"MOZILLA PUBLIC LICENSE\nVersion 2.0\n====\n\n{generate_text(1, 900)}\n\n{lgpl_mention}",
            "MPL-2.0",
        ),
        (
            "b/LICENSE",
            f"Our Own Terms\n\nAll rights reserved.\n\n{generate_text(2, 900)}\n\n{lgpl_mention}",
            "NOASSERTION",
        ),
        ("c/LICENSE", f"Copyright 2024 Nobody\n{generate_text(7, 850)}", "Made-Up-1.0"),
        (
            "d/LICENSE",
            LICENSE_TEXTS["GPL-2.0"].replace("version 2", "version 7"),
            "NOASSERTION",
        ),
        (
            "e/LICENSE",
            LICENSE_TEXTS["BSD-3-Clause"].replace(
                "the copyright holder", "Made Up Ltd"
            ),
            "BSD-3-Clause",
        ),
        ("e/main.go", bsd_style_header, "BSD-3-Clause"),
        ("f/essay.md", cc_notice, "CC-BY-NC-ND-4.0"),
        ("f/photo.txt", "All rights reserved.", "LicenseRef-Proprietary"),
    ]
    result_df = scan_licenses(
        create_df(spark, FILES_SCHEMA, [case[:2] for case in cases]),
        read_templates(tmp_path),
    )
    assert {row.path: row.license for row in result_df.collect()} == {
        path: name for path, _, name in cases
    }


def test_handles_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="at least one template"):
        scan_licenses(create_df(spark, FILES_SCHEMA, []), templates=[])
