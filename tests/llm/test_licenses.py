"""Tests that license digests ignore cosmetic edits but change on substantive ones."""

import hashlib
import textwrap

import pytest

from barwright.llm.license_texts import iter_license_texts
from barwright.llm.licenses import read_licenses, scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, rows_of


def wording(license_id: str) -> str:
    return next(text for name, text in iter_license_texts() if name == license_id)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_detects_full_license_texts_and_single_line_notices(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    mit, bsd, apache = map(wording, ("MIT", "BSD-3-Clause", "Apache-2.0"))
    # The copyright holders are fictional, and the license texts are intentionally modified.
    mit_comment = textwrap.indent(
        textwrap.fill(mit.replace("sublicense", "sub-licence"), 20), " * "
    )
    bsd_with_header = (
        f"# © 2031 Nobody\n# All rights reserved.\n{bsd.replace('HOLDER', 'OWNER')}"
    )
    notices = "ba de\nLicenced under CC BY-NC 4.0.\n// SPDX-License-Identifier: MIT"
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2031 Nobody Ltd.\r\n{mit.upper()}",
            "MIT",
            [],
        ),
        (mit_comment, "MIT", []),
        (bsd_with_header, "BSD-3-Clause", []),
        (
            bsd.replace("1.", "(a)").replace("2.", "*").replace(" and ", " & "),
            "BSD-3-Clause",
            [],
        ),
        (
            f"Copyright [yyyy] [name]\n{apache.replace('http', 'https')}",
            "Apache-2.0",
            [],
        ),
        (mit.replace("hereby granted", "not granted"), None, []),
        (f"{mit}\nNo commercial use.", None, []),
        (notices, None, ["CC-BY-NC-4.0", "MIT"]),
        ("This is not released under the MIT License.", None, []),
    ]
    scanned_df = scan_licenses(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert_rows_equal(
        scanned_df.drop("digest"), [(i, *case[1:]) for i, case in enumerate(cases)]
    )
    assert "Python" not in get_physical_plan(
        scanned_df
    ) and "Arrow" not in get_physical_plan(scanned_df)


def test_edge_case_rows_have_digest_but_no_license(spark):
    rows = [*make_edge_case_rows(), (1, "Copyright 2031 Nobody\nThe Programme, (c)!")]
    scanned_rows = rows_of(
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
    )
    assert_rows_equal(
        [(i, *matches) for i, _, *matches in scanned_rows],
        [(i, None, []) for i, _ in rows],
    )
    digests = {i: digest for i, digest, *_ in scanned_rows}
    assert digests[1] == hashlib.sha256(b"theprogramc").hexdigest()
    assert digests[10_000] == digests[10_002] == hashlib.sha256(b"").hexdigest()
    assert rows_of(scan_licenses(documents(spark, []))) == []


def test_reads_licenses_from_directory(spark, tmp_path):
    # Fictional licenses, two of which normalize to the same text.
    for name, text in {
        "Tea-2.0": "Buy me\ntea.",
        "Tea-1.0": "Buy me tea",
        "Blank": "--",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs_df = documents(spark, [(1, "BUY ME TEA!"), (2, "")])
    scanned_df = scan_licenses(docs_df, read_licenses(spark, str(tmp_path)))
    assert_rows_equal(
        scanned_df.select("doc_id", "license_id"), [(1, "Tea-1.0"), (2, None)]
    )
