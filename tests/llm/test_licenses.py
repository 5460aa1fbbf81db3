"""Test license detection on common variations of license texts. All copyright holders named here are fictional."""

import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tallyhouse.llm.licenses import (
    LONG_TEXT_DIGESTS,
    compute_license_digests,
    scan_licenses,
)
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import get_executed_plan

CATALOGUE_SCHEMA = "license_id STRING, text STRING"
LICENSE_TEXTS_DIR = files("tallyhouse.llm") / "license_texts"
MIT, BSD = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)


def get_detected_licenses(rows):
    return [
        (row.license_id, row.licenses)
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]


def test_matches_licenses_despite_layout_holder_and_spelling_differences(
    documents, collected
):
    rewrapped = textwrap.indent(textwrap.fill(MIT, 24), " * ").replace("\n", "\r\n")
    texts = [
        "MIT License\n\nCopyright (c) 2031 Example Holder\n\n" + MIT,
        f"/*\n * © Somebody Else\n{rewrapped}\n */",
        MIT.upper()
        .replace("SUBLICENSE", "SUB-LICENCE")
        .replace(" AND ", " & ")
        .replace('"', "”"),
        "Copyright 2029-2031, The Example Project.\nAll rights reserved.\n"
        + re.sub(r"\d\. ", "* ", BSD),
        BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"),
    ]
    result = get_detected_licenses(
        collected(scan_licenses(documents(*enumerate(texts))))
    )
    assert [license_id for license_id, _ in result] == ["MIT"] * 3 + [
        "BSD-3-Clause"
    ] * 2


def test_detects_long_licenses_in_system_license_files(documents):
    system_license_texts = [
        path.read_text(encoding="utf-8")
        for path in Path("/usr/share/common-licenses").glob("*")
    ]
    if not system_license_texts:
        pytest.skip("this system ships no licence texts")
    detected_ids = {
        row.license_id
        for row in scan_licenses(documents(*enumerate(system_license_texts))).collect()
    }
    assert detected_ids >= LONG_TEXT_DIGESTS.keys()


def test_modified_and_edge_case_texts_match_no_license(documents):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "Not for use in games.",
        MIT[:300],
        *EDGE_CASE_TEXTS,
    ]
    assert get_detected_licenses(
        scan_licenses(documents(*enumerate(texts))).collect()
    ) == [(None, [])] * len(texts)


def test_detects_single_line_license_notices(documents):
    rows = [
        (
            1,
            "prose\n" * 100_000
            + "# SPDX-License-Identifier: ISC\nReleased under the MIT licence!",
        ),
        (2, "Licensed under CC BY-SA 4.0"),
        (2, "Licensed under CC BY-SA 4.0"),
        (3, "It was never released under the MIT License."),
        (4, "All Rights Reserved"),
    ]
    assert get_detected_licenses(scan_licenses(documents(*rows)).collect()) == [
        (None, ["ISC", "MIT"]),
        *[("CC-BY-SA-4.0", ["CC-BY-SA-4.0"])] * 2,
        (None, []),
        ("LicenseRef-All-Rights-Reserved", ["LicenseRef-All-Rights-Reserved"]),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_custom_catalogue_with_duplicate_texts_and_missing_values(
    frame, documents, settings, max_broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    incomplete_rows = [("C", "..."), ("D", None), (None, "x")]
    catalogue_df = frame(
        CATALOGUE_SCHEMA,
        ("B", "Use it."),
        ("A", "use IT"),
        ("A", "use it"),
        *incomplete_rows,
    )
    rows = [(None, "Use\nit"), (None, "x"), (1, "")]
    result_df = scan_licenses(
        documents(*rows),
        compute_license_digests(catalogue_df),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = {
        row.text: (row.license_id, row.licenses, row.text_digest is None)
        for row in result_df.collect()
    }
    assert actual == {
        "Use\nit": ("A", ["A", "B"], False),
        "x": (None, [], False),
        "": (None, [], True),
    }
    plan = get_executed_plan(result_df)
    assert ("BroadcastHashJoin" in plan) == bool(max_broadcast_bytes) and not re.search(
        "Python|Arrow", plan
    )


def test_empty_tables(frame, documents):
    assert scan_licenses(documents()).count() == 0
    assert get_detected_licenses(
        scan_licenses(
            documents((1, MIT)), compute_license_digests(frame(CATALOGUE_SCHEMA))
        ).collect()
    ) == [(None, [])]
