"""License detection by hashing normalized text, using only built-in DataFrame functions.

Copies of a license differ in case, punctuation, line breaks, list markers, copyright lines and spelling. Texts are
normalized to remove those differences, roughly following the SPDX matching guidelines, and compared by SHA-256.
"""

from collections.abc import Iterable
from functools import reduce
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from tallyhouse.llm.columns import attach, document_key, bind_once, text_or_empty
from tallyhouse.llm.scratch import stored

# Maps spelling variants to their canonical form. Replacements also apply inside longer words.
SPELLING_NORMALIZATIONS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# A one-line notice consists of a subject, a verb, an optional "the" and a license name.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
LICENSE_NAMES = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}
ALL_RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")

# Precomputed ``compute_license_digests`` output for the published texts of the long licenses.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "CC0-1.0": "6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",
    "GFDL-1.3-only": "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    "GPL-2.0-only": "d1b6f1ad9f103bb3e13064789167f83386f52867f64064a3c360e4b3fe2d172e",
    "GPL-3.0-only": "b9f4844a90d43a00c24f2bd4fad39059ae8dc75f427cbe7c3a815f85e4f72ebf",
    "LGPL-2.1-only": "e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685",
    "LGPL-3.0-only": "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
# Matches a copyright notice, but not a wrapped line of license text that happens to start with "copyright".
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[])|\(c\)[ \t]*+\d{4}|©).*"
_LIST_MARKER = r"(?:\d{1,2}[.)]|\([a-z\d]{1,2}\))[ \t]"
_NON_WORD_EXCEPT_NEWLINE = r"[^\p{L}\p{N}\n]+"
_DIGEST_ROW_BYTES = 128


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Build a catalogue of ``license_id`` and ``digest`` from rows of ``license_id`` and ``text``."""
    return texts.select(
        "license_id", _full_text_digest(_canonical_lines()).alias("digest")
    )


def load_standard_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue of full license texts, file headers and one-line notices.

    Union it with the output of ``compute_license_digests`` to detect additional licenses.
    """
    entries = [ALL_RIGHTS_RESERVED]
    for path in files(__package__).joinpath("license_texts").iterdir():
        license_id, text = path.name.removesuffix(".txt"), path.read_text(
            encoding="utf-8"
        )
        titles = ("", *LICENSE_NAMES.get(license_id, ()))
        entries += [(license_id, f"{title}\n{text}") for title in titles]
    for license_id, names in LICENSE_NAMES.items():
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        entries += [
            (license_id, f"{subject} {verb} {article} {name}")
            for subject in NOTICE_SUBJECTS
            for verb in NOTICE_VERBS
            for article in ("", "the")
            for name in (license_id, *names)
        ]
    return compute_license_digests(_create_license_df(spark, entries, "text")).union(
        _create_license_df(spark, LONG_TEXT_DIGESTS.items(), "digest")
    )


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Match each full text, and each of its lines, against a catalogue (by default ``load_standard_licenses``).

    Adds ``text_digest``, the digest of the normalized text; ``license_id``, the license matching the full text, or
    null; and ``licenses``, the distinct, sorted full-text and single-line matches. If two licenses have the same
    digest, both are listed and ``license_id`` is the one that sorts first. A catalogue larger than
    ``max_broadcast_bytes`` uses a shuffle join instead of a broadcast join.

    Text that is null or empty after normalization has a null digest and matches nothing. Catalogue entries with a
    null digest or id are ignored. Duplicate input rows are preserved, and each gets a result.
    """
    if catalogue is None:
        catalogue = load_standard_licenses(documents.sparkSession)
    known_digests = stored(catalogue.select("license_id", "digest").dropna().distinct())
    estimated_bytes = known_digests.agg(
        F.sum(octet_length("license_id") + _DIGEST_ROW_BYTES)
    ).first()[0]
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        known_digests = broadcast(known_digests)

    def hash_text_and_lines(lines: Column) -> Column:
        distinct_lines = array_distinct(array_remove(lines, ""))
        return concat(
            array(_full_text_digest(lines)),
            transform(distinct_lines, lambda line: sha2(line, 256)),
        )

    digests = posexplode(bind_once(_canonical_lines(), hash_text_and_lines)).alias(
        "place", "digest"
    )
    is_full_text = col("place") == 0
    candidates = documents.select(document_key().alias("key"), "text").select(
        "key", digests
    )
    matches = (
        candidates.join(known_digests, "digest", "left")
        .where(is_full_text | col("license_id").isNotNull())
        .groupBy("key")
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("text_digest"),
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
    )
    return attach(documents, document_key(), matches)


def _create_license_df(
    spark: SparkSession, entries: Iterable[tuple[str, str]], column: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"license_id": key, column: value} for key, value in entries]
        )
    )


def _canonical_lines() -> Column:
    """Split ``text`` into lowercase, alphanumeric-only lines with normalized spelling."""
    text = regexp_replace(
        lower(text_or_empty()), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    text = regexp_replace(
        replace(text, lit("&"), lit("and")), _NON_WORD_EXCEPT_NEWLINE, ""
    )
    replacements = [
        [lit(spelling.replace(" ", "")) for spelling in pair]
        for pair in SPELLING_NORMALIZATIONS.items()
    ]
    return split(
        reduce(lambda acc, pair: replace(acc, *pair), replacements, text), "\n"
    )


def _full_text_digest(lines: Column) -> Column:
    """Hash the concatenated lines.

    "All rights reserved" lines are excluded as part of the copyright notice, unless they are the only content.
    """
    rights_reserved = "".join(filter(str.isalpha, ALL_RIGHTS_RESERVED[1].lower()))
    candidates = (
        nullif(concat_ws("", parts), lit(""))
        for parts in (array_remove(lines, rights_reserved), lines)
    )
    return sha2(coalesce(*candidates), 256)
