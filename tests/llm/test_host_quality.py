"""Test document quality metrics against a Python reference, and host rejection on corpora with known failure rates."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.columns import attach_with_skew_handling
from tallyhouse.llm.host_quality import (
    STRONGEST_PRIOR,
    fit_beta_prior,
    extract_host,
    apply_quality_rules,
    measure_quality,
)
from tests.llm.corpora import generate_overlapping_documents, prose
from tests.support import get_largest_partition_share

HOST_STATS_SCHEMA = "host_documents BIGINT, host_failures BIGINT"
SOUND = " ".join(f"word{n}" for n in range(60))
SHORT = "too short"


def measures(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_python_reference(documents, collected):
    edge_cases = [
        "a b\n\n \na b\na b \n# <*>",
        "a b c a b c1 a b c 1",
        "x y z\x01 x y z x y z!",
    ]
    rows = [
        *generate_overlapping_documents(1),
        *enumerate(edge_cases),
        (9, prose(random.Random(1), 90_000)),
    ]
    result = collected(measure_quality(documents(*rows)))
    actual = [
        (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in result
    ]
    assert actual == [measures(text) for _, text in rows]


def test_rejects_low_quality_host_only_with_enough_documents(documents, collected):
    page_counts = {
        "https://www.Spam.example/a": (10, 90),
        "tiny.example": (1, 2),
        None: (1, 30),
    }
    page_counts |= {f"good{n}.example": (40, n % 9) for n in range(25)}
    rows = [
        (source, text)
        for source, (n_valid, n_short) in page_counts.items()
        for text in [SOUND] * n_valid + [SHORT] * n_short
    ]
    source_col = lit([source for source, _ in rows])[col("doc_id").cast("int")]
    documents_df = documents(*enumerate(text for _, text in rows)).withColumns(
        {"source": source_col, "KEPT": lit("stale")}
    )
    result = collected(apply_quality_rules(measure_quality(documents_df)))
    assert len(result) == len(rows)
    assert {row.host for row in result if row.host_rejected} == {"spam.example"}
    assert all(
        row.kept == (row.text == SOUND and row.host != "spam.example") for row in result
    )
    assert all(row.base_failed == (row.text == SHORT) for row in result)


def test_reports_failed_rules_by_name(documents):
    texts = [
        None,
        "one two three " * 30,
        SOUND.replace(" ", " # "),
        SOUND + "\nsame" * 3,
    ]
    texts.append(SOUND.replace("word", "w" * 12))
    result_df = apply_quality_rules(
        measure_quality(documents(*enumerate(texts)).withColumn("source", lit("a")))
    )
    assert [row.failed_rules for row in result_df.orderBy("doc_id").collect()] == [
        ["too_short"],
        ["repetitive"],
        ["symbols"],
        ["duplicate_lines"],
        ["word_length"],
    ]


def test_beta_prior_recovers_failure_rate_distribution(frame):
    rng = random.Random(2)
    sizes = [rng.randint(1, 300) for _ in range(4000)]
    failure_rates = [rng.betavariate(2, 8) for _ in sizes]
    host_stats = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in zip(sizes, failure_rates)
    ]
    assert fit_beta_prior(frame(HOST_STATS_SCHEMA, *host_stats)) == pytest.approx(
        (0.2, 10), rel=0.1
    )
    assert fit_beta_prior(frame(HOST_STATS_SCHEMA, (100, 10), (200, 20))) == (
        0.1,
        STRONGEST_PRIOR,
    )


def test_extracts_normalized_host(frame):
    cases = {
        "HTTP://user@M.Site.example:80/p?q": "site.example",
        "m.example.": "m.example",
        "feed7": "feed7",
        "": None,
    }
    origins_df = frame("origin STRING", *zip(cases))
    assert (
        dict(origins_df.select("origin", extract_host(col("origin"))).collect())
        == cases
    )


def test_skewed_host_is_spread_across_partitions(spark, frame, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'unlisted', 'hot') AS host"
    )
    joined_df = attach_with_skew_handling(
        skewed_df, col("host"), frame("key STRING, n BIGINT", ("hot", 3600)), "n"
    )
    assert dict(joined_df.groupBy("n").count().collect()) == {3600: 3600, None: 400}
    assert get_largest_partition_share(joined_df) < 0.3


def test_empty_input(documents):
    assert (
        apply_quality_rules(
            measure_quality(documents().withColumn("source", lit("a")))
        ).count()
        == 0
    )
