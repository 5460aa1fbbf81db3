"""Test suffix sorting against Python's built-in sort, and substring deduplication against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import generate_overlapping_documents, prose

BYTE_PATTERNS = st.sampled_from([b"\0", b"a", b"ab", b"\xff\0c", b"abaab"])
REPEATED_PATTERNS = st.lists(st.tuples(BYTE_PATTERNS, st.integers(1, 90)), max_size=8)


def brute_force_deduplicate(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[pos : pos + length]
        for _, data in encoded
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data) + 1, bool)
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False)).tolist()
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def outcome(row):
    return (
        row.doc_id,
        row.n_bytes,
        tuple(map(tuple, row.removed_spans)),
        bytes(row.kept_bytes or b""),
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60, database=None)
@given(REPEATED_PATTERNS, st.sampled_from([3, 40, 1000]))
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size):
    data = b"".join(pattern * repeats for pattern, repeats in runs)
    buckets = list(
        SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
            np.ones(len(data), bool), bucket_size
        )
    )
    assert all(len(bucket) <= 2 * bucket_size for bucket in buckets)
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(data)), key=lambda pos: data[pos:]
    )


@pytest.mark.parametrize(
    ("seed", "length", "block_bytes"),
    [(1, 200, 1 << 20), (2, 200, 2400), (3, 50, 6000), (4, 9, 900), (5, 2, 9000)],
)
def test_matches_brute_force_across_block_sizes(
    documents, collected, seed, length, block_bytes
):
    rows = generate_overlapping_documents(seed)
    result_df = remove_repeated_bytes(
        documents(*rows), length=length, block_bytes=block_bytes
    )
    assert Counter(map(outcome, collected(result_df))) == Counter(
        brute_force_deduplicate(rows, length)
    )


def test_matches_brute_force_with_frequent_boilerplate(documents, collected):
    rng = random.Random(6)
    passage, line = prose(rng, 50), prose(rng, 15)
    rows = [
        (n, prose(rng, 30) + (passage, line, "")[n % 3] + prose(rng, 30))
        for n in range(240)
    ]
    result_df = remove_repeated_bytes(documents(*rows), block_bytes=12_000)
    assert Counter(map(outcome, collected(result_df))) == Counter(
        brute_force_deduplicate(rows, 200)
    )


def test_repeats_can_overlap_but_not_cross_document_boundaries(documents):
    rows = [(1, "q" * 201), (2, "r" * 200), (3, "s" * 150), (4, "s" * 150), (5, None)]
    result = dict(
        remove_repeated_bytes(documents(*rows)).select("doc_id", "text").collect()
    )
    assert result == {1: "", 2: "r" * 200, 3: "s" * 150, 4: "s" * 150, 5: None}


def test_partial_utf8_character_is_dropped_from_text(documents):
    result = (
        remove_repeated_bytes(documents((1, "1abcdé2"), (2, "3abcdè4")), length=5)
        .orderBy("doc_id")
        .first()
    )
    assert (bytes(result.kept_bytes), result.text) == (b"1\xa92", "12")


def test_deduplicates_document_spanning_multiple_blocks(documents, collected):
    long_text = prose(random.Random(7), 40_000, vocabulary=5000)
    rows = [
        (1, long_text + long_text[32_000:33_500] + "=" * 100_000),
        (2, long_text[-700:]),
    ]
    result_df = remove_repeated_bytes(documents(*rows), block_bytes=1 << 16)
    assert Counter(map(outcome, collected(result_df))) == Counter(
        brute_force_deduplicate(rows, 200)
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_bytes(documents()).count() == 0
