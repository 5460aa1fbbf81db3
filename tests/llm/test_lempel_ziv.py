"""Test removal of passages duplicated from earlier documents against a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.lempel_ziv import remove_earlier_passages
from tests.llm.corpora import generate_overlapping_documents, prose
from tests.support import get_executed_plan


def brute_force_deduplicate(rows, window):
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_id_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_id_by_ngram.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        removed_positions = {
            pos
            for s in starts
            if first_doc_id_by_ngram[words[s : s + window]] < doc_id
            for pos in range(s, s + window)
        }
        yield doc_id, len(words), frozenset(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def outcome(row):
    removed_positions = frozenset(
        pos for start, end in row.removed_spans for pos in range(start, end)
    )
    assert all(
        span.end < next_span.start
        for span, next_span in zip(row.removed_spans, row.removed_spans[1:])
    )
    return (
        row.doc_id,
        row.n_words,
        removed_positions,
        tuple((row.text or "").encode().split()),
    )


@pytest.mark.parametrize(
    ("seed", "window", "block_bytes"),
    [(1, 13, 3000), (2, 13, 1 << 20), (3, 4, 700), (4, 1, 5000)],
)
def test_matches_brute_force_across_block_sizes(
    documents, collected, seed, window, block_bytes
):
    rows = generate_overlapping_documents(seed)
    result_df = remove_earlier_passages(
        documents(*rows), window=window, block_bytes=block_bytes
    )
    assert Counter(map(outcome, collected(result_df))) == Counter(
        brute_force_deduplicate(rows, window)
    )


def test_detects_passage_spanning_factor_boundary(documents):
    rows = [(1, "a b c d"), (2, "c d e"), (3, "a b c d e\nf")]
    result = (
        remove_earlier_passages(documents(*rows), window=3).where("doc_id = 3").first()
    )
    assert (result.text, result.removed_spans) == ("f", [(0, 5)])


def test_preserves_null_texts_and_whitespace_outside_removed_spans(documents):
    rows = [(1, "p q r"), (2, " keep\tthis\np  q r\n\nand  that "), (3, None), (4, "")]
    result = dict(
        remove_earlier_passages(documents(*rows), window=3)
        .select("doc_id", "text")
        .collect()
    )
    assert result == {1: "p q r", 2: " keep\tthis\nand  that ", 3: None, 4: ""}


def test_handles_document_much_larger_than_block_size(documents, collected):
    long_text = prose(random.Random(5), 150_000, vocabulary=5000)
    rows = [(1, long_text[-900:]), (2, long_text), (3, long_text[:2000] + " other")]
    result_df = remove_earlier_passages(documents(*rows), block_bytes=1 << 16)
    assert Counter(map(outcome, collected(result_df))) == Counter(
        brute_force_deduplicate(rows, 13)
    )


def test_empty_input(documents):
    assert remove_earlier_passages(documents()).count() == 0


def test_reuses_text_shuffle_across_passes(documents):
    assert (
        get_executed_plan(remove_earlier_passages(documents((1, "a"), (2, "b")))).count(
            "ReusedExchange"
        )
        == 2
    )
