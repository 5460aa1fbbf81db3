"""Test benchmark contamination detection against brute-force n-gram matching."""

import re
from collections import Counter

import pytest

from tallyhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import generate_overlapping_documents
from tests.support import assert_rows_equal, get_executed_plan, get_shuffled_columns

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items):
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items
        ):
            window_size = min(len(item_words), 13)
            windows = [
                item_words[start : start + window_size]
                for start in range(len(item_words) - window_size + 1)
            ]
            for start in range(len(words) - window_size + 1):
                if window_size and words[start : start + window_size] in windows:
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids - {None})
        ), 0 < len(words) <= 20 * len(matched_positions)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_matches_brute_force_with_and_without_broadcast(
    frame, documents, collected, settings, max_broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = generate_overlapping_documents(1, count=30)
    items = [
        (n, rows[n][1][:length].upper().replace(" ", ", "))
        for n, length in enumerate([400, 30])
    ]
    items += [
        (10, rows[4][1]),
        (9, rows[4][1]),
        (9, rows[4][1]),
        (7, "AB ab"),
        (None, "x"),
        (5, None),
        (6, "?!"),
    ]
    result_df = find_contamination(
        documents(*rows),
        frame(BENCHMARK_SCHEMA, *items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in collected(result_df)
    ]
    assert Counter(actual) == Counter(brute_force_contamination(rows, items))
    plan = get_executed_plan(result_df)
    assert ("BroadcastHashJoin" in plan) == bool(max_broadcast_bytes) and not re.search(
        "Python|Arrow", plan
    )


def test_text_is_not_shuffled_when_not_selected(frame, documents, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    flagged_df = find_contamination(
        documents((1, "a leak"), (2, "clean")), frame(BENCHMARK_SCHEMA, (1, "leak"))
    )
    shuffles = get_shuffled_columns(
        flagged_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert shuffles and not any({"text", "words"} & columns for columns in shuffles)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_preserves_counts_for_short_empty_and_duplicate_documents(
    frame, documents, settings, max_broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a"),
        (None, "a b c"),
        (None, None),
        (2, ""),
        (3, "?!"),
        (4, "v w x y z"),
    ]
    benchmark_df = frame(BENCHMARK_SCHEMA, (7, "a b"), (8, "a b c d"))
    flagged_df = find_contamination(
        documents(*rows), benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    )
    contaminated = ("[{0, 2}]", "[7]", True)
    clean = ("[]", "[]", False)
    assert_rows_equal(
        flagged_df.selectExpr(
            "doc_id", "n_words", "string(hit_spans)", "string(item_ids)", "contaminated"
        ),
        [(*row, *contaminated) for row in [(1, 2), (1, 2), (None, 3)]]
        + [(*row, *clean) for row in [(1, 1), (None, 0), (2, 0), (3, 0), (4, 5)]],
    )


def test_contamination_threshold_is_five_percent_of_words(frame, documents):
    rows = [
        (1, "leak " + "w " * 19),
        (2, "leak " + "w " * 20),
        (3, None),
        (4, "w " * 200_000 + "leak"),
    ]
    flagged_df = find_contamination(
        documents(*rows), frame(BENCHMARK_SCHEMA, (1, "Leak."))
    )
    assert dict(drop_contaminated(flagged_df).select("doc_id", "n_hit").collect()) == {
        2: 1,
        3: 0,
        4: 1,
    }


def test_span_removal_preserves_remaining_text(frame, documents):
    rows = [
        (1, " (Keep) WHAT, is it?\nKeep: too; what is it"),
        (2, "What is... that"),
        (3, None),
    ]
    flagged_df = find_contamination(
        documents(*rows), frame(BENCHMARK_SCHEMA, (1, "what is it"))
    )
    cleaned_texts = dict(
        remove_contaminated_spans(flagged_df).select("doc_id", "text").collect()
    )
    assert cleaned_texts == {1: " (Keep) Keep: too; ", 2: "What is... that", 3: None}


def test_empty_tables(frame, documents):
    assert (
        find_contamination(documents(), frame(BENCHMARK_SCHEMA, (1, "a"))).count() == 0
    )
    row = find_contamination(documents((1, "a b")), frame(BENCHMARK_SCHEMA)).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
