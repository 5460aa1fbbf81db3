"""Test code lengths against a byte-level reference PPM coder, and cases where the language is undetermined."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language_id import identify_language, train_language_model
from tests.llm.corpora import EDGE_CASE_TEXTS

LABELLED_SCHEMA = "lang STRING, text STRING"
SENTENCES = {
    "de": [
        "Der Zug fährt über die Brücke.",
        "Die Kinder spielen draußen mit dem Hund.",
        "ab",
    ],
    "en": [
        "The train is crossing the bridge.",
        "The children are playing outside with the dog.",
    ],
}
ROWS = [(lang, text) for lang, texts in SENTENCES.items() for text in texts]


def compute_code_length_bits(training_texts, text, order):
    counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                counts[data[pos - length : pos]][byte] += 1
    bits, data = 0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if next_byte_counts := counts.get(data[pos - length : pos]):
                total = len(next_byte_counts) + sum(
                    count
                    for symbol, count in next_byte_counts.items()
                    if symbol not in excluded
                )
                bits += math.log2(
                    total / next_byte_counts.get(byte, len(next_byte_counts))
                )
                if byte in next_byte_counts:
                    break
                excluded |= next_byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference_coder(frame, order):
    invalid_rows = [(None, "ignored"), ("fr", None), ("fr", "")]
    model = train_language_model(
        frame(LABELLED_SCHEMA, *ROWS, *ROWS, *invalid_rows), order=order
    )
    texts = ["The dog is with the Kinder.", "über", *filter(None, EDGE_CASE_TEXTS), ""]
    expected = [
        [
            compute_code_length_bits(training_texts, text, order)
            for training_texts in SENTENCES.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_next_byte_probabilities_sum_to_one(frame):
    model = train_language_model(frame(LABELLED_SCHEMA, *ROWS))
    for context in (b"", b"The ", b"zzth"):
        bits = model.code_lengths(
            pa.array([context, *(context + bytes([byte]) for byte in range(256))])
        )
        assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx([1, 1])


def test_predicts_language_and_marks_texts_without_letters_undetermined(
    frame, documents, collected
):
    model = train_language_model(frame(LABELLED_SCHEMA, *ROWS))
    mostly_german = "The dog. " * 2000 + "Die Kinder fahren über die Brücke. " * 90_000
    rows = [
        (1, "the bridge is outside"),
        (1, "the bridge is outside"),
        (None, mostly_german),
        (3, None),
        (4, "12 !"),
    ]
    result = collected(identify_language(documents(*rows), model))
    assert [row.lang_pred for row in result] == ["en", "en", "de", "und", "und"]
    assert [row.lang_score for row in result] == pytest.approx(
        [1, 1, 1, 0, 0], abs=1e-6
    )


def test_breaks_language_ties_alphabetically(frame, documents):
    model = train_language_model(frame(LABELLED_SCHEMA, ("b", "same"), ("a", "same")))
    assert identify_language(documents((1, "some")), model).select(
        "lang_pred", "lang_score"
    ).first() == ("a", 0.5)


def test_sampling_limits_model_size_and_retains_all_languages(frame):
    rows = [
        *(("many", f"text number {n}") for n in range(500)),
        ("one", "".join(map(chr, range(32, 127))) * 50),
    ]
    model = train_language_model(
        frame(LABELLED_SCHEMA, *rows), order=2, max_training_chars=80
    )
    assert {
        lang: 0 < len(tree.strings) <= 3 * 40 for lang, tree in model.trees.items()
    } == {"many": True, "one": True}
    with pytest.raises(ValueError, match="languages"):
        train_language_model(frame(LABELLED_SCHEMA, *rows), max_languages=1)


def test_empty_tables(frame, documents):
    model = train_language_model(frame(LABELLED_SCHEMA))
    assert identify_language(documents((1, "word")), model).select(
        "lang_pred", "lang_score"
    ).first() == ("und", 0)
    assert identify_language(documents(), model).count() == 0
