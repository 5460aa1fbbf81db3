"""Test chunking against the reference tokenizer, and sequence packing for round trips, limits and efficiency."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from tallyhouse.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachingTokenizer,
    tokenize_and_chunk,
)
from tests.llm.corpora import generate_overlapping_documents, prose

FRAGMENTS = [
    *"aZ9'.,!?-<|> \n\x1c\x85 ́İΣßK🙂",
    "'S",
    "'ll",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_reference_token_ids(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    caching_tokenizer = CachingTokenizer(get_tokenizer_path(name).read_text())

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        ids, counts = caching_tokenizer.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_token_ids_match()


def test_packed_sequences_preserve_all_document_tokens(documents):
    rows = [
        *generate_overlapping_documents(1, count=25),
        (1000, "a " * 63),
        (1001, "a " * 64),
    ]
    rows.append((1002, prose(random.Random(1), 9000)))
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(*rows), max_tokens=64),
        SequenceCapacity(64),
        pieces_per_task=200,
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        assert [p.offset for p in sequence.pieces] == np.cumsum(
            [0] + [p.length for p in sequence.pieces]
        )[:-1].tolist()
        actual.update(
            (p.doc_id, p.piece, tuple(ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    assert actual == expected
    assert packed_df.where("start != 64 * piece").count() == 0


def test_packing_uses_best_fit_not_first_fit():
    sequence_ids, offsets = pack_best_fit(
        np.array([7, 4, 4, 2, 3]), SequenceCapacity(10)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 1, 1, 0],
        [0, 0, 4, 8, 7],
    )


def test_secondary_capacities_break_token_capacity_ties():
    lengths = np.array([8, 4, 4, 1])
    assert (
        pack_best_fit(lengths, SequenceCapacity(10, documents=4, weights=(1, 1, 0)))[0][
            -1
        ]
        == 1
    )
    assert (
        pack_best_fit(lengths, SequenceCapacity(10, documents=4, weights=(1, 0, 1)))[0][
            -1
        ]
        == 0
    )


def test_packing_enforces_capacity_limits():
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 500))[::-1]
    sequence_ids, _ = pack_best_fit(
        lengths, SequenceCapacity(100, documents=3, attention=3000)
    )
    for piece_lengths in (
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ):
        assert (
            piece_lengths.sum() <= 100
            and len(piece_lengths) <= 3
            and ((piece_lengths**2).sum() <= 3000 or len(piece_lengths) == 1)
        )
    with pytest.raises(ValueError, match="at most 100"):
        pack_best_fit(np.array([101]), SequenceCapacity(100))


def test_sequence_count_is_near_optimal():
    lengths = np.sort(
        np.minimum(
            np.random.default_rng(2).lognormal(6.5, 1, 5000).astype(int) + 1, 4096
        )
    )[::-1]
    assert (
        pack_best_fit(lengths, SequenceCapacity())[0].max() + 1
        <= 1.002 * lengths.sum() / 4096
    )


def test_empty_input_returns_no_rows(documents):
    assert pack_pieces(tokenize_and_chunk(documents())).count() == 0
