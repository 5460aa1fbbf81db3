"""Test message packing round trips, and array helpers against reference implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import merge_spans, sort_with_indices

KEYS = st.integers(0, 2**63 - 1) | st.integers(0, 300)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 1)), min_size=1)
)
def test_integers_of_any_width_round_trip(batches):
    tables = [
        parcels.pack_messages(
            7, np.arange(len(batch)) // 3, value=np.array(batch, np.int64)
        )
        for batch in batches
    ]
    assert parcels.unpack_column(pa.concat_tables(tables), "value").tolist() == [
        value for batch in batches for value in batch
    ]


@hypothesis_settings
@given(
    st.lists(st.sets(KEYS, min_size=1).map(sorted), min_size=1, max_size=4),
    st.sampled_from([100, 2**61 + 1]),
)
def test_responses_align_with_scattered_keys(keys_by_sender, key_range):
    requests = pa.concat_tables(
        parcels.scatter(sender, np.array(keys), key_range)
        for sender, keys in enumerate(keys_by_sender)
    )
    requests_by_receiver = [
        requests.filter(pc.field("receiver") == receiver)
        for receiver in requests["receiver"].unique()
    ]
    responses = pa.concat_tables(
        parcels.build_responses(batch, half=parcels.unpack_keys(batch, key_range) / 2)
        for batch in requests_by_receiver
    )
    for sender, keys in enumerate(keys_by_sender):
        batch = responses.filter(pc.field("receiver") == sender).sort_by("sender")
        assert parcels.unpack_column(batch, "half", np.float64).tolist() == [
            key / 2 for key in keys
        ]


@hypothesis_settings
@given(st.lists(KEYS))
def test_sort_with_indices_matches_stable_sort(keys):
    indices, sorted_keys = sort_with_indices(np.array(keys, np.int64))
    assert (indices.tolist(), sorted_keys.tolist()) == (
        sorted(range(len(keys)), key=keys.__getitem__),
        sorted(keys),
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))), st.booleans())
def test_merged_spans_preserve_coverage_without_overlap(spans, merge_adjacent):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = [
        pos
        for start, end in zip(*merge_spans(starts, starts + lengths, merge_adjacent))
        for pos in range(start, end)
    ]
    assert covered == sorted(
        {pos for start, length in spans for pos in range(start, start + length)}
    )
