"""Blockwise suffix sorting with a difference cover sample (Kärkkäinen 2007), for the text within a single task.

For any two positions there is a shift below ``PERIOD`` that moves both into the sample. Once the sampled suffixes
are ranked, two suffixes that share their first ``PERIOD`` bytes can be ordered by comparing two ranks, however long
their common prefix is. Buckets can therefore be sorted one at a time without materializing the full suffix array.
"""

from collections.abc import Callable, Iterator

import numpy as np

from tallyhouse.llm.arrays import (
    sliding_8byte_windows,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

PERIOD = 64
# Every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_PLACE_IN_COVER = np.cumsum(_IN_COVER) - 1
_REACHES_COVER = _IN_COVER[(np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD]
_COVER_SHIFT_TABLE = (
    (_REACHES_COVER[:, None] & _REACHES_COVER).argmax(axis=2).astype(np.int8)
)


class SuffixSorter:
    """Sorts the suffixes of a byte array. The difference cover sample is ranked on construction."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._words = sliding_8byte_windows(data, ">u8", PERIOD)
        sample = (np.arange(0, len(data), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(len(sample) + 1, np.int32)
        self._rank_sample(sample[sample < len(data)])

    def buckets(
        self, mask: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the positions selected by ``mask``, in buckets of at most ``2 * bucket_size``.

        Suffixes are range-partitioned by their first two bytes. Oversized buckets are split around a pivot suffix.
        """
        prefixes = np.ndarray(self._size, ">u2", self._words.base, strides=(1,)).astype(
            np.uint16
        )
        prefix_offsets = lengths_to_offsets(
            np.bincount(prefixes[mask], minlength=1 << 16)
        )
        prefix_to_bucket = np.cumsum(is_run_start(prefix_offsets[:-1] // bucket_size))
        bucket_ids = (
            prefix_to_bucket.astype(np.min_scalar_type(prefix_to_bucket[-1]))[prefixes]
            * mask
        )
        for bucket_id in range(1, prefix_to_bucket[-1] + 1):
            stack = [np.flatnonzero(bucket_ids == bucket_id)]
            while stack:
                bucket = stack.pop()
                if len(bucket) > 2 * bucket_size:
                    signs = self._compare(bucket, bucket[len(bucket) // 2])
                    stack += [bucket[signs > 0], bucket[signs == 0], bucket[signs < 0]]
                elif len(bucket):
                    yield self._sorted(bucket)

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then break ties by prefix doubling.

        Doubling works because a sample position plus a multiple of ``PERIOD`` is also a sample position.
        """
        start_mask = self._sort_by_bytes(sample)
        indices, step = np.arange(len(sample)), PERIOD
        while len(sample):
            self._ranks[_sample_index(sample)] = np.maximum.accumulate(
                np.where(start_mask, indices, 0)
            )
            tied = _find_tied_indices(start_mask)
            sample = sample[tied]
            start_mask = start_mask[tied]
            indices = indices[tied]
            _refine_groups(sample, start_mask, self._rank_at(sample + step))
            step *= 2

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all remaining ties at once by sample ranks."""

        def compare_to_pivot(
            suffixes: np.ndarray, start_mask: np.ndarray, _: int
        ) -> np.ndarray:
            starts = np.flatnonzero(start_mask)
            sizes = np.diff(starts, append=len(start_mask))
            return self._compare_ranks(
                suffixes, np.repeat(suffixes[starts + sizes // 2], sizes)
            )

        _break_ties(bucket, self._sort_by_bytes(bucket), compare_to_pivot, len(bucket))
        return bucket

    def _sort_by_bytes(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort in place by the first ``PERIOD`` bytes and return a mask of where each equal-prefix group starts."""
        start_mask = np.arange(len(suffixes)) == 0
        _break_ties(
            suffixes,
            start_mask,
            lambda tied, _, i: self._words[tied + 8 * i].astype(np.uint64),
            PERIOD // 8,
        )
        return start_mask

    def _compare(self, suffixes: np.ndarray, pivot: int) -> np.ndarray:
        """Return -1, 0 or 1 for each suffix that is less than, equal to or greater than the pivot."""
        signs = self._compare_ranks(suffixes, np.array([pivot]))
        for depth in reversed(range(0, PERIOD, 8)):
            suffix_words = self._words[suffixes + depth]
            pivot_word = self._words[pivot + depth]
            signs[suffix_words < pivot_word], signs[suffix_words > pivot_word] = -1, 1
        return signs

    def _compare_ranks(self, suffixes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        shifts = _COVER_SHIFT_TABLE[suffixes & (PERIOD - 1), pivots & (PERIOD - 1)]
        return np.sign(
            self._rank_at(suffixes + shifts) - self._rank_at(pivots + shifts)
        )

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Ranks decrease past the end, so a suffix sorts before any that it is a prefix of."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)


def find_repeated_windows(
    data: np.ndarray, occurrences: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose ``length``-byte window occurs at least twice, weighted by ``occurrences``.

    Suffixes with a common prefix are adjacent in the suffix array. Every position with a nonzero occurrence count
    must have at least ``length`` bytes remaining.
    """
    is_repeated = occurrences > 1
    suffixes = np.empty(0, np.int64)
    windows = np.ndarray(
        max(len(data) - length + 1, 0), f"V{length}", data, strides=(1,)
    )
    for bucket in SuffixSorter(data).buckets(occurrences > 0):
        suffixes = np.concatenate([suffixes[-1:], bucket])
        last_byte_matches = np.flatnonzero(~is_run_start(data[suffixes + length - 1]))
        left = suffixes[last_byte_matches - 1]
        right = suffixes[last_byte_matches]
        is_equal = windows[left] == windows[right]
        is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
    return is_repeated


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _PLACE_IN_COVER[positions & (PERIOD - 1)]
    )


def _find_tied_indices(start_mask: np.ndarray) -> np.ndarray:
    """Return the indices that belong to groups with more than one element."""
    return np.flatnonzero(~(start_mask & np.roll(start_mask, -1)))


def _break_ties(
    suffixes: np.ndarray,
    start_mask: np.ndarray,
    key: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    max_iter: int,
) -> None:
    """Refine groups in place by ``key(tied, tied_start_mask, iteration)`` until no ties remain, up to ``max_iter``."""
    indices = _find_tied_indices(start_mask)
    for iteration in range(max_iter):
        if not len(indices):
            return
        tied = suffixes[indices]
        tied_start_mask = start_mask[indices]
        if _refine_groups(tied, tied_start_mask, key(tied, tied_start_mask, iteration)):
            suffixes[indices], start_mask[indices] = tied, tied_start_mask
            indices = indices[_find_tied_indices(tied_start_mask)]


def _refine_groups(
    suffixes: np.ndarray, start_mask: np.ndarray, keys: np.ndarray
) -> bool:
    """Sort each group in place by key and split it where the key changes. Return whether any group was split."""
    key_changes = np.flatnonzero(is_run_start(keys) & ~start_mask)
    if not len(key_changes):
        return False
    bounds = np.append(np.flatnonzero(start_mask), len(start_mask))
    groups = np.cumsum(start_mask, dtype=np.int32)[key_changes] - 1
    groups = groups[is_run_start(groups)]
    sizes = bounds[groups + 1] - bounds[groups]
    indices = concat_ranges(bounds[groups], sizes)
    # Two single-key sorts (by key, then by packed group and key rank) are much faster than one two-key sort.
    by_key = np.argsort(keys[indices])
    by_group = np.sort(
        np.repeat(np.arange(len(groups)) << 32, sizes)[by_key] | np.arange(len(indices))
    )
    sorted_indices = indices[by_key[by_group & 0xFFFFFFFF]]
    suffixes[indices] = suffixes[sorted_indices]
    start_mask[indices] |= is_run_start(keys[sorted_indices])
    return True
