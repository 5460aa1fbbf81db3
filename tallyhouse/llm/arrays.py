"""The few array routines that tasks need beyond numpy's own."""

from collections.abc import Iterator

import numpy as np

# Fingerprints leave the top bits of a signed 64-bit integer free.
FINGERPRINT_BITS = 60


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of each pair, end to end."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum(), dtype=np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def is_run_start(values: np.ndarray) -> np.ndarray:
    """For each value, whether it differs from the one before."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable ``argsort`` of evenly spread keys that are not negative, and the keys in that order.

    Sorting values is several times faster than sorting indices. So each index rides in its key's low bits, and the
    few keys that only those bits would have told apart are put right afterwards.
    """
    if not len(keys):
        return np.empty(0, np.int64), keys
    index_bits = len(keys).bit_length()
    spread = keys - keys.min()
    dropped = max(int(spread.max()).bit_length() + index_bits - 63, 0)
    order = np.sort(spread >> dropped << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        return order[mended], ordered[mended]
    return order, ordered


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each stretch between neighbouring offsets, which together cover all values; 0 if it is empty."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, touching: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, in order. Spans that only meet stay apart unless ``touching``."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    apart = starts[1:] > ends[:-1] if touching else starts[1:] >= ends[:-1]
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of at most ``limit`` weight; a heavier item is a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_8byte_windows(
    data: np.ndarray, dtype: str = "<u8", padding: int = 0
) -> np.ndarray:
    """The eight bytes from each position on as an integer, with zeros past the end and ``padding`` more places."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers in which each bit affects all others (SplitMix64's multipliers)."""
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def hash_windows(hashes: np.ndarray, window: int, covered: int = 1) -> np.ndarray:
    """From hashes of all runs of ``covered`` items, those of all runs of ``window``, by repeated doubling."""
    while covered < window:
        step = min(covered, window - covered)
        hashes = mix_hashes(hashes[:-step] + np.uint64(covered)) + hashes[step:]
        covered += step
    return hashes


def to_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """The leading bits of unsigned 64-bit hashes, as signed integers that are never negative."""
    return (hashes >> np.uint64(64 - FINGERPRINT_BITS)).view(np.int64)
