"""Messages that pack many numbers into one row, for shuffles that would otherwise need a row per token.

A message holds all the data that one group of rows (``sender``) sends to another (``receiver``): ``size`` values
per binary column, packed to the minimum byte width. Sorted keys are range-partitioned and delta-encoded.
Responses preserve request order, so they do not need to include keys.
"""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import sliding_8byte_windows, lengths_to_offsets, find_runs
from tallyhouse.llm.texts import TextBuffer, build_binary_array

_LOW_BYTE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)


def schema(*columns: str) -> str:
    """Return the Spark DDL schema for messages with the given payload columns."""
    return ", ".join(
        [
            "receiver BIGINT",
            "sender BIGINT",
            "size BIGINT",
            *(f"{name} BINARY" for name in columns),
        ]
    )


def pack_numbers(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack integers or doubles into binary values of ``sizes`` numbers each, omitting high bytes that are all zero."""
    bits = np.ascontiguousarray(
        values, "<f8" if values.dtype.kind == "f" else "<i8"
    ).view("<u8")
    width = (int(bits.max(initial=0)).bit_length() + 7) // 8
    low_bytes = (
        np.ndarray(len(bits), f"V{width}", bits, strides=(8,)).copy()
        if width
        else bits[:0]
    )
    return build_binary_array(low_bytes.view(np.uint8), sizes * width)


def unpack_numbers(
    column: pa.Array | pa.ChunkedArray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Decode binary values from ``pack_numbers`` into a flat array. A null value decodes to zeros."""
    packed = TextBuffer(column)
    if not len(packed.data):
        return np.zeros(sizes.sum(), dtype)
    widths = packed.lengths // sizes
    bits = sliding_8byte_windows(packed.data, padding=1)
    if widths.min() == widths.max():
        return (bits[: -1 : widths[0]] & _LOW_BYTE_MASKS[widths[0]]).view(dtype)
    return (
        bits[lengths_to_offsets(np.repeat(widths, sizes))[:-1]]
        & np.repeat(_LOW_BYTE_MASKS[widths], sizes)
    ).view(dtype)


def pack_messages(
    sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one message per receiver. The values must already be grouped by receiver."""
    run_starts, sizes = find_runs(receivers)
    return _build_message_table(
        receivers[run_starts], np.full(len(run_starts), sender), sizes, columns
    )


def unpack_column(
    messages: pa.Table, column: str, dtype: type = np.int64
) -> np.ndarray:
    """Decode one payload column of all messages into a flat array."""
    return unpack_numbers(messages[column], messages["size"].to_numpy(), dtype)


def unpack_senders(messages: pa.Table) -> np.ndarray:
    """Return the sender of each packed value."""
    return np.repeat(messages["sender"].to_numpy(), messages["size"].to_numpy())


def scatter(
    sender: int, keys: np.ndarray, key_range: int, **columns: np.ndarray
) -> pa.Table:
    """Range-partition ascending, non-negative keys into messages, routing each to receiver ``key // key_range``."""
    receivers = keys // key_range
    deltas = np.minimum(np.diff(keys, prepend=0), keys - receivers * key_range)
    return pack_messages(sender, receivers, key=deltas, **columns)


def unpack_keys(messages: pa.Table, key_range: int) -> np.ndarray:
    """Decode the delta-encoded keys of messages from ``scatter`` into a flat array."""
    sizes = messages["size"].to_numpy()
    prefix_sums = lengths_to_offsets(unpack_column(messages, "key"))
    return prefix_sums[1:] + np.repeat(
        messages["receiver"].to_numpy() * key_range
        - prefix_sums[lengths_to_offsets(sizes)[:-1]],
        sizes,
    )


def build_responses(requests: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Build a response for each value received. Sorted by ``sender``, responses align with the scattered keys."""
    return _build_message_table(
        requests["sender"], requests["receiver"], requests["size"].to_numpy(), columns
    )


def _build_message_table(
    receivers: np.ndarray,
    senders: np.ndarray,
    sizes: np.ndarray,
    columns: dict[str, np.ndarray],
) -> pa.Table:
    payload = {name: pack_numbers(values, sizes) for name, values in columns.items()}
    return pa.table(
        {"receiver": receivers, "sender": senders, "size": sizes, **payload}
    )
