"""Varint encoding for lists of non-negative integers: seven data bits per byte, plus a high continuation bit."""

import numpy as np
import pyarrow as pa

from crossledger.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Varint-encode each slice of ``values`` delimited by ``offsets``. Values must be in [0, 2^31)."""
    byte_lengths = 1 + sum(values >= 1 << bits for bits in (7, 14, 21, 28))
    byte_offsets = sizes_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values & 0x7F | has_more << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return pack_binary(data, byte_offsets[offsets])


def unpack_varints(column: pa.Array) -> pa.ListArray:
    """Decode each binary value into a list of integers."""
    data, offsets = unpack_binary(column, np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(data <= 0x7F) + 1)
    values = np.zeros(len(byte_offsets) - 1, np.int32)
    pending = np.arange(len(values))
    for byte_idx in range(5):
        current_bytes = data[byte_offsets[pending] + byte_idx]
        values[pending] |= (current_bytes & 0x7F).astype(np.int32) << 7 * byte_idx
        pending = pending[current_bytes > 0x7F]
    return to_list_array(values, np.searchsorted(byte_offsets, offsets))
