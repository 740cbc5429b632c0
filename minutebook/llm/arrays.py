"""Ragged arrays stored as flat values and offsets for zero-copy sharing between Arrow and NumPy."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array without nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
