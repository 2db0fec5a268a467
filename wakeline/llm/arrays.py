"""NumPy and Arrow helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_indices(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return a matching index in `values` for each element of `wanted`, or -1 if not found."""
    if not len(values):
        return np.full(len(wanted), -1)
    sort_order = np.argsort(values)
    indices = sort_order[
        np.searchsorted(values[sort_order], wanted).clip(max=len(values) - 1)
    ]
    return np.where(values[indices] == wanted, indices, -1)


def list_lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list in an Arrow array, or 0 for nulls."""
    return list_array.value_lengths().fill_null(0).to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
