"""NumPy helpers for processing one Arrow batch at a time inside a Spark task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a slice of text and its derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers for weighting hashes by position."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices, each holding one text plus at most ``max_bytes`` more."""
    end_offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )[1:]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(end_offsets // max_bytes).tolist())
    )


def apply_in_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a function to a column one slice at a time to limit peak memory usage."""
    result = pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in iter_slices(texts)]
    )
    release_memory()
    return result


def with_memory_release(func: BatchFunction) -> BatchFunction:
    """Wrap a ``mapInArrow`` function to call ``release_memory`` at the end of its task."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Return freed memory to the operating system.

    An executor keeps idle Python workers for each kind of task, and each worker's allocator would
    otherwise retain its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column. Nulls are empty."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    if not len(column) or not data_buffer:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_records(keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and one binary value of packed fixed-width records per key.

    ``keys`` must be sorted. Spark's per-row overhead far exceeds a record of a few bytes, so
    records are packed before the shuffle.
    """
    key_offsets = run_offsets(keys)
    byte_offsets = (key_offsets * (records.nbytes // max(len(records), 1))).astype(
        np.int64
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.tobytes())]
    packed = pa.Array.from_buffers(pa.large_binary(), len(key_offsets) - 1, buffers)
    return keys[key_offsets[:-1]].astype(np.int64), packed.cast(pa.binary())


def unpack_records(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    """Unpack a binary column into a flat array of records, preserving order."""
    return get_bytes_and_offsets(packed)[0].view(dtype)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at every offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text. Nulls are treated as empty."""
    return pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offsets into the hash array.

    A word is a run of bytes not in ``separators``, which must include the space character.
    """
    data, text_offsets = get_bytes_and_offsets(pad_with_spaces(texts))
    word_mask = data.tobytes().translate(
        bytes(byte not in separators for byte in range(256))
    )
    word_bounds = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool))) + 1
    starts = word_bounds[0::2]
    ends = word_bounds[1::2]

    # Read words in 8-byte chunks and hash each chunk with its distance from the end of the word.
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(n_chunks)
    chunk_starts = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    bytes_remaining = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    chunks = sliding_uint64(data)[chunk_starts] << (
        64 - 8 * np.minimum(bytes_remaining, 8)
    )
    return np.add.reduceat(
        splitmix64(splitmix64(chunks) + bytes_remaining), chunk_offsets[:-1]
    ), np.searchsorted(starts, text_offsets)


def map_characters(
    texts: pa.Array, char_to_int: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map each character of valid UTF-8 texts to an integer; return the values and text offsets."""
    joined = get_bytes_and_offsets(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint32)
    lookup_table[distinct_code_points] = [
        char_to_int(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return lookup_table[code_points], sizes_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )
