"""NumPy and Arrow helpers for processing batches of text inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at once, to bound memory use. Individual texts are never split.
SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)
_LOW_BYTES = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += _SPLITMIX[0]
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX[1]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX[2]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its parent list, given the list sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def iter_row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that split ``texts`` into chunks of roughly ``max_bytes`` each."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise([*find_runs(offsets // max_bytes)[0], len(texts)]):
        yield slice(int(start), int(end))
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain this batch's memory.
    pa.default_memory_pool().release_unused()


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each text, preserving nulls."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, pa.large_string()) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(
        prefix_scalar, texts.cast(pa.large_string()), suffix_scalar, separator
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Build a list array by splitting ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values, mask=null_mask
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words, in order, and the word count of each text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Nulls are treated as empty.
    """
    # Words are read eight bytes at a time; the padding keeps the last read inside the buffer.
    data, offsets = to_byte_buffer(
        wrap_texts(pc.ascii_lower(texts.fill_null("")), "", " " * 8)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * local_indices(chunk_counts)
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    uint64_view = np.ndarray(
        max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,)
    )
    chunk_hashes = mix_hash(
        (uint64_view[chunk_starts] & _LOW_BYTES[np.minimum(remaining, 8)])
        ^ mix_hash(remaining)
    )
    return np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]), np.diff(
        np.searchsorted(starts, offsets)
    )
