"""NumPy and Arrow helpers for vectorized processing of text batches within a Spark task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def make_batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``slice_bytes`` of whole texts at a time.

    Working memory scales with the slice size or the longest text, regardless of Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[batch_slice])

    return F.arrow_udf(process_batches, return_type)


def slice_by_bytes(values: pa.Array, slice_bytes: int) -> list[slice]:
    """Split an array of non-null strings into consecutive slices of about ``slice_bytes`` bytes."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1] // slice_bytes
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), len(values)]
        )
    ]


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's data buffer and zero-based offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers; the inverse of :func:`to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Group values into lists at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray, keep_mask: np.ndarray
) -> WordBatch:
    """Split texts before each byte in ``start_mask``; keep tokens whose first byte is in ``keep_mask``."""
    start_mask[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(start_mask)
    token_mask = keep_mask[starts]
    words = (
        from_buffers(data, np.append(starts, len(data)))
        .filter(token_mask)
        .dictionary_encode()
    )
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        starts[token_mask].searchsorted(offsets),
    )


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> WordBatch:
    """Tokenize texts into maximal runs of word bytes, as defined by a 256-entry boolean mask."""
    data, offsets = to_buffers(texts)
    in_word = word_byte_mask[data]
    return split_at_boundaries(data, offsets, run_start_mask(in_word), in_word)


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to offsets: their cumulative sum with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the offsets of contiguous groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each contiguous group of integers or booleans. Empty groups sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first appearance and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
