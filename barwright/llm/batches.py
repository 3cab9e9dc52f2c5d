"""Vectorized tokenization and hashing of Arrow string arrays with numpy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordSpans(NamedTuple):
    """Byte ranges of the words in ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**31
) -> Iterator[slice]:
    """Yield row slices within the byte and row limits; an oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        cutoff = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = int(np.clip(cutoff, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from ``data`` and ``offsets``."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def runs(data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray) -> WordSpans:
    """Find the maximal runs of word bytes that do not cross a text boundary."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, offsets = text_bytes(texts)
    return runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next element."""
    return mix64(prefix_hashes * _GOLDEN_RATIO_64 + next_hashes)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty range of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(pos: np.ndarray, stops: np.ndarray) -> np.ndarray:
        remaining = (stops - pos).astype(np.uint64)
        return mix64(
            (u64_view[pos] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, ends)
    long_idx = np.flatnonzero(ends - starts > 8)
    if len(long_idx):
        bounds = sizes_to_offsets((ends[long_idx] - starts[long_idx] - 1) // 8)
        word_idx = segment_ids(bounds)
        pos = starts[long_idx][word_idx] + 8 * (
            np.arange(len(word_idx)) - bounds[word_idx] + 1
        )
        tail_hashes = np.add.reduceat(
            hash_chunks(pos, ends[long_idx][word_idx]), bounds[:-1]
        )
        hashes[long_idx] = combine_hashes(hashes[long_idx], tail_hashes)
    return hashes
