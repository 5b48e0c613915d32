"""Vectorized tokenization and 64-bit hashing of words and word n-grams, computed directly on UTF-8 buffers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of roughly this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Translation tables that map word bytes to 1 and delimiters to 0.
NON_WHITESPACE_TABLE = bytes(
    not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256)
)
ALPHANUMERIC_TABLE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# Non-ASCII whitespace and punctuation: Latin-1, general punctuation and ideographic marks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"

# An odd multiplier (2^64 / golden ratio), and masks for the first 0 to 8 bytes of a little-endian integer.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with the given lengths. uint64 is viewed as int64, as Spark has no unsigned types."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def slices_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of roughly ``target_bytes`` each, without splitting any text."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // target_bytes, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds roughly ``target_bytes``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch["text"], target_bytes)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each window of ``width`` hashes along the last axis, by recursive doubling."""
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = rolling_hashes(hashes, half)
    combined = (
        half_hashes[..., :-half] * np.uint64(pow(int(ROLLING_HASH_BASE), half, 1 << 64))
        + half_hashes[..., half:]
    )
    return (
        combined[..., :-1] * ROLLING_HASH_BASE + hashes[..., width - 1 :]
        if width % 2
        else combined
    )


@dataclass
class Words:
    """A tokenized batch of texts in flat arrays. Text i spans the word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
    ) -> "Words":
        """Tokenize on the delimiters in ``word_byte_table`` (ASCII whitespace by default), without normalisation."""
        padded = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", " "
        )
        data, text_offsets = to_utf8_buffer(padded)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_byte_table), bool), prepend=False)
        )
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenize on whitespace and punctuation."""
        return cls.of(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
            ),
            ALPHANUMERIC_TABLE,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def _load(self, offsets: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return (
            self._eight_bytes[offsets] & _LEADING_BYTE_MASKS[np.minimum(num_bytes, 8)]
        )

    def stems(self, prefix_length: int) -> np.ndarray:
        """Pack the first ``prefix_length`` bytes of each word (at most eight) into an integer."""
        return self._load(self.starts, np.minimum(self.lengths, prefix_length))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(
            self.stems(8) + self.lengths.astype(np.uint64) * ROLLING_HASH_BASE
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._load(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes, word_indices, mix64(chunks ^ mix64(chunk_offsets.astype(np.uint64)))
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, separated by single spaces."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.starts + self.lengths]).ravel()]
        )
        buffers = pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(self.data)
        delimiters_and_words = pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        )
        word_indices = np.flatnonzero(keep_mask)
        offsets = np.searchsorted(word_indices, self.bounds).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, delimiters_and_words.take(2 * word_indices + 1)
            ),
            " ",
        )


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
