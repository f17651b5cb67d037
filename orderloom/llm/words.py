"""Vectorized word tokenization for batches of texts within a task.

Texts are passed to tasks as UTF-8 bytes to avoid decoding errors, and nulls are treated as empty.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges


def _build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 for separators."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


_WORD_BYTE_PATTERN = rb"[0-9a-z\x80-\xff]"
WORDS = _build_byte_classes(_WORD_BYTE_PATTERN)
WORDS_AND_PUNCTUATION = _build_byte_classes(_WORD_BYTE_PATTERN, rb"\S")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def batch_texts(texts: pa.Array, batch_bytes: int = 2**19) -> Iterator[list[bytes]]:
    """Yield whole texts in batches of about `batch_bytes` to keep intermediate arrays small."""
    batch, buffered_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        buffered_bytes += len(batch[-1])
        if buffered_bytes >= batch_bytes:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch


class TokenizedTexts:
    """A batch of texts tokenized into words, with A-Z lowercased and words indexed consecutively across texts.

    A word is a run of bytes of the same class. The default class covers ASCII letters, digits and all non-ASCII
    bytes. The words of text `i` have indices in [`bounds[i]`, `bounds[i + 1]`).
    """

    def __init__(self, texts: Sequence[bytes], byte_classes: bytes = WORDS):
        self._data = b" ".join([b"", *texts, b" " * 8]).lower()
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        class_ids = np.frombuffer(self._data.translate(byte_classes), np.uint8)
        self._cuts = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        self._word_runs = np.flatnonzero(class_ids[self._cuts] != 0)
        self._starts, self._ends = (
            self._cuts[self._word_runs],
            self._cuts[self._word_runs + 1],
        )
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        if not len(self._cuts):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._cuts), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._cuts) - 1, buffers
        ).take(self._word_runs)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        sizes = self._ends - self._starts
        if prefix_bytes:
            sizes = np.minimum(sizes, prefix_bytes)
        hashes = mix64(self._eight_bytes(self._starts, sizes))
        long_word_indices = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        extra_chunks = self._eight_bytes(
            self._starts[word_indices] + chunk_offsets,
            sizes[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(extra_chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def byte_spans(
        self, text_index: int, spans: Sequence[tuple[int, int]]
    ) -> np.ndarray:
        """Convert word spans within a text to byte spans. Both are zero-based and half-open."""
        start_words, stop_words = (np.array(spans) + self.bounds[text_index]).T
        return (
            np.stack([self._starts[start_words], self._ends[stop_words - 1]], axis=1)
            - self._origins[text_index]
        )

    def character_spans(
        self, text_index: int, spans: Sequence[tuple[int, int]]
    ) -> list[list[int]]:
        """Like `byte_spans`, but return offsets in code points."""
        text_start, text_end = self._origins[text_index : text_index + 2]
        byte_offsets = self.byte_spans(text_index, spans)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._data, np.uint8)[text_start:text_end] & 0xC0 == 0x80
        )
        return (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()

    def _eight_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
