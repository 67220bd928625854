"""Encode the texts of one task as sequences of byte-level or word-level symbols.

Identical symbols have the same code. The codes of text i are ``codes[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ledgerflow.llm import arrays


class ByteSymbols:
    """Treats each byte as a symbol."""

    def __init__(self, texts: pa.Array) -> None:
        self.codes, self.bounds = arrays.to_byte_buffer(texts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each symbol that is stable across tasks."""
        return self.codes

    def byte_spans(
        self, text_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges, both relative to the texts in ``text_ids``."""
        return starts, stops


class WordSymbols:
    """Treats each word as a symbol, splitting on and discarding ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        data, self._offsets = arrays.to_byte_buffer(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self._offsets] = True
        self._starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self._stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
        buffers = map(
            pa.py_buffer,
            [arrays.lengths_to_offsets(self._stops - self._starts), data[in_word]],
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), [None, *buffers]
        )
        encoded = words.dictionary_encode()
        self._distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = self._starts.searchsorted(self._offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each symbol that is stable across tasks."""
        words = self._distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]

    def byte_spans(
        self, text_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges, both relative to the texts in ``text_ids``."""
        text_starts = self.bounds[text_ids]
        offsets = self._offsets[text_ids]
        return (
            self._starts[text_starts + starts] - offsets,
            self._stops[text_starts + stops - 1] - offsets,
        )
