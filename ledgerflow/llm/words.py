"""Vectorised word tokenization and word n-gram hashing for blocks of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace, dictionary-encoded as ``ids`` into a block's ``vocabulary``.

    The word ids of text i are ``ids[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words. Texts must be non-null."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        words = parts.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each ``width``-word window within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def ngram_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-grams as sorted 64-bit hashes, and the per-text offsets.

        A text with fewer than ``width`` words forms a single n-gram; a text with no words has none.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]
        ngram_counts = np.where(
            self.counts > 0, np.maximum(self.counts - width + 1, 1), 0
        )
        # Zero-pad each text so that short texts fill a window and no n-gram spans two texts.
        padded = np.insert(hashes, np.repeat(self.offsets[1:], width), 0)
        ngrams = np.zeros(len(padded) - width, np.uint64)
        for position in range(width):
            ngrams = mix64(ngrams + padded[position : position + len(ngrams)])
        ngrams = ngrams[
            concat_ranges(
                self.offsets[:-1] + width * np.arange(len(ngram_counts)), ngram_counts
            )
        ]

        offsets = lengths_to_offsets(ngram_counts)
        for start, stop in pairwise(offsets.tolist()):
            ngrams[start:stop].sort()
        distinct_indices = find_run_starts(
            ngrams, np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        )
        return ngrams[distinct_indices], np.searchsorted(distinct_indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
