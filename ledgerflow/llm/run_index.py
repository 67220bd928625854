"""A task-local run-length index (r-index) for computing matching statistics.

The index is a run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled at
both ends of each run (Gagie, Navarro and Prezza, 2020). Repetitive texts have few runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ledgerflow.llm.arrays import lengths_to_offsets, find_run_starts, sort_in_place

# Entry i masks the lowest i bits of a 64-bit word.
_LOW_BIT_MASKS = np.array([2**bit - 1 for bit in range(64)], np.uint64)

# Suffixes sharing a prefix this long usually come from duplicates and share a much longer one.
_INITIAL_PREFIX_LENGTH = 12


class RunLengthIndex:
    """Indexes byte or integer strings. Each gets a unique sentinel, so no match spans two strings.

    Positions refer to the concatenated strings and sentinels; string i starts at ``offsets[i]``.
    """

    def __init__(self, texts: Sequence[bytes | np.ndarray]) -> None:
        self.lengths = np.array([len(text) for text in texts])
        self.offsets = lengths_to_offsets(self.lengths + 1)
        sentinels = np.arange(len(texts))
        symbols = np.concatenate(list(map(memoryview, texts)), dtype=np.int32) + len(
            sentinels
        )
        self._text = np.insert(symbols, np.cumsum(self.lengths), sentinels)

        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]
        self._first_rows = find_run_starts(bwt)
        self._last_rows = np.append(self._first_rows[1:], len(bwt)) - 1
        self._first_samples = suffixes[self._first_rows]
        self._last_samples = suffixes[self._last_rows]
        # The LF mapping shifts each run as a contiguous block, placing the runs in symbol order.
        self._by_symbol = np.argsort(bwt[self._first_rows], kind="stable")
        run_lengths = self._last_rows - self._first_rows + 1
        self._shifts = -self._first_rows
        self._shifts[self._by_symbol] += lengths_to_offsets(
            run_lengths[self._by_symbol]
        )[:-1]
        # A bit vector marks run ends. A rank query (set bits before a row) gives the row's run.
        is_run_end = np.zeros((len(bwt) // 64 + 1) * 64, bool)
        is_run_end[self._last_rows] = True
        self._marks = np.packbits(is_run_end, bitorder="little").view("<u8")
        self._marks_before = lengths_to_offsets(np.bitwise_count(self._marks))

    @property
    def run_count(self) -> int:
        """The number of BWT runs. The index size is proportional to this count."""
        return len(self._first_rows)

    def matching_statistics(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest common prefix (LCP) with the previous and next suffix.

        Suffixes are in lexicographic order, so the larger of the two lengths is the position's
        longest match anywhere else. Lengths are capped at ``limit``. All strings are traversed
        backwards through the BWT in lockstep. Within a run, the adjacent suffix is preceded by the
        same symbol, so the LCP grows by one. At a run boundary, the LCP is recomputed from the
        suffix array sample of the nearest run of that symbol.
        """
        boundary_lcps = self._matches_between_runs(limit)
        runs = np.stack(
            [self._first_rows, self._last_rows, self._shifts, *boundary_lcps],
            1,
            dtype="i4",
        )
        prev_lcp, next_lcp = np.zeros((2, len(self._text)), np.int32)
        # String i's sentinel is in row i. Sort longest first so finished strings can be sliced off.
        rows = np.argsort(-self.lengths)
        positions = self.offsets[rows + 1] - 1
        lcp_above, lcp_below = np.zeros((2, len(rows)), np.int32)
        for n_active in np.searchsorted(
            -self.lengths[rows], -np.arange(self.lengths.max())
        ).tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            first_row, last_row, shift, boundary_above, boundary_below = runs.take(
                self._run_of(rows), 0
            ).T
            lcp_above = np.where(
                rows == first_row, boundary_above, lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows == last_row, boundary_below, lcp_below[:n_active] + 1
            )
            prev_lcp[positions], next_lcp[positions] = lcp_above, lcp_below
            rows = rows + shift
        return np.minimum(prev_lcp, limit), np.minimum(next_lcp, limit)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_ids = rows >> 6
        return self._marks_before[word_ids] + np.bitwise_count(
            self._marks[word_ids] & _LOW_BIT_MASKS[rows & 63]
        )

    def _matches_between_runs(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP of each run's first and last row with their neighbours after an LF step."""
        prev_runs = self._by_symbol[:-1]
        next_runs = self._by_symbol[1:]
        left = self._last_samples[prev_runs] - 1
        right = self._first_samples[next_runs] - 1
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.arange(len(left))
        for length in range(1, limit + 1):
            matches = np.flatnonzero(self._text[left] == self._text[right])
            if not len(matches):
                break
            active_pairs = active_pairs[matches]
            left = left[matches] + 1
            right = right[matches] + 1
            lengths[active_pairs] = length
        lcp_above, lcp_below = np.zeros((2, self.run_count), np.int32)
        lcp_above[next_runs], lcp_below[prev_runs] = lengths, lengths
        return lcp_above, lcp_below


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends in a unique sentinel.

    Suffixes are first sorted by a short prefix. Tied suffixes keep their relative order when all
    advance by one symbol, until they reach a *branch point* where the following prefixes differ.
    Only the branch points therefore need a full sort.
    """
    order, ranks, sorted_ranks = _sort_by_prefix_doubling(text, _INITIAL_PREFIX_LENGTH)
    next_ranks = ranks.take(order + 1, mode="clip")
    is_branch = np.zeros(len(text), bool)
    is_branch[
        sorted_ranks[1:][
            (sorted_ranks[1:] == sorted_ranks[:-1])
            & (next_ranks[1:] != next_ranks[:-1])
        ]
    ] = True
    branches = np.flatnonzero(is_branch[ranks])
    if not len(branches):
        return order
    rank_pairs = (
        ranks[branches].astype(np.int64) << len(text).bit_length() | ranks[branches + 1]
    )
    _, branch_ranks, _ = _sort_by_prefix_doubling(
        np.unique_inverse(rank_pairs).inverse_indices, len(branches)
    )
    keys = ranks.astype(np.int64)
    keys <<= len(branches).bit_length()
    keys[: branches[-1] + 1] |= branch_ranks.repeat(np.diff(branches, prepend=-1))
    return sort_in_place(keys)


def _sort_by_prefix_doubling(
    text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling until all prefixes differ or reach ``length`` symbols.

    Returns the sort order, the prefix ranks by text position, and the prefix ranks in sort order.
    """
    ranks, sorted_length = text.astype(np.int32), 1
    keys = np.empty(len(text), np.int64)
    sorted_ranks = np.zeros_like(ranks)
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys[:], ranks_per_key = ranks, max(
            (63 - len(text).bit_length()) // rank_bits, 2
        )
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * sorted_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        order = sort_in_place(keys)
        np.cumsum(keys[1:] != keys[:-1], out=sorted_ranks[1:])
        ranks[order] = sorted_ranks
        sorted_length *= ranks_per_key
        if sorted_ranks[-1] == len(text) - 1 or sorted_length >= length:
            return order, ranks, sorted_ranks
