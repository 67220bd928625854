"""Per-document text statistics used by the quality rules, computed in vectorised blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerflow.llm.arrays import iter_block_bounds, find_run_starts, segment_sums
from ledgerflow.llm.words import TokenizedTexts

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that match SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WIDTH words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_upper_words": "words whose letters are all capitals",
    "n_echo_words": "words that equal the word before",
}

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WIDTH = 5


def text_signals(texts: pa.Array) -> pa.Array:
    """Return a struct of all ``SIGNALS`` for each text. Texts must be non-null."""
    counts = {name: np.zeros(len(texts), np.int64) for name in SIGNALS}
    for start, stop in iter_block_bounds(texts):
        block = texts[start:stop]
        for name, values in (
            _compute_word_signals(TokenizedTexts.of(block))
            | _compute_line_signals(block)
        ).items():
            counts[name][start:stop] = values
    return pa.record_batch(counts).to_struct_array()


def _compute_word_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.ids], words.offsets
        )

    text_indices, starts = words.windows(2)
    repeat_text_indices = text_indices[words.ids[starts] == words.ids[starts + 1]]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_repeat_words": segment_sums(_repeated_window_mask(words), words.offsets),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_echo_words": np.bincount(repeat_text_indices, minlength=len(words.counts)),
    }


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    Windows are grouped by prefix, one word at a time, and singleton groups are dropped.
    """
    group_ids, starts = words.windows(REPEAT_WIDTH)
    for position in range(REPEAT_WIDTH):
        keys = group_ids * len(words.vocabulary) + words.ids[starts + position]
        order = np.argsort(keys)
        group_sizes = np.diff(find_run_starts(keys[order]), append=len(keys))
        starts = starts[order[np.repeat(group_sizes > 1, group_sizes)]]
        group_ids = np.repeat(
            np.flatnonzero(group_sizes > 1), group_sizes[group_sizes > 1]
        )
    mask = np.zeros(len(words.ids), bool)
    for position in range(REPEAT_WIDTH):
        mask[starts + position] = True
    return mask


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_keys = np.unique(line_ids.astype(np.int64) * len(texts) + text_indices)
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_keys % len(texts), minlength=len(texts)),
    }
