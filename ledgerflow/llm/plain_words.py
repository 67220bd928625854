"""Fast path for token counting that passes plain words directly to the tokenizer's model.

Normalizing and pre-tokenizing a word costs several times as much as applying the merges. For words
of Latin letters, most tokenizers only map each character independently, so a translation table can
replace both steps.
"""

from __future__ import annotations

import string
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^ ?[{_LETTERS}]+$"


class PlainWordCounter:
    """Counts tokens in plain words: Latin-1 letters with an optional leading space.

    The translation table is derived from the tokenizer. The fast path is disabled if the tokenizer
    treats any pair of letters differently from the two on their own, or if it has an added token
    that could occur inside a word.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenize = tokenizer.model.tokenize
        self._spellings = list(map(chr, range(0x100)))
        for char in f" {_LETTERS}":
            self._spellings[ord(char)] = "".join(_pre_tokenize(tokenizer, char))
        all_pairs = "".join(map("".join, product(_LETTERS, repeat=2)))
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        all_have_punctuation = all(
            set(token.content) & set(string.punctuation) for token in added_tokens
        )
        self._applies = all_have_punctuation and all(
            _pre_tokenize(tokenizer, word) == [word.translate(self._spellings)]
            for word in (all_pairs, *(f" {letter}" for letter in _LETTERS))
        )

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word, or -1 where the fast path does not apply."""
        lengths = np.full(len(words), -1)
        plain_indices = np.flatnonzero(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        )
        if self._applies and len(plain_indices):
            joined_words = "\n".join(
                words.take(plain_indices).to_numpy(zero_copy_only=False)
            )
            normalized_words = joined_words.translate(self._spellings).split("\n")
            lengths[plain_indices] = list(
                map(len, map(self._tokenize, normalized_words))
            )
        return lengths


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize the text, returning the pieces the model would receive."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
