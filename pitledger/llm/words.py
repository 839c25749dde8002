"""Split a batch of texts into hashed words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitledger.llm.blocks import text_bytes

# Matches a Chinese or Japanese character (written without spaces) or a non-ASCII separator.
_UNICODE_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\p{L}\p{N}\p{M}]"
)

_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


@dataclass(frozen=True)
class WordHashes:
    """64-bit word hashes for a batch of texts, with the offsets that delimit each text's words."""

    hashes: np.ndarray
    bounds: np.ndarray
    # For each requested stem size, the hashes of the words truncated to that many bytes.
    stems: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, stem_bytes: Sequence[int] = ()) -> WordHashes:
        """Hash lowercased alphanumeric runs. Each Chinese or Japanese character is one word."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_BREAK_PATTERN, r" \1 "
        )
        data, text_offsets = text_bytes(normalized)
        return cls.of_runs(data, text_offsets, _IS_WORD_BYTE[data], stem_bytes)

    @classmethod
    def of_runs(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        stem_bytes: Sequence[int] = (),
    ) -> WordHashes:
        """Hash each run of bytes selected by `word_mask`, splitting runs at `text_offsets`."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        # A substring's polynomial hash is the difference of two prefix sums, rescaled to offset 0.
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(_BASE, len(data)) * data, out=prefix_sums[1:])
        inverse_powers = _powers(pow(_BASE, -1, 2**64), len(data))[starts]
        end_offsets = [ends, *(np.minimum(starts + size, ends) for size in stem_bytes)]
        hashes, *stems = (
            mix_hash64((prefix_sums[end] - prefix_sums[starts]) * inverse_powers)
            for end in end_offsets
        )
        return cls(hashes, np.searchsorted(starts, text_offsets), stems)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)
