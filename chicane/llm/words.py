"""Vectorised word tokenisation, rolling hashes and minimisers for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chicane.llm.batches import (
    group_start_mask,
    expand_ranges,
    flatten_lists,
    lengths_to_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened with per-text offsets."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[offsets],
        )

    def hashes(self) -> np.ndarray:
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes, computed in constant time per slice.

    Equal slices have equal hashes at any offset. Intended for slices of up to a few hundred items.
    """

    def __init__(self, items: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(items), GOLDEN_GAMMA, np.uint64))
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * powers, out=self._sums[1:])
        self._inverses = np.cumprod(
            np.full(len(items), pow(GOLDEN_GAMMA, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@dataclass(frozen=True)
class Minimisers:
    """Content-defined positions: the seed with the smallest hash in each sliding window of words.

    Identical windows always select the same seed. Positions are word offsets within ``text``.
    All windows starting from ``first_window`` to ``last_window`` select the seed at ``position``.
    """

    text: np.ndarray
    seed: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray

    @classmethod
    def of(
        cls,
        rolling_hash: RollingHash,
        offsets: np.ndarray,
        seed_words: int,
        window_words: int,
    ) -> "Minimisers":
        starts = np.arange(max(offsets[-1] - seed_words + 1, 0))
        seeds = rolling_hash(starts, starts + seed_words)
        sort_keys = (seeds >> 32 << 32) | starts.astype(np.uint64)
        text_idx, window_starts = expand_ranges(
            offsets[:-1], offsets[1:] - window_words + 1
        )
        min_keys = _sliding_minimum(sort_keys, window_words - seed_words + 1)[
            window_starts
        ]
        positions = (min_keys & LOW_32_BITS_MASK).astype(np.int64)

        boundaries = np.append(
            np.flatnonzero(group_start_mask(positions)), len(positions)
        )
        first, last = boundaries[:-1], boundaries[1:] - 1
        batch_positions = (positions[first], window_starts[first], window_starts[last])
        text_positions = (
            (pos - offsets[text_idx[first]]).astype(np.int32) for pos in batch_positions
        )
        return cls(
            text_idx[first], seeds[positions[first]].view(np.int64), *text_positions
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
