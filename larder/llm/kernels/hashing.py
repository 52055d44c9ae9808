"""64-bit rolling hashes and batched word tokenization."""

import unicodedata

import numpy as np
import pyarrow as pa

from larder.llm.kernels.batches import sizes_to_offsets

_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = ord(" ")


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    # The shifts and multipliers of the SplitMix64 generator (Steele et al., 2014).
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


class RollingHash:
    """Hashes any slice of `symbols` in constant time, independently of the slice's position."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[:-1], out=self._sums[1:])
        powers *= np.uint64(pow(_BASE, -len(symbols), 1 << 64))
        self._inverse_powers = powers[::-1]

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


class TokenizedTexts:
    """A batch of texts split into lowercase words: maximal runs of the Unicode `categories`.

    The texts are concatenated with a separator around each. `starts`, `ends` and `origins` (text
    starts) are code point offsets into that buffer, and `hash` hashes slices of it. Text i has the
    words in the range `borders[i]:borders[i + 1]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array, categories: str = "LMN"):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        strings = [text.decode(errors="replace") for text in encoded]
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        char_map = np.zeros(code_points.max() + 1, np.uint32)
        char_map[code_points] = _SEPARATOR
        for code_point in np.flatnonzero(char_map):
            if unicodedata.category(chr(code_point))[0] in categories:
                char_map[code_point] = ord(chr(code_point).lower()[0])
        normalised = char_map[code_points]
        word_bounds = np.flatnonzero(np.diff(normalised != _SEPARATOR)) + 1

        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        self.origins = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in strings], np.int64)
        )
        self.borders = np.searchsorted(self.starts, self.origins)
        self.hash = RollingHash(normalised)
        self.hashes = self.hash(self.starts, self.ends)
