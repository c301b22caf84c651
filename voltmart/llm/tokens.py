"""Tokenize batches of texts into flat NumPy arrays of hashes and offsets for use as model input.

A token is a run of letters, marks and digits, or any other single non-whitespace character.
Each CJK ideograph is also a separate token. Hashes are case-insensitive.
"""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Texts are tokenized in chunks of 131,072 characters, each extended to the next word boundary.
_CHUNK_PATTERN = re.compile(r".{1,131072}\S*", re.DOTALL)

_SPACE, _IN_WORD, _ALONE = range(3)
_IDEOGRAPHS = range(0x3400, 0xA000)

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Tokens:
    """Tokenized batch. Text i has tokens ``borders[i]:borders[i + 1]``, with code point offsets into that text."""

    hashes: np.ndarray
    prefix_hashes: Sequence[np.ndarray]
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], prefix_lengths: Sequence[int] = ()) -> "Tokens":
        """Tokenize ``texts``, computing one ``prefix_hashes`` array for each of ``prefix_lengths``."""
        chunks = _CHUNK_PATTERN.finditer("\n".join(texts) + "\n")
        tokenized_chunks = (
            _tokenize_chunk(chunk[0], chunk.start(), prefix_lengths) for chunk in chunks
        )
        starts, ends, hashes, *prefix_hashes = map(
            np.concatenate, zip(*tokenized_chunks)
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        boundaries = np.searchsorted(starts, text_starts)
        text_offsets = np.repeat(text_starts[:-1], np.diff(boundaries))
        return cls(
            hashes,
            prefix_hashes,
            starts - text_offsets,
            ends - text_offsets,
            boundaries,
        )

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.borders) - 1), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_numbers, values, len(self.borders) - 1).astype(
            np.float64
        )

    def beside(
        self, values: np.ndarray, offset: int, fill_value: int = 0
    ) -> np.ndarray:
        """Return the value ``offset`` positions to the right of each token, or ``fill_value`` if outside its text."""
        shifted = np.roll(values, -offset)
        for step in range(-offset, 0) if offset > 0 else range(-offset):
            pad_indices = self.borders + step
            shifted[pad_indices[(pad_indices >= 0) & (pad_indices < len(shifted))]] = (
                fill_value
            )
        return shifted


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return _splitmix64_finalize(first * np.uint64(_HASH_BASE) + second)


def _tokenize_chunk(
    chunk: str, offset: int, prefix_lengths: Sequence[int]
) -> list[np.ndarray]:
    """Tokenize a chunk, deriving each token's polynomial hash from prefix sums over the whole chunk."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    hash_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    class_lookup[alphabet] = [_classify_code_point(code) for code in alphabet.tolist()]
    hash_lookup[alphabet] = _splitmix64_finalize(
        np.array(
            [ord(chr(code).lower()[0]) + 1 for code in alphabet.tolist()], np.uint64
        )
    )

    char_classes = class_lookup[code_points]
    in_token = char_classes != _SPACE
    in_word = char_classes == _IN_WORD
    is_boundary = ~np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1

    powers, inverse_powers = (
        np.cumprod(np.full(len(code_points), base, np.uint64))
        for base in (_HASH_BASE, _INVERSE_HASH_BASE)
    )
    prefix_sums = np.cumulative_sum(
        hash_lookup[code_points] * powers, include_initial=True
    )
    start_sums = prefix_sums[starts]
    scales = inverse_powers[starts]
    stops = [ends, *(np.minimum(ends, starts + length) for length in prefix_lengths)]
    return [
        starts + offset,
        ends + offset,
        *(
            _splitmix64_finalize((prefix_sums[stop] - start_sums) * scales)
            for stop in stops
        ),
    ]


def _classify_code_point(code: int) -> int:
    if chr(code).isspace():
        return _SPACE
    return (
        _IN_WORD
        if unicodedata.category(chr(code))[0] in "LMN" and code not in _IDEOGRAPHS
        else _ALONE
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
