"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed token sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bucketmeter.llm.tokens import TOKEN_DTYPE

WORD_DTYPE = np.dtype("<u8")
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS

# Row n selects the first n bits of a block.
_PREFIX_MASKS = np.packbits(
    np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view(WORD_DTYPE)


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence stored as one bit plane per code bit, each ordered by a stable sort of the previous plane.

    Attributes:
        length: The number of tokens.
        alphabet: The token id of each code. Frequent tokens have small codes, so the upper planes compress well.
        planes: The packed bits, indexed by level, block and word.
        ones: Per level, the cumulative popcount before each block, followed by the total. Used for rank and select.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    ones: np.ndarray

    @staticmethod
    def shape(length: int, alphabet_size: int) -> tuple[int, int]:
        """Return the number of levels and blocks needed for the given sequence length and alphabet size."""
        return max(1, (alphabet_size - 1).bit_length()), length // BLOCK_BITS + 1

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes = token_to_code.take(tokens)
        num_levels, num_blocks = cls.shape(len(tokens), len(alphabet))
        planes = np.zeros((num_levels, num_blocks, BLOCK_WORDS), WORD_DTYPE)
        for level, plane in enumerate(planes):
            bits = (codes & (1 << (num_levels - 1 - level))) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.reshape(-1).view(np.uint8)[: len(packed)] = packed
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        ones = np.pad(
            np.bitwise_count(planes).sum(axis=2, dtype=np.int64).cumsum(axis=1),
            [(0, 0), (1, 0)],
        )
        return cls(len(tokens), alphabet.astype(TOKEN_DTYPE), planes, ones)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable sorts, starting from the last level."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            sorted_codes = codes
            codes = np.empty_like(codes)
            num_zeros = self._zeros(level)
            codes[np.flatnonzero(~bits)] = sorted_codes[:num_zeros]
            codes[np.flatnonzero(bits)] = sorted_codes[num_zeros:] | (1 << shift)
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions`` without decoding the rest of the sequence."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions // 8] >> (positions % 8)
            ) & 1
            codes = 2 * codes + bits
            positions = self._descend(level, bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each of ``positions``."""
        path = self._path(token)
        if not path:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._follow(path, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        path = self._path(token)
        if not path:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._follow(path, np.array([0, self.length])))
        for level, bit in reversed(path):
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _path(self, token: int) -> list[tuple[int, int]]:
        """Return the ``(level, bit)`` pairs of the token's code, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self.alphabet == token)
        return (
            list(enumerate(map(int, np.binary_repr(codes[0], len(self.planes)))))
            if len(codes)
            else []
        )

    def _follow(self, path: list[tuple[int, int]], positions: np.ndarray) -> np.ndarray:
        for level, bit in path:
            positions = self._descend(level, bit, positions)
        return positions

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        return bits * self._zeros(level) + self._rank(level, bits, positions)

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ones[level, -1])

    def _rank(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        block, offset = np.divmod(positions, BLOCK_BITS)
        words = self.planes[level, block] & _PREFIX_MASKS[offset]
        ones = self.ones[level, block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bits, ones, positions - ones)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        ones = self.ones[level, :-1]
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, side="right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self._rank(level, bit, positions + step) <= ranks)
        return positions
