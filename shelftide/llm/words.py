"""Vectorized word tokenization and hashing for batches of UTF-8 texts, without a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from shelftide.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    group_offsets,
    concat_ranges,
    window_hashes,
)

# Translation tables that map word bytes to 1 and all other bytes to 0.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Maps A-Z to "A", digits to "9", and a-z and non-ASCII bytes to "a". ASCII punctuation is unchanged.
WORD_SHAPE_TABLE = bytes.maketrans(
    bytes([*range(65, 91), *range(48, 58), *range(97, 123), *range(128, 256)]),
    b"A" * 26 + b"9" * 10 + b"a" * 154,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word `i` is `data[starts[i]:ends[i]]`.

    Text `t` starts at byte `offsets[t]` and contains words `first[t]` to `first[t + 1]` (exclusive).
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self, data: bytes | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word. Pass `data` to hash a byte-translated copy of the texts instead."""
        data = self.data if data is None else data
        uint64_view = sliding_uint64_view(data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_bytes = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + next_bytes)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(self, width: int, min_words: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text counts and the hashes of `width`-word sliding windows. Texts under `min_words` have none."""
        counts = np.where(
            self.counts >= max(width, min_words), self.counts - width + 1, 0
        )
        return (
            counts,
            window_hashes(self.hashes(), width)[concat_ranges(self.first[:-1], counts)],
        )


def concatenate(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the newline-joined texts and their offsets. The buffer has one leading and eight trailing newlines."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return b"\n".join([b"", *texts, b"\n" * 7]), group_offsets(sizes + 1) + 1


def split_words(
    texts: Sequence[bytes], alphabet: bytes = NON_WHITESPACE, lower: bool = False
) -> Words:
    """Split each text into maximal runs of `alphabet` bytes, lowercasing ASCII letters if `lower` is set."""
    data, offsets = concatenate(texts)
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return Words(
        data.lower() if lower else data,
        offsets,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )
