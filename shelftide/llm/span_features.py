"""Candidate segment generation and segment-level feature extraction for the semi-Markov model.

A token is a run of letters and digits, or one punctuation mark. Every segment of at most `max_tokens` tokens
within one text is a candidate.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np

from shelftide.llm.arrays import (
    GOLDEN_RATIO_64,
    search_sorted,
    mix64,
    group_offsets,
    group_indices,
    split_by_weight,
    concat_ranges,
    window_hashes,
)
from shelftide.llm.words import (
    LETTERS_AND_DIGITS,
    NON_WHITESPACE,
    WORD_SHAPE_TABLE,
    Words,
    concatenate,
    split_words,
)

MAX_TOKENS = 16
FEATURE_BITS = 18
# Number of features that cross a segment's outline with a preceding word. The rest use only its shape, start or end.
JOINT_FEATURES = 2
# Indices of the shape features that encode a segment token by token. The rest have low cardinality.
PATTERN_FEATURES = (2, 3, 4, 6, 7, 8)
CANDIDATE_BATCH_SIZE = 1 << 15

_SPELLED_OUT_SYMBOLS = b"at dot"
# Classes of cue words that share a weight: before a name, around a birth date, before a credential, street
# suffixes and top-level domains. The model learns what each class means.
_CUE_WORDS = [
    b"mr mrs ms miss dr prof dear name patient customer signed",
    b"born birth birthday dob",
    b"password passwd pwd passphrase secret token key apikey bearer",
    b"street road avenue lane drive boulevard st rd ave blvd",
    b"com org net edu gov",
]
_CONTEXT_TOKENS = 4
_TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|\S")


def split_with_overlap(
    text: bytes, part_bytes: int, max_tokens: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield parts of about `part_bytes` bytes as (start byte, end byte, left overlap, right overlap).

    The overlaps count tokens included only as context. Every token is in the core of exactly one part, which holds
    all the context needed by the segments starting at that token.
    """
    start = 0
    left_overlap = 0
    overlap = max_tokens + _CONTEXT_TOKENS
    while (
        len(
            shared_tokens := list(
                islice(_TOKEN.finditer(text, start + part_bytes), 1, 2 * overlap + 1)
            )
        )
        == 2 * overlap
    ):
        yield start, shared_tokens[-1].end(), left_overlap, overlap
        start = shared_tokens[0].start()
        left_overlap = overlap
    yield start, len(text), left_overlap, 0


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, part: mix64(acc + part.astype(np.uint64, copy=False)),
        parts,
        GOLDEN_RATIO_64,
    )


def _feature_slots(
    first_template_id: int, *templates: tuple[np.ndarray, ...]
) -> np.ndarray:
    template_hashes = [
        _combine_hashes(np.full(1, template_id), *parts)
        for template_id, parts in enumerate(templates, first_template_id)
    ]
    return (
        np.stack([hashes >> (64 - FEATURE_BITS) for hashes in template_hashes])
        .view(np.int64)
        .T
    )


def _approx_unique(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximately deduplicate hashes, returning at least one index per distinct hash and the inverse mapping.

    Uses a hash table instead of sorting. The few values evicted by a slot collision are not deduplicated.
    """
    bits = len(hashes).bit_length() + 2
    indices = np.arange(len(hashes), dtype=np.int32)
    table = np.empty(1 << bits, np.int32)
    slots = (hashes >> (64 - bits)).view(np.int64)
    table[slots] = indices
    representatives = table.take(slots)
    representatives = np.where(
        hashes.take(representatives) == hashes, representatives, indices
    )
    is_representative = representatives == indices
    return np.flatnonzero(is_representative), (np.cumsum(is_representative) - 1).take(
        representatives
    )


def _cue_classes(word_hashes: np.ndarray) -> np.ndarray:
    """Return each hashed word's 1-based class in `_CUE_WORDS`, or 0 if it isn't a cue word."""
    cues = split_words(_CUE_WORDS)
    order = np.argsort(cues.hashes())
    positions, found = search_sorted(cues.hashes()[order], word_hashes)
    return np.where(found, group_indices(cues.counts)[order][positions] + 1, 0).astype(
        np.uint8
    )


def _luhn_sums(digits: np.ndarray) -> np.ndarray:
    """Return Luhn prefix sums. Row `p` doubles positions of parity `p`, for numbers whose exclusive end has parity `p`."""
    doubled = 2 * digits - 9 * (digits > 4)
    parity = np.arange(len(digits)) % 2
    return np.stack(
        [group_offsets(np.where(parity == row, doubled, digits)) for row in (0, 1)]
    )


class Lattice:
    """A tokenised batch of texts. A segment is the half-open token range [`first`, `end`)."""

    def __init__(self, texts: Sequence[bytes], max_tokens: int = MAX_TOKENS):
        self.max_tokens = max_tokens
        data, self.offsets = concatenate(texts)
        is_alnum, is_nonspace = (
            np.frombuffer(data.translate(table), bool)
            for table in (LETTERS_AND_DIGITS, NON_WHITESPACE)
        )
        same_token = is_alnum[1:] & is_alnum[:-1]
        starts = np.flatnonzero(is_nonspace[1:] & ~same_token) + 1
        ends = np.flatnonzero(is_nonspace[:-1] & ~same_token) + 1
        shapes = np.frombuffer(data.translate(WORD_SHAPE_TABLE), np.uint8)
        lowercased = data.lower()

        def count_per_token(shape: str) -> np.ndarray:
            positions = np.flatnonzero(shapes == ord(shape))
            return np.bincount(
                np.searchsorted(ends, positions, "right"), minlength=len(ends)
            )

        tokens = Words(
            lowercased,
            self.offsets,
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )
        self.starts = starts
        self.ends = ends
        self.word = tokens.hashes()
        self.first_of_row = tokens.first
        self.row = group_indices(tokens.counts)
        token_idx = np.arange(len(starts))
        # Number of tokens before and after each token in its text, capped at the context window size.
        self._earlier = np.minimum(
            token_idx - tokens.first[self.row], _CONTEXT_TOKENS
        ).astype(np.int8)
        self._later = np.minimum(
            tokens.first[1:][self.row] - 1 - token_idx, _CONTEXT_TOKENS
        ).astype(np.int8)
        n_digits = count_per_token("9")
        n_upper = count_per_token("A")
        length = ends - starts
        self.is_word = is_alnum[self.starts]
        self.digits_before = group_offsets(n_digits)
        self.cue = _cue_classes(self.word)
        self._long_numbers_before = group_offsets(n_digits > 3)
        self._luhn_sums = _luhn_sums(
            np.frombuffer(data, np.uint8)[shapes == ord("9")] - ord("0")
        )

        # A token's kind is its hash for punctuation and spelled-out symbols, otherwise a bitmask of its character
        # classes (digit, uppercase, lowercase). Title-case words get a separate kind.
        char_classes = (
            (n_digits > 0) + 2 * (n_upper > 0) + 4 * (length > n_digits + n_upper)
        )
        is_literal = ~self.is_word | np.isin(
            self.word, split_words([_SPELLED_OUT_SYMBOLS]).hashes()
        )
        is_title_case = (n_digits == 0) & (n_upper == 1) & (shapes[starts] == ord("A"))
        self.kind = np.where(
            is_literal,
            self.word,
            np.where(is_title_case, 8, char_classes).astype(np.uint64),
        )
        # A token's form adds a length bucket: the length for numbers, log-scaled for mixed tokens, none for words.
        length_bucket = np.where(
            n_digits == length,
            np.minimum(length, 20),
            (n_digits > 0) * np.frexp(length)[1],
        )
        self.form = _combine_hashes(self.kind, length_bucket)
        self.outline = np.where(is_literal, self.word, GOLDEN_RATIO_64)
        # Separator before each token: none (0), a space (1), or anything else, such as a line break (2).
        self.gap = np.where(
            is_nonspace[self.starts - 1],
            0,
            np.where(shapes[self.starts - 1] == ord(" "), 1, 2),
        )
        self.closing, self._gaps_before = np.append(
            self.gap[1:] > 0, True
        ), group_offsets(self.gap > 0)
        factors = np.array(
            [[GOLDEN_RATIO_64], [pow(int(GOLDEN_RATIO_64), -1, 1 << 64)]], np.uint64
        )
        powers, self._inverse_powers = np.cumprod(
            np.repeat(factors, len(starts), axis=1), axis=1
        )
        self._outlines, self._kinds, self._forms = (
            (values, np.cumsum(mix64(3 * values + self.gap.view(np.uint64)) * powers))
            for values in (self.outline, self.kind, self.form)
        )

    def candidates(
        self, start_tokens: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the candidates starting at `start_tokens` (all tokens by default), in the given order."""
        start_tokens = (
            np.arange(len(self.starts)) if start_tokens is None else start_tokens
        )
        counts = self._room(start_tokens)
        for batch in split_by_weight(counts, CANDIDATE_BATCH_SIZE):
            yield np.repeat(start_tokens[batch], counts[batch]), concat_ranges(
                start_tokens[batch] + 1, counts[batch]
            )

    def alike(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group the candidates starting in a token range by the inputs to their `shape_features`.

        Returns `first` and `end` of one representative per group, and group IDs by size and token (-1 past the text).
        """
        window = slice(start, stop + self.max_tokens - 1)
        max_sizes = self._room(np.arange(start, stop))
        digit_token_hashes = np.where(
            np.diff(self.digits_before[start : window.stop + 1]) > 0,
            self.word[window],
            0,
        )
        shapes = _combine_hashes(
            self.form[window] + digit_token_hashes,
            2 * self.gap[window] + self.closing[window],
        )
        shapes = np.pad(shapes, (0, window.stop - start - len(shapes)))
        unique_idx, inverse = _approx_unique(
            _combine_hashes(window_hashes(shapes, self.max_tokens), max_sizes)
        )

        # Deduplicate again per size: tokens whose longest candidates differ usually still share the shorter ones.
        representatives = np.empty((self.max_tokens, len(unique_idx)), np.int64)
        prefix_hashes = GOLDEN_RATIO_64
        steps = np.arange(self.max_tokens)[:, None]
        in_bounds = steps < max_sizes[unique_idx]
        for step in range(self.max_tokens):
            prefix_hashes = (
                mix64(prefix_hashes + shapes[unique_idx + step]) * in_bounds[step]
            )
            prefix_idx, prefix_inverse = _approx_unique(prefix_hashes)
            representatives[step] = prefix_idx[prefix_inverse]
        representative_idx, step = np.nonzero(
            (in_bounds & (representatives == np.arange(len(unique_idx)))).T
        )
        groups = np.full(representatives.shape, -1, np.int32)
        groups[step, representative_idx] = np.arange(len(representative_idx))
        first = start + unique_idx[representative_idx]
        return (
            first,
            first + step + 1,
            groups[steps, representatives].take(inverse, axis=1),
        )

    def features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the hashed feature slots, with one row per segment and one column per feature."""
        outline = self._pattern(self._outlines, first, end - 1)
        joint = _feature_slots(
            60,
            *(
                (prev_word, outline)
                for prev_word in self._words_before(self.word, first)
            ),
        )
        return np.hstack(
            [
                self.shape_features(first, end),
                self.start_features(first),
                self.end_features(end),
                joint,
            ]
        )

    def shape_features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the features that depend only on a segment's token forms, digits and the gaps around its tokens."""
        return _feature_slots(0, *self._shape_templates(first, end))

    def patterns(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the `PATTERN_FEATURES` slots, plus indices and an inverse that deduplicate the other shape features."""
        templates = dict(enumerate(self._shape_templates(first, end)))
        slots = [
            _feature_slots(template_id, templates.pop(template_id))[:, 0]
            for template_id in PATTERN_FEATURES
        ]
        other_parts = (
            part.astype(np.uint64, copy=False)
            for parts in templates.values()
            for part in parts
        )
        return slots, *_approx_unique(
            mix64(reduce(lambda acc, part: acc * GOLDEN_RATIO_64 + part, other_parts))
        )

    def _shape_templates(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], ...]:
        last, size = end - 1, end - first
        digit_start = self.digits_before[first]
        digit_end = self.digits_before[end]
        n_digits = np.minimum(digit_end - digit_start, 24)
        n_gaps = self._gaps_before[end] - self._gaps_before[first + 1]
        checksum = (
            self._luhn_sums[digit_end & 1, digit_end]
            - self._luhn_sums[digit_end & 1, digit_start]
        )
        luhn_status = np.where(
            (13 <= n_digits) & (n_digits <= 19), 1 + (checksum % 10 == 0), 0
        )
        outline = self._pattern(self._outlines, first, last)
        kinds = self._pattern(self._kinds, first, last)
        form = self._pattern(self._forms, first, last)
        return (
            (size,),
            (np.zeros_like(size),),
            (outline,),
            (kinds,),
            (form,),
            (n_digits,),
            (kinds, n_digits),
            (kinds, self._long_numbers_before[end] > self._long_numbers_before[first]),
            (form, self.gap[first] > 0, self.closing[last]),
            (self.form[first], np.minimum(size, 2)),
            (self.form[last], np.minimum(size, 2)),
            (n_gaps, self.closing[last]),
            (luhn_status,),
        )

    def start_features(self, first: np.ndarray) -> np.ndarray:
        """Return the features that depend only on where a segment starts."""
        has_gap_before = self.gap[first] > 0
        prev_kind = self._beside(self.kind, first, -1)
        prev_word, second_prev_word = self._words_before(self.word, first)
        return _feature_slots(
            20,
            (self.word[first],),
            (has_gap_before, prev_kind, self.kind[first]),
            (
                has_gap_before,
                prev_kind,
                self._beside(self.gap, first, -1),
                self._beside(self.kind, first, -2),
            ),
            (prev_word,),
            (second_prev_word,),
            self._words_before(self.cue, first),
        )

    def end_features(self, end: np.ndarray) -> np.ndarray:
        """Return the features that depend only on where a segment ends."""
        last = end - 1
        has_gap_after = self.closing[last]
        next_kind = self._beside(self.kind, last, 1)
        cues = (self._beside(self.cue, last, offset) for offset in (1, 2))
        next_cue = np.where(self._beside(self.is_word, last, 1), *cues)
        return _feature_slots(
            40,
            (self.word[last],),
            (has_gap_after, next_kind, self.kind[last]),
            (
                has_gap_after,
                next_kind,
                self._beside(self.gap, last, 2),
                self._beside(self.kind, last, 2),
            ),
            (self.cue[last], self.kind[last]),
            (next_cue,),
            (has_gap_after, self._beside(self.closing, last, 1)),
        )

    def _room(self, first: np.ndarray) -> np.ndarray:
        """Return the size of the longest candidate that starts at each token."""
        return np.minimum(
            self.first_of_row[self.row[first] + 1] - first, self.max_tokens
        )

    def _beside(
        self, values: np.ndarray, token_idx: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return the values at `token_idx + offset`, or 0 where that falls outside the token's text."""
        in_bounds = (self._later if offset > 0 else self._earlier).take(
            token_idx
        ) >= abs(offset)
        return values.take(token_idx + offset, mode="clip") * in_bounds

    def _words_before(
        self, values: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of the last two words in each segment's left context, skipping punctuation like `= "`."""
        nearest = second_nearest = np.zeros(len(first), values.dtype)
        for offset in range(-_CONTEXT_TOKENS, 0):
            is_word = self._beside(self.is_word, first, offset)
            second_nearest = np.where(is_word, nearest, second_nearest)
            nearest = np.where(is_word, self._beside(values, first, offset), nearest)
        return nearest, second_nearest

    def _pattern(
        self,
        rolling_hash: tuple[np.ndarray, np.ndarray],
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        """Compute a polynomial rolling hash of each segment's token values and the gaps between them."""
        values, prefix_hashes = rolling_hash
        return (
            values[first]
            + (prefix_hashes[last] - prefix_hashes[first]) * self._inverse_powers[first]
        )
