"""Vectorised SentencePiece text normalisation that tracks the source offset of each output byte.

A model's rules are stored as a precompiled character map: a double-array trie of the strings to replace, whose
leaves point into a replacement table. Rules are applied left to right by longest match. This implementation
traverses the trie from all positions at once, one byte per step, then discards matches covered by an earlier one.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelftide.llm.arrays import changes, group_offsets, concat_ranges

# SentencePiece's space marker, and the replacement character for invalid UTF-8 bytes.
SPACE_MARK, REPLACEMENT = "▁", "�"

# Sentinels for text boundaries and invalid bytes. Neither occurs in valid UTF-8, so no rule matches them.
_BORDER, _BROKEN = 0xFF, 0xFE
_SPACE = ord(" ")


@dataclass(frozen=True)
class AlignedTexts:
    """Concatenated normalised texts with source offsets. Text `t` is `data[first[t]:first[t + 1]]`.

    For each byte, `origin` holds the source offset of the character or rule match that produced it.
    For each text, `consumed` holds the end offset of the source span that produced its last byte.
    """

    data: bytes
    first: np.ndarray
    origin: np.ndarray
    consumed: np.ndarray


class CharacterMap:
    """A model's precompiled normalisation rules, and the `symbols` that are exempt from them."""

    def __init__(self, charsmap: bytes, symbols: Sequence[bytes] = ()):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4")
        # Replacements are null-terminated. Each symbol is treated as a rule that maps it to itself.
        extra_replacements = [
            REPLACEMENT.encode(),
            *sorted(symbols, key=len, reverse=True),
        ]
        self.replacements = np.frombuffer(
            charsmap[4 + trie_size :] + b"\0".join([*extra_replacements, b""]), np.uint8
        )
        offsets = len(charsmap[4 + trie_size :]) + group_offsets(
            np.array([len(text) + 1 for text in extra_replacements])
        )
        self._own = dict(zip(extra_replacements, offsets.tolist()))
        self._symbols = (
            re.compile(b"(?=(%s))" % b"|".join(map(re.escape, extra_replacements[1:])))
            if symbols
            else None
        )

    @cached_property
    def reach(self) -> int:
        """The maximum number of bytes a single rule reads."""
        nodes = _child_offset(self._units[:1])
        depth = 0
        labels = np.arange(1, 256, dtype=np.uint32)
        while len(nodes):
            children = nodes[:, None] ^ labels
            children = children[_label(self._units[children]) == labels]
            nodes = np.unique(children ^ _child_offset(self._units[children]))
            depth = depth + 1
        return max(depth, *map(len, self._own))

    def longest_matches(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement offset of the longest match at each position where a rule matches.

        `text` must end with a sentinel byte that appears in no rule.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(text)), np.int32)
        if len(self._units):
            start, depth = np.flatnonzero(text >> 6 != 2), 0
            node = np.full(len(start), _child_offset(self._units[0]))
            while len(start):
                byte = text[start + depth]
                unit = self._units[node ^ byte]
                has_child, depth = _label(unit) == byte, depth + 1
                start = start[has_child]
                node = (node ^ byte ^ _child_offset(unit))[has_child]
                unit = unit[has_child]
                has_leaf = unit & 0x100 > 0
                match_lengths[start[has_leaf]], replacement_offsets[start[has_leaf]] = (
                    depth,
                    self._units[node[has_leaf]] & 0x7FFFFFFF,
                )
        for match in self._symbols.finditer(text.tobytes()) if self._symbols else ():
            match_lengths[match.start()], replacement_offsets[match.start()] = (
                len(match[1]),
                self._own[match[1]],
            )
        invalid_positions = np.flatnonzero(text == _BROKEN)
        match_lengths[invalid_positions], replacement_offsets[invalid_positions] = (
            1,
            self._own[REPLACEMENT.encode()],
        )
        start = np.flatnonzero(match_lengths > 0)
        return start, start + match_lengths[start], replacement_offsets[start]

    def applied(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-overlapping `longest_matches` a left-to-right scan selects, plus their replacement lengths."""
        start, end, replacement_offsets = self.longest_matches(text)
        # Select matches that no earlier match overlaps, then repeatedly select the first match after each selected one.
        selected = np.ones(len(start) + 1, bool)
        next_match = np.searchsorted(start, end)
        selected[1:-1] = np.maximum.accumulate(end)[:-1] <= start[1:]
        frontier = np.flatnonzero(selected[:-1])
        while len(frontier := next_match[frontier][~selected[next_match[frontier]]]):
            selected[frontier] = True
        start, end, replacement_offsets = (
            column[selected[:-1]] for column in (start, end, replacement_offsets)
        )
        terminators = np.flatnonzero(self.replacements == 0)
        return (
            start,
            end,
            replacement_offsets,
            terminators[np.searchsorted(terminators, replacement_offsets)]
            - replacement_offsets,
        )

    def leaves_alone(self, text: bytes, start: int, end: int) -> bool:
        """Return True if no rule match can overlap `text[start:end]`, regardless of where the scan starts."""
        context_start = max(start - self.reach, 0)
        match_starts, match_ends, _ = self.longest_matches(
            np.append(
                _mark_invalid_utf8(text[context_start : end + self.reach]),
                np.uint8(_BORDER),
            )
        )
        return not np.any(
            (match_starts < end - context_start) & (match_ends > start - context_start)
        )


@dataclass(frozen=True)
class Normaliser:
    """A model's rules, with options to add a leading space, remove extra spaces and escape spaces as `SPACE_MARK`."""

    rules: CharacterMap
    leading_space: bool
    squeezes: bool
    marks_spaces: bool

    @property
    def space(self) -> str:
        return SPACE_MARK if self.marks_spaces else " "

    def normalise(
        self, texts: Sequence[bytes], is_first_segment: np.ndarray
    ) -> AlignedTexts:
        """Normalise a batch of texts. Where `is_first_segment` is false, the text continues after a non-space character."""
        text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        # Reserve two bytes before each text: a boundary sentinel and a slot for the leading space.
        boundaries = group_offsets(text_lengths + 2)
        text = _mark_invalid_utf8(b"  ".join([b"", *texts, b""]))
        text[boundaries] = text[boundaries + 1] = _BORDER
        start, end, replacement_offsets, replacement_lengths = self.rules.applied(text)
        text_starts = boundaries[:-1] + 2
        text[text_starts[is_first_segment] - 1] = _SPACE

        data, source_offsets = text, _character_starts(text)
        if len(start):
            widths = np.ones(len(text), np.int64)
            widths[concat_ranges(start, end - start)] = 0
            widths[start] = replacement_lengths
            data, source_offsets = np.repeat(text, widths), np.repeat(
                source_offsets, widths
            )
            data[concat_ranges(group_offsets(widths)[start], replacement_lengths)] = (
                self.rules.replacements[
                    concat_ranges(replacement_offsets, replacement_lengths)
                ]
            )

        has_prefix = is_first_segment & (text_lengths > 0) & self.leading_space
        data_starts, data_ends = np.searchsorted(
            source_offsets,
            np.stack([text_starts - has_prefix, boundaries[1:]]).astype(np.int32),
        )
        space_positions = np.flatnonzero(data == _SPACE)
        widths = np.ones(len(data), np.int64)
        widths[space_positions] = len(self.space.encode())
        content_starts = text_starts
        if self.squeezes:
            widths[_find_redundant_spaces(space_positions, source_offsets)] = 0
            trimmed = (
                data[a:b].tobytes().decode().rstrip(" " + self.space).encode()
                for a, b in zip(data_starts, data_ends)
            )
            data_ends = data_starts + np.fromiter(
                map(len, trimmed), np.int64, len(data_starts)
            )
            is_space = text == _SPACE
            maps_to_space = (replacement_lengths == 1) & (
                self.rules.replacements[replacement_offsets] == _SPACE
            )
            is_space[concat_ranges(start, end - start)] = np.repeat(
                maps_to_space, end - start
            )
            nonspace_positions = np.flatnonzero(~is_space)
            content_starts = nonspace_positions[
                np.searchsorted(nonspace_positions, text_starts)
            ]
        source_offsets[data_starts[has_prefix]] = content_starts[has_prefix]
        gap_starts = np.append(0, data_ends)
        widths[
            concat_ranges(gap_starts, np.append(data_starts, len(data)) - gap_starts)
        ] = 0

        output_lengths = np.add.reduceat(widths, data_starts)
        return AlignedTexts(
            data[widths > 0].tobytes().replace(b" ", self.space.encode()),
            group_offsets(output_lengths),
            np.repeat(source_offsets, widths)
            - np.repeat(text_starts.astype(np.int32), output_lengths),
            source_offsets[data_ends] - text_starts,
        )


def _label(units: np.ndarray) -> np.ndarray:
    """Return each trie unit's transition byte. Value units have the top bit set, so they never match a byte."""
    return units & 0x800000FF


def _child_offset(units: np.ndarray) -> np.ndarray:
    """Return each trie unit's offset. The child for a given byte is at `unit_index ^ offset ^ byte`."""
    return (units >> 10) << ((units & 0x200) >> 6)


def _mark_invalid_utf8(data: bytes) -> np.ndarray:
    """Convert bytes to an array, replacing each invalid UTF-8 byte with `_BROKEN`."""
    text = np.frombuffer(data, np.uint8).copy()
    repaired = data.decode(errors="surrogateescape").encode(errors="replace")
    text[np.frombuffer(repaired, np.uint8) != text] = _BROKEN
    return text


def _character_starts(text: np.ndarray) -> np.ndarray:
    starts = np.arange(len(text), dtype=np.int32)
    continuation_positions = np.flatnonzero(text >> 6 == 2)
    for _ in range(3):
        starts[continuation_positions] = starts[continuation_positions - 1]
    return starts


def _find_redundant_spaces(
    space_positions: np.ndarray, source_offsets: np.ndarray
) -> np.ndarray:
    """Return the positions of spaces that continue a run started by an earlier source character or rule match."""
    is_run_start = changes(space_positions - np.arange(len(space_positions)))
    return space_positions[
        source_offsets[space_positions]
        != source_offsets[space_positions[is_run_start]][np.cumsum(is_run_start) - 1]
    ]
