"""Parse a SentencePiece model file into its normaliser and vocabulary."""

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelftide.llm.normaliser import CharacterMap, Normaliser

DEFAULT_MODEL = "piece_bpe_32k.model"

# The size is capped because the model is serialised to every task.
MAX_MODEL_BYTES = 32 << 20

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _KIND = 1, 3
_ALGORITHM, _TRAILING_SPACES = 3, 24
_RULES, _LEADING_SPACE, _SQUEEZES, _MARKS_SPACES = 2, 3, 4, 5
_BPE, _SYMBOL, _BYTE = 2, 4, 6

# Appending this to a model overrides its normaliser: no rules, no leading space, no whitespace collapsing.
_IDENTITY_NORMALISER_SPEC = bytes(
    [
        _NORMALISER << 3 | 2,
        6,
        _RULES << 3 | 2,
        0,
        _LEADING_SPACE << 3,
        0,
        _SQUEEZES << 3,
        0,
    ]
)


class PieceModel:
    """A parsed `.model` file. `widths` maps each token id to its length in bytes of normalised text."""

    def __init__(self, content: bytes):
        if len(content) > MAX_MODEL_BYTES:
            raise ValueError(f"a model must not exceed {MAX_MODEL_BYTES} bytes")
        fields = defaultdict(list)
        for field_number, value in _parse_protobuf_fields(content):
            fields[field_number].append(value)
        trainer_spec, normaliser_spec = (
            dict(_parse_protobuf_fields(b"".join(fields[field_number])))
            for field_number in (_TRAINER, _NORMALISER)
        )
        if trainer_spec.get(_TRAILING_SPACES):
            raise ValueError("models whose pieces end with the space are not supported")
        pieces = [
            (piece[_TEXT], piece.get(_KIND))
            for piece in map(dict, map(_parse_protobuf_fields, fields[_PIECES]))
        ]
        rules = CharacterMap(
            normaliser_spec.get(_RULES, b""),
            [text for text, kind in pieces if kind == _SYMBOL],
        )
        flags = [
            bool(normaliser_spec.get(field_number, True))
            for field_number in (_LEADING_SPACE, _SQUEEZES, _MARKS_SPACES)
        ]

        self.content = content
        self.normaliser = Normaliser(rules, *flags)
        self.widths = np.array(
            [1 if kind == _BYTE else len(text) for text, kind in pieces], np.int32
        )
        texts = [text.decode() for text, _ in pieces]
        self._pairs = {left + right for text in texts for left, right in pairwise(text)}
        # BPE merges are local, while the other algorithms accumulate scores over the whole text.
        self._letters = (
            {text for text in texts if len(text) == 1}
            if trainer_spec.get(_ALGORITHM) == _BPE
            else set()
        )
        space = self.normaliser.space
        self.by_word = space in self._letters and all(
            left == space for left, right in self._pairs if right == space
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model on the driver. Defaults to `DEFAULT_MODEL` in the $TOKENIZER_DIR directory."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
            ).read_bytes()
        )

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def segmenter(self) -> SentencePieceProcessor:
        """A processor for text that is already normalised."""
        return SentencePieceProcessor(
            model_proto=self.content + _IDENTITY_NORMALISER_SPEC
        )

    def stretches(self, text: bytes, min_bytes: int) -> Iterator[tuple[int, bytes]]:
        """Split the text into segments that can be encoded independently, yielding `(offset, segment)` pairs.

        Every segment except the last is at least `min_bytes` long.
        """
        start = 0
        while (end := self._next_break(text, start + min_bytes)) < len(text):
            yield start, text[start:end]
            start = end
        yield start, text[start:]

    def _next_break(self, text: bytes, start: int, window: int = 4096) -> int:
        """Return a safe split offset after `start`, or the text length if none is found.

        A split is safe between two characters that no normalisation rule affects and no piece spans.
        """
        space = self.normaliser.space
        for window_start in range(start, len(text) if self._letters else 0, window):
            characters = text[window_start : window_start + window].decode(
                errors="surrogateescape"
            )
            escaped = characters.replace(" ", space)
            for left, right in dict.fromkeys(pairwise(escaped)):
                if (
                    left != space
                    and left in self._letters
                    and left + right not in self._pairs
                ):
                    split_offset = window_start + len(
                        characters[: escaped.index(left + right) + 1].encode(
                            errors="surrogateescape"
                        )
                    )
                    if (
                        self.normaliser.rules.leaves_alone(
                            text, split_offset - 1, split_offset + 1
                        )
                        and not "\udc80" <= right <= "\udcff"
                    ):
                        return split_offset
        return len(text)


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` pairs from a protobuf message, with varints as ints and other values as bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
