"""Detect and mask personally identifiable information (PII).

Regexes with validation detect the simple cases: email addresses, IPv4 addresses, card numbers and international phone
numbers. A semi-Markov model (`span_crf`) adds what they miss, such as national phone formats, obfuscated
addresses, credentials, bank accounts, street addresses, names and birth dates next to a cue such as "Dr." or "born",
and adjacent numbers. Documents are read once and never shuffled.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftide.llm.chunks import Columns, map_chunks
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.span_crf import SpanModel

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Email matching is anchored on the @, and IP matching on the first digit of a number, so that a long run of
# letters or digits isn't rescanned from every position.
_MAILBOX_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_MAIL_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

_FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

# (kind, start byte offset, end byte offset, whether a regex detected it)
Finding = tuple[str, int, int, bool]


def detect_pii(docs: DataFrame, model: SpanModel, mask: bool = False) -> DataFrame:
    """Return each `doc_id` with its PII `spans`: `kind`, `start` and `end` in code points, and a `by_pattern` flag.

    All regex spans are reported, plus any model spans not contained in one of them. Spans are sorted by kind,
    `PATTERN_KINDS` first, and then by start. If `mask` is set, the output also has a `text` column with the spans
    replaced by placeholders such as `[EMAIL]`. Null text is treated as empty, and text is never truncated. Other
    columns are ignored, null and duplicate ids are handled by `corpus.documents`, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.kinds, model.weights, model.transitions, model.max_tokens)
    )
    kinds = list(dict.fromkeys([*PATTERN_KINDS, *model.kinds]))

    def detect_in_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts = chunk["text"].to_pylist()
        predicted_spans = [[] for _ in texts]
        for row, *span in SpanModel(*broadcast_model.value).decode(texts):
            predicted_spans[row].append((*span, False))

        spans = []
        for row, text in enumerate(texts):
            findings = _merge_predicted_spans(
                list(find_pattern_spans(text)), predicted_spans[row]
            )
            spans.append(
                _to_code_point_offsets(
                    text,
                    sorted(findings, key=lambda span: (kinds.index(span[0]), span[1])),
                )
            )
            if mask:
                texts[row] = _mask_spans(text, findings)
        masked = (
            {"text": pa.array(texts, pa.binary()).view(pa.string())} if mask else {}
        )
        yield {"doc_id": chunk["doc_id"], "spans": spans, **masked}

    return map_chunks(
        select_text_bytes(docs),
        detect_in_chunk,
        _FINDINGS_SCHEMA + (", text string" if mask else ""),
        4 << 20,
    )


def find_pattern_spans(text: bytes) -> Iterator[Finding]:
    """Yield the leftmost non-overlapping regex matches for each kind.

    A match that fails validation is dropped without trying a shorter one.
    """
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_BYTES))
        min_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end(), True
            min_start = domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span(), True)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in match.split(b"."))


def is_card(match: bytes) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check, ignoring spaces and hyphens."""
    digits = match.translate(None, b" -").decode()
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_phone(match: bytes) -> bool:
    return 9 <= len(match.translate(None, b"+ ().-")) <= 15


def _merge_predicted_spans(
    pattern_spans: list[Finding], predicted_spans: list[Finding]
) -> list[Finding]:
    pattern_spans.sort(key=lambda span: span[1])
    starts = [span[1] for span in pattern_spans]
    max_ends = [0, *accumulate((span[2] for span in pattern_spans), max)]
    return pattern_spans + [
        span
        for span in predicted_spans
        if max_ends[bisect_right(starts, span[1])] < span[2]
    ]


def _to_code_point_offsets(text: bytes, spans: list[Finding]) -> list[Finding]:
    if not spans or text.isascii():
        return spans
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    bounds = np.array([span[1:3] for span in spans])
    bounds -= np.searchsorted(continuation_offsets, bounds)
    return [
        (span[0], start, end, span[3])
        for span, (start, end) in zip(spans, bounds.tolist())
    ]


def _mask_spans(text: bytes, spans: list[Finding]) -> bytes:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]".encode()]
        position = max(position, end)
    return b"".join([*parts, text[position:]])
