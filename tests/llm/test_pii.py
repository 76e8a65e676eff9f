"""Tests for PII detection. All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import itertools
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.llm import queries, span_crf
from shelftide.llm.corpus import read_table
from shelftide.llm.pii import detect_pii, find_pattern_spans
from shelftide.llm.pii_examples import generate_synthetic_examples
from shelftide.llm.span_crf import (
    SpanModel,
    viterbi_decode,
    forward_backward,
    train_span_model,
)
from tests.compare import collect_rows
from tests.llm.corpora import collect_by_doc_id, corpus, load_sample_texts, table
from tests.llm.sentences import parse_annotated_sentences


def is_luhn_valid(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(map(int, digits[::-2]))
        + sum(doubled[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_span_model(
        generate_synthetic_examples(read_table(spark, sample_dir, "documents"))
    )


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+-( a0",
                "b@c.d",
                "1.2",
                "256",
                "0000255",
                "4111 1111 ",
                "11111111",
                "+1555",
            ]
        )
    )
)
def test_patterns_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_pattern_spans(text.encode())] == reference_spans(
        text
    )


def test_long_runs_are_scanned_once():
    runs = b" ".join(
        fragment * 300_000 for fragment in (b"a", b"7", b"@", b"+1", b"1-")
    )
    assert [span[0] for span in find_pattern_spans(runs + b" x@y.zz")] == ["email"]


def enumerate_labellings(n_tokens, max_width, n_kinds, start=0):
    if start >= n_tokens:
        yield []
        return
    yield from enumerate_labellings(n_tokens, max_width, n_kinds, start + 1)
    for end, kind in itertools.product(
        range(start + 1, min(start + max_width, n_tokens) + 1), range(n_kinds)
    ):
        yield from (
            [(start, end, kind), *rest]
            for rest in enumerate_labellings(n_tokens, max_width, n_kinds, end)
        )


@pytest.mark.parametrize("seed", range(5))
def test_forward_backward_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 2, 1))
    transitions = rng.normal(size=(2, 2))
    scores[4, 2:] = scores[5, 1:] = -1e30

    def get_transition_pairs(labelling):
        return [(a[2], b[2]) for a, b in itertools.pairwise(labelling) if a[1] == b[0]]

    def potential(labelling):
        emission_score = sum(
            scores[start, end - start - 1, kind, 0] for start, end, kind in labelling
        )
        return math.exp(
            emission_score
            + sum(transitions[pair] for pair in get_transition_pairs(labelling))
        )

    labellings = list(enumerate_labellings(6, 3, 2))
    span_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    total = sum(map(potential, labellings))
    for labelling in labellings:
        for start, end, kind in labelling:
            span_marginals[start, end - start - 1, kind] += potential(labelling) / total
        for pair in get_transition_pairs(labelling):
            transition_counts[pair] += potential(labelling) / total
    for actual, expected in zip(
        forward_backward(scores, transitions), (span_marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)
    scored_spans = [
        (start + width_idx + 1, start, kind, score)
        for (start, width_idx, kind, _), score in np.ndenumerate(scores)
    ]
    assert viterbi_decode(scored_spans, transitions) == max(labellings, key=potential)


def test_held_out_precision_and_recall(spark, data_root, model):
    examples = collect_rows(
        generate_synthetic_examples(
            read_table(spark, str(data_root / "sf0.001"), "documents"), 1_000, seed=1
        )
    )
    texts = [example["text"].encode() for example in examples]
    predicted = {
        (row, kind, texts[row][start:end].decode())
        for row, kind, start, end in model.decode(texts)
    }
    expected = {
        (row, span["kind"], example["text"][span["start"] : span["end"]])
        for row, example in enumerate(examples)
        for span in example["spans"]
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


def test_model_masks_pii_missed_by_patterns_without_false_positives(spark, model):
    clean_text = "Version 2.0 of 2021-03-14 costs $1,299.00 (see pp. 112-118); we met at 10:30 at the dot com fair."
    expected = {
        "Écrivez à ann@mail.example.org 😀 or to bob at example dot com.": "Écrivez à [EMAIL] 😀 or to [EMAIL].",
        "so +1 (269) 555-3296 4524132264652876 and on": "so [PHONE] [CARD] and on",
        "Ring (415) 555-0134, SSN 123-45-6789, from 10.0.0.7": "Ring [PHONE], SSN [NATIONAL_ID], from [IP]",
        "with password=0123456789abcdef set": "with password=[SECRET] set",
        clean_text: clean_text,
    }
    texts = dict(enumerate(expected))
    actual = collect_by_doc_id(
        detect_pii(corpus(spark, texts), model, mask=True), "text", "spans"
    )
    assert {texts[doc_id]: text for doc_id, (text, _) in actual.items()} == expected
    assert [
        (texts[0][span["start"] : span["end"]], span["by_pattern"])
        for span in actual[0][1]
    ] == [
        ("ann@mail.example.org", True),
        ("bob at example dot com", False),
    ]


def test_precision_and_recall_on_hand_written_sentences(model):
    texts, expected = parse_annotated_sentences()
    predicted = {
        (row, kind, texts[row][start:end])
        for row, kind, start, end in model.decode(texts)
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected)), (
        predicted ^ expected
    )


def test_masks_valid_entities_but_not_bare_keywords_or_invalid_cards(spark, model):
    clean_texts = [
        "Enter your password: then press the button",
        "we met at noon dot product was covered",
        "order number 1234567890123456 shipped",
    ]
    expected = {
        "export DB_PASSWORD=s3cr3t-Pa55!": "export DB_PASSWORD=[SECRET]",
        "ping 2001:db8::1 first": "ping [IP] first",
        "pay NL91 ABNA 0417 1643 00 today": "pay [IBAN] today",
        "Jane Roe, born 1975-04-19, of 221 Elm Road": "[NAME], born [BIRTH_DATE], of [ADDRESS]",
        **dict(zip(clean_texts, clean_texts)),
    }
    actual = collect_by_doc_id(
        detect_pii(corpus(spark, dict(enumerate(expected))), model, mask=True), "text"
    )
    assert actual == dict(enumerate(expected.values()))


def test_detects_letters_only_credentials(spark, model):
    # The passwords are synthetic.
    texts = {
        1: "password: kQzTrwPxab",
        2: 'log in with passwd = "HvbnQWrtzuLk" and wait',
    }
    actual = collect_by_doc_id(
        detect_pii(corpus(spark, texts), model, mask=True), "text"
    )
    assert actual == {
        1: "password: [SECRET]",
        2: 'log in with passwd = "[SECRET]" and wait',
    }


def test_pruning_matches_exhaustive_scoring(model, sample_dir, monkeypatch):
    texts = [
        b"",
        *(text.encode()[:300] for text in load_sample_texts(sample_dir).values()),
        b" ",
        b"a",
        b"a b",
    ]
    random_weights = (
        np.random.default_rng(0)
        .uniform(-1.5, 0.8, model.weights.shape)
        .astype(np.float32)
    )
    models = [
        model,
        SpanModel(model.kinds, random_weights, np.zeros_like(model.transitions)),
    ]
    monkeypatch.setattr(span_crf, "_TOKENS_AT_ONCE", 1_001)
    pruned = [sorted(span_model.decode(texts)) for span_model in models]
    monkeypatch.setattr(
        SpanModel, "_promising", lambda self, lattice, floor: lattice.candidates()
    )
    assert all(pruned) and pruned == [
        sorted(span_model.decode(texts)) for span_model in models
    ]


def test_chunked_decoding_matches_whole_text_decoding(model):
    texts = [
        b"",
        "é so +1 (269) 555-3296 4524132264652876, bob at example dot com; ".encode()
        * 20,
        b"x" * 500,
        b"a b",
    ]
    random_weights = (
        np.random.default_rng(0)
        .uniform(-1.2, 0.9, model.weights.shape)
        .astype(np.float32)
    )
    for span_model in (
        model,
        SpanModel(model.kinds, random_weights, model.transitions),
    ):
        assert (
            list(span_model.decode(texts, part_bytes=37))
            == list(span_model.decode(texts))
            != []
        )


def test_oversized_span_is_logged_and_learnt_with_higher_max_tokens(caplog):
    examples = [("key " + "a-" * 10 + "z end", [("secret", 4, 25)])]
    assert list(span_crf.fit(examples, 9).decode([examples[0][0].encode()])) == []
    assert "1 spans aren't learnt" in caplog.text
    assert list(
        span_crf.fit(examples, 9, max_tokens=24).decode([examples[0][0].encode()])
    ) == [(0, "secret", 4, 25)]


def test_model_span_extending_past_pattern_match_is_fully_masked(spark):
    text = "use ann@example.org:hunter2 now"
    model = span_crf.fit([(text, [("login", 4, 27)])], 9)
    assert collect_by_doc_id(
        detect_pii(corpus(spark, {1: text}), model, mask=True), "text"
    ) == {1: "use [LOGIN] now"}


def test_training_skips_invalid_examples_and_learns_plain_words(spark):
    malformed_spans = [None, ("n", 3, 6), ("n", 5, 6), ("n", None, 1)]
    rows = [
        (None, None),
        ("Jo came", [("name", 0, 2), ("name", 4, 6)]),
        ("id 77", None),
        ("id 7 8", malformed_spans),
    ]
    model = train_span_model(
        table(
            spark,
            rows,
            "text string, spans array<struct<kind: string, start: int, end: int>>",
        )
    )
    assert list(model.decode([b"", b"Jo came", b"id 7 8"])) == [
        (1, "name", 0, 2),
        (2, "n", 3, 6),
    ]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    report = collect_rows(queries.personal_data(spark, sample_dir))
    assert len(report) == len(texts)
    for row in report:
        text = texts[row["doc_id"]]
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert row["spans"].count("secret") == len(
            re.findall(r'AKIA|password=|token = "', text)
        )
        assert not row["spans"] or re.search(
            r"@|[0-9]{4}|[0-9]\.[0-9]+\.[0-9]|AKIA|=", text
        )
