"""Test that token ids and offsets match the sentencepiece library for every normaliser type."""

import hashlib
import random
import tracemalloc
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from shelftide.llm import pieces, queries
from shelftide.llm.piece_model import PieceModel
from shelftide.llm.pieces import Encoder, decode_ids, encode
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    assign_random_ids,
    generate_words,
    load_sample_texts,
    table,
)

OVERLAPPING_RULES = [
    ("ab", "X"),
    ("abc", " y  z "),
    ("bc", "bb"),
    ("ca", ""),
    ("aa", "a"),
    ("x y", "é"),
    ("q", "  "),
]
# Text fragments: whitespace, sequences rewritten by the rules above or NFKC, rare characters and deliberately invalid UTF-8.
BYTE_FRAGMENTS = [
    *map(str.encode, [*"abcxyq  \t\n\0\x01é▁　​�", *"Ａﬁ①㍿¨ｶﾞ😀中", "한"]),
    *map(str.encode, ["the", " of ", "ING", "12", "<s>", "<Ａ>", "ﷺ"]),
    *(b"\xff", b"\xe2\x96", b"\x81", b"\xed\xa0\x80"),
]


def field(field_number, payload):
    size = len(payload)
    prefix = bytes([field_number << 3 | 2])
    while size > 127:
        size, prefix = size >> 7, prefix + bytes([size & 127 | 128])
    return prefix + bytes([size]) + payload


def normaliser(add_dummy_prefix=True, squeezing=True, **rules):
    spec = SentencePieceNormalizer(**rules).serialized_normalizer_spec()
    return field(
        3, spec + bytes([3 << 3, add_dummy_prefix, 4 << 3, squeezing, 5 << 3, True])
    )


def piece(text, kind=1):
    return field(1, field(1, text.encode()) + bytes([3 << 3, kind]))


@cache
def model(name="as given"):
    base_model = PieceModel.load().content
    # A synthetic vocabulary without byte fallback pieces, so that most characters are unknown.
    tiny_vocab = piece("<unk>", 2) + b"".join(
        map(piece, ["▁", "a", "b", "c", "▁a", "ab", "e"])
    )
    variants = {
        "as given": lambda: base_model,
        "nfkc": lambda: base_model + normaliser(rule_name="nmt_nfkc"),
        "folded": lambda: base_model
        + normaliser(False, rule_name="nfkc_cf")
        + piece("<Ａ>", 4),
        "overlapping": lambda: base_model + normaliser(norm_map=OVERLAPPING_RULES),
        "unsqueezed": lambda: base_model
        + normaliser(squeezing=False, norm_map=OVERLAPPING_RULES),
        "across words": lambda: tiny_vocab
        + piece("c▁a")
        + field(2, bytes([3 << 3, 2])),
        "unigram": lambda: tiny_vocab + normaliser(rule_name="nfkc"),
    }
    return PieceModel(variants[name]())


def encode_texts(texts, piece_model, segment_bytes=pieces.SEGMENT_BYTES):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    (columns,) = Encoder(piece_model, False, False, segment_bytes)(batch)
    return columns


def assert_matches_sentencepiece(texts, piece_model, segment_bytes):
    columns = encode_texts(texts, piece_model, segment_bytes)
    for text, ids, starts, ends in zip(
        texts, *(columns[name].to_pylist() for name in ("ids", "starts", "ends"))
    ):
        expected = piece_model.processor.encode_as_offset_mapping(text)
        assert (ids, list(zip(starts, ends))) == (expected["ids"], expected["offsets"])


@pytest.mark.parametrize(
    "name",
    [
        "as given",
        "nfkc",
        "folded",
        "overlapping",
        "unsqueezed",
        "across words",
        "unigram",
    ],
)
@settings(max_examples=250, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), min_size=1, max_size=4
    ),
    st.sampled_from([1, 5, 999]),
)
def test_ids_and_offsets_match_sentencepiece(name, texts, segment_bytes):
    assert_matches_sentencepiece(texts, model(name), segment_bytes)


def test_offsets_refer_to_unnormalised_text():
    text = "  Ｔhe   ﬁrst café ".encode()
    columns = encode_texts([text], model("nfkc"))
    ids, starts, ends = (columns[name][0].as_py() for name in ("ids", "starts", "ends"))
    assert model("nfkc").processor.id_to_piece(ids) == ["▁The", "▁first", "▁café"]
    assert [text[start:end].decode() for start, end in zip(starts, ends)] == [
        "Ｔhe",
        "   ﬁrst",
        " café",
    ]


def test_word_cache_eviction_does_not_change_output(sample_dir, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 50_000)
    assert_matches_sentencepiece(
        [text.encode() for text in load_sample_texts(sample_dir).values()][:200],
        model("nfkc"),
        3_000,
    )


@pytest.mark.parametrize("separator", [" ", "中"])
def test_long_text_peak_memory_is_bounded_by_output_size(separator):
    text = separator.join(generate_words(random.Random(0), 250_000)).encode()
    piece_model = model()
    tracemalloc.start()
    columns = encode_texts([text], piece_model, 1 << 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * sum(columns[name].nbytes for name in ("ids", "starts", "ends"))


def test_edge_case_texts_round_trip_with_contiguous_offsets(spark):
    texts = assign_random_ids(EDGE_CASE_TEXTS)
    tokens = encode(
        corpus(spark, texts), model(), add_bos=True, add_eos=True, stretch_bytes=2_000
    )
    actual = collect_by_doc_id(
        tokens.withColumn("text", decode_ids("ids", model())),
        "ids",
        "starts",
        "ends",
        "text",
    )
    assert actual.keys() == texts.keys()
    for doc_id, (ids, starts, ends, text) in actual.items():
        assert text == (texts[doc_id] or "") and ids == model().processor.encode(
            text, add_bos=True, add_eos=True
        )
        assert [*starts, len(text.encode())] == [0, *ends]


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    ids_df = table(
        spark,
        enumerate([None, [], [0], [None], [-5], [1 << 40]]),
        "doc_id long, ids array<long>",
    )
    texts = collect_by_doc_id(
        ids_df.withColumn("text", decode_ids("ids", model())), "text"
    )
    assert texts == dict(enumerate([None, "", *[model().processor.decode([0])] * 4]))


def test_rejects_unsupported_model_options(spark):
    with pytest.raises(ValueError, match="end id"):
        encode(corpus(spark, {}), model("unigram"), add_eos=True)
    with pytest.raises(ValueError, match="not supported"):
        PieceModel(model().content + field(2, b"\xc0\x01\x01"))


def test_report_matches_sentencepiece_on_sample_data(spark, sample_dir):
    def compute_expected(text):
        ids = model().processor.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), model().processor.decode(ids)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    report = collect_by_doc_id(
        queries.token_round_trip(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert report == {
        doc_id: compute_expected(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
