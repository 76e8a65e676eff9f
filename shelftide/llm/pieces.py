"""SentencePiece encoding and decoding, with token offsets into the original text.

The offsets let span annotations, such as PII or duplicate passages, be mapped to tokens. `normaliser` records the
source offset of every normalised byte. The normalised text is then tokenised, each distinct word only once, and the
token boundaries are mapped back through that alignment. Documents are encoded within their input partitions,
without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelftide.llm.arrays import group_offsets, split_by_weight, concat_ranges
from shelftide.llm.chunks import Columns, map_chunks, release_memory, to_binary_array
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.normaliser import AlignedTexts
from shelftide.llm.piece_model import PieceModel

SEGMENT_BYTES = 1 << 19

_TOKEN_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
_REMEMBERED_BYTES = 48 << 20
# Memory overhead per cache entry, excluding the word's bytes and token ids.
_ENTRY_BYTES = 150


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = False,
    stretch_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Tokenise each document, returning `doc_id`, the token `ids`, and their `starts` and `ends`.

    The ids match those of the sentencepiece library. Offsets are in UTF-8 bytes, and each token starts where the
    previous one ends. When one character or normalisation rule produces several tokens, the last gets the whole span
    and the others get empty spans. BOS and EOS tokens get empty spans at the start and end of the text.

    Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD. Text is never truncated;
    `stretch_bytes` controls how much is processed at a time and doesn't affect the result. Other columns are
    ignored, null and duplicate ids are handled by `corpus.documents`, and empty input gives empty output.
    """
    if (add_bos and model.processor.bos_id() < 0) or (
        add_eos and model.processor.eos_id() < 0
    ):
        raise ValueError("the model has no such begin or end id")
    return map_chunks(
        select_text_bytes(docs),
        Encoder(model, add_bos, add_eos, stretch_bytes),
        _TOKEN_SCHEMA,
        stretch_bytes,
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode token id arrays to text. Null arrays stay null; null or out-of-vocabulary ids decode as unknown."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            values = id_lists.values.fill_null(-1).to_numpy()
            values = np.where(
                (values >= 0) & (values < len(model.widths)),
                values,
                model.processor.unk_id(),
            )
            rows = [
                values[start:end].astype(np.int32)
                for start, end in pairwise(id_lists.offsets.to_pylist())
            ]
            texts = (
                model.processor.decode(rows, out_type=bytes, num_threads=1)
                if rows
                else []
            )
            yield pa.array(
                texts,
                pa.binary(),
                mask=id_lists.is_null().to_numpy(zero_copy_only=False),
            ).view(pa.string())
        release_memory()

    return arrow_udf(decode, "string")(ids)


class Encoder:
    """Encodes the chunks of one task, sharing a bounded word cache across them."""

    def __init__(
        self, model: PieceModel, add_bos: bool, add_eos: bool, stretch_bytes: int
    ):
        self.model = model
        self.add_bos = add_bos
        self.add_eos = add_eos
        self.stretch_bytes = stretch_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        texts = chunk["text"].to_pylist()
        segments_by_row = [
            self.model.stretches(text, self.stretch_bytes) for text in texts
        ]
        rows, offsets, segments = zip(
            *(
                (row, *segment)
                for row, row_segments in enumerate(segments_by_row)
                for segment in row_segments
            )
        )
        sizes = np.array([len(segment) + 1 for segment in segments])
        encoded_batches = [
            self._tokens(segments[batch], np.array(offsets[batch]))
            for batch in split_by_weight(sizes, self.stretch_bytes)
        ]
        tokens, counts = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*encoded_batches)
        )
        counts = np.bincount(rows, counts).astype(np.int64)
        encoded_batches.clear()

        if self.add_bos:
            bos_token = [[self.model.processor.bos_id()], [0], [0]]
            tokens, counts = (
                np.insert(tokens, group_offsets(counts)[:-1], bos_token, axis=1),
                counts + 1,
            )
        if self.add_eos:
            lengths = list(map(len, texts))
            eos_tokens = [
                [self.model.processor.eos_id()] * len(texts),
                lengths,
                lengths,
            ]
            tokens, counts = (
                np.insert(tokens, group_offsets(counts)[1:], eos_tokens, axis=1),
                counts + 1,
            )
        list_arrays = [
            pa.ListArray.from_arrays(group_offsets(counts).astype(np.int32), values)
            for values in tokens
        ]
        yield {
            "doc_id": chunk["doc_id"],
            **dict(zip(("ids", "starts", "ends"), list_arrays)),
        }

    def _tokens(
        self, segments: Sequence[bytes], offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked token ids, starts and ends, and the token count per segment.

        `offsets` gives the start of each segment in its source text.
        """
        aligned = self.model.normaliser.normalise(segments, offsets == 0)
        codes = self._segment(aligned)
        ids = np.where(codes < 0, self.model.segmenter.unk_id(), codes)
        bounds = group_offsets(np.where(codes < 0, -codes, self.model.widths[ids]))
        first_tokens = np.searchsorted(bounds, aligned.first)
        counts = np.diff(first_tokens)
        starts = aligned.origin[bounds[:-1]] + np.repeat(
            offsets.astype(np.int32), counts
        )
        ends = np.roll(starts, -1)
        ends[first_tokens[1:][counts > 0] - 1] = (aligned.consumed + offsets)[
            counts > 0
        ]
        return np.stack([ids, starts, ends]), counts

    def _segment(self, aligned: AlignedTexts) -> np.ndarray:
        """Return the ids of all pieces, representing each unknown piece by its negated byte length."""
        is_boundary = np.zeros(len(aligned.data) + 1, bool)
        is_boundary[aligned.first] = True
        if self.model.by_word:
            is_boundary[
                _run_starts(aligned.data, self.model.normaliser.space.encode())
            ] = True
        dict_encoded = to_binary_array(
            aligned.data, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        codes = self._look_up(dict_encoded.dictionary.to_pylist())
        counts = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        word_ids = dict_encoded.indices.to_numpy()
        return np.frombuffer(b"".join(codes), np.int32)[
            concat_ranges(group_offsets(counts)[word_ids], counts[word_ids])
        ]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        segmenter = self.model.segmenter
        cache_misses = [word for word in words if word not in self._known]
        unk_id = segmenter.unk_id()
        for word, ids in zip(
            cache_misses,
            segmenter.encode(cache_misses, num_threads=1) if cache_misses else (),
        ):
            if unk_id in ids:
                pieces = segmenter.encode(word, out_type=bytes)
                ids = [
                    -len(piece) if token_id == unk_id else token_id
                    for token_id, piece in zip(ids, pieces)
                ]
            self._known[word] = np.array(ids, np.int32).tobytes()
            self._known_bytes += _ENTRY_BYTES + len(word) + 4 * len(ids)
        return list(map(self._known.__getitem__, words))


def _run_starts(data: bytes, character: bytes) -> np.ndarray:
    """Return the starting byte offset of each run of `character`. `data` must be valid UTF-8."""
    text = np.frombuffer(data, np.uint8)
    positions = np.flatnonzero(text == character[0])
    for offset in range(1, len(character)):
        positions = positions[text[positions + offset] == character[offset]]
    return positions[np.diff(positions, prepend=-len(character) - 1) != len(character)]
