"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of text and is stored as one row
of sorted terms and their posting lists. Building the index therefore needs no shuffle, and even the most
frequent term has its postings spread across all segments.

A search sends the phrases to the segments. For each phrase it takes the posting list of the rarest term,
shifts it by that term's offset in the phrase, and intersects it with the other lists in ascending frequency.

Small phrase sets are broadcast. Large ones are routed by joining with a directory of each segment's terms
and bigrams. A phrase is then searched only in the segments that contain its rarest bigram, so the cost scales
with the sum of the corpus and phrase set sizes rather than their product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelftide.llm.arrays import (
    changes,
    search_sorted,
    group_offsets,
    group_indices,
    split_by_weight,
    concat_ranges,
    window_hashes,
)
from shelftide.llm.chunks import Columns, map_chunks
from shelftide.llm.corpus import as_bytes, select_text_bytes
from shelftide.llm.scratch import LARGE_ROW_WRITE_OPTIONS, Stage, materialize, scratch
from shelftide.llm.words import LETTERS_AND_DIGITS, split_words

SEGMENT_BYTES = 2 << 20
PHRASE_BLOCK_BYTES = 16 << 20

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEGMENT_SCHEMA = "doc_ids array<long>, doc_words array<long>, terms binary, counts binary, positions binary"
_MATCH_SCHEMA = "doc_id long, phrase_id long, start long, end long"
_CANDIDATE_BATCH_SIZE = 1 << 19

# The phrase vocabulary and, for each phrase length, the phrase ids and a matrix of vocabulary indices.
_CompiledPhrases = tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]


def extract_terms(text: Column) -> Column:
    """Tokenize text the same way as the index, but preserve case."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TERM), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A segmented positional index. Terms are 64-bit hashes of the ASCII-lowercased words."""

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index all documents into the new directory `path`, which defaults to a shared temporary directory.

        Null text is treated as empty, and long text is never truncated. Other columns are ignored, null and
        duplicate ids are handled as in `corpus.documents`, and empty input produces an empty index.
        """
        return cls(
            materialize(
                map_chunks(
                    select_text_bytes(docs),
                    _build_inverted_segment,
                    _SEGMENT_SCHEMA,
                    segment_bytes,
                ),
                path,
                **LARGE_ROW_WRITE_OPTIONS
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> "PositionalIndex":
        """Load an index, or combine the indexes of several document batches."""
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(*paths))

    def documents(self) -> DataFrame:
        """Return `doc_id` and `n_words` for each document without reading the postings."""
        return self.segments.select(
            inline(arrays_zip("doc_ids", "doc_words")).alias("doc_id", "n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Find all matches of `phrases` (`phrase_id`, `text`) as `doc_id`, `phrase_id` and word offsets `start`, `end`.

        A match contains the phrase's words in order, with at most `slop` intervening words in total. Only the
        shortest match at each start is returned. Phrases with no words or a null id never match. Phrase sets up to
        `block_bytes` are broadcast; larger ones are routed in blocks of about that size, with the same result.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = phrases.select(
            col("phrase_id").cast("long"), as_bytes("text").alias("text")
        ).dropna()
        if (phrases.agg(F.sum(_phrase_bytes())).first()[0] or 0) <= block_bytes:
            broadcast_phrases = phrases.sparkSession.sparkContext.broadcast(
                _compile_phrases(phrases.distinct().toArrow())
            )
            return map_chunks(
                self.segments,
                lambda chunk: _search_segments(chunk, broadcast_phrases.value, slop),
                _MATCH_SCHEMA,
            )
        with scratch(phrases.sparkSession) as stage:
            segments = self.segments.withColumn("segment", col("doc_ids")[0])
            blocks = _group_into_blocks(
                _route_phrases(stage(phrases.distinct()), segments, slop, stage),
                block_bytes,
                stage,
            )
            segment_blocks = segments.join(blocks.hint("merge"), "segment")
            return materialize(
                map_chunks(
                    segment_blocks, partial(_search_blocks, slop=slop), _MATCH_SCHEMA
                )
            )


def _phrase_bytes() -> Column:
    return F.length("text") + 8


def _route_phrases(
    phrases: DataFrame, segments: DataFrame, slop: int, stage: Stage
) -> DataFrame:
    """Pair each phrase with every `segment` containing one of its `needed` rarest keys (see `_phrase_keys`)."""
    phrases = phrases.withColumn("phrase", xxhash64("text"))
    distinct_texts = phrases.select("phrase", "text").distinct()
    keys = stage(
        map_chunks(
            distinct_texts,
            partial(_phrase_keys, slop=slop),
            "phrase long, key long, needed long",
        )
    )
    directory = map_chunks(segments, _segment_keys, "segment long, key long")
    directory = stage(
        directory.join(stage(keys.select("key").distinct()), "key", "left_semi")
    )
    keys_with_counts = keys.join(stage(directory.groupBy("key").count()), "key", "left")

    keys_by_frequency = sort_array(
        collect_list(struct(zeroifnull("count").alias("count"), "key"))
    )
    ranked_keys = keys_with_counts.groupBy("phrase", "needed").agg(
        keys_by_frequency.alias("keys")
    )
    rarest_keys = stage(
        ranked_keys.select("phrase", inline(F.slice("keys", 1, col("needed")))).filter(
            "count > 0"
        )
    )
    routes = stage(
        rarest_keys.join(directory, "key").select("phrase", "segment").distinct()
    )
    return stage(routes.join(phrases, "phrase").drop("phrase"))


def _group_into_blocks(
    routed_phrases: DataFrame, block_bytes: int, stage: Stage
) -> DataFrame:
    """Group the phrases routed to each `segment` into `phrases` arrays of about `block_bytes` each."""
    block_counts = stage(
        routed_phrases.groupBy("segment").agg(
            ceil(F.sum(_phrase_bytes()) / block_bytes).alias("blocks")
        )
    )
    block = pmod(xxhash64("phrase_id", "text"), "blocks").alias("block")
    grouped = routed_phrases.join(block_counts, "segment").groupBy("segment", block)
    return grouped.agg(collect_list(struct("phrase_id", "text")).alias("phrases")).drop(
        "block"
    )


def _phrase_keys(chunk: pa.RecordBatch, slop: int) -> Iterator[Columns]:
    """Yield each phrase's routing keys. A matching segment contains at least one of any `needed` of them.

    Each intervening word breaks one bigram, so at least one of any `slop` + 1 bigrams is intact. Phrases with
    fewer bigrams are routed by their terms, all of which must be present.
    """
    words = split_words(chunk["text"].to_pylist(), LETTERS_AND_DIGITS, lower=True)
    bigram_counts, bigrams = words.windows(2, min_words=slop + 2)
    term_counts = np.where(bigram_counts > 0, 0, words.counts)
    terms = words.hashes()[concat_ranges(words.first[:-1], term_counts)]
    for counts, keys, needed in (
        (bigram_counts, bigrams, slop + 1),
        (term_counts, terms, 1),
    ):
        phrase_hashes = np.repeat(chunk["phrase"].to_numpy(), counts)
        yield {
            "phrase": phrase_hashes,
            "key": keys.view(np.int64),
            "needed": np.full(len(keys), needed),
        }


def _segment_keys(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the distinct term and bigram hashes of each segment."""
    for segment in chunk.to_pylist():
        terms = np.frombuffer(segment["terms"], np.uint64)
        postings = _Postings(segment)
        terms_by_position = np.empty(len(postings.positions), np.uint64)
        terms_by_position[postings.positions] = np.repeat(terms, postings.counts)
        keys = np.sort(np.concatenate([terms, window_hashes(terms_by_position, 2)]))
        keys = keys[changes(keys)].view(np.int64)
        yield {"segment": np.full(len(keys), segment["segment"]), "key": keys}


def _build_inverted_segment(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Build one segment. Positions are numbered across all its documents and stored delta-encoded."""
    words = split_words(chunk["text"].to_pylist(), LETTERS_AND_DIGITS, lower=True)
    hashes = words.hashes()
    order = np.argsort(hashes)
    is_term_start = changes(hashes[order])
    term_starts = np.flatnonzero(is_term_start)
    positions = np.sort((np.cumsum(is_term_start) << 32) | order).astype(np.uint32)
    yield {
        "doc_ids": [chunk["doc_id"].to_numpy()],
        "doc_words": [words.counts],
        "terms": [hashes[order[term_starts]].tobytes()],
        "counts": [_byte_shuffle(np.diff(term_starts, append=len(hashes)))],
        "positions": [_byte_shuffle(np.diff(positions, prepend=np.uint32(0)))],
    }


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Split 32-bit values into byte planes, least significant first, to improve compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _byte_unshuffle(planes: bytes) -> np.ndarray:
    return (
        np.stack(list(np.frombuffer(planes, np.uint8).reshape(4, -1)), axis=1)
        .view("<u4")
        .ravel()
    )


def _compile_phrases(phrases: pa.Table) -> _CompiledPhrases:
    words = split_words(phrases["text"].to_pylist(), LETTERS_AND_DIGITS, lower=True)
    vocabulary, vocab_indices = np.unique(words.hashes(), return_inverse=True)
    phrase_ids = phrases["phrase_id"].to_numpy()
    by_length = []
    for length in np.unique(words.counts[words.counts > 0]):
        rows = np.flatnonzero(words.counts == length)
        by_length.append(
            (
                phrase_ids[rows],
                vocab_indices[words.first[rows, None] + np.arange(length)].astype(
                    np.int32
                ),
            )
        )
    return vocabulary, by_length


class _Postings:
    """The decoded posting lists of one segment."""

    def __init__(self, segment: dict):
        self.counts = _byte_unshuffle(segment["counts"]).astype(np.int64)
        self.first = group_offsets(self.counts)
        self.positions = np.cumsum(
            _byte_unshuffle(segment["positions"]), dtype=np.uint32
        ).astype(np.int64)
        self._ordered = np.append(
            (group_indices(self.counts) << 33) | self.positions,
            np.iinfo(np.int64).max >> 1,
        )

    def next_position(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `position`, or a value far past the segment if none exists."""
        return self._ordered[
            np.searchsorted(self._ordered, (term << 33) + position)
        ] - (term << 33)

    def occurrences(
        self, terms: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row index, start and end of each match, given one phrase per row of `terms`."""
        offsets_by_frequency = np.argsort(self.counts[terms], axis=1)
        rarest_terms = terms[np.arange(len(terms)), offsets_by_frequency[:, 0]]
        for batch in split_by_weight(
            self.counts[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            counts = self.counts[rarest_terms[batch]]
            phrase_idx = batch.start + group_indices(counts)
            start = (
                self.positions[concat_ranges(self.first[rarest_terms[batch]], counts)]
                - offsets_by_frequency[phrase_idx, 0]
            )
            phrase_idx = phrase_idx[start >= 0]
            start = start[start >= 0]
            if slop:
                candidates = np.unique(
                    (phrase_idx[:, None] << 32)
                    | np.maximum(start[:, None] - np.arange(slop + 1), 0)
                )
                phrase_idx = candidates >> 32
                start = candidates & 0xFFFFFFFF

            for offsets in offsets_by_frequency.T[1:]:
                expected = start + offsets[phrase_idx]
                is_present = (
                    self.next_position(terms[phrase_idx, offsets[phrase_idx]], expected)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[is_present]
                start = start[is_present]
            yield (
                self._in_order(terms, phrase_idx, start, slop)
                if slop
                else (phrase_idx, start, start + terms.shape[1])
            )

    def _in_order(
        self, terms: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple:
        """Filter proximity candidates to those whose terms occur in phrase order, beginning at `start`."""
        end = start
        for offset in range(terms.shape[1]):
            position = self.next_position(terms[phrase_idx, offset], end)
            within_slop = position <= start + (offset + slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = position[within_slop] + 1
        return phrase_idx, start, end


def _search_blocks(chunk: pa.RecordBatch, slop: int) -> Iterator[Columns]:
    segments = chunk.drop_columns("phrases")
    for row, block in enumerate(chunk["phrases"]):
        yield from _search_segments(
            segments.slice(row, 1),
            _compile_phrases(pa.Table.from_struct_array(block.values)),
            slop,
        )


def _search_segments(
    chunk: pa.RecordBatch, phrases: _CompiledPhrases, slop: int
) -> Iterator[Columns]:
    vocabulary, by_length = phrases
    for segment in chunk.to_pylist():
        term_indices, in_segment = search_sorted(
            np.frombuffer(segment["terms"], np.uint64), vocabulary
        )
        postings = _Postings(segment)
        doc_ids, doc_offsets = np.array(segment["doc_ids"], np.int64), group_offsets(
            segment["doc_words"]
        )
        for phrase_ids, vocab_indices in by_length:
            candidates = np.flatnonzero(in_segment[vocab_indices].all(axis=1))
            for phrase_idx, start, end in postings.occurrences(
                term_indices[vocab_indices[candidates]], slop
            ):
                doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
                matches = {
                    "doc_id": doc_ids[doc_idx],
                    "phrase_id": phrase_ids[candidates[phrase_idx]],
                    "start": start - doc_offsets[doc_idx],
                    "end": end - doc_offsets[doc_idx],
                }
                yield {
                    name: values[end <= doc_offsets[doc_idx + 1]]
                    for name, values in matches.items()
                }
