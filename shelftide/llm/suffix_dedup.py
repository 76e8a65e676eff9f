"""Suffix array deduplication: remove every long byte string that occurs more than once in the corpus.

The suffix array is built in buckets. Suffixes are bucketed by their anchor (minimizer): the substring with
the smallest hash in their first `min_bytes` bytes. Suffixes that match on those bytes therefore share a
bucket. So do roughly a hundred consecutive suffixes of a text, which are shuffled together as one *segment*.

Identical segments are counted and deduplicated before sorting. A bucket with a single segment needs no
comparison, so its bytes are never fetched. All other buckets are sorted by `suffix_sort`. Buckets too large
for one task are split again with a longer anchor, up to the full `min_bytes` bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    expr,
    isnull,
    length,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from shelftide.llm.arrays import (
    changes,
    sliding_uint64_view,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
    window_hashes,
)
from shelftide.llm.chunks import Columns, map_chunks, map_groups, to_numpy_columns
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.scratch import Stage, materialize_for_join, scratch
from shelftide.llm.spans import merge_spans, spans_or_empty
from shelftide.llm.suffix_sort import rank_suffixes

MIN_BYTES = 400
MAX_BUCKET_SUFFIXES = 200_000

# Texts are hashed in slabs that fit in the CPU cache. A position within a slab is stored in 32 bits.
_SLAB_BYTES = 1 << 15
_POSITION = np.uint64((1 << 32) - 1)
# The anchor never changes in periodic text, so split it into identical segments of about this many suffixes.
_PERIODIC_SUFFIXES = 256

_SEGMENT_SCHEMA = "anchor long, content long, doc_id long, base long, start long, suffixes int, copies long, periodic boolean"
_SEGMENT_BYTES_SCHEMA = (
    "anchor long, doc_id long, base long, copies long, crowded boolean, text binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_suffixes: int = MAX_BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones within a document; matches never span documents.
    Returns `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` bytes, which may contain partial
    characters. Null text is treated as empty, and long texts are never truncated. Other columns are ignored,
    null and duplicate ids are handled as in `corpus.documents`, and empty input gives empty output.
    `max_bucket_suffixes` limits memory per task and doesn't affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_text_bytes(docs)
    with scratch(docs.sparkSession) as stage:
        duplicates = reduce(
            DataFrame.unionByName,
            _find_repeated_suffixes(texts, min_bytes, max_bucket_suffixes, stage),
        )
        ranges = duplicates.withColumn(
            "end", col("start") + col("suffixes") + (min_bytes - 1)
        )
        spans = materialize_for_join(merge_spans(ranges))
    return texts.join(spans, "doc_id", "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        spans_or_empty("spans").alias("removed"),
        when(isnull("spans"), col("text"))
        .otherwise(_remove_spans(col("text"), col("spans")))
        .alias("kept"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside the sorted `spans`.

    This step runs in the caller's action, with the caller's Arrow batch size. A Python UDF would hold several
    copies of each batch of texts outside the executor heap.
    """
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(text).cast("long"))

    def concat_slices(data: Column) -> Column:
        # Only strings can be concatenated in one pass. The casts preserve all bytes, even partial characters.
        slices = zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return array_join(slices, "").cast("binary")

    # Binding the text to a lambda argument copies it out of the row once instead of once per span.
    return transform(array(text), concat_slices)[0]


def _find_repeated_suffixes(
    texts: DataFrame, depth: int, max_suffixes: int, stage: Stage
) -> Iterator[DataFrame]:
    """Yield runs (`start`, `suffixes`) of consecutive suffixes whose first `depth` bytes match another suffix.

    Each row of `texts` holds a document's bytes from offset `base` and represents `copies` identical texts.
    """
    texts = texts.withColumns(
        {"base": lit(0).cast("long"), "copies": lit(1).cast("long")}
    )
    for anchor_bytes in sorted(
        {max(8, min(128, depth // 3)), max(8, depth - depth // 25), depth}
    ):
        segments = stage(
            map_chunks(
                texts,
                partial(_split_segments, depth=depth, anchor_bytes=anchor_bytes),
                _SEGMENT_SCHEMA,
            )
        )
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(expr("sum(copies + int(periodic)) > 1 AS shared"))
            .filter("shared")
        )
        segments = stage(segments.join(stage(shared_anchors), "anchor", "left_semi"))

        distinct_segments = stage(
            segments.groupBy("anchor", "content", "suffixes", "periodic").agg(
                F.sum("copies").alias("copies"),
                F.min(struct("doc_id", "base", "start")).alias("first"),
            )
        )
        duplicate_segments = segments.join(
            distinct_segments.filter("copies > 1"), ["anchor", "content"], "left_semi"
        )
        yield duplicate_segments.select("doc_id", "start", "suffixes")

        is_oversized = (F.sum("suffixes") > max_suffixes) & lit(anchor_bytes < depth)
        buckets = distinct_segments.groupBy("anchor").agg(
            is_oversized.alias("crowded"), expr("sum(1 + int(periodic)) AS rivals")
        )
        buckets = stage(buckets.filter("rivals > 1"))
        segment_texts = stage(
            _fetch_segment_bytes(
                texts, distinct_segments.join(buckets, "anchor"), depth
            )
        )
        sort = partial(_sort_buckets, depth=depth)
        yield map_groups(
            segment_texts.filter("NOT crowded"),
            "anchor",
            sort,
            "doc_id long, start long, suffixes int",
            1 << 18,
        )

        if buckets.filter("crowded").isEmpty():
            return
        texts = segment_texts.filter("crowded").select(
            "doc_id", "text", "base", "copies"
        )


def _fetch_segment_bytes(
    texts: DataFrame, segments: DataFrame, depth: int
) -> DataFrame:
    """Fetch the bytes of each segment. Segments are grouped by text so that each text is joined only once."""
    segment_struct = struct("first.start", "suffixes", "anchor", "copies", "crowded")
    segments_by_text = segments.groupBy("first.doc_id", "first.base").agg(
        collect_list(segment_struct).alias("wanted")
    )

    def slice_segments(chunk: pa.RecordBatch) -> Iterator[Columns]:
        source_texts, (doc_id, base) = chunk["text"].to_pylist(), to_numpy_columns(
            chunk, "doc_id", "base"
        )
        row = group_indices(chunk["wanted"].value_lengths().to_numpy())
        start, suffixes, anchor, copies, is_oversized = (
            chunk["wanted"].flatten().flatten()
        )
        offsets = start.to_numpy() - base[row]
        bounds = zip(
            row.tolist(),
            offsets.tolist(),
            (offsets + suffixes.to_numpy() + depth - 1).tolist(),
        )
        segment_texts = [source_texts[index][begin:end] for index, begin, end in bounds]
        yield dict(
            anchor=anchor,
            doc_id=doc_id[row],
            base=start,
            copies=copies,
            crowded=is_oversized,
            text=segment_texts,
        )

    return map_chunks(
        texts.join(segments_by_text, ["doc_id", "base"]),
        slice_segments,
        _SEGMENT_BYTES_SCHEMA,
    )


def _find_anchors(
    data: bytes, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets at which the anchor position changes, and the hash of each new anchor."""
    boundaries, anchors, prev_position = [], [], -1
    for slab_start in range(0, len(data) - depth + 1, _SLAB_BYTES):
        hashes = window_hashes(
            mix64(
                sliding_uint64_view(
                    data[slab_start : slab_start + _SLAB_BYTES + depth - 1]
                ).copy()
            ),
            anchor_bytes,
            8,
        )
        minimizers = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, depth - anchor_bytes + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        changed = changes(minimizers)
        changed[0] = slab_start + int(minimizers[0] & _POSITION) != prev_position
        prev_position = slab_start + int(minimizers[-1] & _POSITION)
        changed = np.flatnonzero(changed)
        boundaries.append(slab_start + changed)
        anchors.append(hashes[minimizers[changed] & _POSITION])
    return np.concatenate(boundaries), np.concatenate(anchors)


def _split_segments(
    chunk: pa.RecordBatch, depth: int, anchor_bytes: int
) -> Iterator[Columns]:
    """Yield segment metadata for each text. A segment is `periodic` if its anchor occurs at several positions."""
    texts = chunk["text"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    if sizes.max() < depth:
        return
    data = b"".join(texts)
    offsets = group_offsets(sizes)
    boundaries, anchors = _find_anchors(data, depth, anchor_bytes)

    starts = np.sort(np.concatenate([boundaries, offsets[:-1][sizes >= depth]]))
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[row + 1] - depth + 1)
    starts, ends, row = (values[ends > starts] for values in (starts, ends, row))
    anchor = anchors[np.searchsorted(boundaries, starts, "right") - 1]

    anchor_run_start = np.maximum.accumulate(np.where(changes(row, anchor), starts, 0))
    first = np.flatnonzero(
        changes(anchor_run_start, (starts - anchor_run_start) // _PERIODIC_SUFFIXES)
    )
    last = np.append(first[1:], len(starts)) - 1
    starts, ends, row = starts[first], ends[last], row[first]

    bounds = zip(starts.tolist(), (ends + depth - 1).tolist())
    content_hashes = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds
    ]
    doc_id, base, copies = to_numpy_columns(chunk, "doc_id", "base", "copies")
    yield {
        "anchor": anchor[first].view(np.int64),
        "content": np.array(content_hashes, np.uint64).view(np.int64),
        "doc_id": doc_id[row],
        "base": base[row],
        "start": base[row] + starts - offsets[row],
        "suffixes": ends - starts,
        "copies": copies[row],
        "periodic": last > first,
    }


def _sort_buckets(chunk: pa.RecordBatch, depth: int) -> Iterator[Columns]:
    """Sort the suffixes of complete buckets and yield those that tie with an adjacent suffix array entry."""
    texts = chunk["text"].to_pylist()
    anchor, doc_id, base, copies = to_numpy_columns(
        chunk, "anchor", "doc_id", "base", "copies"
    )
    sizes = np.array([len(text) for text in texts])
    offsets = group_offsets(sizes)[:-1]
    segment_idx = group_indices(sizes - depth + 1)
    starts = concat_ranges(offsets, sizes - depth + 1)
    ranks = rank_suffixes(
        b"".join(texts), starts, (np.cumsum(changes(anchor)) - 1)[segment_idx], depth
    )

    # Duplicate segments have already been reported in full.
    is_tied = (np.bincount(ranks)[ranks] > 1) & (copies[segment_idx] == 1)
    starts = starts[is_tied]
    segment_idx = segment_idx[is_tied]
    run_starts = np.flatnonzero(changes(starts - np.arange(len(starts))))
    yield {
        "doc_id": doc_id[segment_idx[run_starts]],
        "start": (base - offsets)[segment_idx[run_starts]] + starts[run_starts],
        "suffixes": np.diff(run_starts, append=len(starts)),
    }
