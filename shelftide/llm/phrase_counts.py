"""Exact counts of the frequent phrases in a corpus, using Rabin-Karp fingerprints.

Nearly all phrases are rare, so only frequent candidates are shuffled as text:

1. Split the corpus into single-language blocks of a few megabytes.
2. Fingerprint every phrase in a block with polynomial prefix hashes. Occurrences of a phrase within the block,
   compared word by word, are aggregated into one *entry*: the fingerprint, a pointer to one occurrence and the count.
3. Shuffle the entries by fingerprint and sum their counts. Send those with a frequent fingerprint back to their blocks.
4. Resolve each pointer to its phrase and aggregate by phrase text. This separates phrases that only share a
   fingerprint, so a hash collision costs extra work but never changes a count.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from shelftide.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    group_offsets,
    split_by_weight,
    runs,
    concat_ranges,
)
from shelftide.llm.chunks import (
    CHUNK_BYTES,
    Columns,
    concat_binary,
    map_chunks,
    map_groups,
    release_memory,
    to_binary_array,
)
from shelftide.llm.corpus import as_bytes, documents
from shelftide.llm.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    materialize,
    materialize_for_join,
    scratch,
)
from shelftide.llm.words import split_words

UNKNOWN_LANGUAGE = "und"

# A phrase never spans any of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

BLOCK_BYTES = 3 << 20
BUCKET_ENTRIES = 2 << 20

_SEPARATORS = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
)
_WORD_END = re.compile(rb"[ \n]")
_BASE = GOLDEN_RATIO_64
_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

# Entries are packed for the shuffle: each row holds entries for one block and bucket, as arrays of 32-bit integers.
_POINTER_SCHEMA = "block long, pointers binary, counts binary"
_ENTRY_SCHEMA = f"bucket long, fingerprints binary, {_POINTER_SCHEMA}"
_ENTRY_DTYPE = np.dtype(
    [("block", "i8"), ("fingerprints", "u4"), ("pointers", "u4"), ("counts", "u4")]
)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    block_bytes: int = BLOCK_BYTES,
    bucket_entries: int = BUCKET_ENTRIES,
) -> DataFrame:
    """Return the phrases of 1 to `max_words` words that occur at least `min_count` times in a language.

    The output columns are `lang`, `phrase`, `words` (phrase length), `count` and `n` (total words in the language).

    Words are split on spaces and tabs, and ASCII letters are lowercased. Overlapping occurrences are all counted.
    Null text is treated as empty, a null language becomes `UNKNOWN_LANGUAGE`, and text is never truncated. Other
    columns are ignored, null and duplicate ids are handled by `corpus.documents`, and empty input gives empty output.
    `block_bytes` and `bucket_entries` bound task memory and don't affect the result.
    """
    if min_count < 1 or not 0 < max_words * block_bytes < 1 << 32:
        raise ValueError(
            "min_count and max_words must be positive, and a pointer into a block must fit in 32 bits"
        )
    spark = docs.sparkSession
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    texts = (
        documents(docs.select("doc_id", "text", "lang"))
        .select(language, as_bytes("text"))
        .toDF("lang", "text")
    )
    with scratch(spark) as stage:
        build_blocks = partial(
            _build_language_blocks, block_bytes=block_bytes, overlap=max_words - 1
        )
        blocks = texts.mapInArrow(
            build_blocks, "lang binary, own_words long, text binary"
        )
        blocks = stage(
            blocks.withColumn("block", monotonically_increasing_id()),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        totals = materialize_for_join(
            blocks.groupBy(expr("string(lang) AS lang")).agg(
                F.sum("own_words").alias("n")
            )
        )
        max_entries = max_words * (totals.agg(F.sum("n")).first()[0] or 0)
        buckets = max(
            -(-max_entries // bucket_entries), 4 * spark.sparkContext.defaultParallelism
        )

        entries = map_chunks(
            blocks,
            partial(_entries, max_words=max_words, buckets=buckets),
            _ENTRY_SCHEMA,
        )
        filter_frequent = partial(
            _filter_frequent_entries, min_count=min_count, at_once=bucket_entries
        )
        by_bucket = entries.repartition("bucket").sortWithinPartitions("bucket")
        pointers = stage(
            by_bucket.mapInArrow(filter_frequent, _POINTER_SCHEMA),
            **LARGE_ROW_WRITE_OPTIONS,
        )

        blocks_and_pointers = blocks.drop("own_words").unionByName(
            pointers, allowMissingColumns=True
        )
        resolve = partial(_resolve_phrases, max_words=max_words)
        candidates = map_groups(
            blocks_and_pointers,
            "block",
            resolve,
            "lang string, phrase string, words int, count long",
        )
        counts = candidates.groupBy("phrase", "lang", "words").agg(
            F.sum("count").alias("count")
        )
        return materialize(
            counts.filter(col("count") >= min_count).join(totals, "lang")
        )


def fingerprints(hashes: np.ndarray, max_words: int, seed: int) -> Iterator[np.ndarray]:
    """For each phrase length from 1 to `max_words`, yield the fingerprints of the phrases starting at each word.

    The prefix sums of `hash[i] * base ** i` are computed once, modulo 2 ** 64. A phrase's polynomial hash is the
    difference of two prefix sums, divided by the power of the base at its start.
    """
    prefixes = np.append(
        np.uint64(0), np.cumsum(hashes * np.full(len(hashes), _BASE).cumprod())
    )
    inverses = np.full(len(hashes), _INVERSE).cumprod()
    for width in range(1, min(max_words, len(hashes)) + 1):
        sums = prefixes[width:] - prefixes[:-width]
        yield mix64(sums * inverses[: len(sums)] + np.uint64(seed))


def _normalize_separators(text: bytes) -> bytes:
    """Lowercase the text and end each word with one separator: a newline at a phrase boundary, otherwise a space."""
    text = text.lower().translate(_SEPARATORS) + b"\n"
    for pair, replacement in (
        (b"  ", b" "),
        (b" \n", b"\n"),
        (b"\n ", b"\n"),
        (b"\n\n", b"\n"),
    ):
        while pair in text:
            text = text.replace(pair, replacement)
    return text.lstrip(b" \n")


def _build_language_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Buffer text by language, flushing the largest buffer whenever the total size reaches `block_bytes`."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(),
            map(_normalize_separators, batch["text"].to_pylist()),
        ):
            buffers[lang] += text
            buffered_bytes += len(text)
            while buffered_bytes >= block_bytes:
                largest_lang = max(buffers, key=lambda name: len(buffers[name]))
                buffered_bytes -= len(buffers[largest_lang])
                yield from _split_into_blocks(
                    largest_lang, buffers.pop(largest_lang), block_bytes, overlap
                )
    for lang, buffer in buffers.items():
        yield from _split_into_blocks(lang, buffer, block_bytes, overlap)
    release_memory()


def _split_into_blocks(
    lang: bytes, buffer: bytearray, block_bytes: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split the output of `_normalize_separators` into evenly sized blocks.

    Each block also includes the next `overlap` words, so that phrases starting near its end are complete.
    """
    start = 0
    step = -(-len(buffer) // max(round(len(buffer) / block_bytes), 1))
    while start < len(buffer):
        end_matches = _WORD_END.finditer(buffer, min(start + step, len(buffer)) - 1)
        ends = [match.end() for match in islice(end_matches, overlap + 1)]
        own_words = buffer.count(b" ", start, ends[0]) + buffer.count(
            b"\n", start, ends[0]
        )
        yield pa.record_batch(
            {
                "lang": [lang],
                "own_words": [own_words],
                "text": [bytes(buffer[start : ends[-1]])],
            }
        )
        start = ends[0]


def _entries(chunk: pa.RecordBatch, max_words: int, buckets: int) -> Iterator[Columns]:
    """Emit one entry per distinct phrase in each block.

    The upper 32 bits of the fingerprint select the bucket; only the lower 32 bits are stored in the entry.
    """
    for block in chunk.to_pylist():
        words = split_words([block["text"]])
        word_texts = to_binary_array(
            words.data.replace(b"\n", b" "), np.append(words.starts, words.ends[-1] + 1)
        )
        word_ids = word_texts.dictionary_encode().indices.to_numpy()
        clause_ids = np.cumsum(
            np.frombuffer(words.data, np.uint8)[words.starts - 1] == ord("\n"),
            dtype=np.int32,
        )
        seed = xxhash.xxh3_64_intdigest(block["lang"])
        for last_offset, hashes in enumerate(
            fingerprints(words.hashes(), max_words, seed)
        ):
            starts = np.flatnonzero(
                (clause_ids[: len(hashes)] == clause_ids[last_offset:])[
                    : block["own_words"]
                ]
            )
            if not len(starts):
                break
            # Sorting packed integers is several times faster than sorting by a key.
            starts = (
                np.sort(hashes[starts] >> 32 << 32 | starts.view(np.uint64))
                & 0xFFFFFFFF
            ).view(np.int64)
            run_starts = np.flatnonzero(
                changes(
                    *(word_ids[starts + offset] for offset in range(last_offset + 1))
                )
            )
            counts, starts = np.diff(run_starts, append=len(starts)), starts[run_starts]
            hashes = hashes[starts]
            pointers = starts * max_words + last_offset
            bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)
            packed = _pack_entries(
                "bucket",
                bucket_ids,
                fingerprints=hashes,
                pointers=pointers,
                counts=counts,
            )
            yield packed | {"block": np.full(len(packed["bucket"]), block["block"])}


def _filter_frequent_entries(
    batches: Iterator[pa.RecordBatch], min_count: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Yield the entries whose fingerprint has a total count of at least `min_count`.

    An entry is buffered only until its fingerprint reaches the threshold, so even a phrase that occurs in every
    block of the corpus has fewer than `min_count` pending entries.
    """
    slices = (
        batch[rows] for batch in batches for rows in runs(batch["bucket"].to_numpy())
    )
    for _, bucket_slices in groupby(
        slices, lambda batch_slice: batch_slice["bucket"][0].as_py()
    ):
        pending = np.empty(0, _ENTRY_DTYPE)
        frequent = np.empty(0, np.uint32)
        for incoming in _batch_arrays(map(_unpack_entries, bucket_slices), at_once):
            entries = np.concatenate([pending, *incoming])
            distinct, inverse = np.unique(entries["fingerprints"], return_inverse=True)
            is_frequent = (
                np.bincount(inverse, entries["counts"]) >= min_count
            ) | np.isin(distinct, frequent)
            frequent = np.union1d(frequent, distinct[is_frequent])
            ready = entries[is_frequent[inverse]]
            pending = entries[~is_frequent[inverse]]
            if len(ready):
                packed = _pack_entries(
                    "block",
                    ready["block"],
                    pointers=ready["pointers"],
                    counts=ready["counts"],
                )
                yield pa.record_batch(packed)
    release_memory()


def _resolve_phrases(chunk: pa.RecordBatch, max_words: int) -> Iterator[Columns]:
    """Resolve each block's candidate pointers to phrase text."""
    for rows in runs(chunk["block"].to_numpy()):
        (lang,), (text,) = (chunk[name][rows].drop_null() for name in ("lang", "text"))
        pointers, counts = (
            concat_binary(chunk[name][rows].drop_null(), np.uint32)
            for name in ("pointers", "counts")
        )
        words, (first_words, last_offsets) = split_words([text.as_py()]), np.divmod(
            pointers, max_words
        )
        starts = words.starts[first_words]
        data = np.frombuffer(words.data, np.uint8)
        sizes = words.ends[first_words + last_offsets] - starts
        for batch in split_by_weight(sizes + 16, CHUNK_BYTES):
            yield {
                "lang": pa.repeat(lang, batch.stop - batch.start).view(pa.string()),
                "phrase": to_binary_array(
                    data[concat_ranges(starts[batch], sizes[batch])],
                    group_offsets(sizes[batch]),
                ).view(pa.string()),
                "words": last_offsets[batch].astype(np.int32) + 1,
                "count": counts[batch].astype(np.int64),
            }


def _pack_entries(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, object]:
    """Pack each run of equal keys into one row, keeping the lower 32 bits of each column's values."""
    run_starts = np.flatnonzero(changes(keys))
    byte_offsets = 4 * np.append(run_starts, len(keys))
    packed = {
        column: to_binary_array(values.astype(np.uint32), byte_offsets)
        for column, values in columns.items()
    }
    return {name: keys[run_starts], **packed}


def _unpack_entries(rows: pa.RecordBatch) -> np.ndarray:
    sizes = pc.binary_length(rows["counts"]).to_numpy() // 4
    entries = np.empty(sizes.sum(), _ENTRY_DTYPE)
    entries["block"] = np.repeat(rows["block"].to_numpy(), sizes)
    for name in _ENTRY_DTYPE.names[1:]:
        entries[name] = concat_binary(rows[name], np.uint32)
    return entries


def _batch_arrays(
    arrays: Iterable[np.ndarray], min_elements: int
) -> Iterator[list[np.ndarray]]:
    """Group arrays into batches of at least `min_elements` total elements. The last batch may be smaller."""
    batch, size = [], 0
    for array in arrays:
        batch.append(array)
        if (size := size + len(array)) >= min_elements:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
