"""Substring deduplication: remove long word passages that appear in an earlier document, using a block index.

Each document is split into fixed-size blocks of half the passage length, so every passage contains a full
block of its source document. The blocks are indexed, and every sliding window of that length probes the
index. Probes are packed for the shuffle, at about five bytes each. Each hit is then extended in both
directions by comparing the surrounding words, and adjacent extensions are merged into maximal repeats.

All hits of a block are extended together by sorting their contexts, so the cost scales with the number
of hits rather than the number of pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)

from shelftide.llm.arrays import (
    changes,
    search_sorted,
    mix64,
    group_indices,
    split_by_weight,
    runs,
    concat_ranges,
)
from shelftide.llm.chunks import (
    Columns,
    flatten_lists,
    concat_binary,
    map_chunks,
    map_groups,
    to_numpy_columns,
)
from shelftide.llm.corpus import WORD, select_text_bytes
from shelftide.llm.scratch import Stage, materialize_for_join, scratch
from shelftide.llm.spans import (
    Span,
    merge_spans,
    spans_or_empty,
    slices_outside_spans,
    rewrite_spans,
)
from shelftide.llm.words import split_words

MIN_WORDS = 50
# Bytes of input text per index shard, and the limit on one block's hit data in a single task.
TASK_BYTES = 8 << 20

_PROBE_CHUNK_BYTES = 4 << 20
_LOAD_SAMPLE = 64
_NO_DOCUMENT = np.iinfo(np.int64).max
_PACKET_SCHEMA = "cell long, split boolean, blocks binary, block_docs binary, probes binary, probe_docs binary"
_CONTEXT_SCHEMA = "block long, before binary, after binary, reference long, doc_ids array<long>, positions array<long>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that also appears in a document with a smaller id.

    Words are runs of non-whitespace characters and must match exactly. Passages are matched against the
    original input, and repeats within a single document are kept. Returns `doc_id`, the `removed` word spans
    and the remaining `text`, with its whitespace preserved. Null text is treated as empty, and long texts are
    never truncated. Other columns are ignored, null and duplicate ids are handled as in `corpus.documents`,
    and empty input gives empty output. `task_bytes` limits memory per task and doesn't affect the result.
    """
    if min_words < 3:
        raise ValueError("min_words must be at least 3")
    texts = select_text_bytes(docs)
    with scratch(docs.sparkSession) as stage:
        hits = stage(_probe_index(texts, min_words, task_bytes))
        keys_by_doc = hits.groupBy("doc_id").agg(collect_list("key").alias("keys"))
        contexts = stage(
            map_chunks(
                texts.join(keys_by_doc, "doc_id"),
                partial(_extract_contexts, min_words=min_words),
                _CONTEXT_SCHEMA,
            )
        )
        spans = materialize_for_join(
            merge_spans(_extend_to_passages(contexts, min_words, task_bytes, stage))
        )
    remaining_text = coalesce(
        rewrite_spans(col("text"), col("spans"), _remove_word_spans, "binary"), "text"
    )
    return texts.join(spans, "doc_id", "left").select(
        "doc_id",
        spans_or_empty("spans").alias("removed"),
        remaining_text.cast("string").alias("text"),
    )


def _block_words(min_words: int) -> int:
    """Return the largest block size for which every passage of `min_words` words contains a full block."""
    return (min_words + 1) // 2


def _remove_word_spans(text: bytes, spans: list[Span]) -> bytes:
    words = split_words([text])
    starts = np.append(words.starts - words.offsets[0], len(text))
    return b"".join(
        slices_outside_spans(
            text, ((starts[start], starts[end]) for start, end in spans)
        )
    )


def _probe_index(texts: DataFrame, min_words: int, task_bytes: int) -> DataFrame:
    """Return the `doc_id` and `key` of every window that is, or matches, a block repeated in a later document.

    The key is the 32 hash bits not used to select the shard. False positives are dropped during extension.
    """
    shards = math.ceil(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 1) / task_bytes
    )
    shards = max(shards, texts.sparkSession.sparkContext.defaultParallelism)
    pack = partial(
        _build_packets,
        min_words=min_words,
        shards=shards,
        splits=_overloaded(texts, min_words, shards, task_bytes),
    )
    return map_groups(
        map_chunks(texts, pack, _PACKET_SCHEMA, _PROBE_CHUNK_BYTES),
        "cell",
        _look_up,
        "doc_id long, key int",
    )


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(shards)) >> 32).view(np.int64)


def _overloaded(
    texts: DataFrame, min_words: int, shards: int, task_bytes: int
) -> dict[int, int]:
    """Estimate from a sample which shards are skewed by very common passages, and how many tasks each needs."""

    def count_probes(chunk: pa.RecordBatch) -> Iterator[Columns]:
        _, hashes = split_words(chunk["text"].to_pylist()).windows(
            _block_words(min_words), min_words
        )
        shard_ids, probe_counts = np.unique(_shard(hashes, shards), return_counts=True)
        yield {"shard": shard_ids, "probes": probe_counts}

    sample = texts.filter(pmod(xxhash64("doc_id"), lit(_LOAD_SAMPLE)) == 0)
    probes_by_shard = map_chunks(
        sample, count_probes, "shard long, probes long"
    ).groupBy("shard")
    n_tasks = ceil(F.sum("probes") * _LOAD_SAMPLE * np.uint32().nbytes / task_bytes)
    return dict(
        probes_by_shard.agg(n_tasks.alias("tasks")).filter("tasks > 1").collect()
    )


def _build_packets(
    chunk: pa.RecordBatch, min_words: int, shards: int, splits: dict[int, int]
) -> Iterator[Columns]:
    """Build one packet of blocks and probes per cell. Skewed shards salt their probes and replicate their blocks."""
    block_size, (doc_id,) = _block_words(min_words), to_numpy_columns(chunk, "doc_id")
    counts, hashes = split_words(chunk["text"].to_pylist()).windows(
        block_size, min_words
    )
    window_doc_ids = np.repeat(doc_id, counts)
    keys = hashes.astype(np.uint32)
    shard = _shard(hashes, shards)
    cells_per_shard = np.ones(shards, np.int64)
    cells_per_shard[list(splits)] = list(splits.values())

    blocks = np.flatnonzero(
        concat_ranges(np.zeros_like(counts), counts) % block_size == 0
    )
    blocks = blocks[np.lexsort((window_doc_ids[blocks], hashes[blocks]))]
    blocks = blocks[changes(hashes[blocks])]
    copies = cells_per_shard[shard[blocks]]
    blocks = np.repeat(blocks, copies)
    blocks_by_cell = _group_by_cell(
        shard[blocks] + shards * concat_ranges(np.zeros_like(copies), copies),
        keys[blocks],
        window_doc_ids[blocks],
    )

    if splits:
        shard = shard + shards * (
            np.repeat(mix64(doc_id.view(np.uint64)).view(np.int64), counts)
            % cells_per_shard[shard]
        )
    probes_by_cell = _group_by_cell(shard, keys, window_doc_ids)

    cells = sorted(blocks_by_cell.keys() | probes_by_cell.keys())
    empty = (b"", b"")
    if cells:
        packets = zip(
            *(
                (*blocks_by_cell.get(cell, empty), *probes_by_cell.get(cell, empty))
                for cell in cells
            )
        )
        columns = dict(zip(("blocks", "block_docs", "probes", "probe_docs"), packets))
        yield {
            "cell": cells,
            "split": cells_per_shard[np.array(cells) % shards] > 1,
            **columns,
        }


def _group_by_cell(
    cells: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray
) -> dict[int, tuple[bytes, bytes]]:
    """Group keys and document ids by cell. Order is preserved so that runs of ids compress well."""
    sorted_pairs = np.sort((cells << 32) | np.arange(len(cells)))
    cells, order = sorted_pairs >> 32, sorted_pairs & 0xFFFFFFFF
    keys, doc_ids = keys[order], doc_ids[order]
    return {
        int(cells[rows.start]): (keys[rows].tobytes(), doc_ids[rows].tobytes())
        for rows in runs(cells)
    }


def _look_up(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Build and probe the block index for each cell."""
    for rows in runs(*to_numpy_columns(chunk, "cell")):
        packets = chunk[rows]
        block_keys = concat_binary(packets["blocks"], np.uint32)
        earliest_doc = concat_binary(packets["block_docs"], np.int64)
        order = np.lexsort((earliest_doc, block_keys))
        order = order[changes(block_keys[order])]
        block_keys = block_keys[order]
        earliest_doc = earliest_doc[order]

        # Most probes miss, so prefilter on the keys' leading bits to avoid searching for them.
        probes = concat_binary(packets["probes"], np.uint32)
        prefix_filter = np.zeros(1 << 20, bool)
        prefix_filter[block_keys >> 12] = True
        candidates = np.flatnonzero(prefix_filter[probes >> 12])
        block_idx, found = search_sorted(block_keys, probes[candidates])
        block_idx = block_idx[found]
        doc_ids = concat_binary(packets["probe_docs"], np.int64)[candidates[found]]

        # In a salted shard the later document may be in another cell, so treat every block as repeated.
        is_repeated = np.full(len(block_keys), packets["split"][0].as_py())
        is_repeated[block_idx[doc_ids > earliest_doc[block_idx]]] = True
        block_idx, doc_ids = (
            block_idx[is_repeated[block_idx]],
            doc_ids[is_repeated[block_idx]],
        )
        order = np.lexsort((block_idx, doc_ids))
        order = order[changes(doc_ids[order], block_idx[order])]
        yield {
            "doc_id": doc_ids[order],
            "key": block_keys[block_idx[order]].view(np.int32),
        }


def _extract_contexts(chunk: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    """Yield each distinct hit with its occurrences and the words `before` and `after` it that a passage can span.

    `reference` is the smallest id of a document in which the hit is block-aligned, or null if there is none.
    """
    block_size, (doc_id,) = _block_words(min_words), to_numpy_columns(chunk, "doc_id")
    words = split_words(chunk["text"].to_pylist())
    counts, hashes = words.windows(block_size, min_words)
    row = group_indices(counts)
    position = concat_ranges(np.zeros_like(counts), counts)
    key_rows, keys = flatten_lists(chunk["keys"])
    _, is_hit = search_sorted(
        np.sort((key_rows << 32) | keys.view(np.uint32)),
        (row << 32) | hashes.astype(np.uint32),
    )
    row = row[is_hit]
    position = position[is_hit]
    hashes = hashes[is_hit]

    hit_start = words.first[row] + position
    context_start = np.maximum(hit_start - block_size + 1, words.first[row])
    context_end = np.minimum(hit_start + min_words, words.first[row + 1])

    def slice_words(start: np.ndarray, end: np.ndarray) -> pa.Array:
        byte_starts = np.where(
            end > start, words.starts[np.minimum(start, end - 1)], len(words.data)
        )
        return pa.array(
            [
                words.data[a:b]
                for a, b in zip(byte_starts.tolist(), words.ends[end - 1].tolist())
            ],
            pa.binary(),
        )

    for batch in split_by_weight(
        words.ends[context_end - 1] - words.starts[context_start], 16 << 20
    ):
        hits = {
            "block": hashes[batch].view(np.int64),
            "before": slice_words(context_start[batch], hit_start[batch]),
            "after": slice_words(hit_start[batch] + block_size, context_end[batch]),
            "reference": pa.array(
                doc_id[row[batch]], mask=position[batch] % block_size != 0
            ),
            "doc_ids": doc_id[row[batch]],
            "positions": position[batch],
        }
        aggregations = [
            ("reference", "min"),
            ("doc_ids", "list"),
            ("positions", "list"),
        ]
        aggregated = (
            pa.table(hits)
            .group_by(["block", "before", "after"], use_threads=False)
            .aggregate(aggregations)
        )
        aggregated = aggregated.rename_columns(
            {f"{name}_{agg_func}": name for name, agg_func in aggregations}
        )
        yield {name: aggregated[name].combine_chunks() for name in hits}


def _extend_to_passages(
    contexts: DataFrame, min_words: int, task_bytes: int, stage: Stage
) -> DataFrame:
    """Extend hits and return the word ranges (`doc_id`, `start`, `end`) of those that reach full passage length."""
    load_bytes = F.sum(F.length("before") + F.length("after") + 16 * size("doc_ids"))
    skewed_blocks = stage(
        contexts.groupBy("block")
        .agg(load_bytes.alias("load"))
        .filter(col("load") > task_bytes)
    )
    map_by_block = partial(
        map_groups, key="block", schema="doc_id long, start long, end long"
    )
    kernel = partial(_extend_hits, min_words=min_words)
    if skewed_blocks.isEmpty():
        return map_by_block(contexts, kernel=kernel)
    skewed_ranges = _extend_by_join(
        contexts.join(skewed_blocks, "block", "left_semi"), min_words, stage
    )
    return map_by_block(
        stage(contexts.join(skewed_blocks, "block", "left_anti")), kernel=kernel
    ).unionByName(skewed_ranges)


def _extend_hits(chunk: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    """Extend each hit left and right as far as a full passage matches an earlier reference document."""
    block_size, (block,) = _block_words(min_words), to_numpy_columns(chunk, "block")
    context_words = min_words - block_size
    group = np.cumsum(changes(block))
    n_before, match_ids_before = _compare_contexts(
        group, chunk["before"], context_words, backwards=True
    )
    n_after, match_ids_after = _compare_contexts(
        group, chunk["after"], context_words, backwards=False
    )
    reference = chunk["reference"].fill_null(_NO_DOCUMENT).to_numpy()
    (context_idx, doc_id), (_, position) = flatten_lists(
        chunk["doc_ids"]
    ), flatten_lists(chunk["positions"])

    max_left = np.full(len(doc_id), -1)
    min_left = np.full(len(doc_id), block_size)
    for left in range(block_size):
        passage_key = match_ids_before(left) * len(block) + match_ids_after(
            context_words - left
        )
        _, passage_id = np.unique(passage_key, return_inverse=True)
        earliest_doc = np.full(len(block), _NO_DOCUMENT)
        is_complete = (n_before >= left) & (n_after >= context_words - left)
        np.minimum.at(earliest_doc, passage_id[is_complete], reference[is_complete])
        is_duplicate = earliest_doc[passage_id[context_idx]] < doc_id
        min_left[is_duplicate & (max_left < 0)] = left
        max_left[is_duplicate] = left
    found = max_left >= 0
    start = position - max_left
    end = position - min_left + min_words
    yield {"doc_id": doc_id[found], "start": start[found], "end": end[found]}


def _compare_contexts(
    group: np.ndarray, contexts: pa.Array, context_words: int, backwards: bool
) -> tuple[np.ndarray, Callable]:
    """Compare the context words on one side of all hits, moving outwards from the block.

    Returns the number of context words per hit, and a function that takes a length and assigns match ids.
    Hits of the same block share an id if their contexts match for that many words.
    """
    is_nonempty = pc.binary_length(contexts).to_numpy() > 0
    words = pc.ascii_split_whitespace(
        contexts.filter(is_nonempty).cast(pa.binary()).view(pa.string())
    )
    counts = np.zeros(len(contexts), np.int64)
    counts[is_nonempty] = words.value_lengths().to_numpy()
    row = group_indices(counts)
    index = concat_ranges(np.zeros_like(counts), counts)

    encoded = np.full((len(contexts), context_words + 1), -1, np.int32)
    encoded[:, 0] = group
    encoded[row, counts[row] - index if backwards else index + 1] = (
        words.flatten().dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(
        encoded.view(f"S{encoded.itemsize * (context_words + 1)}").ravel()
    )
    is_equal = encoded[order[1:]] == encoded[order[:-1]]
    common_prefix_lengths = (
        np.where(is_equal.all(axis=1), context_words + 1, is_equal.argmin(axis=1)) - 1
    )

    def assign_match_ids(length: int) -> np.ndarray:
        match_ids = np.zeros(len(order), np.int64)
        match_ids[order[1:]] = np.cumsum(common_prefix_lengths < length)
        return match_ids

    return counts, assign_match_ids


def _extend_by_join(contexts: DataFrame, min_words: int, stage: Stage) -> DataFrame:
    """Extend hits like `_extend_hits` for blocks too large for one task, using each candidate passage as a join key."""
    context_words = min_words - _block_words(min_words)
    word_arrays = {
        side: regexp_extract_all(col(side).cast("string"), lit(WORD), 0)
        for side in ("before", "after")
    }
    left = col("left")
    right = context_words - col("left")
    passage_hash = xxhash64(
        left,
        F.slice("before", size("before") - left + 1, left),
        F.slice("after", 1, right),
    )
    candidates = stage(
        contexts.withColumns(word_arrays)
        .withColumn("left", explode(sequence(lit(0), size("before"))))
        .filter(size("after") >= right)
        .select(
            "block",
            passage_hash.alias("passage"),
            "left",
            "reference",
            "doc_ids",
            "positions",
        )
    )
    references = candidates.dropna(subset="reference").groupBy("block", "passage")
    earliest_docs = stage(references.agg(F.min("reference").alias("earliest")))
    return (
        candidates.join(earliest_docs, ["block", "passage"])
        .select(
            "left",
            "earliest",
            inline(arrays_zip("doc_ids", "positions")).alias("doc_id", "position"),
        )
        .filter("doc_id > earliest")
        .selectExpr(
            "doc_id",
            "position - left AS start",
            f"position - left + {min_words} AS end",
        )
    )
