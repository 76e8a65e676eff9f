"""Near-duplicate detection with b-bit MinHash (Li and König, 2010).

Each document is represented as a set of word shingles. LSH banding of its MinHash values buckets it with likely
matches. The low bits of each value are packed into a signature of 64-bit words, and Jaccard similarity is
estimated from the number of matching fields in two signatures, corrected for random collisions. Only pairs
with a high enough estimate are verified against their full shingle sets.

Buckets are never expanded into all pairs. Identical sets are deduplicated first. Each bucket member is then
compared with the bucket's first member, which scales to clusters of any size. Buckets that still span several
connected components are processed in tiles of bounded size, which emit only edges between components. Buckets
that need multiple tiles are pruned first, since boilerplate can fill them with documents that match nothing.
Those that remain too large are split with an exact prefix filter on their members' rarest shingles.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelftide.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    search_sorted,
    mix64,
    group_offsets,
    group_indices,
    runs,
    concat_ranges,
    window_hashes,
)
from shelftide.llm.chunks import (
    Columns,
    map_chunks,
    map_groups,
    to_numpy_columns,
    to_list_array,
)
from shelftide.llm.components import connected_components
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.scratch import Stage, materialize, scratch
from shelftide.llm.words import split_words

BLOCK_BYTES = 4 << 20

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_sum long, set_mix long, signature array<long>, buckets array<long>"
_EDGE_SCHEMA = "a long, b long"
# Per-member overhead added to the text size. This caps the number of members, and therefore pairs, in a tile.
_MEMBER_BYTES = 1024
# Tile count is quadratic in the blocks outside a bucket's largest component, so split buckets above this limit.
_MAX_OUTER_BLOCKS = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash/LSH parameters.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands, and the signature
    filter rejects a true match with probability at most `miss_rate`. With the defaults, the false negative rate
    is below one in two million at the threshold, and about one in a billion at similarity 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 4
    bits: int = 2
    miss_rate: float = 1e-7

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or not 0 < self.threshold <= 1:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and threshold above 0 and at most 1"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def estimate(
        self, mismatches: Column | np.ndarray | int
    ) -> Column | np.ndarray | float:
        """Estimate similarity from the mismatched field count, correcting for a collision rate of 1 in 2 ** bits."""
        return 1 - mismatches / (self.minima * (1 - 2.0**-self.bits))

    @property
    def lowest_estimate(self) -> float:
        """The estimate cutoff that a pair at the threshold falls below with probability at most `miss_rate`."""
        n = self.minima
        p = (1 - self.threshold) * (1 - 2.0**-self.bits)
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return self.estimate(
            sum(probability < 1 - self.miss_rate for probability in cdf) + 0.5
        )

    def linked(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold in exact arithmetic, given two sets' intersection size and summed sizes."""
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs whose Jaccard similarity meets the threshold.

    Text is split on whitespace and ASCII letters are lowercased. A text shorter than one shingle yields a single
    shingle; a null or blank text yields none and matches nothing. Texts are never truncated.
    Returns `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept` (true for that document).
    Other columns are ignored, null and duplicate ids follow `corpus.documents`, and empty input gives empty output.
    `block_bytes` bounds per-task memory and doesn't affect the result.
    """
    texts = select_text_bytes(docs)
    with scratch(docs.sparkSession) as stage:
        sketches = stage(compute_sketches(texts, minhash))
        duplicates = stage(_find_identical_sets(sketches, stage))
        members = sketches.join(duplicates, "doc_id", "left_anti").select(
            "doc_id", explode("buckets").alias("bucket")
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.min("doc_id").alias("first"), count("*").alias("members")
        )
        member_pairs = stage(
            members.join(stage(bucket_stats.filter("members > 1")), "bucket").filter(
                "doc_id <> first"
            )
        )

        candidate_ids = member_pairs.select(
            explode(array("doc_id", "first")).alias("doc_id")
        ).distinct()
        candidates = stage(
            texts.join(
                sketches.select("doc_id", "signature").join(candidate_ids, "doc_id"),
                "doc_id",
            )
        )
        labels = connected_components(
            _link_to_first_members(member_pairs, candidates, minhash), stage
        )
        labels, tiles = _find_unresolved_tiles(
            member_pairs.filter("members > 2"),
            labels,
            candidates,
            minhash,
            block_bytes,
            stage,
        )
        merged_labels = connected_components(
            map_groups(
                tiles, "tile", partial(_link_components, minhash=minhash), _EDGE_SCHEMA
            ),
            stage,
        )

        joined_labels = labels.join(
            merged_labels.toDF("component", "whole"), "component", "left"
        )
        final_labels = (
            joined_labels.selectExpr("node", "coalesce(whole, component) AS least")
            .union(merged_labels)
            .distinct()
        )
        doc_nodes = sketches.join(duplicates, "doc_id", "left").withColumn(
            "node", coalesce("original", "doc_id")
        )
        clustered = doc_nodes.join(final_labels, "node", "left").withColumn(
            "component_id", coalesce("least", "node")
        )
        return materialize(
            clustered.selectExpr(
                "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
            )
        )


def find_near_duplicates_across_versions(*versions: DataFrame) -> DataFrame:
    """Run `near_duplicates` on each version of the documents and merge the clusters, so a match in any version counts.

    Returns `doc_id` and `component_id` for only the duplicates to drop.
    """
    duplicates = reduce(DataFrame.union, map(near_duplicates, versions)).filter(
        "NOT kept"
    )
    with scratch(versions[0].sparkSession) as stage:
        labels = connected_components(
            duplicates.selectExpr("doc_id AS a", "component_id AS b"), stage
        )
        return materialize(
            labels.filter("node <> component").toDF("doc_id", "component_id")
        )


def compute_sketches(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Compute `n_shingles`, a set hash, the packed `signature` and LSH `buckets` per row of `corpus.select_text_bytes`."""
    sketches = map_chunks(
        texts, partial(_sketch_chunk, minhash=minhash), _SKETCH_SCHEMA, 1 << 19
    )
    return sketches.withColumn("buckets", when(col("n_shingles") > 0, col("buckets")))


def estimated_similarity(left: Column, right: Column, minhash: MinHashConfig) -> Column:
    """Estimate Jaccard similarity from two packed signatures, correcting for collisions."""

    def count_mismatches(a: Column, b: Column) -> Column:
        diff_bits = a.bitwiseXOR(b)
        for shift in _fold_shifts(minhash.bits):
            diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, shift))
        return bit_count(
            diff_bits.bitwiseAND(int(_low_bit_mask(minhash.bits).view(np.int64)))
        )

    return minhash.estimate(
        aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, n: acc + n
        )
    )


def shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts, lower=True)
    word_hashes = words.hashes()
    word_counts = words.counts
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    offsets = group_offsets(shingle_counts)
    shingles = np.empty(shingle_counts.sum(), np.uint64)

    long_rows = np.flatnonzero(word_counts >= shingle_words)
    windows = window_hashes(word_hashes, shingle_words)
    shingles[concat_ranges(offsets[long_rows], shingle_counts[long_rows])] = windows[
        concat_ranges(words.first[long_rows], shingle_counts[long_rows])
    ]
    for length in range(1, shingle_words):
        short_rows = np.flatnonzero(word_counts == length)
        shingles[offsets[short_rows]] = window_hashes(
            word_hashes[
                concat_ranges(words.first[short_rows], word_counts[short_rows])
            ],
            length,
        )[::length]

    for start, end in zip(offsets[long_rows].tolist(), offsets[long_rows + 1].tolist()):
        shingles[start:end].sort()
    is_distinct = changes(shingles)
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_distinct], group_offsets(is_distinct)[offsets]


def _fold_shifts(bits: int) -> list[int]:
    """Return the right shifts needed to OR all bits of a field into its lowest bit."""
    return [1 << step for step in range(bits.bit_length() - 1)]


def _low_bit_mask(bits: int) -> np.uint64:
    return np.uint64(sum(1 << shift for shift in range(0, 64, bits)))


def _sketch_chunk(chunk: pa.RecordBatch, minhash: MinHashConfig) -> Iterator[Columns]:
    shingles, offsets = shingle_sets(chunk["text"].to_pylist(), minhash.shingle_words)
    sizes = np.diff(offsets)
    nonempty_rows = np.flatnonzero(sizes)
    starts = offsets[:-1][sizes > 0]
    mixed_hashes = mix64(shingles)
    checksums = np.zeros((2, len(sizes)), np.uint64)
    checksums[:, nonempty_rows] = np.add.reduceat(shingles, starts), np.add.reduceat(
        mixed_hashes, starts
    )

    # Multiplying by an odd number permutes the 32-bit values.
    salts = mix64(np.arange(1, minhash.minima + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    values = mixed_hashes.astype(np.uint32)
    permuted = np.empty_like(values)
    min_hashes = np.zeros((len(sizes), minhash.minima), np.uint64)
    for column, multiplier in enumerate(salts.astype(np.uint32) | 1):
        min_hashes[nonempty_rows, column] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    # Rehash with a salt; otherwise two shingles' low bits would collide under every permutation or under none.
    min_hashes = mix64(min_hashes + salts)

    fields_per_word = 64 // minhash.bits
    fields = np.pad(
        min_hashes & np.uint64((1 << minhash.bits) - 1),
        ((0, 0), (0, -minhash.minima % fields_per_word)),
    )
    fields = fields.reshape(len(sizes), -1, fields_per_word) << np.arange(
        0, 64, minhash.bits, dtype=np.uint64
    )
    yield {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "set_sum": checksums[0].view(np.int64),
        "set_mix": checksums[1].view(np.int64),
        "signature": to_list_array(np.bitwise_or.reduce(fields, axis=2).view(np.int64)),
        "buckets": to_list_array(
            min_hashes.reshape(len(sizes), minhash.bands, -1).sum(axis=2).view(np.int64)
        ),
    }


def _find_identical_sets(sketches: DataFrame, stage: Stage) -> DataFrame:
    """Map each duplicate `doc_id` to its `original`, the lowest id with an identical shingle set."""
    fingerprint_cols = ["n_shingles", "set_sum", "set_mix"]
    nonempty = sketches.filter("n_shingles > 0")
    set_stats = nonempty.groupBy(*fingerprint_cols).agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    return (
        sketches.join(stage(set_stats.filter("n > 1")), fingerprint_cols)
        .filter("doc_id <> original")
        .select("doc_id", "original")
    )


def _link_to_first_members(
    member_pairs: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Match each document against its buckets' first members, filtering by signature and verifying by exact Jaccard."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(
                candidates.selectExpr(
                    f"doc_id AS {side}", f"{column} AS {side}_{column}"
                ),
                side,
            )
        return pairs

    def verify_pairs(chunk: pa.RecordBatch) -> Iterator[Columns]:
        a, b = to_numpy_columns(chunk, "a", "b")
        _, unique_indices, set_indices = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        texts = pa.concat_arrays([chunk["a_text"], chunk["b_text"]]).take(
            unique_indices
        )
        shingles, offsets = shingle_sets(texts.to_pylist(), minhash.shingle_words)
        sets, set_indices = np.split(shingles, offsets[1:-1]), set_indices.reshape(
            2, -1
        )
        overlap = np.array(
            [
                np.count_nonzero(search_sorted(sets[left], sets[right])[1])
                for left, right in set_indices.T.tolist()
            ]
        )
        is_match = minhash.linked(overlap, np.diff(offsets)[set_indices].sum(axis=0))
        yield {"a": a[is_match], "b": b[is_match]}

    pairs = join_both_sides(
        member_pairs.selectExpr("first AS a", "doc_id AS b").distinct(), "signature"
    )
    estimate = estimated_similarity(col("a_signature"), col("b_signature"), minhash)
    filtered_pairs = pairs.filter(estimate >= minhash.lowest_estimate).select("a", "b")
    return map_chunks(
        join_both_sides(filtered_pairs, "text"), verify_pairs, _EDGE_SCHEMA
    )


def _find_unresolved_tiles(
    member_pairs: DataFrame,
    labels: DataFrame,
    candidates: DataFrame,
    minhash: MinHashConfig,
    block_bytes: int,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Prune and split large buckets, then return the updated `labels` and the tiles whose components may still merge."""
    members, layout = _plan_bucket_layout(
        member_pairs, labels, candidates, block_bytes, stage
    )
    needs_pruning = col("inner") + col("outer") > 2
    needs_split = col("outer") > _MAX_OUTER_BLOCKS

    def filter_members(bucket_filter: Column) -> DataFrame:
        return members.join(layout.filter(bucket_filter), "bucket", "left_semi")

    def replace_buckets(
        bucket_filter: Column, new_members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        unchanged = filter_members(~bucket_filter).select("bucket", "doc_id")
        return _plan_bucket_layout(
            unchanged.union(new_members.select(unchanged.columns)),
            labels,
            candidates,
            block_bytes,
            stage,
        )

    if not layout.filter(needs_pruning).isEmpty():
        remaining_members = _prune_members(
            filter_members(needs_pruning), candidates, minhash, stage
        )
        new_edges = _link_to_first_members(
            remaining_members.filter("apart"), candidates, minhash
        )
        labels = connected_components(
            new_edges.union(labels.filter("node <> component")), stage
        )
        members, layout = replace_buckets(needs_pruning, remaining_members)
        if not layout.filter(needs_split).isEmpty():
            members, layout = replace_buckets(
                needs_split,
                _split_by_prefix(
                    filter_members(needs_split), candidates, minhash, stage
                ),
            )
    return labels, _assign_tiles(members, layout).join(candidates, "doc_id")


def _plan_bucket_layout(
    members: DataFrame,
    labels: DataFrame,
    candidates: DataFrame,
    block_bytes: int,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the members labelled with their `component`, and the block layout of each multi-component bucket.

    `inner` is the number of blocks for the bucket's `largest` component, and `outer` the number for all other members.
    """
    member_bytes = (F.length("text") + _MEMBER_BYTES).alias("load")
    joined = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = joined.select(
        "bucket", "doc_id", coalesce("component", "doc_id").alias("component")
    )
    members = stage(labelled.join(candidates.select("doc_id", member_bytes), "doc_id"))
    component_sizes = (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
    )
    layout = component_sizes.agg(
        max_by("component", "load").alias("largest"),
        ceil(F.max("load") / block_bytes).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / block_bytes).alias("outer"),
    )
    return members, stage(layout.filter(col("outer") > 0))


def _prune_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig, stage: Stage
) -> DataFrame:
    """Keep members that could match another component, with a new `first` and an `apart` flag if its component differs.

    A member's `own` shingles occur in no other component, so they add to the union but never the intersection. The
    similarity upper bound assumes a match with all its other shingles and the bucket's lowest `own` count. The new
    first member is the one closest to the shared content, like an original among its edited copies.
    """
    shingles = _explode_shingles(members, candidates, minhash, stage)
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS several")
    )
    shingles_by_doc = shingles.join(
        stage(shingle_flags.filter("several")), "shingle", "left"
    ).groupBy("doc_id")
    shingle_counts = shingles_by_doc.agg(
        count("several").alias("shared"), count_if(isnull("several")).alias("own")
    )

    members = stage(members.join(shingle_counts, "doc_id"))
    representative = min_by(
        struct("doc_id", "component"), struct(col("own") - col("shared"), "doc_id")
    )
    bucket_stats = stage(
        members.groupBy("bucket").agg(
            F.min("own").alias("fewest"), representative.alias("centre")
        )
    )
    can_match = minhash.linked(col("shared"), expr("2 * shared + own + fewest"))
    return stage(
        members.join(bucket_stats, "bucket")
        .filter(can_match & (col("doc_id") != col("centre.doc_id")))
        .selectExpr(
            "bucket",
            "doc_id",
            "centre.doc_id AS first",
            "component <> centre.component AS apart",
        )
    )


def _split_by_prefix(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig, stage: Stage
) -> DataFrame:
    """Rebucket by rare shingle using prefix filtering, so every matching pair shares a `bucket` (Xiao et al., 2008).

    All sets are sorted in one global order, rarest shingle first. At a pair's first common shingle, those `before`
    it count only towards the union, and `rest` bounds the intersection. A member is bucketed only by shingles where
    that bound still meets the threshold. Shingles with identical members, such as those of one passage, share a bucket.
    """
    shingles = _explode_shingles(members, candidates, minhash, stage)
    doc_frequencies = stage(
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    doc_window = Window.partitionBy("doc_id")
    position = (
        row_number().over(doc_window.orderBy(asc_nulls_first("holders"), "shingle")) - 1
    )
    position_cols = {
        "before": position.cast("long"),
        "rest": count("*").over(doc_window) - position,
    }
    ranked = (
        shingles.join(doc_frequencies, "shingle", "left")
        .withColumns(position_cols)
        .filter("holders IS NOT NULL")
    )
    prefixes = stage(
        ranked.filter(minhash.linked(col("rest"), expr("2 * rest + before")))
    )

    min_positions = stage(
        prefixes.groupBy("shingle").agg(F.min("before").alias("fewest"))
    )
    can_match = minhash.linked(col("rest"), expr("2 * rest + before + fewest"))
    filtered_prefixes = prefixes.join(min_positions, "shingle").filter(can_match)
    shingle_buckets = filtered_prefixes.groupBy("shingle").agg(
        bit_xor(xxhash64("doc_id")).alias("bucket"),
        expr("min(component) < max(component) AS several"),
    )
    buckets = stage(
        shingle_buckets.filter("several")
        .groupBy("bucket")
        .agg(F.min("shingle").alias("shingle"))
    )
    return filtered_prefixes.join(buckets, "shingle")


def _explode_shingles(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return one row per document and `shingle`, deduplicating documents that appear in multiple buckets."""

    def explode_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = shingle_sets(
            chunk["text"].to_pylist(), minhash.shingle_words
        )
        row_indices, (doc_id, component) = group_indices(
            np.diff(offsets)
        ), to_numpy_columns(chunk, "doc_id", "component")
        yield {
            "doc_id": doc_id[row_indices],
            "component": component[row_indices],
            "shingle": shingles.view(np.int64),
        }

    texts = stage(
        members.select("doc_id", "component")
        .distinct()
        .join(candidates.drop("signature"), "doc_id")
    )
    return map_chunks(texts, explode_chunk, "doc_id long, component long, shingle long")


def _assign_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Split each bucket in `layout` into tiles so that any two members of different components share a `tile`.

    A tile is a pair of blocks. Blocks of the largest component don't need to be compared with each other.
    """
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, col("outer") + pmod(doc_hash, "inner")).otherwise(
        pmod(doc_hash, "outer")
    )
    partner_blocks = sequence(
        lit(0),
        when(in_largest, col("outer")).otherwise(col("outer") + col("inner")) - 1,
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return (
        members.join(layout, "bucket")
        .select(
            "bucket",
            "doc_id",
            "component",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .filter("block <> partner")
        .select(tile.alias("tile"), "doc_id", "component")
    )


def _link_components(
    chunk: pa.RecordBatch, minhash: MinHashConfig
) -> Iterator[Columns]:
    """Yield the edges of a spanning forest for each tile, connecting components that have matching members."""
    tile, component = to_numpy_columns(chunk, "tile", "component")
    signatures = (
        chunk["signature"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    edges, min_estimate = [], minhash.lowest_estimate
    for rows in runs(tile):
        component_ids, labels, sizes = np.unique(
            component[rows], return_inverse=True, return_counts=True
        )
        tile_sets = None
        visited = np.zeros(len(labels), bool)
        for member in np.flatnonzero(labels != sizes.argmax()):
            visited[member] = True
            candidates = np.flatnonzero((labels != labels[member]) & ~visited)
            diff_bits = signatures[rows][candidates] ^ signatures[rows][member]
            for shift in _fold_shifts(minhash.bits):
                diff_bits |= diff_bits >> shift
            mismatches = np.bitwise_count(diff_bits & _low_bit_mask(minhash.bits)).sum(
                axis=1
            )
            candidates = candidates[minhash.estimate(mismatches) >= min_estimate]
            if len(candidates):
                tile_sets = tile_sets or _TileSets(
                    chunk["text"][rows].to_pylist(), minhash
                )
                matched_labels = np.unique(labels[tile_sets.linked(member, candidates)])
                edges += [
                    (component_ids[labels[member]], component_id)
                    for component_id in component_ids[matched_labels]
                ]
                labels[np.isin(labels, matched_labels)] = labels[member]
    yield dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T))


class _TileSets:
    """Shingle sets for a tile's members, excluding shingles unique to one member."""

    def __init__(self, texts: Sequence[bytes], minhash: MinHashConfig):
        shingles, offsets = shingle_sets(texts, minhash.shingle_words)
        _, shingle_ids, doc_frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_frequencies[shingle_ids] > 1
        self.minhash = minhash
        self.sizes = np.diff(offsets)
        self.shingles = shingle_ids[is_shared]
        self.first = group_offsets(is_shared)[offsets]
        self.counts = np.diff(self.first)
        self.marks = np.full(len(doc_frequencies), -1)

    def linked(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose Jaccard similarity with `member` meets the threshold."""
        max_overlap = np.minimum(self.counts[candidates], self.counts[member])
        candidates = candidates[
            self.minhash.linked(
                max_overlap, self.sizes[candidates] + self.sizes[member]
            )
        ]
        self.marks[self.shingles[self.first[member] : self.first[member + 1]]] = member
        in_member = (
            self.marks[
                self.shingles[
                    concat_ranges(self.first[candidates], self.counts[candidates])
                ]
            ]
            == member
        )
        overlap = np.bincount(
            group_indices(self.counts[candidates])[in_member], minlength=len(candidates)
        )
        return candidates[
            self.minhash.linked(overlap, self.sizes[candidates] + self.sizes[member])
        ]
