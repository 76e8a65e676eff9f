"""Predefined reports over a directory of corpus tables, most with one row per document.

Reports contain counts and digests instead of text, so runs are cheap to store and compare. Use the underlying
operators to get the full text and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
    trim,
    try_element_at,
    zeroifnull,
)

from shelftide.llm.collocations import mine_collocations
from shelftide.llm.corpus import read_table, collapse_whitespace, word_count
from shelftide.llm.decontamination import find_contamination
from shelftide.llm.hash_index import find_exact_duplicates
from shelftide.llm.line_dedup import remove_repeated_lines
from shelftide.llm.manifest import Manifest
from shelftide.llm.minhash import near_duplicates
from shelftide.llm.mixing import Mix, mix_sources
from shelftide.llm.piece_model import PieceModel
from shelftide.llm.pieces import decode_ids, encode
from shelftide.llm.pii import PATTERN_KINDS, detect_pii
from shelftide.llm.pii_examples import generate_synthetic_examples
from shelftide.llm.positional_index import PositionalIndex
from shelftide.llm.quality import held_out, score_quality, train_quality_model
from shelftide.llm.span_crf import train_span_model
from shelftide.llm.spans import total_span_length
from shelftide.llm.substring_dedup import remove_repeated_passages
from shelftide.llm.suffix_dedup import remove_repeated_bytes
from shelftide.llm.url_lists import judge_captures


def classify_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each row of `captures` against the `list_entries` in effect at its fetch time."""
    return judge_captures(
        read_table(spark, sf_dir, "captures"), read_table(spark, sf_dir, "list_entries")
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that are duplicated in the corpus."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a minimum similarity of 0.75."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    scores = train_and_score(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return scores.select(
        "doc_id", held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and its canonical document, after normalizing whitespace."""
    groups, _ = find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        (word_count(col("text")) + total_span_length("removed")).alias("n_words"),
        total_span_length("removed").alias("n_removed"),
        sha2(trim(collapse_whitespace(col("text"))), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words `standard_mix` samples from each document, with its source's size and target."""
    return standard_mix(read_table(spark, sf_dir, "documents")).per_document()


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each text with its removed line ranges."""
    deduplicated = remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        total_span_length("removed_lines").alias("n_removed"),
        size("removed_lines").cast("long").alias("n_runs"),
        _format_spans(col("removed_lines"), "start", "end").alias("removed_lines"),
        "text",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report contamination per document: words covered by benchmark 10-grams and the number of items matched."""
    index = PositionalIndex.build(read_table(spark, sf_dir, "documents"))
    return find_contamination(index, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        total_span_length("hit").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all detected spans."""
    docs = read_table(spark, sf_dir, "documents")
    detections = detect_pii(docs, train_span_model(generate_synthetic_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_pattern_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_pattern_spans, PATTERN_KINDS),
        sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with an EOS token and summarize the token ids, decoded text and bytes spanned."""
    model = PieceModel.load(model_path)
    return encode(read_table(spark, sf_dir, "documents"), model, add_eos=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids("ids", model), 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-2)) - col("starts")[0])
        .cast("long")
        .alias("n_spanned"),
    )


def audit_manifest(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Report each row's location in the manifest of `docs`, its proof digest, and whether it is unchanged in `copy`."""
    manifest = Manifest.build(docs)
    siblings = array_join(
        transform("proof", lambda step: concat(step["before"], step["after"])), ""
    )
    return manifest.audit(copy).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def top_collocations(
    spark: SparkSession, sf_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return each language's top-ranked bigrams and trigrams that occur at least ten times."""
    return mine_collocations(read_table(spark, sf_dir, "documents")).filter(
        col("rank") <= per_language
    )


def train_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on the labeled documents outside the held-out fold, then score all documents."""
    return score_quality(
        docs, train_quality_model(docs, labels.filter(~held_out(col("doc_id"))))
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
