"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables.
Stage output is materialized to shared storage, so losing an executor recomputes at most part of one stage.

Every stage drops rows with a null `doc_id` and treats rows with the same `doc_id` as one document (see
`shelftide.llm.corpus.documents`). Text is never truncated, empty input produces empty output, and extra
columns pass through regardless of name, unless a stage documents that it sets them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, split, transform, when, xxhash64

from shelftide.llm.corpus import documents, pack_rows, read_table, unpack_rows
from shelftide.llm.decontamination import find_contamination
from shelftide.llm.line_dedup import remove_repeated_lines
from shelftide.llm.minhash import find_near_duplicates_across_versions
from shelftide.llm.positional_index import PositionalIndex
from shelftide.llm.queries import train_and_score, standard_mix
from shelftide.llm.scratch import materialize, materialize_for_join, scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels`. Keep all documents if there are no labels.

    Null text is scored as an empty string.
    """
    scores = train_and_score(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_docs(docs, scores.filter("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and drop documents left blank.

    `n_chars` is recomputed for modified documents. Text that was already null or blank is left unchanged.
    """
    row_without_text = col("row").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_lines(
        pack_rows(docs).select("doc_id", "row.text", row_without_text)
    )
    has_removed_lines = size("removed_lines") > 0
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = when(has_removed_lines, length).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduped_df.filter(~has_removed_lines | col("text").rlike(r"\S")), updated_cols
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster. Null and blank texts are never clustered.

    Line deduplication removes exactly the content a near-duplicate shares with its original, so documents are
    compared using both their current text and their pre-deduplication text from the `documents` table.
    """
    with scratch(spark) as stage:
        pre_dedup_docs = stage(
            _get_pre_line_dedup_docs(docs, read_table(spark, sf_dir, "documents"))
        )
        return _exclude_docs(
            docs, find_near_duplicates_across_versions(docs, pre_dedup_docs)
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item, or contain a shorter item in full."""
    contamination_df = find_contamination(
        PositionalIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_docs(docs, contamination_df.filter(size("hit") > 0))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training order, setting `position` and `epoch`.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    training_order = materialize_for_join(
        standard_mix(docs).order.select("doc_id", "position", "epoch")
    )
    mixed_df = pack_rows(documents(docs)).join(training_order, "doc_id")
    return unpack_rows(mixed_df, {"position": col("position"), "epoch": col("epoch")})


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as stage:
        for _, clean in cleaning_stages:
            docs = stage(clean(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _get_pre_line_dedup_docs(docs: DataFrame, raw_docs: DataFrame) -> DataFrame:
    """Return the raw text of each non-blank document whose current lines are a subset of its raw lines."""
    current_docs, raw_docs = (
        documents(df.select("doc_id", "text")) for df in (docs, raw_docs)
    )
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    current_hashes = current_docs.filter(col("text").rlike(r"\S")).select(
        "doc_id", line_hashes.alias("present")
    )
    joined_df = current_hashes.join(
        raw_docs.select("doc_id", line_hashes.alias("raw")).hint("merge"), "doc_id"
    )
    matched_ids = joined_df.filter("size(array_except(present, raw)) = 0").select(
        "doc_id"
    )
    return raw_docs.join(materialize_for_join(matched_ids), "doc_id", "left_semi")


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on `doc_id`. The excluded IDs are materialized first so Spark can broadcast a small set."""
    return (
        pack_rows(documents(docs))
        .join(
            materialize_for_join(excluded_docs.select("doc_id")), "doc_id", "left_anti"
        )
        .select("row.*")
    )
