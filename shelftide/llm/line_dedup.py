"""Line-level deduplication: remove repeated runs of lines, keeping the first occurrence.

Each line that occurs more than once is assigned an id, and each document is encoded as sequences of ids. A unique
line can't be part of a repeat, so it ends a sequence. The sequences are deduplicated, and `prefix_doubling` builds
their suffix array. Its LCP intervals give the maximal runs that have an earlier occurrence.
"""

from functools import partial
from itertools import accumulate, chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from shelftide.llm.corpus import as_bytes, documents, pack_rows, unpack_rows
from shelftide.llm.prefix_doubling import TASK_ROWS, find_longest_previous_factors
from shelftide.llm.scratch import Stage, materialize_for_join, scratch
from shelftide.llm.spans import (
    SPANS_TYPE,
    Span,
    collect_spans,
    spans_or_empty,
    slices_outside_spans,
    rewrite_spans,
)

_PADDING = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Remove every run of lines that has an earlier occurrence, by default regardless of length.

    An earlier occurrence starts in a document with a smaller id or on a previous line of the same document, so the
    first occurrence of every line is kept. Runs are detected on the original input. Lines are split on line feeds
    and trimmed before being compared or measured. Blank lines are ignored and only removed inside a removed run.
    Runs under `min_lines` lines or `min_chars` characters are kept, which can preserve a lone "Yes." or "}".

    Returns all input columns with `text` deduplicated, plus `removed_lines`, the spans of zero-based line numbers,
    which replaces any existing column of that name. Null text stays null, a fully duplicated text becomes empty,
    and texts are processed in full regardless of length. Null and duplicate ids are handled by `corpus.documents`.
    Empty input produces empty output. `task_rows` bounds per-task memory and doesn't affect the result.
    """
    docs = documents(docs)
    with scratch(docs.sparkSession) as stage:
        duplicate_spans = materialize_for_join(
            collect_spans(_find_maximal_runs(docs, stage, task_rows))
        )
    delete_runs = partial(_delete_runs, min_lines=min_lines, min_chars=min_chars)
    edit = rewrite_spans(
        as_bytes("row.text"),
        col("spans"),
        delete_runs,
        f"struct<text: binary, lines: {SPANS_TYPE}>",
    )
    edited = (
        pack_rows(docs).join(duplicate_spans, "doc_id", "left").withColumn("edit", edit)
    )
    text = coalesce(col("edit.text").cast("string"), "row.text")
    return unpack_rows(
        edited, {"text": text, "removed_lines": spans_or_empty("edit.lines")}
    )


def _find_maximal_runs(docs: DataFrame, stage: Stage, task_rows: int) -> DataFrame:
    """Return the maximal runs of non-blank lines (`doc_id`, `start`, `end`) that have an earlier occurrence."""
    sequences = stage(_build_line_sequences(docs, stage))
    first_occurrences = sequences.groupBy("symbols").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    distinct = stage(
        first_occurrences.select(
            "first.*", "symbols", monotonically_increasing_id().alias("sequence")
        )
    )

    sequence_spans = sequences.selectExpr("doc_id", "start", "size(symbols) AS length")
    duplicates = sequence_spans.join(distinct, ["doc_id", "start"], "left_anti").union(
        find_longest_previous_factors(distinct, stage, task_rows)
    )
    duplicate_spans = duplicates.selectExpr("doc_id", "start", "start + length AS end")
    has_new_end = ~col("end").eqNullSafe(
        lag("end").over(Window.partitionBy("doc_id").orderBy("start"))
    )
    return duplicate_spans.withColumn("maximal", has_new_end).filter("maximal")


def _build_line_sequences(docs: DataFrame, stage: Stage) -> DataFrame:
    """Return one row per run of repeated lines: `doc_id`, `start` (among non-blank lines) and `symbols` (line ids)."""
    trimmed = transform(
        split(col("text").cast("string"), "\n"), lambda line: btrim(line, lit(_PADDING))
    )
    non_blank = posexplode(array_remove(trimmed, "")).alias("position", "line")
    lines = docs.select(col("doc_id").cast("long"), non_blank)
    # The two hashes total 96 bits, enough to make collisions unlikely across a trillion lines.
    lines = stage(
        lines.select(
            "doc_id",
            "position",
            xxhash64("line").alias("high"),
            F.hash("line").alias("low"),
        )
    )
    duplicate_hashes = lines.groupBy("high", "low").count().filter("count > 1")
    line_ids = stage(
        duplicate_hashes.select(
            "high", "low", monotonically_increasing_id().alias("symbol")
        )
    )

    run_id = col("position") - row_number().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    symbols = sort_array(collect_list(struct("position", "symbol")))["symbol"]
    grouped_runs = (
        lines.join(line_ids, ["high", "low"])
        .withColumn("stretch", run_id)
        .groupBy("doc_id", "stretch")
    )
    return grouped_runs.agg(
        F.min("position").alias("start"), symbols.alias("symbols")
    ).drop("stretch")


def _delete_runs(
    text: bytes, duplicate_spans: list[Span], min_lines: int, min_chars: int
) -> tuple[bytes, list] | None:
    """Remove runs that meet both thresholds. Return the new text and removed line spans, or None if none qualify."""
    lines = text.split(b"\n")
    line_numbers = [
        number for number, line in enumerate(lines) if line and not line.isspace()
    ]
    char_offsets = [
        0,
        *accumulate(
            len(lines[number].strip().decode(errors="replace"))
            for number in line_numbers
        ),
    ]
    removed = []
    for start, end in duplicate_spans:
        if (
            end - start >= min_lines
            and char_offsets[end] - char_offsets[start] >= min_chars
        ):
            should_merge = removed and line_numbers[start] <= removed[-1][1]
            removed.append(
                (
                    removed.pop()[0] if should_merge else line_numbers[start],
                    line_numbers[end - 1] + 1,
                )
            )
    return (
        (b"\n".join(chain.from_iterable(slices_outside_spans(lines, removed))), removed)
        if removed
        else None
    )
