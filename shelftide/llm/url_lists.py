"""Point-in-time filtering of captured pages against URL blocklists and allowlists.

Domain ownership changes, so a capture must be checked against the lists in effect when it was fetched.
Lists are supplied as dated entries and converted to validity intervals. An as-of join then finds the
intervals that are active at each fetch time.

The as-of join runs as a binned equi-join. Each interval overlaps at most two cells of a time grid sized to its
length, and each capture looks up one cell per grid used by the pattern. This avoids a Cartesian product for
hosts with many captures and many entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    lead,
    least,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    trim,
    unix_micros,
    when,
)

from shelftide.llm.corpus import unpack_rows
from shelftide.llm.scratch import materialize

# An optional scheme and user, the host, an optional port, and the path up to the query or fragment.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#]*)"
_ENTRY_KEY = ["list_name", "pattern"]
_MAX_TIMESTAMP_MICROS = (1 << 62) - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries to intervals: `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    An entry has a `list_name`, a `pattern`, a `dated_at` timestamp, an optional `expires_at`, and an `action`:
    `block` or `allow` adds the pattern to the list, and `remove` deletes it. An entry is valid from `dated_at`
    (inclusive) until its expiry or the list's next entry for the pattern (exclusive). `valid_to` is null if
    there is neither.

    A pattern is a host with an optional path, and is normalised like a URL. Entries with the same timestamp are
    deduplicated by action (`remove`, then `block`, then `allow`), then by latest expiry. Entries without a
    host, a date or a known action are dropped. A null list name is treated as an empty string.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    host, path = _parse_host_and_path(col("pattern"))
    valid_entries = entries.select(
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        when(
            host != "", concat_ws("/", regexp_replace(host, r"^\*\.", ""), path)
        ).alias("pattern"),
        lower(trim(col("action").cast("string"))).alias("action"),
        col("dated_at").try_cast("timestamp").alias("valid_from"),
        expiry.try_cast("timestamp").alias("expires_at"),
    ).filter(
        "pattern IS NOT NULL AND valid_from IS NOT NULL AND action IN ('allow', 'block', 'remove')"
    )

    top_priority_entry = expr(
        "max(struct(action, expires_at IS NULL AS lasting, expires_at)) AS entry"
    )
    changes = (
        valid_entries.groupBy(*_ENTRY_KEY, "valid_from")
        .agg(top_priority_entry)
        .withColumn("day", to_date("valid_from"))
    )

    # Partition the window by day to avoid skew: no single task gets every entry of a frequently updated pattern.
    def next_valid_from(*partition_cols: str) -> Column:
        return lead("valid_from").over(
            Window.partitionBy(*_ENTRY_KEY, *partition_cols).orderBy("valid_from")
        )

    first_change_by_day = changes.groupBy(*_ENTRY_KEY, "day").agg(
        F.min("valid_from").alias("valid_from")
    )
    return (
        changes.withColumn("same_day", next_valid_from("day"))
        .join(
            first_change_by_day.select(
                *_ENTRY_KEY, "day", next_valid_from().alias("later_day")
            ),
            [*_ENTRY_KEY, "day"],
        )
        .selectExpr(
            *_ENTRY_KEY,
            "entry.action",
            "valid_from",
            "least(entry.expires_at, same_day, later_day) AS valid_to",
        )
        .filter("action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture (`url`, `fetched_at`) against the entries that were active at its fetch time.

    A pattern matches its host and subdomains, and its path and subpaths. Scheme, user, port, query, fragment
    and host case are ignored. If several active entries match a URL, the longest host takes precedence, then
    the longest path, then `block` over `allow`, then the first list name in sort order.

    Returns every input row, including duplicates, with `host`, `blocked`, `n_active` and the selected entry's
    `action`, `list_name`, `pattern`, `valid_from` and `valid_to`; these overwrite columns of the same name. Rows
    without a parseable URL or timestamp match nothing and aren't blocked. If there are no entries, nothing is
    blocked. URLs can be any length; lookups use no more host labels or path segments than the longest pattern has.
    """
    intervals = materialize(_bin_intervals(build_validity_intervals(entries)))
    grids = materialize(
        intervals.groupBy("pattern").agg(collect_set("grid").alias("grids"))
    )
    max_labels, max_path_segments = intervals.agg(
        F.max("labels"), F.max("steps")
    ).first()

    host, path = _parse_host_and_path(col("url"))
    parsed_captures = captures.select(
        struct("*").alias("row"),
        host.alias("host"),
        F.slice(path, 1, max_path_segments or 0).alias("path"),
        unix_micros(col("fetched_at").try_cast("timestamp")).alias("time"),
    )
    lookup_keys = ["host", "path", "time"]
    active_matches = (
        parsed_captures.select(lookup_keys)
        .dropna()
        .distinct()
        .withColumn("pattern", explode(_candidate_patterns(max_labels or 1)))
        .join(grids, "pattern")
        .withColumn("grid", explode("grids"))
        .withColumn("cell", expr("shiftright(time, grid)"))
        .join(intervals, ["pattern", "grid", "cell"])
        .filter("time BETWEEN first_time AND last_time")
    )
    entry_cols = ["action", "list_name", "pattern", "valid_from", "valid_to"]
    precedence = expr(
        "struct(-labels AS a, -steps AS b, action = 'allow' AS c, list_name)"
    )
    top_priority_entry = min_by(struct(*entry_cols), precedence).alias("entry")
    best_matches = active_matches.groupBy(lookup_keys).agg(
        F.count("*").alias("n"), top_priority_entry
    )
    output_cols = {
        "host": nullif(col("host"), lit("")),
        "blocked": col("entry.action").eqNullSafe("block"),
        "n_active": coalesce("n", lit(0)),
        **{name: col(f"entry.{name}") for name in entry_cols},
    }
    return unpack_rows(
        parsed_captures.join(materialize(best_matches), lookup_keys, "left"),
        output_cols,
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Parse a URL into its host (lowercased, without leading or trailing dots) and its path segments."""
    url = url.cast("string")
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    return host, array_remove(
        split(btrim(regexp_extract(url, _URL_PATTERN, 2), lit(" \t\r\n")), "/"), ""
    )


def _candidate_patterns(max_labels: int) -> Column:
    """Combine each `host` suffix with each `path` prefix, up to the longest pattern in any list."""
    label_counts = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    domains = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    segment_counts = sequence(lit(0), size("path"))

    def append_path_prefixes(domain: Column) -> Column:
        return transform(
            segment_counts,
            lambda count: concat_ws("/", domain, F.slice("path", 1, count)),
        )

    return flatten(transform(domains, append_path_prefixes))


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per `cell` it overlaps. Cells span 2 ** `grid` microseconds, sized to fit it."""
    return intervals.selectExpr(
        "*",
        "size(split(substring_index(pattern, '/', 1), '[.]')) AS labels",
        "size(split(pattern, '/')) - 1 AS steps",
        "unix_micros(valid_from) AS first_time",
        f"coalesce(unix_micros(valid_to) - 1, {_MAX_TIMESTAMP_MICROS}) AS last_time",
        "int(ceil(log2(last_time - first_time + 1))) AS grid",
    ).withColumn(
        "cell",
        expr(
            "explode(sequence(shiftright(first_time, grid), shiftright(last_time, grid)))"
        ),
    )
