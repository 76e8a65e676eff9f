import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import lit

from shelftide.llm import queries
from shelftide.llm.url_lists import judge_captures, build_validity_intervals
from tests.compare import collect_rows
from tests.llm.corpora import run_checks_concurrently, table

ENTRY_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def hour_to_timestamp(hour):
    return (
        None
        if hour is None
        else datetime(1969, 12, 25, tzinfo=UTC) + timedelta(hours=hour)
    )


def make_entries_df(spark, rows):
    return table(
        spark,
        [
            (*row[:3], hour_to_timestamp(row[3]), hour_to_timestamp(row[4]))
            for row in rows
        ],
        ENTRY_SCHEMA,
    )


def replay_entries(entries, host, path, as_of):
    """Replay entries up to `as_of` and return the active match count and the highest-priority match."""
    state = {}
    for name, pattern, action, dated_at, expires_at in sorted(
        entries, key=lambda e: (e[3], e[2], e[4] is None, e[4] or 0)
    ):
        if dated_at <= as_of:
            state[name, pattern] = (
                action if expires_at is None or as_of < expires_at else "remove"
            )
    active = []
    for (name, pattern), action in state.items():
        domain, *segments = pattern.split("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and path[: len(segments)] == segments
        ):
            active.append(
                (-len(domain), -len(segments), action == "allow", name, pattern, action)
            )
    return len(active), *min(active, default=(None,) * 6)[3:]


def test_classification_matches_reference_replay(spark):
    rng = random.Random(0)
    hosts = ["a.test", "b.a.test", "ba.test", "c.b.a.test", "test"]

    def sample_host_and_path():
        return rng.choice(hosts), rng.choices(["x", "xy"], k=rng.randint(0, 2))

    entries = []
    for host, path in (sample_host_and_path() for _ in range(500)):
        dated_at = rng.randrange(0, 400, 3)
        action = rng.choice(["block", "allow", "remove"])
        name = rng.choice("pq")
        expires_at = rng.choice([None, dated_at + rng.randint(-1, 90)])
        entries.append((name, "/".join([host, *path]), action, dated_at, expires_at))
    captures = [(*sample_host_and_path(), rng.randint(-5, 500)) for _ in range(1_000)]
    rows = [
        (i, f"https://{host}/{'/'.join(path)}", hour_to_timestamp(hour))
        for i, (host, path, hour) in enumerate(captures)
    ]
    classified = collect_rows(
        judge_captures(
            table(spark, rows, f"number int, {CAPTURE_SCHEMA}"),
            make_entries_df(spark, entries),
        )
    )
    assert len(classified) == len(captures)
    for row in classified:
        actual = row["n_active"], row["list_name"], row["pattern"], row["action"]
        assert actual == replay_entries(entries, *captures[row["number"]])
        assert row["blocked"] == (row["action"] == "block")


def test_builds_validity_intervals_from_dirty_entries(spark):
    entries = [
        ("spam", " HTTP://*.Ads.test./Top/ ", " Block", 0, None),
        ("spam", "ads.test/Top", "remove", 30, None),
        ("spam", "ads.test/Top", "allow", 40, None),
        ("spam", "ads.test/Top", "block", 40, 45),
        *[(None, "x.test", "allow", 1, None)] * 2,
        *[("spam", None, "block", 1, None), ("spam", "/path", "block", 1, None)],
        *[("spam", "y.test", None, 1, None), ("spam", "y.test", "block", None, None)],
    ]
    assert sorted(
        tuple(row.values())
        for row in collect_rows(
            build_validity_intervals(make_entries_df(spark, entries))
        )
    ) == [
        ("", "x.test", "allow", hour_to_timestamp(1), None),
        ("spam", "ads.test/Top", "block", hour_to_timestamp(0), hour_to_timestamp(30)),
        ("spam", "ads.test/Top", "block", hour_to_timestamp(40), hour_to_timestamp(45)),
    ]


def test_handles_edge_case_captures_column_collisions_and_empty_tables(spark):
    cases = [
        ("https://user:x@WWW.Bad.test.:8080/a?q=1#top", 5, True),
        ("bad.test", 5, True),
        ("bad.test", 5, True),
        (f"//{'sub.' * 20_000}bad.test{'/step' * 20_000}", 5, True),
        ("https://good.test/?next=https://bad.test@bad.test", 5, False),
        ("https://bad.test/", 4, False),
        ("https://bad.test/", 9, False),
        ("https://bad.test/", None, False),
        (None, 5, False),
        ("", 5, False),
    ]
    rows = [(url, hour_to_timestamp(hour), blocked) for url, hour, blocked in cases]
    captures = table(spark, rows, f"{CAPTURE_SCHEMA}, expected boolean")
    colliding_columns = dict.fromkeys(
        ["row", "host", "path", "time", "pattern", "entry", "day", "n"], lit("theirs")
    )
    entries = make_entries_df(spark, [("spam", "bad.test", "block", 5, 9)]).withColumn(
        "day", lit("theirs")
    )
    classified, without_entries, without_captures = run_checks_concurrently(
        lambda: collect_rows(
            judge_captures(captures.withColumns(colliding_columns), entries)
        ),
        lambda: collect_rows(judge_captures(captures, entries.limit(0))),
        lambda: collect_rows(
            judge_captures(captures.limit(0), entries.drop("expires_at"))
        ),
    )
    assert (
        len(classified) == len(without_entries) == len(cases) and not without_captures
    )
    assert all(
        row["blocked"] == row["expected"] and row["time"] == "theirs" != row["pattern"]
        for row in classified
    )
    assert not any(row["blocked"] or row["n_active"] for row in without_entries)


def test_report_reads_captures_and_list_entries_from_data_dir(spark, tmp_path):
    entries = [
        ("spam", "a.test", "block", 1, None),
        ("spam", "a.test", "remove", 3, None),
    ]
    make_entries_df(spark, entries).write.parquet(
        str(tmp_path / "list_entries.parquet")
    )
    captures = [("https://www.a.test/x", hour_to_timestamp(hour)) for hour in range(4)]
    table(spark, captures, CAPTURE_SCHEMA).write.parquet(
        str(tmp_path / "captures.parquet")
    )
    classified = queries.classify_captures(spark, str(tmp_path)).orderBy("fetched_at")
    assert [row.blocked for row in classified.collect()] == [False, True, True, False]
