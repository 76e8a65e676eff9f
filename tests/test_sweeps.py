import random
from collections import Counter
from fractions import Fraction
from functools import partial

import pytest

from shelftide.operators.sweeps import MAX_TASK_PLACEMENTS, plan_sweeps
from shelftide.plans import ingestion, sql
from shelftide.sources.folders import read_targets_csv
from shelftide.sources.store import Store
from tests.builders import day, make_df, item, page, target, write_tables

SIGHTINGS_SQL = """
-- uses: normalize_listings
SELECT n.date, n.platform, item_id, priority, page FROM normalize_listings n JOIN payload_target_join USING (file_name)
"""


def reference_greedy_plan(sightings, coverage_pct=95):
    """Return (pages seen, pages planned, observations covered) per target, using greedy set cover."""
    plan, sightings = {}, [row for row in sightings if row["page"] >= 1]
    for platform in {row["platform"].lower() for row in sightings}:
        placements = {}
        for row in (row for row in sightings if row["platform"].lower() == platform):
            placements.setdefault(row["priority"], []).append(
                (row["page"], (row["date"], row["platform"], row["item_id"]))
            )
        coverage = {
            (priority, depth): {
                key for page_num, key in target_placements if page_num <= depth
            }
            for priority, target_placements in sorted(placements.items())
            for depth in range(max(target_placements)[0] + 1)
        }
        depths, covered, all_keys = (
            dict.fromkeys(placements, 0),
            set(),
            set().union(*coverage.values()),
        )
        while 100 * len(covered) < coverage_pct * len(all_keys):
            candidates = [
                (priority, depth)
                for priority, depth in coverage
                if depth > depths[priority]
            ]
            best = max(
                candidates,
                key=lambda step: Fraction(
                    len(coverage[step] - covered), step[1] - depths[step[0]]
                ),
            )
            depths[best[0]], covered = best[1], covered | coverage[best]
        covered_counts = Counter(
            min(step[0] for step in depths.items() if key in coverage[step])
            for key in covered
        )
        plan |= {
            priority: (
                max(target_placements)[0],
                depths[priority],
                covered_counts[priority],
            )
            for priority, target_placements in placements.items()
        }
    return plan


def collect_plan_by_target(plan_df):
    return {
        row.priority: (row.pages_seen, row.pages, row.kept) for row in plan_df.collect()
    }


def check_plan(spark, task_places):
    choice = random.Random(task_places).choice
    columns = {
        "platform": ["shop", "Shop", "mall"],
        "item_id": list(map(str, range(30))),
        "page": [0, 1, 1, 2, 4],
    }
    rows = [
        {"date": day(1), **{name: choice(values) for name, values in columns.items()}}
        for _ in range(150)
    ]
    for row in rows:
        row["priority"] = (
            10 * (row["platform"] == "mall") + int(row["item_id"]) // 8 + choice([0, 1])
        )
    sightings_df = make_df(
        spark,
        "date date, platform string, item_id string, page int, priority bigint",
        rows,
    )
    assert collect_plan_by_target(
        plan_sweeps(sightings_df, 85, task_places)
    ) == reference_greedy_plan(rows, 85)


@pytest.mark.parametrize("task_places", [MAX_TASK_PLACEMENTS, 12])
def test_plan_matches_greedy_reference_regardless_of_task_size(
    spark, side_by_side, request, task_places
):
    side_by_side(request.node, partial(check_plan, spark))


def test_revised_targets_preserve_order_and_unrelated_fields(spark, tmp_path):
    targets = [
        target(1, "green", pages="3", notes='keep, "as is"'),
        target(2, "black", pages="many"),
        target(3, "unseen", pages=" 2 "),
        target(4, "off", enabled="no"),
    ]
    pages = [
        page(1, "green", 1, *map(item, range(30))),
        page(1, "green", 2, item(99)),
        page(1, "black", 2, item(1)),
    ]
    data_dir = write_tables(tmp_path / "in", targets=targets[::-1], payload_files=pages)
    assert collect_plan_by_target(
        ingestion.sweep_plan(spark, data_dir, str(tmp_path / "out"))
    ) == {1: (2, 1, 30), 2: (2, 0, 0)}

    store = Store(spark, str(tmp_path / "out"))
    assert list(map(tuple, store.read("sweep_savings").collect())) == [
        ("shop", 7, 3, 31, 30, 96.8)
    ]
    revised_df = read_targets_csv(
        spark, f"{store.locations('target_list')[0]}/targets.csv"
    )
    assert [
        (row.slug, row.pages, row.enabled, row.notes)
        for row in sorted(revised_df.collect())
    ] == [
        ("green", "1", "yes", 'keep, "as is"'),
        ("black", "0", "no", ""),
        ("unseen", " 2 ", "yes", ""),
        ("off", "", "no", ""),
    ]
