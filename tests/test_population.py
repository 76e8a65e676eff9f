import random
from statistics import mean

import pytest

from shelftide.operators.population import estimate_shelf_population
from tests.builders import day, make_df


def estimate_population(spark, sightings):
    rows = [
        {
            "date": day(day_num),
            "platform": "shop",
            "item_id": item,
            "subcategory": subcategory,
        }
        for day_num, item, subcategory in sightings
    ]
    observations_df = make_df(
        spark, "date date, platform string, item_id string, subcategory string", rows
    )
    return sorted(
        estimate_shelf_population(observations_df)
        .filter("subcategory = 'Tea'")
        .collect()
    )


def test_recovers_simulated_population_size_and_turnover(spark):
    rng, population, sightings = random.Random(2), list(map(str, range(1_500))), []
    for day_num in range(1, 31):
        sightings += [
            (day_num, item, "Tea") for item in population if rng.random() < 0.4
        ]
        population = [
            f"{i} since {day_num}" if rng.random() < 0.05 else item
            for i, item in enumerate(population)
        ]
    first, *rows, last = estimate_population(spark, sightings)
    assert first.population is None and last.population is None
    assert mean(row.seen for row in rows) == pytest.approx(600, rel=0.05)
    assert mean(row.population for row in rows) == pytest.approx(1_500, rel=0.02)
    assert (
        mean(abs(row.population - 1_500) < 2 * row.population_se < 400 for row in rows)
        >= 0.85
    )
    assert mean(row.survival for row in rows[:-1]) == pytest.approx(0.95, abs=0.01)
    assert mean(row.arrivals for row in rows[:-1]) == pytest.approx(75, rel=0.15)


def test_counts_and_estimates_match_hand_computed_values(spark):
    days_by_item = {"a": [1, 2, 5, 6], "b": [1, 5], "c": [2], "d": [1, 2]}
    sightings = [
        (day_num, item, "Tea")
        for item, days in days_by_item.items()
        for day_num in days
    ]
    recategorised = [(2, "e", "Soap"), (5, "e", "Tea"), (6, "e", " ")]
    rows = estimate_population(
        spark,
        [*sightings, *recategorised, (4, "only other shelves were swept", "Soap")],
    )
    assert [(row.date, *row[3:8]) for row in rows] == [
        (day(1), 3, 0, 3, 0, None),
        (day(2), 4, 2, 2, 1, pytest.approx(5 * (2 + 5 / 3) / 3)),
        (day(4), 0, 0, 0, 3, None),
        (day(5), 3, 3, 2, 0, 3),
        (day(6), 2, 2, 0, 0, None),
    ]
