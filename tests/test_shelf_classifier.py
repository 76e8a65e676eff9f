import random
from datetime import date

import pytest

from shelftide.operators import models

LISTING_SCHEMA = "platform string, item_id string, product_name string, subcategory string, first_date date"


def test_salting_common_terms_does_not_change_predictions(spark, monkeypatch):
    rng = random.Random(0)
    words = ["green", "black", "roast", "bean", "leaf", "powder", "cocoa", "milk"]
    rows = []
    for i in range(120):
        label = rng.randrange(3)
        title = " ".join(
            [
                "drink",
                *rng.sample(words[2 * label : 2 * label + 4], 2),
                rng.choice(words),
            ]
        )
        rows.append(("shop", str(i), title, f"shelf {label}", date(2025, 1 + i % 2, 1)))
    listings_df = spark.createDataFrame(rows, LISTING_SCHEMA)
    salt_counts = []
    original_common_terms = models._common_terms

    def collect_predictions():
        return sorted(models.suggest_shelves(listings_df, date(2025, 2, 1)).collect())

    def spy_common_terms(*args):
        common_terms_df = original_common_terms(*args)
        salt_counts.append(dict(common_terms_df.collect()))
        return common_terms_df

    monkeypatch.setattr(models, "_common_terms", spy_common_terms)
    unsalted = collect_predictions()
    monkeypatch.setattr(models, "PAIRS_PER_LANE", 10)
    salted = collect_predictions()
    assert not salt_counts[0] and salt_counts[1]["drink"] > 10
    assert len(unsalted) == 60 and [row[:-1] for row in salted] == [
        row[:-1] for row in unsalted
    ]
    assert [row.confidence for row in salted] == pytest.approx(
        [row.confidence for row in unsalted]
    )
