import random
from functools import partial

import pytest

from shelftide.operators import spelling
from shelftide.plans import catalogue
from tests.builders import make_alias_rows, make_df, make_listing, write_tables


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(rng, name, alphabet):
    for _ in range(rng.randint(0, 3)):
        index = rng.randint(0, len(name))
        name = (
            name[:index]
            + rng.choice(["", *alphabet])
            + name[index + rng.randint(0, 1) :]
        )
    return name


def tables(spark, spellings, names):
    return [
        make_df(spark, f"{column} string", [{column: text} for text in texts])
        for column, texts in {"spelling": spellings, "known_name": names}.items()
    ]


def check_join(spark, crowd):
    rng, alphabet = random.Random(crowd), "abช🌿 "
    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(3, 15), *range(4, 12), 19, 37]
    ]
    names = {add_typos(rng, stem, alphabet) for stem in stems * 4}
    spellings = {"", *(add_typos(rng, name, alphabet) for name in sorted(names) * 12)}
    expected = [
        (text, name, distance)
        for text in spellings
        for name in names
        if len(name) >= 5 and abs(len(text) - len(name)) <= 2
        if (distance := edit_distance(text, name)) <= (2 if len(name) > 8 else 1)
    ]
    matches = spelling.fuzzy_match_names(
        *tables(spark, spellings, names), crowd
    ).collect()
    assert sorted(map(tuple, matches)) == sorted(expected) and {
        row.distance for row in matches
    } == {0, 1, 2}


@pytest.mark.parametrize("crowd", [spelling.MAX_BLOCK_SIZE, 1])
def test_fuzzy_join_matches_brute_force(spark, side_by_side, request, crowd):
    side_by_side(request.node, partial(check_join, spark))


def test_blocking_prunes_candidate_pairs_with_common_suffix(spark):
    rng = random.Random(0)
    shops = [
        "".join(rng.choices("bcdfghklmnprstvz", k=6)) + " official store"
        for _ in range(800)
    ]
    assert (
        spelling.candidate_pairs(*tables(spark, shops[:400], shops[400:])).count()
        < 0.03 * 400 * 400
    )


def test_suggests_expected_brand_corrections(spark, tmp_path):
    brands = {
        "typo": "Zorvoh",
        "rare": "Leafi",
        "far": "Zarvoh",
        "short": "Megb",
        "known": "ＺＯＲＶＯ",
        "aliased": "mega",
    }
    titles = {
        "pair": "Fish oil MEGA  Kare 30g",
        "exact wins": "mega kare zorvo",
        "longer wins": "zorvi mega kare",
        "first spelling": "zorvu zorvi",
        "nothing": None,
    }
    rows = [
        *(
            make_listing(1, f"common {i}", brand_name="Zorvo", is_sponsored=True)
            for i in range(2)
        ),
        make_listing(1, "typo", brand_name="Leafy"),
        *(
            make_listing(2, item, brand_name=brand, product_name="leafy")
            for item, brand in brands.items()
        ),
        *(
            make_listing(2, item, brand_name=" UNBRANDED", product_name=title)
            for item, title in titles.items()
        ),
    ]
    aliases = make_alias_rows(
        ("Leafy", "Leafy Co"), ("mega care", "Mega Care"), ("mega", "Mega Care")
    )
    suggestions_df = catalogue.misspelt_brands(
        spark, write_tables(tmp_path, snapshot_rows=rows, brand_aliases=aliases)
    )
    assert {row.item_id: row[2:] for row in suggestions_df.collect()} == {
        "typo": ("zorvoh", "zorvo", 1, "zorvo"),
        "rare": ("leafi", "leafy", 1, "Leafy Co"),
        "pair": ("mega kare", "mega care", 1, "Mega Care"),
        "exact wins": ("zorvo", "zorvo", 0, "zorvo"),
        "longer wins": ("mega kare", "mega care", 1, "Mega Care"),
        "first spelling": ("zorvi", "zorvo", 1, "zorvo"),
        **dict.fromkeys(["far", "short", "nothing"], (None,) * 4),
    }
