"""A small synthetic marketplace dataset in which most rows are edge cases. Malformed values are intentional."""

import json
import math
import random

from tests.builders import (
    make_alias_rows,
    at,
    body,
    day,
    make_listing,
    make_response,
    target,
)

PLATFORMS = ["shop", "Shop", "a/b=c %", "ตลาด", "left out"]

TITLES = [None, "", " \t", "Matcha ชาเขียว 100g", "omega leafy", "ชาmegaดี"]
TITLES += ['Say "hi",\r\nok \\', "ＭＥＧＡ we care", "zorvo tin"]
BRANDS = [
    None,
    "",
    "\u2003",
    "Leafy",
    "leafy",
    "Unbranded",
    "Unbranded",
    "Zorvo",
    "Zorvo",
    "Zorvo",
    "Mega Care",
    "🌿",
]
PRICES = [
    None,
    0.0,
    10.0,
    10.0,
    10.005,
    10.015,
    10.5,
    10.49,
    127.51,
    128.01,
    20_000_000.5,
    -3.0,
    math.nan,
    math.inf,
]

ALIASES = make_alias_rows(
    ("mega", "Mega Care", "no"),
    ("Mega  We Care", "Mega Care"),
    ("LEAFY", "Old Leafy", "yes"),
    ("leafy", "Leafy", " Y "),
    ("no brand", "Unbranded"),
    ("c+", "Short"),
    ("", "Nameless"),
    ("zorvo", None),
)

TARGETS = [
    target(1, "green", platform=" SHOP "),
    target(2, "green", subcategory="Shadowed"),
    target(3, "black", pages=" 2 ", category=None),
    target(4, "dark black", pages="many"),
    target(5, "", enabled=" Y"),
    target(6, "off", enabled="no"),
    {"priority": 7},
]


def snapshot_rows(seed: int = 7) -> list[dict]:
    choice = random.Random(seed).choice
    rows = []
    for _ in range(900):
        platform = choice(PLATFORMS)
        day_number = choice([1, 2, 3, 4, 5, 8, 9])
        if (platform, day_number) in {("Shop", 9), ("ตลาด", 4)}:
            continue
        fields = {
            "platform": platform,
            "sku_id": choice([None, " ", "small", "small", "small", "small", "large"]),
            "product_name": choice(TITLES),
            "brand_name": choice(BRANDS),
            "brand_raw": choice([None, "-", "No Brand", "MEGA", "Other"]),
            "seller_name": choice(
                [None, " ", "Corner Store", *[f"Stall {n}" for n in range(900)]]
            ),
            "seller_id": choice([None, "", *map(str, range(60))]),
            "subcategory": choice([None, " ", "Green Tea", "Green Tea", "Ｚ", "🌿"]),
            "platform_category_ids": choice([None, [], ["1", None, "2"]]),
            "retail_price": choice(PRICES),
            "discount_pct": choice(
                [None, 0.0, 0.0, 0.25, 10.0, 10.5, 10.6, 50.0, 80.5, math.nan]
            ),
            "units_sold": choice([None, 0, 5, 40, 10**10]),
            "units_sold_raw": choice([None, "", "\n", "many"]),
            "rating": choice([None, 4.125, 4.135, 5.0, math.nan]),
            "review_count": choice([None, 0, 7]),
            "in_stock": choice([None, True, False]),
            "is_sponsored": choice([None, True, False, False, False]),
            "query_bucket": choice(
                [
                    None,
                    [],
                    ["a|x"],
                    ["b|x", "a|x", "b|x", None],
                    ["a|x", "c|x,y", "b|x"],
                ]
            ),
            "loaded_at": at(day_number + choice([0, 0, 0, 2]), 23),
        }
        rows.append(
            make_listing(
                day_number,
                choice(["", "007", "7", *range(10, 25)]),
                choice(PRICES),
                choice([8, 8, 17]),
                **fields,
            )
        )
    return rows


def _generate_bodies(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    field_values = {
        "itemId": [None, " ", 1, "1", "２", "2", "3", "4", "5", "6"],
        "name": [*TITLES[2:], {"th": "ชา", "en": [1, 2.5]}],
        "brandName": [None, "", "N/A", "no brand", "Leafy", "Other"],
        "price": ["฿1,262.50", 19999999.5, 80, "๑๒", "0", "8.5.9", "approx. 3", 100.0],
        "originalPrice": [None, "200", 50, True],
        "itemSoldCntShow": [None, "1.2K sold", "6.5", "ขาย\u00a02 หมื่น", "hot, 12"],
        "ratingScore": [None, " 4.975 ", 5, "5.1", "4d", "45e-1"],
        "review": [None, "(2,018)", -3, "9" * 30],
        "inStock": [True, "0", " YES\t"],
        "adFlag": [None, "0", 1],
        "itemUrl": [None, "//host/x", " /x", "x"],
        "categories": [None, [], [1, None, "b", 19999999.5], "[1]", {"a": 1}],
        "cardTitle": [None, "Moved"],
        "priceInfo": [None, 5, {"now": 7.5, "was": "9"}],
    }

    def generate_item() -> object:
        if rng.random() < 0.15:
            return rng.choice(
                [None, 5, "text", [{"itemId": "9"}], json.dumps({"itemId": "9"}), {}]
            )
        return {
            field: rng.choice(options)
            for field, options in field_values.items()
            if rng.random() < 0.9
        }

    valid = [
        body(*[generate_item() for _ in range(rng.randrange(7))]) for _ in range(60)
    ]
    error_body = '{"mods": [], "mainInfo": {"errorMsg": "busy", "pageSize": "0", "page": 2, "totalResults": "1,200"}}'
    malformed = [
        None,
        "",
        "[]",
        "null",
        "<html>",
        valid[1][:-1],
        valid[2] + "}",
        valid[3] + valid[4],
        json.dumps(valid[5]),
    ]
    bodies = [
        *valid,
        *malformed,
        error_body,
        '{"mods": {"listItems": {"itemId": "1"}}}',
    ]
    rng.shuffle(bodies)
    return bodies


def payload_files() -> list[dict]:
    choice = random.Random(3).choice
    stems = [
        "shop-green-tea",
        "Shop-green-tea",
        "shop-black-tea",
        "shop-dark_black-tea",
        "shop-x-tea",
        "shop-off-tea",
    ]
    dates = [day(6), day(9), day(10), day(10), "2025-02-30"]
    return [
        {
            "file_name": f"{choice(dates)}-{choice(stems)}-p{number}.json.gz",
            "body": text,
            "landed_at": at(10, number % 24),
        }
        for number, text in enumerate(_generate_bodies(seed=1))
    ]


def fetch_responses() -> list[dict]:
    choice = random.Random(5).choice
    block_pages = [
        '{"ret": ["rgv587_error"]}',
        "ก" * 3991 + "x5secdata",
        "ก" * 3992 + "x5secdata",
    ] * 12
    statuses = [None, 503, *[200] * 8]
    rows = [
        make_response(
            choice(range(1, 12)),
            text,
            choice([1, 2, 3]),
            http_status=choice(statuses),
            slug=choice(["green", "x"]),
        )
        for text in _generate_bodies(seed=2) + block_pages
    ]
    return rows + rows[::9]


def tables() -> dict[str, list[dict]]:
    contents = {
        "a/raw/x.csv": b"date\n",
        "a/raw/_y.csv": b"",
        "b/raw/z.csv": "ชา".encode()[:-1],
        "loose_CONFLICT": b" \x0b",
    }
    return {
        "snapshot_rows": snapshot_rows(),
        "snapshot_files": [
            {"path": path, "content": data, "modified_at": at(1)}
            for path, data in contents.items()
        ],
        "payload_files": payload_files(),
        "fetch_responses": fetch_responses(),
        "targets": TARGETS,
        "brand_aliases": ALIASES,
        "dashboard_platforms": [
            {"platform": name}
            for name in ["\tSHOP ", "shop", "A/B=C %", "ตลาด", "unseen"]
        ],
    }
