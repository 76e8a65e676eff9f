import json
import random
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from shelftide.functions import parsing, titles
from shelftide.functions.text import clean, has_text
from shelftide.operators import pages, sightings
from tests.builders import make_df
from tests.compare import collect_rows

CASES = {
    parsing.price: {
        "1,262.00": 1262.0,
        "฿1262": 1262.0,
        "1262.": 1262.0,
        "1.2.3": 1.2,
        "1..5": 1.0,
        ".75": 0.75,
        "-5": 5.0,
        "40 - 80": 40.0,
        "๑,๒๐๐.๕": 1200.5,
        "0.00": None,
        "0.0.5": None,
        "Rs. 100": None,
        "9" * 400: None,
        "": None,
        None: None,
    },
    parsing.sold_count: {
        "936 sold": 936,
        "1,204": 1204,
        "1.2K sold": 1200,
        "10K+ sold": 10_000,
        "1.2 พัน": 1200,
        "๓ หมื่น": 30_000,
        "2 แสน": 200_000,
        "1.5ล้าน": 1_500_000,
        "5 months": 5_000_000,
        "2.5": 2,
        "3.5": 4,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "hot, 12 sold": None,
        ", k": None,
        "none yet": None,
    },
    parsing.rating: {
        "4.972081218274112": 4.97,
        "\t5 ": 5.0,
        "45e-1": 4.5,
        "๔.๕": 4.5,
        "4.125": 4.12,
        "0": None,
        "-0.5": None,
        "5.1": None,
        "1e999": None,
        "4 stars": None,
        "4,7": None,
        "4d": None,
        "NaN": None,
    },
    parsing.count: {
        "(1,234)": 1234,
        "1.2K": 1,
        "-3": 3,
        "๑๒": 12,
        "a, 007": 7,
        "none": None,
        "9" * 19: None,
    },
    parsing.flag: dict.fromkeys(["Y", "TRUE", "1", "\x1f yes\t"], True)
    | dict.fromkeys(["0", "2", "", None], False),
    parsing.number: {
        " 1.5 ": 1.5,
        "-2e3": -2000.0,
        "1,480.00": None,
        "nan": None,
        "7d": None,
        "1e999": None,
    },
    parsing.whole_number: {
        "340.0": 340,
        "1e3": 1000,
        "0": 0,
        "-4": -4,
        "3.5": None,
        "1e30": None,
    },
    parsing.iso_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-4-1": None,
        "2025-04-01T08": None,
    },
    parsing.iso_timestamp: {
        "2025-04-01T08:30:00": datetime(2025, 4, 1, 8, 30),
        "2025-04-01 08:30:00": None,
        "2025-04-01T25:00:00": None,
    },
    has_text: {"a": True, " 0": True, "\u3000\x1c\n": False, "": False, None: False},
    titles.unit_size: {
        "tea 500g": 500.0,
        "0.5 kg": 500.0,
        "1,000 ml": 1000.0,
        "30gx2": 30.0,
        "2 gifts": None,
    },
    titles.unit: {"1 l": "ml", "ชา 50กรัม": "g", "tea": None},
    titles.pack_count: {
        "50g x3": 3,
        "30gx2": 2,
        "6 x 250ml": 6,
        "pack of 12": 12,
        "(4 pcs)": 4,
        "max 9": 1,
        "x0": 1,
    },
}


def evaluate(spark, function, texts):
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    return {
        row["text"]: row["value"]
        for row in collect_rows(df.select("text", function(col("text")).alias("value")))
    }


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_clean_matches_python_and_is_idempotent(spark):
    rng = random.Random(1)
    alphabet = [
        chr(code) for code in range(0x3400) if unicodedata.category(chr(code)) != "Cn"
    ]
    alphabet += list(" \t\n\x1f\x85\xa0\u2028Ａｂ１ำ🌿é") * 300
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(2000)}
    expected = {
        text: " ".join(unicodedata.normalize("NFKC", text).split()) for text in texts
    } | {None: ""}
    assert evaluate(spark, clean, expected) == expected
    assert evaluate(spark, lambda text: clean(clean(text)), expected) == expected


def test_list_price_is_never_below_selling_price(spark):
    cases = {
        (80, 100): (100, 20),
        (80, None): (80, 0),
        (80, 60): (80, 0),
        (None, 100): (100, 0),
        (None, None): (None, 0),
    }
    prices_df = make_df(
        spark,
        "price double, original_price double",
        [{"price": a, "original_price": b} for a, b in cases],
    )
    reconciled = sightings.reconcile_prices(prices_df).collect()
    assert {
        (r.price, r.original_price): (r.retail_price, r.discount_pct)
        for r in reconciled
    } == cases


def make_bodies_df(spark, *texts):
    return make_df(
        spark,
        "file_name string, body string",
        [{"file_name": text, "body": text} for text in texts],
    )


def test_json_numbers_preserve_original_formatting(spark):
    literals = [
        "19999999.5",
        "1.50",
        "1e3",
        "-0",
        "-0.0001",
        "100.0",
        "0.1234567890123456789",
        "9" * 50,
    ]
    nested = '{"z":1.50,"a":["{x",": 2.50,"]}'
    items = ", ".join(
        f'{{"name": "a\\": 1.0, \\\\", "price" : {value} }}'
        for value in [*literals, nested]
    )
    rows = (
        pages.extract_raw_sightings(
            make_bodies_df(spark, f'{{"mods": {{"listItems": [{items}]}}}}')
        )
        .orderBy("pos")
        .collect()
    )
    assert [row.price for row in rows] == [*literals, nested]
    assert {row.name for row in rows} == {'a": 1.0, \\'}


@pytest.mark.parametrize("escaped", [False, True])
def test_text_containing_parser_sentinels_is_preserved(spark, escaped):
    names = [
        "a\ufdd0b",
        "\ufdd0",
        "\ufdd0\ufdd1",
        "\ufdd01.5",
        '"\ufdd07"',
        "\\ufdd0",
        "\\\ufdd0",
        "{\ufdd0",
    ]
    text = json.dumps(
        {"mods": {"listItems": [{"name": name, "price": 1.5} for name in names]}},
        ensure_ascii=escaped,
    )
    assert [
        row.name
        for row in pages.extract_raw_sightings(make_bodies_df(spark, text))
        .orderBy("pos")
        .collect()
    ] == names
    assert (
        pages.extract_raw_sightings(
            make_bodies_df(spark, '{"mods": {"listItems": [{"review": -0}]}}')
        )
        .first()
        .review
        == "-0"
    )


def test_json_validation_is_strict(spark):
    objects = [
        "{}",
        ' {"a": 1, "a": 2}\n',
        '{"a": "' + "x\\n" * 100_000 + '", "b": 1.5}',
    ]
    non_objects = ["null", "[1.5]", '"{}"', "3.5", "true"]
    invalid = [
        None,
        "",
        " ",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
        '{"a": "\t"}',
        "{1.5: 2}",
    ]
    invalid += ["{} x", "{},{}", "{}]"]
    parsed = pages.parse_pages(
        make_bodies_df(spark, *objects, *non_objects, *invalid)
    ).collect()
    assert {row.body for row in parsed if row.is_object} == set(objects)
    assert {row.body for row in parsed if not row.is_json} == set(invalid)


def test_malformed_item_keeps_position_without_failing_page(spark):
    text = json.dumps(
        {
            "mods": {
                "listItems": [
                    7,
                    None,
                    '{"itemId": "x"}',
                    {"categories": 3, "itemId": "a"},
                ]
            }
        }
    )
    items_df = (
        pages.extract_raw_sightings(make_bodies_df(spark, text))
        .orderBy("pos")
        .select("pos", "item_id", "categories")
    )
    assert list(map(tuple, items_df.collect())) == [
        (0, None, ""),
        (1, None, ""),
        (2, None, ""),
        (3, "a", ""),
    ]
