import random
import string

import pytest

from shelftide.operators import brands, targets
from tests.builders import make_alias_rows, make_df, target

PARAMETRIZE_MATCH_STRATEGY = pytest.mark.parametrize(
    "max_pattern", [brands.MAX_PATTERN_ALIASES, 0], ids=["pattern", "join"]
)


def resolve(spark, aliases, cases, max_pattern):
    rows = [{"brand_raw": brand, "product_name": title} for brand, title in cases]
    listings = make_df(spark, "brand_raw string, product_name string", rows)
    alias_table = brands.build_alias_table(
        make_df(spark, "brand_aliases", make_alias_rows(*aliases))
    )
    resolved = brands.resolve_brands(
        listings, alias_table, max_pattern=max_pattern
    ).collect()
    assert len(resolved) == len(cases)
    return {(row.brand_raw, row.product_name): row.brand_name for row in resolved}


@PARAMETRIZE_MATCH_STRATEGY
def test_brand_resolution_rule_precedence(spark, max_pattern):
    aliases = [
        ("mega", "Stale"),
        ("zorvo", "Zorvo"),
        ("MEGA", "Mega Care"),
        ("no brand", "Unbranded"),
        ("ab", "Short"),
    ]
    cases = {
        ("Mega", "zorvo tea"): "Mega Care",
        ("Acme", "zorvo tea"): "Acme",
        ("No Brand", "zorvo tea"): "Unbranded",
        ("", "mega ZORVO"): "Zorvo",
        ("N/A", "ชาmegaดี"): "Mega Care",
        ("", "omega 3"): "Unbranded",
        ("-", "ab tea"): "Unbranded",
        ("", "filler " * 5000 + "mega"): "Mega Care",
    }
    assert resolve(spark, aliases, cases, max_pattern) == cases


def test_placeholders_resolve_to_unbranded_without_aliases(spark):
    assert resolve(spark, [], [("", "tea")], brands.MAX_PATTERN_ALIASES) == {
        ("", "tea"): "Unbranded"
    }


@PARAMETRIZE_MATCH_STRATEGY
def test_title_search_matches_brute_force(spark, max_pattern):
    rng = random.Random(4)

    def generate_text(length):
        return " ".join("".join(rng.choices("ae1 +\\ก🌿", k=length)).split())

    aliases = list(
        dict.fromkeys(
            filter(None, (generate_text(rng.randrange(2, 6)) for _ in range(300)))
        )
    )
    word_chars = set(string.ascii_lowercase + string.digits)

    def matches_whole_word(alias, title):
        padded = f" {title} "
        return any(
            padded.startswith(alias, pos)
            and not {padded[pos - 1], padded[pos + len(alias)]} & word_chars
            for pos in range(1, len(title) + 1)
        )

    def get_expected_brand(title):
        matches = [
            alias
            for alias in aliases
            if len(alias) >= 3 and matches_whole_word(alias, title)
        ]
        return f"<{max(matches, key=len)}>" if matches else "Unbranded"

    cases = {
        ("", title): get_expected_brand(title)
        for title in (generate_text(14) for _ in range(600))
    }
    assert len(set(cases.values())) > 30
    assert (
        resolve(spark, [(alias, f"<{alias}>") for alias in aliases], cases, max_pattern)
        == cases
    )


def test_targets_can_be_filtered_by_platform_and_text(spark):
    target_rows = [
        target(1, "Green"),
        target(2, "dark", "GREEN tea"),
        target(3, "green", platform="mall"),
        target(4, "red"),
    ]
    filtered_df = targets.active_targets(
        make_df(spark, "targets", target_rows), platform="SHOP", contains="gReen"
    )
    assert sorted(row.priority for row in filtered_df.collect()) == [1, 2]
