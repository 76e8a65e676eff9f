"""The JSON report that feeds a dashboard.

The report is a folder. `report.json` is an object with one field per section, and a section's structure depends
only on its name. Per-listing sections are written as JSON Lines in a subfolder and referenced as
`{"folder": <name>}`. All entries are serialized on the executors and streamed to the output files.
"""

import json
from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    lit,
    sort_array,
    struct,
    to_json,
)

from shelftide.operators import changes, quality, rollups, serving
from shelftide.operators.calendar import CHART_WINDOW_DATES, get_recent_dates
from shelftide.operators.scope import absent_platforms
from shelftide.operators.sightings import CURRENCY
from shelftide.schema import SNAPSHOT_KEY
from shelftide.session import materialize_small_table, run_concurrently
from shelftide.sources import text_files
from shelftide.sources.store import Draft, Store

_PER_LISTING = ["variantSwitched", "skus", "series"]
_SINGLE_ENTRY = ["meta", "kpis"]
_ARRAYS = [
    "changeCounts",
    "hist",
    "daily",
    "changes",
    "brands",
    "sellers",
    "subcats",
    "brandTrend",
    "quality",
]
_NUMBERS = ["changesTotal", "changesShown"]

_JSON_OPTIONS = {"ignoreNullFields": "false"}
_LEADERBOARD_TABLES = {
    "brands": "brand_daily",
    "sellers": "seller_daily",
    "subcats": "subcategory_daily",
}


def _section_builders(store: Store, as_of: date) -> dict[str, Callable[[], DataFrame]]:
    """Map each section name to a function that builds its entries from the published tables."""
    master, latest, change_log, brands = map(
        store.read, ["products_master", "latest", "price_changes", "brand_daily"]
    )
    counts = materialize_small_table(store.read("delivery_counts"))
    days = counts.filter("kept")
    chart_dates = get_recent_dates(days, CHART_WINDOW_DATES)
    first_day = chart_dates[0]
    last_day = chart_dates[-1]

    def build_meta() -> DataFrame:
        absent = absent_platforms(counts)
        metadata = {
            "generated_at": lit(datetime.now().isoformat(timespec="seconds")),
            "today": lit(as_of),
            "currency": lit(CURRENCY),
            "dates": days.agg(sort_array(collect_set("date"))).scalar(),
            **{name: absent.select(name).scalar() for name in absent.columns},
        }
        return quality.freshness(days, as_of).withColumns(metadata)

    def build_kpis() -> DataFrame:
        by_platform = rollups.platform_kpis(latest).agg(
            sort_array(collect_list(struct("*")))
        )
        return rollups.market_kpis(latest).withColumn(
            "by_platform", by_platform.scalar()
        )

    def build_leaderboard(name: str) -> DataFrame:
        return serving.leaderboard(
            store.read(_LEADERBOARD_TABLES[name]), name, last_day
        )

    return {
        "meta": build_meta,
        "kpis": build_kpis,
        "changeCounts": lambda: changes.change_counts(change_log).orderBy("status"),
        "variantSwitched": lambda: serving.variant_switches(master, first_day),
        "hist": lambda: serving.price_histogram(latest).orderBy("bin"),
        "daily": lambda: store.read("market_daily").orderBy(*SNAPSHOT_KEY),
        "skus": lambda: serving.listing_cards(latest),
        "series": lambda: serving.price_series(master, first_day),
        "changes": lambda: changes.change_feed(change_log).orderBy("rank"),
        **{
            name: lambda name=name: build_leaderboard(name).orderBy("rank")
            for name in _LEADERBOARD_TABLES
        },
        "brandTrend": lambda: serving.top_brand_trend(brands, last_day).orderBy(
            "latest_rank", "date"
        ),
        "quality": lambda: store.read("data_quality").orderBy(
            desc("flagged"), "metric"
        ),
    }


def write_report(draft: Draft, as_of: date) -> None:
    """Add the `report` folder to a draft that contains the published tables."""
    folder = draft.new_folder("report")
    sections = _section_builders(draft, as_of)

    def render_section(name: str) -> list[text_files.Piece]:
        entries = sections[name]()
        entry_json = to_json(struct(*entries.columns), _JSON_OPTIONS)
        if name in _PER_LISTING:
            entries.select(entry_json).write.text(f"{folder}/{name}")
            return [(f',"{name}": {json.dumps({"folder": name})}\n', None, 0)]
        # Prefix every entry with a comma; the first comma is skipped during assembly.
        parts = text_files.write_parts(entries.select(concat(lit(","), entry_json)))
        opening, closing = ("", "") if name in _SINGLE_ENTRY else "[]"
        return [(f',"{name}": {opening}', parts, 1), (closing, None, 0)]

    *rendered_sections, total_changes = run_concurrently(
        draft.spark,
        *[partial(render_section, name) for name in sections],
        draft.read("price_changes").count,
    )
    counts_json = json.dumps(
        dict(zip(_NUMBERS, (total_changes, min(total_changes, changes.FEED_LENGTH))))
    )
    pieces = [
        (counts_json.removesuffix("}"), None, 0),
        *chain.from_iterable(rendered_sections),
        ("}\n", None, 0),
    ]
    text_files.assemble_named(draft.spark, {"report.json": pieces}, folder)


def read_report(store: Store) -> dict:
    """Read and parse the published `report.json`, as a dashboard would."""
    return json.loads(
        store.files.read_text(f"{store.locations('report')[0]}/report.json")
    )


def read_report_fields(store: Store, schema: str) -> DataFrame:
    """Read the fields in `schema` from the published `report.json` as a single-row DataFrame."""
    path = f"{store.locations('report')[0]}/report.json"
    return store.spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def section_sizes(store: Store) -> DataFrame:
    """Count the `entries` in each `section` of the published report. Numeric sections return their own value."""
    specs = {
        **dict.fromkeys(_SINGLE_ENTRY, ("string", "{} IS NOT NULL")),
        **dict.fromkeys(_ARRAYS, ("array<string>", "size({})")),
        **dict.fromkeys(_NUMBERS, ("bigint", "{}")),
    }
    fields = read_report_fields(
        store,
        ", ".join(f"{name} {data_type}" for name, (data_type, _) in specs.items()),
    )
    stack_args = ", ".join(
        f"'{name}', bigint({size_expr.format(name)})"
        for name, (_, size_expr) in specs.items()
    )
    line_counts = [
        store.spark.read.text(f"{store.locations('report')[0]}/{name}").select(
            lit(name), count("*")
        )
        for name in _PER_LISTING
    ]
    return reduce(
        DataFrame.union,
        line_counts,
        fields.selectExpr(f"stack({len(specs)}, {stack_args}) AS (section, entries)"),
    )
