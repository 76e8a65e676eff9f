"""Builders for small test inputs. All listings, shops and pages are synthetic."""

import itertools
import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftide.sources.tables import SCHEMAS

_sequence_counter = itertools.count(1)


def day(day_number: int) -> date:
    """Return the date for `day_number`, where day 1 is 1 March 2025."""
    return date(2025, 2, 28) + timedelta(days=day_number)


def at(day_number: int, hour: int = 8, minute: int = 0) -> datetime:
    return datetime.combine(day(day_number), time(hour, minute))


def make_listing(
    day_number: int, item: object, price: float | None = 100.0, hour: int = 8, **fields
) -> dict:
    """Build a raw snapshot row for `day_number`. Each call gets a higher `src_seq`, so it counts as ingested later."""
    return {
        "src_seq": next(_sequence_counter),
        "date": day(day_number),
        "platform": "shop",
        "item_id": str(item),
        "sku_id": "small",
        "product_name": f"Tea {item}",
        "brand_name": "Leafy",
        "brand_raw": "Leafy",
        "seller_name": "Corner Store",
        "seller_id": "1",
        "category": "Drinks",
        "subcategory": "Tea",
        "retail_price": 200.0,
        "promo_price": price,
        "discount_pct": 50.0,
        "currency": "THB",
        "review_count": 0,
        "in_stock": True,
        "is_sponsored": False,
        "collected_at": at(day_number, hour),
        "loaded_at": at(day_number, hour, 30),
        **fields,
    }


def target(priority: int, slug: str, query: str = "tea", **fields) -> dict:
    defaults = {
        "platform": "shop",
        "category": "Drinks",
        "subcategory": slug.title(),
        "enabled": "yes",
    }
    return {"priority": priority, "slug": slug, "query": query, **defaults, **fields}


def make_alias_rows(*entries: tuple) -> list[dict]:
    """Build alias rows from (alias, canonical) or (alias, canonical, is_mine) tuples, in argument order."""
    columns = ("alias", "canonical", "is_mine")
    return [
        {"alias_order": order, **dict(zip(columns, entry))}
        for order, entry in enumerate(entries)
    ]


def item(item_id: object, **fields) -> dict:
    return {"itemId": item_id, "name": f"Tea {item_id}", "price": "80", **fields}


def body(*items: object) -> str:
    return json.dumps({"mods": {"listItems": items}}, ensure_ascii=False)


def page(
    day_number: int, slug: str, page_number: int, *items: object, platform: str = "shop"
) -> dict:
    file_name = f"{day(day_number)}-{platform}-{slug}-tea-p{page_number}.json.gz"
    return {"file_name": file_name, "body": body(*items), "landed_at": at(day_number)}


def make_response(
    day_number: int, body_text: str | None, collector: int = 1, **fields
) -> dict:
    request = {
        "platform": "shop",
        "slug": "green",
        "query": "tea",
        "page": 1,
        "attempt": 1,
        "transport": "http",
    }
    response = {"http_status": 200, "body": body_text, "fetched_at": at(day_number)}
    return {
        "response_id": next(_sequence_counter),
        "collector_id": collector,
        "run_date": day(day_number),
        **request,
        **response,
        **fields,
    }


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from `rows`. `schema` is the name of an input table or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Tables that aren't given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Write `rows` to a new Parquet file in a landing folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), folder / f"{next(_sequence_counter)}.parquet"
    )
