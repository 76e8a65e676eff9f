"""Helpers for comparing a DataFrame with another DataFrame or with a DuckDB query result."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Columns that involve logarithms or an unrounded sum or mean need a floating-point tolerance. Others must be equal.
UNROUNDED_COLUMNS = {
    "link",
    "price_index",
    "elasticity",
    "median_discount_pct",
    "rival_median",
    "price_ratio",
    "price_sum",
}
UNROUNDED_COLUMNS |= {"units", "population", "population_se", "survival", "arrivals"}


def run_sql(statement: str, data_dir: Path | str):
    """Run `statement` in DuckDB with the tables in `data_dir` registered as views, and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    """Replace NaN with a sentinel that compares equal to itself, and normalize -0.0 to 0.0."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def _get_unrounded_columns(row: dict) -> set[str]:
    """Return a row's unrounded columns. `avg_discount_pct` is unrounded only in campaign phase rows."""
    return (
        UNROUNDED_COLUMNS | {"avg_discount_pct" if "phase" in row else "returned_share"}
    ) & row.keys()


def _ordered(rows: list[dict]) -> list[dict]:
    rows = [
        {name: _normalize_value(value) for name, value in sorted(row.items())}
        for row in rows
    ]
    unrounded_columns = _get_unrounded_columns(rows[0]) if rows else set()
    return sorted(
        rows,
        key=lambda row: repr(
            [value for name, value in row.items() if name not in unrounded_columns]
        ),
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_ordered(actual), _ordered(expected)):
        for name in _get_unrounded_columns(actual_row):
            if None not in (actual_row[name], expected_row[name]) and math.isclose(
                actual_row[name], expected_row[name], abs_tol=1e-9
            ):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: Path | str) -> None:
    expected = run_sql(statement, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(collect_rows(actual), expected.to_pylist())
