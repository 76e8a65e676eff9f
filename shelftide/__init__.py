"""Marketplace price and assortment analytics on Spark.

- `functions`: column expressions for text cleaning, parsing, exact rounding and more.
- `operators`: DataFrame transformations.
- `sources`: table and directory readers, and the table store that jobs publish to.
- `jobs`: batch jobs that write their results to a store.
- `streaming`: Structured Streaming queries that keep stored tables up to date.
- `plans`: predefined queries over a directory of input tables.
"""

__version__ = "0.1.0"
