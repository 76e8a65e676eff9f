import pytest
from pyspark.sql.functions import col

from shelftide.operators import summaries
from shelftide.operators.summaries import Quantile, summarise, summarise_stored
from tests.compare import assert_same_frames


@pytest.mark.parametrize("listed_values", [0, 300, summaries.MAX_LISTED_VALUES])
def test_summarise_stored_matches_summarise_across_thresholds(
    spark, monkeypatch, listed_values
):
    monkeypatch.setattr(summaries, "MAX_LISTED_VALUES", listed_values)
    df = spark.range(2_000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 701, 5)) AS shelf",
        "IF(id % 7 = 0, NULL, double(id * id % 997) / 8) AS price",
        "nullif(string(id % 11), '3') AS brand",
    )
    quantiles = {
        f"p{pct}": Quantile("price", pct / 100) for pct in (0, 2, 25, 50, 75, 100)
    }
    agg_args = ["shelf"], quantiles, {"spent": col("price")}, {"brands": "brand"}
    assert_same_frames(summarise_stored(df, *agg_args), summarise(df, *agg_args))
