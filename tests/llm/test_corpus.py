import pytest

from shelftide.llm.corpus import documents
from tests.llm.corpora import table


@pytest.mark.parametrize(
    ("extra", "counts"),
    [
        ([], []),
        ([(None, "x")], [(1, 0)]),
        ([(None, "x"), (None, None), (1, "a"), (1, "b"), (2, None)], [(2, 3)]),
    ],
)
def test_logs_warning_with_dropped_row_counts(spark, caplog, extra, counts):
    valid_rows = [(1, "b"), (2, "c")]
    valid_df = documents(table(spark, valid_rows + extra, "doc_id long, text string"))
    assert sorted(map(tuple, valid_df.collect())) == valid_rows
    assert [
        record.args
        for record in caplog.records
        if record.name == "shelftide.llm.corpus"
    ] == counts
