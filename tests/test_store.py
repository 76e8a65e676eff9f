import pytest

from shelftide.sources.store import Store
from tests.builders import make_df


def table(spark, *rows):
    records = [
        {"shelf": shelf, "item": item, "price": price} for shelf, item, price in rows
    ]
    return make_df(spark, "shelf string, item int, price int", records)


def stored(store, name="prices"):
    return sorted(map(tuple, Store(store.spark, store.root).read(name).collect()))


def test_uncommitted_writes_are_invisible_to_other_readers(spark, store):
    with store.commit() as txn:
        txn.write("prices", table(spark, ("a", 1, 10)))
        assert txn.read("prices").count() == 1
        assert "prices" not in Store(spark, store.root)
    assert stored(store) == [("a", 1, 10)]


def test_failed_transaction_rolls_back_all_tables(spark, store):
    with store.commit() as txn:
        txn.write("prices", table(spark, ("a", 1, 10)))
    with pytest.raises(ZeroDivisionError), store.commit() as txn:
        txn.write("prices", table(spark, ("a", 1, 99)))
        txn.write("more", table(spark, ("a", 1, 99)))
        raise ZeroDivisionError
    assert stored(store) == [("a", 1, 10)]
    assert list(store) == ["prices"]


def test_reads_have_snapshot_isolation(spark, store):
    with store.commit() as txn:
        txn.write("prices", table(spark, ("a", 1, 10)), ["shelf"])
    snapshot_df = store.read("prices")
    with store.commit() as txn:
        txn.write("prices", table(spark, ("b", 2, 20)), ["shelf"])
    assert [row.price for row in snapshot_df.collect()] == [10]
    assert stored(store) == [("b", 2, 20)]


def test_partition_values_round_trip_and_can_be_dropped(spark, store):
    shelves = [
        "",
        " ",
        "007",
        "a/b",
        "x=1%20",
        "[*]{a,b}?",
        "ชา",
        "Tea",
        "tea",
        "_hidden",
    ]
    with store.commit() as txn:
        txn.write(
            "prices", table(spark, *[(shelf, 1, 10) for shelf in shelves]), ["shelf"]
        )
    assert stored(store) == sorted((shelf, 1, 10) for shelf in shelves)
    with store.commit() as txn:
        txn.replace_partitions(
            "prices",
            table(spark, ("tea", 2, 20)),
            ["shelf"],
            [(shelf,) for shelf in shelves[:7]],
        )
    assert stored(store) == [("Tea", 1, 10), ("_hidden", 1, 10), ("tea", 2, 20)]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    with store.commit() as txn:
        txn.upsert(
            "prices",
            table(spark, ("a", 1, 10), ("a", 2, 10), ("b", 3, 10)),
            ["shelf", "item"],
            ["shelf"],
        )
    replaced_paths, unchanged_paths = (
        store.locations("prices", [(shelf,)]) for shelf in "ab"
    )
    with store.commit() as txn:
        txn.upsert(
            "prices",
            table(spark, ("a", 2, 20), ("c", 4, 20)),
            ["shelf", "item"],
            ["shelf"],
        )
    assert stored(store) == [("a", 1, 10), ("a", 2, 20), ("b", 3, 10), ("c", 4, 20)]
    assert store.locations("prices", [("b",)]) == unchanged_paths
    assert store.superseded() == replaced_paths


@pytest.mark.parametrize("partition_by", [[], ["shelf"]])
def test_appended_rows_persist_until_partition_overwrite(spark, store, partition_by):
    for rows in ([("a", 1, 10)], [], [("a", 1, 20)]):
        with store.commit() as txn:
            txn.append("prices", table(spark, *rows), partition_by)
    assert stored(store) == [("a", 1, 10), ("a", 1, 20)]
    with store.commit() as txn:
        txn.replace_partitions("prices", table(spark, ("a", 2, 30)), partition_by)
    assert stored(store) == [("a", 2, 30)]


def test_empty_transaction_creates_no_commit(spark, store):
    with store.commit():
        pass
    assert Store(spark, store.root).commits == 0


@pytest.mark.parametrize("partition_by", [[], ["shelf"]])
def test_empty_table_preserves_schema(spark, store, partition_by):
    with store.commit() as txn:
        txn.write("prices", table(spark), partition_by)
    assert store.read("prices").dtypes == table(spark).dtypes
    assert stored(store) == []


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as outer_txn:
        outer_txn.write("prices", table(spark, ("a", 1, 10)))
        with store.commit() as inner_txn:
            inner_txn.write("prices", table(spark, ("a", 1, 20)))
    assert stored(store) == [("a", 1, 20)]
