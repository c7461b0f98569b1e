import pytest

from ledgerloom import Store
from ledgerloom.sources import store as store_module
from tests.support import SimulatedCrash, assert_rows, make_df, write_files


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def test_failed_commit_leaves_tables_unchanged(spark, output):
    store = Store(spark, output)
    with store.commit() as run:
        run.append("log", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(SimulatedCrash), store.commit() as run:
        run.append("log", make_key_value_df(spark, ("b", 2)))
        run.replace("other", make_key_value_df(spark, ("b", 2)))
        assert run.read("log").count() == 2
        raise SimulatedCrash
    with store.commit() as run:
        run.append("log", make_key_value_df(spark, ("c", 3)))
    assert_rows(Store(spark, output).read("log"), [("a", 1), ("c", 3)])
    assert not store.has("other")


def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    store = Store(spark, output)
    changes = [
        ([("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)], []),
        ([("a", 6)], [("b", 0), ("c", 0)]),
        ([("c", 7), ("d", 8)], []),
    ]
    for upserts, deletes in changes:
        with store.commit() as run:
            run.upsert(
                "table",
                make_key_value_df(spark, *upserts),
                ["key"],
                make_key_value_df(spark, *deletes),
                ["key"],
            )
    assert_rows(store.read("table"), [("a", 6), ("c", 7), ("d", 8)])
    assert len(store.live_folders()) == 2


def test_compaction_bounds_live_folders_and_preserves_deletes(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    store, expected = Store(spark, output), {}
    for n in range(9):
        key, deleted_key = "abcdeefga"[n], "zzzzazzbz"[n]
        with store.commit() as run:
            run.append("log", make_key_value_df(spark, (key, n)))
            run.upsert(
                "table",
                make_key_value_df(spark, (key, n)),
                ["key"],
                make_key_value_df(spark, (deleted_key, 0)),
            )
        expected.pop(deleted_key, None)
        expected[key] = n
        assert_rows(store.read("table"), expected.items())
        assert len(store.live_folders()) == 2 * (n.bit_count() + 1)
    assert_rows(store.read("log"), zip("abcdeefga", range(9)))


def test_empty_table_preserves_schema(spark, output):
    with Store(spark, output).commit() as run:
        run.replace("table", make_key_value_df(spark), partition_by=["key"])
    table_df = Store(spark, output).read("table")
    assert (
        table_df.dtypes == [("key", "string"), ("value", "int")] and table_df.isEmpty()
    )


def test_second_concurrent_commit_fails(spark, output):
    with pytest.raises(FileExistsError), Store(spark, output).commit():
        with Store(spark, output).commit(batch_id=4):
            pass
    assert Store(spark, output).has_batch(4) and not Store(spark, output).has_batch(5)


def test_run_number_continues_from_latest_commit(spark, output):
    for batch_id in range(11):
        with Store(spark, output).commit(batch_id) as run:
            assert run.number == batch_id + 1


def test_replace_preserves_unmanaged_files(spark, tmp_path):
    write_files(tmp_path, {"table/mine.txt": b"mine"})
    for value in (1, 2):
        with Store(spark, tmp_path).commit() as run:
            run.replace("table", make_key_value_df(spark, ("a", value)))
    assert_rows(Store(spark, tmp_path).read("table"), [("a", 2)])
    assert (tmp_path / "table/mine.txt").read_bytes() == b"mine"
