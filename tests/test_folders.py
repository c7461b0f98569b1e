"""Test that the Arrow and Hadoop clients list, read and write real folders identically."""

import os
from datetime import datetime

import pytest
from pyarrow import fs

from ledgerloom.sources import arrow_folder, hadoop_folder
from ledgerloom.sources.files import FileTree
from ledgerloom.sources.folders import (
    FILE_NOT_FOUND_MESSAGE,
    MAX_FILE_BYTES,
    FILE_TOO_LARGE_MESSAGE,
)
from tests.support import assert_rows, make_file_table, make_df, write_files

NAMES = [
    "plain.xlsx",
    "_under/.dot.xlsx",
    "[2025-08-25 12:30:00] côte 50%+#?.xlsx",
    "a:b/{c}*/d\\e.xlsx",
    "k=v/a/b/c/deep.gz",
    "half._COPYING_",
    "two\nlines",
]
FILES = {name: bytes(range(256)) * n + bytes([n * 42]) for n, name in enumerate(NAMES)}
FILES["empty.xlsx"] = b""


def read_contents(tree: FileTree):
    return tree.read(lambda df: df)


def test_files_with_special_names_round_trip(spark, tmp_path, client):
    root = tmp_path / "new [1] 50%"
    assert (
        FileTree.made_at(spark, str(root)).save(make_file_table(spark, FILES)).isEmpty()
    )
    saved_paths = [path for path in root.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(root)): path.read_bytes() for path in saved_paths
    } == FILES
    assert_rows(
        read_contents(FileTree(spark, root)), [(*file, None) for file in FILES.items()]
    )


def test_viewfs_mount_supports_special_names(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.awkward.link./out", tmp_path.as_uri())
    root = "viewfs://awkward/out/new"
    files = {name: b"PK\0" for name in NAMES}
    assert FileTree.made_at(spark, root).save(make_file_table(spark, files)).isEmpty()
    assert_rows(
        read_contents(FileTree(spark, root)), [(*file, None) for file in files.items()]
    )


def test_save_does_not_overwrite_and_reports_failed_writes(spark, tmp_path, client):
    tree = FileTree(spark, write_files(tmp_path, {"old": b"first"}))
    failures_df = tree.save(
        make_file_table(spark, dict.fromkeys(["old", "new", "x" * 300], b"second"))
    )
    assert_rows(
        failures_df.selectExpr("file_path", "write_error > ''"), [("x" * 300, True)]
    )
    saved_files = {path.name: path.read_bytes() for path in tmp_path.iterdir()}
    assert saved_files == {"old": b"first", "new": b"second"}


@pytest.mark.parametrize(
    "pattern, recursive", [("", True), (r"\.xlsx\z", True), ("", False)]
)
def test_listing_is_complete_with_small_page_and_batch_sizes(
    spark, tmp_path, monkeypatch, client, pattern, recursive
):
    monkeypatch.setattr(arrow_folder, "FOLDERS_PER_VISIT", 2)
    monkeypatch.setattr(hadoop_folder, "PAGE_NAMES", 2)
    monkeypatch.setattr(hadoop_folder, "PATHS_AT_ONCE", 5)
    (tmp_path / "nothing").mkdir()
    tree = FileTree(spark, write_files(tmp_path, FILES), pattern, recursive)
    names = [
        n
        for n in FILES
        if (recursive or "/" not in n) and (not pattern or ".xlsx" in n)
    ]
    assert_rows(tree.listing(), [(name, len(FILES[name])) for name in names])


def test_modification_times_are_utc(spark, tmp_path, client):
    root = write_files(tmp_path, {"file": b"x"})
    os.utime(tmp_path / "file", ns=(0, 1_756_125_000_250_000_000))
    expected = [("file", datetime(2025, 8, 25, 12, 30, 0, 250_000))]
    assert_rows(FileTree(spark, root).changes(), expected)
    assert_rows(FileTree.of_file(spark, tmp_path / "file").changes(), expected)


def test_missing_and_oversized_files_report_distinct_errors(spark, tmp_path, client):
    tree = FileTree(spark, write_files(tmp_path, {"fine": b"x", "huge": b"x"}))
    listing = [("fine", 1), ("lost", 5), ("_lost", 5), ("huge", MAX_FILE_BYTES + 1)]
    assert_rows(
        read_contents(
            tree.only(make_df(spark, listing, "file_path string, size_bytes long"))
        ),
        [("fine", b"x", None), ("huge", None, FILE_TOO_LARGE_MESSAGE)]
        + [
            ("lost", None, FILE_NOT_FOUND_MESSAGE),
            ("_lost", None, FILE_NOT_FOUND_MESSAGE),
        ],
    )


def test_read_heads_returns_leading_bytes_of_files_with_special_names(
    spark, tmp_path, client
):
    tree = FileTree(spark, write_files(tmp_path, FILES))
    missing_df = make_df(spark, [("lost", 5)], "file_path string, size_bytes long")
    heads_df = tree.only(tree.listing().union(missing_df)).read_heads(
        300, lambda df: df
    )
    expected = [(name, len(data), data[:300]) for name, data in FILES.items()]
    assert_rows(heads_df, [*expected, ("lost", 5, None)])


def test_read_tolerates_broken_symlinks_and_non_utf8_names(spark, tmp_path):
    (tmp_path / "loop").symlink_to("loop")
    (tmp_path / "dangling").symlink_to("nowhere")
    root = write_files(tmp_path, {"fine": b"x", os.fsdecode(b"\xe0/\xe9"): b"x"})
    result_df = read_contents(FileTree(spark, root)).selectExpr(
        "file_path", "read_error IS NULL"
    )
    assert_rows(
        result_df,
        [("fine", True), ("loop", False), ("dangling", False), (r"\xe0/\xe9", True)],
    )


def test_task_reports_unlistable_folder(tmp_path):
    client = arrow_folder._StorageClient(tmp_path.as_uri())
    assert list(arrow_folder._walk_folder(True, client, "gone/")) == [
        ("gone/", None, None, False)
    ]


def test_task_supports_non_local_storage(tmp_path):
    """Simulate an object store with a SubTreeFileSystem over the local disk."""
    client = arrow_folder._StorageClient(
        write_files(tmp_path, {"bucket/sub/old": b"x"})
    )
    client.store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    client.root, client.is_local = "bucket/", False
    assert not list(arrow_folder._write_if_absent("drafts", client, "12:30.gz", b"abc"))
    sizes_by_path = {
        path: size for path, size, _, _ in arrow_folder._walk_folder(True, client, "")
    }
    assert sizes_by_path == {"sub/old": 1, "12:30.gz": 3}
    assert list(arrow_folder._read_file(client, "12:30.gz", 3)) == [
        ("12:30.gz", b"abc", None)
    ]
    assert client.read_head("12:30.gz", 2) == b"ab"


@pytest.mark.parametrize("is_same_place", [True, False])
def test_detects_whether_remote_folder_is_visible_to_tasks(
    spark, tmp_path, is_same_place
):
    root = write_files(tmp_path / "here", {"file": b"x"})
    task_root = tmp_path / "here" if is_same_place else tmp_path
    folder = arrow_folder.ArrowFolder(spark, root + "/", task_root.as_uri())
    assert folder._is_seen_by_tasks() == is_same_place


def test_file_contents_are_not_broadcast_based_on_listing_size(spark, tmp_path):
    files_df = read_contents(FileTree(spark, write_files(tmp_path, {"file": b"x"})))
    joined_df = files_df.join(
        spark.range(10**9).selectExpr("string(id) AS file_path"), "file_path"
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
