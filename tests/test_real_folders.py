"""Test on real folders that every file is processed or reported as failed, without failing a job."""

import pytest

from ledgerloom import Store, load_workbook, run_weekly_report, summarize_folders
from ledgerloom.jobs.extracts import ingest_archive
from ledgerloom.jobs.ledger import export_summary_workbooks
from ledgerloom.jobs.workbooks import load_workbooks, summarize_workbooks
from ledgerloom.sources import arrow_folder, delimited, files, hadoop_folder, workbooks
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.files import start_folder_summaries, start_workbook_intake
from ledgerloom.streaming.runner import await_queries
from tests.spreadsheets import table, make_workbook
from tests.support import (
    HEADER,
    DEFAULT_BILL,
    WEEK,
    assert_rows,
    make_extract,
    extract_name,
    make_file_table,
    make_ledger,
    unreadable,
    write_files,
)

EXTRACT_NAME = extract_name("20250825_060000")
VALID_FOLDERS = {"_north": 1, ".south": 2, "k=v/côte [1] 50%+": 3, "at 12:30 [2]": 4}
FAILED_FOLDERS = {"bad": "unreadable", "bad end": "unreadable"}
FAILED_FOLDERS |= {"wide": "overlong", "open": "unclosed_quote"}
WORKBOOK_BYTES = make_workbook(
    {"S": table(HEADER.split("^"), list(DEFAULT_BILL.values())[:7])}
)
WORKBOOK_PATHS = [
    "_north/a.xlsx",
    "_report.xlsx",
    ".hidden.xlsx",
    "report 12:30.xlsx",
    "a:b/{é}*?\\\n.XLSX",
]


@pytest.fixture
def drop(tmp_path) -> str:
    large_extract = make_extract(**{f"vendor {n}": n for n in range(5000)})
    valid_files = {
        f"{folder}/{EXTRACT_NAME}": make_extract(Acme=amount)
        for folder, amount in VALID_FOLDERS.items()
    }
    corrupt_files = unreadable(
        f"bad/{EXTRACT_NAME}", make_extract(Acme=9)
    ) | unreadable(f"bad end/{EXTRACT_NAME}", large_extract)
    # Synthetic corruption: lines ending in a bare CR parse as one record, and a quote is unclosed.
    corrupt_files[f"wide/{EXTRACT_NAME}"] = large_extract.replace(b"\n", b"\r").replace(
        b"\r", b"\n", 1
    )
    corrupt_files[f"open/{EXTRACT_NAME}"] = large_extract.replace(
        b"^Home", b'^"Home', 1
    )
    return write_files(tmp_path / "drop", valid_files | corrupt_files)


@pytest.fixture
def books(tmp_path) -> str:
    return write_files(
        tmp_path / "in",
        dict.fromkeys(WORKBOOK_PATHS, WORKBOOK_BYTES)
        | unreadable("bad.xlsx", WORKBOOK_BYTES),
    )


@pytest.fixture
def only_hadoop(monkeypatch) -> None:
    monkeypatch.setattr(arrow_folder, "SCHEMES", {})


def make_folders_unlistable(monkeypatch, folder_name: str) -> None:
    original_entries = FileSystem.entries
    monkeypatch.setattr(
        FileSystem,
        "entries",
        lambda self, path: original_entries(
            self, path.replace(f"/{folder_name}/", "/nowhere/")
        ),
    )


@pytest.mark.parametrize("split_above", [delimited.SPLIT_ABOVE_BYTES, 0])
def test_folder_summaries_do_not_depend_on_split_threshold(
    spark, drop, output, monkeypatch, client, split_above
):
    monkeypatch.setattr(delimited, "SPLIT_ABOVE_BYTES", split_above)
    store = summarize_folders(spark, drop, output, WEEK)
    assert_rows(store.read("summaries").select("folder", "bill"), VALID_FOLDERS.items())
    assert_rows(
        store.read("failures"),
        [(name, EXTRACT_NAME, reason) for name, reason in FAILED_FOLDERS.items()],
    )


def test_weekly_report_records_every_folder(spark, drop, books, output):
    runs_df = run_weekly_report(
        spark, drop, f"{books}/report 12:30.xlsx", output, WEEK
    ).read("runs")
    assert_rows(
        runs_df.select("folder", "status", "bill", "workbook_status"),
        [(name, "sound", amount, "ok") for name, amount in VALID_FOLDERS.items()]
        + [(name, reason, None, "ok") for name, reason in FAILED_FOLDERS.items()],
    )


def test_unlistable_folder_is_reported_as_failure(
    spark, tmp_path, output, monkeypatch, only_hadoop
):
    make_folders_unlistable(monkeypatch, "shut")
    root = write_files(
        tmp_path / "in",
        {f"{name}/{EXTRACT_NAME}": make_extract(A=1) for name in ("a", "shut")},
    )
    store = summarize_folders(spark, root, output, WEEK)
    assert_rows(store.read("failures"), [("shut", None, "unreadable")])
    quarantine_df = ingest_archive(spark, root, output).read("quarantine")
    assert_rows(quarantine_df.select("file_path", "reason"), [("shut/", "unreadable")])


def test_ingest_archive_retries_unreadable_file(spark, drop, tmp_path, output):
    store = ingest_archive(spark, drop, output)
    assert_rows(
        store.read("archive").select("folder", "amount_value"), VALID_FOLDERS.items()
    )
    assert_rows(store.read("quarantine").select("reason"), zip(FAILED_FOLDERS.values()))
    ingest_archive(
        spark,
        write_files(tmp_path / "again", {f"bad/{EXTRACT_NAME}": make_extract(Acme=9)}),
        output,
    )
    archive_df = store.read("archive").select("folder", "amount_value")
    assert_rows(archive_df, [*VALID_FOLDERS.items(), ("bad", 9)])
    still_failed = [
        (f"{name}/{EXTRACT_NAME}",) for name in FAILED_FOLDERS if name != "bad"
    ]
    assert_rows(store.read("quarantine").select("file_path"), still_failed)


def test_folder_stream_lists_files_once_for_all_batches(
    spark, drop, output, monkeypatch
):
    walk_calls = []
    original_walk = arrow_folder.ArrowFolder.walk
    monkeypatch.setattr("ledgerloom.streaming.files.FILES_PER_READ", 5)
    monkeypatch.setattr(
        arrow_folder.ArrowFolder,
        "walk",
        lambda *args: walk_calls.append(args) or original_walk(*args),
    )
    await_queries(start_folder_summaries(spark, drop, output, WEEK))
    assert len(walk_calls) == 1
    store = Store(spark, output)
    assert_rows(
        store.read("folders").dropna().select("folder", "bill"), VALID_FOLDERS.items()
    )
    assert_rows(store.read("quarantine").select("reason"), zip(FAILED_FOLDERS.values()))


def test_folder_stream_retries_extracts_after_transient_failures(
    spark, tmp_path, output, monkeypatch, only_hadoop
):
    valid_files = {
        f"{name}/{EXTRACT_NAME}": make_extract(A=7)
        for name in ("locked", "half", "shut", "fine")
    }
    initial_files = (
        valid_files
        | unreadable(f"locked/{EXTRACT_NAME}", make_extract(A=7))
        | {f"half/{EXTRACT_NAME}": b"Date^Am"}
    )
    with monkeypatch.context() as patch:
        make_folders_unlistable(patch, "shut")
        await_queries(
            start_folder_summaries(
                spark, write_files(tmp_path / "first", initial_files), output, WEEK
            )
        )
    store = Store(spark, output)
    assert store.read("quarantine").count() == 3

    retry_root = write_files(
        tmp_path / "later", valid_files | {f"fine/{EXTRACT_NAME}": make_extract(A=1234)}
    )
    await_queries(start_folder_summaries(spark, retry_root, output, WEEK))
    folders_df = store.read("folders").select("is_behind", "rejected_files", "bill")
    assert_rows(folders_df, [(False, 0, 7)] * 4)
    assert store.read("quarantine").isEmpty()
    folders_before_rerun = store.live_folders()
    await_queries(start_folder_summaries(spark, retry_root, output, WEEK))
    assert store.live_folders() == folders_before_rerun


def test_workbook_stream_reads_file_once_unlocked(spark, tmp_path, output):
    input_files = {
        "open.xlsx": WORKBOOK_BYTES,
        "fine.xlsx": WORKBOOK_BYTES,
        "text.xlsx": b"text",
    }
    for n, run_files in enumerate(
        [input_files | unreadable("open.xlsx", WORKBOOK_BYTES), input_files]
    ):
        await_queries(
            start_workbook_intake(
                spark, write_files(tmp_path / str(n), run_files), output
            )
        )
    store = Store(spark, output)
    statuses = [("open.xlsx", "ok"), ("fine.xlsx", "ok"), ("text.xlsx", "not_zip")]
    assert_rows(store.read("intake_log").select("file_path", "status"), statuses)
    assert_rows(store.read("quarantine").select("file_path"), [("text.xlsx",)])
    assert store.read("cells").count() == 28


def test_thousands_of_folders_are_read_in_bounded_batches(
    spark, tmp_path, output, monkeypatch, client
):
    monkeypatch.setattr(files, "FILES_PER_READ", 120)
    monkeypatch.setattr(hadoop_folder, "PATHS_AT_ONCE", 900)
    input_files = {
        f"{n % 7}/{n}/{'notes.txt' if n % 10 else EXTRACT_NAME}": make_extract(A=n + 1)
        for n in range(2000)
    }
    store = summarize_folders(
        spark, write_files(tmp_path / "drop", input_files), output, WEEK
    )
    assert_rows(
        store.read("summaries").select("bill"), [(n + 1,) for n in range(0, 2000, 10)]
    )
    assert store.read("failures").count() == 1800


def test_files_are_listed_and_opened_only_on_executors(
    spark, tmp_path, output, monkeypatch
):
    for method in ("entries", "_opened"):
        monkeypatch.setattr(FileSystem, method, None)
    input_files = {
        f"_{n}/.côte [1] 50%+/{EXTRACT_NAME}": make_extract(A=n) for n in range(1, 41)
    }
    root = write_files(
        tmp_path / "drop",
        input_files | unreadable(f"bad/{EXTRACT_NAME}", make_extract(A=9)),
    )
    store = summarize_folders(spark, root, output, WEEK)
    assert_rows(store.read("summaries").select("bill"), zip(range(1, 41)))
    assert_rows(store.read("failures"), [("bad", EXTRACT_NAME, "unreadable")])


def test_long_headers_are_not_truncated(spark, tmp_path):
    headers_by_path = {f"{n}.csv": ["x" * 500 * n + "é", "last"] for n in range(40)}
    input_files = {
        path: "^".join(header).encode() + b"\n1^2"
        for path, header in headers_by_path.items()
    }
    root = write_files(tmp_path, input_files)
    records_df = delimited.read_records(files.FileTree(spark, root), {"last": "last"})
    assert (
        dict(records_df.where("NOT is_record").select("file_path", "header").collect())
        == headers_by_path
    )
    assert_rows(records_df.where("is_record").select("last"), [("2",)] * 40)


def test_file_table_is_archived_in_batches(spark, output):
    files_df = make_file_table(
        spark, {f"{n}/{EXTRACT_NAME}": make_extract(Acme=n) for n in range(1, 4)}
    )
    archive_df = ingest_archive(spark, files_df, output, files_per_commit=2).read(
        "archive"
    )
    assert_rows(
        archive_df.select("folder", "amount_value"), [("1", 1), ("2", 2), ("3", 3)]
    )


def test_every_listed_workbook_has_one_status(spark, books, client):
    decoded_df = workbooks.decode_workbooks(
        files.FileTree(spark, books, workbooks.WORKBOOK_PATTERN)
    )
    statuses_df = workbooks.get_file_statuses(decoded_df).selectExpr(
        "file_path", "status", "detail IS NULL"
    )
    assert_rows(
        statuses_df,
        [
            ("bad.xlsx", "locked", False),
            *((name, "ok", True) for name in WORKBOOK_PATHS),
        ],
    )
    assert_rows(
        workbooks.get_sheets(decoded_df),
        [(name, 1, "S", True, True) for name in WORKBOOK_PATHS],
    )
    cell_counts_df = (
        workbooks.get_cells(decoded_df, data_only=False).groupBy("file_path").count()
    )
    assert_rows(cell_counts_df, [(name, 14) for name in WORKBOOK_PATHS])


def test_load_and_summarize_workbooks(spark, books, output):
    store = load_workbooks(spark, books, output)
    assert_rows(store.read("cells").select("file_path").distinct(), zip(WORKBOOK_PATHS))
    assert_rows(
        store.read("bad_workbooks").select("file_path", "status"),
        [("bad.xlsx", "locked")],
    )
    store = summarize_workbooks(spark, books, output)
    assert_rows(
        store.read("totals").select("file_path", "bill"),
        [(name, 100) for name in WORKBOOK_PATHS],
    )
    assert_rows(store.read("skipped"), [("bad.xlsx", "locked", None)])


def test_workbook_stream_logs_status_of_every_file(spark, books, output):
    await_queries(start_workbook_intake(spark, books, output))
    intake_log_df = (
        Store(spark, output).read("intake_log").select("file_path", "status")
    )
    assert_rows(
        intake_log_df,
        [("bad.xlsx", "locked"), *((name, "ok") for name in WORKBOOK_PATHS)],
    )


def test_load_workbook_handles_special_characters_in_filename(spark, books, client):
    for name in ("_report.xlsx", "report 12:30.xlsx"):
        assert load_workbook(spark, f"{books}/{name}")[1].count() == 14
    with pytest.raises(PermissionError):
        load_workbook(spark, f"{books}/bad.xlsx")


def test_workbooks_export_to_any_configured_hadoop_filesystem(spark, tables, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./out", tmp_path.as_uri())
    fiscal_years_df = read_table(spark, tables, "fiscal_years")
    store = export_summary_workbooks(
        make_ledger(spark, {}), fiscal_years_df, "viewfs://remote/out/export"
    )
    _, cells_df = load_workbook(spark, f"{store.folder('workbooks')}/FY2025_W29.xlsx")
    assert cells_df.where("cell_text = 'Acme'").count() == 1
