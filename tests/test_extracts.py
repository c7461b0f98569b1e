import csv
import io
from datetime import date
from random import Random

import pytest

from ledgerloom import Store, load_latest_extract, scan_extract, summarize_folders
from ledgerloom.jobs.extracts import ingest_archive, aggregate_extracts
from ledgerloom.sources import delimited, extracts
from ledgerloom.sources.files import FileTable, FileTree, as_file_source
from tests.support import (
    HEADER,
    WEEK,
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    make_extract,
    extract_name,
    make_file_table,
    read_file_table,
    crash_at_commit,
    write_files,
)

OLD, NEW, NEWER = map(
    extract_name, ("20250818_235959", "20250825_055959", "20250825_060000")
)
INVALID_TIMESTAMP_NAME = extract_name("20251340_000000")


def test_latest_extract_is_selected_by_file_name_only(spark, tmp_path):
    future_name = extract_name("20260101_000000")
    ignored = [
        NEW,
        f"old_{future_name}",
        f"{future_name}.bak",
        future_name[:-3] + "CSV",
        f"sub/{future_name}",
        OLD,
    ]
    files = {NEWER: make_extract(Chosen=1)} | dict.fromkeys(
        ignored, make_extract(Wrong=1)
    )
    df, path = load_latest_extract(
        spark, write_files(tmp_path / "côte [1] 50%+", files)
    )
    assert path.endswith(f"côte [1] 50%+/{NEWER}")
    assert df.columns == HEADER.split("^")
    assert_rows(df.select("Name"), [("Chosen",)])


@pytest.mark.parametrize(
    ("files", "error"),
    [
        ({}, FileNotFoundError),
        ({"notes.txt": b"x", f"sub/{NEW}": make_extract(A=1)}, FileNotFoundError),
        (
            {NEW: make_extract(A=1), INVALID_TIMESTAMP_NAME: make_extract(A=1)},
            extracts.InvalidTimestampError,
        ),
        ({OLD: make_extract(A=1), NEW: b""}, extracts.UnreadableExtractError),
        (
            {OLD: make_extract(A=1), NEW: make_extract(A=1) + b"^x"},
            extracts.UnreadableExtractError,
        ),
    ],
)
def test_load_latest_extract_raises_specific_errors(spark, tmp_path, files, error):
    with pytest.raises(error):
        load_latest_extract(spark, write_files(tmp_path, files))


def test_arbitrary_columns_load_as_strings(spark, tmp_path):
    write_files(tmp_path, {"_any.txt": b'a.b^^a.b^"x^y"\n 007 ^"NA"^"q""\\"\n'})
    df = scan_extract(spark, tmp_path / "_any.txt")
    assert df.columns == ["a.b", "Unnamed: 1", "a.b.1", "x^y"]
    assert_rows(df, [(" 007 ", None, 'q"\\', None)])


def random_delimited_text(
    rng: Random,
    quoted_tokens=('""', "\n", "\r\n", "\r", "^", "a"),
    breaks=("\n", "\r\n", "\n\n\n"),
) -> str:
    """Generate random records with embedded line breaks, carets and quotes, including stray quotes."""

    def random_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(["", "plain", '12" duct', "é😀", " "])
        tokens = rng.choices(quoted_tokens, k=rng.randrange(9))
        return (
            '"'
            + "".join(tokens)
            + '"'
            + rng.choice(["", "", "", " Inc", ' a"', 'b""c'])
        )

    header = rng.choice(["a^b^c", '"c"^"two\nlines"^a', "b", '""a^"b"'])
    records = [
        "^".join(random_field() for _ in range(rng.randint(1, 4))) for _ in range(40)
    ]
    records.insert(rng.randrange(40), header)
    line_endings = rng.choices(breaks, k=len(records))
    prefix = rng.choice(["", "\ufeff", "\n\n\n\n\n"])
    return (
        prefix
        + header
        + "".join(ending + record for ending, record in zip(line_endings, records))
    )


def reference_parse(text: str, line_ending: str) -> tuple[list[list[str]], int | None]:
    """Return the complete records parsed by csv.reader and the line number of any unclosed quote."""
    stream = io.StringIO(text.removeprefix("\ufeff") + line_ending + "end", newline="")
    *records, last = csv.reader(stream, delimiter="^")
    quote_line = (
        None
        if last == ["end"]
        else text.count(line_ending) - last[-1].count(line_ending) + 2
    )
    return [record for record in records if record], quote_line


@pytest.mark.parametrize("way", ["table", "folder", "split folder", "huge files"])
def test_records_match_python_csv_reader(
    spark, tmp_path, configure, monkeypatch, request, way
):
    rng = Random(7)
    texts = {f"f{n}": random_delimited_text(rng) for n in range(12)} | {
        "blank": "\n\r\n\n\n\n"
    }
    texts |= {
        f"flat{n}": random_delimited_text(rng, ['""', "^", "a"]) for n in range(12)
    }
    texts |= {
        f"open{n}": random_delimited_text(rng) + '\n"x\n"^"y\n""\nz' for n in range(3)
    }
    texts |= {f"noise{n}": "".join(rng.choices('ab""^\n', k=n)) for n in range(60)}
    texts["last CR"] = 'a^b\r\n"1\r"\n1^"2\r"\r\n1^"2\r"'
    texts |= {"cut CRLF": "a\r\n1\r", "open header": '"a\nb'}
    texts["wide"] = "a^b\n" + "x^" * 21_000
    cr_breaks = ("\r", "\r\r\n", "\r\r\r")
    texts |= {
        f"CR {n}": random_delimited_text(rng, breaks=cr_breaks) for n in range(12)
    }
    texts["CR open"] = (
        random_delimited_text(rng, breaks=cr_breaks) + '\r"x\r"^"y\r""\nz'
    )
    texts["CR mixed"] = 'a^"b\r"\r1^2\r\n3^4\n\r"5\n"\n'
    files = {name: text.encode() for name, text in texts.items()}
    if way in ("split folder", "huge files"):
        configure("spark.sql.files.maxPartitionBytes", "700")
        configure("spark.sql.files.openCostInBytes", "1")
        monkeypatch.setattr(delimited, "SPLIT_ABOVE_BYTES", 0)
    if way == "huge files":
        request.getfixturevalue("as_if_large")
    source = (
        make_file_table(spark, files)
        if way == "table"
        else write_files(tmp_path, files)
    )
    records_df = delimited.read_records(
        as_file_source(spark, source), {name: name for name in "abc"}
    )

    expected_states, expected_records = [], []
    for name, text in texts.items():
        records, quote_line = reference_parse(
            text, "\r" if name.startswith("CR") else "\n"
        )
        header, *rows = records or [[]]
        overlong_count = sum(any(row[len(header) :]) for row in rows)
        expected_states.append((name, header, len(rows), overlong_count, quote_line))
        indices = [
            header.index(column) if column in header else None for column in "abc"
        ]
        expected_records += [
            (name, *(dict(enumerate(row)).get(n) or None for n in indices))
            for row in rows
        ]
    state_columns = [
        "file_path",
        "header",
        "record_count",
        "overlong_records",
        "quote_line",
    ]
    assert_rows(
        records_df.where("is_record").select("file_path", *"abc"), expected_records
    )
    assert_rows(
        extracts.compute_file_states(extracts.count_records(records_df)).select(
            state_columns
        ),
        expected_states,
    )


@pytest.mark.parametrize("split_above", [delimited.SPLIT_ABOVE_BYTES, 0])
def test_malformed_quotes_do_not_split_vendors_or_drop_amounts(
    spark, tmp_path, output, monkeypatch, split_above
):
    monkeypatch.setattr(delimited, "SPLIT_ABOVE_BYTES", split_above)
    bills = (
        f"{HEADER}^Memo"
        + "\n1/2/2025^5.00^21110^Bill^Acme Inc^Merch^Home Services^rush" * 100
    )
    # Synthetic quoting errors.
    files = {
        f"open/{NEW}": bills.replace("rush", '"rush', 1).encode(),
        f"closed/{INVALID_TIMESTAMP_NAME}": bills.replace(
            "Acme Inc", '"Acme" Inc', 40
        ).encode(),
    }
    root = write_files(tmp_path / "drop", files)
    store = aggregate_extracts(spark, root, output)
    assert_rows(
        store.read("totals"),
        [(f"closed/{INVALID_TIMESTAMP_NAME}", "Acme Inc", 0, 0, 500, 0)],
    )
    assert_rows(store.read("rejected"), [(f"open/{NEW}", "unclosed_quote", 2)])
    with pytest.raises(extracts.UnreadableExtractError, match=f"open/{NEW} .* line 2 "):
        load_latest_extract(spark, f"{root}/open")
    assert extracts.load_latest_extracts(
        FileTable(make_file_table(spark, files))
    ).isEmpty()


@pytest.mark.parametrize("split_above", [delimited.SPLIT_ABOVE_BYTES, 0])
def test_oversized_record_rejects_only_its_own_file(
    spark, tmp_path, monkeypatch, split_above
):
    monkeypatch.setattr(delimited, "SPLIT_ABOVE_BYTES", split_above)
    monkeypatch.setattr(delimited, "MAX_RECORD_BYTES", 100)
    monkeypatch.setattr(delimited, "_LINES_PER_RUN", 7)
    max_size_record = '"' + "é\n" * 32 + 'ab"'
    # Synthetic corruption cases, each mapped to its expected state and record count.
    cases = {
        f"{HEADER}\r\n{max_size_record}\r\n{'a' * 100}\r\n": ("sound", 2),
        f"{HEADER}\n{max_size_record}c\nd": ("oversized", 2),
        f"{HEADER}\n{'a' * 101}\n": ("oversized", 1),
        f'{HEADER}\n"rush' + "\nbill" * 500 + '\n12" duct\nlast': ("oversized", 2),
        f"{HEADER}\n" + "bill\r" * 500: ("oversized", 1),
        HEADER + "^bill" * 500: ("oversized", 0),
        f'{HEADER}\nfirst\n"rush' + '\nbill"^"' * 500: ("unclosed_quote", 1),
        '"' + "a" * 500: ("unclosed_quote", 0),
        "\n": ("empty", 0),
    }
    root = write_files(
        tmp_path, {f"{n}/{NEW}": text.encode() for n, text in enumerate(cases)}
    )
    records_df = delimited.read_records(FileTree(spark, root), {"day": "Date"})
    states_df = extracts.compute_file_states(extracts.count_records(records_df))
    expected_states = [(str(n), *outcome) for n, outcome in enumerate(cases.values())]
    assert_rows(states_df.select("folder", "state", "record_count"), expected_states)
    expected_days = [(max_size_record.strip('"'),), ("a" * 100,)]
    assert_rows(
        records_df.where(f"is_record AND file_path = '0/{NEW}'").select("day"),
        expected_days,
    )
    if split_above:
        assert_rows(
            extracts.load_extracts(FileTree(spark, root)).select("txn_date"),
            expected_days,
        )
        with pytest.raises(
            extracts.UnreadableExtractError, match=f"3/{NEW} .* too large"
        ):
            load_latest_extract(spark, f"{root}/3")


@pytest.mark.parametrize("split_above", [delimited.SPLIT_ABOVE_BYTES, 0])
def test_cr_line_endings_are_parsed_and_non_utf8_files_are_rejected(
    spark, tmp_path, output, monkeypatch, split_above
):
    monkeypatch.setattr(delimited, "SPLIT_ABOVE_BYTES", split_above)
    bills = make_extract(Café=1, Cafè=2).decode().replace("\n", "^Memo\n")
    files = {
        f"mac/{NEW}": bills.replace("\n", "\r").encode(),
        f"windows/{NEW}": bills.encode("cp1252"),
        f"wide/{NEW}": bills.encode("utf-16"),
        f"cut/{NEW}": f"{bills}^é".encode()[:-1],
    }
    root = write_files(tmp_path / "drop", files)
    store = summarize_folders(spark, root, output, WEEK)
    summaries_df = store.read("summaries").select("folder", "vendor", "bill")
    assert_rows(summaries_df, [("mac", "Café", 1), ("mac", "Cafè", 2)])
    assert_rows(
        store.read("failures"),
        [(f, NEW, "not_utf8") for f in ("windows", "wide", "cut")],
    )
    if split_above:
        with pytest.raises(
            extracts.UnreadableExtractError, match=f"windows/{NEW} is not UTF-8"
        ):
            load_latest_extract(spark, f"{root}/windows")


def test_oversized_line_at_any_position_rejects_its_file(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(delimited, "SPLIT_ABOVE_BYTES", 0)
    monkeypatch.setattr(delimited, "MAX_LINE_BYTES", 200)
    # Synthetic runs of filler bytes, like those left by an interrupted copy.
    body = f"\ufeff{HEADER}\n" + "8/19/2025\n" * 70
    long_lines = ["\0" * 199 + "\n", "é" * 1500 + "\n"]
    texts = [
        text
        for line in long_lines
        for text in (line, line + body, body + line + body, body + line)
    ]
    texts += [body + "\0" * 200]
    files = {f"gap {n}": text.encode() for n, text in enumerate(texts)}
    root = write_files(tmp_path, files | {"fits": f"{body}{'x' * 198}\n".encode()})
    counts_df = delimited.read_records(
        FileTree(spark, root), {}, extracts.count_records
    )
    states_df = extracts.compute_file_states(counts_df).select(
        "file_path", "state", "record_count"
    )
    assert_rows(
        states_df, [("fits", "sound", 71), *((name, "oversized", 0) for name in files)]
    )


def test_long_field_is_not_truncated(spark, tmp_path):
    memo = 'say "^"\n' * 100_000
    text = 'Memo\n"' + memo.replace('"', '""') + '"'
    source = FileTable(make_file_table(spark, {NEW: text.encode()}))
    assert extracts.load_latest_extracts(source).first().memo == memo
    df, _ = load_latest_extract(spark, write_files(tmp_path, {NEW: text.encode()}))
    assert df.first().Memo == memo


def test_file_tree_results_match_file_table_results(spark, tables, tmp_path, output):
    root = write_files(tmp_path / "drop", read_file_table(tables, "extract_files"))
    tree = FileTree(spark, root)
    assert_matches_sql(
        extracts.snapshot_catalog(tree.listing()), "snapshot_catalog", tables
    )
    assert_matches_sql(extracts.audit_extracts(tree), "extract_audit", tables)
    assert_matches_sql(
        extracts.load_latest_extracts(tree), "load_latest_extract", tables
    )
    summaries_df = summarize_folders(spark, root, output, WEEK).read("summaries")
    assert_matches_sql(summaries_df, "weekly_summary_by_folder", tables)


def test_failed_folders_are_reported_and_rerun_replaces_rows(spark, tmp_path, output):
    files = {
        f"kept/{NEW}": make_extract(Acme=1),
        f"updated/{NEW}": make_extract(Acme=2, Birch=3),
        f"breaks/{NEW}": make_extract(Acme=4),
        f"heals/{NEW}": b"",
        f"blank/{NEW}": b"\n",
        f"narrow/{NEW}": b"Date^Name",
        f"stamp/{INVALID_TIMESTAMP_NAME}": make_extract(Acme=5),
        "none/notes.txt": b"x",
    }
    store = summarize_folders(
        spark, write_files(tmp_path / "first", files), output, WEEK
    )
    failure_reasons = {
        "blank": "empty",
        "narrow": "incomplete",
        "stamp": "bad_stamp",
        "none": "no_extract",
    }
    failures_df = store.read("failures").select("folder", "reason")
    assert_rows(failures_df, [*failure_reasons.items(), ("heals", "zero_bytes")])

    rerun_files = {
        f"updated/{NEWER}": make_extract(Acme=6),
        f"breaks/{NEWER}": make_extract(Acme=7) + b"^x",
        f"heals/{NEWER}": make_extract(Acme=8),
    }
    summarize_folders(spark, make_file_table(spark, rerun_files), output, WEEK)
    summaries_df = store.read("summaries").select("folder", "bill")
    assert_rows(summaries_df, [("kept", 1), ("updated", 6), ("heals", 8)])
    failures_df = store.read("failures").select("folder", "reason")
    assert_rows(failures_df, [*failure_reasons.items(), ("breaks", "overlong")])


def test_unreadable_file_does_not_block_other_folders(spark, tmp_path, output):
    # A synthetic, invalid checksum file that makes every read of its extract fail.
    checksum = b"crc\0" + (512).to_bytes(4) + bytes(4)
    files = {
        f"ok/{NEW}": make_extract(A=1),
        f"bad/{NEW}": make_extract(A=2),
        f"bad/.{NEW}.crc": checksum,
    }
    store = summarize_folders(
        spark, write_files(tmp_path / "drop", files), output, WEEK
    )
    assert_rows(store.read("summaries").select("folder"), [("ok",)])
    assert_rows(store.read("failures"), [("bad", NEW, "unreadable")])


def test_archive_ingests_each_file_exactly_once_across_crashes_and_reruns(
    spark, tmp_path, output, monkeypatch
):
    files = {
        f"a/{OLD}": make_extract(Acme=1),
        f"a/{NEW}": make_extract(Acme=2),
        f"a/{INVALID_TIMESTAMP_NAME}": make_extract(Acme=9),
        f"b/{NEW}": b"",
    }
    root = write_files(tmp_path / "drop", files)
    crash_at_commit(monkeypatch, 2)
    with pytest.raises(SimulatedCrash):
        ingest_archive(spark, root, output, files_per_commit=2)
    store = Store(spark, output)
    assert_rows(store.read("archive").select("amount_value"), [(1,)])

    ingest_archive(spark, root, output)
    quarantine_df = store.read("quarantine").select("file_path", "reason")
    assert_rows(
        quarantine_df,
        [(f"a/{INVALID_TIMESTAMP_NAME}", "bad_stamp"), (f"b/{NEW}", "empty")],
    )
    folders = store.live_folders()
    assert ingest_archive(spark, root, output).live_folders() == folders

    write_files(
        tmp_path / "drop",
        {f"b/{NEW}": make_extract(Acme=3), f"a/{NEW}": make_extract(Acme=2222)},
    )
    archive_df = ingest_archive(spark, root, output).read("archive")
    expected = [(date(2025, 8, 18), 1), (date(2025, 8, 25), 2), (date(2025, 8, 25), 3)]
    assert_rows(archive_df.select("snapshot_day", "amount_value"), expected)
    assert_rows(store.read("quarantine").select("reason"), [("bad_stamp",)])
    assert all("/snapshot_day=2025-08-" in path for path in archive_df.inputFiles())
