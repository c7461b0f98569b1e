"""Parse caret-delimited text files, using each file's own header and validating its quoting.

Spark's CSV source is not used because it can't detect malformed files: it reads everything after
an unclosed quote as one field, leaves the quotes in `"Acme" Inc`, and fails the whole job on a very
wide record. Small files are read whole and large files line by line with Spark's text source. Both
code paths parse with the patterns in `quoting`, so results don't depend on file size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.functions.columns import aggregate, evaluate_once, fence, remembered
from ledgerloom.scaling.joins import lookup_join
from ledgerloom.scaling.running import (
    KeyedWindows,
    preceding_max,
    apply_per_key,
    running_max,
    running_sum,
)
from ledgerloom.scaling.staging import (
    materialize,
    scratch_tables,
    get_shuffle_partitions,
)
from ledgerloom.sources.files import FileSource, FileTree
from ledgerloom.sources.quoting import (
    HEAD_BYTES,
    has_unescaped_quote,
    line_end_of,
    get_unclosed_field,
    split_records,
    decode_text,
    values_of,
)

# Files larger than this are split across multiple tasks.
SPLIT_ABOVE_BYTES = 16 * 2**20

# Longer records are treated as corrupt (e.g. two stray quotes enclosing most of a file) and are
# never assembled.
MAX_RECORD_BYTES = 16 * 2**20

# Longer than any valid record plus its line ending. The text source skips lines this long.
MAX_LINE_BYTES = MAX_RECORD_BYTES + 2**10

# SQL to strip the remainder of a multi-byte line ending from `line`, keyed by line separator.
_STRIP_LINE_ENDING_SQL = {
    "\n": r"if(endswith(line, '\r'), left(line, length(line) - 1), line)",
    "\r": r"btrim(line, '\n')",
}
_BOM_BYTES = len("\ufeff".encode())

_LINE = ["file_path", "line_no"]
_RECORD = ["file_path", "start"]
_LINES_PER_RUN = 10_000

# Maps output column names to source headers. None selects all fields as a `values` array.
FieldMapping = Mapping[str, str] | None


def read_records(
    source: FileSource,
    fields: FieldMapping,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    stored: bool = False,
) -> DataFrame:
    """Parse files into one row per record plus one metadata row per file, and apply `transform`.

    Record rows have `is_record` set and contain `file_path` and the mapped `fields`. `is_overlong`
    flags records with a non-empty field beyond the header's width. A field is null if its value is
    missing, the record is too short, or the file has no such header.

    A file's metadata row contains its `header`, which is empty if there is none and null if the
    file is unreadable. If the file ends inside quotes, `quote_line` is the line where they open and
    the unterminated record is dropped. Records and headers over `MAX_RECORD_BYTES` are flagged
    `is_oversized` and not split into fields. `transform` must process each file independently.

    Two kinds of file produce only a metadata row, with an empty header: those where `is_utf8` is
    false, and `FileTree` files flagged `is_oversized` for a line of `MAX_LINE_BYTES` or more.
    """

    def parse_whole_files(files: DataFrame) -> DataFrame:
        return transform(_with_fields(_parse_records_from_bytes(files, fields), fields))

    def parse_lines(line_end: str, lines: DataFrame) -> DataFrame:
        with scratch_tables(source.spark) as stage:
            records = _parse_records_from_lines(
                stage(_with_quote_state(lines, line_end)), line_end, fields
            )
            return materialize(transform(_with_fields(records, fields)))

    def detect_line_endings(heads: DataFrame) -> DataFrame:
        return heads.withColumn("line_end", line_end_of("head")).drop("head")

    is_large = F.expr(f"size_bytes > {SPLIT_ABOVE_BYTES} IS TRUE")
    if not isinstance(source, FileTree) or source.listing().where(is_large).isEmpty():
        return source.read(parse_whole_files, stored)
    result = source.where(~is_large).read(parse_whole_files)
    large_files = source.where(is_large).read_heads(HEAD_BYTES, detect_line_endings)
    for (line_end,) in large_files.select("line_end").distinct().collect():
        subset = source.only(large_files.where(F.col("line_end") == line_end))
        result = result.unionByName(
            subset.read_lines(line_end, MAX_LINE_BYTES, partial(parse_lines, line_end))
        )
    return result


def _parse_records_from_bytes(files: DataFrame, fields: FieldMapping) -> DataFrame:
    """Split whole files into one row per `record`, with the columns added by `_with_header`."""
    text = F.col("file_bytes").cast("string")
    line_end = F.col("line_end")
    format_cols = {
        "is_utf8": F.is_valid_utf8(text),
        "line_end": line_end_of("file_bytes"),
    }
    records = split_records(
        decode_text(F.expr("if(is_utf8, file_bytes, NULL)")), line_end
    )
    unclosed_field = get_unclosed_field(F.try_element_at("records", F.lit(-1)))
    quote_line = (
        F.regexp_count(text, line_end) - F.regexp_count(unclosed_field, line_end) + 1
    )
    first_record = (
        f"if(closed > 0 AND {_within_size_limit('get(records, 0)')}, records[0], NULL)"
    )
    # The generator expressions stop later steps from recomputing per-file values for every record.
    return (
        fence(files.withColumns(format_cols), format_cols)
        .withColumn("records", evaluate_once(records))
        .withColumn(
            "quote_line",
            evaluate_once(F.when(unclosed_field != "", quote_line.cast("bigint"))),
        )
        .selectExpr("*", "size(records) - int(quote_line IS NOT NULL) AS closed")
        .selectExpr(
            "* EXCEPT (file_bytes, line_end)", f"{first_record} AS first_record"
        )
        .transform(_with_header, fields)
        .selectExpr(
            "* EXCEPT (records)",
            "posexplode_outer(slice(records, 1, closed)) (n, record)",
        )
        .withColumn("is_record", F.expr("n > 0 IS TRUE"))
        .withColumn(
            "is_oversized",
            F.expr(f"n IS NOT NULL AND NOT {_within_size_limit('record')}"),
        )
    )


def _within_size_limit(record_sql: str) -> str:
    """Return a SQL predicate that checks a record is non-null and small enough to parse."""
    return f"(octet_length({record_sql}) <= {MAX_RECORD_BYTES} IS TRUE)"


def _exceeds_size_limit() -> Column:
    """Check whether `bytes`, which counts line endings, exceeds the limit plus a trailing CRLF."""
    return F.col("bytes") > MAX_RECORD_BYTES + 2


def _with_header(files: DataFrame, fields: FieldMapping) -> DataFrame:
    """Parse each file's `first_record` into `header`, `width` and each mapped field's index."""
    header = evaluate_once(F.coalesce(values_of("first_record"), F.array()))
    header_cols = {"width": F.size("header")} | {
        n: _header_index(h) for n, h in (fields or {}).items()
    }
    return fence(
        files.withColumn("header", header)
        .withColumns(header_cols)
        .drop("first_record"),
        header_cols,
    )


@remembered
def _header_index(header: str) -> Column:
    return (F.array_position("header", header) - 1).cast("int")


def _with_fields(df: DataFrame, fields: FieldMapping) -> DataFrame:
    extra_values = "array_join(slice(values, width + 1, size(values)), '')"
    field_exprs = (
        ["values"] if fields is None else [f"get(values, {n}) AS {n}" for n in fields]
    )
    values = F.when(F.expr("is_record AND NOT is_oversized"), values_of("record"))
    parsed = df.withColumn("values", values).selectExpr(
        "file_path",
        "if(is_record OR read_error IS NOT NULL, NULL, header) AS header",
        "if(is_record, NULL, quote_line) AS quote_line",
        "is_record",
        "is_utf8",
        "is_oversized",
        f"(size(values) > width AND {extra_values} != '') IS TRUE AS is_overlong",
        *field_exprs,
    )
    if not fields:
        return parsed
    return fence(
        parsed.withColumns({name: L.null_if_missing(name) for name in fields}), fields
    )


def _with_quote_state(lines: DataFrame, line_end: str) -> DataFrame:
    """Flag whether each line ends inside quotes, for both possible starting states.

    `opens` assumes the line starts outside quotes and `stays_open` assumes it starts inside. Lines
    too long for any record keep their flags and `bytes`, but their text is discarded.
    """
    line = F.col("line")
    flagged = fence(
        lines.withColumn("is_turn", has_unescaped_quote(line)), ["is_turn"]
    ).withColumns(
        {
            "bytes": F.octet_length(line).cast("bigint") + 1,
            "is_utf8": F.is_valid_utf8(line),
            "is_filled": F.expr(_STRIP_LINE_ENDING_SQL[line_end]) != "",
            "opens": F.col("is_turn") & (get_unclosed_field(line) != ""),
            "stays_open": ~F.col("is_turn")
            | (get_unclosed_field(F.concat(F.lit('"'), line)) != ""),
        }
    )
    return flagged.withColumn("line", F.when(_exceeds_size_limit(), "").otherwise(line))


def _parse_records_from_lines(
    stored: DataFrame, line_end: str, fields: FieldMapping
) -> DataFrame:
    """Parse one batch of lines into records, like `_parse_records_from_bytes`.

    Single-line data records are not shuffled.
    """
    validated = _validate_files(stored)
    lines = stored.where("line IS NOT NULL").drop("read_error", "size_bytes", "is_utf8")
    lines, blocks = _number_lines(lines, validated.where("is_utf8").select("file_path"))
    quote_lines = lines.where("is_turn AND has_open_line").select(
        *_LINE, "opens", "stays_open"
    )
    quote_lines = materialize(
        apply_per_key(quote_lines, ["file_path"], _resolve_quote_state)
    )

    # Map each line of a multiline record or header to the line where that record starts.
    header_lines = blocks.selectExpr("file_path", "header_line AS line_no").distinct()
    line_map = materialize(
        _expand_quoted_line_ranges(quote_lines)
        .union(header_lines.select("*", "line_no"))
        .distinct()
    )
    assembled = _join_record_lines(
        lookup_join(lines.select(*_LINE, "line", "bytes"), line_map, _LINE), line_end
    )

    record = _STRIP_LINE_ENDING_SQL[line_end]
    has_header = "line_no IS NOT NULL AND NOT line_no <=> last.start"
    last_quote_lines = aggregate(
        quote_lines, ["file_path"], "max(struct(line_no, ends_inside, start)) AS last"
    )
    files = (
        validated.join(assembled.join(header_lines, _LINE), "file_path", "left")
        .join(last_quote_lines.where("last.ends_inside"), "file_path", "left")
        .selectExpr(
            "file_path",
            "read_error",
            "is_utf8",
            "line_no AS header_line",
            "last.line_no AS quote_line",
            "last.start AS unfinished_line",
            f"if({has_header} AND {_within_size_limit(record)}, {record}, NULL) AS first_record",
            f"lacks_lines OR {has_header} AND NOT {_within_size_limit(record)} AS is_oversized",
        )
        .transform(_with_header, fields)
        .transform(materialize)
    )
    line = F.when(~_exceeds_size_limit(), F.col("line")).alias("line")
    non_empty_lines = lines.where("is_filled").select(*_LINE, line)
    single_line_records = lookup_join(non_empty_lines, line_map, _LINE, "left_anti")
    return (
        single_line_records.unionByName(assembled)
        # Safe to broadcast: one narrow row per file in the batch.
        .join(F.broadcast(files.drop("header", "is_oversized")), "file_path")
        .where("line_no > header_line AND line_no >= unfinished_line IS NOT TRUE")
        .selectExpr("*", f"{record} AS record", "true AS is_record")
        .selectExpr("*", f"NOT {_within_size_limit('record')} AS is_oversized")
        .unionByName(
            files.withColumn("is_record", F.lit(False)), allowMissingColumns=True
        )
    )


def _validate_files(stored: DataFrame) -> DataFrame:
    """Flag files whose oversized lines were skipped (`lacks_lines`); set `is_utf8` for the rest."""
    # Prefer the file size on line rows: it comes from the scan, which is newer than the listing.
    file_size = "max_by(size_bytes, bytes IS NOT NULL)"
    files = aggregate(
        stored,
        ["file_path", "read_error"],
        f"read_error IS NULL AND {file_size} - zeroifnull(sum(bytes)) > {_BOM_BYTES} AS lacks_lines",
        "every(is_utf8) AS is_utf8",
    )
    return materialize(
        files.withColumn("is_utf8", F.expr("if(lacks_lines, NULL, is_utf8)"))
    )


def _expand_quoted_line_ranges(turns: DataFrame) -> DataFrame:
    """Emit a row for each line in `turns` and for the quoted lines leading up to it.

    Long ranges are chunked so that multiple tasks can expand them.
    """
    range_start = "if(before.ends_inside, before.line_no + 1, line_no)"
    chunk_end = f"least(run + {_LINES_PER_RUN - 1}, line_no)"
    return (
        turns.selectExpr(
            "*", f"explode(sequence({range_start}, line_no, {_LINES_PER_RUN}L)) AS run"
        )
        .repartition(get_shuffle_partitions(turns.sparkSession), "file_path", "run")
        .selectExpr(
            "file_path", f"explode(sequence(run, {chunk_end})) AS line_no", "start"
        )
    )


def _join_record_lines(lines: DataFrame, line_end: str) -> DataFrame:
    """Concatenate each record's lines into `line`. Oversized records are detected first and nulled."""
    sizes = aggregate(lines, _RECORD, "sum(bytes) AS bytes")
    oversized = materialize(sizes.where(_exceeds_size_limit()).select(_RECORD))
    sorted_lines = F.expr("sort_array(collect_list(struct(line_no, line))).line")
    records = aggregate(
        lookup_join(lines, oversized, _RECORD, "left_anti"),
        _RECORD,
        F.array_join(sorted_lines, line_end).alias("line"),
    ).unionByName(oversized, allowMissingColumns=True)
    return materialize(records.withColumnRenamed("start", "line_no"))


def _number_lines(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of `files` with `line_no`, and per-block offsets. Both have `header_line`."""
    file_window = "OVER (PARTITION BY file_path)"
    blocks = (
        aggregate(
            lines,
            ["file_path", "block"],
            "count(*) AS size",
            "max(arrival) AS last",
            "min(arrival) FILTER (WHERE is_filled) AS first_filled",
            "any(opens) AS opens",
        )
        # Safe to broadcast: at most one batch of paths.
        .join(F.broadcast(files), "file_path", "left_semi")
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY file_path ORDER BY block) - last AS shift",
        )
        .selectExpr(
            "file_path",
            "block",
            "shift",
            f"min(first_filled + shift) {file_window} AS header_line",
            f"any(opens) {file_window} AS has_open_line",
        )
        .transform(materialize)
    )
    with_offsets = lookup_join(lines, blocks, ["file_path", "block"])
    return with_offsets.withColumn("line_no", F.expr("arrival + shift")), blocks


def _resolve_quote_state(turns: DataFrame, windows: KeyedWindows) -> DataFrame:
    """Return the lines that start or end inside quotes, each with its record's `start` line.

    `turns` holds the lines with unescaped quotes. Some of them reset the quote state: they end in
    the same state however they start. After the last reset, the state depends only on how many
    lines have toggled it since.
    """
    toggle_count = running_sum("int(opens AND NOT stays_open)")
    last_reset = running_max(
        "if(opens = stays_open, struct(line_no, swaps + int(opens) AS n), NULL)"
    )
    df = windows.running(turns, ["line_no"], swaps=toggle_count)
    df = windows.running(df, ["line_no"], settled=last_reset).selectExpr(
        *_LINE, "(swaps + zeroifnull(settled.n)) % 2 = 1 AS ends_inside"
    )
    previous_state = preceding_max("struct(line_no, ends_inside)")
    df = windows.running(df, ["line_no"], before=previous_state)
    record_start = running_max("if(before.ends_inside, NULL, line_no)")
    multiline_df = df.where("ends_inside OR before.ends_inside")
    return windows.running(multiline_df, ["line_no"], start=record_start)
