"""A job's output folder: plain Parquet tables with atomic multi-table commits.

Each run writes to new `<table>/_run=<id>` folders, then commits by publishing a small manifest
that lists the live folders. A failed run therefore changes nothing, a rerun can't create
duplicates, and a job's data is always consistent with its log. Nothing is overwritten or deleted:
`Store.live_folders` lists what a retention policy must keep. A store allows one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.columns import aggregate, quoted
from ledgerloom.sources.filesystem import FileSystem, literal_path

# Tiered compaction merges this many runs of one tier into one run of the next. A table's run count
# and write amplification then grow only logarithmically with the number of commits.
COMPACT_AFTER = 8


class Store:
    """The tables in one output folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self._state = {"number": 0, "batch_id": -1, "tables": {}}

    def has(self, table: str) -> bool:
        return table in self._refresh()["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a stream has already committed this micro-batch."""
        return batch_id <= self._refresh()["batch_id"]

    def read(self, table: str) -> DataFrame:
        """Read a table's current rows. Filters on partition columns use partition pruning."""
        return self._read(table, self._entry(table))

    def folder(self, table: str) -> str:
        """Return the current folder of a table that every run replaces, such as an export."""
        return self._folder(table, self._entry(table)["runs"][-1])

    def live_folders(self) -> list[str]:
        """List the folders in the latest commit. Other run folders are stale or uncommitted."""
        tables = self._refresh()["tables"]
        return [
            self._folder(name, run_id)
            for name, entry in tables.items()
            for run_id in entry["runs"]
        ]

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Run]:
        """Start a run and commit its writes atomically if the block exits without an error."""
        previous_state = self._refresh()
        number = previous_state["number"] + 1
        run = Run(
            self,
            f"{number:08d}-{uuid.uuid4().hex[:12]}",
            dict(previous_state["tables"]),
        )
        yield run
        last_batch_id = previous_state["batch_id"] if batch_id is None else batch_id
        new_state = {"number": number, "batch_id": last_batch_id, "tables": run.tables}
        temp_path = f"{self.path}/_commits/{run.id}.draft"
        self.files.publish_text(
            json.dumps(new_state), temp_path, self._commit_file(number)
        )
        self._state = new_state

    def _entry(self, table: str) -> dict:
        tables = self._refresh()["tables"]
        if table not in tables:
            raise KeyError(f"{self.path} has no table {table!r}, only {sorted(tables)}")
        return tables[table]

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:08d}.json"

    def _folder(self, table: str, run_id: str) -> str:
        return f"{self.path}/{table}/_run={run_id}"

    def _refresh(self) -> dict:
        """Load the latest commit. Commit numbers are contiguous, so exponential search finds it."""
        number, step = self._state["number"], 1
        while step:
            if self.files.exists(self._commit_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._state["number"]:
            self._state = json.loads(self.files.read_text(self._commit_file(number)))
        return self._state

    def _read(
        self, table: str, entry: dict, include_tombstones: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        runs = entry["runs"]
        keys = entry["keys"]
        storage_schema = (
            StructType([*schema]).add("_cleared", "boolean").add("_run", "string")
        )
        df = (
            self.spark.read.schema(storage_schema)
            .option("basePath", f"{self.path}/{table}")
            .parquet(*[literal_path(self._folder(table, run_id)) for run_id in runs])
        )
        if keys and len(runs) > 1:
            latest_runs_df = aggregate(
                df.where(f"_run > '{runs[0]}'"),
                [f"{key} AS _{key}" for key in keys],
                "max(_run) AS _last_run",
            )
            is_superseded = " AND ".join(
                [*(f"{key} = _{key}" for key in keys), "_run < _last_run"]
            )
            df = df.join(latest_runs_df, F.expr(is_superseded), "left_anti")
        if include_tombstones:
            return df.selectExpr(*map(quoted, schema.names), "_cleared")
        if keys:
            df = df.where("_cleared IS NULL")
        return df.selectExpr(*map(quoted, schema.names))


class Run:
    """The pending writes of one run. Each Parquet write returns its rows, re-read from storage."""

    def __init__(self, store: Store, run_id: str, tables: dict[str, dict]) -> None:
        self.store = store
        self.id = run_id
        self.tables = tables

    @property
    def number(self) -> int:
        """The run's 1-based commit number in the store."""
        return int(self.id.partition("-")[0])

    def read(self, table: str) -> DataFrame | None:
        """Read a table including this run's pending writes, or return None if it doesn't exist."""
        return (
            self.store._read(table, self.tables[table])
            if table in self.tables
            else None
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `df`."""
        self.tables.pop(table, None)
        return self._write(table, df, partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to the table."""
        self._compact(table, partition_by)
        return self._write(table, df, partition_by)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        clear: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert `df`, replacing all existing rows with matching keys and keeping the rest.

        Existing rows for the keys in `clear` are deleted even if `df` has no replacement. Keys must
        not be null. Only new rows are written, so the cost scales with the change, not the table.
        """
        self._compact(table, partition_by)
        if table in self.tables and clear is not None:
            tombstones_df = clear.selectExpr(*keys, "true AS _cleared")
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(table, df, partition_by, keys)

    def replace_folder(self, table: str) -> str:
        """Return a new path for files of any format, replacing the table's previous folder."""
        self.tables[table] = {"runs": [self.id]}
        return self.store._folder(table, self.id)

    def _runs_of(self, table: str) -> tuple[list[str], list[int]]:
        """Return the table's run IDs, oldest first, and the compaction tier of each."""
        entry = self.tables.get(table, {"runs": []})
        return entry["runs"], entry.get("tiers", [0] * len(entry["runs"]))

    def _compact(self, table: str, partition_by: Sequence[str]) -> None:
        """Compact the newest runs if their tier is full, cascading to any tier that this fills."""
        runs, tiers = self._runs_of(table)
        target_tier = 0
        while tiers.count(target_tier) + (target_tier > 0) >= COMPACT_AFTER:
            target_tier += 1
        if not target_tier:
            return
        entry = self.tables[table]
        num_retained = sum(tier >= target_tier for tier in tiers)
        # Keep tombstones as long as an older run may still contain their keys.
        df = self.store._read(
            table,
            {**entry, "runs": runs[num_retained:]},
            bool(num_retained and entry["keys"]),
        )
        # This ID is a prefix of the current run's ID, so it sorts immediately before it.
        compacted_id = self.id[:-1]
        df.hint("rebalance", *partition_by).write.parquet(
            self.store._folder(table, compacted_id), partitionBy=list(partition_by)
        )
        runs, tiers = [*runs[:num_retained], compacted_id], [
            *tiers[:num_retained],
            target_tier,
        ]
        self.tables[table] = entry | {"runs": runs, "tiers": tiers}

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        keys: Sequence[str] = (),
    ) -> DataFrame:
        df.write.parquet(
            self.store._folder(table, self.id), partitionBy=list(partition_by)
        )
        schema = StructType([field for field in df.schema if field.name != "_cleared"])
        run_entry = {
            "schema": schema.jsonValue(),
            "keys": list(keys),
            "runs": [self.id],
        }
        runs, tiers = self._runs_of(table)
        self.tables[table] = run_entry | {
            "runs": [*runs, self.id],
            "tiers": [*tiers, 0],
        }
        return self.store._read(table, run_entry)
