"""Versioned tables with atomic commits, so an interrupted job never leaves a partial write visible.

Each write goes to a new folder (a part), and a small commit file then lists the parts that make up the table.
Until that file exists, readers see the previous version. The commit file also records which batches have been
applied, so replaying a batch is idempotent. A table supports one writer at a time.

A writer deletes only its own superseded parts. Those from earlier runs remain and are listed by ``unused_folders``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from clicksieve.sources import files
from clicksieve.sources.csv_files import export_csv, read_export

# Once a table has this many parts, the next write compacts the small ones.
MAX_APPENDED_PARTS = 64
MAX_MERGED_PARTS = 8

_PART_PREFIX = "part"
_SELECT_ALL_SQL = "SELECT * FROM {rows}"


class BatchId(NamedTuple):
    """Identifies a batch of rows: an upload or a streaming micro-batch.

    A source that splits its batches into ``steps`` applies them in order, so a table tracks only the latest step.
    """

    source: str
    number: int
    steps: tuple[int, ...] = ()

    @classmethod
    def upload(cls, upload_id: int) -> BatchId:
        return cls("upload", upload_id)

    def step(self, step_no: int) -> BatchId:
        return self._replace(steps=(*self.steps, step_no))


@dataclass(frozen=True)
class MergeRule:
    """Aggregates rows to one per key, using a SQL aggregate expression for each non-key column.

    The aggregates must be associative and commutative, since partial results are aggregated again.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str]

    def __call__(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate ``df`` by key. ``extra_keys`` names additional, non-key columns to group by."""
        extra_key_cols = [col(name).alias(f"_{name}") for name in extra_keys]
        aggregates = [expr(sql).alias(name) for name, sql in self.aggregates.items()]
        return (
            df.groupBy(*self.keys, *extra_key_cols)
            .agg(*aggregates)
            .select(*self.keys, *self.aggregates)
        )

    @property
    def query(self) -> str:
        keys = ", ".join(self.keys)
        aggregates = ", ".join(
            f"{sql} AS {name}" for name, sql in self.aggregates.items()
        )
        return f"SELECT {keys}, {aggregates} FROM {{rows}} GROUP BY {keys}"


@dataclass(frozen=True)
class _TableVersion:
    """Commit metadata for one table version, including the SQL ``query`` that reads its parts.

    For each source, ``batches`` stores the ranges of applied batch numbers, or ``last_steps`` stores the latest step.
    """

    version: int = 0
    schema: dict | None = None
    parts: list[str] = field(default_factory=list)
    batches: dict[str, list[list[int]]] = field(default_factory=dict)
    last_steps: dict[str, list[int]] = field(default_factory=dict)
    query: str = _SELECT_ALL_SQL

    def holds(self, batch: BatchId | None) -> bool:
        if batch and batch.steps:
            return [batch.number, *batch.steps] <= self.last_steps.get(batch.source, [])
        ranges = self.batches.get(batch.source, []) if batch else []
        return any(first <= batch.number <= last for first, last in ranges)

    def with_batch(self, batch: BatchId | None) -> _TableVersion:
        if batch is None:
            return self
        if batch.steps:
            return replace(
                self,
                last_steps={
                    **self.last_steps,
                    batch.source: [batch.number, *batch.steps],
                },
            )
        ranges = list(self.batches.get(batch.source, []))
        first = (
            ranges.pop()[0]
            if ranges and ranges[-1][1] + 1 == batch.number
            else batch.number
        )
        return replace(
            self,
            batches={**self.batches, batch.source: [*ranges, [first, batch.number]]},
        )


class VersionedParquetTable:
    """A Parquet table with atomic append and overwrite.

    If ``schema`` is given, the table reads as empty before the first write. If ``view`` is given, that catalog view
    is refreshed on every commit, so that dashboards can query the table in plain SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        view: str | None = None,
        max_parts: int = MAX_APPENDED_PARTS,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.view = view
        self.max_parts = max_parts
        self._last_seen = _TableVersion()
        self._own_folders: dict[str, files.ManagedFolder] = {}

    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._latest().holds(batch)

    def read(self) -> DataFrame:
        commit = self._latest()
        return self._read_parts(commit, commit.parts)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows, creating the table if it does not exist. No-op if ``batch`` was already committed."""
        commit = self._latest()
        if commit.holds(batch):
            return
        if commit.parts:
            self._require_same_columns(commit, df)
        kept_parts = self._parts_to_keep(commit.parts)
        if parts_to_compact := commit.parts[len(kept_parts) :]:
            df = self._combine(
                self._read_parts(commit, parts_to_compact).unionByName(df)
            )
        self._write(commit, df, batch, kept_parts)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        self._write(self._latest(), df, None, kept_parts=[])
        return self.read()

    def publish_view(self) -> None:
        """Point the catalog view, if configured, at the latest table version."""
        commit = self._latest()
        if self.view and commit.parts:
            pattern = f"{files.escape_glob(files.qualify_path(self.spark, self.location))}/{{{','.join(commit.parts)}}}"
            query = commit.query.replace("{rows}", f"parquet.{quoted(pattern)}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {query}")

    def folders(self) -> list[str]:
        """Return the part folders of the latest table version."""
        return [self._part_path(part) for part in self._latest().parts]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted part folders. They may be deleted while no job is writing to the table."""
        parts = {
            name
            for name in files.list_names(self.spark, self.location)
            if name.startswith(_PART_PREFIX)
        }
        return [
            self._part_path(part)
            for part in sorted(parts.difference(self._latest().parts))
        ]

    def _write(
        self,
        commit: _TableVersion,
        df: DataFrame,
        batch: BatchId | None,
        kept_parts: list[str],
    ) -> None:
        folder = files.ManagedFolder(self.spark, self.location, _PART_PREFIX)
        self._own_folders[folder.name] = folder
        self._save(df, folder.path)
        parts = [*kept_parts, folder.name]
        changes = {
            "schema": df.schema.jsonValue(),
            "parts": parts,
            "query": self._query(parts),
        }
        new_commit = replace(
            commit.with_batch(batch), version=commit.version + 1, **changes
        )
        files.create_text(
            self.spark,
            self._commit_path(new_commit.version),
            json.dumps(asdict(new_commit)),
        )
        self._last_seen = new_commit
        if self.view:
            self.publish_view()
        # Retain the previous version's parts for in-flight readers.
        for name in self._own_folders.keys() - {*commit.parts, *parts}:
            self._own_folders.pop(name).remove()

    def _parts_to_keep(self, parts: list[str]) -> list[str]:
        """Return the parts to exclude from compaction.

        Below ``max_parts``, keep all of them. Otherwise keep the leading parts that are each larger than all newer
        parts combined.
        """
        if len(parts) < self.max_parts:
            return parts
        sizes = [
            files.size_in_bytes(self.spark, self._part_path(part)) for part in parts
        ]
        n_kept = 0
        while n_kept < len(parts) - 1 and sizes[n_kept] > sum(sizes[n_kept + 1 :]):
            n_kept += 1
        return parts[:n_kept]

    def _combine(self, df: DataFrame) -> DataFrame:
        return df

    def _query(self, parts: list[str]) -> str:
        return _SELECT_ALL_SQL

    def _require_same_columns(self, commit: _TableVersion, df: DataFrame) -> None:
        expected = StructType.fromJson(commit.schema).simpleString()
        actual = df.schema.simpleString()
        if expected != actual:
            raise ValueError(
                f"the table at {self.location} holds {expected} and cannot take {actual}"
            )

    def _latest(self) -> _TableVersion:
        if files.exists(self.spark, self._commit_path(self._last_seen.version + 1)):
            path = files.find_last_match(
                self.spark, f"{self.location}/_commits", "*.json"
            )
            self._last_seen = _TableVersion(
                **json.loads(files.read_text(self.spark, path))
            )
        return self._last_seen

    def _read_parts(self, commit: _TableVersion, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema) if commit.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"no table at {self.location}")
        return self._scan([self._part_path(part) for part in parts], schema)

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _scan(self, folders: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _part_path(self, part: str) -> str:
        return f"{self.location}/{part}"

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"


class RowCountedTable(VersionedParquetTable):
    """A table that caches row counts per part. Parts are immutable, so a cached count avoids scanning the part."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        view: str | None = None,
    ):
        super().__init__(spark, location, schema, view)
        self._part_sizes: dict[str, int] = {}

    def append(
        self, df: DataFrame, batch: BatchId | None = None, row_count: int | None = None
    ) -> None:
        """Append rows. ``row_count`` is the number of rows in ``df``, if known."""
        previous_parts = self._latest().parts
        super().append(df, batch)
        *kept_parts, latest_part = self._latest().parts
        # A replayed batch adds no part, and a compacted part contains more than just these rows.
        if row_count is not None and kept_parts == previous_parts:
            self._part_sizes[latest_part] = row_count

    def count(self) -> int:
        """Return the table's row count, including rows from other writers."""
        commit = self._latest()
        cached_count = sum(self._part_sizes.get(part, 0) for part in commit.parts)
        uncounted_parts = [
            part for part in commit.parts if part not in self._part_sizes
        ]
        return cached_count + (
            self._read_parts(commit, uncounted_parts).count() if uncounted_parts else 0
        )


class CsvExport(VersionedParquetTable):
    """A table stored as CSV files with headers. A failed export leaves the previous version intact."""

    def _save(self, df: DataFrame, folder: str) -> None:
        export_csv(df, folder)

    def _scan(self, folders: list[str], schema: StructType | str) -> DataFrame:
        return read_export(self.spark, folders, schema)


class MergeOnReadTable(VersionedParquetTable):
    """A merge-on-read table with one row per key, where each batch is upserted.

    A merge writes only the batch's rows, and readers aggregate them with the existing rows using ``rule``. Small
    parts are compacted as they accumulate, so the cost of a merge scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        rule: MergeRule,
        view: str | None = None,
        max_parts: int = MAX_MERGED_PARTS,
    ):
        super().__init__(spark, location, schema, view, max_parts)
        self.rule = rule

    def read(self) -> DataFrame:
        commit = self._latest()
        df = self._read_parts(commit, commit.parts)
        return self.rule(df) if len(commit.parts) > 1 else df

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Other keys are filtered out before aggregation."""
        df = super().read()
        join_condition = [
            df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns
        ]
        return self.rule(df.join(keys_df, join_condition, "left_semi"))

    def merge(self, df: DataFrame, batch: BatchId) -> None:
        """Upsert a batch that has one row per key. No-op if the batch was already committed."""
        self.append(df, batch)

    def compact(self) -> None:
        """Compact all parts into one, so that reads are a plain scan until the next merge."""
        if len(self._latest().parts) > 1:
            self.replace(self.read())

    def _combine(self, df: DataFrame) -> DataFrame:
        return self.rule(df)

    def _query(self, parts: list[str]) -> str:
        return self.rule.query if len(parts) > 1 else _SELECT_ALL_SQL


def quoted(name: str) -> str:
    """Escape and quote a string as a single SQL identifier."""
    return "`{}`".format(name.replace("`", "``"))
