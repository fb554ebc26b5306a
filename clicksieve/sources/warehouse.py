"""The warehouse folder, where jobs store named tables, exports and streaming checkpoints."""

from __future__ import annotations

import re
from hashlib import sha256
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clicksieve.schema import (
    LAYOUTS,
    QUARANTINE_SCHEMA,
    UPLOAD_ID,
    Layout,
    build_schema,
)
from clicksieve.sources import files
from clicksieve.sources.tables import (
    RowCountedTable,
    CsvExport,
    MergeOnReadTable,
    MergeRule,
    VersionedParquetTable,
    quoted,
)

Table = TypeVar("Table", bound=VersionedParquetTable)

# Maps each table subdirectory to its view name prefix. Exports have no views.
_VIEW_PREFIXES = {
    "tables": "",
    "merged": "",
    **{
        f"{kind}/{layout.name}": f"{layout.name}_{kind}__"
        for kind in ("clicks", "quarantine", "addresses")
        for layout in LAYOUTS
    },
}
_TABLE_DIRS = (*_VIEW_PREFIXES, *(f"exports/{layout.name}" for layout in LAYOUTS))

_SUM_CLICKS_RULE = MergeRule(["ip"], {"clicks": "sum(clicks)"})


class Warehouse:
    """Maps names to locations under a root folder, which defaults to ``spark.sql.warehouse.dir``.

    If ``database`` is given, each table is also exposed there as a view, named by its ``view`` attribute. Opening the
    warehouse creates the database and registers views for existing tables, so later sessions see the same names.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.database = database
        self._opened: dict[str, VersionedParquetTable] = {}
        if database:
            self._publish_views()

    def table(
        self, name: str, schema: StructType | str | None = None
    ) -> VersionedParquetTable:
        return self._open(VersionedParquetTable, "tables", name, schema)

    def merged_table(
        self, name: str, schema: StructType | str, rule: MergeRule
    ) -> MergeOnReadTable:
        return self._open(MergeOnReadTable, "merged", name, schema, rule)

    def click_table(self, layout: Layout, name: str) -> RowCountedTable:
        """Return a target table for user uploads. Each layout has its own namespace, separate from job tables."""
        return self._open(
            RowCountedTable,
            f"clicks/{layout.name}",
            name,
            build_schema(UPLOAD_ID, *layout.fields),
        )

    def quarantine(self, layout: Layout, name: str) -> VersionedParquetTable:
        """Return the table of lines rejected while loading the named click table."""
        return self._open(
            VersionedParquetTable, f"quarantine/{layout.name}", name, QUARANTINE_SCHEMA
        )

    def address_counts(self, layout: Layout, name: str) -> MergeOnReadTable:
        """Return the table of click counts per IP address for the named click table."""
        return self._open(
            MergeOnReadTable,
            f"addresses/{layout.name}",
            name,
            build_schema("ip", "clicks"),
            _SUM_CLICKS_RULE,
        )

    def export(self, layout: Layout, name: str) -> CsvExport:
        """Return the latest CSV export of the named click table."""
        return self._open(CsvExport, f"exports/{layout.name}", name, None)

    def receipt_location(self, layout: Layout, name: str, upload_id: int) -> str:
        """Return the path of the load report for an upload into the named click table."""
        return f"{self._location(f'receipts/{layout.name}', name)}/{upload_id}.json"

    def candidate_location(self, name: str) -> str:
        """Return the folder of a candidate model, stored separately from the serving model."""
        return self._location("models", name)

    def model_locations(self) -> list[str]:
        names = files.list_names(self.spark, f"{self.root}/models")
        return [self.model_location, *(f"{self.root}/models/{name}" for name in names)]

    def stream_location(self, name: str) -> str:
        return self._location("streams", name)

    @property
    def model_location(self) -> str:
        return f"{self.root}/model"

    @property
    def journal_location(self) -> str:
        return f"{self.root}/submissions"

    def unused_folders(self) -> list[str]:
        """Return the folders that no table references, for an external storage cleanup to delete."""
        return [
            folder
            for subdir in _TABLE_DIRS
            for name in files.list_names(self.spark, f"{self.root}/{subdir}")
            for folder in VersionedParquetTable(
                self.spark, f"{self.root}/{subdir}/{name}"
            ).unused_folders()
        ]

    def _open(self, table_cls: type[Table], subdir: str, name: str, *args) -> Table:
        """Return one cached instance per table, since a writer cleans up only the folders that it wrote itself."""
        table = table_cls(
            self.spark,
            self._location(subdir, name),
            *args,
            view=self._view(subdir, to_safe_folder_name(name)),
        )
        cached_table = self._opened.setdefault(table.location, table)
        cached_table.schema = table.schema or cached_table.schema
        return cached_table

    def _publish_views(self) -> None:
        catalog_folder = files.qualify_path(self.spark, f"{self.root}/catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {catalog_folder!r}"
        )
        for subdir in _VIEW_PREFIXES:
            for folder in files.list_names(self.spark, f"{self.root}/{subdir}"):
                VersionedParquetTable(
                    self.spark,
                    f"{self.root}/{subdir}/{folder}",
                    view=self._view(subdir, folder),
                ).publish_view()

    def _view(self, subdir: str, folder: str) -> str | None:
        """Return the qualified view name, if any. Sanitized names get a leading underscore to avoid collisions."""
        if not self.database or subdir not in _VIEW_PREFIXES:
            return None
        name = f"_{folder.replace('-', '_')}" if "-" in folder else folder
        return f"{self.database}.{quoted(_VIEW_PREFIXES[subdir] + name)}"

    def _location(self, subdir: str, name: str) -> str:
        return f"{self.root}/{subdir}/{to_safe_folder_name(name)}"


def to_safe_folder_name(name: str) -> str:
    """Sanitize a user-supplied name for use as a folder name. Distinct names map to distinct folders."""
    if not name:
        raise ValueError("a table needs a name")
    if re.fullmatch(r"[a-z][a-z0-9_]{0,63}", name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")[:40]
    return f"{slug or 'table'}-{sha256(name.encode()).hexdigest()[:24]}"
