"""Atomic multi-table commits: readers see either all of a version or none of it.

Spark writes each version to its own directory. A small manifest, written last, lists the directories that make up the
current tables. A run that fails or is killed before then leaves the previous version live, so no rollback is needed.
Earlier versions are never modified or deleted; ``Store.obsolete`` lists the directories that are safe to expire.

    <root>/versions/00000002.json      the current manifest is the one with the highest number
    <root>/data/v2-<id>/<table>/...    Parquet or CSV files
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from tillcast.errors import InputError
from tillcast.session import run_concurrently
from tillcast.sources import files, scratch
from tillcast.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from tillcast.sources.journal import CommitLog


def month_partition(date_column: str) -> Column:
    """Return a row's month partition value: ``yyyyMM``, or ``undated`` if the date is null."""
    return coalesce(
        expr(f"string(year({date_column}) * 100 + month({date_column}))"),
        lit("undated"),
    )


def list_month_partitions(df: DataFrame, date_column: str) -> list[str]:
    """Collect the distinct month partitions of ``df``. The result is bounded by the date range, not the row count."""
    return [
        row[0] for row in df.select(month_partition(date_column)).distinct().collect()
    ]


class Snapshot:
    """A view of the tables at one version. Version 0 is the empty snapshot before the first commit."""

    def __init__(self, store: Store, version: int, manifest: dict):
        self.store = store
        self.version = version
        self.info: dict = dict(manifest.get("info", {}))
        self._tables: dict[str, dict] = dict(manifest.get("tables", {}))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The table names in this version."""
        return list(self._tables)

    def parts(self, name: str) -> dict[str, str]:
        """Map each part of a table, such as a month partition, to its path. An unchanged path means unchanged data."""
        if name not in self:
            raise InputError(f"table {name} is not published in {self.store.root}")
        return dict(self._tables[name]["parts"])

    def paths(self, name: str, months: Iterable[str] | None = None) -> list[str]:
        """Return a table's data directories, optionally pruned to the given month partitions."""
        parts = self.parts(name)
        selected = (
            parts.values()
            if months is None
            else [parts[month] for month in months if month in parts]
        )
        return [
            path if ":/" in path else posixpath.join(self.store.root, path)
            for path in selected
        ]

    def read(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        """Read a table using the schema recorded in the manifest."""
        paths = self.paths(name, months)
        entry = self._tables[name]
        spark = self.store.spark
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.load(
            paths, entry["format"], schema, **READ_OPTIONS[entry["format"]]
        )

    def read_or_empty(
        self, name: str, template_df: DataFrame, months: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
        return self.read(name, months) if name in self else template_df.limit(0)


class Draft(Snapshot):
    """The uncommitted next version. It starts from the current tables and can read its own writes before ``commit``.

    Use it as a context manager: exiting without a commit discards the staged writes.
    """

    def __init__(self, store: Store, base_version: int, manifest: dict):
        super().__init__(store, base_version + 1, manifest)
        self._folder = files.ManagedFolder(
            store.spark, f"{store.root}/data", f"v{self.version}"
        )
        self._may_be_live = False

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *_) -> None:
        if not self._may_be_live:
            self._folder.remove()

    def _register(
        self, name: str, schema: StructType, file_format: str, parts: dict[str, str]
    ) -> None:
        self._tables[name] = {
            "format": file_format,
            "parts": parts,
            "schema": schema.jsonValue(),
        }

    def _parts(self, name: str) -> dict[str, str]:
        return self.parts(name) if name in self else {}

    def _save(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: str | None = None,
    ) -> str:
        df.write.save(
            f"{self._folder.path}/{name}",
            file_format,
            None,
            partition_by,
            **WRITE_OPTIONS[file_format],
        )
        return f"data/{self._folder.name}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        """Overwrite an entire table."""
        self._register(
            name,
            df.schema,
            file_format,
            {"all": self._save(name, df, file_format, partition_by)},
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.store.spark,
            *(partial(self.write, *table, file_format) for table in tables.items()),
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without rewriting existing data."""
        new_parts = {f"v{self.version}": self._save(name, df, "parquet")}
        self._register(name, df.schema, "parquet", self._parts(name) | new_parts)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.store.spark,
            *(partial(self.append, *table) for table in tables.items()),
        )

    def write_months(
        self, name: str, df: DataFrame, date_column: str, months: Iterable[str]
    ) -> None:
        """Overwrite only the given month partitions. Every row of ``df`` must belong to one of them."""
        partitioned_df = df.withColumn("month_part", month_partition(date_column)).hint(
            "rebalance", "month_part"
        )
        folder = self._save(name, partitioned_df, "parquet", "month_part")
        parts = self._parts(name)
        for month in months:
            parts[month] = f"{folder}/month_part={month}"
            if not files.exists(self.store.spark, f"{self.store.root}/{parts[month]}"):
                del parts[month]
        self._register(name, df.schema, "parquet", parts)

    def adopt(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Register an external Parquet table in this version without copying it."""
        spark = self.store.spark
        schema = schema or spark.read.parquet(path).schema
        self._register(
            name, schema, "parquet", {"all": files.qualify_path(spark, path)}
        )

    def commit(self, **info) -> Snapshot:
        """Commit this version, merging ``info`` into the metadata from earlier versions."""
        manifest = {"info": self.info | info, "tables": self._tables}
        # The manifest may be written even if the file system raises an error, so keep the data files from here on.
        self._may_be_live = True
        self.store.journal.append(manifest, after=self.version - 1)
        return Snapshot(self.store, self.version, manifest)


class Store:
    """A directory of versioned tables that are committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.journal = CommitLog(spark, f"{self.root}/versions")

    def current(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self, *self.journal.latest())

    def draft(self) -> Draft:
        """Start a draft of the next version."""
        return Draft(self, *self.journal.latest())

    def obsolete(self, keep: int = 1) -> list[str]:
        """List the directories that the last ``keep`` versions do not reference and no run can still commit."""
        if keep < 1:
            raise ValueError("the live version must be kept")
        latest = self.current().version
        root = files.qualify_path(self.spark, self.root)
        retained = [
            Snapshot(self, v, self.journal.read(v))
            for v in range(latest, max(latest - keep, 0), -1)
        ]
        referenced_paths = {
            files.qualify_path(self.spark, path)
            for snap in retained
            for name in snap.names
            for path in snap.paths(name)
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            if any(path.startswith(f"{folder}/") for path in referenced_paths):
                for name, size in files.list_entries(self.spark, folder):
                    yield from (
                        find_unreferenced(f"{folder}/{name}") if size is None else ()
                    )
            elif folder not in referenced_paths:
                yield folder

        names = (
            (name for name, _ in files.list_entries(self.spark, f"{root}/data"))
            if latest
            else ()
        )
        candidates = (
            name
            for name in names
            if (version := re.match(r"v(\d+)-", name)) and int(version[1]) <= latest
        )
        return sorted(
            path
            for name in candidates
            for path in find_unreferenced(f"{root}/data/{name}")
        )


def scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the session's scratch space."""
    return Store(spark, scratch.new_scratch_path(spark, label))
