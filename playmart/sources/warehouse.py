"""The warehouse: typed Parquet tables in a catalog database, replaced atomically.

Parquet tables have no transactions, and an overwrite deletes the old files before the new ones
are complete. Each write of a table therefore goes to a new version folder, registered as an
external table ``<name>__<version>``; only after the write has succeeded does the public name,
a view, switch to the new version (``CREATE OR REPLACE VIEW`` is one catalog operation). A job
stopped at any point leaves every public table either entirely old or entirely new, and a rerun
needs no cleanup. Old versions stay until ``delete_old_versions`` is called; it deletes only what the
same ``Warehouse`` object wrote, and names what others left.

Layout follows each table's spec: tables are range-partitioned and sorted by their key, so
Parquet min/max statistics skip files on key filters; ``dim_time`` is also bucketed by
``start_time`` so joins on it can avoid a shuffle.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.keys import enforce_not_null
from playmart.schemas import TableSpec


class OldVersionsRemain(RuntimeError):
    """Older versions of a table are still stored, written by another run."""


class Warehouse:
    """Tables of one database, stored under ``root`` (a folder all executors can reach).

    Bucketed tables have ``buckets`` files; choose about one per gigabyte of the largest.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, buckets: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets
        self._written: dict[str, str] = {}
        self._scratch: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    def _q(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def table(self, name: str) -> DataFrame:
        """Scan a stored table by name."""
        return self.spark.table(self._q(name))

    def drop(self, name: str) -> None:
        """Remove a table's public name if it exists (its data folders are kept)."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self._q(name)}")

    @staticmethod
    def new_version(name: str) -> str:
        """A new, unique name for a stored version of ``name``."""
        return f"{name}__v{uuid.uuid4().hex[:12]}"

    def _write_version(self, df: DataFrame, spec: TableSpec, arranged: bool = False) -> str:
        version = self.new_version(spec.name)
        path = self._written[version] = f"{self.root}/{spec.name}/{version}"
        typed = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
        if spec.required:
            typed = enforce_not_null(typed, spec.required, spec.name)
        if spec.bucket_by:
            # Spark puts a key's rows in the same bucket as this shuffle, so a task writes one file.
            writer = (typed.repartition(self.buckets, *spec.bucket_by)
                      .write.format("parquet").option("path", path).bucketBy(self.buckets, *spec.bucket_by).sortBy(*spec.bucket_by))
        elif spec.sort_by and not arranged:
            writer = (typed.repartitionByRange(*spec.sort_by)
                      .sortWithinPartitions(*spec.sort_by)
                      .write.format("parquet").option("path", path))
        else:
            writer = typed.write.format("parquet").option("path", path)
        writer.mode("errorifexists").saveAsTable(self._q(version))
        return version

    def _point(self, name: str, version: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._q(name)} AS SELECT * FROM {self._q(version)}")

    def current_version(self, name: str) -> str | None:
        """The version table behind a public name, read from the view's definition."""
        if not self.exists(name):
            return None
        text = self.spark.sql(f"SHOW CREATE TABLE {self._q(name)}").first()[0]
        found = re.search(r"(" + re.escape(name) + r"__v[0-9a-f]+)", text)
        return found.group(1) if found else None

    def create_empty(self, spec: TableSpec) -> None:
        """Create a table with no rows unless it exists."""
        if not self.exists(spec.name):
            empty = self.spark.createDataFrame([], spec.schema())
            self._point(spec.name, self._write_version(empty, spec))

    def replace(self, spec: TableSpec, df: DataFrame, arranged: bool = False) -> None:
        """Write ``df`` as the whole new content of the table, then switch to it. ``arranged`` says
        that its partitions already follow the table's sort columns."""
        self._point(spec.name, self._write_version(df, spec, arranged))

    def adopt(self, spec: TableSpec, path: str) -> None:
        """Publish Parquet files already written at ``path`` as the table's new version.

        The files may hold more columns than the spec; the table reads only the spec's. Used to
        publish a load's output without copying it.
        """
        version = self.new_version(spec.name)
        self.spark.sql(f"CREATE TABLE {self._q(version)} ({spec.ddl()}) USING parquet "
                       f"LOCATION '{path}'")
        self._point(spec.name, version)

    def publish_files(self, spec: TableSpec, path: str, condition: str = "true") -> None:
        """Make the table's public name a view of the Parquet files at ``path``, a folder or a glob
        pattern, showing only the spec's columns and the rows that meet ``condition``."""
        cols = ", ".join(f"`{c}`" for c in spec.names)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._q(spec.name)} AS SELECT {cols} "
                       f"FROM parquet.`{path}` WHERE {condition}")

    def scratch_path(self, purpose: str) -> str:
        """A new folder under the warehouse root for files not yet published."""
        path = f"{self.root}/_loads/{purpose}-{uuid.uuid4().hex[:12]}"
        self._scratch.append(path)
        return path

    def delete_old_versions(self, names: list[str]) -> None:
        """Delete all versions of these tables but the current ones, and unpublished load files.

        Only files written through this object are deleted. If the catalog still holds versions from
        another run, they are kept and ``OldVersionsRemain`` names their folders, so that nobody
        takes their content for gone.
        """
        current = {self.current_version(n) for n in names}
        tables = [r.tableName for r in self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()]
        in_use, remain = set(), []
        for t in tables:
            if "__v" not in t:
                continue
            place = self.spark.sql(f"DESCRIBE FORMATTED {self._q(t)}").where(
                "col_name = 'Location'").first().data_type
            if t.split("__v")[0] not in names or t in current:
                in_use.add(place.split(":")[-1])
            elif t in self._written:
                self.spark.sql(f"DROP TABLE {self._q(t)}")
                self._delete(self._written.pop(t))
            else:
                remain.append(place)
        for path in list(self._scratch):
            if not any(p.startswith(path.split(":")[-1]) for p in in_use):
                self._delete(path)
                self._scratch.remove(path)
        if remain:
            raise OldVersionsRemain(", ".join(sorted(remain)))

    def _delete(self, path: str) -> None:
        jvm = self.spark._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to the table's current version, binding columns by position."""
        self.create_empty(spec)
        version = self.current_version(spec.name)
        typed = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
        if spec.required:
            typed = enforce_not_null(typed, spec.required, spec.name)
        typed.write.insertInto(self._q(version), overwrite=False)
        self.spark.sql(f"REFRESH TABLE {self._q(version)}")

    def row_counts(self, names: list[str]) -> DataFrame:
        """``table, n_rows`` of stored tables, counted from the stored data; 0 for an empty one."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table"), "n_rows") for n in names]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return union
