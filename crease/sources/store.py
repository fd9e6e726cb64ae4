"""Stored tables that change together.

Every write goes to a folder of its own, which no reader sees.  ``publish``
then names, in one small record, the folders that make up each table, and
that record is the new version of all tables.  A run stopped before it leaves
the version before; earlier versions stay readable and can be restored.

A partitioned table is recorded by its partition folders, so a partition can
be replaced without touching the others.  One writer at a time is assumed; a
second one that started from the same version is refused.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "_versions"


class Store:
    """The stored tables below a folder, as of the latest version or a given one."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        versions = self.versions()
        self.version = version if version is not None else max(versions, default=0)
        if self.version and self.version not in versions:
            raise FileNotFoundError(f"{self.path} has no version {self.version}")
        self.record = json.loads(self._read(self._record_path(self.version))) if self.version else {"tables": {}, "notes": {}}
        self._written: list[str] = []

    # ---- files, through the file system that Spark itself uses ----

    def _file(self, path: str):
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()), file

    def _names(self, path: str) -> list[str]:
        system, file = self._file(path)
        return sorted(s.getPath().getName() for s in system.listStatus(file)) if system.exists(file) else []

    def _read(self, path: str) -> str:
        return "\n".join(r.value for r in self.spark.read.text(path).collect())

    def _record_path(self, version: int) -> str:
        return f"{self.path}/{RECORDS}/{version:08d}.json"

    # ---- versions ----

    def versions(self) -> list[int]:
        """The numbers of all versions."""
        return [int(n[:-5]) for n in self._names(f"{self.path}/{RECORDS}") if n.endswith(".json") and not n.startswith((".", "_"))]

    def tables(self) -> list[str]:
        return list(self.record["tables"])

    def folders(self, table: str) -> list[str]:
        """The folders, below the table's own, that hold its rows in this version."""
        return self.record["tables"].get(table, {}).get("folders", [])

    def note(self, name: str):
        """What the version's writer noted under a name."""
        return self.record["notes"].get(name)

    def read(self, table: str) -> DataFrame | None:
        """A table's rows in this version; None if it has none yet."""
        return self.read_folders(table, self.folders(table)) if table in self.record["tables"] else None

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """The rows that some of a table's folders hold."""
        schema = self.record["tables"][table]["schema"]
        if not folders:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(f"{schema}, _write string").option("basePath", f"{self.path}/{table}").parquet(
            *[f"{self.path}/{table}/{f}" for f in folders])
        return found.drop("_write")

    def write(self, table: str, rows: DataFrame, partition_by: str | None = None, sort_by: tuple[str, ...] = ()) -> dict:
        """Write rows aside; the result goes to ``publish``, alone or added to what the table has."""
        name = f"_write={uuid.uuid4().hex}"
        order = [c for c in (partition_by, *sort_by) if c]
        writer = (rows.sortWithinPartitions(*order) if order else rows).write
        target = f"{self.path}/{table}/{name}"
        self._written.append(target)
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
        folders = [f"{name}/{n}" for n in self._names(target) if "=" in n] if partition_by else [name]
        columns = [f for f in rows.schema if f.name != partition_by] + [f for f in rows.schema if f.name == partition_by]
        return {"schema": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns), "folders": folders}

    def staged(self, table: str, written: dict) -> DataFrame:
        """Rows written but not yet published."""
        return Store._of(self, {table: written}).read(table)

    def _of(self, tables: dict) -> Store:
        other = object.__new__(Store)
        other.__dict__.update(self.__dict__, record={"tables": tables, "notes": {}})
        return other

    def added(self, table: str, written: dict) -> dict:
        """What the table has, and what was written."""
        return written | {"folders": self.folders(table) + written["folders"]}

    def replaced(self, table: str, written: dict, partitions: set[str]) -> dict:
        """What was written, in place of these partitions (folder names such as ``season=2011``)."""
        kept = [f for f in self.folders(table) if f.rsplit("/", 1)[-1] not in partitions]
        return written | {"folders": kept + written["folders"]}

    def publish(self, tables: dict[str, dict], notes: dict | None = None) -> Store:
        """Make these tables, with all others as they are, the next version; what was written for none of them goes."""
        record = {"tables": self.record["tables"] | tables, "notes": self.record["notes"] | (notes or {})}
        target = self._record_path(self.version + 1)
        system, draft = self._file(f"{self.path}/{RECORDS}/_{uuid.uuid4().hex}")
        out = system.create(draft)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()
        if system.exists(self._file(target)[1]) or not system.rename(draft, self._file(target)[1]):
            system.delete(draft, False)
            raise RuntimeError(f"another writer made version {self.version + 1} of {self.path}")
        used = {f"{self.path}/{table}/{folder.split('/')[0]}" for table, written in tables.items() for folder in written["folders"]}
        self._written = [folder for folder in self._written if folder not in used]
        self.discard()
        return Store(self.spark, self.path)

    def discard(self) -> None:
        """Remove what this object wrote and did not publish."""
        for folder in self._written:
            system, file = self._file(folder)
            system.delete(file, True)
        self._written = []

    def restore(self, version: int) -> Store:
        """Make an earlier version the latest one again."""
        return Store(self.spark, self.path)._restored(Store(self.spark, self.path, version).record)

    def _restored(self, record: dict) -> Store:
        self.record = {"tables": {}, "notes": {}}
        return self.publish(record["tables"], record["notes"])


def partition_of(column: str, value) -> str:
    """The folder name of a partition."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def row_counts(store: Store, tables: list[str]) -> DataFrame:
    """Rows per table (table_name, rows) in the store's version; of a history, only the current ones."""
    parts = []
    for table in tables:
        rows = store.read(table) if table in store.tables() else store.spark.range(0)
        rows = rows.where("is_current") if "is_current" in rows.columns else rows
        parts.append(rows.agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, parts)
