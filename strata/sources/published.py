"""Tables that are replaced as a whole: a new version is written beside the old one, then a pointer switches.

Layout under ``root``:

* ``tables/<name>/<version>/``: the files of one version of a table, never changed once written.
* ``published/``: one short JSON file for every release, naming the folder of every table.  The newest one counts.

A release can hold several tables.  They change together, when its pointer file appears, which Spark's commit
does in one step.  A run that stops earlier leaves folders that no pointer names: readers go on with the
old tables, and the run can simply be repeated.  Readers resolve the pointer once, so a release never changes a
table under a running query.  Superseded folders stay until the storage's own clean-up removes
them; ``unused`` tells which they are.  One run at a time may publish to a root.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

POINTER_SCHEMA = "version bigint, tables map<string,struct<folder:string,schema:string>>"


class PublishedTables:
    """The tables published under one root folder (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointers(self) -> DataFrame:
        try:
            return self.spark.read.schema(POINTER_SCHEMA).json(f"{self.root}/published")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return self.spark.createDataFrame([], POINTER_SCHEMA)

    def current(self) -> tuple[int, dict[str, tuple[str | None, str]]]:
        """The newest release's number (0 for none), and the folder and schema of every table."""
        newest = self._pointers().orderBy(F.desc("version")).first()
        if newest is None:
            return 0, {}
        return newest["version"], {name: (t["folder"], t["schema"]) for name, t in newest["tables"].items()}

    def names(self, prefix: str = "") -> list[str]:
        """Published tables whose name begins with ``prefix``."""
        return sorted(name for name in self.current()[1] if name.startswith(prefix))

    def read(self, *names: str) -> DataFrame:
        """The published rows of one table, or of several with the same columns, in one scan."""
        return read_folders(self.spark, self.current()[1], names)

    def replace(self, **tables: DataFrame) -> PublishedTables:
        """Publish a release of the given tables."""
        release = self.begin()
        for name, df in tables.items():
            release.write(name, df)
        release.publish()
        return self

    def begin(self) -> Release:
        """Start a release; nothing is visible until it is published."""
        return Release(self)

    def unused(self) -> list[str]:
        """Folders of superseded versions, which no reader that starts now will open."""
        _, tables = self.current()
        named = self._pointers().select(F.explode(F.map_values("tables")).alias("t")).select("t.folder").distinct().collect()
        return sorted({r["folder"] for r in named if r["folder"]} - {folder for folder, _ in tables.values()})


def read_folders(spark: SparkSession, tables: dict[str, tuple[str | None, str]], names: tuple[str, ...]) -> DataFrame:
    missing = sorted(set(names) - set(tables))
    if missing or not names:
        raise LookupError(f"table(s) not published: {', '.join(missing) or 'none named'}")
    schema = StructType.fromJson(json.loads(tables[names[0]][1]))
    folders = [tables[name][0] for name in names if tables[name][0]]
    found = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return found.select(*[f"`{name}`" for name in schema.names])  # folders put their partition columns last


class Release:
    """Tables being written, to be published together; all others keep their version."""

    def __init__(self, target: PublishedTables):
        self.target = target
        self.version, self.tables = target.current()
        self.id = uuid.uuid4().hex

    def _folder(self, name: str) -> str:
        return f"{self.target.root}/tables/{name}/{self.id}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table of the release and read it back."""
        df.write.partitionBy(*partition_by).parquet(self._folder(name))
        self.tables[name] = (self._folder(name), df.schema.json())
        return self.read(name)

    def write_each(self, prefix: str, df: DataFrame, column: str, values: list[str]) -> None:
        """Write one table ``prefix``/<value> for each of ``values`` of a column, in one job.

        A value without rows gives an empty table.  Values must be plain names, since they name folders.
        """
        folder, schema = self._folder(prefix), df.drop(column).schema.json()
        df.where(F.col(column).isin(values)).write.partitionBy(column).parquet(folder)
        found = self.target.spark.read.schema(df.schema).parquet(folder).select(column).distinct().collect()
        filled = {r[column] for r in found}
        for value in values:
            self.tables[f"{prefix}/{value}"] = (f"{folder}/{column}={value}" if value in filled else None, schema)

    def read(self, *names: str) -> DataFrame:
        """Tables as they will be once the release is published."""
        return read_folders(self.target.spark, self.tables, names)

    def publish(self) -> int:
        """Switch readers to the tables of this release; returns its number."""
        entries = {name: {"folder": folder, "schema": schema} for name, (folder, schema) in self.tables.items()}
        pointer = self.target.spark.createDataFrame([(self.version + 1, entries)], POINTER_SCHEMA)
        pointer.coalesce(1).write.mode("append").json(f"{self.target.root}/published")
        return self.version + 1
