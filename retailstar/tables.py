"""Published tables on plain Parquet, on any Hadoop-compatible filesystem.

A table is a folder of immutable versions. Writing a version never touches
the current one, and a version becomes visible only when its small
``_paths`` file appears, after all of its data files are written. Readers
take the newest version that has one, so they never see a half-written
table, and a failed write leaves the previous version readable.

``_paths`` lists the data folders of the version, so an append publishes a
new version made of the previous folders plus one new folder, without
rewriting anything. An optional ``_schema`` holds the table schema; reading
with it makes columns that older folders lack read as NULL (schema
evolution by added nullable columns).

Changes that belong together, such as moving rows from one table to another,
go through ``publish_together``: their data is written first, then a journal
names all of them, and only then are they published. After a stop in between,
``recover`` publishes the rest, so nothing is lost or repeated.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableStore:
    """Versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = jvm

    # -- small metadata files ---------------------------------------------
    def _write_text(self, path: str, text: str) -> None:
        tmp = self._Path(f"{path}.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._Path(path)):
            raise OSError(f"could not publish {path}")

    def _read_text(self, path: str) -> str | None:
        p = self._Path(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- versions ----------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Published version folders of ``name``, oldest first."""
        d = self._Path(self._table_dir(name))
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            p = st.getPath()
            if st.isDirectory() and self._fs.exists(self._Path(p, "_paths")):
                out.append(p.toString())
        return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])

    def current(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1] if v else None

    def _new_version(self, name: str) -> str:
        return f"{self._table_dir(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def data_paths(self, name: str) -> list[str]:
        cur = self.current(name)
        if cur is None:
            return []
        return [p for p in (self._read_text(f"{cur}/_paths") or "").splitlines() if p]

    def schema(self, name: str) -> T.StructType | None:
        cur = self.current(name)
        text = self._read_text(f"{cur}/_schema") if cur else None
        return T.StructType.fromJson(json.loads(text)) if text else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    # -- reading and writing -----------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The current version of ``name``; raises if it was never published."""
        if self.current(name) is None:
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        paths = self.data_paths(name)
        schema = self.schema(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def _publish(self, name: str, version: str, paths: list[str], schema: T.StructType | None) -> DataFrame:
        if schema is not None:
            self._write_text(f"{version}/_schema", schema.json())
        self._write_text(f"{version}/_paths", "\n".join(paths) + "\n")
        return self.read(name)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as the whole new content of ``name``."""
        version = self._new_version(name)
        data = f"{version}/data"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        return self._publish(name, version, [data], T.StructType.fromJson(json.loads(df.schema.json())))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a version holding the current content plus ``df``. Only the
        new rows are written; earlier folders are referenced."""
        version = self._new_version(name)
        data = f"{version}/data"
        df.write.mode("errorifexists").parquet(data)
        schema = self.schema(name) or df.schema
        return self._publish(name, version, self.data_paths(name) + [data], schema)

    # -- changes to several tables --------------------------------------------
    def stage(self, name: str, df: DataFrame) -> dict:
        """Write ``df`` for ``name`` without publishing it; returns the change
        for ``publish_together``, which adds it to the table. With ``drop``
        set in it, the data folders listed there leave the table."""
        data = f"{self._new_version(name)}/data"
        df.write.mode("errorifexists").parquet(data)
        return {"name": name, "add": [data], "drop": [], "schema": df.schema.json()}

    def stage_partitions(self, name: str, df: DataFrame, column: str, values: list) -> dict:
        """The same for a partitioned table, whose folders of ``values`` ``df`` is
        to replace. Rows read from such folders still lie together, so they are
        written without another shuffle."""
        data, touched = f"{self._new_version(name)}/data", {f"{column}={v}" for v in values}
        df.write.mode("errorifexists").partitionBy(column).parquet(data)
        drop = [p for p in self.data_paths(name) if p.rstrip("/").rsplit("/", 1)[-1] in touched]
        return {"name": name, "add": _partition_folders(self, data, column), "drop": drop, "schema": df.drop(column).schema.json()}

    def stage_marked(self, name: str, df: DataFrame, mark: str, columns: list[str]) -> tuple[dict, DataFrame]:
        """Write all rows of ``df`` in one pass, of which those where the boolean
        column ``mark`` is true are for ``name``, with ``columns``. Returns the
        change for ``publish_together``, and all rows as written.

        Each task keeps one file open per kind of row, so that no rows are sorted
        or shuffled to tell them apart."""
        data, conf = f"{self._new_version(name)}/data", self.spark.conf
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = conf.get(writers)
        conf.set(writers, "2")
        try:
            df.write.mode("errorifexists").partitionBy(mark).parquet(data)
        finally:
            conf.set(writers, before)
        add = [p for p in _partition_folders(self, data, mark) if p.endswith("=true")]
        rows = self.spark.read.schema(df.schema).parquet(data)
        return {"name": name, "add": add, "drop": [], "schema": df.select(*columns).schema.json()}, rows

    def publish(self, change: dict, keep: bool) -> DataFrame:
        """Publish one staged change on its own, as the whole table or, with ``keep``, beside its rows."""
        name, schema = change["name"], T.StructType.fromJson(json.loads(change["schema"]))
        earlier = self.data_paths(name) if keep else []
        return self._publish(name, self._new_version(name), earlier + change["add"], keep and self.schema(name) or schema)

    def publish_together(self, changes: list[dict]) -> None:
        """Publish staged changes so that after a stop all of them, or none, take effect."""
        self._write_text(f"{self.root}/_journal/{time.time_ns():020d}", json.dumps(changes))
        self.recover()

    def recover(self) -> None:
        """Publish what a stopped ``publish_together`` left over. Jobs that
        use it call this first."""
        folder = self._Path(f"{self.root}/_journal")
        names = {st.getPath().getName() for st in self._fs.listStatus(folder)} if self._fs.exists(folder) else set()
        for entry in sorted(n for n in names if n.isdigit() and f"{n}-done" not in names):
            for c in json.loads(self._read_text(f"{self.root}/_journal/{entry}")):
                paths = self.data_paths(c["name"])
                new = [p for p in paths if p not in c["drop"] and p not in c["add"]] + c["add"]
                if set(new) != set(paths) or not self.exists(c["name"]):
                    schema = self.schema(c["name"]) or T.StructType.fromJson(json.loads(c["schema"]))
                    self._publish(c["name"], self._new_version(c["name"]), new, schema)
            self._write_text(f"{self.root}/_journal/{entry}-done", "")

    def evolve(self, name: str, schema: T.StructType) -> DataFrame:
        """Create ``name`` empty with ``schema`` if absent, or publish a
        version whose schema adds the missing columns as nullable. Existing
        columns and data are kept; old rows read NULL in new columns."""
        current = self.schema(name)
        if current is None and not self.exists(name):
            empty = self.spark.createDataFrame([], schema)
            return self.replace(name, empty)
        current = current or self.read(name).schema
        have = {f.name for f in current.fields}
        added = [T.StructField(f.name, f.dataType, True) for f in schema.fields if f.name not in have]
        if not added:
            return self.read(name)
        wider = T.StructType(current.fields + added)
        version = self._new_version(name)
        return self._publish(name, version, self.data_paths(name), wider)


def _spread(df: DataFrame, column: str, spread: int) -> DataFrame:
    """Rows of one ``column`` value go to ``spread`` tasks, so each folder
    gets ``spread`` files: 1 for small tables, more when a folder would
    otherwise be too large for one task. 0 leaves the rows where they are,
    for those that are already brought together by ``column``."""
    if not spread:
        return df
    from pyspark.sql import functions as F

    salt = F.pmod(F.xxhash64(*df.columns), F.lit(spread))
    return df.repartition(F.col(column), salt)


def replace_partitioned(store: TableStore, name: str, df: DataFrame, column: str, spread: int = 1) -> DataFrame:
    """Publish ``df`` written as one folder per value of ``column``; each
    folder is listed on its own, so later versions can swap single folders."""
    version = store._new_version(name)
    data = f"{version}/data"
    _spread(df, column, spread).write.mode("errorifexists").partitionBy(column).parquet(data)
    folders = _partition_folders(store, data, column)
    return store._publish(name, version, folders, T.StructType([f for f in df.schema.fields if f.name != column]))


def rewrite_partitions(
    store: TableStore, name: str, df: DataFrame, column: str, values: list, spread: int = 1
) -> DataFrame:
    """Publish a version in which the folders of ``values`` are replaced by
    ``df`` (rows of exactly those values); every other folder is kept as is."""
    version = store._new_version(name)
    data = f"{version}/data"
    _spread(df, column, spread).write.mode("errorifexists").partitionBy(column).parquet(data)
    touched = {f"{column}={v}" for v in values}
    kept = [p for p in store.data_paths(name) if p.rstrip("/").rsplit("/", 1)[-1] not in touched]
    return store._publish(name, version, kept + _partition_folders(store, data, column), store.schema(name))


def append_partitioned(store: TableStore, name: str, df: DataFrame, column: str, spread: int = 1) -> DataFrame:
    """Publish a version with the rows of ``df`` in folders of their own beside all earlier ones."""
    return rewrite_partitions(store, name, df, column, [], spread)


def read_partitions(store: TableStore, name: str, column: str, values: list) -> DataFrame:
    """Rows of a partitioned table from the folders of ``values`` only."""
    wanted = {f"{column}={v}" for v in values}
    paths = [p for p in store.data_paths(name) if p.rstrip("/").rsplit("/", 1)[-1] in wanted]
    schema = store.schema(name)
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def _partition_folders(store: TableStore, data: str, column: str) -> list[str]:
    d = store._Path(data)
    if not store._fs.exists(d):
        return []
    return sorted(
        st.getPath().toString()
        for st in store._fs.listStatus(d)
        if st.isDirectory() and st.getPath().getName().startswith(f"{column}=")
    )


def materialize(store: TableStore, df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Publish a model as a session view (recomputed on every read) or as a
    fully rebuilt table version; returns what readers will see."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return store.spark.table(name)
    if kind == "table":
        return store.replace(name, df)
    raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
