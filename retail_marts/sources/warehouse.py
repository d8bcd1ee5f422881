"""Versioned Parquet tables under one root folder, replaced atomically.

Every write of a table goes to a fresh folder. A small numbered commit file then
names the current folder of every table, so a reader sees either the old or the
new version of a table, never a half-written one, and several tables (cart
headers and their lines) can change in one commit. A write that is cut off
leaves an unreferenced folder and the previous commit still in force.

Keyed tables are split into buckets by a hash of their key. A merge reads and
writes only the buckets that hold keys of its batch; all other files stay as they
are. ``purge`` deletes the folders that this run wrote and no table needs any more.

The folder may be on any Hadoop-compatible file system; all file access goes
through Spark's Hadoop configuration. One writer per root is assumed; its threads may write different tables.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT_NAME = re.compile(r"^(\d{12})\.json$")
# Buckets of a new keyed table. More make small loads cheaper and files smaller; a divisor or
# multiple of spark.sql.shuffle.partitions gives the fewest files.
BUCKETS = 16
# Tables hold long documents that repeat much of each other; JSON has to be readable by any tool, which gzip is.
COMPRESSION = {"parquet": "zstd", "json": "gzip"}
# Folders written by this process, by the root that they belong to.
_written: dict[str, set[str]] = {}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._jvm = jvm
        self._committing = threading.Lock()

    # -- commit records -------------------------------------------------
    def _commit_dir(self):
        return self._Path(f"{self.root}/_commits")

    def _latest_commit(self) -> tuple[int, dict]:
        folder = self._commit_dir()
        if not self._fs.exists(folder):
            return 0, {}
        numbers = []
        for status in self._fs.listStatus(folder):
            match = _COMMIT_NAME.match(status.getPath().getName())
            if match:
                numbers.append(int(match.group(1)))
        if not numbers:
            return 0, {}
        number = max(numbers)
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{number:012d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return number, json.loads(text)

    def tables(self) -> dict[str, dict]:
        """Current entries: table name to ``{"path", "format"}``."""
        return self._latest_commit()[1].get("tables", {})

    def exists(self, name: str) -> bool:
        return name in self.tables()

    def commit(self, updates: dict[str, dict], note: str | None = None) -> None:
        """Make the staged folders in ``updates`` current, all in one step."""
        with self._committing:
            self._commit(updates, note)

    def _commit(self, updates: dict[str, dict], note: str | None) -> None:
        number, state = self._latest_commit()
        tables = dict(state.get("tables", {}))
        tables.update(updates)
        record = {"tables": tables, "note": note}
        payload = bytearray(json.dumps(record, sort_keys=True).encode("utf-8"))
        self._fs.mkdirs(self._commit_dir())
        temp = self._Path(f"{self.root}/_commits/_pending-{uuid.uuid4().hex}")
        out = self._fs.create(temp, False)
        try:
            out.write(payload)
        finally:
            out.close()
        final = self._Path(f"{self.root}/_commits/{number + 1:012d}.json")
        if not self._fs.rename(temp, final):
            raise RuntimeError(f"another writer committed to {self.root}")

    # -- table data -----------------------------------------------------
    def _new_folder(self, name: str) -> str:
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        _written.setdefault(self.root, set()).add(path)
        return path

    def stage(self, name: str, df: DataFrame, fmt: str = "parquet") -> dict:
        """Write ``df`` to a fresh folder of table ``name``; not visible until committed."""
        path = self._new_folder(name)
        df.write.format(fmt).option("compression", COMPRESSION[fmt]).mode("errorifexists").save(path)
        return {name: {"path": path, "format": fmt, "schema": df.schema.json()}}

    def stage_merge(
        self, name: str, batch: DataFrame, keys: list[str],
        merge: Callable[[DataFrame | None, DataFrame], DataFrame], touched: DataFrame | None = None,
    ) -> dict:
        """Stage table ``name`` with ``batch`` merged into it; not visible until committed.

        ``merge`` gets the stored rows that share a bucket with any key of ``touched`` (by default
        of the batch) or None, and the batch; it returns the rows to store in these buckets. Rows
        lie in buckets by their ``keys``. Nothing is written when no bucket is touched.
        """
        entry = self.tables().get(name)
        stored = entry is not None and "buckets" in entry
        count = entry["count"] if stored else BUCKETS
        bucket = F.pmod(F.hash(*keys), F.lit(count))
        old, kept = self.read(name), {}
        if stored:
            # At most one row per bucket.
            hit = {str(r[0]) for r in (batch if touched is None else touched).select(bucket).distinct().collect()}
            if not hit:
                return {}
            kept = {k: path for k, path in entry["buckets"].items() if k not in hit}
            old = self._load(entry, [path for k, path in entry["buckets"].items() if k in hit])
        return self.stage_buckets(name, merge(old, batch), keys, count, kept)

    def stage_buckets(self, name: str, df: DataFrame, keys: list[str], count: int = BUCKETS, kept: dict[str, str] | None = None) -> dict:
        """Write ``df`` to a fresh folder of table ``name`` in buckets by ``keys``, beside those ``kept``; not visible until committed."""
        bucket = F.pmod(F.hash(*keys), F.lit(count))
        path = self._new_folder(name)
        df.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(path, compression=COMPRESSION["parquet"])
        folders = [status.getPath().getName() for status in self._fs.listStatus(self._Path(path))]
        new = {f.split("=")[1]: f"{path}/{f}" for f in folders if f.startswith("bucket=")}
        return {name: {"path": path, "format": "parquet", "schema": df.schema.json(), "buckets": (kept or {}) | new, "count": count}}

    def stage_together(self, rows: DataFrame, key: str, tables: dict[str, list[str]]) -> dict:
        """Stage several new keyed tables from ``rows`` in one write; not visible until committed.

        Column ``table`` names the table that a row is for, and ``tables`` gives the columns of each. All lie in buckets by ``key``.
        """
        first, *others = paths = {name: self._new_folder(name) for name in tables}
        bucket = F.pmod(F.hash(key), F.lit(BUCKETS)).cast("string")
        place = F.when(F.col("table") == first, bucket).otherwise(F.concat_ws("-", "table", bucket))
        rows.withColumn("bucket", place).drop("table").write.partitionBy("bucket").parquet(paths[first], compression=COMPRESSION["parquet"])
        found = [status.getPath().getName() for status in self._fs.listStatus(self._Path(paths[first]))]
        buckets = {first: {f.split("=")[1]: f"{paths[first]}/{f}" for f in found if f.startswith("bucket=") and "-" not in f}}
        for name in others:
            self._fs.mkdirs(self._Path(paths[name]))
            buckets[name] = {f.rsplit("-", 1)[1]: f"{paths[name]}/bucket={f.rsplit('-', 1)[1]}" for f in found if f.startswith(f"bucket={name}-")}
            for number, folder in buckets[name].items():
                if not self._fs.rename(self._Path(f"{paths[first]}/bucket={name}-{number}"), self._Path(folder)):
                    raise RuntimeError(f"could not place {folder}")
        return {name: {"path": paths[name], "format": "parquet", "schema": rows.select(*columns).schema.json(), "buckets": buckets[name], "count": BUCKETS}
                for name, columns in tables.items()}

    def replace(self, name: str, df: DataFrame, fmt: str = "parquet") -> None:
        """Replace table ``name`` in full: stage, then commit."""
        self.commit(self.stage(name, df, fmt), note=f"replace {name}")

    def _load(self, entry: dict, paths: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or StructType.fromJson(json.loads(entry["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(entry["format"]).schema(schema).load(paths)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        entry = self.tables().get(name)
        return None if entry is None else self._load(entry, self.folders(entry), schema)

    @staticmethod
    def folders(entry: dict) -> list[str]:
        """The folders that hold a table's current rows."""
        return list(entry["buckets"].values()) if "buckets" in entry else [entry["path"]]

    def path(self, name: str) -> str | None:
        """The folder that the current version of ``name`` was last written to."""
        entry = self.tables().get(name)
        return entry["path"] if entry else None

    def last_written(self, name: str) -> DataFrame:
        """The rows in the files that the last change of table ``name`` wrote: all rows of the buckets that it touched."""
        entry = self.tables()[name]
        return self._load(entry, [f for f in self.folders(entry) if f == entry["path"] or f.startswith(entry["path"] + "/")])

    def purge(self) -> int:
        """Delete the folders that this process wrote below the root and no current table needs.

        Returns how many were deleted. Current versions are never touched, so a purge that is cut
        off leaves every table readable, and the next one goes on. A reader that still holds an
        older version of a table loses it; open tables anew after a purge. Don't purge during a load.
        """
        needed = {folder for entry in self.tables().values() for folder in self.folders(entry)}
        deleted = 0
        for folder in sorted(_written.get(self.root, ())):
            inside = {path for path in needed if path == folder or path.startswith(folder + "/")}
            if folder in inside:
                continue
            # A folder of buckets may hold some that are still current.
            old = [folder]
            if inside:
                children = [str(status.getPath().toString()) for status in self._fs.listStatus(self._Path(folder)) if status.isDirectory()]
                names = {path.rsplit("/", 1)[1] for path in inside}
                old = [path for path in children if path.rsplit("/", 1)[1] not in names]
            deleted += sum(bool(self._fs.delete(self._Path(path), True)) for path in old)
            if not inside:
                _written[self.root].discard(folder)
        return deleted

    def stored_files(self, name: str) -> DataFrame | None:
        """The rows in all data files in the folder of ``name``, superseded versions included."""
        entry = self.tables().get(name)
        if entry is None:
            return None
        schema = StructType.fromJson(json.loads(entry["schema"]))
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.root}/{name}")

    def exists_path(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    # -- append-only tables ---------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only Parquet folder (one job commit per append)."""
        df.write.mode("append").parquet(f"{self.root}/{name}")

    def read_appended(self, name: str, schema) -> DataFrame:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
