"""A folder of Parquet tables that are replaced atomically.

Every replace writes a new version of the table in a folder of its own, then
adds one manifest entry, also in a folder of its own, that names the version.
Readers always resolve a table through the manifest, so they see either the
previous complete table or the new complete one, never a half-written folder.
A write stopped part-way leaves the manifest untouched, and running it again
gives the result of one clean run. No two writes share a folder, so several
applications may publish at once; of the same table, the last entry counts.
Versions that are no longer current stay readable for frames that use them;
removing them is left to the storage's retention rules.

Writing and publishing can be separate steps. A version written under a key is
noted in a journal, and the same key finds it again after a stop, so finished
tables are not built twice. A table may also consist of parts with a version
each, so that new rows for one part leave the files of the others alone.
"""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.civmetrics.warehouse.dir"

_PUBLISH_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()


def _publish_lock(root: str) -> threading.RLock:
    with _LOCKS_GUARD:
        return _PUBLISH_LOCKS.setdefault(root, threading.RLock())

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("slot", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published_ns", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("tag", T.StringType()),
])


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Resolve the warehouse folder: an explicit root, the session setting
    ``spark.civmetrics.warehouse.dir``, or a ``civmetrics`` folder under the
    session's ``spark.sql.warehouse.dir``."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/civmetrics"


class Warehouse:
    """Named tables under one root folder with atomic replacement."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = warehouse_root(spark, root)
        self.run_id = uuid.uuid4().hex
        self._published: dict[str, dict] = {}

    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _slot_path(self, name: str, slot: str) -> str:
        return f"{self.root}/{name}/slot={slot}"

    def _manifest(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(_MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(self._manifest_path))
        except AnalysisException as exc:  # the manifest does not exist before the first publish
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _current_entry(self, name: str):
        if name in self._published:
            return self._published[name]
        manifest = self._manifest()
        if manifest is None:
            return None
        latest = F.max_by(F.struct("slot", "row_count", "tag"), F.struct("published_ns", "run_id"))
        entry = manifest.where(F.col("table_name") == name).agg(latest.alias("entry")).first()["entry"]
        return entry.asDict() if entry else None

    def _current_slot(self, name: str) -> str | None:
        entry = self._current_entry(name)
        return entry["slot"] if entry else None

    def tag(self, name: str) -> str | None:
        """The tag published with the current version of ``name`` (or None)."""
        entry = self._current_entry(name)
        return entry["tag"] if entry else None

    def exists(self, name: str) -> bool:
        return self._current_slot(name) is not None

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> int:
        """Write ``df`` as the new content of table ``name``; return its row count.

        ``tag`` is stored with the published version (for example the last
        stream batch folded into it) and read back with :meth:`tag`.
        """
        return self.replace_all({name: df}, tag=tag)[name]

    def replace_all(self, tables: dict[str, DataFrame], tag: str | None = None) -> dict[str, int]:
        """Write several tables, then publish them together in one manifest file.

        Readers see either all previous versions or all new ones. Row counts
        are observed while writing (metrics of the write's own tasks, counted
        once per successful task), so no second pass over the data runs.
        """
        with _publish_lock(self.root):
            return self._replace_all(tables, tag)

    def _replace_all(self, tables: dict[str, DataFrame], tag: str | None) -> dict[str, int]:
        versions = self.write_all(tables)
        self.publish(versions, tag)
        return {name: versions[name]["row_count"] for name in tables}

    def write_all(self, tables: dict[str, DataFrame], key: str | None = None) -> dict[str, dict]:
        """Write a new version of each table without publishing it; returns slot and row_count of each.

        With ``key``, tables that were written in full under the same key before
        are not written again: the key should stand for all that their content
        depends on.
        """
        done = self._journal(key) if key else {}
        version = self._new_version()

        def write(name: str) -> dict:
            observed = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
            tables[name].observe(observed, F.count(F.lit(1)).alias("rows")).write.parquet(self._slot_path(name, version))
            rows = int(observed.get["rows"])
            if key:
                files, path = self._files(f"{self.root}/_journal/{key}/{name}/{version}.{rows}")
                files.createNewFile(path)
            return {"slot": version, "row_count": rows}

        # Independent tables are written as concurrent Spark jobs, so a small
        # table's write does not wait behind a large one's.
        missing = [name for name in tables if name not in done]
        with ThreadPoolExecutor(max_workers=min(len(missing), 4) or 1) as pool:
            done |= dict(zip(missing, pool.map(write, missing)))
        return {name: done[name] for name in tables}

    @staticmethod
    def _new_version() -> str:
        return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def _files(self, path: str):
        """The file system of ``path``, and the path as it takes it."""
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), where

    def _names_in(self, path: str) -> list[str]:
        files, where = self._files(path)
        return sorted(f.getPath().getName() for f in files.listStatus(where)) if files.exists(where) else []

    def _journal(self, key: str) -> dict[str, dict]:
        """Versions written under ``key`` whose files are still there."""
        found = {}
        for name in self._names_in(f"{self.root}/_journal/{key}"):
            for note in self._names_in(f"{self.root}/_journal/{key}/{name}"):
                slot, rows = note.rsplit(".", 1)
                files, success = self._files(f"{self._slot_path(name, slot)}/_SUCCESS")
                if files.exists(success):
                    found[name] = {"slot": slot, "row_count": int(rows)}
        return found

    def version(self, name: str, written: dict) -> DataFrame:
        """Read a version that :meth:`write_all` returned, published or not."""
        return self.spark.read.parquet(self._slot_path(name, written["slot"]))

    def publish(self, versions: dict[str, dict], tag: str | None = None) -> None:
        """Make all ``versions`` current in one step."""
        with _publish_lock(self.root):
            self._published.clear()  # another writer of this application may have published since
            now = time.time_ns()
            entries = [(name, v["slot"], v["row_count"], now, self.run_id, tag) for name, v in versions.items()]
            self.spark.createDataFrame(entries, _MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{self._manifest_path}/{self._new_version()}")
            self._published.update({name: v | {"tag": tag} for name, v in versions.items()})

    def write_parts(self, name: str, df: DataFrame, by: str, parts: list[int | None]) -> dict[str, dict]:
        """Write new versions of the ``parts`` of a table: all its rows whose ``by`` column has one of these values.

        The versions are to be published like any others; a part without rows becomes empty.
        """
        written = self.write_outcomes(name, df.withColumn("outcome", F.coalesce(F.col(by).cast("string"), F.lit("none"))))
        labels = [f"{name}/{'none' if p is None else p}" for p in parts]
        return {p: {"slot": None, "row_count": 0} for p in labels} | written

    def write_outcomes(self, name: str, df: DataFrame, balanced: bool = True) -> dict[str, dict]:
        """Write ``df`` in one pass, split by its ``outcome`` column; returns a version of each part that has rows.

        ``balanced`` moves rows first, to files of even size; leave it out for rows already spread evenly.
        """
        version = self._new_version()
        rows = df.withColumnRenamed("outcome", "part")
        (rows.hint("rebalance", "part") if balanced else rows).write.partitionBy("part").parquet(self._slot_path(name, version))
        there = [folder[5:] for folder in self._names_in(self._slot_path(name, version)) if folder.startswith("part=")]
        return {f"{name}/{p}": {"slot": version, "row_count": None} for p in there}

    def parts(self, name: str, parts: list[int | None] | None = None, among: dict[str, dict] | None = None) -> DataFrame | None:
        """Read the current parts of a table, or only the given ones; None if they hold no rows.

        ``among`` names written versions to read instead of the current ones.
        """
        if among is None:
            manifest = self._manifest()
            if manifest is None:
                return None
            latest = F.max_by(F.struct("slot", "row_count"), F.struct("published_ns", "run_id")).alias("entry")
            among = {r["table_name"]: r["entry"].asDict() for r in manifest.where(F.col("table_name").startswith(f"{name}/"))
                     .groupBy("table_name").agg(latest).collect()}
        wanted = None if parts is None else {f"{name}/{'none' if p is None else p}" for p in parts}
        paths = [f"{self._slot_path(name, v['slot'])}/part={table.rsplit('/', 1)[1]}" for table, v in sorted(among.items())
                 if table.startswith(f"{name}/") and v["row_count"] != 0 and (wanted is None or table in wanted)]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("slot") if paths else None

    def location(self, name: str) -> str:
        """Folder of the last published version of table ``name``."""
        slot = self._current_slot(name)
        if slot is None:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self._slot_path(name, slot)

    def table(self, name: str) -> DataFrame:
        """Read the last published version of table ``name``."""
        return self.spark.read.parquet(self.location(name))
