"""Versioned tables with atomic replacement.

A stored table is a folder of versions. Each write goes to a fresh data folder that no
reader looks at; only after Spark has committed every file does a small commit marker,
``<table>/_commits/<time>~<version>.json``, name that folder. Readers resolve a table through
its newest marker, so they see either the old version or the new one in full, never a
partial or empty table. A write that dies half-way leaves an unreferenced folder and no
marker. Nothing is deleted or overwritten; old versions stay readable until an operator
removes them.

A version may consist of parts, each a folder of its own, some of them written by earlier
versions: ``nightwatt.sources.buckets`` replaces the parts that a change touches, and
``nightwatt.sources.appends`` adds parts and merges small ones.

Versions are named by their run, and the one committed last is the current one. Writing a
version that is already committed is a no-op that returns the existing commit, which is what
lets an interrupted run resume.

Markers are written with Arrow's file system layer, so the root may be a local path or
any URI Arrow understands (``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIME = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class Part:
    path: str
    rows: int


@dataclass(frozen=True)
class Commit:
    table: str
    version: str
    path: str
    rows: int
    fmt: str
    extra: dict
    parts: dict[str, Part] | None = None
    schema: str | None = None


def _arrow_uri(path: str) -> str:
    """``path`` as Arrow reads it. Spark writes local folders as ``/x``, ``file:/x`` and
    ``file:///x``; all three name the same folder."""
    if path.startswith(("s3a://", "s3n://")):
        return "s3://" + path.split("://", 1)[1]
    if path.startswith("file:") or "://" not in path:
        return "file:///" + path.removeprefix("file:").lstrip("/")
    return path


class TableStore:
    """Versioned Parquet (or CSV) tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs, self._base = pafs.FileSystem.from_uri(_arrow_uri(self.root))

    def _commit_dir(self, table: str) -> str:
        return f"{self._base}/{table}/_commits"

    def data_path(self, table: str, version: str) -> str:
        """A fresh data folder for one write attempt of ``version``."""
        return f"{self.root}/{table}/data/{version}.{uuid.uuid4().hex[:8]}"

    # markers ----------------------------------------------------------------------------
    def _put(self, folder: str, name: str, doc: dict) -> None:
        """Write a small document in one step: under a temporary name that is then renamed
        where the file system can rename atomically; on object stores a single object write
        is already atomic."""
        self._fs.create_dir(folder, recursive=True)
        body, final = json.dumps(doc).encode(), f"{folder}/{name}.json"
        renames = isinstance(self._fs, (pafs.LocalFileSystem, pafs.HadoopFileSystem))
        target = f"{folder}/.{uuid.uuid4().hex}.tmp" if renames else final
        with self._fs.open_output_stream(target) as out:
            out.write(body)
        if renames:
            self._fs.move(target, final)

    def _documents(self, folder: str) -> dict[str, str]:
        """Name -> path of the documents in ``folder``, in the order of their names."""
        found = self._fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
        return {i.base_name[:-len(".json")]: i.path for i in sorted(found, key=lambda i: i.base_name)
                if i.type == pafs.FileType.File and i.base_name.endswith(".json") and not i.base_name.startswith(".")}

    def _load(self, path: str) -> dict:
        with self._fs.open_input_stream(path) as src:
            return json.loads(src.read().decode())

    def _markers(self, table: str) -> dict[str, str]:
        """Version -> path of its marker, the first committed first."""
        return {name.split("~", 1)[1]: path for name, path in self._documents(self._commit_dir(table)).items()}

    def commit(self, table: str, version: str, path: str, rows: int, fmt: str = "parquet",
               parts: dict[str, Part] | None = None, schema: T.StructType | None = None, **extra) -> Commit:
        """Publish ``path``, or the folders of ``parts``, as ``version`` of ``table``."""
        schema_text = schema.json() if schema is not None else None
        now = datetime.now(timezone.utc).strftime(_TIME)
        last = max((name.split("~", 1)[0] for name in self._documents(self._commit_dir(table))), default="")
        # of two commits within the clock's resolution, or across a clock that was set back, the later one wins
        time = now if now > last else f"{last}0"
        self._put(self._commit_dir(table), f"{time}~{version}", {
            "table": table, "version": version, "path": path, "rows": int(rows), "format": fmt,
            "parts": None if parts is None else {name: [p.path, p.rows] for name, p in parts.items()},
            "schema": schema_text, "extra": extra})
        return Commit(table, version, path, int(rows), fmt, extra, parts, schema_text)

    def get(self, table: str, version: str | None = None) -> Commit | None:
        """The commit of ``version``, or of the newest version; None if there is none."""
        markers = self._markers(table)
        if version is None and markers:
            version = list(markers)[-1]
        if version not in markers:
            return None
        meta = self._load(markers[version])
        parts = meta.get("parts")
        return Commit(table, version, meta["path"], meta["rows"], meta.get("format", "parquet"), meta.get("extra", {}),
                      None if parts is None else {name: Part(*p) for name, p in parts.items()}, meta.get("schema"))

    def versions(self, table: str) -> list[str]:
        """Committed versions of ``table``, the first committed first.

        The order is that of the commits, not of the names: a run that stopped and was
        resumed commits late under an early name, and is then the current one.
        """
        return list(self._markers(table))

    # data -------------------------------------------------------------------------------
    def stage(self, df: DataFrame, table: str, version: str, partition_by: list[str] | None = None,
              fmt: str = "parquet", options: dict | None = None,
              observe: dict | None = None) -> tuple[str, dict]:
        """Write ``df`` to a fresh data folder of ``table`` without publishing it.

        Returns the folder and the metrics observed during the write: ``_rows`` (the row
        count) plus the named aggregate expressions of ``observe``, all computed in the
        same pass as the write. Nothing is visible to readers until ``commit``.
        """
        path = self.data_path(table, version)
        obs = Observation(f"write_{uuid.uuid4().hex[:12]}")
        metrics = {"_rows": F.count(F.lit(1))}
        metrics.update(observe or {})
        watched = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
        writer = watched.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path, dict(obs.get)

    def write(self, df: DataFrame, table: str, version: str, partition_by: list[str] | None = None,
              fmt: str = "parquet", options: dict | None = None, observe: dict | None = None,
              **extra) -> Commit:
        """Write ``df`` as ``version`` of ``table`` and commit it (see ``stage``)."""
        done = self.get(table, version)
        if done is not None:
            return done
        path, seen = self.stage(df, table, version, partition_by, fmt, options, observe)
        stats = {k: v for k, v in seen.items() if k != "_rows"}
        return self.commit(table, version, path, seen["_rows"], fmt, **extra, **stats)

    def read(self, table: str, version: str | None = None, options: dict | None = None,
             schema=None) -> DataFrame:
        """The rows of ``version`` of ``table`` (default: the newest)."""
        c = self.get(table, version)
        if c is None:
            raise LookupError(f"table {table!r} has no committed version"
                              + (f" {version!r}" if version else ""))
        if c.parts is not None:
            return self.read_parts(c, c.parts)
        reader = self.spark.read.format(c.fmt).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(c.path)

    def read_parts(self, commit: Commit, names) -> DataFrame:
        """The rows of some parts of a version."""
        schema = T.StructType.fromJson(json.loads(commit.schema))
        folders = [commit.parts[name].path for name in names]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(commit.fmt).load(folders)

    def has(self, table: str, version: str | None = None) -> bool:
        return self.get(table, version) is not None

    # small documents (run manifests) ------------------------------------------------------
    def put_document(self, name: str, doc: dict) -> None:
        self._put(f"{self._base}/_runs", name, doc)

    def documents(self) -> dict[str, dict]:
        return {name: self._load(path) for name, path in self._documents(f"{self._base}/_runs").items()}
