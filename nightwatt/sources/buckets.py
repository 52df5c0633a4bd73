"""Stored tables that are changed in place, bucket by bucket.

Rows are dealt to buckets by the hash of their key. A merge reads and writes only the
buckets that hold a changed key; the new version lists the folder of every bucket, and those
that were not touched keep the folder of an earlier version. What a run costs thus follows
from its changes, not from the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatt.sources.store import Commit, Part, TableStore

#: Rows that a bucket should hold, and the fewest buckets of a table.
BUCKET_ROWS, FEWEST = 1_000_000, 16


@dataclass
class BucketedTable:
    """A table of ``store`` whose rows are told apart by the ``key`` expressions."""

    store: TableStore
    name: str
    key: list[Column]
    bucket_rows: int = BUCKET_ROWS

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")

    def _buckets_for(self, rows: int) -> int:
        buckets = FEWEST
        while buckets * self.bucket_rows < rows:
            buckets *= 2
        return buckets

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], version: str,
              observe: dict | None = None, notes: Callable[[dict], dict] = dict) -> Commit:
        """Commit ``combine(stored rows, changes)`` as ``version``.

        ``combine`` sees the stored rows of the touched buckets, None for a new table, and
        must neither change keys nor mix rows of different ones. ``changes`` has the key
        columns and must give the same rows whenever it is read. ``notes`` turns what
        ``observe`` saw in the written rows into what is stored with the commit. A table that
        has outgrown its buckets fourfold is dealt out anew, which rewrites it once.
        """
        last = self.store.get(self.name)
        if last and self.store.has(self.name, version):
            return self.store.get(self.name, version)
        buckets = last.extra["buckets"] if last else None
        changed = self._changed(changes, buckets) if last else {0: changes.count()}
        rows = sum(changed.values()) + (last.rows if last else 0)
        if last is None or rows > 4 * buckets * self.bucket_rows:
            buckets, read, kept = self._buckets_for(rows), last.parts if last else {}, {}
        else:
            read = {b: p for b, p in last.parts.items() if int(b) in changed}
            kept = {b: p for b, p in last.parts.items() if int(b) not in changed}
        merged = combine(self.store.read_parts(last, read) if last else None, changes)
        path, seen = self.store.stage(merged.withColumn("_bucket", self._bucket(buckets)).repartition("_bucket"),
                                      self.name, version, partition_by=["_bucket"], observe=observe)
        written = self.store.spark.read.parquet(path).groupBy("_bucket").count().collect() if seen.pop("_rows") else []
        parts = kept | {str(b): Part(f"{path}/_bucket={b}", n) for b, n in written}
        return self.store.commit(self.name, version, path, sum(p.rows for p in parts.values()), parts=parts,
                                 schema=merged.schema, buckets=buckets, **notes(seen))

    def beside(self, rows: DataFrame) -> DataFrame:
        """The stored rows of the buckets that ``rows``, which have the key columns, fall into."""
        last = self.store.get(self.name)
        touched = self._changed(rows, last.extra["buckets"])
        return self.store.read_parts(last, [b for b in last.parts if int(b) in touched])

    def _changed(self, changes: DataFrame, buckets: int) -> dict[int, int]:
        """Changed rows per touched bucket."""
        return {b: n for b, n in changes.groupBy(self._bucket(buckets)).count().collect()}
