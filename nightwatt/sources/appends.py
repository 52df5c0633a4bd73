"""Stored tables that grow by small appends.

Every append becomes a part of its own and is visible at once. Whenever ``fan`` parts of one
generation have gathered, they are merged into a part of the next, so that a table of n
appends is read from fewer than ``fan`` parts per generation, log n in all. A merge is a
commit like any other: readers of the version before go on reading its parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from nightwatt.session import new_run_id
from nightwatt.sources.store import Commit, Part, TableStore


def _generation(name: str) -> int:
    return int(name.split("-", 1)[0])


def append(store: TableStore, df: DataFrame, table: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
           fan: int = 8, **extra) -> Commit:
    """Add the rows of ``df`` to ``table``; one writer at a time.

    ``merge`` may reduce the rows of merged parts, for instance to the latest one of each
    key; it must give the same table whichever parts it is applied to, and keep the columns.
    Parts are merged after the append is committed: a run that stops in between leaves them
    to the next append. ``extra`` is stored with the commit.
    """
    last = store.get(table)
    version = new_run_id()
    path, seen = store.stage(df, table, version)
    parts = dict(last.parts) if last else {}
    if seen["_rows"]:
        parts[f"0-{version}"] = Part(path, seen["_rows"])
    done = store.commit(table, version, path, sum(p.rows for p in parts.values()), parts=parts, schema=df.schema, **extra)
    generation = 0
    while True:
        due = [name for name in done.parts if _generation(name) == generation]
        if len(due) < fan:
            return done
        done = _merged(store, done, due, generation + 1, merge)
        generation += 1


def _merged(store: TableStore, last: Commit, due: list[str], generation: int, merge) -> Commit:
    """``last`` with the parts ``due`` merged into one of ``generation``."""
    version = new_run_id()
    rows = merge(store.read_parts(last, due))
    path, seen = store.stage(rows, last.table, version)
    parts = {name: part for name, part in last.parts.items() if name not in due}
    parts[f"{generation}-{version}"] = Part(path, seen["_rows"])
    return store.commit(last.table, version, path, sum(p.rows for p in parts.values()), parts=parts, schema=rows.schema, **last.extra)
