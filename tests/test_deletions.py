"""Connections kept current from changes and deletions, against a plain dictionary."""

import itertools
import os
import tempfile
from datetime import date, datetime

import pytest

from nightwatt.plans import deletions
from nightwatt.sources.store import TableStore
from nightwatt.sources.tables import read_source

CONNECTION = ("location string, equipment string, connection_date date, disconnection_date date, "
              "connection_status string, consumption decimal(12,3), modified_at timestamp_ntz")
DELETION = "deletion_id bigint, location string, equipment string, deleted_at timestamp_ntz"


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, tempfile.mkdtemp(prefix="deletions-", dir=scratch))


def day(n):
    return datetime(2024, 1, n)


def connection(location, equipment, modified, connected=None):
    return location, equipment, connected, None, "Active", None, modified


# made-up connections: re-entered, deleted at the same instant, without a date, without a location
CONNECTIONS = [
    connection("L1", "ZZ1", day(1)), connection("l1 ", "zz1", day(5)),
    connection("L2", "ZZ2", day(3)), connection("L3", "ZZ3", day(3)), connection("L3", "ZZ3", day(3)),
    connection("L4", "ZZ4", None), connection(None, "ZZ5", day(2)), connection("L6", "AB6", day(2)),
    connection("L7", "ZZ7", day(2), date(2020, 1, 1)), connection("L7", "ZZ7", day(2), date(2021, 1, 1)),
]
DELETIONS = [
    (1, "L1", "ZZ1", day(4)), (2, "L2", "ZZ2 ", day(3)), (3, "L3", "ZZ3", day(2)), (4, "L4", "ZZ4", day(9)),
    (5, None, "ZZ5", day(9)), (6, "L9", "ZZ9", day(9)), (7, "L2", "ZZ2", day(1)), (8, "L7", None, day(9)),
]


def expected(connections, deleted):
    """{key: (modified_at, connection_date)} of the connections that exist."""
    def key(location, equipment):
        return location and location.rstrip(" ").lower(), equipment and equipment.rstrip(" ").lower()
    latest, gone = {}, {}
    for location, equipment, connected, _, _, _, modified in connections:
        if equipment and equipment.lower().startswith("zz"):
            k = key(location, equipment)
            latest[k] = max(latest.get(k, ()), ((modified or datetime.min), (connected or date.min)))
    for _, location, equipment, at in deleted:
        if location and equipment:
            gone[key(location, equipment)] = max(gone.get(key(location, equipment), at), at)
    return {k: v for k, v in latest.items()
            if v[0] == datetime.min or k not in gone or gone[k] < v[0]}


def found(df):
    rows = df.collect()
    out = {(r.location_id and r.location_id.rstrip(" ").lower(), r.equipment_id.rstrip(" ").lower()):
           (r.modified_at or datetime.min, r.connection_date or date.min) for r in rows}
    assert len(out) == len(rows)
    return out


def test_any_order_of_arrival_gives_the_same_connections(spark, scratch):
    want = expected(CONNECTIONS, DELETIONS)
    assert len(want) == 5
    halves = [(slice(0, 5), slice(0, 0)), (slice(0, 5), slice(0, 8)), (slice(5, 10), slice(0, 8))]
    for order in itertools.permutations(halves, 2):
        store = TableStore(spark, tempfile.mkdtemp(prefix="deletions-", dir=scratch))
        for some, deleted in [*order, (slice(0, 10), slice(0, 8))]:
            version = deletions.sync_run(spark.createDataFrame(CONNECTIONS[some], CONNECTION),
                                         spark.createDataFrame(DELETIONS[deleted], DELETION), store)
        assert found(deletions.existing_connections(store.read(deletions.SYNCED_TABLE, version))) == want


def test_late_version_does_not_bring_a_deleted_connection_back(spark, store):
    gone = spark.createDataFrame([(1, "L1", "ZZ1", day(8))], DELETION)
    newer, older = connection("L2", "ZZ2", day(9)), connection("L1", "ZZ1", day(2))
    deletions.sync_run(spark.createDataFrame([newer], CONNECTION), gone, store)
    version = deletions.sync_run(spark.createDataFrame([newer, older], CONNECTION), gone, store)
    assert set(found(deletions.existing_connections(store.read(deletions.SYNCED_TABLE, version)))) == {("l2", "zz2")}


def test_only_new_rows_are_read_and_nothing_is_written_without_news(spark, store):
    rows, none = CONNECTIONS[:3], spark.createDataFrame([], DELETION)
    first = deletions.sync_run(spark.createDataFrame(rows, CONNECTION), none, store)
    assert deletions.sync_run(spark.createDataFrame(rows, CONNECTION), none, store) == first
    seen = store.get(deletions.SYNCED_TABLE).extra["changes"]
    later = spark.createDataFrame([*rows, connection("L8", "ZZ8", day(7))], CONNECTION)
    assert [r.location for r in deletions.unread_rows(later, "modified_at", seen)[0].collect()] == ["L8"]
    late = spark.createDataFrame([*rows, connection("L8", "ZZ8", day(2))], CONNECTION)
    assert deletions.unread_rows(late, "modified_at", seen)[0].count() == 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, store, data_dir, folder):
    source = os.path.join(data_dir, folder)
    connections = [tuple(r) for r in read_source(spark, source, "connection_master").select(
        "location", "equipment", "connection_date", "disconnection_date", "connection_status", "consumption", "modified_at").collect()]
    deleted = [tuple(r) for r in read_source(spark, source, "connection_deletions").select(
        "deletion_id", "location", "equipment", "deleted_at").collect()]
    want = expected(connections, deleted)
    assert 0 < len(want) < len(expected(connections, []))
    assert found(deletions.sync_connections_with_deletes(spark, source, store)) == want
