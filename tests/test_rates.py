"""Current-rate resolution on small hand-made billing rows (values made up for the test)."""

import datetime as dt



from nightwatt.operators import rates
from nightwatt.schemas import RAW_CONNECTIONS, RAW_RATE_HISTORY, struct_of

OPEN = dt.date(1900, 1, 1)


def conns(spark, rows):
    full = [(loc, eq, dt.date(2020, 1, 1), OPEN, status, 1) for loc, eq, status in rows]
    return spark.createDataFrame(full, struct_of(RAW_CONNECTIONS))


def hist(spark, rows):
    return spark.createDataFrame(rows, struct_of(RAW_RATE_HISTORY))


def info_rates(spark, c, h):
    active = rates.active_connections(conns(spark, c))
    eq = spark.createDataFrame([], "equipment_id string, equip_class string")
    info = rates.connection_info(active, eq, rates.current_rate(hist(spark, h), active))
    return sorted((r["location_id"], r["rate1"]) for r in info.collect())


def test_latest_sequence_wins(spark):
    assert info_rates(spark, [("L1", "zz1", "Active")],
                      [("L1", "zz1", 1, "A"), ("L1", "zz1", 2, "B")]) == [("L1", "B")]


def test_history_at_an_inactive_location_is_ignored(spark):
    got = info_rates(spark, [("L1", "zz1", "Active"), ("L2", "zz1", "Disconnected")],
                     [("L1", "zz1", 1, "A"), ("L2", "zz1", 9, "B")])
    assert got == [("L1", "A")]


def test_equipment_active_at_two_locations_gets_one_rate(spark):
    got = info_rates(spark, [("L1", "zz1", "Active"), ("L2", "zz1", "Active")],
                     [("L1", "zz1", 1, "A"), ("L2", "zz1", 2, "B")])
    assert got == [("L1", "B"), ("L2", "B")]


def test_rate_is_inherited_by_a_location_without_history(spark):
    got = info_rates(spark, [("L1", "zz1", "Active"), ("L2", "zz1", "Active")], [("L1", "zz1", 1, "A")])
    assert got == [("L1", "A"), ("L2", "A")]


def test_no_history_keeps_the_row_with_null_rate(spark):
    assert info_rates(spark, [("L1", "zz1", "Active")], [("L9", "zz1", 1, "A")]) == [("L1", None)]


def test_newest_null_rate_gives_null(spark):
    assert info_rates(spark, [("L1", "zz1", "Active")],
                      [("L1", "zz1", 1, "A"), ("L1", "zz1", 2, None)]) == [("L1", None)]


def test_tie_goes_to_greatest_code_and_null_loses(spark):
    got = info_rates(spark, [("L1", "zz1", "Active")],
                     [("L1", "zz1", 2, "A"), ("L1", "zz1", 2, None), ("L1", "zz1", 2, "B")])
    assert got == [("L1", "B")]


def test_duplicate_connection_rows_stay(spark):
    got = info_rates(spark, [("L1", "zz1", "Active"), ("L1", "zz1", "Active")], [("L1", "zz1", 1, "A")])
    assert got == [("L1", "A"), ("L1", "A")]


def test_loose_matching_of_status_and_keys(spark):
    c = conns(spark, [("L1", "ZZ1 ", "ACTIVE "), ("L2", "zz2", " Active"), ("L3", "zz3", "Aktiv"),
                      ("L4", "zz4", None), ("L5", "zz5", "active")])
    active = rates.active_connections(c)
    assert sorted(r["location_id"] for r in active.collect()) == ["L1", "L5"]
    assert sorted(r["location_id"] for r in rates.active_connections(c, exact=True).collect()) == []
    h = hist(spark, [("l1", "zz1", 3, "S100C")])
    cur = rates.current_rate(h, active).collect()
    assert [(r["equipment_key"], r["rate1"]) for r in cur] == [("zz1", "S100C")]


def test_scope_keeps_repeated_history_rows_once_per_row(spark):
    c = conns(spark, [("L1", "zz1", "Active"), ("L1", "zz1", "Active")])
    h = hist(spark, [("L1", "zz1", 1, "A"), ("L1", "zz1", 1, "A"), ("L2", "zz1", 2, "B")])
    scoped = rates.scope_rate_history(h, rates.active_connections(c))
    assert scoped.count() == 2


def test_rate_changes_between_cutoffs(spark):
    c = rates.active_connections(conns(spark, [("L1", "zz1", "Active"), ("L1", "zz2", "Active")]))
    rows = [("L1", "zz1", 1, "A", dt.datetime(2020, 1, 1)), ("L1", "zz1", 2, "B", dt.datetime(2021, 6, 1)),
            ("L1", "zz2", 1, "C", dt.datetime(2020, 1, 1))]
    h = spark.createDataFrame(rows, "location_id string, equipment_id string, connect_seq int, rate1 string, "
                                    "modified_at timestamp_ntz")
    before = rates.current_rate_as_of(h, c, "2021-01-01 00:00:00").collect()
    assert sorted((r["equipment_key"], r["rate1"]) for r in before) == [("zz1", "A"), ("zz2", "C")]
    changes = rates.current_rate_changes(h, c, "2021-01-01 00:00:00", "2022-01-01 00:00:00").collect()
    assert [(r["equipment_key"], r["rate_before"], r["rate_after"]) for r in changes] == [("zz1", "A", "B")]
    assert rates.current_rate_changes(h, c, "2019-01-01 00:00:00", "2019-06-01 00:00:00").count() == 0
    first = rates.current_rate_changes(h, c, "2019-01-01 00:00:00", "2020-06-01 00:00:00").collect()
    assert sorted((r["equipment_key"], r["rate_before"], r["rate_after"]) for r in first) == [
        ("zz1", None, "A"), ("zz2", None, "C")]



def test_exact_comparison_keeps_only_identical_text(spark):
    c = conns(spark, [("L1", "zz1", "Active"), ("L2", "zz2", "ACTIVE"), ("L3", "ZZ3", "Active ")])
    loose = rates.active_connections(c)
    exact = rates.active_connections(c, exact=True)
    assert loose.count() == 3 and [r["location_id"] for r in exact.collect()] == ["L1"]
    h = hist(spark, [("l1", "zz1", 1, "A"), ("L1", "zz1", 2, "B")])
    got = rates.current_rate(h, exact, exact=True).collect()
    assert [(r["equipment_key"], r["rate1"]) for r in got] == [("zz1", "B")]
    got = rates.current_rate(h, loose).collect()
    assert [(r["equipment_key"], r["connect_seq"]) for r in got] == [("zz1", 2)]
