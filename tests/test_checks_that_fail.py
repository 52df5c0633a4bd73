"""The data checks on rows that break them (all values made up for the test)."""

from nightwatt.cli import available, job_options
from nightwatt.operators import quality

CONNECTIONS = "location_id string, equipment_id string"


def test_null_keys_are_counted_per_column(spark):
    connections = spark.createDataFrame([("L1", "zz1"), (None, "zz2"), (None, None), ("L3", None), ("L4", None)], CONNECTIONS)
    equipment = spark.createDataFrame([("zz1", "a"), (None, "b")], "equipment_id string, equip_class string")
    history = spark.createDataFrame([("zz1",)], "equipment_id string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in quality.check_not_null(connections, equipment, history).collect()}
    assert got == {("raw_connections", "location_id"): (2, "fail"), ("raw_connections", "equipment_id"): (3, "fail"),
                   ("raw_equipment", "equipment_id"): (1, "fail"), ("raw_rate_history", "equipment_id"): (0, "pass")}


def test_equipment_repeats_in_any_spelling(spark):
    rows = [("zz1",), ("ZZ1 ",), ("Zz1",), (" zz1",), ("zz2",), (None,), (None,)]
    equipment = spark.createDataFrame(rows, "equipment_id string")
    assert [tuple(r) for r in quality.check_unique_equipment(equipment).collect()] == [("zz1", 3)]
    assert [(r.check_id, r.failures, r.status) for r in quality.equipment_checks(equipment).collect()] == [(3, 1, "fail"), (4, 2, "fail")]


def test_unresolved_energy_is_a_warning(spark):
    rental = spark.createDataFrame([("5",), (None,), ("0",), (None,)], "KWH string")
    street = spark.createDataFrame([("5",)], "kWh string")
    got = [tuple(r) for r in quality.check_unresolved_kwh(rental, street, 3).collect()]
    assert sorted(got) == [("rental", 3, 4, 2, "warn"), ("street", 3, 1, 0, "pass")]


def test_contract_counts_each_broken_rule(spark):
    long = "x" * 33
    connections = spark.createDataFrame([(None, "zz1", "Active"), ("L", None, long), (long, long, "y" * 32)],
                                        "location string, equipment string, connection_status string")
    equipment = spark.createDataFrame([("zz1", "c" * 65), ("ZZ1 ", "c" * 64), ("zz2", None), (None, None)],
                                      "equipment string, equipment_class string")
    history = spark.createDataFrame([(None, "zz1", 1, "r" * 17), ("L", None, None, None)],
                                    "um_location_id string, um_equipment_id string, um_connect_seq int, umtar1 string")
    got = {(r.table_name, r["rule"], r.column_name): (r.failures, r.severity)
           for r in quality.check_raw_contract(connections, equipment, history).collect() if r.failures}
    assert got == {
        ("raw_connections", "not_null", "location_id"): (1, "error"), ("raw_connections", "not_null", "equipment_id"): (1, "error"),
        ("raw_connections", "too_long", "location_id"): (1, "warn"), ("raw_connections", "too_long", "equipment_id"): (1, "warn"),
        ("raw_connections", "too_long", "connection_status"): (1, "warn"),
        ("raw_equipment", "not_null", "equipment_id"): (1, "error"), ("raw_equipment", "unique", "equipment_id"): (2, "error"),
        ("raw_equipment", "too_long", "equip_class"): (1, "warn"),
        ("raw_rate_history", "not_null", "location_id"): (1, "error"), ("raw_rate_history", "not_null", "equipment_id"): (1, "error"),
        ("raw_rate_history", "not_null", "connect_seq"): (1, "error"), ("raw_rate_history", "too_long", "rate1"): (1, "warn")}


def test_command_line_passes_months_as_each_job_takes_them():
    jobs = available()
    assert job_options(jobs["restate_rental_month"], "5", 2023) == {"month": 5, "year": 2023}
    assert job_options(jobs["restate_rental_month"], None, None) == {}
    assert job_options(jobs["rental_mart"], None, 2023) == {"month": None}
    assert job_options(jobs["sync_connections_with_deletes"], "5", None) == {}
