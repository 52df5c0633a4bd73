"""Report edge cases on hand-made rows (values made up for the test)."""

import datetime as dt

from nightwatt.operators import reports


def test_late_entries_follow_wall_clock_in_any_session_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York; on the wall clock it is still
    # before 03:10, so sequence 1 written at 03:10 comes after sequence 2
    rows = [("L1", "zz1", 2, "A", dt.datetime(2024, 3, 10, 2, 30)),
            ("L1", "zz1", 1, "B", dt.datetime(2024, 3, 10, 3, 10)),
            ("L1", "zz2", 1, "C", dt.datetime(2024, 3, 10, 3, 10))]
    df = spark.createDataFrame(rows, "um_location_id string, um_equipment_id string, um_connect_seq int, "
                                     "umtar1 string, modified_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r["um_equipment_id"], r["um_connect_seq"], r["overtaken_by"])
                   for r in reports.late_rate_entries(df).collect()]
            assert got == [("zz1", 1, 2)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
