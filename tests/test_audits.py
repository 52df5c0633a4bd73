"""Audits on hand-made rows, and close lights against all pairs (values made up for the test)."""

import math
import random

from nightwatt.operators import audits
from nightwatt.sources.scratch import ScratchTables


def test_sequence_gaps_and_repeats(spark):
    history = spark.createDataFrame(
        [("A", "zz1", 1), ("A ", "ZZ1 ", 2), ("a", "zz1", 2), ("B", "zz1", 2), ("B", "zz1", 5),
         ("A", "zz2", 3), ("A", "zz2", 4), ("A", "yy3", 1), ("A", "yy3", 9)],
        "um_location_id string, um_equipment_id string, um_connect_seq int")
    assert [tuple(r) for r in audits.rate_sequence_gaps(history, history.limit(0)).collect()] == [("zz1", 1, 5, 2, 1)]


def test_wattage_far_from_its_class(spark):
    info = spark.createDataFrame(
        [("L", "zz", None, None, 1, rate, kind) for rate, kind in
         [("r40", "Lamp"), ("R40", "lamp "), ("r40", "LAMP"), ("r80", "Lamp"), ("r100", "Lamp"), ("r100", None), (None, "Lamp")]],
        "location_id string, equipment_id string, connection_date date, disconnection_date date, "
        "fixed_mult int, rate1 string, equip_class string")
    watts = spark.createDataFrame([("r40", 40), ("r80", 80), ("r100", 100)], "bill_rate string, wattage int")
    got = audits.class_wattage_outliers(info, watts).collect()
    assert [(r["rate1"], r["wattage"], r["usual_wattage"]) for r in got] == [("r100", 100, 40)]


def _metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * audits.EARTH_RADIUS * math.asin(math.sqrt(h))


def test_close_lights_equal_all_pairs(spark):
    rng = random.Random(5)
    spots = [(48 + rng.random() / 500, 11 + rng.random() / 500) for _ in range(150)]
    spots += spots[:20] + spots[:5] + [(10.0, 180.0), (10.0, -179.99999), (89.99999, 0.0), (89.99999, 180.0)]
    rows = [(i, *p) for i, p in enumerate(spots)]
    odd = [(900, 0.0, 0.0), (901, 0.0, 0.0), (902, None, 11.0), (903, float("nan"), 11.0), (904, 91.0, 1.0), (905, 91.0, 1.0)]
    lights = spark.createDataFrame(rows + odd, "object_id_1 long, latitude double, longitude double")
    want = {}
    for i, *p in rows:
        near = sorted((_metres(p, q), j) for j, *q in rows if j != i and _metres(p, q) <= 15)
        if near:
            want[i] = (len(near), near[0][1], round(near[0][0], 5))
    got = {r[0]: (r[1], r[2], round(r[3], 5)) for r in audits.double_mapped_lights(lights, ScratchTables(spark, "t")).collect()}
    assert got == want and len(want) > 20
