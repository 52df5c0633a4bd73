"""Rate periods and comparisons between runs and months, against day-by-day and exact counts.

All rows are made up for the test.
"""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from nightwatt.operators import drift, matching, periods
from nightwatt.plans import runs
from nightwatt.sources.tables import read_source

START, DAYS = date(2024, 1, 1), 60
CONNECTION = ("location_id string, equipment_id string, connection_date date, disconnection_date date, "
              "connection_status string, fixed_mult int")
HISTORY = "location_id string, equipment_id string, connect_seq int, rate1 string, modified_at timestamp_ntz"


def connected(row, day):
    end = row[3]
    return row[2] is not None and row[2] <= day and (end is None or end == date(1900, 1, 1) or end >= day)


def rate_on(day, equipment, connections, history):
    """The rule, word for word, for one day."""
    places = {c[0].lower().rstrip(" ") for c in connections if c[1].lower().rstrip(" ") == equipment and connected(c, day)}
    known = [(h[2], h[3] is not None, h[3] or "") for h in history
             if h[1].lower().rstrip(" ") == equipment and h[0].lower().rstrip(" ") in places and h[4].date() <= day]
    return (max(known)[2] if max(known)[1] else None) if known else None


@pytest.fixture(scope="module")
def billing():
    rng = random.Random(11)

    def day():
        return START + timedelta(days=rng.randrange(DAYS))
    connections = [(rng.choice(["A", "a ", "B", "C"]), rng.choice(["zz1", "ZZ1 ", "zz2", "zz3"]), rng.choice([None, day(), day(), day()]),
                    rng.choice([None, date(1900, 1, 1), day(), day(), day()]), "Final Billed", rng.choice([None, 1, 3]))
                   for _ in range(40)]
    connections.append(connections[1])
    history = [(rng.choice("ABCD"), rng.choice(["zz1", "zz2 ", "ZZ2"]), rng.randrange(12), rng.choice(["r1", "r2", "R2", None]),
                datetime.combine(day(), datetime.min.time()) + timedelta(hours=rng.randrange(24))) for _ in range(60)]
    return connections, history


def test_periods_equal_a_walk_through_the_days(spark, billing):
    connections, history = billing
    want = Counter()
    for c in connections:
        run = None
        for i in range(DAYS + 2):  # nothing changes after the last of these days
            day = START + timedelta(days=i)
            rate = rate_on(day, c[1].lower().rstrip(" "), connections, history)
            if run and (not connected(c, day) or rate != run[1]):
                want[(*c[:4], run[0], day - timedelta(days=1), run[1])] += 1
                run = None
            if connected(c, day) and not run:
                run = day, rate
        if run:
            want[(*c[:4], run[0], None, run[1])] += 1
    got = periods.connection_rate_periods(spark.createDataFrame(connections, CONNECTION), spark.createDataFrame(history, HISTORY))
    assert Counter(map(tuple, got.collect())) == want and len(want) > 40


def test_energy_of_two_nights(spark):
    connections = spark.createDataFrame([("L", "zz1", START + timedelta(58), START + timedelta(60), "Active", 1)], CONNECTION)
    history = spark.createDataFrame([("L", "zz1", 1, "r", datetime(2020, 1, 1))], HISTORY)
    watts = spark.createDataFrame([("R", 100)], "bill_rate string, wattage int")
    # 28 and 29 February and 1 March, in a profile without 29 February
    nights = spark.createDataFrame([(2, 28, "10"), (3, 1, "15")], "month_num tinyint, day_num tinyint, h string").select(
        "month_num", "day_num", F.col("h").cast("decimal(6,4)").alias("darkness_hours"))
    got = sorted(map(tuple, periods.settle_rental_year(connections, history, watts, nights, 2024).collect()))
    assert got == [("l", 2, 1, 0, 1), ("l", 3, 1, 0, 2)]


def test_row_changes_turn_one_table_into_the_other(spark):
    earlier = Counter({("a", None): 3, ("b", "x"): 1, (None, None): 2, ("same", "y"): 4})
    later = Counter({("a", None): 1, ("c", "x"): 2, (None, None): 3, ("same", "y"): 4})
    tables = [spark.createDataFrame(list(t.elements()), "`A b` string, B string") for t in (earlier, later)]
    got = {tuple(r) for r in runs.row_changes(*tables).collect()}
    assert got == {("a", None, "withdrawn", 2), ("b", "x", "withdrawn", 1), ("c", "x", "added", 2), (None, None, "added", 1)}
    swapped = {(*r[:2], {"added": "withdrawn", "withdrawn": "added"}[r[2]], r[3]) for r in runs.row_changes(*tables[::-1]).collect()}
    assert swapped == got and runs.row_changes(tables[0], tables[0]).count() == 0


def test_drift_from_stored_profiles(spark, store, data_dir):
    source = f"{data_dir}/sf0.01"
    got = {(r[0], r[1]): tuple(r)[2:] for r in runs.monthly_input_drift(spark, source, store).collect()}
    lit = read_source(spark, source, "connection_master").where(F.lower(F.substring("equipment", 1, 2)) == "zz").select(
        F.trunc(F.col("modified_at").cast("date"), "month").alias("m"), F.lower(F.rtrim("equipment")).alias("e"),
        F.col("consumption").cast("int").alias("v")).collect()
    months = sorted({r.m for r in lit})
    before = None
    for m in months:
        rows = [r for r in lit if r.m == m]
        values = sorted(r.v for r in rows if r.v is not None)
        count, missing, distinct, gap = got["lights", m]
        assert (count, missing) == (len(rows), len(rows) - len(values))
        exact = len({r.e for r in rows})
        assert abs(distinct - exact) <= max(2, 0.05 * exact)
        if before and values:
            want = max(abs(sum(v <= x for v in values) / len(values) - sum(v <= x for v in before) / len(before)) for x in {*values, *before})
            assert abs(gap - want) <= 0.02
        else:
            assert gap is None
        before = values
    assert len(months) == len([k for k in got if k[0] == "lights"]) > 12
    # nothing new: the sources are not profiled again, and the answer stays
    again = {(r[0], r[1]): tuple(r)[2:] for r in runs.monthly_input_drift(spark, source, store).collect()}
    assert again == got


def test_profiles_of_parts_merge_into_that_of_all(spark):
    rows = spark.range(4000).select(F.concat(F.lit("zz"), F.col("id") % 700).alias("equipment_id"), (F.col("id") % 90).cast("int").alias("fixed_mult"),
                                    F.make_timestamp_ntz(F.lit(2024), 1 + F.col("id").cast("int") % 2, F.lit(3), F.lit(0), F.lit(0), F.lit(0)).alias("modified_at"))
    whole = drift.connection_profiles(rows)
    parts = drift.connection_profiles(rows.where("fixed_mult < 30")).unionByName(drift.connection_profiles(rows.where("fixed_mult >= 30")))
    a, b = drift.monthly_drift(whole).collect(), drift.monthly_drift(parts).collect()
    assert [r[:4] for r in a] == [r[:4] for r in b] and len(a) == 2
    assert abs(a[1].drift - b[1].drift) <= 0.02 and abs(a[1].approx_equipment - 350) <= 17


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_one_edit_apart_equals_all_edits(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("ab1") for _ in range(rng.randrange(6))) for _ in range(150)})
    left, right = words[::2], words[1::2]
    want = {(a, b) for a in left for b in right if b in edits(a, "ab1")}
    got = matching.one_edit_apart(spark.createDataFrame([(w,) for w in left], "a string"),
                                  spark.createDataFrame([(w,) for w in right], "b string"), "a", "b").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50


def test_known_equipment_is_never_sent_to_every_executor(spark, scratch, capsys):
    # made-up ids; their files are small, but the lists of shortened ids are not
    connected = spark.range(0, 4000, 20).selectExpr("concat('zz', lpad(id + 1, 8, '0')) AS equipment_id")
    known = spark.range(0, 4000, 2).selectExpr("concat('zz', lpad(id, 8, '0')) AS equipment_id", "'POST TOP' AS equip_class")
    known.write.parquet(f"{scratch}/known_equipment")
    found = matching.mistyped_equipment_matches(connected, connected, spark.read.parquet(f"{scratch}/known_equipment"))
    assert found.where("equipment_key = 'zz00000001'").count() == 5
    capsys.readouterr()
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
