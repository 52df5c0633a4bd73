"""kWh formulas, darkness totals, circuit split, layouts and the report month (rows made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest


from nightwatt.functions.energy import rental_kwh, street_kwh
from nightwatt.functions.layout import account_number
from nightwatt.operators import energy, marts
from nightwatt.sources.seeds import split_circuit

H = Decimal("448.5833")


def _eval(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("watts,hours,lights,expected", [
    (250, H, 1, 112), (39, H, 3, 52), (1000, Decimal("372.8500"), 10, 3729),
    (250, H, 0, 0), (250, H, None, None), (None, H, 1, None), (250, H, -2, -224),
])
def test_rental_kwh(spark, watts, hours, lights, expected):
    got = _eval(spark, rental_kwh("w", "h", "n"), [(watts, hours, lights)], "w int, h decimal(8,4), n int")
    assert got == [expected]


@pytest.mark.parametrize("kwh_hr,watts,expected", [
    (0.1, 250, 45), (1.0, None, 449), (39.0, 39, 17), (0.0, 150, 67), (None, 150, 67),
    (1.0001, None, None), (None, 0, None), (-0.1, -1, None), (0.145, None, 65),
])
def test_street_kwh(spark, kwh_hr, watts, expected):
    got = _eval(spark, street_kwh("k", "w", "h"), [(kwh_hr, watts, H)], "k double, w int, h decimal(8,4)")
    assert got == [expected]


def test_street_kwh_rate_branch_is_double_precision(spark):
    got = _eval(spark, street_kwh("k", "w", "h"), [(0.145, None, Decimal("100.0000"))],
                "k double, w int, h decimal(8,4)")
    assert got == [14]


def test_monthly_darkness_is_exact(spark):
    rows = [(1, d, Decimal("14.4705")) for d in range(1, 32)] + [(2, d, Decimal("13.3899")) for d in range(1, 29)]
    df = spark.createDataFrame(rows, "month_num tinyint, day_num tinyint, darkness_hours decimal(6,4)")
    got = {r["month_num"]: r["monthly_darkness_hours"] for r in energy.monthly_darkness(df).collect()}
    assert got == {1: Decimal("448.5855"), 2: Decimal("374.9172")}
    assert dict(energy.monthly_darkness(df).dtypes)["monthly_darkness_hours"] == "decimal(8,4)"


@pytest.mark.parametrize("circuit,sub,feeder", [
    ("12F3", "12", "F3"), ("12", "12", None), ("12 ", "12", None), ("14F2 ", "14", "F2"),
    ("7", None, None), ("7 ", None, None), ("", None, None), ("  ", None, None), (None, None, None),
    (" 7F", " 7", "F"), ("21-3", "21", "-3"),
])
def test_split_circuit(spark, circuit, sub, feeder):
    row = split_circuit(spark.createDataFrame([(circuit,)], "circuit string")).first()
    assert (row["substation"], row["feeder"]) == (sub, feeder)


def test_account_number_keeps_the_dash(spark):
    df = spark.createDataFrame([("W5", 7), (None, 7), ("", 7)], "light_number string, object_id_1 bigint")
    assert [r[0] for r in df.select(account_number()).collect()] == ["W5-7", "-7", "-7"]


def test_expand_months_gives_profile_months_only(spark):
    monthly = spark.createDataFrame([(1, Decimal("1.0")), (3, Decimal("2.0"))], "month_num tinyint, monthly_darkness_hours decimal(8,4)")
    assets = spark.createDataFrame([(1,), (2,)], "id int")
    got = energy.expand_months(assets, monthly).collect()
    assert sorted((r["id"], r["month_num"]) for r in got) == [(1, 1), (1, 3), (2, 1), (2, 3)]
    assert energy.expand_months(assets, monthly, [3]).count() == 2


def test_report_month():
    assert marts.resolve_report_month("3") == 3
    assert marts.resolve_report_month(None, dt.datetime(2026, 6, 13, tzinfo=dt.timezone.utc)) == 6
    for bad in (0, 13, "abc", "1.5"):
        with pytest.raises(ValueError):
            marts.resolve_report_month(bad)


def test_rental_mart_layout(spark):
    tall = spark.createDataFrame(
        [("L1", "zz1", dt.date(2020, 1, 2), dt.date(1900, 1, 1), 1, "S1", "X" * 60, 250, 1, 112),
         ("L1", "zz1", None, None, 1, None, None, None, 2, None)],
        "location_id string, equipment_id string, connection_date date, disconnection_date date, fixed_mult int, "
        "rate1 string, equip_class string, wattage int, month_num tinyint, est_kwh int")
    rows = marts.rental_mart(tall, 1).collect()
    assert [tuple(r) for r in rows] == [("L1", "2020-01-02", "1900-01-01", "zz1", "S1", "X" * 50, "250", "112")]
    assert all(t == "string" for _, t in marts.rental_mart(tall, 2).dtypes)
    assert tuple(marts.rental_mart(tall, 2).first()) == ("L1", None, None, "zz1", None, None, None, None)

