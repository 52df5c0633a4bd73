"""Typed loads of the seeds: declared types, width cuts and failures that name the column."""

import os
import tempfile
from decimal import Decimal

import pytest

from nightwatt.schemas import DARKNESS_DAILY, RATE_WATTAGE
from nightwatt.sources import seeds
from nightwatt.sources.tables import SchemaError, load_seed, typed


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("S1", "E1", "LED", 40)], "bill_rate string, es_rate string, light_type string, wattage int")
    with pytest.raises(SchemaError, match="nominal_wattage"):
        seeds.load_rate_wattage_seed(df)


def test_value_not_of_its_type_is_named(spark):
    df = spark.createDataFrame([(1, 1, "10.5"), (1, 2, "ten")], "month_num int, day_num int, darkness_hours string")
    with pytest.raises(SchemaError, match="darkness_hours"):
        seeds.load_darkness_seed(df).collect()


def test_precision_overflow_is_refused(spark):
    df = spark.createDataFrame([(1, 1, Decimal("123.4567"))], "month_num tinyint, day_num tinyint, darkness_hours decimal(7,4)")
    with pytest.raises(SchemaError, match="darkness_hours"):
        seeds.load_darkness_seed(df)


def test_text_is_cut_not_trimmed(spark):
    df = spark.createDataFrame([(" S1 " + "x" * 20, "E1", "L" * 70, 40, 100)],
                               "bill_rate string, es_rate string, light_type string, wattage int, nominal_wattage int")
    row = seeds.load_rate_wattage_seed(df).first()
    assert row["bill_rate"] == (" S1 " + "x" * 20)[:16] and len(row["light_type"]) == 64


def test_csv_seed_reads_declared_types_and_checks_the_header(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    # made-up seed rows, with Windows line endings as the darkness seed has
    with open(os.path.join(folder, "darkness.csv"), "w", newline="") as out:
        out.write("month_num,day_num,darkness_hours\r\n1,1,14.9000\r\n2,28,13.0001\r\n")
    df = load_seed(spark, os.path.join(folder, "darkness.csv"), DARKNESS_DAILY, "darkness_daily")
    assert [tuple(r) for r in df.collect()] == [(1, 1, Decimal("14.9000")), (2, 28, Decimal("13.0001"))]
    assert df.dtypes == [("month_num", "tinyint"), ("day_num", "tinyint"), ("darkness_hours", "decimal(6,4)")]
    bad = tempfile.mkdtemp(prefix="seed-")
    with open(os.path.join(bad, "rates.csv"), "w") as out:
        out.write("es_rate,bill_rate,light_type,wattage,nominal_wattage\nE,S,LED,40,100\n")
    with pytest.raises(Exception):
        load_seed(spark, os.path.join(bad, "rates.csv"), RATE_WATTAGE, "rate_wattage").collect()


def test_source_types_that_widen_need_no_check(spark):
    df = spark.createDataFrame([(1, 2, Decimal("1.5"))], "month_num tinyint, day_num tinyint, darkness_hours decimal(3,1)")
    out = typed(df, DARKNESS_DAILY, "darkness_daily")
    assert out.first()["darkness_hours"] == Decimal("1.5000")
