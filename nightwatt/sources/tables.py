"""Typed reads of the job's inputs.

Each input lives in a source folder as ``<name>.parquet`` (a file or a folder of
files). Types are declared, never inferred: a read checks that every declared column is
there and that each value fits its declared type, and fails naming the column if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.functions.text import cut

#: Billing extracts, seeds and the GIS inventory, by the names they have in a source folder.
SOURCE_TABLES = ("connection_master", "equipment_master", "rate_history",
                 "rate_wattage", "darkness_daily", "street_lights")


class SchemaError(ValueError):
    """A declared column is missing or holds a value that is not of its type."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table from a source folder."""
    return spark.read.parquet(source_path(source_dir, name))


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` is a value of ``dst`` (no check needed)."""
    if src == dst:
        return True
    if type(src) in _INTEGRAL_RANK and type(dst) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(src)] <= _INTEGRAL_RANK[type(dst)]
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return (src.scale <= dst.scale
                and src.precision - src.scale <= dst.precision - dst.scale)
    if type(src) in _INTEGRAL_RANK and isinstance(dst, T.DoubleType):
        return True
    return False


def typed(df: DataFrame, spec, table: str, check_values: bool = True) -> DataFrame:
    """Project ``df`` to the declared columns, types and widths of ``spec``.

    ``spec`` rows are (name, type, width, ...). A missing column raises at once. A
    column whose stored type is not the declared one, nor widens to it, is cast; when
    ``check_values`` is on, one aggregate pass counts the values that do not convert
    and the read fails naming the first such column. Text longer than its width keeps
    its first characters.
    """
    names = df.columns
    for col in spec:
        if col[0] not in names:
            raise SchemaError(f"{table}: declared column '{col[0]}' is missing")
    exprs, risky = [], []
    for col in spec:
        name, dtype, width = col[0], col[1], col[2]
        src_type = df.schema[name].dataType
        c = F.col(name)
        if not _widens(src_type, dtype):
            risky.append((name, dtype))
            c = c.try_cast(dtype)
        elif src_type != dtype:
            c = c.cast(dtype)
        if isinstance(dtype, T.StringType):
            c = cut(c, width)
        exprs.append(c.alias(name))
    if risky and check_values:
        bad = df.agg(*[
            F.count_if(F.col(n).isNotNull() & F.col(n).try_cast(t).isNull()).alias(n)
            for n, t in risky
        ]).first()
        for n, _ in risky:
            if bad[n]:
                raise SchemaError(
                    f"{table}: column '{n}' holds {bad[n]} value(s) that are not of its declared type")
    return df.select(*exprs)


def load_seed(spark: SparkSession, path: str, spec, table: str) -> DataFrame:
    """Read a headed CSV seed with its declared types.

    The header must name the declared columns in order (``enforceSchema`` off), and a
    value that does not parse as its type fails the read (``FAILFAST``); nothing is
    inferred. Text keeps its blanks.
    """
    raw_schema = T.StructType([T.StructField(c[0], T.StringType(), True) for c in spec])
    raw = (spark.read.schema(raw_schema)
           .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return typed(raw, spec, table)
