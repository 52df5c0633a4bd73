"""One-month importer tables.

The importers take one month per file, every column nullable text of at most 50
characters, in a fixed order. Rental rows carry no month and no light count; street
rows carry four fields that have no GIS source and are always NULL.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.layout import account_number, as_text, iso_date
from nightwatt.schemas import RENTAL_LAYOUT, STREET_LAYOUT


def resolve_report_month(month=None, run_start: datetime | None = None) -> int:
    """The report month of a run: the given month (text such as '3' is read as a
    number), else the month of the run's UTC start. Anything outside 1 to 12 raises
    before any job runs."""
    if month is None or (isinstance(month, str) and not month.strip()):
        start = run_start or datetime.now(timezone.utc)
        return start.month
    try:
        value = int(str(month).strip())
    except ValueError:
        raise ValueError(f"report month must be a number from 1 to 12, got {month!r}") from None
    if not 1 <= value <= 12:
        raise ValueError(f"report month must be a number from 1 to 12, got {month!r}")
    return value


def select_month(tall: DataFrame, month: int) -> DataFrame:
    """Rows of one month of a tall table."""
    return tall.where(F.col("month_num") == F.lit(month).cast("tinyint"))


def _layout(df: DataFrame, layout, keep_month: bool = False) -> DataFrame:
    cols = []
    for out_name, src in layout:
        if src is None:
            cols.append(F.lit(None).cast("string").alias(out_name))
        else:
            cols.append(as_text(F.col(src)).alias(out_name))
    if keep_month:
        cols.append(F.col("month_num"))
    return df.select(*cols)


def rental_layout(rows: DataFrame, keep_month: bool = False) -> DataFrame:
    """Rental rows in the importer layout (optionally keeping ``month_num``)."""
    rows = (rows.withColumn("connection_date", iso_date("connection_date"))
            .withColumn("disconnection_date", iso_date("disconnection_date")))
    return _layout(rows, RENTAL_LAYOUT, keep_month)


def street_layout(rows: DataFrame, keep_month: bool = False) -> DataFrame:
    """Streetlight rows in the importer layout (optionally keeping ``month_num``)."""
    rows = (rows.withColumn("account_number", account_number("light_number", "object_id_1"))
            .withColumn("date_installed", iso_date("date_installed")))
    return _layout(rows, STREET_LAYOUT, keep_month)


def rental_mart(tall: DataFrame, month: int) -> DataFrame:
    """The eight-column rental layout for one month of the tall rental estimate."""
    return rental_layout(select_month(tall, month))


def street_mart(tall: DataFrame, month: int) -> DataFrame:
    """The ten-column streetlight layout for one month of the tall street estimate."""
    return street_layout(select_month(tall, month))
