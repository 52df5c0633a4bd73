"""Text renderings used by the importer layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightwatt.schemas import IMPORTER_WIDTH


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """yyyy-MM-dd; NULL stays NULL and 1900-01-01 is kept as it is."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def as_text(c, width: int = IMPORTER_WIDTH) -> Column:
    """Nullable text of at most ``width`` characters (integers as plain decimals)."""
    return F.substring(_col(c).cast("string"), 1, width)


def account_number(light_number="light_number", object_id="object_id_1") -> Column:
    """The streetlight account key: light number, '-', feature id.

    A NULL light number reads as empty, so the dash is kept ('-7'); the feature id
    carries the uniqueness.
    """
    return F.concat(F.coalesce(_col(light_number), F.lit("")), F.lit("-"),
                    _col(object_id).cast("string"))
