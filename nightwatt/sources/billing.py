"""Billing extracts: lighting scope and conformed names, types and widths.

Each extract keeps the rows whose asset tag starts with the lighting prefix in any
letter case (``exact=True``: as written), renames the billing system's columns to the raw layer's, and cuts text to
the raw widths. Nothing is trimmed, case-folded or deduplicated: repeated source rows
stay repeated, and loose comparison happens downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.text import cut, is_lighting_tag
from nightwatt.schemas import LIGHTING_PREFIX


def ingest_connections(connection_master: DataFrame, prefix: str = LIGHTING_PREFIX,
                       keep_modified_at: bool = False, exact: bool = False) -> DataFrame:
    """Lighting connections for the raw layer.

    ``fixed_mult`` is the number of lights on the connection: the billed consumption
    truncated toward zero to a whole number (2.900 gives 2, -1.500 gives -1).
    """
    cols = [
        cut("location", 32).alias("location_id"),
        cut("equipment", 32).alias("equipment_id"),
        F.col("connection_date").cast("date").alias("connection_date"),
        F.col("disconnection_date").cast("date").alias("disconnection_date"),
        cut("connection_status", 32).alias("connection_status"),
        F.col("consumption").cast("int").alias("fixed_mult"),
    ]
    if keep_modified_at:
        cols.append(F.col("modified_at"))
    return connection_master.where(is_lighting_tag("equipment", prefix, exact)).select(*cols)


def ingest_equipment(equipment_master: DataFrame, prefix: str = LIGHTING_PREFIX,
                     exact: bool = False) -> DataFrame:
    """Lighting equipment and its class for the raw layer."""
    return (equipment_master.where(is_lighting_tag("equipment", prefix, exact))
            .select(cut("equipment", 32).alias("equipment_id"),
                    cut("equipment_class", 64).alias("equip_class")))


def ingest_rate_history(rate_history: DataFrame, prefix: str = LIGHTING_PREFIX,
                        keep_modified_at: bool = False, exact: bool = False) -> DataFrame:
    """Lighting rate history for the raw layer; ``modified_at`` is not carried unless asked."""
    cols = [
        cut("um_location_id", 32).alias("location_id"),
        cut("um_equipment_id", 32).alias("equipment_id"),
        F.col("um_connect_seq").cast("int").alias("connect_seq"),
        cut("umtar1", 16).alias("rate1"),
    ]
    if keep_modified_at:
        cols.append(F.col("modified_at"))
    return rate_history.where(is_lighting_tag("um_equipment_id", prefix, exact)).select(*cols)
