"""Declared types, text widths and output layouts.

Widths are the character limits of the raw tables and seeds; a value longer than
its width keeps its first characters (the database the job was designed for cuts
text on a cast to a bounded type, Spark does not, so the cut is explicit).
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Prefix, in lower case, of the asset tags that belong to lighting equipment.
LIGHTING_PREFIX = "zz"

#: Billing status of a connection that is billed now.
ACTIVE_STATUS = "Active"

#: Disconnection date that means "still connected".
STILL_CONNECTED = "1900-01-01"

#: GIS subtypes the streetlight estimate covers.
STREET_SUBTYPES = ("Streetlight", "Decorative Streetlight")

#: GIS subtype of lights billed through rental connections.
RENTAL_SUBTYPE = "Rental"

#: Width of every importer column.
IMPORTER_WIDTH = 50

# Raw billing tables: (column, type, width or None, required).
RAW_CONNECTIONS = [
    ("location_id", T.StringType(), 32, True),
    ("equipment_id", T.StringType(), 32, True),
    ("connection_date", T.DateType(), None, False),
    ("disconnection_date", T.DateType(), None, False),
    ("connection_status", T.StringType(), 32, False),
    ("fixed_mult", T.IntegerType(), None, False),
]
RAW_EQUIPMENT = [
    ("equipment_id", T.StringType(), 32, True),
    ("equip_class", T.StringType(), 64, False),
]
RAW_RATE_HISTORY = [
    ("location_id", T.StringType(), 32, True),
    ("equipment_id", T.StringType(), 32, True),
    ("connect_seq", T.IntegerType(), None, True),
    ("rate1", T.StringType(), 16, False),
]

# Seeds: (column, type, width or None).
RATE_WATTAGE = [
    ("bill_rate", T.StringType(), 16),
    ("es_rate", T.StringType(), 16),
    ("light_type", T.StringType(), 64),
    ("wattage", T.IntegerType(), None),
    ("nominal_wattage", T.IntegerType(), None),
]
DARKNESS_DAILY = [
    ("month_num", T.ByteType(), None),
    ("day_num", T.ByteType(), None),
    ("darkness_hours", T.DecimalType(6, 4), None),
]
STREET_LIGHTS = [
    ("object_id_1", T.LongType(), None),
    ("object_id", T.LongType(), None),
    ("street", T.StringType(), 64),
    ("kwh_hr", T.DoubleType(), None),
    ("subtype_cd", T.StringType(), 32),
    ("manufacturer", T.StringType(), 64),
    ("model", T.StringType(), 64),
    ("light_type", T.StringType(), 16),
    ("image_path", T.StringType(), 256),
    ("date_installed", T.DateType(), None),
    ("light_number", T.StringType(), 16),
    ("latitude", T.DoubleType(), None),
    ("longitude", T.DoubleType(), None),
    ("pole", T.StringType(), 32),
    ("lumens", T.IntegerType(), None),
    ("wattage", T.IntegerType(), None),
    ("comments", T.StringType(), 128),
    ("bracket_type", T.StringType(), 16),
    ("banners", T.StringType(), 32),
    ("circuit", T.StringType(), 16),
]


def struct_of(spec) -> T.StructType:
    """A nullable StructType from a (name, type, ...) spec."""
    return T.StructType([T.StructField(col[0], col[1], True) for col in spec])


#: Rental importer layout: output column and the tall-table column it carries.
RENTAL_LAYOUT = [
    ("LocationID", "location_id"),
    ("ConnectionDate", "connection_date"),
    ("DisConnectionDate", "disconnection_date"),
    ("EquipmentID", "equipment_id"),
    ("Rate1", "rate1"),
    ("EquipClass", "equip_class"),
    ("Wattage", "wattage"),
    ("KWH", "est_kwh"),
]

#: Streetlight importer layout; None marks a field the GIS has no source for.
STREET_LAYOUT = [
    ("Account Number", "account_number"),
    ("Account Sub", None),
    ("Sequence", None),
    ("Connect Date", "date_installed"),
    ("Disconnect Date", None),
    ("Substation", "substation"),
    ("Feeder", "feeder"),
    ("Rate Type", None),
    ("kWh", "est_kwh"),
    ("Wattage", "wattage"),
]

RENTAL_MART_COLUMNS = [name for name, _ in RENTAL_LAYOUT]
STREET_MART_COLUMNS = [name for name, _ in STREET_LAYOUT]
