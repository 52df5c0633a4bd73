"""Seeds and the GIS inventory, loaded with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.text import trimmed_length
from nightwatt.schemas import DARKNESS_DAILY, RATE_WATTAGE, STREET_LIGHTS
from nightwatt.sources.tables import typed


def load_rate_wattage_seed(rate_wattage: DataFrame) -> DataFrame:
    """The rate-to-wattage lookup: codes and lamp type cut to width, watts as int."""
    return typed(rate_wattage, RATE_WATTAGE, "rate_wattage")


def load_darkness_seed(darkness_daily: DataFrame) -> DataFrame:
    """The year-agnostic daily darkness profile: (month, day) bytes and exact hours."""
    return typed(darkness_daily, DARKNESS_DAILY, "darkness_daily")


def split_circuit(lights: DataFrame, circuit: str = "circuit") -> DataFrame:
    """Add ``substation`` and ``feeder`` from the GIS circuit code.

    With L the length of the code not counting trailing blanks: substation is the first
    two characters when L >= 2, feeder is characters 3 to L when L > 2; otherwise
    NULL. Leading blanks count as characters.
    """
    c = F.col(circuit)
    n = trimmed_length(c)
    return (lights
            .withColumn("substation", F.when(n >= 2, F.substring(c, 1, 2)))
            .withColumn("feeder", F.when(n > 2, F.substring(F.rtrim(c), 3, 1 << 30))))


def stage_street_lights(street_lights: DataFrame) -> DataFrame:
    """The GIS inventory with its 20 declared columns, plus substation and feeder."""
    return split_circuit(typed(street_lights, STREET_LIGHTS, "street_lights"))
