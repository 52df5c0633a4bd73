"""The monthly model graph as lazy DataFrames.

``MonthlyModel`` wires the operators in dependency order, from either the source extracts
(conformed on the fly) or raw tables already stored. Nothing runs until an output is
written or collected, so Catalyst sees each mart as one plan: column pruning and the
lighting-prefix filter reach the Parquet scans, and a one-month mart is built for its
month only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightwatt.operators import energy, marts, rates
from nightwatt.sources import billing, seeds
from nightwatt.sources.tables import read_source


@dataclass
class MonthlyModel:
    """Raw billing tables and seed inputs, and everything derived from them.

    ``raw_connections``, ``raw_equipment`` and ``raw_rate_history`` are the conformed
    billing tables; ``rate_wattage``, ``darkness_daily`` and ``street_lights`` the
    unstaged seed and GIS frames.
    """

    raw_connections: DataFrame
    raw_equipment: DataFrame
    raw_rate_history: DataFrame
    rate_wattage_source: DataFrame
    darkness_source: DataFrame
    street_lights_source: DataFrame
    exact: bool = False
    extras: dict = field(default_factory=dict)

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, exact: bool = False) -> "MonthlyModel":
        """Conform the billing extracts of a source folder on the fly.

        ``exact=True`` compares status, ids, codes and subtypes as stored instead of
        ignoring case and trailing blanks.
        """
        def read(name: str) -> DataFrame:
            return read_source(spark, source_dir, name)

        return cls(
            raw_connections=billing.ingest_connections(read("connection_master"), exact=exact),
            raw_equipment=billing.ingest_equipment(read("equipment_master"), exact=exact),
            raw_rate_history=billing.ingest_rate_history(read("rate_history"), exact=exact),
            rate_wattage_source=read("rate_wattage"),
            darkness_source=read("darkness_daily"),
            street_lights_source=read("street_lights"),
            exact=exact,
        )

    # staging -----------------------------------------------------------------
    @cached_property
    def rate_wattage(self) -> DataFrame:
        return seeds.load_rate_wattage_seed(self.rate_wattage_source)

    @cached_property
    def darkness_daily(self) -> DataFrame:
        return seeds.load_darkness_seed(self.darkness_source)

    @cached_property
    def street_lights(self) -> DataFrame:
        return seeds.stage_street_lights(self.street_lights_source)

    # rates -------------------------------------------------------------------
    @cached_property
    def active(self) -> DataFrame:
        return rates.active_connections(self.raw_connections, exact=self.exact)

    @cached_property
    def scoped_history(self) -> DataFrame:
        return rates.scope_rate_history(self.raw_rate_history, self.active, self.exact)

    @cached_property
    def current_rate(self) -> DataFrame:
        return rates.latest_rate(self.scoped_history, self.exact)

    @cached_property
    def connection_info(self) -> DataFrame:
        return rates.connection_info(self.active, self.raw_equipment, self.current_rate, self.exact)

    # energy ------------------------------------------------------------------
    @cached_property
    def monthly_darkness(self) -> DataFrame:
        return energy.monthly_darkness(self.darkness_daily)

    def rental_monthly_kwh(self, months: Iterable[int] | None = None) -> DataFrame:
        return energy.rental_monthly_kwh(self.connection_info, self.rate_wattage,
                                         self.monthly_darkness, months, self.exact)

    @cached_property
    def in_scope_lights(self) -> DataFrame:
        return energy.in_scope_lights(self.street_lights, exact=self.exact)

    def street_monthly_kwh(self, months: Iterable[int] | None = None) -> DataFrame:
        return energy.street_monthly_kwh(self.in_scope_lights, self.monthly_darkness, months)

    # marts -------------------------------------------------------------------
    def rental_mart(self, month) -> DataFrame:
        m = marts.resolve_report_month(month)
        return marts.rental_mart(self.rental_monthly_kwh([m]), m)

    def street_mart(self, month) -> DataFrame:
        m = marts.resolve_report_month(month)
        return marts.street_mart(self.street_monthly_kwh([m]), m)
