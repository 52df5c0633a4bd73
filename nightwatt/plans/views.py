"""Catalog views of the model's results, for SQL users.

The results are stored as versions and the views name those versions, so any session that
shares the catalog can query them, and a query never waits for the model to run. All
results are written before the first view moves.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from nightwatt.plans.model import MonthlyModel
from nightwatt.sources.store import TableStore

#: View -> (layer, how to build its rows).
VIEWS = {
    "stg_connections": ("staging", lambda m: m.raw_connections),
    "stg_equipment": ("staging", lambda m: m.raw_equipment),
    "stg_rate_history": ("staging", lambda m: m.raw_rate_history),
    "stg_rate_wattage": ("staging", lambda m: m.rate_wattage),
    "stg_darkness_daily": ("staging", lambda m: m.darkness_daily),
    "stg_street_lights": ("staging", lambda m: m.street_lights),
    "connection_info": ("intermediate", lambda m: m.connection_info),
    "monthly_darkness": ("intermediate", lambda m: m.monthly_darkness),
    "rental_monthly_kwh": ("intermediate", lambda m: m.rental_monthly_kwh()),
    "street_monthly_kwh": ("intermediate", lambda m: m.street_monthly_kwh()),
}


def are_published(store: TableStore) -> bool:
    return store.has(f"views/{next(iter(VIEWS))}")


def publish(spark: SparkSession, model: MonthlyModel, store: TableStore, version: str) -> None:
    """Store the model's results as ``version`` and point the views at it."""
    paths = {name: store.write(rows(model), f"views/{name}", version).path for name, (_, rows) in VIEWS.items()}
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
