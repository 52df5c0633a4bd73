"""nightwatt: monthly energy estimates for unmetered lighting, built on Spark.

Street, area and flood lights billed at a flat rate have no meter. This library
estimates their monthly kWh as lamp power times hours of darkness, from three
billing extracts (connections, equipment, rate history), two seeds (rate to
wattage, daily darkness) and the GIS light inventory, checks the data on the
way, and publishes one-month tables in the importers' fixed layouts.

Layout:
  functions/  column expressions (key folding, width cuts, kWh formulas, text layouts)
  sources/    typed reads of the inputs, billing ingest, versioned table store, files, JDBC
  operators/  DataFrame -> DataFrame steps: rate resolution, energy, marts, checks, reports
  plans/      whole jobs over a source folder: refresh, marts, backfill, views
  streaming/  Structured Streaming jobs over the rate history
"""

__version__ = "0.1.0"
