"""Jobs over a source folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

A source folder holds the six inputs as ``<name>.parquet``: the billing extracts
``connection_master``, ``equipment_master`` and ``rate_history``, the seeds
``rate_wattage`` and ``darkness_daily``, and the GIS inventory ``street_lights``.
``rate_sequence_gaps`` also reads older rate history from ``rate_history_archive``.
Jobs that store tables write under the session's warehouse root (see
``nightwatt.session.warehouse_root``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightwatt.functions.text import is_lighting_tag
from nightwatt.operators import (approx, audits, energy, estimate, graph, matching, periods, profile, quality, rates,
                                 reports, sampling, surroundings)
from nightwatt.operators.marts import resolve_report_month
from nightwatt.plans.model import MonthlyModel
from nightwatt.sources import billing
from nightwatt.sources.scratch import ScratchTables
from nightwatt.sources.tables import read_source

#: Report month used when a job is run without one, so that results do not depend on
#: the clock; the scheduled run passes its month, or ``None`` for the UTC month.
DEFAULT_MONTH = 1


def _model(spark: SparkSession, source_dir: str) -> MonthlyModel:
    return MonthlyModel.from_sources(spark, source_dir)


# ingest and staging --------------------------------------------------------------
def ingest_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lighting connections, conformed for the raw layer."""
    return billing.ingest_connections(read_source(spark, source_dir, "connection_master"))


def ingest_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lighting equipment and class, conformed for the raw layer."""
    return billing.ingest_equipment(read_source(spark, source_dir, "equipment_master"))


def ingest_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lighting rate history, conformed for the raw layer."""
    return billing.ingest_rate_history(read_source(spark, source_dir, "rate_history"))


def load_rate_wattage_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate-to-wattage seed with declared types."""
    return _model(spark, source_dir).rate_wattage


def load_darkness_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily darkness seed with declared types."""
    return _model(spark, source_dir).darkness_daily


def stage_street_lights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GIS inventory with declared types, substation and feeder."""
    return _model(spark, source_dir).street_lights


# rates -----------------------------------------------------------------------------
def active_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lighting connections whose status is Active, ignoring case and trailing blanks."""
    return _model(spark, source_dir).active


def scope_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate history recorded at an active connection of the same equipment."""
    return _model(spark, source_dir).scoped_history


def current_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lighting equipment's current rate among its active connections' history."""
    return _model(spark, source_dir).current_rate


def connection_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active connections with current rate code and equipment class."""
    return _model(spark, source_dir).connection_info


# energy ----------------------------------------------------------------------------
def monthly_darkness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact hours of darkness per month."""
    return _model(spark, source_dir).monthly_darkness


def rental_monthly_kwh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated kWh per active rental connection and month, twelve months."""
    return _model(spark, source_dir).rental_monthly_kwh()


def in_scope_lights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streetlights and decorative streetlights of the GIS inventory."""
    return _model(spark, source_dir).in_scope_lights


def street_monthly_kwh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated kWh per in-scope streetlight and month, twelve months."""
    return _model(spark, source_dir).street_monthly_kwh()


def street_mart(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The one-month streetlight importer rows (not stored)."""
    return _model(spark, source_dir).street_mart(month)


def rental_mart(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The one-month rental importer rows (not stored)."""
    return _model(spark, source_dir).rental_mart(month)


# checks ------------------------------------------------------------------------------
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the billing key columns."""
    m = _model(spark, source_dir)
    return quality.check_not_null(m.raw_connections, m.raw_equipment, m.raw_rate_history)


def check_unique_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment keys held by more than one raw equipment row."""
    return quality.check_unique_equipment(_model(spark, source_dir).raw_equipment)


def check_rental_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (location, equipment, month) keys of the tall rental estimate."""
    m = _model(spark, source_dir)
    return quality.rental_grain_repeats(m.connection_info, m.monthly_darkness)


def check_street_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (light, month) keys of the tall streetlight estimate."""
    m = _model(spark, source_dir)
    return quality.street_grain_repeats(m.in_scope_lights, m.monthly_darkness)


def check_unresolved_kwh(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Warning counts of NULL kWh in both one-month marts."""
    m = _model(spark, source_dir)
    mm = resolve_report_month(month)
    return quality.check_unresolved_kwh(m.rental_mart(mm), m.street_mart(mm), mm)


def quality_gate(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The nine checks of the monthly build."""
    m = _model(spark, source_dir)
    mm = resolve_report_month(month)
    return quality.quality_gate(m.raw_connections, m.raw_equipment, m.raw_rate_history,
                                m.connection_info, m.in_scope_lights, m.monthly_darkness,
                                m.rental_monthly_kwh([mm]), m.street_monthly_kwh([mm]))


def _lighting_extracts(spark: SparkSession, source_dir: str):
    cm = read_source(spark, source_dir, "connection_master")
    em = read_source(spark, source_dir, "equipment_master")
    rh = read_source(spark, source_dir, "rate_history")
    return (cm.where(is_lighting_tag("equipment")), em.where(is_lighting_tag("equipment")),
            rh.where(is_lighting_tag("um_equipment_id")))


def check_raw_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract rows that break the raw tables' constraints or would be cut."""
    return quality.check_raw_contract(*_lighting_extracts(spark, source_dir))


def darkness_profile_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-by-month validation of the daily darkness profile."""
    return profile.darkness_profile_check(_model(spark, source_dir).darkness_daily)


# reports -----------------------------------------------------------------------------
def light_count_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active connections, equipment and lights per service location."""
    return reports.light_count_by_location(_model(spark, source_dir).active)


def status_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status spellings and which count as Active."""
    return reports.status_variants(_model(spark, source_dir).raw_connections)


def connection_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connections whose dates contradict their status or each other."""
    return reports.connection_date_anomalies(_model(spark, source_dir).raw_connections)


def connections_without_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active connections whose equipment is missing from the equipment table."""
    m = _model(spark, source_dir)
    return reports.connections_without_class(m.active, m.raw_equipment)


def unconnected_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment on record that never had a connection."""
    m = _model(spark, source_dir)
    return reports.unconnected_equipment(m.raw_equipment, m.raw_connections)


def annual_rental_kwh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-year kWh per rental connection."""
    return reports.annual_rental_kwh(_model(spark, source_dir).rental_monthly_kwh())


def annual_street_kwh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-year kWh per streetlight by account number."""
    return reports.annual_street_kwh(_model(spark, source_dir).street_monthly_kwh())


def kwh_by_rate_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental energy per rate code and month."""
    m = _model(spark, source_dir)
    return reports.kwh_by_rate_month(m.rental_monthly_kwh(), m.rate_wattage)


def kwh_by_circuit_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streetlight energy per substation, feeder and month."""
    return reports.kwh_by_circuit_month(_model(spark, source_dir).street_monthly_kwh())


def kwh_by_light_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streetlight energy per lamp technology and month."""
    return reports.kwh_by_light_type_month(_model(spark, source_dir).street_monthly_kwh())


def kwh_by_equipment_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental energy per equipment class and month."""
    return reports.kwh_by_equipment_class(_model(spark, source_dir).rental_monthly_kwh())


def fleet_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals of both populations."""
    m = _model(spark, source_dir)
    return reports.fleet_monthly_totals(m.rental_monthly_kwh(), m.street_monthly_kwh())


def top_locations_by_kwh(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The twenty locations with the most rental kWh in a month."""
    mm = resolve_report_month(month)
    return reports.top_locations_by_kwh(_model(spark, source_dir).rental_monthly_kwh([mm]), mm)


def unresolved_rental_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why active rental connections have no kWh estimate."""
    m = _model(spark, source_dir)
    return reports.unresolved_rental_causes(m.active, m.current_rate, m.rate_wattage)


def unresolved_street_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why in-scope streetlights have no kWh estimate."""
    return reports.unresolved_street_causes(_model(spark, source_dir).in_scope_lights)


def shared_equipment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment active at several locations and the rate they share."""
    m = _model(spark, source_dir)
    return reports.shared_equipment_report(m.active, m.current_rate)


def stale_rate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active equipment whose newest rate row sits at an inactive location."""
    m = _model(spark, source_dir)
    return reports.stale_rate_report(m.active, m.raw_rate_history, m.current_rate)


def rate_tie_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment whose current rate rests on a tie-break."""
    m = _model(spark, source_dir)
    return reports.rate_tie_report(m.scoped_history, m.current_rate)


def late_rate_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back-dated rate-history corrections."""
    return reports.late_rate_entries(read_source(spark, source_dir, "rate_history"))


#: Cutoffs used by the as-of jobs when none are given: the start of 2026 and of 2027.
AS_OF = "2026-01-01 00:00:00"
AS_OF_LATER = "2027-01-01 00:00:00"


def _history_with_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.ingest_rate_history(read_source(spark, source_dir, "rate_history"), keep_modified_at=True)


def current_rate_as_of(spark: SparkSession, source_dir: str, cutoff: str = AS_OF) -> DataFrame:
    """Current rates as the history stood at a past moment."""
    m = _model(spark, source_dir)
    return rates.current_rate_as_of(_history_with_time(spark, source_dir), m.active, cutoff)


def current_rate_changes(spark: SparkSession, source_dir: str, before: str = AS_OF,
                         after: str = AS_OF_LATER) -> DataFrame:
    """Equipment whose current rate changed between two moments."""
    m = _model(spark, source_dir)
    return rates.current_rate_changes(_history_with_time(spark, source_dir), m.active, before, after)


def rate_code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate codes of the history and whether the wattage lookup knows them."""
    m = _model(spark, source_dir)
    return reports.rate_code_coverage(m.raw_rate_history, m.rate_wattage)


def rate_wattage_family_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate families whose codes disagree on wattage."""
    return reports.rate_wattage_family_mismatch(_model(spark, source_dir).rate_wattage)


def miskeyed_kwh_hr_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-scope lights with a wattage keyed into kWh per hour."""
    return reports.miskeyed_kwh_hr_report(_model(spark, source_dir).in_scope_lights)


def rental_inventory_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """GIS rental lights against billed rental lights."""
    m = _model(spark, source_dir)
    return reports.rental_inventory_reconciliation(m.street_lights, m.active)


def linked_location_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations linked through shared or moved equipment."""
    return graph.linked_location_groups(_model(spark, source_dir).raw_connections)


def equipment_location_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations each equipment has been connected at, in order."""
    return reports.equipment_location_history(_model(spark, source_dir).raw_connections)


def approx_distinct_equipment_by_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct equipment per rate code over the whole history."""
    return approx.approx_distinct_equipment_by_rate(_model(spark, source_dir).raw_rate_history)


def approx_kwh_quantiles(spark: SparkSession, source_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Approximate kWh quantiles of one month for both populations."""
    m = _model(spark, source_dir)
    mm = resolve_report_month(month)
    return approx.approx_kwh_quantiles(m.rental_monthly_kwh([mm]), m.street_monthly_kwh([mm]), mm)


def field_audit_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                       seed: int = 0) -> DataFrame:
    """A substation-stratified random sample of in-scope streetlights."""
    return sampling.field_audit_sample(_model(spark, source_dir).in_scope_lights, fraction, seed)


def impute_missing_wattage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned wattage and annual kWh for streetlights with no estimate."""
    m = _model(spark, source_dir)
    return estimate.impute_missing_wattage(energy.covered_lights(m.street_lights), m.monthly_darkness)


def predict_missing_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """A likely rate code for active connections with no usable current rate."""
    m = _model(spark, source_dir)
    return estimate.predict_missing_rate(m.connection_info, m.rate_wattage)


# audits --------------------------------------------------------------------------------
def rate_sequence_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment whose rate sequence numbers skip or repeat, archive included."""
    return audits.rate_sequence_gaps(*[read_source(spark, source_dir, t) for t in ("rate_history", "rate_history_archive")])


def class_wattage_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active connections whose wattage is far from the usual one of their class."""
    m = _model(spark, source_dir)
    return audits.class_wattage_outliers(m.connection_info, m.rate_wattage)


def restate_rental_month(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Rental energy of a past month, from the connections and rates of that time."""
    m = _model(spark, source_dir)
    return audits.restate_rental_month(m.raw_connections, m.raw_equipment, _history_with_time(spark, source_dir),
                                       m.rate_wattage, m.monthly_darkness, year, month)


def double_mapped_lights(spark: SparkSession, source_dir: str, metres: float = 15.0) -> DataFrame:
    """In-scope streetlights mapped so close together that one lamp may be there twice."""
    lights = energy.covered_lights(_model(spark, source_dir).street_lights)
    return audits.double_mapped_lights(lights, ScratchTables(spark, "double-mapped"), metres)


def lights_on_wrong_circuit(spark: SparkSession, source_dir: str, neighbours: int = 8) -> DataFrame:
    """In-scope streetlights whose substation contradicts that of the lights around them."""
    lights = energy.covered_lights(_model(spark, source_dir).street_lights)
    return surroundings.lights_on_wrong_circuit(lights, ScratchTables(spark, "surroundings"), neighbours)


def mistyped_equipment_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment records one keystroke from ids that active connections name but nobody has."""
    m = _model(spark, source_dir)
    return matching.mistyped_equipment_matches(m.active, m.raw_connections, m.raw_equipment)


def connection_rate_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which billing rate was in force for each lighting connection from when to when."""
    return periods.connection_rate_periods(_model(spark, source_dir).raw_connections, _history_with_time(spark, source_dir))
