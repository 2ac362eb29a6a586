"""Ready-made jobs over one data folder.

Each function takes a session and the folder holding the stored tables
(``<folder>/<table>.parquet``), builds the whole lazy plan from the scans to
the result, and returns the result DataFrame with the documented columns.
Writing and side effects live in the operator modules and in ``plans.sync``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as A
from ..operators import archive as AR
from ..operators import comments as C
from ..operators import dedupe as D
from ..operators import fills as FL
from ..operators import maintenance as M
from ..operators import views as V
from ..operators import ledger as L
from ..operators import limit_table as LT
from ..operators import roster as R
from ..operators import tanks as TK
from ..operators import usage as U
from ..sources import petrol as P
from ..sources import turpak as T
from ..functions.fuel import archive_fuel_class, ledger_fuel_class
from ..operators import conform as CF
from ..session import scratch_path
from . import sync as SY
from .feeds import load_feeds
from ..tables import read_table


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return L.ingest_ledger(read_table(spark, folder, "fuel_events"))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    scoped = L.scoped_events(_ledger(spark, folder))
    totals = U.monthly_vehicle_totals(scoped)
    return U.grade_summary(totals, read_table(spark, folder, "vehicle_limits"))


def _stored(rows: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Write ``rows`` as the table at ``path`` and read them back from there."""
    write(rows, path)
    stored = L.read_table_or_none(rows.sparkSession, path, rows)
    return rows if stored is None else stored.select(*rows.columns)


# -- ledger -----------------------------------------------------------------

def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed rows and return the stored fuel ledger: one valid row per event key.

    The ledger, the quarantine and the import record are written to a fresh folder under
    the session's checkpoint folder.
    """
    landed, out = read_table(spark, folder, "fuel_events"), scratch_path(spark, "load")
    L.load_events(landed, f"{out}/ledger", f"{out}/quarantine", f"{out}/runs", latest_landing(spark, folder), "fuel_events")
    return L.read_ledger(spark, f"{out}/ledger", landed).select(
        "id", "event_key", "source", "event_dt", "year_month", "plate", "liters",
        "amount_try", "group_name", "station_name", "fuel_type_raw", "created_at")


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows failing validation, by source and reason."""
    return L.ledger_rejects(read_table(spark, folder, "fuel_events"))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: rejected, already known and inserted rows."""
    return L.ingest_audit(read_table(spark, folder, "fuel_events"))


def scoped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows inside the dashboard scope."""
    return L.scoped_events(_ledger(spark, folder)).select(
        "event_key", "id", "source", "plate", "event_dt", "year_month", "liters", "group_name")


def clean_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw plate spelling mapped to its canonical plate."""
    return L.plate_spellings(read_table(spark, folder, "fuel_events"))


def known_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Every plate the system knows, from the ledger and the limits table."""
    return L.known_plates(_ledger(spark, folder), read_table(spark, folder, "vehicle_limits"))


# -- usage ------------------------------------------------------------------

def monthly_vehicle_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and month totals inside the dashboard scope."""
    return U.monthly_vehicle_totals(L.scoped_events(_ledger(spark, folder)))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle-month graded against its limits (the flagship job), as stored by month in
    a fresh summary table under the session's checkpoint folder."""
    return _stored(graded_months(spark, folder), scratch_path(spark, "summary"), U.write_summary)


def graded_months(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the monthly summary, without storing them."""
    return _summary(spark, folder).select(
        "year_month", "plate", "total_liters", "limit_mode", "unlimited",
        "combined_limit_liters", "combined_usage_pct", "combined_remaining_liters",
        "turpak_usage_pct", "cards_usage_pct", "display_usage_pct",
        "display_remaining_liters", "status", "worst_bucket")


def fleet_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One headline row per month."""
    return U.fleet_kpis(_summary(spark, folder))


def top_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """The eight biggest limited consumers per month."""
    return U.top_consumers(_summary(spark, folder))


# -- run parameters derived from the data -----------------------------------

def latest_landing(spark: SparkSession, folder: str) -> dt.datetime:
    """The run clock for jobs that stamp rows: the latest landing time."""
    value = read_table(spark, folder, "fuel_events").agg(F.max("created_at")).first()[0]
    return value or dt.datetime(1970, 1, 1)


def latest_month(spark: SparkSession, folder: str) -> str:
    """The most recent ledger month (the dashboard's current month)."""
    value = _ledger(spark, folder).agg(F.max("year_month")).first()[0]
    return value or "1970-01"


# -- alerts -----------------------------------------------------------------

def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_candidates(_summary(spark, folder))


def alert_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One candidate per vehicle, month, active bucket and threshold reached."""
    return _candidates(spark, folder).select(
        "year_month", "plate", "limit_bucket", "threshold_pct", "usage_pct", "remaining_liters",
        "status", "consumed_liters", "limit_liters", "last_event_dt")


def unsent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates not yet in the alert log."""
    return A.unsent_alerts(_candidates(spark, folder), read_table(spark, folder, "alert_log")).select(
        "year_month", "plate", "limit_bucket", "threshold_pct", "usage_pct", "status")


def alert_outbox(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Messages for every unsent alert, stamped with the run clock and appended to an alert
    log in a fresh folder under the session's checkpoint folder."""
    return A.send_alerts(_candidates(spark, folder), read_table(spark, folder, "alert_log"),
                         scratch_path(spark, "alert_log"), as_of or latest_landing(spark, folder))


def _state(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    ledger = _ledger(spark, folder)
    return A.refresh_alert_state(_candidates(spark, folder), read_table(spark, folder, "alert_state"),
                                 ledger.select("year_month"), as_of or latest_landing(spark, folder))


def refresh_alert_state(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The open-alert table after merging every ledger month's alerts, as stored in a fresh
    folder under the session's checkpoint folder."""
    path, stamp = scratch_path(spark, "alert_state"), as_of or latest_landing(spark, folder)
    months = _ledger(spark, folder).select("year_month").distinct().checkpoint()
    state = A.refresh_alert_state(_candidates(spark, folder), read_table(spark, folder, "alert_state"), months, stamp)
    A.write_alert_state(state.checkpoint(), months, path)
    return A.read_alert_state(spark, path).select(
        "year_month", "plate", "limit_bucket", "first_threshold_pct", "max_threshold_pct",
        "usage_pct", "status", "first_triggered_at", "last_seen_at")


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return R.roster_history(read_table(spark, folder, "roster_cells"))


def active_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Open alerts ranked per month, with bucket label and driver."""
    state = _state(spark, folder)
    targets = state.select("year_month", "plate", "limit_bucket", F.col("last_event_dt").alias("ref_dt"))
    drivers = R.nearest_roster(targets, _roster(spark, folder), ["year_month", "limit_bucket"]) \
        .select("year_month", "plate", "limit_bucket", "user_name")
    return A.active_alerts(state, drivers)


def reset_month_alerts(spark: SparkSession, folder: str, ym: str | None = None) -> DataFrame:
    """Both alert tables without one month (default: the latest ledger month), as stored in new
    tables under the session's checkpoint folder."""
    month, out = ym or latest_month(spark, folder), scratch_path(spark, "alerts_reset")
    log, state = [_stored(read_table(spark, folder, name), f"{out}/{name}", lambda table, path: A.write_without_month(table, month, path))
                  for name in ("alert_log", "alert_state")]
    return A.reset_month(log, state, month)


# -- drivers ----------------------------------------------------------------

def roster_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dated driver roster built from workbook cells, as stored in a new dimension table
    under the session's checkpoint folder."""
    return _stored(_roster(spark, folder), scratch_path(spark, "roster"), R.write_roster)


def roster_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's drivers with their periods, as stored in a fresh dimension table under
    the session's checkpoint folder."""
    path = scratch_path(spark, "roster_periods")
    R.write_roster(R.roster_periods(_roster(spark, folder)), path)
    return spark.read.parquet(path)


def driver_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Driver of each vehicle-month from the nearest dated roster."""
    return R.driver_attribution(_summary(spark, folder), _roster(spark, folder)).select(
        "year_month", "plate", "user_name", "position", "directorate", "roster_date",
        "driver_file_name", "driver_sheet_name")


# -- limits table -----------------------------------------------------------

def upsert_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The limits table after applying every limit-file patch in order, as stored in a new table
    beside the number of patches, under the session's checkpoint folder."""
    table, patches = LT.upsert_limits(read_table(spark, folder, "vehicle_limits"),
                                      read_table(spark, folder, "limit_changes"))
    out = scratch_path(spark, "limits")
    patches.write.parquet(f"{out}/patches")
    return _stored(table, f"{out}/limits", LT.write_limits)


def backfill_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy limit rows upgraded to the current layout."""
    return LT.backfill_limits(read_table(spark, folder, "vehicle_limits")).select(
        "plate", "limit_mode", "unlimited", "combined_limit_liters", "monthly_limit_liters")


def parse_limit_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric text of the limit files, parsed and flagged."""
    return LT.parse_limit_numbers(read_table(spark, folder, "limit_changes"))


# -- comments ---------------------------------------------------------------

def upsert_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly comment table after applying every edit, as stored in a new table beside the
    rejected edits and their reasons, under the session's checkpoint folder."""
    table, rejects = C.upsert_comments(read_table(spark, folder, "comment_edits"))
    out = scratch_path(spark, "comments")
    return _stored(table, f"{out}/comments", lambda rows, path: C.write_comments(rows, rejects, path, f"{out}/rejects"))


def month_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Each summary row with its comment of the same month."""
    table, _ = C.upsert_comments(read_table(spark, folder, "comment_edits"))
    return C.month_comments(_summary(spark, folder), table)


# -- tank reports -----------------------------------------------------------

def _reports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "report_tables"), read_table(spark, folder, "report_rows")


def decode_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report cells as display text and time text."""
    return TK.decode_report_cells(read_table(spark, folder, "report_rows"))


def expand_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Two-level report rows flattened and numbered per table."""
    tables, rows = _reports(spark, folder)
    return TK.expand_report_rows(rows, tables)


def geofence_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Report fill rows at the fuel-station zone."""
    tables, rows = _reports(spark, folder)
    return TK.geofence_fills(tables, TK.expand_report_rows(rows))


def pick_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's fill table."""
    tables, rows = _reports(spark, folder)
    return TK.pick_report_table(tables, rows, TK.expand_report_rows(rows))


def unit_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Plate to firm and department from unit properties."""
    return TK.unit_directory(read_table(spark, folder, "units"))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    tables, rows = _reports(spark, folder)
    return TK.tank_risk_readings(tables, rows, read_table(spark, folder, "units"))


def tank_risk_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Graded tank readings, one per fuel-station fill."""
    return _readings(spark, folder)


def enrich_org_units(spark: SparkSession, folder: str) -> DataFrame:
    """Tank readings with the source of their firm and department filled in."""
    return _readings(spark, folder).select("report_id", "row_number", "gos_number", "firm", "department")


def risk_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per report day and risk zone."""
    return TK.risk_zone_counts(_readings(spark, folder))


def tank_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Readings numbered per report from the emptiest tank."""
    return TK.tank_ranking(_readings(spark, folder))


def upsert_tank_readings(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The tank table after loading every report in order, as stored by day in a fresh folder
    under the session's checkpoint folder, beside a line of risk counts for each day."""
    readings, out = _readings(spark, folder).checkpoint(), scratch_path(spark, "tanks")
    TK.zone_counts_text(TK.risk_zone_counts(readings)).write.parquet(f"{out}/counts")
    table = _stored(TK.upsert_tank_readings(readings, as_of or latest_landing(spark, folder)), f"{out}/readings", TK.write_tank_table)
    return table.select("event_datetime", "gos_number", "report_id", "row_number",
                        "fuel_level_before_filling_pct", "risk_zone")


def export_tank_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 12-column user report, also written as CSV and JSON for each telematics report
    to a fresh folder under the session's checkpoint folder."""
    report = TK.tank_report(_readings(spark, folder), read_table(spark, folder, "report_tables")).checkpoint()
    out = scratch_path(spark, "tank_report")
    TK.export_tank_report(report, f"{out}/csv", f"{out}/json")
    return report


def tank_level_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that run their tanks dry: the lowest level of each day and its change."""
    return TK.tank_level_trend(upsert_tank_readings(spark, folder))


def tank_fill_match(spark: SparkSession, folder: str, max_minutes: int = 60) -> DataFrame:
    """Tank fillings seen by telematics, with the sale that a provider reported for them."""
    return FL.match_tank_fills(upsert_tank_readings(spark, folder), D.dedupe_natural_key(_ledger(spark, folder)), max_minutes)


# -- pump archive and feeds ---------------------------------------------------

def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return AR.load_turpak_archive(read_table(spark, folder, "turpak_sales"))


def conform_turpak_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed archive sale in the archive schema."""
    return T.conform_archive(read_table(spark, folder, "turpak_sales")).select(
        "load_id", "external_id", "event_dt", "year_month", "plate", "liters", "amount_try",
        "raw_payload")


def parse_archive_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive sale time text, parsed, with the rule that read it."""
    return T.archive_times(read_table(spark, folder, "turpak_sales"))


def load_turpak_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive after loading every landed sale, last write wins per key.

    It is stored by month, beside the report of sales and litres per load day, in a fresh
    folder under the session's checkpoint folder.
    """
    sales, out = read_table(spark, folder, "turpak_sales"), scratch_path(spark, "archive")
    AR.store_archive_load(sales, f"{out}/archive", "all").write.parquet(f"{out}/report")
    return AR.archive_table(sales, f"{out}/archive").current(spark).select("event_key", "external_id", "load_id", "loaded_at",
                                          "event_dt", "plate", "liters", "amount_try")


def group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Archive sales and litres per group."""
    return AR.group_totals(_archive(spark, folder))


def reconcile_turpak_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Daily control totals: ledger pump rows beside the archive."""
    return AR.reconcile_turpak_feeds(_ledger(spark, folder), _archive(spark, folder))


def three_source_view(spark: SparkSession, folder: str) -> DataFrame:
    """Pump fills from the archive plus card fills from the ledger."""
    return AR.three_source_view(_ledger(spark, folder), _archive(spark, folder))


def fuel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, monthly and overall fuel figures, per provider and for all together."""
    return AR.fuel_rollup(three_source_view(spark, folder))


def conform_turpak_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Operational pump sales conformed for the ledger."""
    return AR.conform_turpak_sales(read_table(spark, folder, "turpak_sales")).select(
        "event_key", "event_dt", "plate", "liters", "amount_try", "fuel_type_norm", "group_name")


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All valid rows of one sync's feeds before key dedupe.

    Each feed is stored by itself in a fresh folder under the session's checkpoint folder,
    beside the run records; one that cannot be read does not stop the others.
    """
    def feed(conform, table):
        return [lambda: conform(read_table(spark, folder, table))]

    out = scratch_path(spark, "feeds")
    rows, runs = load_feeds(spark, {"petrol": feed(AR.petrol_feed, "petrol_responses"), "turpak": feed(AR.pump_feed, "turpak_sales"),
                                    "shell_excel": feed(AR.shell_feed, "fuel_events")}, out, dt.datetime.now())
    runs.write.parquet(f"{out}/runs")
    if rows is None:
        raise RuntimeError(f"no feed could be read; see {out}/runs")
    return rows


def petrol_envelope_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed Petrol response classified."""
    return P.envelope_status(read_table(spark, folder, "petrol_responses"))


def flatten_fleet_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction of the successful Petrol responses."""
    return P.flatten_payload(read_table(spark, folder, "petrol_responses")).drop("tx")


def load_petrol_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Valid Petrol transactions, one per key, as appended to a ledger in a fresh folder under
    the session's checkpoint folder, with its quarantine and import run."""
    responses, out = read_table(spark, folder, "petrol_responses"), scratch_path(spark, "petrol")
    AR.store_petrol_load(responses, f"{out}/ledger", f"{out}/quarantine", f"{out}/runs", latest_landing(spark, folder))
    return L.read_table_or_none(spark, f"{out}/ledger", AR.load_petrol_responses(responses)).select(
        "event_key", "external_id", "event_dt", "year_month", "plate", "liters", "amount_try",
        "unit_price_try", "station_code", "station_name", "receipt_no", "source")


# -- ledger views -----------------------------------------------------------

def recent_events(spark: SparkSession, folder: str, n: int = V.DEFAULT_RECENT,
                  plate: str | None = None) -> DataFrame:
    """Newest in-scope fills of each month."""
    return V.recent_events(L.scoped_events(_ledger(spark, folder)), n, plate)


def vehicle_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every fill of each vehicle-month, newest first."""
    return V.vehicle_detail(_ledger(spark, folder))


def vehicle_detail_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unscoped per vehicle-month totals."""
    return V.vehicle_detail_totals(_ledger(spark, folder))


def limits_register(spark: SparkSession, folder: str, ym: str | None = None) -> DataFrame:
    """Every known vehicle with limits, month usage, status and driver."""
    ledger = _ledger(spark, folder)
    limits = read_table(spark, folder, "vehicle_limits")
    known = L.known_plates(ledger, limits)
    summary = U.grade_summary(U.monthly_vehicle_totals(L.scoped_events(ledger)), limits)
    return V.limits_register(known, limits, summary, _roster(spark, folder), ym or latest_month(spark, folder))


def search_vehicles(spark: SparkSession, folder: str, ym: str | None = None, q: str = "",
                    status: str = "all") -> DataFrame:
    """Text search over a month's vehicles with their drivers."""
    summary = _summary(spark, folder)
    drivers = R.driver_attribution(summary, _roster(spark, folder))
    joined = summary.join(drivers, ["year_month", "plate"], "left")
    return V.search_vehicles(joined, ym or latest_month(spark, folder), q, status)


def dedupe_natural_key(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with the same Shell fill under two keys collapsed."""
    return D.dedupe_natural_key(_ledger(spark, folder)).select(
        "event_key", "id", "source", "plate", "event_dt", "liters", "station_name")


def dedupe_fingerprint(spark: SparkSession, folder: str, ym: str | None = None) -> DataFrame:
    """Shell ledger rows kept after removing fingerprint repeats; the number of removed rows is
    stored in a fresh folder under the session's checkpoint folder."""
    kept, removed = D.dedupe_fingerprint(_ledger(spark, folder), ym)
    removed.write.parquet(scratch_path(spark, "fingerprints_removed"))
    return kept.select("event_key", "id", "plate", "event_dt", "liters")


def classify_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw fuel text in the ledger and archive vocabularies."""
    ledger_texts = read_table(spark, folder, "fuel_events").select(F.col("fuel_type_raw").alias("raw"))
    texts = ledger_texts.unionByName(T.product_texts(read_table(spark, folder, "turpak_sales")))
    texts = texts.filter(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", ledger_fuel_class("raw").alias("ledger_class"),
                        archive_fuel_class("raw").alias("archive_class"))


# -- maintenance --------------------------------------------------------------

def zero_source_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: pump rows and how many had money to zero.

    The months with such rows are rewritten in a fresh ledger under the session's checkpoint folder.
    """
    ledger, counts = M.zero_source_amounts(_ledger(spark, folder))
    counts = counts.checkpoint()
    M.rewrite_months(ledger.join(counts.where("changed > 0"), "year_month", "left_semi"), scratch_path(spark, "pump_money"))
    return counts


def repair_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored table: rows, plates that change and key collisions.

    The repaired tables are written to a fresh folder under the session's checkpoint folder.
    """
    tables = [read_table(spark, folder, name) for name in ("fuel_events", "vehicle_limits", "alert_log", "alert_state")]
    M.write_repaired(*tables, scratch_path(spark, "plates_repaired"))
    return M.repair_plates_report(*tables)


def refresh_ranges(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per source the one-day chunks the next sync re-reads."""
    return M.refresh_ranges(_ledger(spark, folder), as_of or latest_landing(spark, folder))


def refresh_ranges_at(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2024, 7, 15, 12)) -> DataFrame:
    """The chunks that a sync at ``as_of`` re-reads, for planning past or future syncs."""
    return refresh_ranges(spark, folder, as_of)


def pump_card_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-days with both a yard-pump and a card fill, a common sign of double fuelling."""
    return D.pump_card_overlap(D.dedupe_natural_key(_ledger(spark, folder)))


def provider_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Fills that a provider corrected after the ledger had stored them."""
    return FL.provider_corrections(read_table(spark, folder, "fuel_events"))


def odometer_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Litres per 100 km between successive odometer readings."""
    return FL.odometer_consumption(D.dedupe_natural_key(_ledger(spark, folder)))


def threshold_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """The fill with which each vehicle reached each alert threshold."""
    return FL.threshold_crossings(L.scoped_events(_ledger(spark, folder)), _candidates(spark, folder))


def directorate_fuel_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's fuel charged to directorates by the roster nearest to every fill."""
    roster = _roster(spark, folder)
    return FL.directorate_costs(D.dedupe_natural_key(_ledger(spark, folder)),
                                lambda days: R.nearest_roster(days.withColumn("ref_dt", F.col("day")), roster, ["day"]))


def vehicle_roster_gaps(spark: SparkSession, folder: str, max_gap_days: int = 30) -> DataFrame:
    """Vehicle-months whose driver comes from a stale roster."""
    return R.roster_gaps(monthly_vehicle_totals(spark, folder), _roster(spark, folder), max_gap_days)


def source_health(spark: SparkSession, folder: str) -> DataFrame:
    """Latest load per expected source, from the landing history."""
    return M.source_health(M.runs_from_landings(read_table(spark, folder, "fuel_events")))


# -- headers and text ---------------------------------------------------------

def harmonize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Roster header cells mapped to canonical names under the four alias schemes."""
    return CF.harmonize_header_cells(read_table(spark, folder, "roster_cells"))


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger identifier and text columns cleaned, with search keys."""
    events = read_table(spark, folder, "fuel_events")
    cleaned = CF.clean_text_columns(events, identifiers=("card_no", "receipt_no", "station_code"),
                                    texts=("station_name", "station_city", "group_name"),
                                    search=("station_name",), metadata=("sale_type",))
    return cleaned.select("id", "card_no", "card_no_clean", "receipt_no_clean", "station_code_clean",
                          "station_name", "station_name_clean", "station_name_search",
                          "station_city_clean", "group_name_clean", "sale_type_clean")


# -- composite jobs -----------------------------------------------------------

def _tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def sync_run(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One scheduled sync; its outputs go to a fresh folder under the
    session's checkpoint folder and the step counts are returned."""
    tables = _tables(spark, folder, ("fuel_events", "vehicle_limits", "alert_log", "alert_state"))
    feeds = {"petrol": [lambda: AR.load_petrol_responses(read_table(spark, folder, "petrol_responses"))],
             "turpak": [lambda: AR.conform_turpak_sales(read_table(spark, folder, "turpak_sales"))]}
    return SY.sync_run(spark, tables, feeds, scratch_path(spark, "sync_run"), as_of or latest_landing(spark, folder))


def dashboard_month(spark: SparkSession, folder: str, ym: str | None = None) -> DataFrame:
    """The five parts of the month dashboard as tagged rows.

    ``part`` is ``vehicles``, ``alerts``, ``health``, ``kpis`` or ``top``.  The columns of the
    vehicle table are filled where a part has them; ``detail`` holds all its columns as JSON.
    """
    ledger = _ledger(spark, folder)
    month = ym or latest_month(spark, folder)
    parts = SY.dashboard_month(ledger, read_table(spark, folder, "vehicle_limits"),
                               read_table(spark, folder, "alert_state"), _roster(spark, folder),
                               M.runs_from_landings(read_table(spark, folder, "fuel_events")), month,
                               latest_landing(spark, folder))
    types = {f.name: f.dataType for f in parts["vehicles"].schema}
    shared = ("year_month", "plate", "status", "display_usage_pct", "total_liters", "worst_bucket", "user_name", "directorate", "sources")
    tagged = [df.select(F.lit(part).alias("part"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in shared],
                        F.to_json(F.struct("*")).alias("detail")) for part, df in parts.items()]
    return reduce(DataFrame.unionByName, tagged)


def report_datasets(spark: SparkSession, folder: str, ym: str | None = None) -> DataFrame:
    """The month report's alert sheet; all three sheets are written to a fresh
    folder under the session's checkpoint folder."""
    ledger = _ledger(spark, folder)
    month = ym or latest_month(spark, folder)
    scoped = L.scoped_events(ledger)
    summary = U.grade_summary(U.monthly_vehicle_totals(scoped.filter(F.col("year_month") == month)),
                              read_table(spark, folder, "vehicle_limits"))
    candidates = A.alert_candidates(summary)
    state = A.refresh_alert_state(candidates, read_table(spark, folder, "alert_state")
                                  .filter(F.col("year_month") == month),
                                  summary.select("year_month").distinct(), latest_landing(spark, folder))
    report = SY.report_datasets(summary, scoped, state, month)
    SY.write_report(report, scratch_path(spark, "report"))
    return report["alerts"]


def _classify_fuel_sql() -> str:
    from ..functions.fuel import archive_class_sql, ledger_class_sql
    product = ("coalesce(nullif(json_extract_string(sale, '$.productName'), ''), "
               "nullif(json_extract_string(sale, '$.fuelType'), ''), "
               "nullif(json_extract_string(sale, '$.product'), ''))")
    return f"""
WITH texts AS (
  SELECT fuel_type_raw AS raw FROM fuel_events
  UNION SELECT {product} FROM turpak_sales
)
SELECT raw, {ledger_class_sql('raw')} AS ledger_class, {archive_class_sql('raw')} AS archive_class
FROM texts WHERE raw IS NOT NULL
"""


# SQL restatement (DuckDB, tables registered as views under their names).
CLASSIFY_FUEL_SQL = _classify_fuel_sql()
