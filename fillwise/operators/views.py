"""Per-vehicle views of the ledger and the summary served to dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.plates import clean_plate
from .ranking import sequence_within

DEFAULT_RECENT = 500
# Mode labels as the dashboard shows them (Russian UI).
MODE_LABEL_UNLIMITED, MODE_LABEL_SEPARATE, MODE_LABEL_COMBINED = "Безлимит", "Раздельный", "Общий"


def recent_events(scoped: DataFrame, n: int = DEFAULT_RECENT, plate: str | None = None) -> DataFrame:
    """Newest ``n`` in-scope fills per month.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle, so each month ships at most ``n`` rows per task.
    """
    rows = scoped
    if plate is not None:
        rows = rows.filter(F.col("plate") == clean_plate(F.lit(plate)))
    w = Window.partitionBy("year_month").orderBy(F.col("event_dt").desc(), F.col("id").desc())
    top = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return top.select("year_month", "event_key", "event_dt", "plate", "source", "liters",
                      "amount_try", "station_name", "fuel_type_raw", "id")


def source_label(source: Column) -> Column:
    s = F.lower(source)
    return (F.when(s.contains("shell"), F.lit("Shell"))
            .when(s.contains("petrol") | s.contains("po"), F.lit("Petrol"))
            .when(s.contains("turpak"), F.lit("Turpak")).otherwise(source))


def vehicle_detail(ledger: DataFrame) -> DataFrame:
    """Every fill of each vehicle-month, unscoped, numbered newest first.

    The numbering does not gather a vehicle-month in one task, so the pool
    tanker's months are split across partitions like any other rows.
    """
    rows = ledger.select("year_month", "plate", "event_key", "event_dt", "id",
                         source_label(F.col("source")).alias("source_label"),
                         "liters", "amount_try", "station_name")
    numbered = sequence_within(rows, ["year_month", "plate"],
                               [F.col("event_dt").desc(), F.col("id").desc()], "seq")
    return numbered.select("year_month", "plate", "seq", "event_key", "event_dt", "source_label",
                           "liters", "amount_try", "station_name")


def vehicle_detail_totals(ledger: DataFrame) -> DataFrame:
    """Per vehicle-month over the unscoped ledger: count, litres, money, Shell
    and Petrol litres (one partial + final aggregation)."""
    zero = F.lit(0).cast("decimal(12,3)")
    src = F.lower(F.col("source"))
    agg = ledger.groupBy("year_month", "plate").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("liters").alias("liters"),
        F.sum(F.coalesce(F.col("amount_try"), F.lit(0).cast("decimal(14,2)"))).alias("amount_try"),
        F.sum(F.when(src.contains("shell"), F.col("liters")).otherwise(zero)).alias("shell_liters"),
        F.sum(F.when(src.contains("petrol"), F.col("liters")).otherwise(zero)).alias("petrol_liters"))
    return agg.select("year_month", "plate", "tx_count", F.col("liters").cast("decimal(22,3)"),
                      F.col("amount_try").cast("decimal(24,2)"),
                      F.col("shell_liters").cast("decimal(22,3)"), F.col("petrol_liters").cast("decimal(22,3)"))


def limits_register(known: DataFrame, limits: DataFrame, month_summary: DataFrame,
                    roster: DataFrame, ym: str, default_limit: float = 300) -> DataFrame:
    """Every known vehicle with its limits, usage in month ``ym``, status and driver."""
    from .roster import nearest_roster
    from .usage import effective_limits
    lim = effective_limits(limits)
    default = F.lit(default_limit).cast("decimal(12,2)")
    s = month_summary.filter(F.col("year_month") == ym).select(
        "plate", "total_liters", "display_usage_pct", "status", "last_event_dt")
    base = known.select("plate").join(lim, "plate", "left").join(s, "plate", "left")
    targets = base.select(F.lit(ym).alias("year_month"), "plate", F.col("last_event_dt").alias("ref_dt"))
    drivers = nearest_roster(targets, roster, ["year_month"]).select("plate", "user_name")
    out = base.join(drivers, "plate", "left")
    return out.select(
        "plate",
        F.coalesce(F.col("limit_mode"), F.lit("combined")).alias("limit_mode"),
        F.coalesce(F.col("unlimited"), F.lit(False)).alias("unlimited"),
        F.coalesce("combined_limit_liters", default).cast("decimal(12,2)").alias("combined_limit_liters"),
        F.coalesce("turpak_limit_liters", default).cast("decimal(12,2)").alias("turpak_limit_liters"),
        F.coalesce("cards_limit_liters", default).cast("decimal(12,2)").alias("cards_limit_liters"),
        F.coalesce("total_liters", F.lit(0)).cast("decimal(22,3)").alias("total_liters"),
        F.coalesce("display_usage_pct", F.lit(0)).cast("decimal(12,2)").alias("display_usage_pct"),
        F.coalesce("status", F.lit("OK")).alias("status"),
        "user_name")


def mode_label(unlimited: Column, mode: Column) -> Column:
    return (F.when(unlimited, F.lit(MODE_LABEL_UNLIMITED))
            .when(mode == "separate", F.lit(MODE_LABEL_SEPARATE)).otherwise(F.lit(MODE_LABEL_COMBINED)))


def search_vehicles(summary_with_drivers: DataFrame, ym: str, q: str = "", status: str = "all") -> DataFrame:
    """Case-insensitive substring search over a month's vehicles."""
    rows = summary_with_drivers.filter(F.col("year_month") == ym)
    parts = ["plate", "user_name", "grade", "directorate", "vehicle_model", "sources", "status"]
    hay = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in parts],
                              F.coalesce(mode_label(F.col("unlimited"), F.col("limit_mode")), F.lit(""))))
    needle = (q or "").strip().lower()
    if needle:
        rows = rows.filter(hay.contains(F.lit(needle)))
    if status and status != "all":
        rows = rows.filter(F.col("status") == status)
    return rows.select("year_month", "plate", "status", "display_usage_pct")


# -- SQL restatements (DuckDB, tables registered as views under their names) ----

def _ledger() -> str:
    from .sqltext import ledger_cte
    return ledger_cte()


VEHICLE_DETAIL_TOTALS_SQL = f"""
WITH {_ledger()}
SELECT year_month, plate, count(*) AS tx_count, CAST(sum(liters) AS DECIMAL(22,3)) AS liters,
       CAST(sum(coalesce(amount_try, 0)) AS DECIMAL(24,2)) AS amount_try,
       CAST(sum(CASE WHEN lower(source) LIKE '%shell%' THEN liters ELSE 0 END) AS DECIMAL(22,3)) AS shell_liters,
       CAST(sum(CASE WHEN lower(source) LIKE '%petrol%' THEN liters ELSE 0 END) AS DECIMAL(22,3)) AS petrol_liters
FROM ledger GROUP BY year_month, plate
"""

VEHICLE_DETAIL_SQL = f"""
WITH {_ledger()}
SELECT year_month, plate,
       CAST(row_number() OVER (PARTITION BY year_month, plate ORDER BY event_dt DESC, id DESC) AS INTEGER) AS seq,
       event_key, event_dt,
       CASE WHEN lower(source) LIKE '%shell%' THEN 'Shell'
            WHEN lower(source) LIKE '%petrol%' OR lower(source) LIKE '%po%' THEN 'Petrol'
            WHEN lower(source) LIKE '%turpak%' THEN 'Turpak' ELSE source END AS source_label,
       liters, amount_try, station_name
FROM ledger
"""

RECENT_EVENTS_SQL = f"""
WITH {_ledger()},
scoped AS (
  SELECT * FROM ledger
  WHERE source <> 'turpak' OR upper(replace(trim(coalesce(group_name, '')), ' ', '_')) = '#POOL_CARS'
)
SELECT year_month, event_key, event_dt, plate, source, liters, amount_try, station_name, fuel_type_raw, id
FROM scoped
QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY event_dt DESC, id DESC) <= 500
"""


def _haystack(cols: list[Column]) -> Column:
    return F.lower(F.concat_ws(" ", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def search_alerts(alerts: DataFrame, q: str = "", status: str = "all") -> DataFrame:
    """Alert-table search: plate, bucket label, status, driver and sources."""
    cols = [F.col(c) for c in ("plate", "bucket_label", "status", "user_name", "sources") if c in alerts.columns]
    out = alerts
    needle = (q or "").strip().lower()
    if needle:
        out = out.filter(_haystack(cols).contains(F.lit(needle)))
    if status and status != "all":
        out = out.filter(F.col("status") == status)
    return out


def search_limits(register: DataFrame, q: str = "", mode: str = "all") -> DataFrame:
    """Limits-register search; the mode filter treats ``unlimited`` as its own
    mode, overriding the stored one."""
    effective = F.when(F.col("unlimited"), F.lit("unlimited")).otherwise(F.col("limit_mode"))
    cols = [F.col(c) for c in ("plate", "user_name", "limit_mode", "status") if c in register.columns]
    out = register
    needle = (q or "").strip().lower()
    if needle:
        out = out.filter(_haystack(cols).contains(F.lit(needle)))
    if mode and mode != "all":
        out = out.filter(effective == mode)
    return out


def _search_sql() -> str:
    from .sqltext import ledger_cte, summary_cte
    return f"""
WITH {ledger_cte()}, {summary_cte()}
SELECT year_month, plate, status, display_usage_pct FROM summary
WHERE year_month = (SELECT max(year_month) FROM ledger)
"""


SEARCH_VEHICLES_SQL = _search_sql()


def _register_sql() -> str:
    from .roster import _roster_sql
    from .sqltext import clean_plate_sql, ledger_cte, summary_cte
    return f"""
WITH {ledger_cte()}, {summary_cte()}, {_roster_sql()},
m AS (SELECT max(year_month) AS ym FROM ledger),
known AS (
  SELECT DISTINCT plate FROM ledger
  UNION
  SELECT {clean_plate_sql('plate')} FROM vehicle_limits WHERE {clean_plate_sql('plate')} IS NOT NULL
),
month AS (SELECT s.* FROM summary s WHERE s.year_month = (SELECT ym FROM m)),
base AS (
  SELECT k.plate, l.limit_mode, l.unlimited, l.combined_limit_liters, l.turpak_limit_liters,
         l.cards_limit_liters, s.total_liters, s.display_usage_pct, s.status, s.last_event_dt
  FROM known k LEFT JOIN lim l ON k.plate = l.clean LEFT JOIN month s ON k.plate = s.plate
),
picks AS (
  SELECT b.plate, r.user_name,
         row_number() OVER (
           PARTITION BY b.plate
           ORDER BY CASE WHEN b.last_event_dt IS NULL THEN 0 ELSE abs(date_diff('day', CAST(b.last_event_dt AS DATE),
                    coalesce(r.roster_date, DATE '0001-01-01'))) END,
                    CASE WHEN b.last_event_dt IS NOT NULL
                          AND coalesce(r.roster_date, DATE '0001-01-01') > CAST(b.last_event_dt AS DATE)
                         THEN 1 ELSE 0 END,
                    coalesce(r.roster_date, DATE '0001-01-01') DESC, r.driver_file_name DESC,
                    r.driver_sheet_name DESC, r.row_no) AS rn
  FROM base b LEFT JOIN roster r ON b.plate = r.plate
)
SELECT b.plate, coalesce(lower(b.limit_mode), 'combined') AS limit_mode, coalesce(b.unlimited, false) AS unlimited,
       CAST(coalesce(b.combined_limit_liters, 300) AS DECIMAL(12,2)) AS combined_limit_liters,
       CAST(coalesce(b.turpak_limit_liters, 300) AS DECIMAL(12,2)) AS turpak_limit_liters,
       CAST(coalesce(b.cards_limit_liters, 300) AS DECIMAL(12,2)) AS cards_limit_liters,
       CAST(coalesce(b.total_liters, 0) AS DECIMAL(22,3)) AS total_liters,
       CAST(coalesce(b.display_usage_pct, 0) AS DECIMAL(12,2)) AS display_usage_pct,
       coalesce(b.status, 'OK') AS status, p.user_name
FROM base b JOIN picks p ON b.plate = p.plate AND p.rn = 1
"""


LIMITS_REGISTER_SQL = _register_sql()
