"""DuckDB SQL fragments shared by the SQL restatements in this package.

Each restatement gives one job's rules in plain SQL over the stored
tables (registered as views under their names), so tests can compare the
Spark job with an independent formulation of the same rules.
"""

from __future__ import annotations

from ..functions.text import EDGE_WS


def clean_plate_sql(expr: str) -> str:
    """The clean-plate rule as one DuckDB expression."""
    s0 = f"regexp_replace(regexp_replace(upper({expr}), '{EDGE_WS}', '', 'g'), '[ -]', '', 'g')"
    digits = f"regexp_extract({s0}, '^([0-9]+)[A-Z]', 1)"
    stripped = f"ltrim({digits}, '0')"
    region = (f"(CASE WHEN length({stripped}) = 0 THEN '00' WHEN length({stripped}) = 1 "
              f"THEN '0' || {stripped} ELSE {stripped} END)")
    fixed = f"(CASE WHEN {digits} <> '' THEN {region} || substr({s0}, length({digits}) + 1) ELSE {s0} END)"
    return f"nullif({fixed}, '')"


def ledger_cte(events: str = "fuel_events") -> str:
    """``ledger`` CTE: valid landed rows, lowest id per event_key, clean plate."""
    return f"""
landed AS (
  SELECT * REPLACE ({clean_plate_sql('plate')} AS plate,
                    strftime(event_dt, '%Y-%m') AS year_month)
  FROM {events}
),
ledger AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY id) AS _rn
    FROM landed
    WHERE event_dt IS NOT NULL AND plate IS NOT NULL AND liters > 0
  ) WHERE _rn = 1
)"""


def pct_sql(part: str, whole: str) -> str:
    """``100 * part / whole`` half-up to 2 places with integer arithmetic."""
    a = f"CAST(round(({part}) * 1000) AS HUGEINT)"
    b = f"CAST(round(({whole}) * 1000) AS HUGEINT)"
    return (f"(CASE WHEN {b} = 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE "
            f"CAST(CAST(((20000 * {a} + {b}) // (2 * {b})) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) END)")


def summary_cte(scope_group: str = "#POOL_CARS") -> str:
    """``totals`` and ``summary`` CTEs (needs ``ledger``)."""
    grade = ("CASE WHEN {p} >= 100 THEN 'EXCEEDED' WHEN {p} >= 90 THEN 'CRITICAL' "
             "WHEN {p} >= 80 THEN 'WARNING' ELSE 'OK' END")
    rank = ("CASE {g} WHEN 'EXCEEDED' THEN 3 WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END")
    tg, cg, kg = (grade.format(p="turpak_usage_pct"), grade.format(p="cards_usage_pct"),
                  grade.format(p="combined_usage_pct"))
    tr, cr = rank.format(g=f"({tg})"), rank.format(g=f"({cg})")
    return f"""
scoped AS (
  SELECT * FROM ledger
  WHERE source <> 'turpak'
     OR upper(replace(trim(coalesce(group_name, '')), ' ', '_')) = '{scope_group}'
),
totals AS (
  SELECT year_month, plate, count(*) AS tx_count, max(event_dt) AS last_event_dt,
         CAST(sum(CASE WHEN source = 'turpak' THEN liters ELSE 0 END) AS DECIMAL(22,3)) AS turpak_liters,
         CAST(sum(CASE WHEN source = 'shell_excel' THEN liters ELSE 0 END) AS DECIMAL(22,3)) AS shell_liters,
         CAST(sum(CASE WHEN source = 'petrol' THEN liters ELSE 0 END) AS DECIMAL(22,3)) AS petrol_liters,
         CAST(sum(CASE WHEN source IN ('shell_excel', 'petrol') THEN liters ELSE 0 END) AS DECIMAL(22,3)) AS cards_liters,
         CAST(sum(liters) AS DECIMAL(22,3)) AS total_liters,
         CAST(sum(coalesce(amount_try, 0)) AS DECIMAL(24,2)) AS total_amount_try,
         array_to_string(list_sort(list_distinct(list(source))), ', ') AS sources
  FROM scoped GROUP BY year_month, plate
),
lim AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT {clean_plate_sql('plate')} AS clean, *,
           row_number() OVER (PARTITION BY {clean_plate_sql('plate')}
                              ORDER BY updated_at DESC NULLS LAST, plate DESC) AS _rn
    FROM vehicle_limits WHERE {clean_plate_sql('plate')} IS NOT NULL
  ) WHERE _rn = 1
),
joined AS (
  SELECT t.*, coalesce(lower(l.limit_mode), 'combined') AS limit_mode,
         coalesce(l.unlimited, false) AS unlimited,
         CAST(coalesce(l.combined_limit_liters, 300) AS DECIMAL(12,2)) AS combined_limit_liters,
         CAST(coalesce(l.turpak_limit_liters, 300) AS DECIMAL(12,2)) AS turpak_limit_liters,
         CAST(coalesce(l.cards_limit_liters, 300) AS DECIMAL(12,2)) AS cards_limit_liters
  FROM totals t LEFT JOIN lim l ON t.plate = l.clean
),
pcts AS (
  SELECT *,
    CAST(round(combined_limit_liters - total_liters, 2) AS DECIMAL(22,2)) AS combined_remaining_liters,
    {pct_sql('total_liters', 'combined_limit_liters')} AS combined_usage_pct,
    CAST(round(turpak_limit_liters - turpak_liters, 2) AS DECIMAL(22,2)) AS turpak_remaining_liters,
    {pct_sql('turpak_liters', 'turpak_limit_liters')} AS turpak_usage_pct,
    CAST(round(cards_limit_liters - cards_liters, 2) AS DECIMAL(22,2)) AS cards_remaining_liters,
    {pct_sql('cards_liters', 'cards_limit_liters')} AS cards_usage_pct
  FROM joined
),
summary AS (
  SELECT *,
    CASE WHEN unlimited THEN 'UNLIMITED'
         WHEN limit_mode = 'separate' THEN CASE WHEN {cr} > {tr} THEN {cg} ELSE {tg} END
         ELSE {kg} END AS status,
    CASE WHEN unlimited THEN NULL
         WHEN limit_mode = 'separate' THEN
              CASE WHEN {tr} >= {cr} THEN (CASE WHEN {tr} > 0 THEN 'turpak' END) ELSE 'cards' END
         ELSE CASE WHEN {kg} <> 'OK' THEN 'combined' END END AS worst_bucket,
    CAST(CASE WHEN unlimited THEN 0
         WHEN limit_mode = 'separate' THEN greatest(turpak_usage_pct, cards_usage_pct)
         ELSE combined_usage_pct END AS DECIMAL(12,2)) AS display_usage_pct,
    CAST(CASE WHEN unlimited THEN NULL
         WHEN limit_mode = 'separate' THEN least(turpak_remaining_liters, cards_remaining_liters)
         ELSE combined_remaining_liters END AS DECIMAL(22,2)) AS display_remaining_liters
  FROM pcts
)"""
