"""The vehicle limits table: patches from limit files and legacy upgrades.

Limit files are folded per plate in file order with ordered aggregates: each
field's final value is that of the last patch that sets it, so a plate's whole
patch history reduces in one partial + final aggregation instead of a
row-by-row replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import patch_number, patch_number_status
from ..functions.plates import clean_plate
from ..functions.text import strip_ws

LIMIT_NUMBER_COLUMNS = ("monthly_limit_liters", "combined_limit_liters",
                        "turpak_limit_liters", "cards_limit_liters")
# Texts that switch the unlimited flag on (compared trimmed, lower case).
TRUE_WORDS = ["1", "true", "yes", "y", "on", "да"]
MODES = ["combined", "separate"]


def parse_limit_numbers(changes: DataFrame) -> DataFrame:
    """Every numeric text of the limit files read as a patch reads it."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))
                      for c in LIMIT_NUMBER_COLUMNS])
    cells = changes.select("change_id", F.inline(pairs))
    return cells.select("change_id", "column", "raw",
                        patch_number("raw").alias("value"),
                        patch_number_status("raw").alias("status"))


def _is_blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _last_set(value: Column, order: str = "change_id") -> Column:
    """Value of the latest patch (by ``order``) where ``value`` is not NULL."""
    return F.max(F.when(value.isNotNull(), F.struct(F.col(order).alias("o"), value.alias("v")))).getField("v")


def _normal_mode(mode: Column) -> Column:
    m = F.lower(strip_ws(mode))
    return F.when(m.isin(MODES), m).otherwise(F.lit("combined"))


def upsert_limits(limits: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply limit-file patches in ``change_id`` order; returns (new limits,
    applied patch count as a one-row frame)."""
    p = changes.withColumn("clean", clean_plate("plate")).filter(F.col("clean").isNotNull())
    combined_text = F.when(_is_blank(F.col("combined_limit_liters")),
                           F.col("monthly_limit_liters")).otherwise(F.col("combined_limit_liters"))
    unl = F.col("unlimited")
    p = p.select(
        "clean", "change_id",
        patch_number(combined_text).alias("combined"),
        patch_number("turpak_limit_liters").alias("turpak"),
        patch_number("cards_limit_liters").alias("cards"),
        F.when(~_is_blank(F.col("limit_mode")), F.col("limit_mode")).alias("mode"),
        F.when(~_is_blank(unl), F.lower(strip_ws(unl)).isin(TRUE_WORDS)).alias("unl"),
        F.struct(F.col("change_id").alias("o"), F.col("group_name").alias("g"),
                 F.col("note").alias("n")).alias("gn"))
    folded = p.groupBy("clean").agg(
        _last_set(F.col("combined")).alias("p_combined"),
        _last_set(F.col("turpak")).alias("p_turpak"),
        _last_set(F.col("cards")).alias("p_cards"),
        _last_set(F.col("mode")).alias("p_mode"),
        _last_set(F.col("unl")).alias("p_unl"),
        F.max("gn").alias("p_gn"),
        F.count(F.lit(1)).alias("patches"))
    stored = limits.alias("s")
    j = stored.join(folded, stored["plate"] == folded["clean"], "full_outer")
    patched = F.col("clean").isNotNull()
    new_combined = F.coalesce("p_combined", "s.combined_limit_liters").cast("decimal(12,2)")
    mode = _normal_mode(F.coalesce(F.col("p_mode"), F.col("s.limit_mode"), F.lit("combined")))
    out = j.select(
        F.coalesce("s.plate", "clean").alias("plate"),
        F.when(patched, mode).otherwise(F.col("s.limit_mode")).alias("limit_mode"),
        F.when(patched, F.coalesce("p_unl", "s.unlimited", F.lit(False)))
         .otherwise(F.col("s.unlimited")).alias("unlimited"),
        F.when(patched, new_combined).otherwise(F.col("s.monthly_limit_liters"))
         .cast("decimal(12,2)").alias("monthly_limit_liters"),
        F.when(patched, new_combined).otherwise(F.col("s.combined_limit_liters"))
         .cast("decimal(12,2)").alias("combined_limit_liters"),
        F.coalesce("p_turpak", "s.turpak_limit_liters").cast("decimal(12,2)").alias("turpak_limit_liters"),
        F.coalesce("p_cards", "s.cards_limit_liters").cast("decimal(12,2)").alias("cards_limit_liters"),
        F.when(patched, F.col("p_gn.g")).otherwise(F.col("s.group_name")).alias("group_name"),
        F.when(patched, F.col("p_gn.n")).otherwise(F.col("s.note")).alias("note"))
    applied = folded.agg(F.coalesce(F.sum("patches"), F.lit(0)).alias("applied"))
    return out, applied


def backfill_limits(limits: DataFrame) -> DataFrame:
    """Legacy rows upgraded: default mode, boolean unlimited, combined limit
    taken from the monthly one.  Idempotent."""
    mode = F.col("limit_mode")
    return limits.withColumns({
        "limit_mode": F.when(mode.isNull() | (F.trim(mode) == ""), F.lit("combined")).otherwise(mode),
        "unlimited": F.coalesce(F.col("unlimited"), F.lit(False)),
        "combined_limit_liters": F.coalesce("combined_limit_liters", "monthly_limit_liters")
                                  .cast("decimal(12,2)"),
    })


def write_limits(table: DataFrame, path: str) -> None:
    """The patched limits table (a new table; the previous one stays as it was)."""
    table.write.mode("errorifexists").parquet(path)


# SQL restatement (DuckDB, tables registered as views under their names).
BACKFILL_LIMITS_SQL = """
SELECT plate,
       CASE WHEN limit_mode IS NULL OR trim(limit_mode) = '' THEN 'combined' ELSE limit_mode END AS limit_mode,
       coalesce(unlimited, false) AS unlimited,
       CAST(coalesce(combined_limit_liters, monthly_limit_liters) AS DECIMAL(12,2)) AS combined_limit_liters,
       monthly_limit_liters
FROM vehicle_limits
"""

PARSE_LIMIT_NUMBERS_SQL = """
WITH cells AS (
  SELECT change_id, 'monthly_limit_liters' AS "column", monthly_limit_liters AS raw FROM limit_changes
  UNION ALL SELECT change_id, 'combined_limit_liters', combined_limit_liters FROM limit_changes
  UNION ALL SELECT change_id, 'turpak_limit_liters', turpak_limit_liters FROM limit_changes
  UNION ALL SELECT change_id, 'cards_limit_liters', cards_limit_liters FROM limit_changes
),
cleaned AS (
  SELECT *, replace(regexp_replace(trim(raw), '[  ]', '', 'g'), ',', '.') AS t FROM cells
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(round(TRY_CAST(t AS DECIMAL(38,12)), 2) AS DECIMAL(12,2)) END AS value
  FROM cleaned
)
SELECT change_id, "column", raw, value,
       CASE WHEN raw IS NULL OR regexp_replace(raw, '\\s', '', 'g') = '' THEN 'empty'
            WHEN value IS NOT NULL THEN 'ok' ELSE 'bad' END AS status
FROM parsed
"""


def _upsert_sql() -> str:
    from .sqltext import clean_plate_sql

    def num(expr: str) -> str:
        t = f"replace(regexp_replace(trim({expr}), '[  ]', '', 'g'), ',', '.')"
        return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,12)), 2) AS DECIMAL(12,2)) END)")

    combined_text = ("CASE WHEN combined_limit_liters IS NULL OR combined_limit_liters = '' "
                     "THEN monthly_limit_liters ELSE combined_limit_liters END")
    words = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    return f"""
WITH p AS (
  SELECT {clean_plate_sql('plate')} AS clean, change_id, {num(combined_text)} AS combined,
         {num('turpak_limit_liters')} AS turpak, {num('cards_limit_liters')} AS cards,
         CASE WHEN limit_mode IS NULL OR limit_mode = '' THEN NULL ELSE limit_mode END AS mode,
         CASE WHEN unlimited IS NULL OR unlimited = '' THEN NULL
              ELSE lower(trim(unlimited)) IN ({words}) END AS unl,
         group_name, note
  FROM limit_changes
),
f AS (
  SELECT clean,
         arg_max(combined, change_id) FILTER (WHERE combined IS NOT NULL) AS p_combined,
         arg_max(turpak, change_id) FILTER (WHERE turpak IS NOT NULL) AS p_turpak,
         arg_max(cards, change_id) FILTER (WHERE cards IS NOT NULL) AS p_cards,
         arg_max(mode, change_id) FILTER (WHERE mode IS NOT NULL) AS p_mode,
         arg_max(unl, change_id) FILTER (WHERE unl IS NOT NULL) AS p_unl,
         arg_max(group_name, change_id) AS p_group, arg_max(note, change_id) AS p_note,
         max_by(change_id, change_id) AS last_id
  FROM p WHERE clean IS NOT NULL GROUP BY clean
),
last_patch AS (
  SELECT p.clean, p.group_name AS g, p.note AS n FROM p JOIN f ON p.clean = f.clean AND p.change_id = f.last_id
),
j AS (SELECT s.*, f.*, lp.g, lp.n FROM vehicle_limits s FULL OUTER JOIN f ON s.plate = f.clean
      LEFT JOIN last_patch lp ON lp.clean = f.clean)
SELECT coalesce(plate, clean) AS plate,
       CASE WHEN clean IS NULL THEN limit_mode
            ELSE (CASE WHEN lower(trim(coalesce(p_mode, limit_mode, 'combined'))) IN ('combined', 'separate')
                       THEN lower(trim(coalesce(p_mode, limit_mode, 'combined'))) ELSE 'combined' END) END AS limit_mode,
       CASE WHEN clean IS NULL THEN unlimited ELSE coalesce(p_unl, unlimited, false) END AS unlimited,
       CAST(CASE WHEN clean IS NULL THEN monthly_limit_liters ELSE coalesce(p_combined, combined_limit_liters) END
            AS DECIMAL(12,2)) AS monthly_limit_liters,
       CAST(CASE WHEN clean IS NULL THEN combined_limit_liters ELSE coalesce(p_combined, combined_limit_liters) END
            AS DECIMAL(12,2)) AS combined_limit_liters,
       CAST(coalesce(p_turpak, turpak_limit_liters) AS DECIMAL(12,2)) AS turpak_limit_liters,
       CAST(coalesce(p_cards, cards_limit_liters) AS DECIMAL(12,2)) AS cards_limit_liters,
       CASE WHEN clean IS NULL THEN group_name ELSE g END AS group_name,
       CASE WHEN clean IS NULL THEN note ELSE n END AS note
FROM j
"""


UPSERT_LIMITS_SQL = _upsert_sql()
