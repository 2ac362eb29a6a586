"""Duplicate Shell fills: one fill landed under two keys (sync and upload), and
repeated uploads of the same spreadsheet rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_ws


def natural_key(df: DataFrame) -> list[Column]:
    return [F.col("plate"), F.date_trunc("second", F.col("event_dt")),
            F.round(F.col("liters"), 2), F.round(F.col("amount_try"), 2),
            F.lower(F.trim(F.col("fuel_type_raw")))]


def dedupe_natural_key(ledger: DataFrame) -> DataFrame:
    """Shell rows collapsed per natural key - a filled station name first, then
    the sync source, then the earliest arrival; other sources pass unchanged.

    The natural key includes the second of the fill, so groups are a handful
    of rows even for the busiest vehicle.
    """
    shell = ledger.filter(F.col("source").contains("shell"))
    others = ledger.filter(~F.coalesce(F.col("source").contains("shell"), F.lit(False)))
    keyed = shell.withColumns({f"_k{i}": c for i, c in enumerate(natural_key(shell))})
    filled = F.coalesce(F.trim(F.col("station_name")), F.lit("")) != ""
    w = Window.partitionBy(*[f"_k{i}" for i in range(5)]).orderBy(
        F.when(filled, 0).otherwise(1), F.when(F.col("source") == "shell_excel", 0).otherwise(1),
        F.col("id").asc())
    kept = keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1") \
        .drop("_rn", *[f"_k{i}" for i in range(5)])
    return kept.unionByName(others)


def pump_card_overlap(fills: DataFrame) -> DataFrame:
    """Fills and litres per vehicle and day from pump and cards, where there are both."""
    pump, card = F.col("source") == "turpak", F.col("source").isin("shell_excel", "petrol")
    parts = [c for name, kind in (("pump", pump), ("card", card)) for c in (
        F.count_if(kind).alias(f"{name}_fills"),
        F.sum(F.when(kind, F.col("liters"))).cast("decimal(22,3)").alias(f"{name}_liters"))]
    return (fills.groupBy("plate", F.to_date("event_dt").alias("day")).agg(*parts)
            .where((F.col("pump_fills") > 0) & (F.col("card_fills") > 0)))


def _fp_text(c: str) -> Column:
    return F.coalesce(collapse_ws(F.col(c)), F.lit(""))


def number_repeats(ledger: DataFrame, ym: str | None = None) -> DataFrame:
    """Shell upload rows with ``_rn``, their place by id among the rows of the same cleaned
    business fingerprint, from 1."""
    rows = ledger.filter(F.col("source") == "shell_excel")
    if ym is not None:
        rows = rows.filter(F.col("year_month") == ym)
    fp = [F.col("plate"), F.date_trunc("second", F.col("event_dt")), F.round(F.col("liters"), 3),
          F.round(F.col("amount_try"), 2)] + [_fp_text(c) for c in (
              "fuel_type_norm", "station_code", "station_name", "card_no", "receipt_no")]
    keyed = rows.withColumns({f"_f{i}": c for i, c in enumerate(fp)})
    w = Window.partitionBy(*[f"_f{i}" for i in range(len(fp))]).orderBy(F.col("id").asc())
    return keyed.withColumn("_rn", F.row_number().over(w)).drop(*[f"_f{i}" for i in range(len(fp))])


def dedupe_fingerprint(ledger: DataFrame, ym: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Shell upload rows kept per cleaned business fingerprint (lowest id).

    Returns (kept rows, one-row frame with the number removed).
    """
    ranked = number_repeats(ledger, ym)
    kept = ranked.filter("_rn = 1").drop("_rn")
    removed = ranked.agg(F.count_if(F.col("_rn") > 1).alias("removed"))
    return kept, removed


# -- SQL restatements (DuckDB, tables registered as views under their names) ----

def _ledger() -> str:
    from .sqltext import ledger_cte
    return ledger_cte()


DEDUPE_NATURAL_KEY_SQL = f"""
WITH {_ledger()},
shell AS (
  SELECT *, row_number() OVER (
      PARTITION BY plate, date_trunc('second', event_dt), round(liters, 2), round(amount_try, 2),
                   lower(trim(fuel_type_raw))
      ORDER BY CASE WHEN coalesce(trim(station_name), '') <> '' THEN 0 ELSE 1 END,
               CASE WHEN source = 'shell_excel' THEN 0 ELSE 1 END, id) AS rn
  FROM ledger WHERE source LIKE '%shell%'
)
SELECT event_key, id, source, plate, event_dt, liters, station_name FROM shell WHERE rn = 1
UNION ALL
SELECT event_key, id, source, plate, event_dt, liters, station_name FROM ledger
WHERE source NOT LIKE '%shell%' OR source IS NULL
"""


def _fingerprint_sql() -> str:
    def t(c: str) -> str:
        return f"coalesce(nullif(trim(regexp_replace({c}, '\\s+', ' ', 'g')), ''), '')"
    fp = ", ".join(["plate", "date_trunc('second', event_dt)", "round(liters, 3)", "round(amount_try, 2)"]
                   + [t(c) for c in ("fuel_type_norm", "station_code", "station_name", "card_no", "receipt_no")])
    return f"""
WITH {_ledger()}
SELECT event_key, id, plate, event_dt, liters FROM ledger WHERE source = 'shell_excel'
QUALIFY row_number() OVER (PARTITION BY {fp} ORDER BY id) = 1
"""


DEDUPE_FINGERPRINT_SQL = _fingerprint_sql()
