"""Ledger and table maintenance: zeroed pump money, plate repair, sync ranges,
load runs and source health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.plates import clean_plate

EXPECTED_SOURCES = ("shell_excel", "petrol", "turpak")
OVERLAP_DAYS = 2


def zero_source_amounts(ledger: DataFrame, source: str = "turpak") -> tuple[DataFrame, DataFrame]:
    """Returns (ledger with zeroed money on ``source`` rows, per-month counts)."""
    is_src = F.col("source") == source
    zero = {"unit_price_try": "decimal(12,4)", "amount_try": "decimal(14,2)", "discount_try": "decimal(14,2)"}
    nonzero = F.lit(False)
    for c in zero:
        nonzero = nonzero | F.coalesce(F.col(c) != 0, F.lit(True))
    counts = ledger.groupBy("year_month").agg(
        F.count_if(is_src).alias("turpak_rows"), F.count_if(is_src & nonzero).alias("changed"))
    fixed = ledger.withColumns({c: F.when(is_src, F.lit(0).cast(t)).otherwise(F.col(c)) for c, t in zero.items()})
    return fixed, counts


def rewrite_months(table: DataFrame, path: str) -> None:
    """Replace only the months present in ``table`` in the table at ``path``."""
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month").parquet(path))


def _repair(df: DataFrame, name: str, key: list[str] | None) -> DataFrame:
    cleaned = df.withColumn("_clean", F.coalesce(clean_plate("plate"), F.col("plate")))
    changed = F.count_if(~F.col("_clean").eqNullSafe(F.col("plate")))
    base = cleaned.agg(F.count(F.lit(1)).alias("rows"), changed.alias("changed")) \
        .withColumn("table_name", F.lit(name))
    if key is None:
        return base.select("table_name", "rows", "changed", F.lit(None).cast("bigint").alias("collisions"))
    kcols = [F.col("_clean") if k == "plate" else F.col(k) for k in key]
    coll = (cleaned.groupBy(*kcols).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("collisions")).withColumn("table_name", F.lit(name)))
    return base.join(coll, "table_name").select("table_name", "rows", "changed", "collisions")


def repair_plates_report(events: DataFrame, limits: DataFrame, alert_log: DataFrame,
                         alert_state: DataFrame) -> DataFrame:
    """Per table: rows, rows whose plate changes, and keys that collide."""
    return (_repair(events, "fuel_events", None)
            .unionByName(_repair(limits, "vehicle_limits", ["plate"]))
            .unionByName(_repair(alert_log, "alert_log", ["year_month", "plate", "limit_bucket", "threshold_pct"]))
            .unionByName(_repair(alert_state, "alert_state", ["year_month", "plate", "limit_bucket"])))


def repaired_table(df: DataFrame, key: list[str] | None, latest: str | None) -> DataFrame:
    """``df`` with plates re-cleaned; on key collisions the latest row by
    ``latest`` is kept.  Event keys are not recomputed."""
    fixed = df.withColumn("plate", F.coalesce(clean_plate("plate"), F.col("plate")))
    if key is None or latest is None:
        return fixed
    w = Window.partitionBy(*key).orderBy(F.col(latest).desc_nulls_last())
    return fixed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def refresh_ranges(ledger: DataFrame, as_of: dt.datetime, sources=EXPECTED_SOURCES,
                   overlap_days: int = OVERLAP_DAYS) -> DataFrame:
    """Per source the range the next sync re-reads, in one-day chunks."""
    spark = ledger.sparkSession
    month = as_of.strftime("%Y-%m")
    seen = ledger.filter(F.col("year_month") == month).select("source").distinct() \
        .withColumn("_seen", F.lit(True))
    src = spark.createDataFrame([(s,) for s in sources], "source string")
    end = F.lit(as_of).cast("timestamp_ntz")
    month_start = F.lit(as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)).cast("timestamp_ntz")
    start = F.when(F.col("_seen"), end - F.make_dt_interval(F.lit(overlap_days))).otherwise(month_start)
    ranges = src.join(seen, "source", "left").select("source", start.alias("start"), end.alias("end"))
    step = F.make_dt_interval(F.lit(1))
    chunks = ranges.filter(F.col("start") < F.col("end")).select(
        "source", "end", F.explode(F.sequence("start", "end", step)).alias("chunk_start"))
    chunks = chunks.filter(F.col("chunk_start") < F.col("end"))
    return chunks.select("source", "chunk_start", F.least(F.col("chunk_start") + step, F.col("end")).alias("chunk_end"))


def runs_from_landings(events: DataFrame) -> DataFrame:
    """Load runs reconstructed from landing history: one run per source and
    landing day, with the rows it inserted into the ledger."""
    from .ledger import mark_landed
    marked = mark_landed(events).withColumn("day", F.to_date("created_at"))
    first = (marked.filter(F.col("reject_reason").isNull()).groupBy("event_key")
             .agg(F.min("id").alias("_first")))
    flagged = marked.join(first, "event_key", "left").withColumn(
        "_new", F.col("reject_reason").isNull() & (F.col("id") == F.col("_first")))
    runs = flagged.groupBy("source", "day").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("finished_at"),
        F.count_distinct(F.when(F.col("_new"), F.col("event_key"))).cast("int").alias("rows_loaded"))
    return runs.select("source", "started_at", "finished_at",
                       F.when(F.col("rows_loaded") > 0, F.lit("ok")).otherwise(F.lit("warning")).alias("status"),
                       "rows_loaded", F.lit(None).cast("string").alias("detail"))


def source_health(runs: DataFrame, sources=EXPECTED_SOURCES) -> DataFrame:
    """Latest run per expected source; ``no_data`` for a source never run."""
    spark = runs.sparkSession
    latest = runs.groupBy("source").agg(
        F.max_by(F.struct("finished_at", "started_at", "status", "rows_loaded"), "started_at").alias("r"))
    src = spark.createDataFrame([(s,) for s in sources], "source string")
    j = src.join(latest, "source", "left")
    return j.select("source",
                    F.coalesce(F.col("r.finished_at"), F.col("r.started_at")).alias("last_sync"),
                    F.coalesce(F.col("r.status"), F.lit("no_data")).alias("status"),
                    F.coalesce(F.col("r.rows_loaded"), F.lit(0)).alias("rows_loaded"))


def write_repaired(events: DataFrame, limits: DataFrame, alert_log: DataFrame, alert_state: DataFrame,
                   out_dir: str) -> None:
    """The four tables with re-cleaned plates, as new tables under ``out_dir``;
    on key collisions the latest row is kept."""
    repaired_table(events, None, None).write.mode("errorifexists").partitionBy("year_month") \
        .parquet(f"{out_dir}/fuel_events")
    repaired_table(limits, ["plate"], "updated_at").write.mode("errorifexists").parquet(f"{out_dir}/vehicle_limits")
    repaired_table(alert_log, ["year_month", "plate", "limit_bucket", "threshold_pct"], "sent_at") \
        .write.mode("errorifexists").partitionBy("year_month").parquet(f"{out_dir}/alert_log")
    repaired_table(alert_state, ["year_month", "plate", "limit_bucket"], "last_seen_at") \
        .write.mode("errorifexists").partitionBy("year_month").parquet(f"{out_dir}/alert_state")


# -- SQL restatements (DuckDB, tables registered as views under their names) ----

def _ledger() -> str:
    from .sqltext import ledger_cte
    return ledger_cte()


ZERO_SOURCE_AMOUNTS_SQL = f"""
WITH {_ledger()}
SELECT year_month, count(*) FILTER (WHERE source = 'turpak') AS turpak_rows,
       count(*) FILTER (WHERE source = 'turpak' AND (coalesce(unit_price_try <> 0, true)
                        OR coalesce(amount_try <> 0, true) OR coalesce(discount_try <> 0, true))) AS changed
FROM ledger GROUP BY year_month
"""


def _repair_sql() -> str:
    from .sqltext import clean_plate_sql
    cp = f"coalesce({clean_plate_sql('plate')}, plate)"

    def part(table: str, key: list[str] | None) -> str:
        base = (f"SELECT '{table}' AS table_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {cp} IS DISTINCT FROM plate) AS changed")
        if key is None:
            return f"{base}, CAST(NULL AS BIGINT) AS collisions FROM {table}"
        cols = ", ".join(cp if k == "plate" else k for k in key)
        coll = f"(SELECT count(*) FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) WHERE n > 1)"
        return f"{base}, {coll} AS collisions FROM {table}"

    return "\nUNION ALL\n".join([
        part("fuel_events", None), part("vehicle_limits", ["plate"]),
        part("alert_log", ["year_month", "plate", "limit_bucket", "threshold_pct"]),
        part("alert_state", ["year_month", "plate", "limit_bucket"])])


REPAIR_PLATES_SQL = _repair_sql()


def _ranges_sql() -> str:
    from .sqltext import ledger_cte
    return f"""
WITH {ledger_cte()},
clock AS (SELECT max(created_at) AS as_of FROM fuel_events),
src AS (SELECT * FROM (VALUES ('shell_excel'), ('petrol'), ('turpak')) t(source)),
spans AS (
  SELECT s.source, (SELECT as_of FROM clock) AS end_at,
         CASE WHEN EXISTS (SELECT 1 FROM ledger l WHERE l.source = s.source
                           AND l.year_month = strftime((SELECT as_of FROM clock), '%Y-%m'))
              THEN (SELECT as_of FROM clock) - INTERVAL 2 DAY
              ELSE date_trunc('month', (SELECT as_of FROM clock)) END AS start_at
  FROM src s
),
chunks AS (
  SELECT source, end_at, unnest(generate_series(start_at, end_at, INTERVAL 1 DAY)) AS chunk_start FROM spans
)
SELECT source, CAST(chunk_start AS TIMESTAMP) AS chunk_start,
       CAST(least(chunk_start + INTERVAL 1 DAY, end_at) AS TIMESTAMP) AS chunk_end
FROM chunks WHERE chunk_start < end_at
"""


REFRESH_RANGES_SQL = _ranges_sql()
