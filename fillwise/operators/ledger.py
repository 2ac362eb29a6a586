"""The fuel ledger: validation, first-write-wins loading and the dashboard scope.

Landed provider rows arrive with overlaps (a re-read lands the same
``event_key`` again under a later id), exact repeats (a file read twice) and
invalid rows (no time, no plate, litres <= 0).  The ledger keeps one row per
valid key - the one that landed first - and every other job reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.plates import clean_plate, given_plate
from ..functions.text import group_code
from ..functions.times import year_month
from .changes import path_exists
from .sqltext import clean_plate_sql, ledger_cte

LEDGER_COLUMNS = [
    "id", "source", "external_id", "event_key", "event_dt", "year_month", "plate",
    "fuel_type_raw", "fuel_type_norm", "liters", "unit_price_try", "amount_try",
    "discount_try", "station_code", "station_name", "station_city", "receipt_no",
    "card_no", "card_type", "group_name", "odometer", "sale_type", "department_code",
    "created_at",
]

# Default pump group shown on the dashboard (the passenger pool).
DEFAULT_SCOPE_GROUP = "#POOL_CARS"


def reject_reason(plate: Column, event_dt: Column, liters: Column) -> Column:
    """First failing rule: ``no_time``, ``no_plate``, ``bad_liters``; NULL if valid.

    ``plate`` must be clean or given, so blank spellings count as missing.
    """
    return (F.when(event_dt.isNull(), F.lit("no_time"))
            .when(plate.isNull(), F.lit("no_plate"))
            .when(liters.isNull() | (liters <= 0), F.lit("bad_liters")))


def mark_landed(events: DataFrame) -> DataFrame:
    """Landed rows with the plate cleaned, ``year_month`` re-derived from the
    event time and a ``reject_reason`` column."""
    return events.withColumns({
        "raw_plate": F.col("plate"),
        "plate": clean_plate("plate"),
        "year_month": year_month("event_dt"),
        "reject_reason": reject_reason(given_plate("plate"), F.col("event_dt"), F.col("liters")),
    })


def is_valid() -> Column:
    """Validity as a plain conjunction (over the cleaned plate), so the time and
    litres tests reach the Parquet reader as pushed filters."""
    return F.col("event_dt").isNotNull() & (F.col("liters") > 0) & F.col("plate").isNotNull()


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per key, the first by ``order``.

    Keys here are idempotency keys that repeat only a handful of times, so the
    hash shuffle on the key is even and each window group is tiny.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    # Hash-partition on the key first: the window then needs no further
    # exchange, and Spark's group limit runs after the shuffle in every
    # partition instead of sorting each scan task's rows for keys that are
    # almost all unique.
    return (df.repartition(*keys).withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").drop("_rn"))


def unseen_keys(batch: DataFrame, stored: DataFrame, key: str = "event_key") -> DataFrame:
    """Rows of ``batch`` whose key is not in ``stored`` (any month).

    The stored keys are first cut down to those of the batch, so what the batch is
    compared with is no larger than the batch itself.
    """
    known = stored.select(key).join(batch.select(key), key, "left_semi")
    return batch.join(known, key, "left_anti")


def ingest_ledger(events: DataFrame) -> DataFrame:
    """Valid landed rows, one per ``event_key``: the lowest id wins.

    Later corrections of a key are ignored and exact repeats collapse.  The
    plate is replaced by its clean form and ``year_month`` follows ``event_dt``.
    """
    cleaned = events.withColumns({"plate": clean_plate("plate"), "year_month": year_month("event_dt")})
    kept = first_per_key(cleaned.filter(is_valid()), "event_key", [F.col("id").asc()])
    return kept.select(*LEDGER_COLUMNS)


def ledger_schema(events: DataFrame) -> StructType:
    """The types of the ledger columns of landed rows."""
    return StructType([events.schema[c] for c in LEDGER_COLUMNS])


def quarantine(events: DataFrame) -> DataFrame:
    """Landed rows that fail validation, with their reason and raw plate."""
    return (mark_landed(events).filter(F.col("reject_reason").isNotNull())
            .select(*[c for c in LEDGER_COLUMNS if c != "plate"],
                    F.col("raw_plate").alias("plate"), "reject_reason"))


def ledger_rejects(events: DataFrame) -> DataFrame:
    """Rows failing validation counted per source and reason, repeats included."""
    bad = mark_landed(events).filter(F.col("reject_reason").isNotNull())
    return (bad.groupBy("source", F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("liters").alias("liters"))
            .select("source", "reason", "rows", F.col("liters").cast("decimal(22,3)")))


def ingest_audit(events: DataFrame) -> DataFrame:
    """Per landing day: landed, rejected, duplicate and inserted rows.

    The row inserted for a key is its lowest-id valid row; every other valid
    row of the key is a duplicate on its own landing day.  Computed with two
    partial aggregations (per key, then per day) - no per-row ordering.
    """
    marked = mark_landed(events).withColumn("day", F.to_date("created_at"))
    per_day = marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"))
    firsts = (marked.filter(F.col("reject_reason").isNull())
              .groupBy("event_key")
              .agg(F.min_by(F.struct("day", "liters"), "id").alias("first")))
    inserted = (firsts.groupBy(F.col("first.day").alias("day"))
                .agg(F.count(F.lit(1)).alias("inserted"),
                     F.sum("first.liters").alias("liters_inserted")))
    joined = per_day.join(inserted, "day", "left")
    return joined.select(
        "day", "landed", "rejected",
        (F.col("valid") - F.coalesce("inserted", F.lit(0))).alias("duplicate"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("liters_inserted", F.lit(0)).cast("decimal(22,3)").alias("liters_inserted"))


def scope_predicate(scope_group: str = DEFAULT_SCOPE_GROUP) -> Column:
    """All card rows, and pump rows of the passenger group only."""
    return (F.col("source") != "turpak") | (group_code("group_name") == F.lit(scope_group))


def scoped_events(ledger: DataFrame, scope_group: str = DEFAULT_SCOPE_GROUP) -> DataFrame:
    return ledger.filter(scope_predicate(scope_group))


def known_plates(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Distinct clean plates of all ledger history and of the limits table."""
    in_ledger = (ledger.select(F.col("plate")).filter(F.col("plate").isNotNull())
                 .distinct().withColumn("in_ledger", F.lit(True)))
    in_limits = (limits.select(clean_plate("plate").alias("plate"))
                 .filter(F.col("plate").isNotNull()).distinct()
                 .withColumn("in_limits", F.lit(True)))
    both = in_ledger.join(in_limits, "plate", "full_outer")
    return both.select("plate",
                       F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
                       F.coalesce("in_limits", F.lit(False)).alias("in_limits"))


def plate_spellings(events: DataFrame) -> DataFrame:
    """Every raw plate spelling with its clean plate and row count."""
    return (events.filter(F.col("plate").isNotNull())
            .groupBy(F.col("plate").alias("raw_plate"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_plate", clean_plate("raw_plate").alias("plate"), "rows"))


# -- SQL restatements (DuckDB, tables registered as views under their names) ----


INGEST_LEDGER_SQL = f"""
WITH {ledger_cte()}
SELECT id, event_key, source, event_dt, year_month, plate, liters, amount_try, group_name, station_name,
       fuel_type_raw, created_at
FROM ledger
"""

LEDGER_REJECTS_SQL = f"""
WITH marked AS (
  SELECT source, liters,
         CASE WHEN event_dt IS NULL THEN 'no_time'
              WHEN {clean_plate_sql('plate')} IS NULL THEN 'no_plate'
              WHEN liters IS NULL OR liters <= 0 THEN 'bad_liters' END AS reason
  FROM fuel_events
)
SELECT source, reason, count(*) AS rows, CAST(sum(liters) AS DECIMAL(22,3)) AS liters
FROM marked WHERE reason IS NOT NULL GROUP BY source, reason
"""

INGEST_AUDIT_SQL = f"""
WITH landed AS (
  SELECT *, CAST(created_at AS DATE) AS day,
         (event_dt IS NOT NULL AND {clean_plate_sql('plate')} IS NOT NULL AND liters > 0) AS ok
  FROM fuel_events
),
firsts AS (
  SELECT event_key, arg_min(day, id) AS day, arg_min(liters, id) AS liters
  FROM landed WHERE ok GROUP BY event_key
),
per_day AS (
  SELECT day, count(*) AS landed, count(*) FILTER (WHERE NOT ok) AS rejected,
         count(*) FILTER (WHERE ok) AS valid
  FROM landed GROUP BY day
),
ins AS (SELECT day, count(*) AS inserted, sum(liters) AS liters FROM firsts GROUP BY day)
SELECT p.day, p.landed, p.rejected, p.valid - coalesce(i.inserted, 0) AS duplicate,
       coalesce(i.inserted, 0) AS inserted,
       CAST(coalesce(i.liters, 0) AS DECIMAL(22,3)) AS liters_inserted
FROM per_day p LEFT JOIN ins i USING (day)
"""

SCOPED_EVENTS_SQL = f"""
WITH {ledger_cte()}
SELECT event_key, id, source, plate, event_dt, year_month, liters, group_name FROM ledger
WHERE source <> 'turpak' OR upper(replace(trim(coalesce(group_name, '')), ' ', '_')) = '#POOL_CARS'
"""

CLEAN_PLATES_SQL = f"""
SELECT plate AS raw_plate, {clean_plate_sql('plate')} AS plate, count(*) AS rows
FROM fuel_events WHERE plate IS NOT NULL GROUP BY 1
"""

KNOWN_PLATES_SQL = f"""
WITH {ledger_cte()},
a AS (SELECT DISTINCT plate FROM ledger),
b AS (SELECT DISTINCT {clean_plate_sql('plate')} AS plate FROM vehicle_limits
      WHERE {clean_plate_sql('plate')} IS NOT NULL)
SELECT coalesce(a.plate, b.plate) AS plate, a.plate IS NOT NULL AS in_ledger,
       b.plate IS NOT NULL AS in_limits
FROM a FULL OUTER JOIN b ON a.plate = b.plate
"""


# -- loading into a stored ledger ------------------------------------------------

def read_table_or_none(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """The table stored at ``path`` with the columns of ``like``, also while it holds no
    rows; None before the first load."""
    return spark.read.schema(like.schema).parquet(path) if path_exists(spark, path) else None


def read_ledger(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """The ledger stored at ``path`` with the column types of ``like``."""
    return read_table_or_none(spark, path, like.select(*LEDGER_COLUMNS))


def load_name(source: str, as_of: dt.datetime) -> str:
    return f"load={source}-{as_of:%Y%m%dT%H%M%S%f}"


def record_run(spark: SparkSession, runs_path: str, source: str, as_of: dt.datetime, loaded: int, detail: str) -> None:
    """Append one import run; one that loads nothing is a ``warning``."""
    spark.createDataFrame(
        [(source, as_of, as_of, "ok" if loaded else "warning", loaded, detail)],
        "source string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
        "rows_loaded int, detail string").write.mode("append").parquet(runs_path)


def load_events(landed: DataFrame, ledger_path: str, quarantine_path: str, runs_path: str,
                as_of: dt.datetime, source: str = "load") -> dict[str, int]:
    """Append one load, named by ``source`` and ``as_of``, to the stored ledger.

    Valid rows whose key the ledger has never seen (in any month) are appended,
    partitioned by ``year_month``.  Invalid rows go to the load's own part of the
    quarantine with their reason, and one import-run record is appended.  Repeating a
    load, also one that was interrupted, inserts only what is missing and replaces its
    part of the quarantine.
    """
    spark = landed.sparkSession
    marked = mark_landed(landed).checkpoint(eager=True)
    new_rows = first_per_key(marked.filter(F.col("reject_reason").isNull()), "event_key", [F.col("id").asc()]).select(*LEDGER_COLUMNS)
    stored = read_ledger(spark, ledger_path, marked)
    if stored is not None:
        new_rows = unseen_keys(new_rows.checkpoint(eager=True), stored)
    new_rows = new_rows.checkpoint(eager=True)
    new_rows.write.mode("append").partitionBy("year_month").parquet(ledger_path)
    rejected = marked.filter(F.col("reject_reason").isNotNull())
    (rejected.select(*[c for c in LEDGER_COLUMNS if c != "plate"], F.col("raw_plate").alias("plate"), "reject_reason")
     .write.mode("overwrite").parquet(f"{quarantine_path}/{load_name(source, as_of)}"))
    landed_rows, rejects = marked.agg(F.count("*"), F.count("reject_reason")).first()
    counts = {"landed": landed_rows, "rejected": rejects, "inserted": new_rows.count()}
    counts["duplicate"] = counts["landed"] - counts["rejected"] - counts["inserted"]
    record_run(spark, runs_path, source, as_of, counts["inserted"],
               f"landed={counts['landed']} rejected={counts['rejected']} duplicate={counts['duplicate']}")
    return counts
