"""Threshold alerts: candidates, the send-once log and the open-alert table.

Every step is a narrow transformation of the monthly summary (one row per
vehicle-month) plus joins against the alert tables, which hold one row per
alert and so stay far smaller than the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.plates import clean_plate
from .changes import path_exists

DEFAULT_THRESHOLDS = (80, 90, 100)
ALERT_KEY = ["year_month", "plate", "limit_bucket", "threshold_pct"]
STATE_KEY = ["year_month", "plate", "limit_bucket"]
BUCKET_LABELS = {"combined": "Combined", "turpak": "Turpak", "cards": "Cards"}


def _bucket(name: str, usage: str, remaining: str, consumed: str, limit: str) -> Column:
    return F.struct(F.lit(name).alias("limit_bucket"),
                    F.col(usage).alias("usage_pct"),
                    F.col(remaining).cast("decimal(22,2)").alias("remaining_liters"),
                    F.col(consumed).cast("decimal(22,3)").alias("consumed_liters"),
                    F.col(limit).cast("decimal(12,2)").alias("limit_liters"))


def alert_candidates(summary: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per vehicle, month, active bucket and threshold reached.

    ``separate`` vehicles alert on the turpak and cards buckets, others on the
    combined one; unlimited vehicles never alert.  The row carries the
    vehicle's status, not the bucket's.  Pure row-wise expansion: no shuffle.
    """
    combined = _bucket("combined", "combined_usage_pct", "combined_remaining_liters",
                       "total_liters", "combined_limit_liters")
    turpak = _bucket("turpak", "turpak_usage_pct", "turpak_remaining_liters",
                     "turpak_liters", "turpak_limit_liters")
    cards = _bucket("cards", "cards_usage_pct", "cards_remaining_liters",
                    "cards_liters", "cards_limit_liters")
    buckets = F.when(F.col("limit_mode") == "separate", F.array(turpak, cards)).otherwise(F.array(combined))
    limited = summary.filter(~F.col("unlimited"))
    expanded = (limited
                .select("year_month", "plate", "status", "last_event_dt", "total_amount_try",
                        "limit_mode", "unlimited", "sources", F.explode(buckets).alias("b"))
                .select("year_month", "plate", "status", "last_event_dt", "total_amount_try",
                        "limit_mode", "unlimited", "sources", "b.*")
                .withColumn("threshold_pct",
                            F.explode(F.array(*[F.lit(int(t)) for t in thresholds]))))
    return (expanded.filter(F.col("usage_pct") >= F.col("threshold_pct"))
            .select("year_month", "plate", "limit_bucket", F.col("threshold_pct").cast("int"),
                    "usage_pct", "remaining_liters", "status", "consumed_liters",
                    "limit_liters", "last_event_dt", "total_amount_try", "limit_mode", "unlimited",
                    "sources"))


def logged_keys(alert_log: DataFrame) -> DataFrame:
    """Alert-log keys with the stored plate cleaned."""
    return (alert_log.select("year_month", clean_plate("plate").alias("plate"),
                             "limit_bucket", F.col("threshold_pct").cast("int"))
            .filter(F.col("plate").isNotNull()))


def unsent_alerts(candidates: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Candidates whose month, plate, bucket and threshold were never logged.

    The log grows for ever and its files are far smaller than its keys in memory, so the
    keys are merged rather than sent to every task.
    """
    return candidates.join(logged_keys(alert_log).hint("merge"), ALERT_KEY, "left_anti")


def render_message(unsent: DataFrame) -> Column:
    return F.format_string(
        "Fuel limit alert: %s, %s, %s bucket reached %d%% (usage %s%%, remaining %s L, status %s)",
        F.col("plate"), F.col("year_month"), F.col("limit_bucket"), F.col("threshold_pct"),
        F.col("usage_pct").cast("string"), F.col("remaining_liters").cast("string"), F.col("status"))


def alert_outbox(unsent: DataFrame, as_of: dt.datetime, delivered: DataFrame | None = None) -> DataFrame:
    """Rows to append to the alert log: every unsent alert with its message.

    With ``delivered`` (the keys a notifier confirmed) only those are logged,
    so a failed delivery stays unsent and is retried on the next run; without
    it delivery is off and every row is logged at once.
    """
    out = unsent.select(
        "year_month", "plate", "limit_bucket", "threshold_pct", "usage_pct",
        "remaining_liters", "status",
        F.lit(as_of).cast("timestamp_ntz").alias("sent_at"),
        render_message(unsent).alias("message"))
    if delivered is not None:
        out = out.join(delivered.select(*ALERT_KEY).distinct(), ALERT_KEY, "left_semi")
    return out


def append_to_alert_log(outbox: DataFrame, log_path: str, mode: str = "append") -> None:
    """Append logged alerts to the alert log table (partitioned by month)."""
    (outbox.select("year_month", "plate", "limit_bucket", "threshold_pct",
                   F.col("usage_pct").cast("double"), F.col("remaining_liters").cast("double"),
                   "status", "sent_at")
     .write.mode(mode).partitionBy("year_month").parquet(log_path))


def send_alerts(candidates: DataFrame, alert_log: DataFrame, log_path: str, as_of: dt.datetime,
                delivered: DataFrame | None = None) -> DataFrame:
    """Append a message for every unsent alert to the log kept at ``log_path``, which adds to
    ``alert_log``, and return the messages of this run.

    Alerts that are in either log are left out, so a second run sends nothing.
    """
    spark = candidates.sparkSession
    known = alert_log.select(*ALERT_KEY)
    if path_exists(spark, log_path):
        known = known.unionByName(spark.read.schema(known.schema).parquet(log_path))
    outbox = alert_outbox(unsent_alerts(candidates, known), as_of, delivered).checkpoint(eager=True)
    append_to_alert_log(outbox, log_path)
    return outbox


STATE_COLUMNS = ["year_month", "plate", "limit_bucket", "first_threshold_pct", "max_threshold_pct",
                 "usage_pct", "remaining_liters", "limit_liters", "consumed_liters", "total_amount_try",
                 "status", "mode", "unlimited", "sources", "last_event_dt", "first_triggered_at",
                 "last_seen_at"]


def _state_or_null(df: DataFrame, name: str, type_: str) -> Column:
    return (F.col(name) if name in df.columns else F.lit(None)).cast(type_).alias(name)


def refresh_alert_state(candidates: DataFrame, alert_state: DataFrame, ledger_months: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """Merge the months' alerting buckets into the open-alert table.

    New keys insert; a stored key keeps its first threshold and first trigger
    time, raises its maximum threshold only upward and refreshes its measures;
    stored keys of a month with ledger rows that no longer alert are removed;
    months without ledger rows keep their stored rows.
    """
    stamp = F.lit(as_of).cast("timestamp_ntz")
    current = candidates.groupBy(*STATE_KEY).agg(
        F.max("threshold_pct").alias("cur_max"), F.min("threshold_pct").alias("cur_min"),
        F.first("usage_pct").alias("usage_pct"),
        F.first("remaining_liters").alias("remaining_liters"),
        F.first("limit_liters").alias("limit_liters"),
        F.first("consumed_liters").alias("consumed_liters"),
        F.first("status").alias("status"), F.first("last_event_dt").alias("last_event_dt"),
        F.first("total_amount_try").alias("total_amount_try"), F.first("limit_mode").alias("mode"),
        F.first("unlimited").alias("unlimited"), F.first("sources").alias("sources"))
    stored = alert_state.withColumn("plate", clean_plate("plate"))
    stored = (stored.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*STATE_KEY).orderBy(F.col("last_seen_at").desc_nulls_last())))
        .filter("_rn = 1").drop("_rn"))
    months = ledger_months.select("year_month").distinct()
    kept = stored.join(months, "year_month", "left_anti")
    prev = stored.join(months, "year_month", "left_semi").select(
        *STATE_KEY, F.col("first_threshold_pct").alias("p_first"),
        F.col("max_threshold_pct").alias("p_max"),
        F.col("first_triggered_at").alias("p_first_at"))
    merged = current.join(prev, STATE_KEY, "left").select(
        *STATE_KEY,
        F.coalesce("p_first", "cur_min").cast("int").alias("first_threshold_pct"),
        F.greatest(F.coalesce("p_max", "cur_max"), "cur_max").cast("int").alias("max_threshold_pct"),
        F.col("usage_pct").cast("decimal(12,2)"), F.col("remaining_liters").cast("decimal(22,2)"),
        F.col("limit_liters").cast("decimal(12,2)"), F.col("consumed_liters").cast("decimal(22,3)"),
        F.col("total_amount_try").cast("decimal(24,2)"), "status", "mode", "unlimited", "sources",
        "last_event_dt",
        F.coalesce("p_first_at", stamp).alias("first_triggered_at"),
        stamp.alias("last_seen_at"))
    untouched = kept.select(
        *STATE_KEY, F.col("first_threshold_pct").cast("int"), F.col("max_threshold_pct").cast("int"),
        F.col("usage_pct").cast("decimal(12,2)"), F.col("remaining_liters").cast("decimal(22,2)"),
        F.col("limit_liters").cast("decimal(12,2)"), F.col("consumed_liters").cast("decimal(22,3)"),
        _state_or_null(kept, "total_amount_try", "decimal(24,2)"), "status",
        _state_or_null(kept, "mode", "string"), _state_or_null(kept, "unlimited", "boolean"),
        _state_or_null(kept, "sources", "string"), "last_event_dt", "first_triggered_at", "last_seen_at")
    return merged.unionByName(untouched)


def write_alert_state(state: DataFrame, months: DataFrame, path: str) -> None:
    """Replace ``months`` in the state table at ``path`` by their rows in ``state``.

    Overwriting cannot empty a partition, so a month whose alerts have all closed gets
    one row without a plate; ``read_alert_state`` leaves such rows out.
    """
    closed = months.select("year_month").distinct().join(state.select("year_month"), "year_month", "left_anti")
    (state.unionByName(closed, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(path))


def read_alert_state(spark: SparkSession, path: str) -> DataFrame:
    """The open alerts stored at ``path``."""
    return spark.read.parquet(path).where(F.col("plate").isNotNull())


def active_alerts(state: DataFrame, drivers: DataFrame | None = None, n: int = 50) -> DataFrame:
    """Open alerts ranked per month for display (first ``n``) with bucket label
    and driver.  ``row_number() <= n`` is cut per partition before the shuffle."""
    w = Window.partitionBy("year_month").orderBy(
        F.col("max_threshold_pct").desc(), F.col("usage_pct").desc(),
        F.col("consumed_liters").desc(), F.col("plate").asc(), F.col("limit_bucket").asc())
    ranked = state.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    labels = F.create_map(*[x for k, v in BUCKET_LABELS.items() for x in (F.lit(k), F.lit(v))])
    ranked = ranked.withColumn("bucket_label", F.try_element_at(labels, F.col("limit_bucket")))
    if drivers is not None:
        ranked = ranked.join(drivers, ["year_month", "plate", "limit_bucket"], "left")
    else:
        ranked = ranked.withColumn("user_name", F.lit(None).cast("string"))
    return ranked.select("year_month", F.col("rank").cast("int"), "plate", "limit_bucket",
                         "bucket_label", "max_threshold_pct",
                         F.col("usage_pct").cast("decimal(12,2)"), "user_name")


def reset_month(alert_log: DataFrame, alert_state: DataFrame, ym: str) -> DataFrame:
    """Both alert tables without month ``ym``, tagged by table."""
    log = alert_log.filter(~F.col("year_month").eqNullSafe(ym)).select(
        F.lit("alert_log").alias("table"), "year_month", "plate", "limit_bucket",
        F.col("threshold_pct").cast("int"))
    state = alert_state.filter(~F.col("year_month").eqNullSafe(ym)).select(
        F.lit("alert_state").alias("table"), "year_month", "plate", "limit_bucket",
        F.lit(None).cast("int").alias("threshold_pct"))
    return log.unionByName(state)


def write_without_month(table: DataFrame, ym: str, out_path: str) -> None:
    """Write ``table`` minus month ``ym`` as a new table at ``out_path``: the
    month leaves no partition behind because the new table never had one."""
    table.filter(~F.col("year_month").eqNullSafe(ym)).write.mode("errorifexists").partitionBy("year_month").parquet(out_path)


# -- SQL restatements (DuckDB, tables registered as views under their names) ----

def _candidates_sql() -> str:
    from .sqltext import clean_plate_sql, ledger_cte, summary_cte
    return f"""
WITH {ledger_cte()}, {summary_cte()},
buckets AS (
  SELECT year_month, plate, status, last_event_dt, 'combined' AS limit_bucket, combined_usage_pct AS usage_pct,
         combined_remaining_liters AS remaining_liters, total_liters AS consumed_liters,
         combined_limit_liters AS limit_liters
  FROM summary WHERE NOT unlimited AND limit_mode <> 'separate'
  UNION ALL
  SELECT year_month, plate, status, last_event_dt, 'turpak', turpak_usage_pct, turpak_remaining_liters,
         turpak_liters, turpak_limit_liters
  FROM summary WHERE NOT unlimited AND limit_mode = 'separate'
  UNION ALL
  SELECT year_month, plate, status, last_event_dt, 'cards', cards_usage_pct, cards_remaining_liters,
         cards_liters, cards_limit_liters
  FROM summary WHERE NOT unlimited AND limit_mode = 'separate'
),
candidates AS (
  SELECT b.year_month, b.plate, b.limit_bucket, CAST(t.t AS INTEGER) AS threshold_pct, b.usage_pct,
         b.remaining_liters, b.status, b.consumed_liters, b.limit_liters, b.last_event_dt
  FROM buckets b JOIN (VALUES (80), (90), (100)) t(t) ON b.usage_pct >= t.t
),
logged AS (
  SELECT DISTINCT year_month, {clean_plate_sql('plate')} AS plate, limit_bucket, threshold_pct FROM alert_log
)"""


ALERT_CANDIDATES_CTES = _candidates_sql()
ALERT_CANDIDATES_SQL = ALERT_CANDIDATES_CTES + "\nSELECT * FROM candidates"

UNSENT_ALERTS_SQL = _candidates_sql() + """
SELECT c.year_month, c.plate, c.limit_bucket, c.threshold_pct, c.usage_pct, c.status
FROM candidates c ANTI JOIN logged l
  ON c.year_month = l.year_month AND c.plate = l.plate AND c.limit_bucket = l.limit_bucket
 AND c.threshold_pct = l.threshold_pct
"""


def _reset_sql() -> str:
    from .sqltext import ledger_cte
    return f"""
WITH {ledger_cte()},
m AS (SELECT max(year_month) AS ym FROM ledger)
SELECT 'alert_log' AS "table", year_month, plate, limit_bucket, threshold_pct
FROM alert_log WHERE year_month IS DISTINCT FROM (SELECT ym FROM m)
UNION ALL
SELECT 'alert_state', year_month, plate, limit_bucket, CAST(NULL AS INTEGER)
FROM alert_state WHERE year_month IS DISTINCT FROM (SELECT ym FROM m)
"""


RESET_MONTH_ALERTS_SQL = _reset_sql()


def _state_sql() -> str:
    from .sqltext import clean_plate_sql
    return _candidates_sql() + f""",
clock AS (SELECT max(created_at) AS as_of FROM fuel_events),
cur AS (
  SELECT year_month, plate, limit_bucket, max(threshold_pct) AS cur_max, min(threshold_pct) AS cur_min,
         any_value(usage_pct) AS usage_pct, any_value(status) AS status,
         any_value(consumed_liters) AS consumed_liters, any_value(last_event_dt) AS last_event_dt
  FROM candidates GROUP BY year_month, plate, limit_bucket
),
months AS (SELECT DISTINCT year_month FROM ledger),
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {clean_plate_sql('plate')} AS cplate,
           row_number() OVER (PARTITION BY year_month, {clean_plate_sql('plate')}, limit_bucket
                              ORDER BY last_seen_at DESC NULLS LAST) AS rn
    FROM alert_state) WHERE rn = 1
)
SELECT c.year_month, c.plate, c.limit_bucket,
       CAST(coalesce(p.first_threshold_pct, c.cur_min) AS INTEGER) AS first_threshold_pct,
       CAST(greatest(coalesce(p.max_threshold_pct, c.cur_max), c.cur_max) AS INTEGER) AS max_threshold_pct,
       c.usage_pct, c.status, coalesce(p.first_triggered_at, (SELECT as_of FROM clock)) AS first_triggered_at,
       (SELECT as_of FROM clock) AS last_seen_at, c.consumed_liters, c.last_event_dt
FROM cur c
LEFT JOIN (SELECT * FROM stored WHERE year_month IN (SELECT year_month FROM months)) p
  ON c.year_month = p.year_month AND c.plate = p.cplate AND c.limit_bucket = p.limit_bucket
UNION ALL
SELECT year_month, cplate, limit_bucket, first_threshold_pct, max_threshold_pct,
       CAST(usage_pct AS DECIMAL(12,2)), status, first_triggered_at, last_seen_at,
       CAST(consumed_liters AS DECIMAL(22,3)), last_event_dt
FROM stored WHERE year_month NOT IN (SELECT year_month FROM months)
"""


REFRESH_ALERT_STATE_SQL = f"""
SELECT year_month, plate, limit_bucket, first_threshold_pct, max_threshold_pct, usage_pct, status,
       first_triggered_at, last_seen_at
FROM ({_state_sql()})
"""


def _active_sql() -> str:
    from .roster import _roster_sql
    state = _state_sql().strip()
    ctes, final = state[len("WITH "):].split("\nSELECT c.year_month", 1)
    labels = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in BUCKET_LABELS.items())
    return f"""
WITH {ctes.rstrip().rstrip(',')}, {_roster_sql()},
state AS (SELECT c.year_month{final}),
picks AS (
  SELECT s.year_month, s.plate, s.limit_bucket, r.user_name,
         row_number() OVER (
           PARTITION BY s.year_month, s.plate, s.limit_bucket
           ORDER BY CASE WHEN s.last_event_dt IS NULL THEN 0 ELSE abs(date_diff('day', CAST(s.last_event_dt AS DATE),
                    coalesce(r.roster_date, DATE '0001-01-01'))) END,
                    CASE WHEN s.last_event_dt IS NOT NULL
                          AND coalesce(r.roster_date, DATE '0001-01-01') > CAST(s.last_event_dt AS DATE)
                         THEN 1 ELSE 0 END,
                    coalesce(r.roster_date, DATE '0001-01-01') DESC, r.driver_file_name DESC,
                    r.driver_sheet_name DESC, r.row_no) AS rn
  FROM state s LEFT JOIN roster r ON s.plate = r.plate
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY max_threshold_pct DESC, usage_pct DESC,
                                    consumed_liters DESC, plate, limit_bucket) AS INTEGER) AS rank
  FROM state
)
SELECT k.year_month, k.rank, k.plate, k.limit_bucket, CASE k.limit_bucket {labels} END AS bucket_label,
       k.max_threshold_pct, CAST(k.usage_pct AS DECIMAL(12,2)) AS usage_pct, p.user_name
FROM ranked k LEFT JOIN picks p
  ON k.year_month = p.year_month AND k.plate = p.plate AND k.limit_bucket = p.limit_bucket AND p.rn = 1
WHERE k.rank <= 50
"""


ACTIVE_ALERTS_SQL = _active_sql()


def _outbox_sql() -> str:
    return _candidates_sql() + """
SELECT c.year_month, c.plate, c.limit_bucket, c.threshold_pct, c.usage_pct, c.remaining_liters, c.status,
       (SELECT max(created_at) FROM fuel_events) AS sent_at,
       printf('Fuel limit alert: %s, %s, %s bucket reached %d%% (usage %s%%, remaining %s L, status %s)',
              c.plate, c.year_month, c.limit_bucket, c.threshold_pct, CAST(c.usage_pct AS VARCHAR),
              CAST(c.remaining_liters AS VARCHAR), c.status) AS message
FROM candidates c ANTI JOIN logged l
  ON c.year_month = l.year_month AND c.plate = l.plate AND c.limit_bucket = l.limit_bucket
 AND c.threshold_pct = l.threshold_pct
"""


ALERT_OUTBOX_SQL = _outbox_sql()
