"""Composite jobs: the scheduled sync, the month dashboard, the month report
and a spreadsheet upload.

Each is a chain of library operators over DataFrames.  Outputs go to folders
the caller names; nothing is deleted, and tables that change are written as
new tables or by replacing only the months they touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as A
from ..operators import dedupe as D
from ..operators import ledger as L
from ..operators import maintenance as M
from ..operators import roster as R
from ..operators import usage as U
from ..operators import views as V
from ..operators.conform import normalize_shell_upload
from .feeds import load_feeds

REPORT_DETAIL_ROWS = 5000
REPORT_ALERT_COLUMNS = ["year_month", "plate", "limit_bucket", "first_threshold_pct", "max_threshold_pct",
                        "usage_pct", "remaining_liters", "status", "limit_liters", "consumed_liters",
                        "total_amount_try", "mode", "sources", "last_event_dt", "first_triggered_at",
                        "last_seen_at"]


def append_new_events(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming valid rows whose key the ledger has not seen; the first per key
    (lowest id) inside the batch.  Keys are checked across all months."""
    first = L.first_per_key(incoming, "event_key", [F.col("id").asc_nulls_last()])
    return L.unseen_keys(first, ledger)


def _ledger_rows(feeds: list[DataFrame], as_of: dt.datetime, id_base: int) -> DataFrame:
    """The rows of all feeds shaped as ledger rows, numbered together in arrival order."""
    kept = [c for c in L.LEDGER_COLUMNS if c not in ("id", "created_at")]
    shaped = [df.select(*[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in kept]) for df in feeds]
    return reduce(DataFrame.unionByName, shaped).withColumns({
        "id": F.lit(id_base) + F.monotonically_increasing_id(),
        "created_at": F.lit(as_of).cast("timestamp_ntz"),
    })


def report_datasets(summary: DataFrame, scoped: DataFrame, state: DataFrame, ym: str,
                    detail_rows: int = REPORT_DETAIL_ROWS) -> dict[str, DataFrame]:
    """A month's report: its summary, its newest ``detail_rows`` fills and the
    16-column alert sheet ordered by usage then plate."""
    month_summary = summary.filter(F.col("year_month") == ym).orderBy(
        F.col("display_usage_pct").desc(), F.col("total_liters").desc(), F.col("plate"))
    details = V.recent_events(scoped.filter(F.col("year_month") == ym), detail_rows)
    alerts = state.filter(F.col("year_month") == ym).select(*REPORT_ALERT_COLUMNS).orderBy(
        F.col("usage_pct").desc(), F.col("plate").asc())
    return {"summary": month_summary, "details": details, "alerts": alerts}


def write_report(report: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> None:
    """Each sheet as its own dataset partitioned by month (Parquet or CSV)."""
    for name, df in report.items():
        writer = df.write.mode("errorifexists").partitionBy("year_month")
        if fmt == "csv":
            writer.option("header", True).csv(f"{out_dir}/{name}")
        else:
            writer.parquet(f"{out_dir}/{name}")


def within_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The fills of ``rows`` in the time that a sync re-reads for their source.

    The chunks of a source follow each other, so its first start and last end bound them;
    this leaves one row for each source to join.
    """
    spans = ranges.groupBy("source").agg(F.min("chunk_start").alias("__from"), F.max("chunk_end").alias("__to"))
    return (rows.join(F.broadcast(spans), "source").where((F.col("event_dt") >= F.col("__from")) & (F.col("event_dt") <= F.col("__to")))
            .select(*rows.columns))


def sync_run(spark: SparkSession, tables: dict[str, DataFrame], feeds: dict[str, list[Callable[[], DataFrame]]],
             out_dir: str, as_of: dt.datetime, ym: str | None = None) -> DataFrame:
    """One scheduled sync over landed data; returns one row per step with its count.

    Steps: zero pump money on the ledger, choose re-read ranges, load the fills of
    all ``feeds`` in these ranges as new ledger keys, summarise the month,
    log unsent alerts and refresh the open-alert table, write the report.
    A feed that cannot be read is recorded as such and does not stop the sync.
    """
    ledger = L.ingest_ledger(tables["fuel_events"])
    ledger, zero_counts = M.zero_source_amounts(ledger)
    ranges = M.refresh_ranges(ledger, as_of)
    max_id = tables["fuel_events"].agg(F.max("id")).first()[0] or 0
    ranges = ranges.checkpoint(eager=True)
    due = {source: [lambda read=read: within_ranges(read(), ranges) for read in ways] for source, ways in feeds.items()}
    loaded, runs = load_feeds(spark, due, f"{out_dir}/feeds", as_of)
    runs.write.parquet(f"{out_dir}/runs")
    incoming = _ledger_rows([ledger.limit(0) if loaded is None else loaded], as_of, max_id + 1).checkpoint(eager=True)
    new_rows = append_new_events(ledger, incoming).checkpoint(eager=True)
    ledger = ledger.unionByName(new_rows.select(*L.LEDGER_COLUMNS)).checkpoint(eager=True)
    ledger.write.mode("errorifexists").partitionBy("year_month").parquet(f"{out_dir}/ledger")
    ledger = spark.read.parquet(f"{out_dir}/ledger")
    month = ym or ledger.agg(F.max("year_month")).first()[0]
    scoped = L.scoped_events(ledger)
    summary = U.grade_summary(U.monthly_vehicle_totals(scoped.filter(F.col("year_month") == month)),
                              tables["vehicle_limits"]).checkpoint(eager=True)
    candidates = A.alert_candidates(summary)
    outbox = A.alert_outbox(A.unsent_alerts(candidates, tables["alert_log"]), as_of).checkpoint(eager=True)
    A.append_to_alert_log(outbox, f"{out_dir}/alert_log_appended")
    months = spark.createDataFrame([(month,)], "year_month string")
    state = A.refresh_alert_state(candidates, tables["alert_state"].filter(F.col("year_month") == month),
                                  months, as_of).checkpoint(eager=True)
    state.write.mode("errorifexists").partitionBy("year_month").parquet(f"{out_dir}/alert_state")
    write_report(report_datasets(summary, scoped, state, month), f"{out_dir}/report")
    steps = [("zero_pump_money", zero_counts.agg(F.sum("changed")).first()[0] or 0),
             ("refresh_chunks", ranges.count()), ("failed_feeds", runs.where("status = 'error'").count()), ("loaded_rows", new_rows.count()),
             ("summary_rows", summary.count()), ("alerts_sent", outbox.count()),
             ("open_alerts", state.count())]
    return spark.createDataFrame([(month, s, int(n)) for s, n in steps],
                                 "year_month string, step string, count long")


def dashboard_month(ledger: DataFrame, limits: DataFrame, alert_state: DataFrame, roster: DataFrame,
                    runs: DataFrame, ym: str, as_of: dt.datetime) -> dict[str, DataFrame]:
    """One month's leadership dashboard: the ledger after the fingerprint
    purge, summary rows with drivers, refreshed open alerts, source health,
    KPIs and top consumers.  The summary is computed and stored once for all parts."""
    shell_kept, _ = D.dedupe_fingerprint(ledger, ym)
    purged = (ledger.filter((F.col("source") != "shell_excel") | (F.col("year_month") != ym))
              .unionByName(shell_kept))
    scoped = L.scoped_events(purged.filter(F.col("year_month") == ym))
    summary = U.grade_summary(U.monthly_vehicle_totals(scoped), limits).checkpoint(eager=True)
    drivers = R.driver_attribution(summary, roster)
    vehicles = summary.join(drivers, ["year_month", "plate"], "left")
    candidates = A.alert_candidates(summary)
    months = summary.select("year_month").distinct()
    state = A.refresh_alert_state(candidates, alert_state.filter(F.col("year_month") == ym), months, as_of)
    return {"vehicles": vehicles, "alerts": A.active_alerts(state), "health": M.source_health(runs),
            "kpis": U.fleet_kpis(summary), "top": U.top_consumers(summary)}


def upload_shell_file(spark: SparkSession, upload: DataFrame, ledger: DataFrame, file_name: str,
                      as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A Shell spreadsheet upload: conform, insert unseen keys, purge
    fingerprint repeats of the touched months, count, record the run.

    Returns (rows to append to the ledger, counters, run record).  An upload
    that adds nothing is recorded as ``warning``.
    """
    conformed = normalize_shell_upload(upload)
    max_id = ledger.agg(F.max("id")).first()[0] or 0
    with_ids = conformed.withColumns({"id": F.lit(max_id + 1) + F.monotonically_increasing_id(),
                                      "created_at": F.lit(as_of).cast("timestamp_ntz")}).checkpoint(eager=True)
    valid = with_ids.filter(F.col("reject_reason").isNull()).select(*L.LEDGER_COLUMNS)
    new_rows = append_new_events(ledger, valid).checkpoint(eager=True)
    months = new_rows.select("year_month").distinct()
    touched = ledger.join(months, "year_month", "left_semi").unionByName(new_rows)
    # Kept keys and the number of removed rows come from one pass over the touched months.
    ranked = D.number_repeats(touched).select("event_key", "_rn").checkpoint(eager=True)
    inserted = new_rows.join(ranked.where("_rn = 1"), "event_key", "left_semi").checkpoint(eager=True)
    n_new = new_rows.count()
    n_inserted = inserted.count()
    n_removed = ranked.where("_rn > 1").count()
    counters = with_ids.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid")).select(
        F.lit(file_name).alias("file_name"), "read", "rejected",
        (F.col("valid") - F.lit(n_new)).alias("duplicate"),
        F.lit(n_inserted).cast("long").alias("inserted"),
        F.lit(n_new - n_inserted).cast("long").alias("purged"),
        F.lit(n_removed).cast("long").alias("purged_in_months"))
    run = spark.createDataFrame(
        [("shell_upload", as_of, as_of, "ok" if n_inserted else "warning", int(n_inserted), file_name)],
        "source string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
        "rows_loaded int, detail string")
    return inserted.select(*L.LEDGER_COLUMNS), counters, run
