"""Loads into stored tables: repeats add nothing, corrected rows leave nothing behind.

All responses, sales and alerts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from fillwise.operators import alerts as A
from fillwise.plans import jobs
from fillwise.tables import read_table

T = dt.datetime(2024, 5, 1, 8)


def test_a_second_run_sends_no_alert(spark, tmp_path):
    rows = [("2024-05", p, "combined", t, Decimal(95), Decimal(5), "CRITICAL") for p in ("A", "B") for t in (80, 90)]
    candidates = spark.createDataFrame(rows, "year_month string, plate string, limit_bucket string, threshold_pct int, "
                                             "usage_pct decimal(12,2), remaining_liters decimal(22,2), status string")
    log = candidates.where("plate = 'A' and threshold_pct = 80").select(*A.ALERT_KEY)
    delivered = candidates.where("threshold_pct = 90").select(*A.ALERT_KEY)
    sent = [{(r.plate, r.threshold_pct) for r in A.send_alerts(candidates, log, f"{tmp_path}/log", T, d).collect()} for d in (delivered, None, None)]
    assert sent == [{("A", 90), ("B", 90)}, {("B", 80)}, set()]


def _only(folder, name):
    found, = folder.glob(f"{name}-*")
    return found


def test_table_jobs_store_what_they_return(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "scratch_path", lambda _, name: f"{tmp_path}/{name}-1")
    limits, comments = jobs.upsert_limits(spark, odd_dir), jobs.upsert_comments(spark, odd_dir)
    assert spark.read.parquet(str(_only(tmp_path, "limits") / "limits")).count() == limits.count() > 0
    patches = spark.read.parquet(str(_only(tmp_path, "limits") / "patches")).first()[0]
    assert 0 < patches <= read_table(spark, odd_dir, "limit_changes").count()
    assert spark.read.parquet(str(_only(tmp_path, "comments") / "comments")).count() == comments.count()
    assert "reject_reason" in spark.read.parquet(str(_only(tmp_path, "comments") / "rejects")).columns

    changed = {r.year_month for r in jobs.zero_source_amounts(spark, odd_dir).collect() if r.changed}
    pump = spark.read.schema("source string, amount_try decimal(14,2), year_month string").parquet(str(_only(tmp_path, "pump_money")))
    assert {r.year_month for r in pump.select("year_month").distinct().collect()} == changed
    assert pump.where("source = 'turpak' and amount_try <> 0").count() == 0

    repaired = {r.table_name: r for r in jobs.repair_plates(spark, odd_dir).collect()}
    assert spark.read.parquet(str(_only(tmp_path, "plates_repaired") / "fuel_events")).count() == repaired["fuel_events"].rows
    month = read_table(spark, odd_dir, "alert_log").where("year_month is not null").first().year_month
    left = jobs.reset_month_alerts(spark, odd_dir, month)
    assert not list((_only(tmp_path, "alerts_reset") / "alert_log").glob(f"year_month={month}"))
    assert left.where(left.year_month == month).count() == 0 < left.count()
