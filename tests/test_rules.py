"""Business rules on small hand-made tables (plates, ids and amounts are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fillwise.operators import alerts as A
from fillwise.operators import dedupe as D
from fillwise.operators import ledger as L
from fillwise.operators import limit_table as LT
from fillwise.operators import roster as R
from fillwise.operators import usage as U

EVENT_SCHEMA = ("id long, source string, event_key string, event_dt timestamp_ntz, plate string, "
                "liters decimal(12,3), amount_try decimal(14,2), station_name string, fuel_type_raw string, "
                "group_name string, created_at timestamp_ntz")
LIMIT_SCHEMA = ("plate string, monthly_limit_liters decimal(12,2), limit_mode string, unlimited boolean, "
                "combined_limit_liters decimal(12,2), turpak_limit_liters decimal(12,2), "
                "cards_limit_liters decimal(12,2), group_name string, note string, updated_at timestamp_ntz")
T0 = dt.datetime(2024, 3, 10, 12, 0)


def events(spark, rows):
    full = []
    for r in rows:
        d = {"source": "shell_excel", "event_dt": T0, "amount_try": Decimal("0"), "station_name": "S1",
             "fuel_type_raw": "Motorin", "group_name": None, "created_at": T0}
        d.update(r)
        full.append((d["id"], d["source"], d["event_key"], d["event_dt"], d["plate"], Decimal(str(d["liters"])),
                     d["amount_try"], d["station_name"], d["fuel_type_raw"], d["group_name"], d["created_at"]))
    df = spark.createDataFrame(full, EVENT_SCHEMA)
    for c in L.LEDGER_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def limits(spark, rows):
    return spark.createDataFrame(rows, LIMIT_SCHEMA)


def summary_for(spark, evs, lims):
    ledger = L.ingest_ledger(evs)
    return U.grade_summary(U.monthly_vehicle_totals(L.scoped_events(ledger)), lims)


def test_first_write_wins_and_rejects(spark):
    evs = events(spark, [
        {"id": 1, "event_key": "k1", "plate": "07 zz-1", "liters": 40},
        {"id": 2, "event_key": "k1", "plate": "07ZZ1", "liters": 41},
        {"id": 2, "event_key": "k1", "plate": "07ZZ1", "liters": 41},
        {"id": 3, "event_key": "k2", "plate": " ", "liters": 10},
        {"id": 4, "event_key": "k3", "plate": "07ZZ1", "liters": -5},
        {"id": 5, "event_key": "k4", "plate": "07ZZ1", "liters": 5, "event_dt": None},
    ])
    ledger = L.ingest_ledger(evs).collect()
    assert [(r.event_key, r.liters, r.plate) for r in ledger] == [("k1", Decimal("40.000"), "07ZZ1")]
    reasons = {r.reason: r.rows for r in L.ledger_rejects(evs).collect()}
    assert reasons == {"no_plate": 1, "bad_liters": 1, "no_time": 1}


def test_grading_and_worst_bucket(spark):
    evs = events(spark, [
        {"id": 1, "event_key": "a", "plate": "01ZZ1", "liters": "239.99"},
        {"id": 2, "event_key": "b", "plate": "02ZZ2", "liters": "239.97"},
        {"id": 3, "event_key": "c", "plate": "03ZZ3", "liters": "81", "source": "turpak",
         "group_name": "#POOL_CARS"},
        {"id": 4, "event_key": "d", "plate": "03ZZ3", "liters": "89"},
        {"id": 5, "event_key": "e", "plate": "04ZZ4", "liters": "50"},
        {"id": 6, "event_key": "f", "plate": "05ZZ5", "liters": "500"},
    ])
    lims = limits(spark, [
        ("03ZZ3", None, "separate", False, None, Decimal("100"), Decimal("100"), None, None, T0),
        ("04ZZ4", None, "combined", False, Decimal("0"), None, None, None, None, T0),
        ("05ZZ5", None, None, True, None, None, None, None, None, T0),
    ])
    got = {r.plate: r for r in summary_for(spark, evs, lims).collect()}
    assert (got["01ZZ1"].status, got["01ZZ1"].combined_usage_pct) == ("WARNING", Decimal("80.00"))
    assert got["02ZZ2"].status == "OK"
    sep = got["03ZZ3"]
    assert (sep.status, sep.worst_bucket, sep.display_usage_pct) == ("WARNING", "turpak", Decimal("89.00"))
    zero = got["04ZZ4"]
    assert (zero.status, zero.combined_usage_pct, zero.combined_remaining_liters) == ("OK", Decimal("0.00"),
                                                                                      Decimal("-50.00"))
    assert (got["05ZZ5"].status, got["05ZZ5"].display_remaining_liters) == ("UNLIMITED", None)


def test_alerts_fire_once_per_threshold(spark):
    evs = events(spark, [{"id": 1, "event_key": "a", "plate": "01ZZ1", "liters": "315"}])
    lims = limits(spark, [("01ZZ1", None, "combined", False, Decimal("300"), None, None, None, None, T0)])
    summary = summary_for(spark, evs, lims)
    cands = A.alert_candidates(summary)
    assert sorted(r.threshold_pct for r in cands.collect()) == [80, 90, 100]
    log = spark.createDataFrame([("2024-03", "01 zz-1", "combined", 80, 85.0, 45.0, "WARNING", T0)],
                                "year_month string, plate string, limit_bucket string, threshold_pct int, "
                                "usage_pct double, remaining_liters double, status string, sent_at timestamp_ntz")
    unsent = A.unsent_alerts(cands, log)
    assert sorted(r.threshold_pct for r in unsent.collect()) == [90, 100]
    assert {r.status for r in unsent.collect()} == {"EXCEEDED"}


def test_alert_state_sequence(spark):
    """Usage 92 -> 101 -> 85 -> 50 gives (first, max) (80,90), (80,100), (80,100), then no row."""
    lims = limits(spark, [("01ZZ1", None, "combined", False, Decimal("100"), None, None, None, None, T0)])
    empty = spark.createDataFrame([], "year_month string, plate string, limit_bucket string, "
                                      "first_threshold_pct int, max_threshold_pct int, usage_pct double, "
                                      "remaining_liters double, limit_liters double, consumed_liters double, "
                                      "status string, last_event_dt timestamp_ntz, "
                                      "first_triggered_at timestamp_ntz, last_seen_at timestamp_ntz")
    state = empty
    seen = []
    for step, used in enumerate(["92", "101", "85", "50"]):
        evs = events(spark, [{"id": 1, "event_key": "a", "plate": "01ZZ1", "liters": used}])
        ledger = L.ingest_ledger(evs)
        cands = A.alert_candidates(U.grade_summary(U.monthly_vehicle_totals(ledger), lims))
        state = A.refresh_alert_state(cands, state, ledger.select("year_month"),
                                      T0 + dt.timedelta(days=step)).checkpoint(eager=True)
        rows = state.collect()
        seen.append([(r.first_threshold_pct, r.max_threshold_pct) for r in rows])
        if rows:
            assert rows[0].first_triggered_at == T0
    assert seen == [[(80, 90)], [(80, 100)], [(80, 100)], []]


def test_nearest_roster_both_directions(spark):
    roster = spark.createDataFrame([
        ("01ZZ1", "early", dt.date(2024, 3, 8), "f8", "s", 1), ("01ZZ1", "late", dt.date(2024, 3, 12), "f12", "s", 1),
        ("02ZZ2", "early", dt.date(2024, 3, 5), "f5", "s", 1), ("02ZZ2", "late", dt.date(2024, 3, 12), "f12", "s", 1),
        ("03ZZ3", "undated", None, "fx", "s", 1), ("03ZZ3", "dated", dt.date(2024, 1, 1), "fy", "s", 1),
    ], "plate string, user_name string, roster_date date, driver_file_name string, driver_sheet_name string, "
       "row_no int")
    for c in ("vehicle_model", "grade", "position", "directorate"):
        roster = roster.withColumn(c, F.lit(None).cast("string"))
    targets = spark.createDataFrame([
        ("2024-03", "01ZZ1", dt.datetime(2024, 3, 10, 9)), ("2024-03", "02ZZ2", dt.datetime(2024, 3, 10, 9)),
        ("2024-03", "03ZZ3", dt.datetime(2024, 3, 10, 9)), ("2024-03", "01ZZ1x", None),
    ], "year_month string, plate string, ref_dt timestamp_ntz")
    got = {r.plate: r.user_name for r in R.nearest_roster(targets, roster, ["year_month"]).collect()}
    assert got == {"01ZZ1": "early", "02ZZ2": "late", "03ZZ3": "dated", "01ZZ1x": None}


def test_limit_patches(spark):
    stored = limits(spark, [("01ZZ1", Decimal("250"), "combined", False, Decimal("250"), None, None, "g", "n", T0),
                            ("02ZZ2", Decimal("100"), "separate", True, Decimal("100"), None, None, None, None, T0)])
    changes = spark.createDataFrame([
        (1, "f.csv", 1, "01zz1", None, None, None, "abc", None, None, None, None),
        (2, "f.csv", 2, "03 zz 3", "400", "weekly", "да", None, None, None, "G", None),
        (3, "f.csv", 3, "02ZZ2", None, None, "no", None, "350,5", None, None, None),
        (4, "f.csv", 4, "", "999", None, None, None, None, None, None, None),
    ], "change_id long, file_name string, row_no int, plate string, monthly_limit_liters string, "
       "limit_mode string, unlimited string, combined_limit_liters string, turpak_limit_liters string, "
       "cards_limit_liters string, group_name string, note string")
    table, applied = LT.upsert_limits(stored, changes)
    got = {r.plate: r for r in table.collect()}
    assert got["01ZZ1"].combined_limit_liters == Decimal("250.00") and got["01ZZ1"].group_name is None
    new = got["03ZZ3"]
    assert (new.limit_mode, new.unlimited, new.combined_limit_liters, new.monthly_limit_liters) == (
        "combined", True, Decimal("400.00"), Decimal("400.00"))
    assert (got["02ZZ2"].unlimited, got["02ZZ2"].turpak_limit_liters, got["02ZZ2"].limit_mode) == (
        False, Decimal("350.50"), "separate")
    assert applied.first().applied == 3


def test_natural_key_prefers_filled_station(spark):
    evs = events(spark, [
        {"id": 1, "event_key": "shell:x", "plate": "01ZZ1", "liters": "30", "station_name": ""},
        {"id": 2, "event_key": "upload-x", "plate": "01ZZ1", "liters": "30", "station_name": "Station A"},
        {"id": 3, "event_key": "petrol:1", "plate": "01ZZ1", "liters": "30", "source": "petrol"},
        {"id": 4, "event_key": "petrol:2", "plate": "01ZZ1", "liters": "30", "source": "petrol"},
    ])
    kept = sorted(r.event_key for r in D.dedupe_natural_key(L.ingest_ledger(evs)).collect())
    assert kept == ["petrol:1", "petrol:2", "upload-x"]


def test_ingest_audit_adds_up(spark, sf_dir):
    from fillwise.plans import jobs
    audit = jobs.ingest_audit(spark, sf_dir).agg(
        F.sum("landed").alias("landed"), F.sum("rejected").alias("rejected"),
        F.sum("duplicate").alias("duplicate"), F.sum("inserted").alias("inserted")).first()
    assert audit.landed == audit.rejected + audit.duplicate + audit.inserted
    assert audit.inserted == jobs.ingest_ledger(spark, sf_dir).count()
