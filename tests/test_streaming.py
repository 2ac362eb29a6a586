"""The landed-files stream on small made-up landing files: batch equality,
late rows, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fillwise.operators import alerts as A
from fillwise.operators import ledger as L
from fillwise.operators import usage as U
from fillwise.operators.changes import ChangeLog
from fillwise.plans import sync as SY
from fillwise.streaming.ledger_stream import LedgerSink, start_ledger_stream

SCHEMA = ("id long, source string, external_id string, event_key string, event_dt timestamp_ntz, "
          "year_month string, plate string, fuel_type_raw string, fuel_type_norm string, "
          "liters decimal(12,3), unit_price_try decimal(12,4), amount_try decimal(14,2), "
          "discount_try decimal(14,2), station_code string, station_name string, station_city string, "
          "receipt_no string, card_no string, card_type string, group_name string, "
          "odometer decimal(14,2), sale_type string, department_code string, created_at timestamp_ntz")


def _row(i, key, plate, liters, when, landed):
    return (i, "shell_excel", None, key, when, None, plate, "Motorin", "diesel", Decimal(liters), None,
            Decimal("10.00"), None, None, "S", None, None, None, None, None, None, None, None, landed)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    root = str(tmp_path)
    landing = os.path.join(root, "landing")
    t = dt.datetime(2024, 5, 1, 8)
    # Made-up fills: a repeat of k1 under a later id, a late fill into April, an invalid row.
    first = [_row(1, "k1", "01 zz 1", "40", t, t), _row(2, "k2", "02ZZ2", "10", t, t),
             _row(3, "k3", "", "5", t, t)]
    second = [_row(4, "k1", "01ZZ1", "41", t, t + dt.timedelta(days=1)),
              _row(5, "k4", "01ZZ1", "7", dt.datetime(2024, 4, 2), t + dt.timedelta(days=1))]
    _land(spark, landing, "slice=1", first)
    sink = LedgerSink(f"{root}/ledger", f"{root}/quarantine", f"{root}/runs", as_of=t)
    schema = spark.createDataFrame([], SCHEMA).schema
    start_ledger_stream(spark, landing, schema, sink, f"{root}/chk", max_files_per_trigger=1).awaitTermination()
    _land(spark, landing, "slice=2", second)
    # A restart on the same checkpoint processes only the new file.
    start_ledger_stream(spark, landing, schema, sink, f"{root}/chk", max_files_per_trigger=1).awaitTermination()
    # Replaying the first batch by hand inserts nothing.
    sink(spark.read.parquet(os.path.join(landing, "slice=1")), 99)
    got = sorted((r.event_key, r.id, r.plate, r.liters, r.year_month)
                 for r in sink.ledger(spark.createDataFrame(first, SCHEMA)).current(spark).collect())
    batch = L.ingest_ledger(spark.createDataFrame(first + second, SCHEMA))
    want = sorted((r.event_key, r.id, r.plate, r.liters, r.year_month) for r in batch.collect())
    assert got == want
    assert ("k4", 5, "01ZZ1", Decimal("7.000"), "2024-04") in got
    rejects = spark.read.parquet(f"{root}/quarantine").select("reject_reason").distinct().collect()
    assert [r.reject_reason for r in rejects] == ["no_plate"]
    runs = spark.read.parquet(f"{root}/runs").collect()
    assert sorted(r.rows_loaded for r in runs) == [0, 1, 2]


def test_batch_loader_replay_inserts_nothing(spark, tmp_path):
    root = str(tmp_path)
    t = dt.datetime(2024, 5, 1, 8)
    rows = spark.createDataFrame([_row(1, "a", "01ZZ1", "5", t, t), _row(2, "b", "01ZZ1", "6", t, t),
                                  _row(3, "c", None, "6", t, t)], SCHEMA)
    first = L.load_events(rows, f"{root}/ledger", f"{root}/q", f"{root}/runs", t)
    again = L.load_events(rows, f"{root}/ledger", f"{root}/q", f"{root}/runs", t)
    assert (first["inserted"], again["inserted"], again["duplicate"]) == (2, 0, 2)
    assert spark.read.parquet(f"{root}/q").count() == 1
    assert spark.read.parquet(f"{root}/ledger").count() == 2
    assert spark.read.parquet(f"{root}/ledger").filter(F.col("year_month") == "2024-05").count() == 2


def test_month_totals_follow_moved_and_repeated_fills(spark, tmp_path):
    """Made-up batches: a fill moves to another month, another beats its stored row, and each
    batch is repeated, once after a stop right behind the ledger write."""
    root, t = str(tmp_path), dt.datetime(2024, 1, 5, 10)
    feb = dt.datetime(2024, 2, 3, 9)
    limits = spark.createDataFrame([("01ZZ1", "combined", False, Decimal(50), None, None, t)],
                                   "plate string, limit_mode string, unlimited boolean, combined_limit_liters decimal(12,2), "
                                   "turpak_limit_liters decimal(12,2), cards_limit_liters decimal(12,2), updated_at timestamp_ntz")
    log = spark.createDataFrame([("2024-01", "01ZZ1", "combined", 80)], "year_month string, plate string, limit_bucket string, threshold_pct int")
    sink = LedgerSink(f"{root}/ledger", f"{root}/quarantine", f"{root}/runs", f"{root}/totals", limits, f"{root}/alerts", log, as_of=t)
    batches = [[_row(0, "k0", None, "9", t, t)],
               [_row(5, "k1", "01ZZ1", "50", t, t), _row(6, "k2", "01ZZ1", "5", t, t), _row(9, "k3", "02ZZ2", "7", t, t)],
               [_row(2, "k1", "01ZZ1", "48", feb, t), _row(7, "k2", "01ZZ1", "6", feb, t)],
               [_row(1, "k3", "02ZZ2", "8", t, t), _row(3, "k1", "01ZZ1", "1", t, t), _row(8, "k4", "01ZZ1", "3", feb, t)]]
    emitted = []
    for epoch, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, SCHEMA)
        sink._store(batch, epoch)
        for _ in range(2):
            sink(batch, epoch)
            landed = spark.createDataFrame([r for b in batches[:epoch + 1] for r in b], SCHEMA)
            ledger = L.ingest_ledger(landed)
            assert sorted(sink.ledger(landed).current(spark).collect()) == sorted(ledger.collect())
            summary = U.grade_summary(U.monthly_vehicle_totals(L.scoped_events(ledger)), limits)
            drop = "last_event_dt"
            assert sorted(map(repr, sink.summary(spark).select(summary.columns).drop(drop).collect())) == sorted(map(repr, summary.drop(drop).collect()))
        if epoch:
            emitted.append(sorted((r.year_month, r.threshold_pct) for r in spark.read.parquet(f"{root}/alerts").collect()))
    first = [("2024-01", 90), ("2024-01", 100)]
    assert emitted == [first, [*first, ("2024-02", 80), ("2024-02", 90)], [*first, ("2024-02", 80), ("2024-02", 90), ("2024-02", 100)]]
    assert [r.rows_loaded for r in spark.read.parquet(f"{root}/runs").orderBy("batch_id").collect()] == [0, 3, 0, 1]


@pytest.fixture
def nothing_broadcast(spark):
    """A session in which every broadcast fails."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield spark
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_stored_keys_are_merged_not_broadcast(nothing_broadcast, tmp_path):
    spark, t = nothing_broadcast, dt.datetime(2024, 1, 5, 10)
    first, second = [spark.createDataFrame(rows, SCHEMA) for rows in (
        [_row(5, "k1", "01ZZ1", "5", t, t)], [_row(2, "k1", "01ZZ1", "6", t, t), _row(6, "k2", "01ZZ1", "7", t, t)])]
    log = ChangeLog(f"{tmp_path}/ledger", L.ledger_schema(first), ["id"])
    log.merge(first, "0")
    assert sorted((r.id, r.sign) for r in log.merge(second, "1").collect()) == [(2, 1), (5, -1), (6, 1)]


def test_whole_rows_are_written_once_by_a_load(spark, tmp_path):
    """Only keys and versions are stored on the way; the made-up station name is a megabyte of noise."""
    t, name = dt.datetime(2024, 1, 5, 10), os.urandom(500_000).hex()
    first, second = [spark.createDataFrame([_row(i, "k1", "01ZZ1", "5", t, t), _row(i + 1, f"k{i}", "01ZZ1", "5", t, t)], SCHEMA)
                     .withColumn("station_name", F.lit(name)) for i in (5, 2)]
    log = ChangeLog(f"{tmp_path}/ledger", L.ledger_schema(first), ["id"])
    log.merge(first, "0")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def stored():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)

    before = stored()
    assert sorted((r.id, r.sign) for r in log.merge(second, "1").collect()) == [(2, 1), (3, 1), (5, -1)]
    assert stored() - before < len(name) / 4


def test_logged_alert_keys_are_merged_not_broadcast(nothing_broadcast):
    rows = [("2024-01", "01ZZ1", "combined", 80), ("2024-01", "01ZZ1", "combined", 90)]
    alerts = nothing_broadcast.createDataFrame(rows, "year_month string, plate string, limit_bucket string, threshold_pct int")
    assert [r.threshold_pct for r in A.unsent_alerts(alerts, alerts.where("threshold_pct = 80")).collect()] == [90]


def test_load_of_rejects_only_then_valid_rows(spark, tmp_path):
    root, t = str(tmp_path), dt.datetime(2024, 5, 1, 8)
    for when, plate in ((t, None), (t + dt.timedelta(days=1), "01ZZ1")):
        rows = spark.createDataFrame([_row(1, "a", plate, "5", t, t)], SCHEMA)
        counts = L.load_events(rows, f"{root}/ledger", f"{root}/q", f"{root}/runs", when)
    assert counts["inserted"] == 1 and spark.read.parquet(f"{root}/q").count() == 1


def test_month_whose_alerts_all_close_is_emptied(spark, tmp_path):
    path = f"{tmp_path}/state"
    rows = spark.createDataFrame([("2024-03", "A", 80), ("2024-04", "B", 90)], "year_month string, plate string, max_threshold_pct int")
    A.write_alert_state(rows, rows, path)
    A.write_alert_state(rows.where("false"), rows.where("plate = 'A'"), path)
    assert [r.plate for r in A.read_alert_state(spark, path).collect()] == ["B"]
    A.write_alert_state(rows.where("plate = 'A'"), rows.where("plate = 'A'"), path)
    assert A.read_alert_state(spark, path).count() == 2


def test_upload_reads_the_touched_months_once(spark):
    """Made-up fills: two stored ones that are alike, and two new ones."""
    t, reads = dt.datetime(2024, 5, 1, 8), spark.sparkContext.accumulator(0)

    def seen(plate):
        reads.add(1)
        return plate

    stored = spark.createDataFrame([_row(i, f"k{i}", "01ZZ1", "40", t, t) for i in (1, 2)], SCHEMA)
    ledger = stored.withColumns({"year_month": F.lit("2024-05"), "plate": F.udf(seen, "string")("plate")})
    sheet = spark.createDataFrame([("01/05/2024 09:00:00", "01ZZ1", "40", "10", "Motorin", "S"), ("02/05/2024 08:00:00", "01ZZ1", "7", "9", "Motorin", "S")],
                                  "`İşlem Tarihi` string, Plaka string, `Miktar (LT)` string, Tutar string, `Ürün` string, `Station Name` string")
    rows, counters, _ = SY.upload_shell_file(spark, sheet, ledger, "made-up.csv", t)
    found = counters.first()
    assert (found.read, found.inserted, found.purged, found.purged_in_months) == (2, 2, 0, 1)
    assert sorted(r.event_dt.day for r in rows.collect()) == [1, 2]
    assert reads.value == stored.count()
