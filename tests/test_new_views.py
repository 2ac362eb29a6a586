"""Double fuelling and stale rosters on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fillwise.operators.dedupe import pump_card_overlap
from fillwise.operators.roster import ROSTER_FIELDS, nearest_roster, roster_gaps, roster_periods
from fillwise.plans import jobs


def test_days_with_both_kinds_of_fill(spark):
    t = dt.datetime(2024, 3, 5, 23, 59)
    rows = [("A", "turpak", t, "5"), ("A", "petrol", t, "7"), ("A", "shell_excel", t, "1.5"), ("A", "petrol", t + dt.timedelta(minutes=2), "9"),
            ("B", "turpak", t, "5"), ("B", "petrol", t + dt.timedelta(minutes=2), "9")]
    df = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows], "plate string, source string, event_dt timestamp_ntz, liters decimal(12,3)")
    assert [tuple(r) for r in pump_card_overlap(df).collect()] == [
        ("A", dt.date(2024, 3, 5), 1, Decimal("5.000"), 2, Decimal("8.500"))]


def test_only_larger_gaps_are_reported(spark):
    totals = spark.createDataFrame([("2024-03", p, dt.datetime(2024, 3, 31, 8)) for p in "ABCD"],
                                   "year_month string, plate string, last_event_dt timestamp_ntz")
    dates = [("A", dt.date(2024, 3, 1)), ("B", dt.date(2024, 2, 29)), ("B", dt.date(2024, 5, 30)), ("C", None)]
    fields = ", ".join(f"{f} string" for f in ROSTER_FIELDS)
    roster = spark.createDataFrame([(p, *["x"] * len(ROSTER_FIELDS), d, "f", "s", 1) for p, d in dates],
                                   f"plate string, {fields}, roster_date date, driver_file_name string, driver_sheet_name string, row_no int")
    got = roster_gaps(totals, roster, 30).select("plate", "roster_date", "gap_days").collect()
    assert [tuple(r) for r in got] == [("B", dt.date(2024, 2, 29), 31)]


def test_dashboard_holds_all_parts_of_one_month(spark, odd_dir):
    rows = jobs.dashboard_month(spark, odd_dir).collect()
    parts = {p: [r for r in rows if r.part == p] for p in ("vehicles", "alerts", "health", "kpis", "top")}
    assert sum(map(len, parts.values())) == len(rows) and parts["vehicles"]
    (kpis,) = parts["kpis"]
    assert kpis.total_liters == sum(r.total_liters for r in parts["vehicles"])
    plates = {r.plate for r in parts["vehicles"]}
    assert {r.plate for r in parts["top"] + parts["alerts"]} <= plates and len(parts["top"]) <= 8
    assert all("last_sync_at" in r.detail or "status" in r.detail for r in parts["health"]) and len(parts["health"]) == 3


def test_every_date_falls_into_the_period_of_the_nearest_roster(spark):
    """Made-up rosters: two close ones, two files of one day, and a plate without any date."""
    dates = [("A", 5, "f1"), ("A", 12, "f2"), ("A", 13, "f3"), ("A", 13, "f4"), ("A", None, "f0"), ("B", None, "f0"), ("B", None, "f5")]
    rows = [(p, *[f] * len(ROSTER_FIELDS), d and dt.date(2024, 3, d), f, "s", 1) for p, d, f in dates]
    roster = spark.createDataFrame(rows, "plate string, " + ", ".join(f"{f} string" for f in ROSTER_FIELDS)
                                   + ", roster_date date, driver_file_name string, driver_sheet_name string, row_no int")
    periods = roster_periods(roster).collect()
    days = [dt.date(2024, 2, 20) + dt.timedelta(i) for i in range(40)]
    targets = spark.createDataFrame([(p, d) for p in "AB" for d in days], "plate string, day date")
    nearest = nearest_roster(targets.withColumn("ref_dt", targets["day"]), roster, ["day"]).collect()
    for r in nearest:
        (found,) = [p for p in periods if p.plate == r.plate and (p.valid_from or r.day) <= r.day <= (p.valid_to or r.day)]
        assert found.driver_file_name == r.driver_file_name
    assert [p.valid_to for p in periods if p.driver_file_name == "f1"] == [dt.date(2024, 3, 8)]
