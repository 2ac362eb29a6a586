"""Matching tank fillings, charging directorates and the tank report, on small made-up rows."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from decimal import Decimal

from fillwise.operators import fills as FL
from fillwise.operators import tanks as TK
from fillwise.plans import jobs

T = dt.datetime(2024, 3, 5, 10)
SALE = "id long, event_key string, source string, plate string, event_dt timestamp_ntz, liters decimal(12,3), amount_try decimal(14,2), year_month string"


def _sales(spark, rows):
    return spark.createDataFrame([(i, f"k{i}", s, p, T + dt.timedelta(minutes=m), Decimal(5), Decimal(9), "2024-03")
                                  for i, s, p, m in rows], SALE)


def test_nearest_sale_within_reach(spark):
    sales = _sales(spark, [(2, "petrol", "06A1", -10), (1, "petrol", "06A1", -10), (3, "petrol", "06A1", 10),
                           (4, "petrol", "06B1", 60), (5, "petrol", "06C1", 61), (6, "petrol", "06D1", -30), (7, "petrol", "06D1", 29)])
    readings = spark.createDataFrame([(T, p) for p in ("6 A1", "06B1", "06C1", "06D1", "06E1")],
                                     "event_datetime timestamp_ntz, gos_number string")
    got = {r.gos_number: r.event_key for r in FL.match_tank_fills(readings, sales).collect()}
    assert got == {"6 A1": "k1", "06B1": "k4", "06C1": None, "06D1": "k7", "06E1": None}


def test_wider_reach_changes_no_match(spark, sf_dir):
    near, far = ({(r.event_datetime, r.gos_number): r.event_key for r in jobs.tank_fill_match(spark, sf_dir, m).collect()}
                 for m in (600, 5000))
    assert near.keys() == far.keys() and any(near.values())
    assert all(far[k] == v for k, v in near.items() if v)


def test_every_fill_is_charged_once(spark, sf_dir):
    costs = jobs.directorate_fuel_costs(spark, sf_dir).collect()
    fills = jobs.dedupe_natural_key(spark, sf_dir).collect()
    assert sum(r.fills for r in costs) == len(fills)
    assert sum(r.liters for r in costs) == sum(r.liters for r in fills)


def test_pump_fills_cost_nothing(spark):
    owner = lambda days: days.selectExpr("*", "case plate when 'A' then ' North ' end as directorate")
    sales = _sales(spark, [(1, "petrol", "A", 0), (2, "turpak", "A", 5), (3, "petrol", "B", 0)])
    got = sorted(tuple(r) for r in FL.directorate_costs(sales, owner).collect())
    assert got == [("2024-03", "North", 1, 2, Decimal(10), Decimal(9)), ("2024-03", "—", 1, 1, Decimal(5), Decimal(9))]


def test_levels_change_from_day_to_day(spark):
    rows = [("A", T, 30), ("A", T + dt.timedelta(hours=1), 12), ("A", T + dt.timedelta(days=9), 20), ("A", T + dt.timedelta(days=1), None)]
    table = spark.createDataFrame([(p, t, v and Decimal(v)) for p, t, v in rows],
                                  "gos_number string, event_datetime timestamp_ntz, fuel_level_before_filling_pct decimal(6,2)")
    got = [(r.readings, r.lowest_pct, r.change_pct) for r in TK.tank_level_trend(table).orderBy("event_date").collect()]
    assert got == [(2, Decimal(12), None), (1, Decimal(20), Decimal(8))]


def test_report_files_read_back(spark, tmp_path):
    columns = ["report_id", *TK.REPORT_HEADINGS.values()]
    texts = ['a;b "c"\nd', " padded "]
    rows = [(1, i + 1, *[texts[i] if c == "firm" else None if "pct" in c else "x" for c in columns[2:]]) for i in range(2)]
    report = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c in ('report_id', 'rank') else 'string'}" for c in columns))
    TK.export_tank_report(report, f"{tmp_path}/csv", f"{tmp_path}/json")
    (path,) = glob.glob(f"{tmp_path}/csv/report_id=1/*.csv")
    with open(path, encoding="utf-8", newline="") as f:
        lines = list(csv.DictReader(f, delimiter=";"))
    assert list(lines[0]) == list(TK.REPORT_HEADINGS)
    assert [r["Фирма"] for r in lines] == texts
    assert {r["Начальный уровень топлива в баке при въезде на АЗС %"] for r in lines} == {""}
    assert spark.read.json(f"{tmp_path}/json").count() == 2
