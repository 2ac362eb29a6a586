"""Report expansion, tank grading and landed-response unpacking on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fillwise.operators import tanks as TK
from fillwise.operators import views as V

HEADER = ["Grouping", "Время", "Положение", "Уровень топлива перед заправкой, %", "Заправлено"]


def _report(spark):
    tables = spark.createDataFrame(
        [(1, "r", "2024-10-30", 0, "summary", ["Grouping", "Sayı"]),
         (1, "r", "2024-10-30", 1, "fills", HEADER)],
        "report_id long, report_name string, report_date string, table_index int, table_name string, "
        "header array<string>").withColumn("report_date", F.to_date("report_date"))
    # Made-up report rows: one parent with two children, one childless parent.
    rows = spark.createDataFrame([
        (1, 1, 0, None, ['"01ZZ1_TRUCK"', '"30.10.2024"', "null", "null", "null"]),
        (1, 1, 1, 0, ['"01ZZ1_TRUCK"', '{"t": "22:30", "v": 1}', '{"t": "Yakıt istasyon / АЗС"}', '"12,5 %"']),
        (1, 1, 2, 0, ['"01ZZ1_TRUCK"', '{"t": "23:10", "v": 2}', '{"t": "Depot"}', '"50"', '"1 l"', '"x"']),
        (1, 1, 3, None, ['"02ZZ2 VAN"', '"30.10.2024 08:00"', '["yakit", "Yakıt istasyon / АЗС"]', '"-----"']),
    ], "report_id long, table_index int, row_no int, parent_row_no int, cells array<string>")
    return tables, rows


def test_expand_pads_and_numbers(spark):
    tables, rows = _report(spark)
    out = TK.expand_report_rows(rows, tables).orderBy("position").collect()
    assert [(r.position, r.row_no, r.parent_date) for r in out] == [(1, 1, "30.10.2024"), (2, 2, "30.10.2024"),
                                                                   (3, 3, "30.10.2024 08:00")]
    assert all(len(r.cells) == len(HEADER) for r in out)
    assert out[0].cells[4] is None


def test_tank_readings_grade_and_shift(spark):
    tables, rows = _report(spark)
    units = spark.createDataFrame([(1, "01ZZ1_TRUCK", '{"1": {"n": "brand", "v": "Firm A"}}', None, None, None)],
                                  "unit_id long, nm string, pflds string, profile string, flds string, aflds string")
    got = {r.gos_number: r for r in TK.tank_risk_readings(tables, rows, units).collect()}
    assert set(got) == {"01ZZ1", "02ZZ2"}
    truck = got["01ZZ1"]
    assert (str(truck.event_datetime), truck.fuel_level_before_filling_pct, truck.risk_zone, truck.firm) == (
        "2024-10-31 01:30:00", 12.5, TK.ZONE_CRITICAL, "Firm A")
    van = got["02ZZ2"]
    assert (van.vehicle_type, van.fuel_level_before_filling_pct, van.risk_zone, van.firm) == (
        "VAN", None, TK.ZONE_NO_DATA, TK.PLACEHOLDER)
    ranked = TK.tank_ranking(TK.tank_risk_readings(tables, rows, units)).orderBy("rank").collect()
    assert [r.gos_number for r in ranked] == ["01ZZ1", "02ZZ2"]


def test_limits_search_treats_unlimited_as_a_mode(spark):
    reg = spark.createDataFrame([("01ZZ1", "separate", True, "OK", "Ali"), ("02ZZ2", "separate", False, "OK", "Veli")],
                                "plate string, limit_mode string, unlimited boolean, status string, user_name string")
    assert [r.plate for r in V.search_limits(reg, mode="separate").collect()] == ["02ZZ2"]
    assert [r.plate for r in V.search_limits(reg, q="ALI").collect()] == ["01ZZ1"]


def test_soap_rows_ignore_namespaces_and_case(spark):
    from fillwise.sources.soap import read_soap_rows
    # Made-up SOAP bodies: namespaced mixed-case row with a repeated tag, a fault, escaped XML.
    df = spark.createDataFrame([
        (1, "<a:Envelope><a:Body><x:SalesTransactionInfo><PLATE_CD>01ZZ1</PLATE_CD><PLATE_CD>dup</PLATE_CD>"
            "<VOLUME>5</VOLUME></x:SalesTransactionInfo></a:Body></a:Envelope>"),
        (2, "<Envelope><Fault>x</Fault></Envelope>"),
        (3, "<Envelope><GetResult>&lt;SALESTRANSACTIONINFO&gt;&lt;VOLUME&gt;7&lt;/VOLUME&gt;"
            "&lt;/SALESTRANSACTIONINFO&gt;</GetResult></Envelope>"),
    ], "id long, body string")
    got = {r.id: (r.fields, r.reject_reason) for r in read_soap_rows(df).collect()}
    assert got == {1: ({"PLATECD": "01ZZ1", "VOLUME": "5"}, None), 2: (None, "fault"), 3: ({"VOLUME": "7"}, None)}
