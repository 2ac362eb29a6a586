"""Landed inputs that come in unusual shapes lose no rows; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from fillwise.sources.soap import read_soap_rows


SALE = {"rrpid": "r", "plate": "06AA1", "quantity": "5", "transactionDate": "2024-05-01T08:00:00"}


def body(payload, wraps=0):
    for _ in range(wraps):
        payload = json.dumps(payload)
    return json.dumps({"automaticResponseInfo": {"responseCode": "0000"}, "jsoN_ReturnData": payload})


def python_steps(df):
    """How often the plan of ``df`` hands rows to Python: a few at a time, and in Arrow batches."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("BatchEvalPython"), plan.count("ArrowEvalPython")


def test_escaped_soap_rows_behind_another_result(spark):
    row = "&lt;SALESTRANSACTIONINFO&gt;&lt;PLATE_CD&gt;06A1&lt;/PLATE_CD&gt;&lt;/SALESTRANSACTIONINFO&gt;"
    text = f"<Envelope><PROCESSRESULT>OK</PROCESSRESULT><GetSalesResult>{row}</GetSalesResult></Envelope>"
    got = read_soap_rows(spark.createDataFrame([(text,)], "body string")).collect()
    assert [r.fields for r in got] == [{"PLATECD": "06A1"}]


def test_soap_bodies_are_read_in_one_pass(spark):
    row = "<SALESTRANSACTIONINFO><PLATE_CD> 06A1 </PLATE_CD><FUEL_NAME>{}</FUEL_NAME></SALESTRANSACTIONINFO>"
    bodies = [(1, row.format("A")), (2, row.format("A &amp; B")), (3, "<Body><Fault>x</Fault></Body>"), (4, None), (5, row.format("\n A\t"))]
    got = read_soap_rows(spark.createDataFrame(bodies, "id int, body string"))
    assert got._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert {r.id: (r.pos, r.fields and r.fields["FUELNAME"], r.reject_reason) for r in got.collect()} == {
        1: (0, "A", None), 2: (0, "A & B", None), 3: (None, None, "fault"), 4: (None, None, "no_rows"), 5: (0, "A", None)}
