"""Cleaning expressions on small hand-made values (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fillwise.functions.cells import decode_text, place_matches
from fillwise.functions.numbers import (archive_number, first_percent, half_up_pct, ledger_number,
                                        patch_number, patch_number_status, upload_number)
from fillwise.functions.plates import clean_plate, given_plate
from fillwise.functions.times import archive_time, report_time


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [
    ("7 zz-123", "07ZZ123"), ("045ZZ9", "45ZZ9"), ("123ZZ4", "123ZZ4"), ("TRK7", "TRK7"),
    ("  06 qq 1000 ", "06QQ1000"), ("006QQ1000", "06QQ1000"), ("0ZZ1", "00ZZ1"),
    ("", None), ("   ", None), (None, None), ("34-ABC-12", "34ABC12"),
])
def test_clean_plate(spark, raw, want):
    assert one(spark, clean_plate, raw) == want


def test_given_plate_is_null_where_the_clean_one_is(spark):
    spellings = ["7 zz-123", "0", "-", " - ", "- \t -", "\t\n", "\u00a0-\u2003", "", None, "00-"]
    df = spark.createDataFrame([(p,) for p in spellings], "v string")
    for row in df.select("v", clean_plate("v").alias("clean"), given_plate("v").alias("given")).collect():
        assert row.given == (None if row.clean is None else row.v)


def test_clean_plate_is_idempotent(spark):
    df = spark.createDataFrame([(p,) for p in ["7 zz-123", "045ZZ9", "TRK7", "6emy474"]], "v string")
    once = df.select(clean_plate("v").alias("v"))
    twice = once.select(clean_plate("v").alias("v"))
    assert sorted(r.v for r in once.collect()) == sorted(r.v for r in twice.collect())


@pytest.mark.parametrize("raw,want", [
    ("1.234,56", Decimal("1234.56")), ("1,234.56", Decimal("1234.56")), ("1,234", Decimal("1.234")),
    ("1.234.567", Decimal("0")), ("45 LT", Decimal("0")), (None, Decimal("0")), ("12", Decimal("12")),
])
def test_ledger_number(spark, raw, want):
    assert one(spark, lambda c: ledger_number(c, 14, 3), raw) == want


def test_other_number_dialects(spark):
    assert one(spark, lambda c: upload_number(c, 12, 3), "45,5 LT") == Decimal("45.5")
    assert one(spark, lambda c: archive_number(c, 12, 3), "1.234,56") is None
    assert one(spark, lambda c: archive_number(c, 12, 3), "45,61") == Decimal("45.61")
    assert one(spark, first_percent, "12,5 %") == Decimal("12.5")
    assert one(spark, first_percent, "-----") is None
    assert one(spark, patch_number, "350,5") == Decimal("350.50")
    assert one(spark, patch_number, "abc") is None
    assert one(spark, patch_number_status, " ") == "empty"
    assert one(spark, patch_number_status, "abc") == "bad"


@pytest.mark.parametrize("used,limit,want", [
    ("239.97", "300", "79.99"), ("239.99", "300", "80.00"), ("270", "300", "90.00"),
    ("300", "300", "100.00"), ("50", "0", "0.00"), ("0.001", "0.02", "5.00"), ("1", "3", "33.33"),
    ("2", "3", "66.67"),
])
def test_half_up_pct(spark, used, limit, want):
    df = spark.createDataFrame([(Decimal(used), Decimal(limit))], "u decimal(22,3), l decimal(12,2)")
    assert df.select(half_up_pct(F.col("u"), F.col("l")).alias("p")).first().p == Decimal(want)


@pytest.mark.parametrize("raw,want,rule", [
    ("2024-01-09T08:00:19.228Z", dt.datetime(2024, 1, 9, 8, 0, 19), "time"),
    ("2024-01-09T08:00:19", dt.datetime(2024, 1, 9, 8, 0, 19), "time"),
    ("2024-01-09 08:00:19", dt.datetime(2024, 1, 9, 8, 0, 19), "time"),
    ("09.01.2024 08:00:19", dt.datetime(2024, 1, 9, 8, 0, 19), "time"),
    ("09.01.2024 08:00", dt.datetime(2024, 1, 9, 8, 0), "time"),
    ("2024-01-09", dt.datetime(2024, 1, 9), "date"),
    ("09.01.2024", dt.datetime(2024, 1, 9), "date"),
    ("2024-13-09 08:00:19", dt.datetime(2024, 2, 1), "fallback"),
    ("junk", dt.datetime(2024, 2, 1), "fallback"),
    (None, dt.datetime(2024, 2, 1), "fallback"),
])
def test_archive_time(spark, raw, want, rule):
    df = spark.createDataFrame([(raw, dt.date(2024, 2, 1))], "v string, d date")
    value, r = archive_time(F.trim(F.col("v")), F.col("d"))
    got = df.select(value.alias("t"), r.alias("r")).first()
    assert (got.t, got.r) == (want, rule)


def test_report_time_moves_bare_times_to_parent_day(spark):
    df = spark.createDataFrame([("22:30", "31.01.2024"), ("31.01.2024 08:30:05", None), ("junk", "31.01.2024")],
                               "t string, d string")
    got = [r.x for r in df.select(report_time(F.col("t"), F.col("d")).alias("x")).collect()]
    assert got == [dt.datetime(2024, 2, 1, 1, 30), dt.datetime(2024, 1, 31, 11, 30, 5), None]


def test_cell_decoding():
    assert decode_text('"abc"') == "abc"
    assert decode_text("null") is None
    assert decode_text('{"t": "23:04", "v": 1730318640}') == "23:04"
    assert decode_text('{"v": 1730318640}') == "1730318640"
    assert decode_text('{"v": 1730318640}', ("t", "text", "name", "n")) == '{"v": 1730318640}'
    assert decode_text('["a", {"t": "b"}]') == "a | b"
    assert decode_text("45.20") == "45.20"
    assert decode_text('[1.50, {"x": 2.0, "t": ""}, null]') == '1.50 | {"x": 2.0, "t": ""}'
    assert decode_text("not json") == "not json"


def test_place_matching():
    zone = "Yakıt istasyon / АЗС"
    assert not place_matches('{"t": "YAKIT İSTASYON / азс"}', zone)
    assert place_matches('"Yakıt istasyon / АЗС"', zone)
    assert place_matches('[{"x": {"deep": "near Yakıt istasyon / АЗС 5"}}]', zone)
    assert not place_matches('{"t": "Şantiye Kuzey"}', zone)
    assert not place_matches("null", zone)
