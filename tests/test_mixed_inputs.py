"""Provider input as it comes: mixed file formats, XML details, failing feeds.

All files, bodies and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from fillwise.plans import jobs
from fillwise.plans.feeds import load_feeds
from fillwise.plans.sync import within_ranges
from fillwise.sources import files as FS
from fillwise.sources.soap import read_soap_rows


def test_csv_files_of_mixed_formats_read_right(spark, tmp_path):
    texts = {
        "a+b [1].csv": ("Plaka;İl\n06A1;Iğdır\n", "cp1254"), "b %20.csv": ("Plaka,İl\n06A2,Şırnak\n", "utf-8"),
        "c.csv": ("﻿Plaka,İl\n06A3,\"Muş, merkez\"\n", "utf-8"), "d.csv": ("İl\tLitre, total\tPlaka\nVan\t1,5\t06A4\n", "utf-8"),
        "e.csv": ("", "utf-8"), "f.csv": ("Plaka;İl\n06A5;" + "x" * 5000 + "\n06A6;Ağrı\n", "cp1254"), "g.csv": ("Plaka\n06A7\n", "utf-8"),
    }
    for name, (text, encoding) in texts.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    rows = FS.read_provider_files(spark, [FS.FeedFormat("upload", str(tmp_path), kind="any csv")]).collect()
    got = {r["Plaka"]: r["İl"] for r in rows}
    assert got == {"06A1": "Iğdır", "06A2": "Şırnak", "06A3": "Muş, merkez", "06A4": "Van", "06A5": "x" * 5000, "06A6": "Ağrı", "06A7": None}
    assert [r["Litre, total"] for r in rows if r["Plaka"] == "06A4"] == ["1,5"]
    formats = {r.path.rsplit("/", 1)[-1]: (r.encoding, r.sep) for r in FS.csv_formats(spark, str(tmp_path)).collect()}
    assert formats["f.csv"] == ("windows-1254", ";") and formats["d.csv"] == ("UTF-8", "\t") and len(formats) == 6


def test_soap_values_with_namespaces_references_and_cdata(spark):
    fields = ('<PLATE_CD xmlns="http://example.org/a">06&#304;1</PLATE_CD><s:FUEL_NAME s:x="1/2"><![CDATA[a <b> & c]]></s:FUEL_NAME>'
              '<CARD_NO nil="true"/><RID/><VOLUME> 5 </VOLUME><VOLUME>6</VOLUME><INVOICE_NO></INVOICE_NO>')
    want = {"PLATECD": "06İ1", "FUELNAME": "a <b> & c", "VOLUME": "5", "INVOICENO": ""}
    row = f"<SALESTRANSACTIONINFO>{fields}</SALESTRANSACTIONINFO>"
    escaped = row.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    unknown = "<SALESTRANSACTIONINFO><RID>a&nbsp;&lt;b</RID></SALESTRANSACTIONINFO>"
    bodies = [(1, f"<E><SALESTRANSACTIONINFO/>{row}</E>"), (2, f"<E><GetResult>{escaped}</GetResult></E>"),
              (3, f"<E><GetResult><![CDATA[{row.replace('<![CDATA[a <b> & c]]>', 'a &lt;b&gt; &amp; c')}]]></GetResult></E>"), (4, unknown), (5, None)]
    got = {r.id: (r.fields, r.reject_reason) for r in read_soap_rows(spark.createDataFrame(bodies, "id int, body string")).collect()}
    assert got == {1: (want, None), 2: (want, None), 3: (want, None), 4: ({"RID": "a&nbsp;<b"}, None), 5: (None, "no_rows")}


def test_a_failing_feed_stops_no_other(spark, tmp_path):
    def rows(*keys):
        return spark.createDataFrame([(k,) for k in keys], "event_key string")

    (tmp_path / "broken.parquet").write_bytes(b"not a table")
    missing, broken = (lambda: spark.read.parquet(f"{tmp_path}/none")), (lambda: spark.read.schema("event_key string").parquet(f"{tmp_path}/broken.parquet"))
    feeds = {"a": [lambda: rows("1", "2")], "b": [missing], "c": [broken, lambda: rows("3")], "d": [rows]}
    loaded, runs = load_feeds(spark, feeds, f"{tmp_path}/out", dt.datetime(2024, 5, 1))
    assert sorted(r.event_key for r in loaded.collect()) == ["1", "2", "3"]
    assert {r.source: (r.status, r.rows_loaded) for r in runs.collect()} == {"a": ("ok", 2), "b": ("error", 0), "c": ("warning", 1), "d": ("warning", 0)}
    assert all(r.detail for r in runs.collect() if r.source in "bc")
    assert load_feeds(spark, {"b": [missing]}, f"{tmp_path}/again", dt.datetime(2024, 5, 1))[0] is None


def test_feeds_load_from_a_folder_that_lacks_tables(spark, tmp_path):
    events = [(1, "shell_excel", "k", "06A1", dt.datetime(2024, 5, 1), "2024-05", 5.0)]
    columns = "id long, source string, event_key string, plate string, event_dt timestamp_ntz, year_month string, liters decimal(12,3)"
    spark.createDataFrame(events, columns.replace("decimal(12,3)", "double")).write.parquet(f"{tmp_path}/fuel_events.parquet")
    assert [r.event_key for r in jobs.union_feeds(spark, str(tmp_path)).collect()] == ["k"]


def test_a_sync_loads_what_is_due_and_survives_a_missing_feed(spark, odd_dir, tmp_path):
    for name in ("fuel_events", "vehicle_limits", "alert_log", "alert_state", "turpak_sales"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    steps = {r.step: r["count"] for r in jobs.sync_run(spark, str(tmp_path)).collect()}
    assert steps["failed_feeds"] == 1 and steps["summary_rows"] > 0


def test_only_fills_in_the_ranges_are_due(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 5, day, hour)

    ranges = spark.createDataFrame([("a", at(1), at(2)), ("a", at(2), at(2, 12)), ("b", at(5), at(6))],
                                   "source string, chunk_start timestamp_ntz, chunk_end timestamp_ntz")
    fills = spark.createDataFrame([("a", at(1)), ("a", at(2, 12)), ("a", at(2, 13)), ("b", at(2)), ("b", at(5, 3)), ("c", at(5)), ("a", None)],
                                  "source string, event_dt timestamp_ntz")
    got = sorted((r.source, r.event_dt) for r in within_ranges(fills, ranges).collect())
    assert got == [("a", at(1)), ("a", at(2, 12)), ("b", at(5, 3))]
