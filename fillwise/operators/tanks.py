"""Tank levels before each fuel-station fill, from daily telematics reports.

Reports land as ``report_tables`` (one row per table with its header) and
``report_rows`` (two-level rows of raw JSON cells).  The chain is: expand the
two levels, choose each report's fill table, keep rows whose place names the
fuel-station zone, parse plate, time and level, grade the level, and enrich
firm and department from the unit directory and the report's metadata table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import decode_cells, decode_row, decode_time_cells, place_in_zone
from ..functions.numbers import first_percent
from ..functions.text import WS_CLASS
from ..functions.times import report_time
from .ranking import sequence_within

# Fuel-station geofence name as configured by the fleet.
DEFAULT_ZONE = "Yakıt istasyon / АЗС"
# Report headers (Russian, as the telematics service names them).
H_GROUPING, H_TIME, H_PLACE = "Grouping", "Время", "Положение"
PCT_HEADERS = ("Уровень топлива перед заправкой, %", "Нач. значение произв. датчика")
H_FIRM, H_DEPARTMENT = "Фирма", "Дирекция"
# Risk-zone labels for the level before filling.
ZONE_NO_DATA, ZONE_CRITICAL, ZONE_LOW, ZONE_NORMAL, ZONE_HIGH = (
    "нет данных", "критично", "низкий остаток", "норма", "высокий остаток")
PLACEHOLDER = "-----"
TIME_SHIFT_HOURS = 3


def _has(header: Column, name: str) -> Column:
    return F.array_contains(header, name)


def fill_shaped(header: Column) -> Column:
    return (_has(header, H_GROUPING) & _has(header, H_TIME) & _has(header, H_PLACE)
            & (_has(header, PCT_HEADERS[0]) | _has(header, PCT_HEADERS[1])))


def metadata_shaped(header: Column) -> Column:
    return (_has(header, H_GROUPING) & _has(header, H_TIME) & _has(header, H_FIRM)
            & _has(header, H_DEPARTMENT))


def cell(header_name: str, cells: str = "cells", header: str = "header") -> Column:
    """The cell under ``header_name`` (NULL if the header or cell is missing)."""
    idx = F.array_position(F.col(header), header_name)
    return F.when(idx > 0, F.try_element_at(F.col(cells), idx.cast("int")))


def decode_report_cells(rows: DataFrame) -> DataFrame:
    """One row per cell: display text and time text."""
    d = rows.select("report_id", "table_index", "row_no",
                    F.arrays_zip(decode_cells("cells").alias("text"),
                                 decode_time_cells("cells").alias("time_text")).alias("z"))
    return d.select("report_id", "table_index", "row_no",
                    F.posexplode("z").alias("pos", "c")).select(
        "report_id", "table_index", "row_no", F.col("pos").cast("int"),
        F.col("c.text").alias("text"), F.col("c.time_text").alias("time_text"))


def expand_report_rows(rows: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Two-level rows flattened: a parent with children is replaced by them
    (passing down its date), a childless parent stays; ``position`` numbers
    the result per table without gathering a table in one task.  With
    ``tables``, cells are paired with the header: short rows are padded with
    NULL and extra cells dropped."""
    parents = rows.filter(F.col("parent_row_no").isNull()).select(
        "report_id", "table_index", F.col("row_no").alias("p_row"),
        F.try_element_at(decode_cells("cells"), F.lit(2)).alias("parent_date"),
        F.col("cells").alias("p_cells"))
    children = rows.filter(F.col("parent_row_no").isNotNull()).select(
        "report_id", "table_index", F.col("parent_row_no").alias("p_row"), "row_no", "cells")
    with_children = children.join(parents.drop("p_cells"), ["report_id", "table_index", "p_row"])
    childless = parents.join(children.select("report_id", "table_index", "p_row").distinct(),
                             ["report_id", "table_index", "p_row"], "left_anti")
    kept = childless.select("report_id", "table_index", "p_row", F.col("p_row").alias("row_no"),
                            "parent_date", F.col("p_cells").alias("cells"))
    flat = with_children.select("report_id", "table_index", "p_row", "row_no", "parent_date", "cells") \
        .unionByName(kept)
    numbered = sequence_within(flat, ["report_id", "table_index"],
                               [F.col("p_row").asc(), F.col("row_no").asc()], "position")
    if tables is not None:
        width = tables.select("report_id", "table_index", F.size("header").alias("_w"))
        numbered = numbered.join(width, ["report_id", "table_index"], "left").withColumn(
            "cells", F.when(F.col("_w").isNull(), F.col("cells")).otherwise(F.transform(
                F.sequence(F.lit(1), F.greatest(F.col("_w"), F.lit(1))),
                lambda i: F.try_element_at(F.col("cells"), i))))
        numbered = numbered.withColumn("cells", F.when(F.col("_w") == 0, F.array().cast("array<string>"))
                                       .otherwise(F.col("cells")))
    return numbered.select("report_id", "table_index", "position", F.col("row_no").cast("int"),
                           "parent_date", "cells")


def _expanded_with_header(tables: DataFrame, expanded: DataFrame) -> DataFrame:
    return expanded.join(tables.select("report_id", "table_index", "header"),
                         ["report_id", "table_index"])


def decoded_fill_rows(tables: DataFrame, expanded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Expanded rows of fill-shaped tables with their cells decoded once
    (``text``, ``ttext``) and a ``hit`` flag for the fuel-station zone.

    The single Python pass is checkpointed, so choosing the table and
    building readings both read the decoded rows without decoding again.
    """
    fill_tables = tables.filter(fill_shaped(F.col("header")))
    rows = _expanded_with_header(fill_tables, expanded).withColumn("_d", decode_row("cells", zone))
    place = F.array_position(F.col("header"), H_PLACE).cast("int")
    rows = rows.select("*", F.col("_d.text").alias("text"), F.col("_d.time_text").alias("ttext"),
                       F.coalesce(F.try_element_at(F.col("_d.in_zone"), place), F.lit(False)).alias("hit"))
    return rows.drop("_d").checkpoint(eager=True)


def geofence_fills(tables: DataFrame, expanded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Expanded rows of fill-shaped tables whose place cell names the zone."""
    fill_tables = tables.filter(fill_shaped(F.col("header")))
    rows = _expanded_with_header(fill_tables, expanded)
    return (rows.filter(place_in_zone(cell(H_PLACE), zone))
            .select("report_id", "table_index", "position", F.lit(zone).alias("filling_source")))


def pick_report_table(tables: DataFrame, rows: DataFrame, expanded: DataFrame,
                      zone: str = DEFAULT_ZONE, forced_index: int | None = None,
                      decoded: DataFrame | None = None) -> DataFrame:
    """Per report the fill table with most fuel-station hits (lowest index on
    ties); ``error`` when the best has no hit or no table qualifies."""
    reports = tables.select("report_id").distinct()
    with_rows = rows.select("report_id", "table_index").distinct()
    cands = tables.filter(fill_shaped(F.col("header"))).select("report_id", "table_index") \
        .join(with_rows, ["report_id", "table_index"], "left_semi")
    if forced_index is not None:
        cands = cands.filter(F.col("table_index") == forced_index)
    passing = (decoded.filter("hit").select("report_id", "table_index") if decoded is not None
               else geofence_fills(tables, expanded, zone))
    hits = passing.groupBy("report_id", "table_index").agg(F.count(F.lit(1)).alias("hits"))
    scored = cands.join(hits, ["report_id", "table_index"], "left") \
        .withColumn("hits", F.coalesce("hits", F.lit(0)).cast("bigint"))
    best = scored.groupBy("report_id").agg(
        F.max(F.struct(F.col("hits"), (-F.col("table_index")).alias("neg"))).alias("b"))
    out = reports.join(best, "report_id", "left")
    ok = F.coalesce(F.col("b.hits"), F.lit(0)) > 0
    return out.select("report_id",
                      F.when(ok, -F.col("b.neg")).cast("int").alias("table_index"),
                      F.coalesce(F.col("b.hits"), F.lit(0)).cast("bigint").alias("hits"),
                      (~ok).alias("error"))


def split_grouping(text: Column) -> tuple[Column, Column]:
    """``PLATE_TYPE`` (or ``PLATE TYPE``) into plate and vehicle type."""
    s = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{WS_CLASS}+|{WS_CLASS}+$", "")
    by_us = F.split(s, "_", 2)
    by_ws = F.split(s, f"{WS_CLASS}+", 2)

    def strip(c: Column) -> Column:
        return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+$", "")

    plate = F.when(s.contains("_"), strip(by_us[0])).otherwise(strip(by_ws[0]))
    vtype = F.when(s.contains("_"), strip(F.try_element_at(by_us, F.lit(2)))) \
        .otherwise(F.coalesce(strip(F.try_element_at(by_ws, F.lit(2))), F.lit("")))
    return F.when(plate != "", plate), F.when(s != "", vtype)


def risk_zone(pct: Column) -> Column:
    return (F.when(pct.isNull(), F.lit(ZONE_NO_DATA)).when(pct < 20, F.lit(ZONE_CRITICAL))
            .when(pct < 40, F.lit(ZONE_LOW)).when(pct < 70, F.lit(ZONE_NORMAL))
            .otherwise(F.lit(ZONE_HIGH)))


def _meta(c: Column) -> Column:
    s = F.regexp_replace(F.coalesce(c, F.lit("")), f"^{WS_CLASS}+|{WS_CLASS}+$", "")
    return F.when((s != "") & (s != PLACEHOLDER), s)


def unit_directory(units: DataFrame) -> DataFrame:
    """Plate -> firm and department from unit property blocks.

    A field is the ``v`` of the first entry named for it, searching blocks
    ``pflds, profile, flds, aflds`` in that order; blank and ``-----`` are
    absent.  Per plate the unit with the greatest id wins.
    """
    entry = "map<string,struct<n:string,v:string>>"
    blocks = [F.from_json(F.col(b), entry) for b in ("pflds", "profile", "flds", "aflds")]
    entries = F.flatten(F.array(*[F.coalesce(F.map_values(b), F.array().cast("array<struct<n:string,v:string>>"))
                                  for b in blocks]))
    u = units.select("unit_id", "nm", entries.alias("e"))

    def field(name: str) -> Column:
        hit = F.filter(F.col("e"), lambda x: F.trim(x["n"]) == name)
        return _meta(F.try_element_at(hit, F.lit(1))["v"])

    nm = _meta(F.col("nm"))
    nm_plate, _ = split_grouping(nm)
    u = u.select("unit_id", F.coalesce(field("registration_plate"), nm_plate, nm).alias("plate"),
                 field("brand").alias("firm"), field("vehicle_type").alias("department"))
    u = u.filter(F.col("plate").isNotNull())
    best = u.groupBy("plate").agg(F.max_by(F.struct("unit_id", "firm", "department"), "unit_id").alias("b"))
    return best.select("plate", F.col("b.unit_id").alias("unit_id"), "b.firm", "b.department")


def _loose(c: Column) -> Column:
    return F.regexp_replace(F.upper(c), "[^A-ZА-ЯЁ0-9]", "")


def report_metadata(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Firm and department from top-level rows of the report metadata tables."""
    meta_tables = tables.filter(metadata_shaped(F.col("header"))).select("report_id", "table_index", "header")
    top = rows.filter(F.col("parent_row_no").isNull()).join(meta_tables, ["report_id", "table_index"])
    top = top.withColumn("text", decode_cells("cells")).withColumn("ttext", decode_time_cells("cells"))
    plate, _ = split_grouping(cell(H_GROUPING, "text"))
    firm = F.trim(F.coalesce(cell(H_FIRM, "text"), F.lit("")))
    dept = F.trim(F.coalesce(cell(H_DEPARTMENT, "text"), F.lit("")))
    ts = report_time(cell(H_TIME, "ttext"), F.lit(None).cast("string"), TIME_SHIFT_HOURS)
    return (top.select("report_id", "table_index", "row_no", plate.alias("gos_number"),
                       firm.alias("firm"), dept.alias("department"), ts.alias("event_datetime"))
            .filter(F.col("gos_number").isNotNull() & ((F.col("firm") != "") | (F.col("department") != ""))))


def fill_readings(tables: DataFrame, rows: DataFrame, expanded: DataFrame,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Readings of the chosen fill table before enrichment (all columns but
    firm and department)."""
    decoded = decoded_fill_rows(tables, expanded, zone)
    picked = pick_report_table(tables, rows, expanded, zone, decoded=decoded).filter(~F.col("error")) \
        .select("report_id", "table_index")
    x = decoded.join(picked, ["report_id", "table_index"], "left_semi").filter(F.col("hit"))
    gos, vtype = split_grouping(cell(H_GROUPING, "text"))
    ts = report_time(cell(H_TIME, "ttext"), F.col("parent_date"), TIME_SHIFT_HOURS)
    p0, p1 = cell(PCT_HEADERS[0], "text"), cell(PCT_HEADERS[1], "text")
    pct_text = F.when(p0.isNotNull() & (p0 != ""), p0).otherwise(p1)
    pct = first_percent(pct_text, 6, 2)
    out = x.select("report_id", F.col("position").alias("row_number"),
                   gos.alias("gos_number"), vtype.alias("vehicle_type"), ts.alias("event_datetime"),
                   F.lit(zone).alias("filling_source"), pct.alias("fuel_level_before_filling_pct"),
                   F.col("table_index").alias("source_table_index"),
                   _meta(cell(H_FIRM, "text")).alias("row_firm"),
                   _meta(cell(H_DEPARTMENT, "text")).alias("row_department"))
    out = out.filter(F.col("gos_number").isNotNull() & F.col("event_datetime").isNotNull())
    return out.withColumns({
        "event_date": F.to_date("event_datetime"),
        "event_time": F.date_format("event_datetime", "HH:mm:ss"),
        "risk_zone": risk_zone(F.col("fuel_level_before_filling_pct")),
    })


def enrich_org_units(readings: DataFrame, directory: DataFrame, metadata: DataFrame) -> DataFrame:
    """Firm and department per reading: the unit directory (exact plate, else
    the first plate equal on letters and digits), then the report's metadata
    row (same plate and time, else the plate's last row), then the row's own
    cells, then ``-----``.  Each source picks its record first, so a blank
    field does not retry that source's looser key.  Every lookup side is one
    row per key, so the joins never fan out.
    """
    d = directory.select("plate", "firm", "department")
    exact = d.select(F.col("plate").alias("gos_number"),
                     F.struct(F.col("firm").alias("f"), F.col("department").alias("d")).alias("ue"))
    loose = (d.withColumn("k", _loose(F.col("plate"))).groupBy("k")
             .agg(F.min_by(F.struct(F.col("firm").alias("f"), F.col("department").alias("d")),
                           "plate").alias("ul")))
    m_exact = metadata.groupBy("report_id", "gos_number", "event_datetime").agg(
        F.max_by(F.struct(F.col("firm").alias("f"), F.col("department").alias("d")),
                 F.struct("table_index", "row_no")).alias("me"))
    m_last = metadata.groupBy("report_id", "gos_number").agg(
        F.max_by(F.struct(F.col("firm").alias("f"), F.col("department").alias("d")),
                 F.struct("table_index", "row_no")).alias("ml"))
    r = (readings.join(exact, "gos_number", "left")
         .withColumn("k", _loose(F.col("gos_number"))).join(loose, "k", "left").drop("k")
         .join(m_exact, ["report_id", "gos_number", "event_datetime"], "left")
         .join(m_last, ["report_id", "gos_number"], "left"))
    unit = F.when(F.col("ue").isNotNull(), F.col("ue")).otherwise(F.col("ul"))
    meta = F.when(F.col("me").isNotNull(), F.col("me")).otherwise(F.col("ml"))
    firm = F.coalesce(_meta(unit["f"]), _meta(meta["f"]), F.col("row_firm"), F.lit(PLACEHOLDER))
    dept = F.coalesce(_meta(unit["d"]), _meta(meta["d"]), F.col("row_department"), F.lit(PLACEHOLDER))
    return r.withColumn("firm", firm).withColumn("department", dept).drop(
        "ue", "ul", "me", "ml", "row_firm", "row_department")


READING_COLUMNS = ["report_id", "row_number", "event_date", "event_time", "event_datetime",
                   "gos_number", "vehicle_type", "filling_source", "fuel_level_before_filling_pct",
                   "risk_zone", "firm", "department", "source_table_index"]


def tank_risk_readings(tables: DataFrame, rows: DataFrame, units: DataFrame,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    expanded = expand_report_rows(rows)
    readings = fill_readings(tables, rows, expanded, zone)
    enriched = enrich_org_units(readings, unit_directory(units), report_metadata(tables, rows))
    return enriched.select(*READING_COLUMNS)


def risk_zone_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("event_date", "risk_zone").agg(F.count(F.lit(1)).alias("readings"))


def rank_readings(readings: DataFrame) -> DataFrame:
    """``readings`` with ``rank``: numbered per report from the emptiest tank, unknown last."""
    return sequence_within(readings, ["report_id"], [F.col("fuel_level_before_filling_pct").asc_nulls_last(),
                                                     F.col("row_number").asc()], "rank")


def tank_ranking(readings: DataFrame) -> DataFrame:
    return rank_readings(readings).select("report_id", "rank", "row_number", "gos_number", "fuel_level_before_filling_pct")


def upsert_tank_readings(readings: DataFrame, as_of: dt.datetime,
                         previous: DataFrame | None = None) -> DataFrame:
    """Last write wins per (event_datetime, plate): a later report replaces an
    earlier one, and within a report the later row wins."""
    cur = readings.withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz"))
    if previous is not None:
        cur = previous.select(*cur.columns).unionByName(cur)
    payload = F.struct(*[F.col(c) for c in cur.columns if c not in ("event_datetime", "gos_number")])
    best = cur.groupBy("event_datetime", "gos_number").agg(
        F.max_by(payload, F.struct("report_id", "row_number")).alias("b"))
    return best.select("event_datetime", "gos_number", "b.*")


# The user report's headings and the columns below them.
REPORT_HEADINGS = {
    "№": "rank", "Госномер": "gos_number", "Тип техники": "vehicle_type", "Фирма": "firm", "Дирекция": "department",
    "Место заправки": "filling_source", "Дата": "event_date", "Время заправки": "event_time", "Дата и время": "event_datetime",
    "Начальный уровень топлива в баке при въезде на АЗС %": "fuel_level_before_filling_pct", "Зона риска": "risk_zone",
    "Источник": "source_label",
}
SOURCE_LABEL = "Wialon group report / "


def tank_report(readings: DataFrame, tables: DataFrame) -> DataFrame:
    """Each report's readings as the user report lists them, emptiest tank first."""
    names = (tables.groupBy("report_id", F.col("table_index").alias("source_table_index"))
             .agg(F.min("table_name").alias("table_name")))
    return (rank_readings(readings).join(names, ["report_id", "source_table_index"], "left")
            .withColumn("source_label", F.concat(F.lit(SOURCE_LABEL), F.coalesce("table_name", F.lit(""))))
            .select("report_id", *REPORT_HEADINGS.values()))


def export_tank_report(report: DataFrame, csv_path: str, json_path: str) -> None:
    """One ``;``-separated CSV with headings and one JSON-lines file per report, in rank order."""
    files = report.repartition("report_id").sortWithinPartitions("report_id", "rank")
    (files.select("report_id", *[F.col(c).alias(heading) for heading, c in REPORT_HEADINGS.items()])
     .write.mode("errorifexists").partitionBy("report_id")
     .options(sep=";", header=True, encoding="UTF-8", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(csv_path))
    files.write.mode("errorifexists").partitionBy("report_id").json(json_path)


def tank_level_trend(table: DataFrame) -> DataFrame:
    """Per vehicle and day the lowest level before filling, and its change since the last such day."""
    days = (table.where(F.col("fuel_level_before_filling_pct").isNotNull())
            .groupBy("gos_number", F.to_date("event_datetime").alias("event_date"))
            .agg(F.count("*").alias("readings"), F.min("fuel_level_before_filling_pct").alias("lowest_pct")))
    last = F.lag("lowest_pct").over(Window.partitionBy("gos_number").orderBy("event_date"))
    return days.withColumn("change_pct", (F.col("lowest_pct") - last).cast("decimal(7,2)"))


def zone_counts_text(counts: DataFrame) -> DataFrame:
    """One printable line per report day: critical, low and no-data readings."""
    pivot = counts.groupBy("event_date").agg(
        F.sum(F.when(F.col("risk_zone") == ZONE_CRITICAL, F.col("readings")).otherwise(0)).alias("critical"),
        F.sum(F.when(F.col("risk_zone") == ZONE_LOW, F.col("readings")).otherwise(0)).alias("low"),
        F.sum(F.when(F.col("risk_zone") == ZONE_NO_DATA, F.col("readings")).otherwise(0)).alias("no_data"))
    return pivot.select("event_date", F.format_string(
        "%s: critical=%d, low=%d, no data=%d", F.col("event_date").cast("string"),
        F.col("critical"), F.col("low"), F.col("no_data")).alias("line"))


def write_tank_table(table: DataFrame, path: str) -> None:
    """Replace the report days present in ``table`` in the tank dashboard table."""
    (table.withColumn("event_date", F.to_date("event_datetime"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


# -- SQL restatements (DuckDB, tables registered as views under their names) ----

def _unit_directory_sql() -> str:
    entry = "MAP(VARCHAR, STRUCT(n VARCHAR, v VARCHAR))"
    blocks = " || ".join(f"coalesce(map_values(TRY_CAST(CAST({b} AS JSON) AS {entry})), [])"
                         for b in ("pflds", "profile", "flds", "aflds"))

    def meta(expr: str) -> str:
        t = f"trim(coalesce({expr}, ''))"
        return f"(CASE WHEN {t} NOT IN ('', '-----') THEN {t} END)"

    def field(name: str) -> str:
        return meta(f"list_filter(e, lambda x: trim(x.n) = '{name}')[1].v")

    nm = meta("nm")
    nm_plate = (f"nullif(trim(CASE WHEN contains({nm}, '_') THEN split_part({nm}, '_', 1) "
                f"ELSE regexp_extract({nm}, '^(\\S+)', 1) END), '')")
    return f"""
WITH u AS (SELECT unit_id, nm, {blocks} AS e FROM units),
f AS (
  SELECT unit_id, coalesce({field('registration_plate')}, {nm_plate}, {nm}) AS plate,
         {field('brand')} AS firm, {field('vehicle_type')} AS department
  FROM u
)
SELECT plate, unit_id, firm, department FROM f WHERE plate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plate ORDER BY unit_id DESC) = 1
"""


UNIT_DIRECTORY_SQL = _unit_directory_sql()

EXPAND_REPORT_ROWS_SQL = """
WITH parents AS (
  SELECT report_id, table_index, row_no AS p_row, cells AS p_cells,
         json_extract_string(cells[2], '$') AS parent_date
  FROM report_rows WHERE parent_row_no IS NULL
),
children AS (SELECT report_id, table_index, parent_row_no AS p_row, row_no, cells FROM report_rows
             WHERE parent_row_no IS NOT NULL),
flat AS (
  SELECT c.report_id, c.table_index, c.p_row, c.row_no, p.parent_date, c.cells
  FROM children c JOIN parents p USING (report_id, table_index, p_row)
  UNION ALL
  SELECT p.report_id, p.table_index, p.p_row, p.p_row, p.parent_date, p.p_cells FROM parents p
  WHERE NOT EXISTS (SELECT 1 FROM children c WHERE c.report_id = p.report_id
                    AND c.table_index = p.table_index AND c.p_row = p.p_row)
)
SELECT f.report_id, f.table_index,
       CAST(row_number() OVER (PARTITION BY f.report_id, f.table_index ORDER BY f.p_row, f.row_no) AS INTEGER)
         AS position,
       CAST(f.row_no AS INTEGER) AS row_no, f.parent_date,
       CASE WHEN t.header IS NULL THEN f.cells
            ELSE list_transform(range(1, greatest(len(t.header), 1) + 1), lambda i: f.cells[i]) END AS cells
FROM flat f LEFT JOIN report_tables t USING (report_id, table_index)
"""
