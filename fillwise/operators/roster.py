"""Dated driver rosters and nearest-roster attribution.

Roster workbooks arrive as cell rows ``(file_name, sheet_name, row_no, cells)``.
Each sheet's header row is found among rows 2, 1, 0, columns are mapped by
alias, and every later row with a plate becomes one dated roster entry.  Usage
is attributed to the roster dated nearest to a vehicle's last fill, before or
after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.plates import clean_plate
from ..functions.text import WS_CLASS

# Sheets that hold the roster, and the header aliases of each field in priority order.
ROSTER_SHEETS = ("Список легкового автотранспорта", "Подменные Yedekler")
ROSTER_ALIASES = {
    "plate": ["Гос рег знак / PLAKA", "PLAKA", "Plaka", "Гос рег знак"],
    "vehicle_model": ["Марка, модель / Marka, model", "Marka, model", "Марка, модель"],
    "grade": ["Грейд / SCALA", "SCALA", "Scala", "Грейд"],
    "user_name": ["Пользователь / KULLANICI", "KULLANICI", "Kullanıcı", "Пользователь"],
    "position": ["Должность / GÖREVİ", "GÖREVİ", "Görevi", "Должность"],
    "directorate": ["Дирекция / Directorate", "Directorate", "Дирекция"],
}
HEADER_ROWS = (2, 1, 0)
ROSTER_FIELDS = ("vehicle_model", "grade", "user_name", "position", "directorate")
# A roster without a date sorts as the earliest possible day.
EARLIEST_DAY = "0001-01-01"


def canonical_header(col: Column) -> Column:
    """White space collapsed and trimmed, as headers are compared."""
    return F.regexp_replace(F.regexp_replace(col, f"{WS_CLASS}+", " "), "^ | $", "")


def _first_index(canon: Column, aliases: list[str]) -> Column:
    """1-based position of the first header cell matching any alias, else 0."""
    return F.array_position(F.transform(canon, lambda c: F.coalesce(c.isin(aliases), F.lit(False))), True)


def roster_history(cells: DataFrame, sheets=ROSTER_SHEETS) -> DataFrame:
    """Dated roster entries from workbook cells.

    Per sheet the header is the first of rows 2, 1, 0 that has a plate column
    and, below it, a row with a clean plate.  Header candidates are at most
    three rows per sheet; joining them to the data rows fans out by at most
    three, and adaptive skew handling splits any very large sheet.
    """
    rows = cells.filter(F.col("sheet_name").isin(list(sheets)))
    canon = F.transform(F.col("cells"), canonical_header)
    headers = (rows.filter(F.col("row_no").isin(list(HEADER_ROWS)))
               .select("file_name", "sheet_name", F.col("row_no").alias("header_row"),
                       *[_first_index(canon, a).alias(f"{k}_idx") for k, a in ROSTER_ALIASES.items()])
               .filter(F.col("plate_idx") > 0))
    data = rows.select("file_name", "sheet_name", "row_no", "cells")
    cand = data.join(headers, ["file_name", "sheet_name"]).filter(F.col("row_no") > F.col("header_row"))

    def field(name: str) -> Column:
        idx = F.col(f"{name}_idx")
        return F.when(idx > 0, F.try_element_at(F.col("cells"), idx.cast("int")))

    cand = cand.withColumn("plate", clean_plate(field("plate"))).filter(F.col("plate").isNotNull())
    best = (cand.groupBy("file_name", "sheet_name").agg(F.max("header_row").alias("header_row")))
    chosen = cand.join(best, ["file_name", "sheet_name", "header_row"], "left_semi")
    date_text = F.regexp_extract("file_name", r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})", 1)
    return chosen.select(
        "plate", *[field(f).alias(f) for f in ROSTER_FIELDS],
        F.when(date_text != "", F.try_to_date(date_text, "dd.MM.yyyy")).alias("roster_date"),
        F.col("file_name").alias("driver_file_name"),
        F.col("sheet_name").alias("driver_sheet_name"),
        F.col("row_no").cast("int"))


def nearest_roster(targets: DataFrame, roster: DataFrame, key_cols: list[str],
                   ref_col: str = "ref_dt") -> DataFrame:
    """For each target row pick the roster entry of its plate dated nearest to
    the calendar day of ``ref_col``, before or after.

    Order: smallest absolute day gap; past or same day before future; later
    roster date; greater file name; greater sheet name; smaller row number.
    A NULL roster date counts as the earliest day; a NULL fill time picks the
    latest roster.  Targets without a roster entry keep NULL fields.

    The join runs after aggregation, so its size is vehicle-months times the
    roster versions of a plate.
    """
    r = roster.select("plate", *ROSTER_FIELDS, "roster_date", "driver_file_name",
                      "driver_sheet_name", F.col("row_no").alias("roster_row_no"))
    t = targets.select(*key_cols, "plate", ref_col)
    j = t.join(r, "plate", "left")
    rdate = F.coalesce(F.col("roster_date"), F.to_date(F.lit(EARLIEST_DAY)))
    ref = F.to_date(F.col(ref_col))
    gap = F.datediff(rdate, ref)
    order = [
        F.when(ref.isNull(), F.lit(0)).otherwise(F.abs(gap)).asc(),
        F.when(ref.isNull(), F.lit(0)).otherwise(F.when(gap > 0, 1).otherwise(0)).asc(),
        rdate.desc(), F.col("driver_file_name").desc(), F.col("driver_sheet_name").desc(),
        F.col("roster_row_no").asc(),
    ]
    w = Window.partitionBy(*key_cols, "plate").orderBy(*order)
    picked = j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return picked.drop("_rn", "roster_row_no", ref_col)


def driver_attribution(summary: DataFrame, roster: DataFrame) -> DataFrame:
    """Driver of each vehicle-month from the roster nearest its last fill."""
    targets = summary.select("year_month", "plate", F.col("last_event_dt").alias("ref_dt"))
    return nearest_roster(targets, roster, ["year_month"]).select(
        "year_month", "plate", "user_name", "position", "directorate", "roster_date",
        "driver_file_name", "driver_sheet_name", "vehicle_model", "grade")


def roster_gaps(totals: DataFrame, roster: DataFrame, max_gap_days: int) -> DataFrame:
    """Vehicle-months whose nearest dated roster lies more than ``max_gap_days`` from
    the day of the last fill.  Vehicles in no dated roster give no row."""
    last = totals.select("year_month", "plate", F.to_date("last_event_dt").alias("last_fill_date"))
    nearest = nearest_roster(last, roster.where(F.col("roster_date").isNotNull()), ["year_month"], "last_fill_date")
    gap = F.abs(F.datediff("last_fill_date", "roster_date"))
    return (last.join(nearest, ["year_month", "plate"]).withColumn("gap_days", gap).where(F.col("gap_days") > max_gap_days)
            .select("year_month", "plate", "last_fill_date", "roster_date", "gap_days", "user_name", "driver_file_name"))


def roster_periods(roster: DataFrame) -> DataFrame:
    """The roster as periods of validity: any date finds a vehicle's driver by a range lookup.

    Every date belongs to the roster nearest to it, the earlier one if it lies halfway between
    two.  The first period of a plate is open to the past and the last to the future.  Undated
    rows count only for plates without a dated one.
    """
    same_day = Window.partitionBy("plate", "roster_date").orderBy(
        F.col("driver_file_name").desc(), F.col("driver_sheet_name").desc(), F.col("row_no").asc())
    one = roster.withColumn("_rn", F.row_number().over(same_day)).where("_rn = 1")
    by_date = Window.partitionBy("plate").orderBy(F.col("roster_date").asc_nulls_first())
    neighbours = one.withColumns({"_before": F.lag("roster_date").over(by_date), "_after": F.lead("roster_date").over(by_date)})

    def last_day(earlier: str, later: str) -> Column:
        return F.date_add(earlier, F.floor(F.datediff(later, earlier) / 2).cast("int"))

    return neighbours.where(F.col("roster_date").isNotNull() | F.col("_after").isNull()).select(
        "plate", "roster_date", F.date_add(last_day("_before", "roster_date"), 1).alias("valid_from"),
        last_day("roster_date", "_after").alias("valid_to"), "user_name", "position", "directorate",
        "driver_file_name", "driver_sheet_name")


def write_roster(roster: DataFrame, path: str) -> None:
    """The roster as a dated dimension table (a new table per build)."""
    roster.write.mode("errorifexists").parquet(path)


# -- SQL restatements (DuckDB, tables registered as views under their names) ----

def _roster_sql() -> str:
    from .sqltext import clean_plate_sql

    def quoted(values) -> str:
        return ", ".join("'" + v.replace("'", "''") + "'" for v in values)

    canon = "trim(regexp_replace(coalesce(c, ''), '\\s+', ' ', 'g'))"
    idx = ",\n    ".join(
        f"coalesce(list_position(list_transform(cells, lambda c: {canon} IN ({quoted(a)})), true), 0) AS {k}_idx"
        for k, a in ROSTER_ALIASES.items())
    fields = ",\n       ".join(f"CASE WHEN {f}_idx > 0 THEN cells[{f}_idx] END AS {f}" for f in ROSTER_FIELDS)
    return f"""
r AS (SELECT * FROM roster_cells WHERE sheet_name IN ({quoted(ROSTER_SHEETS)})),
h AS (
  SELECT file_name, sheet_name, row_no AS header_row,
    {idx}
  FROM r WHERE row_no IN (0, 1, 2)
),
cand AS (
  SELECT d.file_name, d.sheet_name, d.row_no, d.cells, h.* EXCLUDE (file_name, sheet_name),
         {clean_plate_sql('d.cells[h.plate_idx]')} AS plate
  FROM r d JOIN h ON d.file_name = h.file_name AND d.sheet_name = h.sheet_name
  WHERE h.plate_idx > 0 AND d.row_no > h.header_row
),
valid AS (SELECT * FROM cand WHERE plate IS NOT NULL),
best AS (SELECT file_name, sheet_name, max(header_row) AS header_row FROM valid GROUP BY 1, 2),
roster AS (
  SELECT plate,
       {fields},
       CAST(try_strptime(nullif(regexp_extract(file_name, '([0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}})', 1), ''),
                         '%d.%m.%Y') AS DATE) AS roster_date,
       file_name AS driver_file_name, sheet_name AS driver_sheet_name, CAST(row_no AS INTEGER) AS row_no
  FROM valid JOIN best USING (file_name, sheet_name, header_row)
)"""


ROSTER_HISTORY_SQL = f"WITH {_roster_sql()} SELECT * FROM roster"


def _attribution_sql() -> str:
    from .sqltext import ledger_cte, summary_cte
    return f"""
WITH {ledger_cte()}, {summary_cte()}, {_roster_sql()},
picks AS (
  SELECT s.year_month, s.plate, r.user_name, r.position, r.directorate, r.roster_date,
         r.driver_file_name, r.driver_sheet_name,
         row_number() OVER (
           PARTITION BY s.year_month, s.plate
           ORDER BY abs(date_diff('day', CAST(s.last_event_dt AS DATE),
                                  coalesce(r.roster_date, DATE '0001-01-01'))),
                    CASE WHEN coalesce(r.roster_date, DATE '0001-01-01') > CAST(s.last_event_dt AS DATE)
                         THEN 1 ELSE 0 END,
                    coalesce(r.roster_date, DATE '0001-01-01') DESC, r.driver_file_name DESC,
                    r.driver_sheet_name DESC, r.row_no) AS rn
  FROM summary s LEFT JOIN roster r ON s.plate = r.plate
)
SELECT year_month, plate, user_name, position, directorate, roster_date, driver_file_name, driver_sheet_name
FROM picks WHERE rn = 1
"""


DRIVER_ATTRIBUTION_SQL = _attribution_sql()

ROSTER_PERIODS_SQL = f"""
WITH roster AS ({ROSTER_HISTORY_SQL}),
one AS (
  SELECT * FROM roster
  QUALIFY row_number() OVER (PARTITION BY plate, roster_date
                             ORDER BY driver_file_name DESC, driver_sheet_name DESC, row_no) = 1
),
usable AS (
  SELECT o.* FROM one o
  WHERE roster_date IS NOT NULL OR NOT EXISTS (SELECT 1 FROM one d WHERE d.plate = o.plate AND d.roster_date IS NOT NULL)
),
near AS (
  SELECT u.*, (SELECT max(b.roster_date) FROM usable b WHERE b.plate = u.plate AND b.roster_date < u.roster_date) AS before_date,
         (SELECT min(a.roster_date) FROM usable a WHERE a.plate = u.plate AND a.roster_date > u.roster_date) AS after_date
  FROM usable u
)
SELECT plate, roster_date, before_date + CAST((roster_date - before_date) // 2 + 1 AS INTEGER) AS valid_from,
       roster_date + CAST((after_date - roster_date) // 2 AS INTEGER) AS valid_to,
       user_name, position, directorate, driver_file_name, driver_sheet_name
FROM near
"""
