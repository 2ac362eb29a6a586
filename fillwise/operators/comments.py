"""Per-vehicle monthly comments: edits folded into a table, attached to the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.plates import clean_plate
from ..functions.text import strip_ws

MAX_COMMENT_CHARS = 4000
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def checked_edits(edits: DataFrame) -> DataFrame:
    """Edits with clean plate, trimmed month and text, and a reject reason."""
    ym = strip_ws(F.coalesce(F.col("year_month"), F.lit("")))
    raw = F.coalesce(F.col("comment"), F.lit(""))
    e = edits.select("edit_id", "edited_at", clean_plate("plate").alias("plate"),
                     ym.alias("year_month"), raw.alias("raw"), strip_ws(raw).alias("text"))
    reason = (F.when(F.col("plate").isNull(), F.lit("no_plate"))
              .when(~F.col("year_month").rlike(MONTH_PATTERN), F.lit("bad_month"))
              .when(F.length("raw") > MAX_COMMENT_CHARS, F.lit("too_long")))
    return e.withColumn("reject_reason", reason)


def upsert_comments(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply edits in ``edit_id`` order; returns (comment table, rejected edits).

    Blank text deletes; ``created_at`` is the time of the insert that created
    the surviving row, ``updated_at`` that of the last accepted edit.
    """
    e = checked_edits(edits)
    ok = e.filter(F.col("reject_reason").isNull())
    key = Window.partitionBy("plate", "year_month")
    ok = ok.withColumns({
        "_last_id": F.max("edit_id").over(key),
        "_last_delete": F.coalesce(F.max(F.when(F.col("text") == "", F.col("edit_id"))).over(key),
                                   F.lit(-1).cast("bigint")),
    })
    live = ok.filter(F.col("edit_id") > F.col("_last_delete"))
    table = live.groupBy("plate", "year_month").agg(
        F.max_by("text", "edit_id").alias("comment"),
        F.min_by("edited_at", "edit_id").alias("created_at"),
        F.max_by("edited_at", "edit_id").alias("updated_at"))
    rejects = e.filter(F.col("reject_reason").isNotNull()).select(
        "edit_id", "plate", "year_month", "reject_reason")
    return table, rejects


def month_comments(summary: DataFrame, comments: DataFrame) -> DataFrame:
    """Summary rows with the comment of the same plate and month (or NULL)."""
    return (summary.select("year_month", "plate", "status")
            .join(comments.select("year_month", "plate", "comment"), ["year_month", "plate"], "left"))


def write_comments(table: DataFrame, rejects: DataFrame, path: str, rejects_path: str) -> None:
    """The comment table and the rejected edits with their reasons (new tables)."""
    table.write.mode("errorifexists").parquet(path)
    rejects.write.mode("errorifexists").parquet(rejects_path)


def _comments_sql() -> str:
    from .sqltext import clean_plate_sql
    return f"""
WITH e AS (
  SELECT edit_id, edited_at, {clean_plate_sql('plate')} AS plate, trim(coalesce(year_month, '')) AS year_month,
         coalesce(comment, '') AS raw, trim(coalesce(comment, '')) AS text
  FROM comment_edits
),
ok AS (
  SELECT * FROM e
  WHERE plate IS NOT NULL AND regexp_full_match(year_month, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND length(raw) <= 4000
),
marked AS (
  SELECT *, max(CASE WHEN text = '' THEN edit_id END) OVER (PARTITION BY plate, year_month) AS last_delete FROM ok
)
SELECT plate, year_month, arg_max(text, edit_id) AS comment, arg_min(edited_at, edit_id) AS created_at,
       arg_max(edited_at, edit_id) AS updated_at
FROM marked WHERE edit_id > coalesce(last_delete, -1)
GROUP BY plate, year_month
"""


UPSERT_COMMENTS_SQL = _comments_sql()


def _month_comments_sql() -> str:
    from .sqltext import ledger_cte, summary_cte
    body = _comments_sql().strip()
    assert body.startswith("WITH ")
    comments_ctes, final_select = body[len("WITH "):].split("\nSELECT ", 1)
    return f"""
WITH {ledger_cte()}, {summary_cte()}, {comments_ctes.rstrip().rstrip(',')},
comments AS (SELECT {final_select})
SELECT s.year_month, s.plate, s.status, c.comment
FROM summary s LEFT JOIN comments c ON s.plate = c.plate AND s.year_month = c.year_month
"""


MONTH_COMMENTS_SQL = _month_comments_sql()
