"""Monthly usage per vehicle graded against its limits, and the views built on it.

The monthly summary is the flagship: scoped ledger rows are totalled per plate
and month with one partial + final aggregation, joined to the (much smaller)
limits dimension, and graded with native expressions.  Everything downstream -
alerts, KPIs, top consumers, the limits register - reads the summary, which is
one row per vehicle-month and therefore never skewed, whatever a single plate
holds in the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import half_up_pct
from ..functions.plates import clean_plate
from .sqltext import ledger_cte, pct_sql, summary_cte

# Litres allowed for any limit that is not set.
DEFAULT_LIMIT_LITERS = 300
BUCKETS = ("combined", "turpak", "cards")
SOURCES = ("petrol", "shell_excel", "turpak")
STATUS_RANK = {"OK": 0, "WARNING": 1, "CRITICAL": 2, "EXCEEDED": 3, "UNLIMITED": 4}

LITERS = "decimal(22,3)"
MONEY = "decimal(24,2)"
PCT = "decimal(12,2)"
REMAINING = "decimal(22,2)"
LIMIT = "decimal(12,2)"


def _zero(t: str) -> Column:
    return F.lit(0).cast(t)


def monthly_vehicle_totals(scoped: DataFrame) -> DataFrame:
    """Per year_month and clean plate: count, last fill, litres per source,
    money and the sorted distinct sources."""
    liters_zero = _zero("decimal(12,3)")

    def by_source(name: str) -> Column:
        return F.sum(F.when(F.col("source") == name, F.col("liters")).otherwise(liters_zero))

    agg = scoped.groupBy("year_month", "plate").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.max("event_dt").alias("last_event_dt"),
        by_source("turpak").alias("turpak_liters"),
        by_source("shell_excel").alias("shell_liters"),
        by_source("petrol").alias("petrol_liters"),
        F.sum("liters").alias("total_liters"),
        F.sum(F.coalesce(F.col("amount_try"), _zero("decimal(14,2)"))).alias("total_amount_try"),
        F.array_join(F.sort_array(F.collect_set("source")), ", ").alias("sources"),
    )
    return agg.select(
        "year_month", "plate", "tx_count", "last_event_dt",
        F.col("turpak_liters").cast(LITERS), F.col("shell_liters").cast(LITERS),
        F.col("petrol_liters").cast(LITERS),
        (F.col("shell_liters") + F.col("petrol_liters")).cast(LITERS).alias("cards_liters"),
        F.col("total_liters").cast(LITERS), F.col("total_amount_try").cast(MONEY), "sources")


def total_changes(changes: DataFrame) -> DataFrame:
    """What signed ledger changes (``sign`` 1 or -1) add to the totals of each vehicle-month."""
    sign = F.col("sign")

    def signed(value: Column, t: str) -> Column:
        return F.sum(F.when(sign == 1, value).otherwise(-value)).cast(t)

    sums = []
    for source in SOURCES:
        own = F.when(F.col("source") == source, F.col("liters")).otherwise(_zero("decimal(12,3)"))
        sums += [signed(own, LITERS).alias(f"{source}_liters"),
                 F.sum(F.when(F.col("source") == source, sign).otherwise(0)).alias(f"{source}_count")]
    return changes.groupBy("year_month", "plate").agg(
        F.sum(sign).alias("tx_count"), F.max(F.when(sign == 1, F.col("event_dt"))).alias("last_event_dt"), *sums,
        signed(F.col("liters"), LITERS).alias("total_liters"),
        signed(F.coalesce("amount_try", _zero("decimal(14,2)")), MONEY).alias("total_amount_try"))


def add_up_changes(parts: DataFrame) -> DataFrame:
    """The rows of ``monthly_vehicle_totals`` from all results of ``total_changes`` so far.

    Only ``last_event_dt`` cannot be taken back: it is the latest fill ever stored, even if a
    provider's earlier row has since moved that fill to another time.
    """
    summed = [c for c in parts.columns if c.endswith(("_liters", "_count")) or c == "total_amount_try"]
    t = parts.groupBy("year_month", "plate").agg(F.max("last_event_dt").alias("last_event_dt"), *[F.sum(c).alias(c) for c in summed])
    names = [F.when(F.col(f"{s}_count") > 0, F.lit(s)) for s in SOURCES]
    return t.where("tx_count > 0").select(
        "year_month", "plate", "tx_count", "last_event_dt", F.col("turpak_liters").cast(LITERS),
        F.col("shell_excel_liters").cast(LITERS).alias("shell_liters"), F.col("petrol_liters").cast(LITERS),
        (F.col("shell_excel_liters") + F.col("petrol_liters")).cast(LITERS).alias("cards_liters"),
        F.col("total_liters").cast(LITERS), F.col("total_amount_try").cast(MONEY), F.concat_ws(", ", *names).alias("sources"))


def effective_limits(limits: DataFrame) -> DataFrame:
    """One limits row per clean plate (latest ``updated_at``, then the greatest
    stored spelling), with the stored mode lower-cased."""
    cleaned = limits.withColumn("clean", clean_plate("plate")).filter(F.col("clean").isNotNull())
    w = Window.partitionBy("clean").orderBy(F.col("updated_at").desc_nulls_last(), F.col("plate").desc())
    picked = cleaned.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return picked.select(
        F.col("clean").alias("plate"),
        F.lower("limit_mode").alias("limit_mode"),
        F.col("unlimited"),
        F.col("combined_limit_liters"), F.col("turpak_limit_liters"), F.col("cards_limit_liters"))


def grade(pct: Column) -> Column:
    """EXCEEDED at >= 100, CRITICAL at >= 90, WARNING at >= 80, else OK."""
    return (F.when(pct >= 100, F.lit("EXCEEDED")).when(pct >= 90, F.lit("CRITICAL"))
            .when(pct >= 80, F.lit("WARNING")).otherwise(F.lit("OK")))


def _rank(status: Column) -> Column:
    return (F.when(status == "EXCEEDED", 3).when(status == "CRITICAL", 2)
            .when(status == "WARNING", 1).otherwise(0))


def grade_summary(totals: DataFrame, limits: DataFrame,
                  default_limit: float = DEFAULT_LIMIT_LITERS) -> DataFrame:
    """Join totals to limits and grade every bucket (all 26 summary columns).

    The limits side is one row per vehicle; the join type is left to adaptive
    execution, which broadcasts it when its measured size is small and falls
    back to a sort-merge join otherwise.
    """
    lim = effective_limits(limits)
    j = totals.join(lim, "plate", "left")
    default = F.lit(default_limit).cast(LIMIT)
    j = j.withColumns({
        "limit_mode": F.coalesce(F.col("limit_mode"), F.lit("combined")),
        "unlimited": F.coalesce(F.col("unlimited"), F.lit(False)),
        "combined_limit_liters": F.coalesce(F.col("combined_limit_liters"), default).cast(LIMIT),
        "turpak_limit_liters": F.coalesce(F.col("turpak_limit_liters"), default).cast(LIMIT),
        "cards_limit_liters": F.coalesce(F.col("cards_limit_liters"), default).cast(LIMIT),
    })
    used = {"combined": "total_liters", "turpak": "turpak_liters", "cards": "cards_liters"}
    cols = {}
    for b in BUCKETS:
        limit = F.col(f"{b}_limit_liters")
        cols[f"{b}_remaining_liters"] = F.round(limit - F.col(used[b]), 2).cast(REMAINING)
        cols[f"{b}_usage_pct"] = half_up_pct(F.col(used[b]), limit)
    j = j.withColumns(cols)

    t_grade, c_grade = grade(F.col("turpak_usage_pct")), grade(F.col("cards_usage_pct"))
    comb_grade = grade(F.col("combined_usage_pct"))
    separate = F.col("limit_mode") == "separate"
    sep_status = F.when(_rank(c_grade) > _rank(t_grade), c_grade).otherwise(t_grade)
    sep_bucket = (F.when(_rank(t_grade) >= _rank(c_grade),
                         F.when(_rank(t_grade) > 0, F.lit("turpak")))
                  .otherwise(F.lit("cards")))
    unlimited = F.col("unlimited")
    null_s = F.lit(None).cast("string")
    j = j.withColumns({
        "status": F.when(unlimited, F.lit("UNLIMITED")).when(separate, sep_status).otherwise(comb_grade),
        "worst_bucket": (F.when(unlimited, null_s).when(separate, sep_bucket)
                         .otherwise(F.when(comb_grade != "OK", F.lit("combined")))),
        "display_usage_pct": (F.when(unlimited, _zero(PCT))
                              .when(separate, F.greatest("turpak_usage_pct", "cards_usage_pct"))
                              .otherwise(F.col("combined_usage_pct"))).cast(PCT),
        "display_remaining_liters": (F.when(unlimited, F.lit(None).cast(REMAINING))
                                     .when(separate, F.least("turpak_remaining_liters",
                                                             "cards_remaining_liters"))
                                     .otherwise(F.col("combined_remaining_liters"))).cast(REMAINING),
    })
    return j.select(
        "year_month", "plate", "tx_count", "sources", "last_event_dt",
        "turpak_liters", "shell_liters", "petrol_liters", "cards_liters", "total_liters",
        "total_amount_try", "limit_mode", "unlimited",
        "combined_limit_liters", "combined_remaining_liters", "combined_usage_pct",
        "turpak_limit_liters", "turpak_remaining_liters", "turpak_usage_pct",
        "cards_limit_liters", "cards_remaining_liters", "cards_usage_pct",
        "display_usage_pct", "display_remaining_liters", "status", "worst_bucket")


def fleet_kpis(summary: DataFrame) -> DataFrame:
    """One headline row per month."""
    limited = F.col("status") != "UNLIMITED"
    agg = summary.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("total_liters").alias("total_liters"),
        F.sum("turpak_liters").alias("turpak_liters"),
        F.sum("shell_liters").alias("shell_liters"),
        F.sum("petrol_liters").alias("petrol_liters"),
        F.count_if(F.col("status").isin("WARNING", "CRITICAL", "EXCEEDED")).alias("near_limit"),
        F.count_if(F.col("status").isin("CRITICAL", "EXCEEDED")).alias("critical"),
        F.count_if(F.col("status") == "EXCEEDED").alias("exceeded"),
        F.sum(F.when(limited, F.col("total_liters"))).alias("_used"),
        F.sum(F.when(limited, F.col("combined_limit_liters"))).alias("_limit"),
    )
    util = F.when(F.coalesce(F.col("_limit"), F.lit(0)) != 0, half_up_pct(F.col("_used"), F.col("_limit")))
    return agg.select(
        "year_month", "vehicles",
        *[F.col(c).cast(LITERS).alias(c) for c in
          ("total_liters", "turpak_liters", "shell_liters", "petrol_liters")],
        "near_limit", "critical", "exceeded", util.cast(PCT).alias("utilisation_pct"))


def top_consumers(summary: DataFrame, n: int = 8) -> DataFrame:
    """Per month the ``n`` biggest consumers among limited vehicles, with their
    share of the leader floored at 3 percent.

    ``row_number() <= n`` lets Spark cut each partition to ``n`` rows per month
    before the shuffle, so a month never gathers more than ``n`` rows per task.
    """
    limited = summary.filter(~F.col("unlimited"))
    w = Window.partitionBy("year_month").orderBy(F.col("total_liters").desc(), F.col("plate").asc())
    ranked = limited.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    ranked = ranked.withColumn("_leader", F.max("total_liters").over(Window.partitionBy("year_month")))
    share = F.when(F.col("_leader") > 0,
                   F.greatest(half_up_pct(F.col("total_liters"), F.col("_leader")),
                              F.lit(3).cast(PCT))).otherwise(F.lit(3).cast(PCT))
    share = F.when(F.col("rank") == 1, F.when(F.col("_leader") > 0, F.lit(100).cast(PCT))
                   .otherwise(F.lit(3).cast(PCT))).otherwise(share)
    return ranked.select("year_month", F.col("rank").cast("int"), "plate", "total_liters",
                         share.cast(PCT).alias("share_pct"))


# -- SQL restatements (DuckDB, tables registered as views under their names) ----


MONTHLY_VEHICLE_TOTALS_SQL = f"WITH {ledger_cte()}, {summary_cte()} SELECT * FROM totals"

MONTHLY_SUMMARY_SQL = f"""
WITH {ledger_cte()}, {summary_cte()}
SELECT year_month, plate, total_liters, limit_mode, unlimited, combined_limit_liters, combined_usage_pct,
       combined_remaining_liters, turpak_usage_pct, cards_usage_pct, display_usage_pct,
       display_remaining_liters, status, worst_bucket
FROM summary
"""

FLEET_KPIS_SQL = f"""
WITH {ledger_cte()}, {summary_cte()},
k AS (
  SELECT year_month, count(*) AS vehicles,
         CAST(sum(total_liters) AS DECIMAL(22,3)) AS total_liters,
         CAST(sum(turpak_liters) AS DECIMAL(22,3)) AS turpak_liters,
         CAST(sum(shell_liters) AS DECIMAL(22,3)) AS shell_liters,
         CAST(sum(petrol_liters) AS DECIMAL(22,3)) AS petrol_liters,
         count(*) FILTER (WHERE status IN ('WARNING', 'CRITICAL', 'EXCEEDED')) AS near_limit,
         count(*) FILTER (WHERE status IN ('CRITICAL', 'EXCEEDED')) AS critical,
         count(*) FILTER (WHERE status = 'EXCEEDED') AS exceeded,
         sum(total_liters) FILTER (WHERE status <> 'UNLIMITED') AS used,
         sum(combined_limit_liters) FILTER (WHERE status <> 'UNLIMITED') AS lim
  FROM summary GROUP BY year_month
)
SELECT * EXCLUDE (used, lim),
       CASE WHEN coalesce(lim, 0) <> 0 THEN {pct_sql('used', 'lim')} END AS utilisation_pct
FROM k
"""

TOP_CONSUMERS_SQL = f"""
WITH {ledger_cte()}, {summary_cte()},
r AS (
  SELECT year_month, plate, total_liters,
         CAST(row_number() OVER (PARTITION BY year_month ORDER BY total_liters DESC, plate) AS INTEGER) AS rank,
         max(total_liters) OVER (PARTITION BY year_month) AS leader
  FROM summary WHERE status <> 'UNLIMITED'
)
SELECT year_month, rank, plate, total_liters,
       CASE WHEN rank = 1 AND leader > 0 THEN CAST(100 AS DECIMAL(12,2))
            WHEN leader > 0 THEN greatest({pct_sql('total_liters', 'leader')}, CAST(3 AS DECIMAL(12,2)))
            ELSE CAST(3 AS DECIMAL(12,2)) END AS share_pct
FROM r WHERE rank <= 8
"""


def write_summary(summary: DataFrame, path: str) -> None:
    """Replace the months present in ``summary`` in the summary table."""
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month").parquet(path))
