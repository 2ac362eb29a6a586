"""What single fills tell: corrections, consumption between odometer readings, the fill
that crossed a limit, and the sale behind a tank filling seen by telematics.

A pool tanker can hold a large share of all fills, so nothing here orders a vehicle's
whole history in one task.  Running totals are taken over hours or days first, and
within an hour or day only where single fills matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import half_up_pct
from ..functions.plates import clean_plate
from .alerts import ALERT_CANDIDATES_CTES
from .dedupe import DEDUPE_NATURAL_KEY_SQL
from .ledger import mark_landed
from .sqltext import ledger_cte, pct_sql

LITERS = "decimal(22,3)"
NO_DIRECTORATE = "—"


def provider_corrections(events: DataFrame) -> DataFrame:
    """Fills that landed again with other litres or money, which the ledger ignores.

    Compares each key's first valid row, the one in the ledger, with its last one.
    """
    row = F.struct("year_month", "plate", "liters", "amount_try")
    ends = (mark_landed(events).where(F.col("reject_reason").isNull()).groupBy("event_key")
            .agg(F.min_by(row, "id").alias("stored"), F.max_by(row, "id").alias("latest")))
    changed = (F.col("stored.liters") != F.col("latest.liters")) | ~F.col("stored.amount_try").eqNullSafe(F.col("latest.amount_try"))
    money = lambda side: F.coalesce(F.col(f"{side}.amount_try"), F.lit(0).cast("decimal(14,2)"))
    return ends.where(changed).select(
        "event_key", "stored.year_month", "stored.plate",
        F.col("stored.liters").alias("stored_liters"), F.col("latest.liters").alias("latest_liters"),
        (F.col("latest.liters") - F.col("stored.liters")).cast("decimal(13,3)").alias("liters_diff"),
        F.col("stored.amount_try").alias("stored_amount_try"), F.col("latest.amount_try").alias("latest_amount_try"),
        (money("latest") - money("stored")).cast("decimal(15,2)").alias("amount_diff"))


def odometer_consumption(fills: DataFrame) -> DataFrame:
    """Litres per 100 km between a fill with an odometer reading and the one before it.

    Fills without a reading add their litres to the next one that has it.  Readings
    within a day are compared there; each day hands its last reading on to later days.
    """
    reading = F.when(F.col("odometer") > 0, F.struct("odometer", "burnt"))
    in_day = Window.partitionBy("plate", "day").orderBy("event_dt", "id")
    rows = (fills.select("event_key", "id", "plate", "event_dt", "liters", "odometer", F.to_date("event_dt").alias("day"))
            .withColumn("burnt", F.sum("liters").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).cast(LITERS))
            .withColumn("reading", reading)
            .withColumn("last_here", F.last("reading", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, -1))))
    before = Window.partitionBy("plate").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("plate", "day").agg(
        F.sum("liters").alias("day_liters"),
        F.max_by("reading", F.when(F.col("reading").isNotNull(), F.struct("event_dt", "id"))).alias("last_of_day"))
        .withColumn("base", F.coalesce(F.sum("day_liters").over(before), F.lit(0)).cast(LITERS))
        .withColumn("handed_on", F.when(F.col("last_of_day").isNotNull(), F.struct(
            F.col("last_of_day.odometer").alias("odometer"), (F.col("base") + F.col("last_of_day.burnt")).cast(LITERS).alias("burnt"))))
        .select("plate", "day", "base", F.last("handed_on", ignorenulls=True).over(before).alias("earlier")))
    joined = rows.where(F.col("reading").isNotNull()).join(days, ["plate", "day"])
    last_odometer = F.coalesce("last_here.odometer", "earlier.odometer")
    burnt = F.when(F.col("last_here").isNotNull(), F.col("burnt") - F.col("last_here.burnt")).otherwise(
        F.col("base") + F.col("burnt") - F.col("earlier.burnt"))
    found = (joined.withColumn("km", (F.col("odometer") - last_odometer).cast("decimal(15,2)"))
             .where(F.col("km").isNotNull()).withColumn("liters", burnt.cast(LITERS)))
    per_100 = F.when(F.col("km") > 0, F.round(F.col("liters") * 100 / F.col("km"), 2)).cast("decimal(24,2)")
    return found.select("event_key", "plate", "event_dt", "km", "liters", per_100.alias("liters_per_100km"))


def threshold_crossings(scoped: DataFrame, candidates: DataFrame) -> DataFrame:
    """The fill with which a vehicle reached each threshold that it has an alert for.

    Hourly totals tell in which hour a threshold was reached; only the fills of that
    hour are then added up one by one.
    """
    key = ["year_month", "plate", "limit_bucket"]
    channel = F.when(F.col("source") == "turpak", "turpak").when(F.col("source").isin("shell_excel", "petrol"), "cards")
    fills = (scoped.select("year_month", "plate", "event_dt", "id", "event_key", "liters", F.date_trunc("hour", "event_dt").alias("hour"),
                           F.explode(F.array_compact(F.array(F.lit("combined"), channel))).alias("limit_bucket")))
    until = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = (fills.groupBy(*key, "hour").agg(F.sum("liters").alias("in_hour"))
             .withColumn("after", F.sum("in_hour").over(until).cast(LITERS)))
    wanted = candidates.select(*key, "threshold_pct", "limit_liters")

    def reached(liters: str) -> Column:
        return half_up_pct(F.col(liters), F.col("limit_liters")) >= F.col("threshold_pct")

    crossed = (hours.join(wanted, key).where(reached("after")).groupBy(*key, "threshold_pct", "limit_liters")
               .agg(F.min_by(F.struct("hour", (F.col("after") - F.col("in_hour")).alias("before")), "hour").alias("h"))
               .select(*key, "threshold_pct", "limit_liters", "h.hour", "h.before"))
    in_hour = Window.partitionBy(*key, "hour").orderBy("event_dt", "id").rowsBetween(Window.unboundedPreceding, 0)
    steps = (fills.join(crossed.select(*key, "hour").distinct(), [*key, "hour"], "left_semi")
             .withColumn("so_far", F.sum("liters").over(in_hour)).join(crossed, [*key, "hour"])
             .withColumn("running_liters", (F.col("before") + F.col("so_far")).cast(LITERS)).where(reached("running_liters")))
    first = F.min_by(F.struct("event_dt", "event_key", "running_liters"), F.struct("event_dt", "id")).alias("f")
    return (steps.groupBy(*key, "threshold_pct").agg(first)
            .select(*key, "threshold_pct", F.col("f.event_dt").alias("crossed_at"), "f.event_key", "f.running_liters"))


def directorate_costs(fills: DataFrame, nearest_roster) -> DataFrame:
    """Each month's fuel by directorate, by the roster nearest to each fill's day.

    ``nearest_roster`` takes ``plate, day`` rows and adds the roster's ``directorate``.
    Fills are added up by vehicle and day first.  Pump fills cost nothing.
    """
    cost = F.when(F.col("source") == "turpak", 0).otherwise(F.coalesce("amount_try", F.lit(0))).cast("decimal(14,2)")
    days = (fills.groupBy("year_month", "plate", F.to_date("event_dt").alias("day"))
            .agg(F.count("*").alias("fills"), F.sum("liters").alias("liters"), F.sum(cost).alias("amount_try")))
    owners = nearest_roster(days.select("plate", "day")).select("plate", "day", F.trim("directorate").alias("directorate"))
    named = F.coalesce(F.when(F.col("directorate") != "", F.col("directorate")), F.lit(NO_DIRECTORATE)).alias("directorate")
    return (days.join(owners, ["plate", "day"], "left").groupBy("year_month", named)
            .agg(F.countDistinct("plate").alias("vehicles"), F.sum("fills").alias("fills"),
                 F.sum("liters").cast(LITERS).alias("liters"), F.sum("amount_try").cast("decimal(24,2)").alias("amount_try")))


def match_tank_fills(readings: DataFrame, sales: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Each tank filling with the sale of its vehicle that is nearest in time, if any.

    Time is cut into slots of ``max_minutes``.  A sale is put into its own slot and both
    neighbours, where it is then the last sale before a reading or the first one after.
    """
    def slot(time: str) -> Column:
        minutes = F.unix_date(F.to_date(time)).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
        return F.floor(minutes / max_minutes)

    sale = F.struct(F.col("event_dt").alias("sale_dt"), "event_key", "source", "liters")
    sold = (sales.groupBy("plate", F.col("event_dt").alias("time")).agg(F.min_by(sale, "id").alias("sale"))
            .withColumn("slot", F.explode(F.sequence(slot("time") - 1, slot("time") + 1))))
    seen = readings.select(clean_plate("gos_number").alias("plate"), F.col("event_datetime").alias("time"), "gos_number",
                           slot("event_datetime").alias("slot"), F.lit(True).alias("is_reading"))
    order = Window.partitionBy("plate", "slot").orderBy("time", F.col("is_reading").asc_nulls_first())
    both = (seen.unionByName(sold, allowMissingColumns=True)
            .withColumn("past", F.last("sale", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next", F.first("sale", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
            .where("is_reading"))
    most = F.make_dt_interval(mins=F.lit(max_minutes))
    gaps = {"past": F.col("time") - F.col("past.sale_dt"), "next": F.col("next.sale_dt") - F.col("time")}
    near = {side: F.when(gap <= most, F.col(side)) for side, gap in gaps.items()}
    chosen = F.when(near["past"].isNull() | (gaps["next"] < gaps["past"]), near["next"]).otherwise(near["past"])
    return (both.withColumn("match", chosen)
            .select(F.col("time").alias("event_datetime"), "gos_number", "match.event_key", "match.sale_dt", "match.source", "match.liters"))


# -- SQL restatements (DuckDB, tables registered as views under their names) ----

PROVIDER_CORRECTIONS_SQL = f"""
WITH {ledger_cte()},
latest AS (
  SELECT event_key, liters, amount_try FROM landed WHERE event_dt IS NOT NULL AND plate IS NOT NULL AND liters > 0
  QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY id DESC) = 1
)
SELECT event_key, s.year_month, s.plate, s.liters AS stored_liters, l.liters AS latest_liters,
       l.liters - s.liters AS liters_diff, s.amount_try AS stored_amount_try, l.amount_try AS latest_amount_try,
       coalesce(l.amount_try, 0) - coalesce(s.amount_try, 0) AS amount_diff
FROM ledger s JOIN latest l USING (event_key)
WHERE s.liters <> l.liters OR s.amount_try IS DISTINCT FROM l.amount_try
"""

ODOMETER_CONSUMPTION_SQL = f"""
WITH fills AS ({DEDUPE_NATURAL_KEY_SQL}),
burnt AS (
  SELECT f.*, l.odometer, sum(f.liters) OVER (PARTITION BY f.plate ORDER BY f.event_dt, f.id) AS total
  FROM fills f JOIN (WITH {ledger_cte()} SELECT event_key, odometer FROM ledger) l USING (event_key)
),
steps AS (
  SELECT *, odometer - lag(odometer) OVER w AS km, total - lag(total) OVER w AS used
  FROM burnt WHERE odometer > 0 WINDOW w AS (PARTITION BY plate ORDER BY event_dt, id)
)
SELECT event_key, plate, event_dt, km, used AS liters,
       CASE WHEN km > 0 THEN {pct_sql('used', 'km')} END AS liters_per_100km
FROM steps WHERE km IS NOT NULL
"""

THRESHOLD_CROSSINGS_SQL = ALERT_CANDIDATES_CTES + f""",
running AS (
  SELECT s.year_month, s.plate, c.limit_bucket, c.threshold_pct, c.limit_liters, s.event_dt, s.id, s.event_key,
         sum(s.liters) OVER (PARTITION BY s.year_month, s.plate, c.limit_bucket, c.threshold_pct
                             ORDER BY s.event_dt, s.id) AS running_liters
  FROM scoped s JOIN candidates c ON s.year_month = c.year_month AND s.plate = c.plate
   AND (c.limit_bucket = 'combined' OR (c.limit_bucket = 'turpak') = (s.source = 'turpak'))
)
SELECT year_month, plate, limit_bucket, threshold_pct, event_dt AS crossed_at, event_key, running_liters
FROM running WHERE {pct_sql('running_liters', 'limit_liters')} >= threshold_pct
QUALIFY row_number() OVER (PARTITION BY year_month, plate, limit_bucket, threshold_pct ORDER BY event_dt, id) = 1
"""
