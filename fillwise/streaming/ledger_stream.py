"""Continuous loading: landed provider files -> ledger -> month totals -> alerts.

Landed files are read with a file ``readStream``; each micro-batch runs the batch operators
in ``foreachBatch``, so the stream and the batch jobs share one definition of every rule:

* the ledger is a log of signed changes: a batch adds its first row per key (lowest id) where
  the key is new or beats the stored row, and takes the beaten row back, whatever its month;
* the totals of each vehicle-month follow by difference: a batch stores what its changes add
  and take away, and the summary is their sum, without reading the ledger again;
* alerts of the touched months that are not yet in the alert log are stored with the batch;
  the open-alert table's touched months are replaced.

Every output of a batch lies in a folder of that batch.  A batch that is repeated after a stop
finds the same stored state as before, so it writes the same folders again: nothing is lost,
counted or emitted twice.

No watermark is used: a watermark would drop the late rows the ledger must accept.  Progress
lives in the checkpoint folder of each query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import alerts as A
from ..operators import ledger as L
from ..operators import usage as U
from ..operators.changes import ChangeLog, path_exists


class LedgerSink:
    """``foreachBatch`` target that maintains the ledger and, optionally, the month totals
    and the alert tables.

    Paths are folders of partitioned Parquet tables the sink owns.  ``limits`` and
    ``initial_log`` / ``initial_state`` are static inputs.
    """

    def __init__(self, ledger_path: str, quarantine_path: str, runs_path: str,
                 totals_path: str | None = None, limits: DataFrame | None = None,
                 alert_log_path: str | None = None, initial_log: DataFrame | None = None,
                 state_path: str | None = None, initial_state: DataFrame | None = None,
                 as_of: dt.datetime | None = None, source_label: str = "stream"):
        self.ledger_path = ledger_path
        self.quarantine_path = quarantine_path
        self.runs_path = runs_path
        self.totals_path = totals_path
        self.limits = limits
        self.alert_log_path = alert_log_path
        self.initial_log = initial_log
        self.state_path = state_path
        self.initial_state = initial_state
        self.as_of = as_of
        self.source_label = source_label

    def ledger(self, like: DataFrame) -> ChangeLog:
        """The stored ledger, with the column types of the landed rows ``like``."""
        return ChangeLog(self.ledger_path, L.ledger_schema(like), ["id"])

    def summary(self, spark: SparkSession, months: list[str] | None = None) -> DataFrame:
        """The graded summary of all vehicle-months, or of ``months``."""
        parts = spark.read.parquet(self.totals_path)
        if months is not None:
            parts = parts.where(F.col("year_month").isin(months))
        return U.grade_summary(U.add_up_changes(parts), self.limits)

    def prepare(self, spark: SparkSession) -> None:
        """Seed the open-alert table from the initial state on the first run."""
        if self.state_path and self.initial_state is not None and not path_exists(spark, self.state_path):
            seed = self.initial_state.select(
                *A.STATE_KEY, F.col("first_threshold_pct").cast("int"), F.col("max_threshold_pct").cast("int"),
                F.col("usage_pct").cast("decimal(12,2)"), F.col("remaining_liters").cast("decimal(22,2)"),
                F.col("limit_liters").cast("decimal(12,2)"), F.col("consumed_liters").cast("decimal(22,3)"),
                F.col("total_amount_try").cast("decimal(24,2)"), "status", "mode", "unlimited", "sources",
                "last_event_dt", "first_triggered_at", "last_seen_at")
            seed.write.mode("errorifexists").partitionBy("year_month").parquet(self.state_path)

    def _store(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """Store the batch's rejects, ledger changes and run record; return the changes."""
        marked = L.mark_landed(batch)
        rejects = marked.filter(F.col("reject_reason").isNotNull())
        rejects.select(*[c for c in L.LEDGER_COLUMNS if c != "plate"],
                       F.col("raw_plate").alias("plate"), "reject_reason") \
            .write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={epoch_id}")
        first = L.first_per_key(marked.filter(F.col("reject_reason").isNull()), "event_key", [F.col("id").asc()])
        changes = self.ledger(batch).merge(first, str(epoch_id))
        loaded = changes.agg(F.coalesce(F.sum("sign"), F.lit(0))).first()[0]
        batch.sparkSession.createDataFrame(
            [(self.source_label, self.as_of or dt.datetime.now(), "ok" if loaded else "warning", int(loaded))],
            "source string, finished_at timestamp_ntz, status string, rows_loaded int") \
            .write.mode("overwrite").parquet(f"{self.runs_path}/batch_id={epoch_id}")
        return changes

    def _alerts(self, summary: DataFrame, months: list[str], epoch_id: int) -> None:
        spark, stamp = summary.sparkSession, self.as_of or dt.datetime.now()
        candidates = A.alert_candidates(summary)
        known = self.initial_log.select(*A.ALERT_KEY)
        if path_exists(spark, self.alert_log_path):
            sent = spark.read.schema("year_month string, plate string, limit_bucket string, threshold_pct int, batch_id long") \
                .parquet(self.alert_log_path)
            known = known.unionByName(sent.where(F.col("batch_id") != epoch_id).select(*A.ALERT_KEY))
        outbox = A.alert_outbox(A.unsent_alerts(candidates, known), stamp).checkpoint(eager=True)
        A.append_to_alert_log(outbox, f"{self.alert_log_path}/batch_id={epoch_id}", "overwrite")
        if self.state_path:
            stored = A.read_alert_state(spark, self.state_path).filter(F.col("year_month").isin(months))
            month_df = spark.createDataFrame([(m,) for m in months], "year_month string")
            state = A.refresh_alert_state(candidates, stored, month_df, stamp).checkpoint(eager=True)
            A.write_alert_state(state, month_df, self.state_path)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        changes = self._store(batch, epoch_id)
        if self.totals_path is None:
            return
        U.total_changes(L.scoped_events(changes)).write.mode("overwrite").parquet(f"{self.totals_path}/batch_id={epoch_id}")
        months = sorted(r[0] for r in changes.select("year_month").distinct().collect())
        if self.alert_log_path is not None and months:
            self._alerts(self.summary(batch.sparkSession, months).checkpoint(eager=True), months, epoch_id)


def start_ledger_stream(spark: SparkSession, landing_dir: str, schema, sink: LedgerSink,
                        checkpoint_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the landed-files stream into ``sink`` (``availableNow`` by default:
    process everything landed so far in bounded micro-batches, then stop)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    sink.prepare(spark)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
