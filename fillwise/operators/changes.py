"""Stored tables with one row per key, kept as a log of signed changes.

Each load writes one folder: the rows it adds with ``sign`` 1 and, for every stored row that
one of them replaces, that row again with ``sign`` -1.  Rows lie in the folder of their month,
so a key that returns with another date takes its old row back from the month where it was.
Sums over the signed rows are always those of the current rows, which lets totals follow a
load without reading the table again.

A load is written in one step and does not look at what it wrote itself before.  Repeating it,
also after a stop half way, gives the same folder.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


class ChangeLog:
    """The table at ``path``.  ``version`` names the columns that order the rows of a key;
    the lowest version stays (first write wins), or the highest with ``latest``."""

    def __init__(self, path: str, schema: StructType, version: list[str], latest: bool = False,
                 key: str = "event_key", month: str = "year_month"):
        self.path, self.schema, self.version, self.latest = path, schema, version, latest
        self.key, self.month = key, month

    def changes(self, spark: SparkSession, load: str | None = None) -> DataFrame:
        """All signed rows, or those of one load; no rows before the first load."""
        schema = StructType([*self.schema.fields]).add("sign", "integer").add("load", "string")
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(self.path)
        return rows if load is None else rows.where(F.col("load") == load)

    def current(self, spark: SparkSession) -> DataFrame:
        """The rows of the table: those added and never taken back."""
        rows = self.changes(spark)
        gone = rows.where("sign = -1").select(self.key, *self.version)
        return rows.where("sign = 1").join(gone, [self.key, *self.version], "left_anti").select(*self.schema.names)

    def _wins(self, new: Column, old: Column) -> Column:
        return new > old if self.latest else new < old

    def merge(self, rows: DataFrame, load: str) -> DataFrame:
        """Store ``rows`` (one per key) as ``load`` and return the load's signed changes.

        Keys and versions are compared first, so the whole rows are shuffled once and written
        without being stored on the way; ``rows`` is therefore evaluated twice.  Replaced rows are
        fetched from the months that hold them.  Both sides grow with the table, so they are
        merged; file sizes would make Spark broadcast keys that are far larger in memory.
        """
        spark = rows.sparkSession
        rows = rows.select(*self.schema.names)
        stored = self.changes(spark).where((F.col("load") != load) & (F.col("sign") == 1))
        version = F.struct(*self.version)
        place = F.struct(version.alias("version"), F.col(self.month).alias("month"))
        # The row that is current for a key is the best one ever stored for it.
        best = (F.max if self.latest else F.min)("place")
        known = (rows.select(self.key, version.alias("new")).join(stored.select(self.key, place.alias("place")).hint("merge"), self.key)
                 .groupBy(self.key, "new").agg(best.alias("stored")).checkpoint(eager=True))
        wins = self._wins(F.col("new"), F.col("stored.version"))
        replaced = known.where(wins).select(
            self.key, "stored.month", *[F.col(f"stored.version.{v}").alias(v) for v in self.version])
        signed = rows.join(known.where(~wins).select(self.key).hint("merge"), self.key, "left_anti").withColumn("sign", F.lit(1))
        months = [r[0] for r in replaced.select("month").distinct().collect()]
        if months:
            in_months = F.col(self.month).isin([m for m in months if m is not None]) | (F.col(self.month).isNull() & F.lit(None in months))
            old = stored.where(in_months).join(replaced.drop("month").hint("merge"), [self.key, *self.version], "left_semi")
            signed = signed.unionByName(old.select(*self.schema.names, F.lit(-1).alias("sign")))
        signed.write.mode("overwrite").partitionBy(self.month).parquet(f"{self.path}/load={load}")
        return self.changes(spark, load)
