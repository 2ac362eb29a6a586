"""Row numbers within groups that may be very large.

``row_number()`` over ``Window.partitionBy(group)`` sends each group to one
task; a pool tanker with a third of all fills would then be sorted by a
single core.  ``sequence_within`` numbers rows without that bottleneck: rows
are range-partitioned on (group, order) - the sampled range bounds split a hot
group across many partitions - then each partition's slice of a group is
counted, the slice offsets are summed per group over those small counts, and
every row gets ``offset + its index in the slice``.
Needs ``spark.checkpoint.dir`` (see ``fillwise.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_expr(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sequence_within(df: DataFrame, group_cols: list[str], order: list[Column],
                    name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group in
    ``order`` (which should end with a unique key for stable numbering)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc() for g in group_cols] + [_order_expr(o) for o in order]
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # Both the slice counts and the final rows must see the same partitioning
    # and order, so the numbered partitions are written once to the shared
    # checkpoint folder; this also cuts lineage and survives lost executors.
    tagged = tagged.checkpoint(eager=True)
    slices = tagged.groupBy(*group_cols, "_slice").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    slices = slices.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)],
                           F.col("_slice").alias("_s"), "_offset", "_first")
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group_cols)]
    joined = tagged.join(slices, cond + [F.col("_slice") == F.col("_s")], "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int").alias(name))
