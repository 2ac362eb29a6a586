"""What the corpus operators share: the shared folder, staged tables, row keys."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.session import ensure_checkpoint_dir, scratch_path


def use_shared_folder(spark: SparkSession) -> None:
    """Make sure there is a folder for staged tables that all executors reach.

    The session's ``spark.checkpoint.dir`` is used.  A local session without one
    gets a temporary folder; on a cluster a missing setting is an error.
    """
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="fillwise-"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not the work
    before it, and it gives later joins the table's real size.
    """
    spark = df.sparkSession
    use_shared_folder(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share(model):
    """Send a trained model to every executor once instead of with every task."""
    return SparkSession.active().sparkContext.broadcast(model)


def text_key(text: Column) -> Column:
    """A digest that is equal exactly for equal texts; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
