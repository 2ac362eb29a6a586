"""Loading several feeds of which any may fail.

Each feed is read, conformed and stored by itself.  One that cannot be read is recorded
as an ``error`` and the others load all the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_SCHEMA = ("source string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
              "rows_loaded long, detail string")
UNREADABLE = (PySparkException, Py4JJavaError, OSError)


def store_counted(rows: DataFrame, path: str) -> int:
    """Write ``rows`` as a new table; they are counted while they are written."""
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return written.get["rows"]


def load_feeds(spark: SparkSession, feeds: dict[str, list[Callable[[], DataFrame]]], out_dir: str,
               as_of: dt.datetime) -> tuple[DataFrame | None, DataFrame]:
    """Store every feed below ``out_dir``; returns the rows of all feeds and one run record for each.

    A feed is a list of ways to read it, best first: the next one is tried when one fails.
    A run is ``ok``, ``warning`` if it loaded nothing or a later way was needed, or ``error``
    if every way failed.  Without any readable feed there are no rows (None).
    """
    loaded, runs = [], []
    for source, ways in feeds.items():
        problems, count = [], None
        for number, read in enumerate(ways):
            path = f"{out_dir}/{source}-{number}"
            try:
                count = store_counted(read(), path)
            except UNREADABLE as problem:
                problems.append(str(problem).partition("\n")[0])
                continue
            loaded.append(spark.read.parquet(path))
            break
        status = "error" if count is None else "warning" if problems or not count else "ok"
        runs.append((source, as_of, as_of, status, count or 0, "; ".join(problems)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded) if loaded else None
    return rows, spark.createDataFrame(runs, RUN_SCHEMA)
