"""Secret scans over a ledger of text versions.

Every version of every document is content-addressed by the digest of its text
(its *blob*).  The ledger keeps one row per blob and rule version, also for clean
blobs, so a later run scans only pairs it has not seen, and findings are joined
back to all documents that hold the blob.

A null text counts as an empty one.  Repeated rows and copies share one scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import stage, text_key

BASE_KINDS = ("assign", "access", "hex")
KINDS = BASE_KINDS + ("private_key", "web_token")
RULES_VERSION = 1

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----")
WEB_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")

SPANS = "array<struct<kind:string,start:int,stop:int>>"
LEDGER = f"blob string, rules int, spans {SPANS}"


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of one text by start, then by the order of ``KINDS``."""
    text = text or ""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    for kind, rule in (("access", ACCESS), ("hex", HEX), ("private_key", PRIVATE_KEY), ("web_token", WEB_TOKEN)):
        found += [(kind, m.start(), m.end()) for m in rule.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_unseen(documents: DataFrame, text: str, ledger: DataFrame | None = None,
                rules: int = RULES_VERSION) -> DataFrame:
    """Ledger rows for the blobs that ``ledger`` lacks under this rule version."""
    blobs = documents.select(text_key(F.col(text)).alias("blob"), F.coalesce(text, F.lit("")).alias("content"))
    if ledger is not None:
        seen = ledger.where(F.col("rules") == rules).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    return (blobs.groupBy("blob").agg(F.first("content").alias("content"))
            .select("blob", F.lit(rules).alias("rules"),
                    F.udf(find_secrets, SPANS, useArrow=True)("content").alias("spans")))


def scan_documents(documents: DataFrame, text: str, ledger: DataFrame | None = None,
                   rules: int = RULES_VERSION) -> tuple[DataFrame, DataFrame]:
    """Scan what is new and return ``(documents with column spans, new ledger rows)``.

    The caller appends the new rows to its ledger.  A documents column that is
    itself called ``spans`` is replaced.
    """
    fresh = stage(scan_unseen(documents, text, ledger, rules), "secret-ledger")
    known = fresh if ledger is None else fresh.unionByName(
        ledger.where(F.col("rules") == rules).select("blob", "rules", "spans"))
    found = known.where(F.size("spans") > 0).select(F.col("blob").alias("__blob"), F.col("spans").alias("__spans"))
    joined = documents.withColumn("__blob", text_key(F.col(text))).join(found, "__blob", "left")
    spans = F.coalesce("__spans", F.array().cast(SPANS))
    return joined.withColumn("spans", spans).drop("__blob", "__spans"), fresh


def mask_secrets(text: Column, spans: Column) -> Column:
    """The text with ``[secret]`` in place of each span; overlapping spans merge."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, span):
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.lit("[secret]")).otherwise("")
        return F.struct(F.concat(state["done"], gap, mark).alias("done"),
                        F.greatest(state["at"], span["stop"]).alias("at"))

    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
