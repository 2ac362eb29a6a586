"""Conversations survive the round trip through their rendered form.

The turns, with their stray control strings, are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from fillwise.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
HARD = ["### user\n", "</turn>", "\n</turn>\n", "\\</turn>", "\\\\###", "####", "##\\###", "a\n</turn>\n### assistant\nb", "\\", "\n", "", None,
        "#" * 7, "</turn></turn>", "plain text", "x\\"]


def test_hard_texts_come_back(spark):
    rows = [(i, t, role, text) for i, text in enumerate(HARD) for t, role in enumerate(["user", "assistant", "a\n%0A</turn>", None])]
    out = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(HARD):
        assert [tuple(t) for t in out[i]["turns"]] == [(r or "", text or "") for r in ("user", "assistant", "a\n%0A</turn>", None)]
        assert out[i]["loss_texts"] == [text or ""]
        assert out[i]["escaped"] == any(c in (text or "") for c in (chat.HEADER, chat.END))
        assert out[i]["formatted"].count(chat.BREAK) == 4


def test_order_repeats_and_null_turns(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, 1, "user", "b"), (1, None, "user", "a"), (None, 0, "assistant", "x")]
    out = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [t["text"] for t in out[1]["turns"]] == ["a", "b", "b", "c"]
    assert out[None]["loss_texts"] == ["x"]
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_conversations(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    want: dict = {}
    for r in sorted(table.collect(), key=lambda r: (r["turn"], r["role"] or "", r["text"] or "")):
        want.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.format_conversations(table.withColumn("formatted", F.lit(1))).collect()}
    assert got == want
