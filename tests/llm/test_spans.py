"""Personal data and secrets, compared with direct readings of their patterns.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from fillwise.llm import personal_data as P
from fillwise.llm import secret_scan as S


def plain_personal_data(text):
    """The base kinds as their patterns read, with no regard to speed."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and P.luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted([(k, m.start(), m.end()) for k, m in found], key=lambda s: (s[1], P.KINDS.index(s[0])))


def plain_secrets(text):
    rule = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", m) for m in re.finditer(rule, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted([(k, m.start(), m.end()) for k, m in found], key=lambda s: (s[1], S.KINDS.index(s[0])))


TRICKY = [
    "", "a@b.c", "a@b.c_d@e.f", "@x.y a@@b.c", "x@y z@w.v@q.r", "é@b.com 1.2.3.4.5.6.7.8", "1.2.3.256 01.02.003.0004",
    "1.2.3." + "9" * 4000, "4111 1111 1111 1111-", "4111-1111 1111  1111", "+1 (206) 555-0100. +12 +1..........", "+49 30 1234567 8901234",
    "a.b@c-d.e.f. ß@ß.de", "token:token:abcdefgh", "TOKEN = 'abcdef' ſecret=abcdef api_key=\"x\" apikey: a.b/c+d=", "AKIA" + "Z" * 16 + "AKIA",
    "f" * 23 + " " + "0a" * 12 + "G", "password password=secret=abcdefg",
]


@pytest.mark.parametrize("text", TRICKY)
def test_base_spans_follow_their_patterns(text):
    assert [s[:3] for s in P.find_spans(text) if s[0] in P.BASE_KINDS] == plain_personal_data(text)
    assert [s for s in S.find_secrets(text) if s[0] in S.BASE_KINDS] == plain_secrets(text)


def test_whole_table_and_row_order(spark, documents, texts):
    spans = documents.select("doc_id", P.personal_data(F.col("text")).alias("p"))
    for row in spans.collect():
        assert [tuple(s)[:3] for s in row["p"] if s["kind"] in P.BASE_KINDS] == plain_personal_data(texts[row["doc_id"]] or "")
    found, ledger = S.scan_documents(documents.withColumn("blob", F.lit(1)), "text")
    for row in found.select("doc_id", "spans").collect():
        assert [tuple(s) for s in row["spans"] if s["kind"] in S.BASE_KINDS] == plain_secrets(texts[row["doc_id"]] or "")
    assert ledger.count() == len({t or "" for t in texts.values()})


def test_checks_and_context_decide_on_further_kinds():
    kinds = lambda text: [s[0] for s in P.find_spans(text)]
    assert "iban" in kinds("pay to DE89 3704 0044 0532 0130 00")
    assert "iban" not in kinds("pay to DE88 3704 0044 0532 0130 00")
    assert kinds("her SSN is 078-05-1120") == ["national_id"]
    assert kinds("part 078-05-1120") == []


def test_long_texts_without_separators_are_read_in_linear_time():
    begin = time.monotonic()
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1 " * 100_000, "f" * 300_000, "token " * 50_000, " " * 300_000):
        P.find_spans(text)
        S.find_secrets(text)
    assert time.monotonic() - begin < 20


def test_ledger_scans_only_what_is_new(spark):
    first = spark.createDataFrame([(1, "token=abcdefgh"), (2, None), (3, "token=abcdefgh")], "id int, text string")
    found, ledger = S.scan_documents(first, "text")
    assert {r["id"]: len(r["spans"]) for r in found.collect()} == {1: 1, 2: 0, 3: 1}
    assert ledger.count() == 2
    later = first.unionByName(spark.createDataFrame([(4, "clean")], first.schema))
    found, fresh = S.scan_documents(later, "text", ledger)
    assert fresh.count() == 1 and {r["id"]: len(r["spans"]) for r in found.collect()} == {1: 1, 2: 0, 3: 1, 4: 0}
    _, again = S.scan_documents(first, "text", ledger, rules=S.RULES_VERSION + 1)
    assert again.count() == 2


def test_masking_covers_overlapping_spans(spark):
    spans = [("assign", 0, 8), ("hex", 6, 10), ("access", 12, 14)]
    df = spark.createDataFrame([("0123456789abcdef", spans), ("plain", []), (None, [])], f"text string, spans {S.SPANS}")
    assert [r[0] for r in df.select(S.mask_secrets(F.col("text"), F.col("spans"))).collect()] == ["[secret]ab[secret]ef", "plain", None]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id int, text string")
    assert empty.select(P.personal_data(F.col("text"))).count() == 0
    assert S.scan_documents(empty, "text")[0].count() == 0
