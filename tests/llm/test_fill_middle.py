"""Texts come back exactly from their rearranged form, whatever characters they hold."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from fillwise.llm import contracts
from fillwise.llm import fill_middle as M


@given(st.text(st.characters(codec="utf-8"), max_size=40))
def test_characters_and_bytes_convert_both_ways(text):
    index = M.CharacterIndex(text.encode())
    assert index.chars == len(text)
    for i in range(len(text) + 1):
        byte = len(text[:i].encode())
        assert (index.to_byte(i), index.to_char(byte)) == (byte, i)


def expected(doc_id, text):
    """The rules in plain Python: a character at a time, no bytes."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return len(text), "plain", None, None, text
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if d % 100 < 20:
        return len(text), "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_as_described_and_restored(spark, tmp_path):
    texts = [None, "", "a", "<", "<P", "x<M>y", "<P>", "plain ascii\n\twords ", "çğü 漢字 \U0001F600 end", "é" * 5000 + "tail", "P>S>M><"]
    rows = [(i, texts[i % len(texts)], "keep") for i in range(220)] + [(7, texts[7], "keep"), (None, "no id", None)]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(f"{tmp_path}/documents.parquet")
    found = contracts.filled_middles(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    want, forms = {i: (t, expected(i, t)) for i, t, _ in rows if i is not None}, set()
    for r in found:
        if r["doc_id"] is None:
            assert r["restored_sha256"] == hashlib.sha256(b"no id").hexdigest()
            continue
        text, (n, form, prefix, middle, output) = want[r["doc_id"]]
        forms.add(form)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, prefix, middle)
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert forms == {"plain", "psm", "spm"}
