"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut twice into prefix, middle and suffix, and the parts are joined behind
markers: prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).  Some
texts stay as they are (``plain``), always those that are empty or hold a marker.

Cuts count code points while the text is stored as UTF-8 bytes.  ``CharacterIndex``
records only the characters that take more than one byte; between them the conversion
is plain arithmetic, so a long ASCII text costs no index at all.

Null texts count as empty, and rows without a ``seed`` share the draws of an empty one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class CharacterIndex:
    """Converts between code points and bytes of a UTF-8 text."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        #: Bytes beyond one per character before each recorded character, and in all.
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.at_char = self.at_byte - self.excess[:-1]
        self.chars = len(text) - int(self.excess[-1])

    def to_byte(self, char: int) -> int:
        return char + int(self.excess[np.searchsorted(self.at_char, char)])

    def to_char(self, byte: int) -> int:
        return byte - int(self.excess[np.searchsorted(self.at_byte, byte)])


def arrange(text: bytes, one: int, other: int, plain: bool, suffix_first: bool) -> tuple:
    """``chars, form, prefix_chars, middle_chars, output`` for two draws that place the cuts."""
    index = CharacterIndex(text)
    if plain or not text or any(m in text for m in MARKERS):
        return index.chars, "plain", None, None, text
    first, second = sorted((one % (index.chars + 1), other % (index.chars + 1)))
    begin, end = index.to_byte(first), index.to_byte(second)
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    p, s, m = MARKERS
    output = s + suffix + p + prefix + m + middle if suffix_first else p + prefix + s + suffix + m + middle
    return index.chars, "spm" if suffix_first else "psm", first, second - first, output


def fill_middle(text: Column, seed: Column, plain_percent: int = PLAIN_PERCENT,
                suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> Column:
    """``struct<chars,form,prefix_chars,middle_chars,output>`` of ``text``.

    Four draws from a hash of the string ``seed`` place the two cuts and choose the
    form, so reruns agree.
    """
    digest = F.sha2(F.coalesce(seed, F.lit("")), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.pandas_udf("struct<chars:long,form:string,prefix_chars:long,middle_chars:long,output:binary>")
    def run(texts: pd.Series, one: pd.Series, other: pd.Series, plain: pd.Series, suffix_first: pd.Series) -> pd.DataFrame:
        rows = [arrange(*row) for row in zip(texts, one, other, plain, suffix_first)]
        table = pd.DataFrame(rows, columns=["chars", "form", "prefix_chars", "middle_chars", "output"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    found = run(F.coalesce(text, F.lit("")).cast("binary"), draws[0], draws[1],
                draws[2] % 100 >= 100 - plain_percent, draws[3] % 100 < suffix_first_percent)
    return found.withField("output", found["output"].cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_middle`` rearranged; markers occur nowhere else in its output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])))
