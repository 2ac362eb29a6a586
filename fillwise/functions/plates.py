"""Canonical vehicle plates.

The same vehicle reaches the system spelled many ways: lower case, inner spaces
and hyphens, ``6`` / ``06`` / ``006`` region prefixes, stray blanks.  The clean
form is what every join, group and key in the library uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS_CHARS


def clean_plate(col: Column | str) -> Column:
    """Upper-case, trim, drop spaces and hyphens, normalise the region prefix.

    A leading digit run followed by a Latin letter is rewritten as its integer
    value with at least two digits (``7ZZ123`` -> ``07ZZ123``, ``045ZZ9`` ->
    ``45ZZ9``); ``123ZZ4`` and ``TRK7`` stay as they are.  An empty result is
    NULL, so a missing plate never matches another one.

    The rewrite is a chain of single-use steps - ``btrim`` and ``translate``
    for white space, spaces and hyphens, then two anchored regex replacements -
    so the generated code evaluates every step once per row: leading zeros of
    such a run are dropped (keeping its last digit), then a lone digit gets a
    ``0`` in front.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.btrim(F.upper(c), F.lit(WS_CHARS))
    s = F.translate(s, " -", "")
    s = F.regexp_replace(s, r"^0+(?=[0-9]+[A-Z][^\n\r]*$)", "")
    s = F.regexp_replace(s, r"^([0-9])(?=[A-Z][^\n\r]*$)", "0$1")
    return F.nullif(s, F.lit(""))


def given_plate(col: Column | str) -> Column:
    """The spelling itself where ``clean_plate`` finds a plate, else NULL.

    Rows are filtered by this one: it leaves out the rewriting, which never empties a plate.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.translate(F.btrim(c, F.lit(WS_CHARS)), " -", "") != "", c)
