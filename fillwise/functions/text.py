"""Text clean-up for identifiers, free text and search keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it (Unicode spaces, no-break
# spaces, separators); Java's \s alone would leave no-break spaces behind.
WS_CLASS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# The same characters as a plain string, for ``btrim``.
WS_CHARS = ("\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")
EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"

# Placeholder values that telematics metadata uses for "no value".
EMPTY_METADATA_VALUES = ["", "-", "--", "---", "-----", "нет данных", "Нет данных",
                         "N/A", "n/a", "None", "none"]

# Turkish letters folded to ASCII for search matching, upper then lower case.
TURKISH_FROM = "ıİşŞğĞüÜöÖçÇ"
TURKISH_TO = "iissgguuoocc"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Trim every kind of white space (tabs, no-break spaces) at both ends."""
    return F.regexp_replace(_col(col), EDGE_WS, "")


def blank_to_null(col: Column | str) -> Column:
    s = strip_ws(col)
    return F.when(s != "", s)


def collapse_ws(col: Column | str) -> Column:
    """Inner runs of white space become one space; ends trimmed."""
    return strip_ws(F.regexp_replace(_col(col), f"{WS_CLASS}+", " "))


def identifier_text(col: Column | str) -> Column:
    """Identifiers from spreadsheets: spaces removed, a trailing ``.0`` that a
    numeric cell added is dropped (``123.0`` -> ``123``); blank is NULL."""
    s = F.regexp_replace(strip_ws(col), "[  ]", "")
    s = F.when(s.rlike(r"^-?[0-9]+\.0+$"), F.regexp_extract(s, r"^(-?[0-9]+)\.", 1)).otherwise(s)
    return F.when(s != "", s)


def metadata_value(col: Column | str) -> Column:
    """Trimmed text with the placeholder values above blanked to NULL."""
    s = F.trim(F.coalesce(_col(col), F.lit("")))
    return F.when(~s.isin(EMPTY_METADATA_VALUES), s)


def fold_search(col: Column | str) -> Column:
    """Search key: Turkish letters folded first, then lower case, ``_`` and
    punctuation to spaces, white space collapsed."""
    s = F.translate(F.coalesce(_col(col), F.lit("")), TURKISH_FROM, TURKISH_TO)
    s = F.lower(s)
    s = F.regexp_replace(s, "_", " ")
    s = F.regexp_replace(s, r"(?U)[^\w]+", " ")
    return F.trim(s)


def compare_form(col: Column | str) -> Column:
    """Case-folded comparison form: trimmed, lower case with ``ß`` -> ``ss`` and
    ``ς`` -> ``σ`` as full case folding does, and ``ё`` -> ``е``."""
    s = F.lower(strip_ws(F.coalesce(_col(col), F.lit(""))))
    s = F.replace(s, F.lit("ß"), F.lit("ss"))
    return F.translate(s, "ςё", "σе")


def group_code(col: Column | str) -> Column:
    """Pump group as the scope filter compares it: NULL as blank, trimmed of
    spaces, inner spaces to ``_``, upper case."""
    return F.upper(F.replace(F.trim(F.coalesce(_col(col), F.lit(""))), F.lit(" "), F.lit("_")))
