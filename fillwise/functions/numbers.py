"""Number dialects found in provider files and limit sheets.

Each parser turns text into a decimal with native expressions only, so a whole
column is cleaned inside one generated code stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before reading a number: ASCII space and no-break space.
_SPACES = "[  ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Read cleaned text as a decimal rounded half-up to ``scale``; NULL if it fails."""
    rounded = F.round(text.try_cast("decimal(38,12)"), scale)
    return rounded.try_cast(f"decimal({precision},{scale})")


def patch_number(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Limit-sheet numbers: trim, drop spaces, ``,`` -> ``.``; blank or bad is NULL."""
    s = F.regexp_replace(F.trim(_col(col)), _SPACES, "")
    s = F.regexp_replace(s, ",", ".")
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  to_decimal(s, precision, scale))


def patch_number_status(col: Column | str) -> Column:
    """``empty`` for NULL or blank text, ``ok`` when it reads, else ``bad``."""
    c = _col(col)
    blank = c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == "")
    return (F.when(blank, F.lit("empty"))
            .when(patch_number(c).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("bad")))


def archive_number(col: Column | str, precision: int = 12, scale: int = 3) -> Column:
    """Archive numbers: spaces removed, ``,`` -> ``.``; NULL if not a number."""
    s = F.regexp_replace(_col(col), r"(?U)\s", "")
    s = F.regexp_replace(s, ",", ".")
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  to_decimal(s, precision, scale))


def ledger_number(col: Column | str, precision: int = 14, scale: int = 3) -> Column:
    """Ledger dialect: with both separators the last one is the decimal mark, a
    lone comma is decimal; anything unreadable is 0."""
    s = F.regexp_replace(F.trim(_col(col)), _SPACES, "")
    last_comma = F.length(s) - F.locate(",", F.reverse(s)) + 1
    last_dot = F.length(s) - F.locate(".", F.reverse(s)) + 1
    both = s.contains(",") & s.contains(".")
    normalised = (F.when(both & (last_comma > last_dot),
                         F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", "."))
                  .when(both, F.regexp_replace(s, ",", ""))
                  .otherwise(F.regexp_replace(s, ",", ".")))
    value = F.when(normalised.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                   to_decimal(normalised, precision, scale))
    return F.coalesce(value, F.lit(0).cast(f"decimal({precision},{scale})"))


def upload_number(col: Column | str, precision: int = 14, scale: int = 3) -> Column:
    """Upload dialect: like the ledger, after stripping unit words (``45,5 LT``);
    unreadable text is NULL instead of 0."""
    c = _col(col)
    s = F.regexp_replace(F.trim(c), r"(?U)[^0-9,.+-]", "")
    last_comma = F.length(s) - F.locate(",", F.reverse(s)) + 1
    last_dot = F.length(s) - F.locate(".", F.reverse(s)) + 1
    both = s.contains(",") & s.contains(".")
    normalised = (F.when(both & (last_comma > last_dot),
                         F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", "."))
                  .when(both, F.regexp_replace(s, ",", ""))
                  .otherwise(F.regexp_replace(s, ",", ".")))
    return F.when(normalised.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
                  to_decimal(normalised, precision, scale))


def first_percent(col: Column | str, precision: int = 6, scale: int = 2) -> Column:
    """The first number inside a text, ``,`` read as ``.``, half-up to 2 places
    (``12,5 %`` -> 12.5; ``-----`` -> NULL)."""
    s = F.regexp_replace(_col(col), ",", ".")
    found = F.regexp_extract(s, r"-?[0-9]+(\.[0-9]+)?", 0)
    return F.when(found != "", to_decimal(found, precision, scale))


def half_up_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half-up to 2 places, exactly; 0 when
    ``whole`` is zero or NULL.

    Both sides are scaled to integers in thousandths (litres and limits carry
    at most 3 decimals), and the result in hundredths is
    ``floor((20000 a + b) / 2 b)`` from an exact integer division, so no
    truncated intermediate can flip a tie.
    """
    a = (part * 1000).cast("decimal(38,0)")
    b = (whole * 1000).cast("decimal(38,0)")
    num = F.abs(a) * 20000 + F.abs(b)
    den = F.when(b != 0, F.abs(b) * 2)
    hundredths = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -hundredths).otherwise(hundredths)
    value = (signed / 100).cast("decimal(12,2)")
    return F.when(b != 0, value).otherwise(F.lit(0).cast("decimal(12,2)"))


def half_up(col: Column, precision: int, scale: int) -> Column:
    """Round half-up to ``scale`` places and fix the decimal type."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")
