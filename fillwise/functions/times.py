"""Timestamp dialects: archive sale times, telematics report times, API times.

Each layout is recognised by one anchored regex and rewritten to the
canonical ``yyyy-MM-dd HH:mm:ss`` text, which ``try_cast`` reads as a
wall-clock ``timestamp_ntz``.  Results are independent of the session time
zone, and bad text (month 13, junk) becomes NULL instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _layouts(s: Column, layouts: list[tuple[str, str]]) -> Column:
    """Canonical text of ``s`` by the first matching (regex, replacement)."""
    out = None
    for pattern, repl in layouts:
        canon = F.regexp_replace(s, pattern, repl)
        out = F.when(s.rlike(pattern), canon) if out is None else out.when(s.rlike(pattern), canon)
    return out


def _ts(canonical: Column) -> Column:
    return canonical.try_cast("timestamp_ntz")


# Archive layouts with a time of day, tried in order.  Fractions and a
# trailing ``Z`` are dropped: the provider sends local wall time.
ARCHIVE_TIME_LAYOUTS = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,9})?Z?$",
     "$1-$2-$3 $4:$5:$6"),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$", "$1-$2-$3 $4:$5:$6"),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$", "$3-$2-$1 $4:$5:$6"),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$", "$3-$2-$1 $4:$5:00"),
]
# Archive layouts with a date only (read as midnight).
ARCHIVE_DATE_LAYOUTS = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "$1-$2-$3 00:00:00"),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", "$3-$2-$1 00:00:00"),
]


def archive_time_parts(col: Column | str) -> tuple[Column, Column]:
    """(wall time, ``'time'`` or ``'date'``) for a trimmed archive time text."""
    s = _col(col)
    timed = _ts(_layouts(s, ARCHIVE_TIME_LAYOUTS))
    dated = _ts(_layouts(s, ARCHIVE_DATE_LAYOUTS))
    value = F.coalesce(timed, dated)
    rule = F.when(timed.isNotNull(), F.lit("time")).when(dated.isNotNull(), F.lit("date"))
    return value, rule


def archive_time(col: Column | str, load_day: Column | str) -> tuple[Column, Column]:
    """Archive event time and the rule used; unreadable text falls back to
    midnight of the load day (rule ``'fallback'``)."""
    value, rule = archive_time_parts(col)
    fallback = _col(load_day).cast("timestamp_ntz")
    return F.coalesce(value, fallback), F.coalesce(rule, F.lit("fallback"))


API_LAYOUT = [(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$", "$1-$2-$3 $4:$5:$6")]


def api_time(col: Column | str) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` as sent by the card API; anything else is NULL."""
    return _ts(_layouts(F.trim(_col(col)), API_LAYOUT))


REPORT_FULL = [
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$", "$3-$2-$1 $4:$5:$6"),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$", "$3-$2-$1 $4:$5:00"),
]
REPORT_CLOCK = [
    (r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$", "$1:$2:$3"),
    (r"^([0-9]{1,2}):([0-9]{2})$", "$1:$2:00"),
]
REPORT_DATE = r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})"


def report_time(time_text: Column | str, parent_date: Column | str,
                shift_hours: int = 3) -> Column:
    """Telematics time: ``dd.MM.yyyy HH:mm[:ss]``, or a bare ``HH:mm[:ss]`` on
    the parent row's date, then shifted by ``shift_hours`` (the report's UTC
    clock to local time)."""
    t = F.trim(_col(time_text))
    d = F.regexp_extract(F.coalesce(_col(parent_date), F.lit("")), REPORT_DATE, 0)
    day = F.when(d != "", F.concat_ws("-", F.substring(d, 7, 4), F.substring(d, 4, 2), F.substring(d, 1, 2)))
    clock = _layouts(t, REPORT_CLOCK)
    canonical = F.coalesce(_layouts(t, REPORT_FULL), F.concat_ws(" ", day, clock))
    parsed = F.when(t.rlike(REPORT_FULL[0][0]) | t.rlike(REPORT_FULL[1][0]) | (clock.isNotNull() & day.isNotNull()),
                    _ts(canonical))
    return parsed + F.make_dt_interval(F.lit(0), F.lit(shift_hours), F.lit(0), F.lit(0))


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


DAY_FIRST_LAYOUTS = [
    (r"^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$",
     "$3-$2-$1 $4:$5:$6"),
    (r"^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4})[ T]([0-9]{1,2}):([0-9]{1,2})$", "$3-$2-$1 $4:$5:00"),
    (r"^([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{4})$", "$3-$2-$1 00:00:00"),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?$",
     "$1-$2-$3 $4:$5:$6"),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2})$", "$1-$2-$3 $4:$5:00"),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "$1-$2-$3 00:00:00"),
]


def day_first_time(col: Column | str) -> Column:
    """Day-first upload dates (``d.M.yyyy[ H:mm[:ss]]`` with ``.``, ``/`` or
    ``-``), also ISO ``yyyy-MM-dd[ HH:mm[:ss]]``."""
    return _ts(_layouts(F.trim(_col(col)), DAY_FIRST_LAYOUTS))
