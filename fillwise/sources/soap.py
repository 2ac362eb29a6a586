"""Shell SOAP response bodies landed as text, turned into transaction rows.

Rows are the elements ``SALESTRANSACTIONINFO``, ``SALESTRANSACTIONINFO_WITH_RID``
or ``SHELL2CUSTRESPONSEOFONLINETRN`` in any namespace and any letter case; a
body with a ``Fault`` is rejected; when a body has no rows but carries escaped
XML inside ``...Result`` nodes, that XML is unescaped and read again.  Patterns find
the rows and their fields; Spark's XML parser reads the values, so character references
and CDATA sections come out as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_TAGS = "SALESTRANSACTIONINFO_WITH_RID|SALESTRANSACTIONINFO|SHELL2CUSTRESPONSEOFONLINETRN"
_ROW = rf"(?is)<(?:[\w.-]+:)?({ROW_TAGS})\b[^>]*(?<!/)>(.*?)</(?:[\w.-]+:)?\1\s*>"
_FIELD = r"(?s)<(?:[\w.-]+:)?([\w.-]+)(?:\s[^>]*)?(?<!/)>((?:<!\[CDATA\[.*?\]\]>|[^<])*)</"
_RESULT = r"(?is)<(?:[\w.-]+:)?(\w*result)\b[^>]*>(.*?)</(?:[\w.-]+:)?\1\s*>"
_FAULT = r"(?i)<(?:[\w.-]+:)?Fault\b"
_MARKUP = r"[&<\x00-\x1F]"
_PROCESS = r"(?is)<(?:[\w.-]+:)?PROCESSRESULT\b[^>]*>([^<]*)<"


def unescape_xml(c: Column) -> Column:
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def xml_texts(parts: Column) -> Column:
    """The text of each piece of XML; pieces that are not well-formed keep their plain entities.

    Only pieces with markup or control characters need the parser, which costs far more than
    the rest; all others are their own text.
    """
    each = F.array_join(F.transform(parts, lambda p: F.concat(F.lit("<v>"), p, F.lit("</v>"))), "")
    read = F.from_xml(F.concat(F.lit("<x>"), each, F.lit("</x>")), "v array<string>")["v"]
    plain = F.transform(parts, unescape_xml)
    parsed = F.when(F.array_join(parts, "").rlike(_MARKUP), read)
    return F.transform(F.when(F.size(parsed) == F.size(parts), parsed).otherwise(plain), lambda v: F.trim(F.coalesce(v, F.lit(""))))


def _rows(body: Column) -> Column:
    return F.regexp_extract_all(body, F.lit(_ROW), 2)


def read_soap_rows(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per transaction element with a tag -> text map (tags as
    upper-case letters and digits, the way aliases are compared);
    faults and bodies without rows come out with a ``reject_reason``."""
    b = F.coalesce(body_col, F.lit(""))
    inner = unescape_xml(F.array_join(F.regexp_extract_all(b, F.lit(_RESULT), 2), " "))
    found = bodies.withColumns({
        "_fault": b.rlike(_FAULT),
        "_direct": _rows(b),
        "process_result": F.nullif(F.regexp_extract(b, _PROCESS, 1), F.lit("")),
    })
    rows = F.when(F.col("_fault"), F.lit(None)).when(F.size("_direct") > 0, F.col("_direct")).otherwise(_rows(inner))
    # The outer form keeps bodies without rows, so rejects need no second pass over all bodies.
    x = found.select(*bodies.columns, "process_result", "_fault", F.posexplode_outer(rows).alias("pos", "_xml"))
    # Names and pieces are columns of their own, so that they are found once per row and not
    # again for every field that is compared with them.
    x = x.withColumns({
        "_names": F.transform(F.regexp_extract_all(F.col("_xml"), F.lit(_FIELD), 1),
                              lambda n: F.regexp_replace(F.upper(n), r"(?U)[^\p{L}\p{N}]", "")),
        "_parts": F.regexp_extract_all(F.col("_xml"), F.lit(_FIELD), 2)})
    names, values = F.col("_names"), xml_texts(F.col("_parts"))
    # A tag that repeats inside one row keeps its first value, so a duplicate
    # never fails the map.
    pairs = F.arrays_zip(names.alias("k"), values.alias("v"))
    first = F.filter(pairs, lambda p, i: F.array_position(names, p["k"]) == i + 1)
    return x.select(*bodies.columns, F.col("pos").cast("int"), F.map_from_entries(first).alias("fields"), "process_result",
                    F.when(F.col("_fault"), F.lit("fault")).when(F.col("_xml").isNull(), F.lit("no_rows")).alias("reject_reason"))
