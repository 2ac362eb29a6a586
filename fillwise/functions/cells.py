"""Telematics report cells: raw JSON text turned into display text.

A cell is a JSON string, number, object (``{"t": "23:04", "v": 1730318640}``)
or list, nested to any depth.  Decoding is a small recursive helper run as an
Arrow-batched pandas UDF over whole cell arrays, one call per batch of rows;
joins, grouping and ranking around it stay in Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISPLAY_KEYS = ("t", "text", "name", "n", "v", "y")
TIME_KEYS = ("t", "text", "name", "n")

_JSON = json.JSONDecoder()


def _is_json(source: str) -> bool:
    try:
        json.loads(source)
    except ValueError:
        return False
    return True


def members(source: str) -> Iterator[tuple[str | None, str]]:
    """The values inside a JSON object or list, each as its own source text, so
    numbers and nested objects keep their spelling.  List items have no key."""
    keyed = source[0] == "{"
    at, key = 1, None
    while True:
        while source[at] in " \t\r\n,:":
            at += 1
        if source[at] in "]}":
            return
        value, end = _JSON.raw_decode(source, at)
        if keyed and key is None:
            key = value
        else:
            yield key, source[at:end]
            key = None
        at = end


def _shown(source: str, keys: tuple[str, ...]) -> str | None:
    if source == "null":
        return None
    if source[0] == '"':
        return json.loads(source)
    if source[0] == "[":
        shown = (_shown(item, keys) for _, item in members(source))
        return " | ".join(text for text in shown if text is not None)
    if source[0] == "{":
        filled = {key: value for key, value in members(source) if value not in ("null", '""')}
        chosen = next((filled[key] for key in keys if key in filled), None)
        return source if chosen is None else _shown(chosen, keys)
    return source


def decode_text(text: str | None, keys: tuple[str, ...] = DISPLAY_KEYS) -> str | None:
    """Decode one raw cell; text that is not JSON is kept as it is."""
    if text is None or not _is_json(text):
        return text
    return _shown(text.strip(), keys)


def texts_inside(text: str | None) -> Iterator[str]:
    """Every string and number inside a cell, at any depth."""
    todo = [] if text is None else [text.strip() if _is_json(text) else json.dumps(text)]
    while todo:
        source = todo.pop()
        if source[0] in "[{":
            todo.extend(value for _, value in members(source))
        elif source != "null":
            yield json.loads(source) if source[0] == '"' else source


def place_matches(text: str | None, zone: str) -> bool:
    """Whether any text inside the cell names the zone, ignoring case and ``ё``."""
    wanted, *found = (t.casefold().replace("ё", "е").strip() for t in (zone, *texts_inside(text)))
    return wanted != "" and any(wanted in t for t in found)


def _map_arrays(series: pd.Series, fn) -> pd.Series:
    return series.map(lambda arr: None if arr is None else [fn(x) for x in arr])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_cells_udf(cells: pd.Series) -> pd.Series:
    return _map_arrays(cells, lambda x: decode_text(x, DISPLAY_KEYS))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_time_cells_udf(cells: pd.Series) -> pd.Series:
    return _map_arrays(cells, lambda x: decode_text(x, TIME_KEYS))


@F.pandas_udf(T.BooleanType())
def _place_matches_udf(cell: pd.Series, zone: pd.Series) -> pd.Series:
    return pd.Series([place_matches(c, z) for c, z in zip(cell, zone)], dtype=bool)


def decode_cells(cells: Column | str) -> Column:
    """Display texts of a row's raw JSON cells, position by position.

    A string gives itself, null gives NULL, a number its JSON text, an object
    the first of ``t, text, name, n, v, y`` that is present and neither null
    nor empty (decoded again), else its JSON text; a list gives its decoded
    items joined by ``' | '``.
    """
    return _decode_cells_udf(F.col(cells) if isinstance(cells, str) else cells)


def decode_time_cells(cells: Column | str) -> Column:
    """Like ``decode_cells`` but objects offer only ``t, text, name, n``, never
    the epoch ``v``."""
    return _decode_time_cells_udf(F.col(cells) if isinstance(cells, str) else cells)


def place_in_zone(cell: Column | str, zone: str) -> Column:
    """Whether a place cell names ``zone`` anywhere inside it."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return _place_matches_udf(c, F.lit(zone))


_ROW_TYPE = T.StructType([
    T.StructField("text", T.ArrayType(T.StringType())),
    T.StructField("time_text", T.ArrayType(T.StringType())),
    T.StructField("in_zone", T.ArrayType(T.BooleanType())),
])


@F.pandas_udf(_ROW_TYPE)
def _decode_row_udf(cells: pd.Series, zone: pd.Series) -> pd.DataFrame:
    texts, times, zones = [], [], []
    for arr, z in zip(cells, zone):
        if arr is None:
            texts.append(None)
            times.append(None)
            zones.append(None)
            continue
        texts.append([decode_text(x, DISPLAY_KEYS) for x in arr])
        times.append([decode_text(x, TIME_KEYS) for x in arr])
        zones.append([place_matches(x, z) for x in arr])
    return pd.DataFrame({"text": texts, "time_text": times, "in_zone": zones})


def decode_row(cells: Column | str, zone: str) -> Column:
    """All three readings of a row's cells in one pass: display texts, time
    texts and, per cell, whether it names ``zone``."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return _decode_row_udf(c, F.lit(zone))
