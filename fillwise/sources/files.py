"""Landed provider files: CSV and JSON exports, spreadsheet workbooks, file
listings, and relational tables over JDBC.

Every reader returns text columns plus the file each row came from, so
conforming and lineage happen in Spark after the read.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedFormat:
    """How one provider's exports are written."""
    feed: str
    path: str | list[str]
    kind: str = "csv"            # "csv", "json", or "any csv" to find out each file's format
    sep: str = ","
    encoding: str = "UTF-8"
    header: bool = True


STANDARD_CHARSETS = {"UTF-8", "UTF8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32"}


def read_feed(spark: SparkSession, fmt: FeedFormat) -> DataFrame:
    """All columns as text, plus ``feed`` and ``file_name`` lineage.

    Legacy code pages such as ``windows-1254`` (Turkish exports) need Spark's
    full Java charset list, which is switched on for such feeds.
    """
    if fmt.encoding.upper() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    if fmt.kind == "json":
        df = spark.read.option("primitivesAsString", "true").option("encoding", fmt.encoding).json(fmt.path)
    else:
        df = (spark.read.option("header", fmt.header).option("sep", fmt.sep)
              .option("encoding", fmt.encoding).option("inferSchema", "false")
              .option("mode", "PERMISSIVE").csv(fmt.path))
    return df.select(F.lit(fmt.feed).alias("feed"), F.col("_metadata.file_name").alias("file_name"),
                     *[F.col(f"`{c}`") for c in df.columns])


SEPARATORS = (",", ";", "\t", "|")
#: The encoding of files that are not UTF-8.
LEGACY_ENCODING = "windows-1254"


def csv_formats(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``path, encoding, sep, header`` of every CSV file below ``path``; empty files are left out.

    A file is UTF-8 if all its lines are, as one Turkish letter may come late.  The separator
    is the one that stands most often outside quotes in the first line.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path).where("value <> ''")
             .select(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path"), F.is_valid_utf8("value").alias("utf8"),
                     F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("at"), "value"))
    files = lines.groupBy("path").agg(F.min_by("value", "at").alias("header"), F.every("utf8").alias("utf8"))
    bare = F.regexp_replace("header", '"[^"]*"', "")
    counted = [F.struct(F.size(F.split(bare, re.escape(sep))).alias("n"), F.lit(-rank).alias("rank"), F.lit(sep).alias("sep"))
               for rank, sep in enumerate(SEPARATORS)]
    return files.select("path", F.when(F.col("utf8"), "UTF-8").otherwise(LEGACY_ENCODING).alias("encoding"),
                        F.greatest(*counted)["sep"].alias("sep"), F.col("header").cast("binary").alias("header"))


def read_any_csv(spark: SparkSession, feed: str, path: str | list[str]) -> DataFrame:
    """CSV files of mixed encodings, separators and columns; files written alike share one scan."""
    alike = csv_formats(spark, path).groupBy("encoding", "sep", "header").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    # Names such as "export[1].csv" are no patterns.
    formats = [FeedFormat(feed, [re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in f.paths], sep=f.sep, encoding=f.encoding)
               for f in alike.orderBy("paths").collect()]
    if not formats:
        raise FileNotFoundError(f"no CSV file with content in {path}")
    return read_provider_files(spark, formats)


def read_provider_files(spark: SparkSession, formats: list[FeedFormat]) -> DataFrame:
    """Every feed's rows in one frame; columns a feed lacks are NULL."""
    frames = [read_any_csv(spark, f.feed, f.path) if f.kind == "any csv" else read_feed(spark, f) for f in formats]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """File listing (path, name, modification time, size); file contents are
    never read because the content column is not selected."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(folder))
    return listing.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                          "modificationTime", "length")


def latest_file_per_feed(listing: DataFrame, feeds: dict[str, tuple[str, str]]) -> DataFrame:
    """Newest file per feed.  ``feeds`` maps a feed to (file-name regex,
    ``'mtime'`` or ``'name'``): inputs are newest by modification time,
    reports by name."""
    parts = []
    for feed, (pattern, order) in feeds.items():
        rows = listing.filter(F.col("file_name").rlike(pattern))
        key = F.struct("modificationTime", "file_name") if order == "mtime" else F.struct("file_name")
        parts.append(rows.groupBy().agg(F.max_by(F.struct("path", "file_name", "modificationTime"), key)
                                        .alias("f")).select(F.lit(feed).alias("feed"), "f.*")
                     .filter(F.col("path").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- spreadsheet workbooks ------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COL = re.compile(r"([A-Z]+)")


def _col_index(ref: str) -> int:
    letters = _COL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_rows(content: bytes) -> Iterator[tuple[str, int, list]]:
    """(sheet, zero-based row number, cell texts) of an ``.xlsx`` file."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS):
                rels[rel.get("Id")] = rel.get("Target")
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            target = rels.get(sheet.get(f"{{{_NS['r']}}}id"), "")
            path = posixpath.normpath(posixpath.join("xl", target)) if not target.startswith("/") else target[1:]
            if path not in names:
                continue
            data = ET.fromstring(z.read(path))
            for row in data.iter(f"{{{_NS['m']}}}row"):
                cells: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                    elif kind == "b" and v is not None:
                        text = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        text = v.text if v is not None else None
                    cells[_col_index(c.get("r"))] = text
                width = max(cells) + 1 if cells else 0
                yield sheet.get("name"), int(row.get("r")) - 1, [cells.get(i) for i in range(width)]


def _parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                for sheet, row_no, cells in workbook_rows(bytes(content)):
                    out.append((name, sheet, row_no, cells))
            except (zipfile.BadZipFile, KeyError, ET.ParseError):
                out.append((name, None, None, None))
        yield pd.DataFrame(out, columns=["file_name", "sheet_name", "row_no", "cells"])


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """A folder of workbooks as (file_name, sheet_name, row_no, cells).

    Files are spread over executors by the binary-file source; each task
    unzips its own files.  An unreadable file yields one row with a NULL sheet.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_parse_workbooks,
                             "file_name string, sheet_name string, row_no int, cells array<string>")


# -- relational databases -------------------------------------------------------

def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """A table read in ``partitions`` parallel range slices of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 1000, partitions: int | None = None) -> None:
    """Publish a result table; each partition writes in batches of ``batch_size``."""
    out = df.repartition(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
