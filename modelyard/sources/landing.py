"""Files in a landing folder: an audit before they are read, and their records as a table.

The input has the shape of Spark's ``binaryFile`` source (path, modificationTime
or modification_time, length, content), so the same audit runs on a folder
listing or on a table of landed files.  The audit inspects only the first bytes of each
file; verdicts are plain column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.sources.io import table_exists

MIN_BYTES = 1024
SNIFF_BYTES = 2048
CHECKED_ROWS = 5
HTML_MARKERS = ["<html", "<!doctype html"]
#: Records that leave a task together.
RECORDS_AT_ONCE = 10_000


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _fields(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ","))


def audit(files: DataFrame) -> DataFrame:
    """One verdict per file: too_small, html, unparseable or ok, and whether it passed."""
    # All signs looked for are ASCII, so any bytes can be read as Latin-1, whatever their encoding.
    head = F.lower(F.decode(F.substring(F.col("content"), 1, SNIFF_BYTES), "ISO-8859-1"))
    text = F.decode(F.col("content"), "ISO-8859-1")
    lines = F.transform(F.slice(F.split(text, "\n", CHECKED_ROWS + 2), 1, CHECKED_ROWS + 1),
                        lambda l: F.regexp_replace(l, "\r$", ""))
    t = files.select("path", "length", head.alias("_head"), lines.alias("_lines"))
    header_fields = _fields(F.col("_lines")[0])
    data = F.slice(F.col("_lines"), 2, CHECKED_ROWS)
    bad = F.exists(data, lambda l: (_fields(l) > header_fields) | (_quotes(l) % 2 == 1))
    is_html = F.lit(False)
    for marker in HTML_MARKERS:
        is_html = is_html | F.contains(F.col("_head"), F.lit(marker))
    verdict = (F.when(F.col("length") < MIN_BYTES, "too_small").when(is_html, "html")
               .when(bad, "unparseable").otherwise("ok"))
    return t.select("path", "length", verdict.alias("verdict"), (verdict == "ok").alias("passed"))


#: One field: in quotes, where commas, line breaks and doubled quotes belong to it, or up to the next comma or line end.
FIELD = re.compile(r'"((?:[^"]|"")*+)"([^,\n]*)|([^,\n]*)')


def split_records(text: str) -> Iterator[tuple[list[str], bool]]:
    """The records of comma-separated text, and whether each is whole (False: a quote is never closed).

    Lines end in LF or CRLF; empty lines are skipped.
    """
    at, fields = 0, []
    while at < len(text):
        found = FIELD.match(text, at)
        quoted, behind, plain = found.groups()
        if quoted is None and plain.startswith('"'):
            yield [*fields, text[at + 1:]], False
            return
        rest = plain if quoted is None else behind
        end = found.end()
        if text[end: end + 1] == "\n":
            rest = rest.removesuffix("\r")
        fields.append(rest if quoted is None else quoted.replace('""', '"') + rest)
        if text[end: end + 1] == ",":
            at = end + 1
            if at < len(text):
                continue
            fields.append("")
        if len(fields) > 1 or fields[0] or quoted is not None:
            yield fields, True
        at, fields = end + 1, []


def read_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(path, record_no, reason, columns...): all records of whole files with a header, as text.

    Columns are found by their trimmed names in the header, whatever their order; a missing
    column or an empty field is null.  Records are numbered from 1 behind the header.  One with more
    fields than the header, or with an open quote, has a ``reason`` and no values; a file that is not
    UTF-8 gives a single row without a number.  A null content counts as an empty file.
    """
    names = ["path", "record_no", "reason", *columns]
    schema = "path STRING, record_no BIGINT, reason STRING, " + ", ".join(f"`{c}` STRING" for c in columns)
    nothing = [None] * len(columns)

    def rows(path: str, content: bytes | None):
        try:
            text = (content or b"").decode("utf-8-sig")
        except UnicodeDecodeError:
            yield path, None, "not valid UTF-8", *nothing
            return
        records = split_records(text)
        header, whole = next(records, ([], True))
        if not whole:
            yield path, None, "the header has a quote that is never closed", *nothing
            return
        places: dict[str, int] = {}
        for i, name in enumerate(header):
            places.setdefault(name.strip(), i)
        chosen = [places.get(c, len(header)) for c in columns]
        for number, (fields, whole) in enumerate(records, 1):
            if not whole or len(fields) > len(header):
                yield path, number, "more fields than the header" if whole else "a quote is never closed", *nothing
            else:
                yield path, number, None, *((fields[i] or None) if i < len(fields) else None for i in chosen)

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                found = rows(path.as_py(), content.as_py())
                while part := list(islice(found, RECORDS_AT_ONCE)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, pa.int64() if name == "record_no" else pa.string())
                         for name, values in zip(names, zip(*part))], names)

    return files.select("path", "content").mapInArrow(run, schema)


def load_files(files: DataFrame, columns: Sequence[str], store: str) -> DataFrame:
    """Adds the records of every usable file to the raw table in ``store``; the table afterwards.

    What cannot be read goes to the ``quarantine`` table with path, number and reason.  A file that
    is in a table already is not read into it again, so a load can be repeated at any time.
    """
    spark = files.sparkSession
    usable = files.join(audit(files).filter("passed").select("path"), "path", "left_semi").repartition("path")
    read = read_records(usable, columns)
    for table, rows in (("quarantine", read.filter("reason IS NOT NULL").select("path", "record_no", "reason")),
                        ("raw", read.filter("reason IS NULL").drop("reason"))):
        known = spark.read.parquet(f"{store}/{table}") if table_exists(spark, f"{store}/{table}") else None
        if known is not None:
            rows = rows.join(known.select("path").distinct(), "path", "left_anti")
        rows.write.mode("append").parquet(f"{store}/{table}")
    return spark.read.parquet(f"{store}/raw")
