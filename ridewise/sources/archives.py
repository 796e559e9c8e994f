"""Zipped CSV ride archives: unpack on executors, align columns by header name.

A first pass reads only each archive's directory and slices out every
member's compressed bytes as its own row (no copy of the archive per
member).  Members are then shuffled apart, so each one is decompressed and
parsed by its own task, and a large archive no longer pins one task.  Python
only inflates and splits CSV fields, streaming through each member and
emitting bounded chunks; all typing happens afterwards in JVM expressions.
"""

from __future__ import annotations

import bz2
import csv
import io
import struct
import zipfile
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions.calendar import parse_wallclock
from ridewise.schema import ARCHIVE_HEADER_MAP

#: Canonical text columns an archive line is split into, in output order.
TEXT_FIELDS = list(ARCHIVE_HEADER_MAP.values())

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in TEXT_FIELDS]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("n_lines", T.LongType()),
    ]
)

# Rows handed back to Spark per Arrow batch while parsing one member.
CHUNK_ROWS = 50_000

COMPRESSED_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("method", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

_LOCAL_HEADER = struct.Struct("<4s5H3L2H")


def split_members(batches):
    """mapInPandas body: ZIP rows to one row per member holding its compressed bytes.

    Only the ZIP directory and local headers are read here; the member bytes
    are sliced out unchanged, so the output is no larger than the archives.
    """
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    head = _LOCAL_HEADER.unpack_from(content, info.header_offset)
                    start = info.header_offset + _LOCAL_HEADER.size + head[9] + head[10]
                    out.append((path, info.filename, info.compress_type, content[start:start + info.compress_size]))
        if out:
            yield pd.DataFrame(out, columns=["path", "member", "method", "data"])


class _Inflater(io.RawIOBase):
    """A readable stream over one member's compressed bytes."""

    def __init__(self, data: bytes, method: int):
        if method == zipfile.ZIP_STORED:
            self._dec = None
        elif method == zipfile.ZIP_DEFLATED:
            self._dec = zlib.decompressobj(-15)
        elif method == zipfile.ZIP_BZIP2:
            self._dec = bz2.BZ2Decompressor()
        else:
            raise ValueError(f"unsupported ZIP compression method {method}")
        self._src = memoryview(data)
        self._pos = 0
        self._out = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buf) -> int:
        while not self._out and self._pos < len(self._src):
            chunk = bytes(self._src[self._pos:self._pos + (1 << 20)])
            self._pos += len(chunk)
            self._out = chunk if self._dec is None else self._dec.decompress(chunk)
        if not self._out and self._dec is not None and hasattr(self._dec, "flush"):
            self._out = self._dec.flush()
        n = min(len(buf), len(self._out))
        buf[:n] = self._out[:n]
        self._out = self._out[n:]
        return n


def _is_blank(record: list[str]) -> bool:
    return len(record) == 0 or (len(record) == 1 and record[0].strip() == "")


def _member_reader(data: bytes, method: int):
    raw = io.BufferedReader(_Inflater(data, method), buffer_size=1 << 20)
    return csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))


def split_member_lines(batches):
    """mapInPandas body: compressed members to one row per non-blank data line."""
    for pdf in batches:
        for path, member, method, data in zip(pdf["path"], pdf["member"], pdf["method"], pdf["data"]):
            yield from _lines_of(path, member, _member_reader(data, int(method)))


def _lines_of(path: str, member: str, reader):
    """Rows of one member, columns aligned by header name, in chunks."""
    columns = ["path", "member", "line_no", *TEXT_FIELDS]
    header = next(reader, None)
    if header is None:
        return
    position = {ARCHIVE_HEADER_MAP[h]: i for i, h in enumerate(header) if h in ARCHIVE_HEADER_MAP}
    picks = [position.get(f) for f in TEXT_FIELDS]
    rows = []
    line_no = 0
    for rec in reader:
        if _is_blank(rec):
            continue
        line_no += 1
        values = [(rec[i] if i < len(rec) and rec[i] != "" else None) if i is not None else None for i in picks]
        rows.append((path, member, line_no, *values))
        if len(rows) >= CHUNK_ROWS:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def describe_members(batches):
    """mapInPandas body: one row per compressed member with its header and data line count."""
    for pdf in batches:
        out = []
        for path, member, method, data in zip(pdf["path"], pdf["member"], pdf["method"], pdf["data"]):
            reader = _member_reader(data, int(method))
            header = next(reader, None)
            n = sum(1 for rec in reader if not _is_blank(rec))
            out.append((path, member, list(header or []), n))
        if out:
            yield pd.DataFrame(out, columns=["path", "member", "header", "n_lines"])


def compressed_members(archives: DataFrame) -> DataFrame:
    """One row per archive member with its compressed bytes, spread over tasks by member."""
    members = archives.select("path", "content").mapInPandas(split_members, COMPRESSED_MEMBER_SCHEMA)
    return members.repartition("path", "member")


def archive_lines(archives: DataFrame) -> DataFrame:
    """Raw text of every non-blank data line of every member, aligned by header.

    Members are decompressed and parsed in parallel, one task per member at
    most, rather than one task per archive.
    """
    return compressed_members(archives).mapInPandas(split_member_lines, RAW_LINE_SCHEMA)


def typed_fields() -> list[Column]:
    """The text fields of a ride line in their types; malformed values become null, never errors."""
    return [
        F.col("duration_s").try_cast("bigint").alias("duration_s"),
        parse_wallclock(F.col("start_ts")).alias("start_ts"),
        parse_wallclock(F.col("end_ts")).alias("end_ts"),
        F.col("start_station_id").try_cast("int").alias("start_station_id"),
        F.col("start_station_name"),
        F.col("end_station_id").try_cast("int").alias("end_station_id"),
        F.col("end_station_name"),
        F.col("bike_id"),
        F.col("member_type"),
    ]


def type_archive_lines(lines: DataFrame) -> DataFrame:
    """Type raw archive lines and add the start ``year``."""
    typed = lines.select("path", "member", "line_no", *typed_fields())
    return typed.withColumn("year", F.year("start_ts"))


def archive_rides(archives: DataFrame) -> DataFrame:
    """Typed rides of every archive, one row per data line, with ``year``."""
    return type_archive_lines(archive_lines(archives))


def header_layouts(archives: DataFrame) -> DataFrame:
    """Each member's header in file order, its line count and a layout id.

    ``layout_id`` ranks distinct header lists by the earliest (path, member)
    they appear in; the ranking runs over the small table of distinct layouts.
    """
    members = compressed_members(archives).mapInPandas(describe_members, MEMBER_SCHEMA)
    first_seen = members.groupBy("header").agg(F.min(F.struct("path", "member")).alias("_first"))
    ranked = first_seen.select(
        "header",
        F.dense_rank().over(_layout_order()).cast("int").alias("layout_id"),
    )
    return members.join(ranked, "header").select("path", "member", "header", "n_lines", "layout_id")


def _layout_order():
    from pyspark.sql import Window

    # One row per distinct header list: a small table.
    return Window.orderBy(F.col("_first.path"), F.col("_first.member"))
