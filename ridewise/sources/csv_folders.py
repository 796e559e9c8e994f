"""Folders of plain CSV files whose columns may differ in order from file to file."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.schema import ARCHIVE_HEADER_MAP
from ridewise.sources.archives import typed_fields
from ridewise.sources.files import CSV_OPTIONS
from ridewise.sources.tables import typed_stations

STATION_HEADER_MAP = {
    name.upper(): name
    for name in ("terminal_number", "latitude", "longitude", "number_of_bikes", "number_of_empty_docks")
}


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``header`` of every file in a folder; only the start of each file is read."""

    def read(batches):
        for pdf in batches:
            headers = []
            for path in pdf["path"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, buffer_size=1 << 16) as stream:
                    lines = csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""))
                    headers.append(next((line for line in lines if line), []))
            yield pd.DataFrame({"path": pdf["path"], "header": headers})

    # The content column is never selected, so Spark lists the files without opening them.
    paths = spark.read.format("binaryFile").load(folder).select("path")
    return paths.mapInPandas(read, "path string, header array<string>")


def read_by_header(spark: SparkSession, folder: str, columns: Mapping[str, str]) -> DataFrame:
    """Text columns of all CSV files in a folder, found by header name.

    ``columns`` maps headers to column names.  A column that a file lacks is
    null there, and so are empty fields.  Files with the same header are read
    together.  A field may not hold a line break, so that large files can be
    split over tasks.  Headers are read through PyArrow, which must know the
    folder's file system (local, HDFS, S3 or GCS).
    """
    # One row per layout.  The driver lists the folder's files for any read.
    layouts = file_headers(spark, folder).groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    rows = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns.values()]))
    for layout in sorted(layouts, key=lambda r: r["header"]):
        place = {name: at for at, name in enumerate(layout["header"])}
        schema = T.StructType([T.StructField(f"_{at}", T.StringType()) for at in range(len(layout["header"]))])
        if not len(schema):
            continue
        lines = spark.read.options(**CSV_OPTIONS | {"multiLine": "false"}).schema(schema).csv(layout["paths"])
        rows = rows.union(lines.select(*(
            (F.nullif(F.col(f"_{place[header]}"), F.lit("")) if header in place else F.lit(None).cast("string")).alias(column)
            for header, column in columns.items()
        )))
    return rows


def read_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rides of all CSV files in a folder, one row per data line."""
    return read_by_header(spark, folder, ARCHIVE_HEADER_MAP).select(*typed_fields())


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The typed station table from the CSV files in a folder; a repeated station is an error."""
    return typed_stations(read_by_header(spark, folder, STATION_HEADER_MAP))
