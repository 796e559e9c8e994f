"""Continuous ingest of ride archives that land in a folder.

New ZIP files are discovered by Spark's file source, unpacked with the same
code as the batch ingest, and appended to the year-partitioned ride table by
the Parquet file sink.  The source's offset log and the sink's metadata log
in the checkpoint folder make the pipeline exactly-once across restarts: an
archive already committed is never read again, and a batch interrupted
before its commit is replayed in full.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridewise.schema import ARCHIVE_RIDE_SCHEMA
from ridewise.sources.archives import archive_rides

#: Archives may arrive with any age.  Spark's default skips files a week older than the newest one seen.
MAX_FILE_AGE = "36500d"

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def landed_archives(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (path, content) for every ZIP arriving below ``landing_dir``.

    ``path`` is relative to ``landing_dir``, so rows do not depend on where
    the landing folder is mounted.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(landing_dir)
    root = re.escape(landing_dir.rstrip("/").split(":", 1)[-1].lstrip("/"))
    rel = F.regexp_extract(F.col("path"), f"{root}/(.*)$", 1)
    return raw.select(rel.alias("path"), "content")


def start_archive_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream into ``table_dir`` (Parquet, partitioned by year).

    With ``available_now`` the query processes every archive present and
    stops; otherwise it polls the landing folder every ``processing_time``.
    """
    rides = archive_rides(landed_archives(spark, landing_dir, max_files_per_trigger))
    writer = (
        rides.writeStream.format("parquet")
        .partitionBy("year")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of the ride table written by the stream."""
    return spark.read.schema(ARCHIVE_RIDE_SCHEMA).parquet(table_dir)
