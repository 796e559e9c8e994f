"""A training corpus from raw documents, in five stages.

Documents in an unrecognised language go first, then near copies, then
documents that hold benchmark items.  The rest is mixed to target source
weights and put into shards.  Each stage is written as a Parquet table, from
which the next one starts and a broken run can be followed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm import decontaminate, language_id, mixing, sharding, simhash
from ridewise.llm.common import read_table, stored
from ridewise.session import bounded_broadcast

#: A document stays if its language is at least this probable.
MIN_LANGUAGE_SCORE = 0.3
#: Most documents whose number of copies is sent to every executor; more are joined by a shuffle.
BROADCAST_COPIES = 500_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``ids``; rows without an id always stay."""
    return docs.join(bounded_broadcast(stored(ids.distinct(), "removed")), "doc_id", "left_anti")


def recognised_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text or letters and those in no language that the corpus labels.

    The network learns from the labels of the documents themselves.  Without
    any label no document can be judged, and those with letters stay.  Rows
    that share a ``doc_id`` go together if one of them goes.
    """
    network = language_id.train(docs)
    found = language_id.identify(docs, network)
    if not network.languages:
        return docs.filter(F.regexp_like("text", F.lit(r"\p{L}")))
    rejected = (F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)
    return _without(docs, found.filter(rejected).select("doc_id"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share a ``doc_id`` are one document and stay or go together.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    first = F.bool_or(F.col("doc_id") == F.col("component_id"))
    return _without(docs, groups.groupBy("doc_id").agg(first.alias("first")).filter(~F.col("first")).select("doc_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document that holds a benchmark item, edited or not."""
    found = decontaminate.find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.select("doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix says: not at all, once or twice.

    Rows that share a ``doc_id`` are taken equally often.
    """
    copies = mixing.mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("n"))
    taken = bounded_broadcast(stored(copies.filter(F.col("n") > 0), "taken"), BROADCAST_COPIES).withColumnRenamed("doc_id", "_id")
    every = F.explode(F.sequence(F.lit(1), F.col("n")))
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.withColumn("_copy", every).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``: shards of nearly equal size with equal texts together."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language identification", recognised_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the sharded corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
