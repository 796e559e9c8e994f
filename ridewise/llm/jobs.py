"""Ready-to-run corpus jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``,
``source``), ``pages.parquet`` (``page_id``, ``url``, ``html``) and
``benchmark.parquet`` (``item_id``, ``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm import (
    decontaminate,
    fill_middle,
    html_text,
    language_id,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    resampling,
    secrets,
    sharding,
    simhash,
    warc,
)
from ridewise.llm.common import read_table, text_or_empty
from ridewise.session import fresh_work_dir


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    ratios = secrets.train_models(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, ratios)
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"] < len(secrets.PATTERNS))

    def count(kind: str) -> Column:
        at = secrets.KINDS.index(kind)
        return F.size(F.filter(spans, lambda s: s["kind"] == at)).cast("bigint")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, _, _ in secrets.PATTERNS),
        F.sha2(secrets.spans_text(known), 256).alias("base_sha256"),
        secrets.spans_text(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out as a reader sees it."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and list the records read back."""
    folder = fresh_work_dir(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(spark, folder).drop("url", "html")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the edits."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.find_benchmark_items(docs, items)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    network = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    kept = line_dedup.drop_common_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of nearly equal size for every document, equal texts together."""
    docs = read_table(spark, tables_dir, "documents")
    # The texts themselves stay where they are; only their keys are shuffled.
    keys = sharding.text_keys() | {"text_crc32": F.crc32(text_or_empty("text"))}
    return sharding.place(docs.select("doc_id", *(key.alias(name) for name, key in keys.items()))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether voting rules keep it."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged to train filling in the middle, with digests of the result and of the text restored from it."""
    moved = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in training sequences.

    ``tokenizers`` is a folder of tokenizer files, by default ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a draw towards the benchmark's texts takes, in order."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target)
