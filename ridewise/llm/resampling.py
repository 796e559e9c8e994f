"""Draw the documents that look most like a target set, by importance resampling.

Words and runs of words are hashed into buckets.  A bucket gains weight by how
much more common it is in the target than in the corpus, and a document weighs
what its buckets gain.  Gumbel noise turns the order by weight into a draw
without replacement.

The draw needs exact ranks of very many rows.  They come from parallel sorting by
regular sampling: every task sorts its own rows, evenly spaced rows of these runs
split the order into segments of about equal size, each segment is brought
together and sorted, and the sizes of the segments before it give its first rank.
Segments that begin after the last drawn rank stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.common import stored

#: Words, in UTF-8 after A-Z became lower case: digits, letters and all beyond ASCII.
WORD_BYTES = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN_WORDS = 3
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
#: Sampled rows for each segment of the order.
SEGMENT_SAMPLES = 64


def feature_buckets(text: str | None, buckets: int = BUCKETS, run_words: int = RUN_WORDS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of one to ``run_words`` words.

    A checksum can be carried on, so each run costs one step from the run that is a word shorter.
    """
    words = WORD_BYTES.findall((text or "").encode().lower())
    sums = [found := list(map(crc32, words))]
    following = [b" " + word for word in words]
    for k in range(1, run_words):
        sums.append(found := list(map(crc32, following[k:], found)))
    return len(words), np.concatenate([np.array(s, np.int64) for s in sums]) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all texts fall into each bucket: ``bucket``, ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    return texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    counts = np.zeros((2, buckets))
    for row, texts in zip(counts, (target, docs), strict=True):
        for bucket, n in bucket_counts(texts, buckets).collect():  # one row per bucket
            row[bucket] = n
    (t, s), (all_t, all_s) = counts, counts.sum(axis=1)
    ratio = ((t + 1) * (all_s + buckets)) / ((s + 1) * (all_t + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from the first digits of SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, found = feature_buckets(text, len(gains))
            rows.append((n_words, len(found), int(gains[found].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", noise(seed).alias("noise"), weigh("text").alias("w"))
    return weighed.select("doc_id", "w.n_words", "w.n_features", "w.weight", (F.col("w.weight") + F.col("noise")).alias("score"))


def order_keys(score: pd.Series, doc_id: pd.Series, row: pd.Series) -> np.ndarray:
    """Keys whose byte order is: higher score, smaller ``doc_id`` (null last), smaller ``row``."""
    missing = doc_id.isna()
    parts = [~score.to_numpy(np.int64), missing.to_numpy(np.int64), doc_id.where(~missing, 0).to_numpy(np.int64), row.to_numpy(np.int64)]
    unsigned = np.stack(parts, axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(unsigned.astype(">u8")).view("S32").ravel()


def rank_highest(scored: DataFrame, wanted: int, segments: int | None = None) -> DataFrame:
    """Add ``rank``, 1 to ``wanted``, by falling ``score`` and then ``doc_id``; null beyond and for a null score.

    Rows equal in both are ranked one after another.
    """
    spark = scored.sparkSession
    segments = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc_nulls_last("score"), F.asc_nulls_last("doc_id")]
    runs = stored(scored.sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "sorted_runs")
    ranked = F.col("score").isNotNull()

    # Every step-th row of a run, from a place drawn for the run.
    step = max(1, wanted // (segments * SEGMENT_SAMPLES))
    run, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sampled = runs.filter(ranked & (F.pmod(F.xxhash64(run) + place, F.lit(step)) == 0)).select("score", "doc_id", "_row")
    # Twice as many as should be needed; were they too few, the last segment would only be longer.
    samples = sampled.orderBy(*order, "_row").limit(2 * segments * SEGMENT_SAMPLES).toPandas()
    splitters = order_keys(samples["score"], samples["doc_id"], samples["_row"])[SEGMENT_SAMPLES::SEGMENT_SAMPLES]

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, order_keys(score, doc_id, row), side="right"))

    placed = runs.filter(ranked).withColumn("_segment", segment("score", "doc_id", "_row"))
    first, starts = 0, []
    for number, n in sorted(placed.groupBy("_segment").count().collect()):  # one row per segment
        starts.append((number, first))
        first += n
    needed = [(number, start) for number, start in starts if start < wanted]
    last = needed[-1][0] if needed else -1

    inside = Window.partitionBy("_segment").orderBy(*order, "_row")
    before = F.broadcast(spark.createDataFrame(needed, "_segment int, _before long"))
    rank = F.row_number().over(inside) + F.col("_before")
    drawn = placed.filter(F.col("_segment") <= last).join(before, "_segment").withColumn("rank", rank)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = placed.filter(F.col("_segment") > last).unionByName(runs.filter(~ranked), allowMissingColumns=True)
    names = [*scored.columns, "rank"]
    return drawn.select(names).unionByName(rest.withColumn("rank", F.lit(None).cast("long")).select(names))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Rank the documents that a draw towards the texts of ``target`` takes.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``.  ``percent`` of the documents with ``min_words`` words or more
    are drawn; the others have no rank.  Draws hash the seed and the ``doc_id``,
    so reruns agree.

    A null text counts as an empty one, which weighs nothing.  Repeated rows
    count and are ranked one by one.  An empty target or corpus adds nothing to
    any bucket; without documents there are no rows.  Other columns are ignored.
    """
    scored = stored(score_documents(docs, bucket_gains(docs, target), seed), "scores")
    eligible = F.col("n_words") >= min_words
    wanted = scored.filter(eligible).count() * percent // 100
    split = scored.select("doc_id", "n_features", "weight", F.col("score").alias("any_score"), F.when(eligible, F.col("score")).alias("score"))
    ranked = rank_highest(split, wanted)
    return ranked.select("doc_id", "n_features", "weight", F.col("any_score").alias("score"), "rank")
