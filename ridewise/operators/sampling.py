"""Keyed, partition-independent sampling and splitting.

Every decision is a function of a row key and a seed, never of partitioning
or task order, so reruns, retries and repartitioning give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.session import checkpointed

# Seeds of the three independent random streams.
SAMPLE_SEED = 333
SPLIT_SEED = 33
FOLD_SEED = 7


def keyed_draw(seed: int, *keys: Column) -> Column:
    """A draw from 0 to 2^32 - 1 from a key: the first 8 hex digits of the MD5 of ``'{seed}:{key}'``.

    Several keys are joined with ``':'``.
    """
    parts: list[Column] = [F.lit(f"{seed}")]
    for k in keys:
        parts += [F.lit(":"), k.cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: int, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from a key: ``keyed_draw`` divided by 2^32."""
    return keyed_draw(seed, *keys) / F.lit(float(2**32))


def sample_rides(rides: DataFrame, keep: float = 0.5, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keyed Bernoulli sample: rows with ``u < keep``; ``u`` is returned."""
    return rides.withColumn("u", keyed_uniform(seed, F.col("ride_id"))).filter(F.col("u") < keep)


def split_train_test(rides: DataFrame, train: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """Label each ride ``train`` (``u < train``) or ``test``."""
    u = keyed_uniform(seed, F.col("ride_id"))
    return rides.withColumn("split", F.when(u < train, "train").otherwise("test"))


def assign_folds(rides: DataFrame, k: int, seed: int = FOLD_SEED, out: str = "fold") -> DataFrame:
    """Assign each ride to one of ``k`` folds from its keyed draw."""
    u = keyed_uniform(seed, F.col("ride_id"))
    return rides.withColumn(out, F.least(F.floor(u * k).cast("int"), F.lit(k - 1)))


def _holding(rows: DataFrame, bucket: Column, k: int) -> tuple[int, int]:
    """The bucket with the ``k``-th row in bucket order, and how many rows come before that bucket."""
    before = 0
    # At most 2^16 buckets.
    for number, n in sorted(rows.groupBy(bucket.alias("bucket")).count().collect()):
        if before + n >= k:
            return number, before
        before += n
    raise ValueError(f"fewer than {k} rows")


def exact_holdout(
    rides: DataFrame, fraction: float = 0.33, seed: int = SPLIT_SEED, key: Sequence[str] = ("ride_id",)
) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (half to even), without replacement.

    The holdout is the rows with the smallest ``(u, key)``.  Nothing is sorted:
    counts of the draws' upper and then lower half find the draw at which the
    holdout ends, and only rows with that very draw are compared by key.
    """
    drawn = checkpointed(rides.withColumn("_draw", keyed_draw(seed, *[F.col(c) for c in key])))
    draw, k = F.col("_draw"), round(fraction * drawn.count())
    if k == 0:
        return drawn.limit(0).drop("_draw")
    high, before = _holding(drawn, F.shiftright(draw, 16), k)
    same_high = drawn.filter(F.shiftright(draw, 16) == high)
    low, before_low = _holding(same_high, draw.bitwiseAND(0xFFFF), k - before)
    last = (high << 16) + low
    ends = [F.col(c).asc_nulls_last() for c in key]
    tied = drawn.filter(draw == last).orderBy(*ends).limit(k - before - before_low)
    return drawn.filter(draw < last).unionByName(tied).drop("_draw")


def complement(rows: DataFrame, removed: DataFrame, key: Sequence[str] = ("ride_id",)) -> DataFrame:
    """Rows whose key is not among ``removed``'s keys (a left anti join)."""
    return rows.join(removed.select(*key), list(key), "left_anti")
