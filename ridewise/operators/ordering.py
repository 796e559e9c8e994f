"""Global positions and running counts without funnelling a group into one task.

An unpartitioned window (or one partitioned by a hot key) sends every row of
the group to a single task.  ``running_position`` instead range-partitions
rows on (group, order) keys so that even a group holding a third of all rows
is spread over many tasks, numbers rows inside each sorted partition, and
adds per-partition offsets from a small table whose size is bounded by the
partition count plus the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.session import bounded_broadcast, checkpointed

_PART = "_rp_part"
_LOCAL = "_rp_local"


def _as_sort(c: Column | str) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _weighed(ranged: DataFrame, weight: str) -> DataFrame:
    """Add each row's partition and the weight of the rows before it in that partition."""
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField(_PART, T.IntegerType(), False), T.StructField(_LOCAL, T.LongType(), False)]
    )

    def scan(batches):
        part = TaskContext.get().partitionId()
        carry = 0
        for pdf in batches:
            w = pdf[weight].to_numpy(dtype=np.int64)
            cs = np.cumsum(w)
            pdf[_PART] = np.int32(part)
            pdf[_LOCAL] = carry + cs - w
            carry += int(cs[-1]) if len(cs) else 0
            yield pdf

    return ranged.mapInPandas(scan, schema)


def running_position(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    weight: str | None = None,
    out: str = "pos_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the total weight of rows ordered before each row in its group.

    With no ``weight`` every row weighs 1, so ``out`` is the 0-based position
    of the row in ``order`` within its ``group``.  ``order`` should end with a
    unique key so that positions are deterministic across task retries.
    String entries of ``order`` sort ascending with nulls last.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group] + [_as_sort(c) for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)

    # Offsets and rows must come from one materialisation: range bounds are
    # sampled at run time, so a second evaluation could cut partitions
    # differently.  A reliable checkpoint also survives executor loss.
    scanned = checkpointed(_weighed(ranged, weight) if weight else ranged.withColumns({
        _PART: F.spark_partition_id(),
        _LOCAL: F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1),  # the row's place in its partition
    }))

    wexpr = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    per_part_group = scanned.groupBy(_PART, *group).agg(
        F.min(_LOCAL).alias("_rp_min_local"), F.sum(wexpr).alias("_rp_total")
    )
    # Partition offsets: one row per partition, a bounded table.
    part_totals = per_part_group.groupBy(_PART).agg(F.sum("_rp_total").alias("_rp_ptotal"))
    part_offsets = part_totals.select(
        _PART,
        (
            F.coalesce(
                F.sum("_rp_ptotal").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_rp_poffset"),
    )
    # Start of each group in the global order.
    group_start = (
        per_part_group.join(part_offsets, _PART)
        .groupBy(*group)
        .agg(F.min(F.col("_rp_poffset") + F.col("_rp_min_local")).alias("_rp_gstart"))
    )
    # At most one row per partition: a bound fixed by construction.
    res = scanned.join(F.broadcast(part_offsets), _PART)
    if group:
        # One row per group, from checkpointed rows, so the size check is cheap.
        gs = bounded_broadcast(group_start).withColumnsRenamed({g: f"_rp_g_{g}" for g in group})
        cond = [F.col(g).eqNullSafe(F.col(f"_rp_g_{g}")) for g in group]
        res = res.join(gs, cond).drop(*[f"_rp_g_{g}" for g in group])
        start = F.col("_rp_gstart")
    else:
        start = F.lit(0).cast("bigint")
    res = res.withColumn(out, F.col("_rp_poffset") + F.col(_LOCAL) - start)
    return res.drop(_PART, _LOCAL, "_rp_poffset", "_rp_gstart")


def first_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int, out: str = "pos"
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; ``out`` is 1-based.

    Works for any ``n`` and any group size: positions come from
    ``running_position``, never from a window over a whole group.
    """
    ranked = running_position(df, order, group, out="_fn_before")
    return ranked.filter(F.col("_fn_before") < n).withColumn(out, F.col("_fn_before") + 1).drop(
        "_fn_before"
    )


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k, no full sort)."""
    return df.orderBy(*order).limit(n)
