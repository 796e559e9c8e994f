"""Mix sources to target sizes by choosing whole documents.

Each source gets a target number of words.  Its documents all have the same
expected number of copies, target over size, which is rarely a whole number.
Pivotal rounding settles the fractions: two documents trade words, one gaining
what the other loses, until one of them has no fraction left.  The direction
is drawn so that expectations stay, and the words of the pair never change, so
a source misses its target by less than one document.  Its last group then makes
up most of that miss by taking or leaving documents of about that size.

Groups of documents are rounded in parallel.  Each leaves at most one document
with a fraction, and those meet in the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import stored, word_count
from ridewise.operators.ordering import running_position

#: Documents in a leaf of the reduction tree, and branches of its nodes.
LEAF_ROWS = 4096
BRANCHES = 64

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2


def source_targets(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Words that each source should give: ``source``, ``n_docs``, ``source_size``, ``target``.

    ``sized`` has ``source`` and ``size``.  Sources in code-point order, null
    last, weigh ``weights`` in turn and share ``total_share`` of all words.  No
    target exceeds ``max_copies`` times its source; what that cuts off is
    shared again by weight.
    """
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    place = F.pmod(F.col("place"), F.lit(len(weights))).cast("int")
    sources = stored(
        running_position(totals, ["source"], out="place").select(
            "source", "n_docs", "source_size", F.get(F.array(*map(F.lit, weights)), place).alias("weight")
        ),
        "sources",
    )
    size, weight = F.col("source_size"), F.col("weight")
    total = total_share * (sources.agg(F.sum(size)).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = size * max_copies <= level * weight
        n, used, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, size)), F.sum(F.when(~full, weight))
        ).first()
        if n == capped or not free:
            break
        level, capped = (total - max_copies * (used or 0)) / free, n
    target = F.least(size * F.lit(float(max_copies)), level * weight)
    return sources.select("source", "n_docs", "source_size", F.when(full, size * float(max_copies)).otherwise(target).alias("target"))


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding of one group; at most one row keeps a fraction, none in the last group of a source.

    Large documents trade first, so the one that is left at the end is small.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    size, part, draws = rows["size"].tolist(), rows["part"].tolist(), rows["draw"].tolist()
    open_row = None
    for j, share in enumerate(part):
        if size[j] == 0:
            part[j] = float(draws[j] < share)
        elif 0 < share < 1:
            if open_row is None:
                open_row = j
                continue
            i = open_row
            a, b = part[i] * size[i], share * size[j]
            up, down = min(size[i] - a, b), min(a, size[j] - b)
            if draws[j] * (up + down) < down:  # i gains what j loses
                part[i], part[j] = (1.0, (b - up) / size[j]) if up < b else ((a + up) / size[i], 0.0)
            else:
                part[i], part[j] = (0.0, (b + down) / size[j]) if down == a else ((a - down) / size[i], 1.0)
            open_row = next((k for k in (i, j) if 0 < part[k] < 1), None)
    if open_row is not None and rows["groups"][0] == 1:
        taken = float(draws[open_row] < part[open_row])
        missing, part[open_row] = (part[open_row] - taken) * size[open_row], taken
        _make_up(missing, size, part)
    return rows.assign(part=part)


def _make_up(missing: float, size: list[int], part: list[float]) -> None:
    """Take or leave further documents while that brings the words nearer to the target."""
    while missing:
        wanted, words = float(missing < 0), abs(missing)
        near = min(
            (k for k, p in enumerate(part) if p == wanted and 0 < size[k] < 2 * words),
            key=lambda k: abs(words - size[k]),
            default=None,
        )
        if near is None:
            return
        part[near] = 1.0 - wanted
        missing += size[near] if wanted else -size[near]


def mix(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Choose how many ``copies`` of each document a mix takes.

    ``sized`` has ``doc_id``, ``source`` and ``size`` in words; ``targets`` is
    as ``source_targets`` returns it.  Returns those columns of both with
    ``copies``, one row per row of ``sized``.  Draws hash the seed and the
    ``doc_id``, so reruns agree.

    A null source is a source.  A document without words may be taken but adds
    nothing.  Repeated rows are chosen one by one.  Empty tables give no rows.
    """

    def draw(*keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / float(1 << 52)

    s = targets.withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("n_docs") / LEAF_ROWS).cast("bigint")
    rows = (
        sized.select("doc_id", "source", "size")
        .join(s, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            F.floor(rate).cast("int").alias("whole"),
            (rate - F.floor(rate)).alias("part"),
            groups.alias("groups"),
            F.pmod(F.xxhash64(F.lit("leaf"), "doc_id"), groups).alias("group"),
            draw(F.lit(0), "doc_id").alias("draw"),
        )
    )
    done, level = [], 0
    while True:
        rounded = rows.groupBy("source", "group").applyInPandas(_round_group, rows.schema)
        rounded = stored(rounded, "rounded")
        settled = F.col("part").isin(0.0, 1.0)
        done.append(rounded.filter(settled))
        left = rounded.filter(~settled)
        if left.isEmpty():
            break
        level += 1
        rows = left.withColumns({
            "groups": F.ceil(F.col("groups") / BRANCHES).cast("bigint"),
            "group": F.floor(F.col("group") / BRANCHES).cast("bigint"),
            "draw": draw(F.lit(level), "doc_id"),
        })
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    copies = F.col("whole") + F.col("part").cast("int")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Mix all documents, measured in words, to the default weights."""
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix(sized, source_targets(sized))
