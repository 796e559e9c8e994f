"""Put documents into shards of nearly equal size that keep equal texts together.

Texts are ordered by a hash and cut into contiguous ranges.  The smallest shard
capacity that works is found by binary search: a capacity is feasible when
filling shards greedily, in order, needs no more shards than there are.

There may be too many texts to search on one machine, so the search begins with
the sums of hash cells.  Two fillings bound the true one: cells that are never
split, and cells that can be split anywhere.  Where the bounds differ, the cells
in which a shard ends are counted in finer detail, until both agree.  The result
is the smallest capacity over all single texts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import reduce
from itertools import accumulate, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.common import stored, text_or_empty

SHARDS = 16
#: Leading bits of a text's hash that name its cell at first.
CELL_BITS = 16
#: Bits by which a cell is refined.
DETAIL_BITS = 6
#: Cells refined after each one in which a shard ends.
NEIGHBOURS = 16
#: Parts in which the rows of a shard are numbered.
PARTS = 256


class Cell(NamedTuple):
    """All texts whose hashes share their leading ``bits``; ``first`` is the lowest such hash."""

    first: int
    bits: int
    size: int
    many: bool  # holds several texts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered sizes into at most ``shards`` contiguous runs with the smallest largest sum.

    Returns the index at which each run after the first begins.  Among the cuts
    that keep to that capacity, each run ends as close as it can to an equal
    share of what is left.
    """
    before = [0, *accumulate(sizes)]
    total, n = before[-1], len(sizes)

    def runs_from(start: int, capacity: int) -> int:
        """Greedy number of runs for the sizes from ``start`` on."""
        runs = 0
        while start < n and runs <= shards:
            start = bisect_right(before, before[start] + capacity) - 1
            runs += 1
        return runs

    low, high = max([-(-total // shards), *sizes]), total
    while low < high:
        middle = (low + high) // 2
        if runs_from(0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        last = bisect_right(before, before[start] + low) - 1
        goal = before[start] + (total - before[start]) / (left + 1)
        end = min(last, max(start, bisect_left(before, goal)))
        if end > start and goal - before[end - 1] < before[end] - goal:
            end -= 1
        while end < last and runs_from(end, low) > left:
            end += 1
        cuts.append(end)
        start = end
    return cuts


def least(low: int, high: int, works: Callable[[int], bool]) -> int:
    """The smallest number from ``low`` to ``high`` that works, if all above it do."""
    return bisect_left(range(low, high), True, key=works) + low


def undecided_cells(cells: list[Cell], shards: int) -> set[int]:
    """Which cells must be known in finer detail to find the smallest capacity; none if it is certain."""
    before = [0, *accumulate(c.size for c in cells)]
    total = before[-1]
    share = -(-total // shards)
    # Cells far smaller than a shard come first, so that every shard takes at least one.
    if large := {k for k, c in enumerate(cells) if c.many and c.size * 16 > share}:
        return large

    def ends(capacity: int, anywhere: bool) -> list[int]:
        """Cells in which greedily filled shards end; ``anywhere`` splits cells of many texts at will."""
        start, found = 0, []
        while start + capacity < total and len(found) < shards:
            found.append(bisect_right(before, start + capacity) - 1)
            start = start + capacity if anywhere and cells[found[-1]].many else before[found[-1]]
        return found

    single = max((c.size for c in cells if not c.many), default=0)
    low = least(max(share, single, 1), total, lambda c: len(ends(c, True)) < shards)
    if len(ends(low, False)) < shards:
        return set()
    near = {k for anywhere in (True, False) for k in ends(low, anywhere)}
    return {n for k in near for n in islice((n for n in range(k, len(cells)) if cells[n].many), NEIGHBOURS)}


def _count_cells(texts: DataFrame, bits: int) -> DataFrame:
    shift = 64 - bits
    return texts.groupBy(F.shiftright("_group", shift).alias("cell")).agg(
        F.lit(bits).alias("bits"), F.sum("size").alias("size"), (F.min("_group") < F.max("_group")).alias("many")
    )


def find_cuts(texts: DataFrame, shards: int = SHARDS, cell_bits: int = CELL_BITS) -> list[int]:
    """Hashes at which the shards after the first begin, with the smallest possible largest shard.

    ``texts`` holds the hash ``_group`` and ``size`` of every text, in one row or
    several.  Only sums of cells reach the driver, in numbers that depend on the
    number of shards and not on that of texts.
    """

    def collected(counts: DataFrame) -> list[Cell]:
        return [Cell(r["cell"] << 64 - r["bits"], r["bits"], r["size"], r["many"]) for r in counts.collect()]

    cells = sorted(collected(_count_cells(texts, cell_bits)))
    while wide := undecided_cells(cells, shards):
        levels: dict[int, list[int]] = {}
        for k in wide:
            levels.setdefault(cells[k].bits, []).append(cells[k].first >> 64 - cells[k].bits)
        finer = [
            _count_cells(texts.filter(F.shiftright("_group", 64 - bits).isin(names)), min(64, bits + DETAIL_BITS))
            for bits, names in levels.items()
        ]
        cells = sorted([c for k, c in enumerate(cells) if k not in wide] + collected(reduce(DataFrame.union, finer)))
    return [cells[k].first for k in minimax_cuts([c.size for c in cells], shards) if k < len(cells)]


def text_keys(text: str = "text") -> dict[str, Column]:
    """What sharding has to know of a text: its ``size`` (UTF-8 bytes plus one) and its hash ``_group``."""
    whole = text_or_empty(text)
    return {"size": F.octet_length(whole).cast("bigint") + 1, "_group": F.xxhash64(whole)}


def place(rows: DataFrame, shards: int = SHARDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that have the columns of ``text_keys``; ``_group`` goes."""
    key = [c for c in rows.columns if c == "doc_id"] + ["_group"]
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), *key), F.lit(PARTS)).cast("int"))
    counts = stored(rows.groupBy("_group", "_part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")), "texts")
    edges = F.array(*map(F.lit, find_cuts(counts, shards, cell_bits))).cast("array<bigint>")
    shard = F.size(F.filter(edges, lambda cut: cut <= F.col("_group")))

    # Rows are numbered within (shard, part), which spreads a hot text, and parts follow each other.
    parts = counts.groupBy(shard.alias("shard"), "_part").agg(F.sum("rows").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("shard", "_part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_offset"))
    order = Window.partitionBy("shard", "_part").orderBy(*key)
    return (
        rows.withColumn("shard", shard)
        .withColumn("slot", F.row_number().over(order))
        .join(F.broadcast(offsets), ["shard", "_part"])  # at most shards x parts rows
        .withColumn("slot", (F.col("slot") - 1 + F.col("_offset")).cast("bigint"))
        .select(*[c for c in rows.columns if c not in ("_group", "_part")], "shard", "slot")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """Give every document a ``shard`` and a gapless ``slot`` in it.

    Returns the columns of ``docs`` with ``size`` (UTF-8 bytes of the text plus
    one), ``shard`` and ``slot``; columns of ``docs`` with these names are
    replaced.  Shards have nearly equal sizes, and no other cuts between texts
    in hash order make the largest one smaller.  Equal texts are in one shard,
    so a text that makes up more than a shard's share fills its own.

    A null text counts as an empty one.  Repeated rows take slots of their own.
    With few documents some shards are empty; an empty table gives no rows.
    """
    return place(docs.drop("size", "shard", "slot").withColumns(text_keys()), shards, cell_bits)
