"""Find benchmark items inside documents, allowing for a few edits.

An item may be changed by a number of edits that grows with its length.  Split
into one piece more than that, at least one piece is left untouched, so every
occurrence holds an exact piece.  One automaton finds all pieces of all items in
a single pass over a text, and each hit is verified by the bit-parallel edit
distance of Myers around the place where the item would be.

An item too short for a single edit must occur as whole words.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for this many characters of an item.
CHARS_PER_EDIT = 20
#: Characters of items that one pass over the documents searches for.
BLOCK_CHARS = 1_000_000

log = logging.getLogger(__name__)

HITS = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def split_item(item: str, chars_per_edit: int = CHARS_PER_EDIT) -> list[tuple[int, str]]:
    """Pieces of an item with their offsets, one more than the edits it may have."""
    n = len(item) // chars_per_edit + 1
    cuts = [k * len(item) // n for k in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any part of ``text``, and where that part first ends.

    Column by column, two bit vectors hold where the edit distance rises and
    falls by one along the pattern.
    """
    places: dict[str, int] = {}
    for k, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << k
    mask, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls, edits = mask, 0, len(pattern)
    best = edits, 0
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | ~(diagonal | rises) & mask
        down = rises & diagonal
        edits += bool(up & last) - bool(down & last)
        if edits < best[0]:
            best = edits, end
        up, down = up << 1, down << 1
        rises = (down | ~(diagonal | up)) & mask
        falls = up & diagonal & mask
    return best


def inside_word(text: str, at: int) -> bool:
    """Whether a cut before this character would split a word."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class ItemFinder:
    """All items of one block, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT) -> None:
        self.items, self.chars_per_edit = items, chars_per_edit
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for offset, piece in split_item(item, chars_per_edit):
                pieces.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """First occurrence found of each item: item id, start, end and edits, in normalized text."""
        found: set[int] = set()
        tried: dict[int, int] = {}
        for last, (size, where) in self.automaton.iter(text):
            for number, offset in where:
                start = last + 1 - size - offset
                # Pieces of one occurrence point to nearly the same start; one check covers them.
                if number in found or tried.get(number) == start:
                    continue
                tried[number] = start
                item_id, item = self.items[number]
                budget = len(item) // self.chars_per_edit
                if not budget:
                    if not inside_word(text, start) and not inside_word(text, last + 1):
                        found.add(number)
                        yield item_id, start, last + 1, 0
                    continue
                begin = max(0, start - budget)
                window = text[begin : start + len(item) + budget]
                at = window.find(item)
                edits, end = (0, at + len(item)) if at >= 0 else best_match(item, window)
                if edits <= budget:
                    found.add(number)
                    yield item_id, max(0, begin + end - len(item)), begin + end, edits


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Normalized items, in lists of limited size, so that none grows with the benchmark."""
    block, size, skipped = [], 0, 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = normalized(row["text"])
        if row["item_id"] is None or not item:
            skipped += 1
            continue
        block.append((row["item_id"], item))
        size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block
    if skipped:
        log.warning("%d benchmark items are not searched: blank or without an id", skipped)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    chars_per_edit: int = CHARS_PER_EDIT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Which benchmark items occur in which documents.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (in the
    normalized text; the start is exact when there are no edits) and ``edits``,
    one row per row of ``docs`` and item found in it.

    An item may differ by one edit for every ``chars_per_edit`` characters it
    has.  One too short for any edit is found where it occurs as whole words,
    even if it is a single word.  Null and blank items match nothing, and their
    number is logged; null and empty texts contain nothing.  Repeated items and
    repeated documents are reported each.  Other columns are ignored.
    """
    spark = docs.sparkSession

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, chars_per_edit)
            for batch in batches:
                rows = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for hit in finder.find(normalized(text.as_py()))
                ]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "item_id", "start", "end", "edits"],
                )

        return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(scan, HITS)

    found = spark.createDataFrame([], HITS)
    for items in _blocks(benchmark, block_chars):
        found = found.union(search(items))
    return found
