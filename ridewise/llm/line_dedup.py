"""Drop lines that many documents share.

Line hashes are counted batch by batch in sorted runs, the way a log-structured
store grows.  A new batch first loses the lines already known to be common (an
anti join with those runs) and then adds its own counts as a run.  When a level
has enough runs they are merged into one run of the next level, and lines whose
count reaches the threshold move to the common ones.  Adding a batch therefore
never rewrites the whole index.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import stored, text_or_empty

MIN_DOCUMENTS = 10
MIN_CHARS = 1
#: Runs of a level that are merged into one of the next.
RUNS_PER_LEVEL = 3
#: Batches in which a whole table is indexed.
BATCHES = 4
#: Most dropped lines whose positions are sent to every executor; more are joined by a shuffle.
BROADCAST_LINES = 2_000_000


class LineIndex:
    """Document counts of line keys, in levels of sorted runs."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL) -> None:
        self.min_documents, self.runs_per_level = min_documents, runs_per_level
        self.levels: list[list[DataFrame]] = [[]]
        self.common_runs: list[DataFrame] = []
        self.empty = spark.createDataFrame([], "key binary, n_docs bigint")

    def _run(self, counts: DataFrame) -> DataFrame:
        return stored(counts.sortWithinPartitions("key"), "line-run")

    def common(self) -> DataFrame:
        """Keys known to be in at least ``min_documents`` documents."""
        found = self.empty.select("key")
        for run in self.common_runs:
            found = found.union(run.select("key"))
        return found

    def add(self, keys: DataFrame) -> None:
        """Count a batch: one row per document and distinct line ``key`` of it."""
        counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))
        self.levels[0].append(self._run(counts.join(self.common(), "key", "left_anti")))
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._merge(self.levels[level]))
            self.levels[level] = []
            level += 1

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        """Sum runs; common keys move to a run of their own, the others are returned."""
        every = self.empty
        for run in runs:
            every = every.union(run)
        merged = self._run(every.groupBy("key").agg(F.sum("n_docs").alias("n_docs")))
        self.common_runs.append(merged.filter(F.col("n_docs") >= self.min_documents))
        return merged.filter(F.col("n_docs") < self.min_documents)

    def finish(self) -> DataFrame:
        """Merge all levels and return every common key once."""
        rest = [run for level in self.levels for run in level]
        self.levels = [[self._merge(rest)]]
        return self.common().distinct()


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> list[bytes]:
    """A 128-bit key for each line: stripped of ASCII white space and in lower case (A-Z only).

    Lines with fewer than ``min_chars`` code points after stripping have the empty key.
    """
    keys = []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        line = line.strip().lower()
        keys.append(xxhash.xxh3_128_digest(line) if len(line.decode()) >= min_chars else b"")
    return keys


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove from every whole text the lines found in ``min_documents`` documents or more.

    Returns ``doc_id``, ``text`` (the other lines, joined as they were),
    ``n_lines`` and ``n_dropped``, one row per input row.

    A null or empty text is one empty line and comes back empty.  Lines with
    fewer than ``min_chars`` code points are never dropped.  A line counts
    once per row, and each row counts as a document, repeated ones too.  An
    empty table gives no rows; other columns are ignored.
    """

    @F.pandas_udf("array<struct<line:int,key:binary,first:boolean>>")
    def lines(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            seen: set[bytes] = {b""}
            rows = []
            for number, key in enumerate(line_keys(text, min_chars)):
                if key:
                    rows.append({"line": number, "key": key, "first": key not in seen})
                    seen.add(key)
            out.append(rows)
        return pd.Series(out)

    @F.pandas_udf("string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        out = []
        for text, numbers in zip(texts, dropped, strict=True):
            if text is None or numbers is None:
                out.append(text)
                continue
            gone = set(numbers.tolist())
            out.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone))
        return pd.Series(out, dtype=object)

    # A row is known by its id and a hash of its text, so rows that repeat an id keep their own lines.
    row = F.xxhash64("doc_id", "text").alias("row")
    table = stored(docs.select("doc_id", row, F.inline(lines("text"))), "lines")
    index = LineIndex(docs.sparkSession, min_documents)
    for batch in range(batches):
        index.add(table.filter(F.col("first") & (F.pmod("row", F.lit(batches)) == batch)).select("key"))
    dropped = stored(
        table.join(index.finish(), "key")
        .groupBy(F.col("doc_id").alias("id"), F.col("row").alias("id_row"))
        .agg(F.collect_set("line").alias("dropped")),
        "dropped-lines",
    )
    n = dropped.agg(F.sum(F.size("dropped"))).first()[0] or 0
    dropped = F.broadcast(dropped) if n <= BROADCAST_LINES else dropped
    text = text_or_empty("text")
    same_row = (F.col("row") == F.col("id_row")) & F.col("doc_id").eqNullSafe(F.col("id"))
    joined = docs.select("doc_id", "text", row).join(dropped, same_row, "left")
    # Only texts that lose lines travel to Python.
    changed = without(F.when(F.col("dropped").isNotNull(), text), F.col("dropped"))
    return joined.select(
        "doc_id",
        F.coalesce(changed, text).alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
