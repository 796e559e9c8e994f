"""Pack tokenized documents into training sequences of equal length.

Documents that fit into a sequence stay whole where possible.  They are dealt
into windows by multiway differencing (Karmarkar and Karp): partial partitions
are merged so that the fullest window of one meets the emptiest of the other,
which leaves nearly equal windows.  If the fullest exceeds the sequence length,
there are more windows.

Longer documents must be cut anyway.  Their pieces fill the small gaps that the
windows leave, so nearly every sequence is full.  Only if they do not suffice are
the emptiest windows cut up too.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridewise.llm.common import text_slices
from ridewise.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 1
#: Tokens and documents that are packed together; more make windows no more equal.
GROUP_TOKENS = 256 * SEQUENCE_TOKENS
GROUP_DOCS = 4096
#: Text (bytes) that is tokenized at once.
SLICE_BYTES = 8 << 20
#: Sequences that one task can number.
TASK_SEQUENCES = 1 << 33

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True, slots=True)
class Piece:
    """Tokens of a document from ``start`` on."""

    doc_id: object
    ids: np.ndarray
    start: int
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:length]), replace(self, ids=self.ids[length:], start=self.start + length)


def tokens_in(pieces: list[Piece]) -> int:
    return sum(len(p.ids) for p in pieces)


def difference(sizes: list[int], k: int) -> np.ndarray:
    """The window, 0 to k - 1, of every size, so that windows have nearly equal sums."""
    n = len(sizes)
    sums = [np.zeros(k, np.int64) for _ in range(n)]
    for s, size in zip(sums, sizes, strict=True):
        s[-1] = size
    spread = [(-size if k > 1 else 0, i) for i, size in enumerate(sizes)]
    heapq.heapify(spread)
    merged: list[tuple[int, int, np.ndarray]] = []
    while len(spread) > 1:
        (_, a), (_, b) = heapq.heappop(spread), heapq.heappop(spread)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(both, kind="stable")
        both = both[order]
        merged.append((a, b, order))
        sums[a] = sums[b] = None
        sums.append(both - both[0])
        heapq.heappush(spread, (int(both[0] - both[-1]), len(sums) - 1))
    # From the last merge back to the first: which window each place of a partition became.
    window: list[np.ndarray | None] = [None] * len(sums)
    if n:
        window[-1] = np.arange(k)
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, order = merged[node - n]
        place = np.empty(k, np.int64)
        place[order] = window[node]
        window[a], window[b], window[node] = place, place[::-1], None
    return np.array([w[-1] for w in window[:n]], np.int64)


def equal_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Whole pieces in as few nearly equal windows as hold no more than ``capacity`` tokens each."""
    sizes = [len(p.ids) for p in pieces]
    k = -(-sum(sizes) // capacity)
    while k:
        at = difference(sizes, k)
        fullest = int(np.bincount(at, weights=sizes, minlength=k).max())
        if fullest <= capacity:
            break
        k = max(k + 1, k * fullest // capacity)
    windows: list[list[Piece]] = [[] for _ in range(k)]
    for piece, w in zip(pieces, at if k else (), strict=True):
        windows[w].append(piece)
    return windows


def pack(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of exactly ``capacity`` tokens, and the pieces of the rest, which is shorter."""
    windows = equal_windows([p for p in pieces if len(p.ids) < capacity], capacity)
    windows.sort(key=tokens_in, reverse=True)
    loose = deque(p for p in pieces if len(p.ids) >= capacity)
    spare, gaps = tokens_in(loose), sum(capacity - tokens_in(w) for w in windows)
    while spare < gaps:
        freed = tokens_in(windows[-1])
        gaps -= capacity - freed
        spare += freed
        loose.extend(windows.pop())

    def fill(window: list[Piece], room: int) -> list[Piece]:
        while room and loose:
            piece, more = loose.popleft().cut(room)
            window.append(piece)
            room -= len(piece.ids)
            if len(more.ids):
                loose.appendleft(more)
        return window

    for window in windows:
        fill(window, capacity - tokens_in(window))
    rest = tokens_in(loose)
    windows += [fill([], capacity) for _ in range(rest // capacity)]
    return windows, list(loose)


def power_of_two_sequences(pieces: list[Piece]) -> list[list[Piece]]:
    """The longest sequences whose lengths are powers of two; these need no padding."""
    out = []
    while left := tokens_in(pieces):
        full, pieces = pack(pieces, 1 << (left.bit_length() - 1))
        out += full
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize all documents and pack them: one row per piece of a document.

    Returns ``doc_id``, ``start`` and ``length`` of the piece in its document,
    its ``ids`` (unsigned 32-bit, little endian), the document's ``doc_tokens``
    with the end token, and the ``sequence_id`` and ``offset`` where the piece
    lies.  Sequences are full; the last few of each task have a power of two as
    their length.  ``tokenizer_path`` names the file of a tokenizer that drops
    white space, on every executor.

    A null text counts as an empty one, which is an end token alone.  Repeated
    rows are packed one by one.  Other columns are ignored; an empty table
    gives no rows.  Documents are packed where they are read, so which ones
    share a sequence depends on how the table is split.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(PIECES)])

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for some in text_slices(batch, "text", SLICE_BYTES):
                for doc_id, ids in zip(some["doc_id"].to_pylist(), tokenizer.encode(some["text"]), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    yield Piece(doc_id, ids, 0, len(ids))

    def groups(pieces: Iterator[Piece]) -> Iterator[list[list[Piece]]]:
        """Sequences of each group; what is left of one goes to the next."""
        group, tokens, new = [], 0, 0
        for piece in pieces:
            group.append(piece)
            tokens, new = tokens + len(piece.ids), new + 1
            if tokens >= GROUP_TOKENS or new >= GROUP_DOCS:
                full, group = pack(group, sequence_tokens)
                yield full
                tokens, new = tokens_in(group), 0
        full, group = pack(group, sequence_tokens)
        yield full + power_of_two_sequences(group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
        for sequences in groups(tokenized(batches)):
            rows = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def join_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence: ``sequence_id`` and ``ids`` (unsigned 32-bit, little endian)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
