"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two texts are near copies when their 64-bit fingerprints differ in at most
three bits.  Comparing all fingerprints is out of the question, so each is
looked up under keys that near fingerprints are certain to share:

* The fingerprint is cut into three segments of at most 23 bits.
* The perfect binary Golay code maps each 23-bit word to the index of its one
  codeword within three bits.  A segment and its one-bit neighbours decode to
  at most six indices, and a segment one bit away decodes to one of them.
* If a segment has no error, one of the other two has at most one.  The key is
  the untouched segment itself with the index of the other: 33 bits or more.
* Otherwise each segment has exactly one error.  The key joins all three
  indices: 36 bits.  One side of the join varies the first two segments, the
  other side the third, so neither has many keys.

Long keys matter: the pairs that meet by chance grow with the square of the
number of fingerprints, and halve with every bit of the key.
Pairs that meet are verified by counting their differing bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.common import stored
from ridewise.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Segments as (lowest bit, bits).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The untouched segment of a key and the one that may have an error.
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1))
#: A segment and its one-bit neighbours decode to this many indices at most.
NEAR_INDICES = 6
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101

KEYS = T.ArrayType(T.LongType())

_BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority fingerprint of a text's word shingles, as a signed integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    ones = np.zeros(64, dtype=np.int64)
    while block := b"".join(map(xxhash.xxh64_digest, islice(shingles, _BLOCK), repeat(HASH_SEED))):
        bits = np.unpackbits(np.frombuffer(block, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


@lru_cache(maxsize=1)
def golay_indices() -> np.ndarray:
    """For every 23-bit word, the 12-bit index of the codeword within three bits."""
    codewords = np.zeros(4096, dtype=np.uint32)
    for bit in range(12):
        codewords ^= np.where(np.arange(4096) >> bit & 1, GOLAY_POLYNOMIAL << bit, 0).astype(np.uint32)
    flips = [1 << i for i in range(23)]
    errors = {0, *flips}
    for _ in range(2):
        errors |= {e | f for e in errors for f in flips}
    table = np.empty(1 << 23, dtype=np.uint16)
    for e in errors:
        table[codewords ^ np.uint32(e)] = np.arange(4096, dtype=np.uint16)
    return table


def _near_indices(segments: np.ndarray, width: int) -> np.ndarray:
    """Indices of each segment and its one-bit neighbours, a row each, filled up with repeats."""
    moved = np.stack([segments, *(segments ^ (1 << i) for i in range(width))], axis=1)
    indices = np.sort(golay_indices()[moved].astype(np.int64), axis=1)
    column = np.cumsum(np.diff(indices, axis=1, prepend=indices[:, :1]) != 0, axis=1)
    distinct = np.repeat(indices[:, :1], NEAR_INDICES, axis=1)
    distinct[np.arange(len(indices))[:, None], column] = indices
    return distinct


def _keys(fingerprints: np.ndarray, many: bool) -> list[np.ndarray]:
    """Keys of each fingerprint; the side with ``many`` keys varies all segments but the last of a triple."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    raw = [(bits >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    exact = [golay_indices()[part].astype(np.int64)[:, None] for part in raw]
    near = [_near_indices(part, width) for part, (_, width) in zip(raw, SEGMENTS, strict=True)]
    keys = [
        (number << 36) | (raw[i][:, None] << 12) | (near if many else exact)[j]
        for number, (i, j) in enumerate(SEGMENT_PAIRS)
    ]
    a, b, c = (near[0], near[1], exact[2]) if many else (exact[0], exact[1], near[2])
    keys += [(len(SEGMENT_PAIRS) << 36) | (a[:, [k]] << 24) | (b << 12) | c for k in range(a.shape[1])]
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


@F.pandas_udf(KEYS)
def _many_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(_keys(fingerprints.to_numpy(), True), dtype=object)


@F.pandas_udf(KEYS)
def _few_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(_keys(fingerprints.to_numpy(), False), dtype=object)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the bigint ``fingerprint`` of every row's whole text."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints at most ``max_bits`` apart (3 at most).

    ``prints`` holds each ``fingerprint`` once.  A pair may come several times.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("Golay keys find fingerprints at most 3 bits apart")
    left = prints.select(F.explode(_many_keys("fingerprint")).alias("key"), F.col("fingerprint").alias("a"))
    right = prints.select(F.explode(_few_keys("fingerprint")).alias("key"), F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, (left.key == right.key) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits``.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest ``doc_id`` reachable, one row per input row.  Equal fingerprints
    collapse into one before any comparison, so a group of exact copies costs
    one fingerprint however large it is.

    A null or blank text has fingerprint 0 and is grouped like any other.  A
    text with fewer words than a shingle is one shingle.  A row with a null
    ``doc_id`` belongs to its group but never names it; a group of such rows
    alone has a null ``component_id``.  Repeated rows each come back, and
    other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    component = connected_components(near_fingerprints(prints.select("fingerprint"), max_bits))
    labelled = prints.join(component, prints.fingerprint == component.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
