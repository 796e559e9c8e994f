"""Rearrange documents so that a language model learns to fill in the middle of a text.

A document is cut into lines, and two drawn places part them into a prefix, a
middle and a suffix.  The middle moves to the end, behind marks that tell the
model what it sees: prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``).  Whole Arrow batches are rearranged at once, without a loop over
documents or lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridewise.llm.common import text_slices

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Per cent of documents that are rearranged, and of these, that begin with the suffix.
REARRANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
#: Text (bytes) that is rearranged at once; a longer document is taken by itself.
SLICE_BYTES = 16 << 20

SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, doc_id: str = "doc_id") -> list[Column]:
    """Four draws from 0 to 2^32 - 1 for a document: the first digits of SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def _remainder(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def rearrange(texts: pa.Array, draw: list[pa.Array], rearranged_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    """The columns of ``SCHEMA`` for an array of texts and their four draws."""
    texts = pc.fill_null(texts, "")
    parts = pc.split_pattern(texts, "\n")
    n_parts = pc.list_value_length(parts)
    part, parent = pc.list_flatten(parts), pc.list_parent_indices(parts)
    ordinal = pc.subtract(pa.arange(0, len(part)), pc.take(parts.offsets, parent))

    # Every part but the last of its text had a line end, and an empty last part is no line.
    last = pc.equal(ordinal, pc.subtract(pc.take(n_parts, parent), 1))
    line = pc.if_else(last, part, pc.binary_join_element_wise(part, "\n", ""))
    real = pc.not_equal(line, "")
    line, parent, ordinal = (pc.filter(x, real) for x in (line, parent, ordinal))
    open_end = pc.invert(pc.or_(pc.equal(texts, ""), pc.ends_with(texts, "\n")))
    n = pc.add(pc.subtract(n_parts, 1), open_end.cast(pa.int32())).cast(pa.int64())

    places = [_remainder(d, pc.add(n, 1)) for d in draw[:2]]
    low, high = pc.min_element_wise(*places), pc.max_element_wise(*places)
    in_prefix, in_suffix = pc.less(ordinal, pc.take(low, parent)), pc.greater_equal(ordinal, pc.take(high, parent))

    def joined(role: pa.Array, count: pa.Array) -> pa.Array:
        ends = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(count)])
        return pc.binary_join(pa.ListArray.from_arrays(ends.cast(pa.int32()), pc.filter(line, role)), "")

    prefix, suffix = joined(in_prefix, low), joined(in_suffix, pc.subtract(n, high))
    middle = joined(pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(high, low))

    hundred = pa.scalar(100, pa.int64())
    plain = pc.or_(pc.equal(texts, ""), pc.greater_equal(_remainder(draw[2], hundred), rearranged_percent))
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    suffix_first = pc.less(_remainder(draw[3], hundred), suffix_first_percent)
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    output = pc.if_else(
        plain,
        texts,
        pc.if_else(
            suffix_first,
            pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
            pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
        ),
    )
    chars = [pc.if_else(plain, None, pc.utf8_length(x).cast(pa.int64())) for x in (prefix, middle)]
    return [n, form, *chars, output]


def fill_in_middle(
    docs: DataFrame,
    seed: int = SEED,
    rearranged_percent: int = REARRANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Rearrange every whole document: ``doc_id``, ``n`` (its lines), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    A text that is empty or holds one of the marks stays as it is (form
    ``plain``, without lengths), as do those not drawn.  A null text counts as
    an empty one.  Draws depend on the seed and the ``doc_id`` only, so
    repeated rows give repeated results and reruns agree.  Other columns are
    ignored; an empty table gives no rows.
    """
    rows = docs.select("doc_id", "text", *(d.alias(f"draw{k}") for k, d in enumerate(draws(seed))))
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(SCHEMA)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, "text", SLICE_BYTES):
                draw = [some[f"draw{k}"] for k in range(4)]
                done = rearrange(some["text"], draw, rearranged_percent, suffix_first_percent)
                yield pa.RecordBatch.from_arrays([some["doc_id"], *done], names)

    return rows.mapInArrow(run, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged one was made from."""
    marks = "|".join(re.escape(mark) for mark in (PREFIX, SUFFIX, MIDDLE))
    piece = F.split(F.col(output), marks, -1)
    first, second, middle = (F.get(piece, F.lit(k)) for k in (1, 2, 3))
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "psm", F.concat(first, middle, second))
        .otherwise(F.concat(second, middle, first))
    )
