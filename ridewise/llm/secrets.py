"""Find secrets in texts by fixed patterns and by how random a string looks.

Passwords and keys with a known form are found by patterns.  The rest is found
by two character Markov models, one of random strings and one of ordinary
words and identifiers.  A long token is a secret when the random model explains
it better by a clear margin of log-likelihood.

Everything is a built-in SQL expression, so no text leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import WORD, text_or_empty

#: Characters that a token can have; all others share the last state of a model.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1

#: Kind, pattern, and the group that needs a number of characters, in the order that breaks ties.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        (2, 6),
    ),
    # A greedy run is long enough exactly when the bounded form matches it.
    ("access", "AKIA[A-Z0-9]{16,}", None),
    ("hex", "[0-9a-f]{24,}", None),
)
RANDOM = "random"
KINDS = (*(kind for kind, _, _ in PATTERNS), RANDOM)

#: Shortest token that the models judge, and the log-likelihood ratio that it must exceed.
TOKEN_LENGTH = 20
MIN_LOG_RATIO = 12.0
#: Most documents, in expectation, whose words the model of ordinary strings learns from.
SAMPLE_DOCUMENTS = 20_000
_SMOOTHING = 0.5
SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Items whose spans are gathered in one array.
BLOCK = 128


def _none() -> Column:
    return F.array().cast(SPANS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _walk(
    items: Column,
    start: Column,
    advance: Callable[[Column, Column], Column],
    emit: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column] = lambda _: _none(),
) -> Column:
    """Spans that the items of a non-empty array give, one after another.

    ``advance`` makes the next state from a state and an item, ``emit`` the
    spans, and ``finish`` those of the last state.  Spark copies whatever a fold
    carries at every step, so spans are gathered in short blocks; a first walk
    finds the state before each block.
    """

    def blocks_of(all_items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda k: F.slice(all_items, k * BLOCK + 1, BLOCK))

    def next_block(acc: Column, block: Column) -> Column:
        return F.struct(
            F.aggregate(block, acc["state"], advance).alias("state"),
            F.array_append(acc["before"], acc["state"]).alias("before"),
        )

    def next_item(acc: Column, item: Column) -> Column:
        return F.struct(
            advance(acc["state"], item).alias("state"), F.concat(acc["spans"], emit(acc["state"], item)).alias("spans")
        )

    def block_spans(block: Column, state: Column) -> Column:
        return F.aggregate(block, F.struct(state.alias("state"), _none().alias("spans")), next_item, lambda acc: acc["spans"])

    def all_spans(blocks: Column) -> Column:
        first = F.struct(start.alias("state"), F.slice(F.array(start), 1, 0).alias("before"))
        return _let(
            F.aggregate(blocks, first, next_block),
            lambda found: F.concat(F.flatten(F.zip_with(blocks, found["before"], block_spans)), finish(found["state"])),
        )

    return _let(_let(items, blocks_of), all_spans)


def _spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind, end) in code points.

    Matches and the gaps between them alternate, so running lengths give the
    positions that Spark's regular-expression functions do not return.
    ``keep`` judges the text of a match's ``group``.
    """
    expression = F.lit(pattern)
    found = F.regexp_extract_all(text, expression, F.lit(0))
    judged = F.regexp_extract_all(text, expression, F.lit(group)) if group else found
    parts = F.arrays_zip(
        F.transform(F.split(text, expression, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(found, lambda m: F.length(m)).alias("size"),
        F.transform(judged, keep or (lambda _: F.lit(True))).alias("keep"),
    )

    def end(at: Column, part: Column) -> Column:
        return at + part["gap"] + F.coalesce(part["size"], F.lit(0))

    def span(at: Column, part: Column) -> Column:
        found = F.struct((at + part["gap"]).alias("start"), F.lit(kind).alias("kind"), end(at, part).alias("end"))
        return F.when(part["keep"], F.array(found)).otherwise(_none())

    return F.when(F.regexp_like(text, expression), _walk(parts, F.lit(0), end, span)).otherwise(_none())


def _beside(base: Column, tokens: Column) -> Column:
    """All of ``base`` and those ``tokens`` that touch none of them, sorted by start and kind.

    One walk over both: a token waits until the next span shows whether it is free.
    """
    no_token = F.lit(None).cast("struct<start:int,kind:int,end:int>")

    def advance(state: Column, span: Column) -> Column:
        is_token = span["kind"] == KINDS.index(RANDOM)
        return F.struct(
            F.when(is_token & (span["start"] >= state["taken"]), span).otherwise(no_token).alias("token"),
            F.when(is_token, state["taken"]).otherwise(F.greatest(state["taken"], span["end"])).alias("taken"),
        )

    def emit(state: Column, span: Column) -> Column:
        waited = F.when(state["token"]["end"] <= span["start"], F.array(state["token"])).otherwise(_none())
        return F.concat(waited, F.when(span["kind"] == KINDS.index(RANDOM), _none()).otherwise(F.array(span)))

    def finish(state: Column) -> Column:
        return F.when(state["token"].isNotNull(), F.array(state["token"])).otherwise(_none())

    spans = F.sort_array(F.concat(base, tokens))
    start = F.struct(no_token.alias("token"), F.lit(0).alias("taken"))
    return F.when(F.size(tokens) > 0, _walk(spans, start, advance, emit, finish)).otherwise(spans)


def _state(char: Column) -> Column:
    """Index of a character in a model, from 0; position 0 of ``instr`` is the shared last state."""
    at = F.instr(F.lit(ALPHABET), char)
    return F.when(at > 0, at - 1).otherwise(STATES - 1)


def _steps(token: Column) -> Column:
    """The transitions of a token: for each two neighbouring characters, one number."""
    states = F.transform(F.split(token, ""), _state)
    return F.transform(
        F.slice(F.arrays_zip(states.alias("a"), F.slice(states, 2, 1 << 30).alias("b")), 1, F.length(token) - 1),
        lambda pair: pair["a"] * STATES + pair["b"],
    )


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character transitions, random over ordinary.

    ``samples`` has ``token`` and the boolean ``is_random``.  Null tokens, null
    labels and tokens of one character teach nothing.  Counts are smoothed, so
    unseen transitions keep a probability.  The result has a fixed size.
    """
    counts = (
        samples.filter(F.col("is_random").isNotNull() & (F.length("token") > 1))
        .select("is_random", F.explode(_steps(F.col("token"))).alias("step"))
        .groupBy("is_random", "step")
        .count()
        .collect()
    )
    logs = {}
    for label in (True, False):
        table = [_SMOOTHING] * (STATES * STATES)
        for row in counts:
            if row["is_random"] == label:
                table[row["step"]] += row["count"]
        logs[label] = [
            math.log(n / sum(table[at - at % STATES : at - at % STATES + STATES])) for at, n in enumerate(table)
        ]
    return [round(r - o, 3) for r, o in zip(logs[True], logs[False], strict=True)]


def labelled_samples(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Tokens labelled random or ordinary.

    Random ones are digests of document ids in base 64, base 16 and letters
    only.  Ordinary ones are the words of about ``max_documents`` documents
    chosen by a hash of their id, without words that a pattern finds.
    """
    n = max(1, docs.count())
    share = int(min(1.0, max_documents / n) * 1_000_000)
    chosen = docs.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share)
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    encoded = F.base64(F.unhex(digest))
    random = chosen.select(
        F.explode(F.array(encoded, digest, F.regexp_replace(encoded, "[^A-Za-z]", ""))).alias("token"),
        F.lit(True).alias("is_random"),
    )
    known = "|".join(f"(?:{pattern})" for _, pattern, _ in PATTERNS)
    words = F.regexp_extract_all(
        F.regexp_replace(text_or_empty("text"), known, " "), F.lit(WORD), F.lit(0)
    )
    ordinary = chosen.select(F.explode(words).alias("token"), F.lit(False).alias("is_random"))
    return random.union(ordinary)


def find_secrets(docs: DataFrame, ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``, the secrets of every whole text as (start, kind, end).

    ``kind`` indexes ``KINDS``; offsets count code points and ends are
    exclusive; spans are sorted by start, then kind.  Pattern matches always
    stay.  Tokens that the models call random are added where they touch no
    pattern match.  A null or empty text has no spans.  Repeated rows give
    repeated results; other columns are ignored.
    """
    text = text_or_empty("text")
    # One string literal, which the optimizer folds into one constant array.
    model = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def is_random(token: Column) -> Column:
        return F.aggregate(_steps(token), F.lit(0.0), lambda acc, step: acc + F.get(model, step)) > min_log_ratio

    def long_enough(least: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= least

    base = []
    for k, (_, pattern, value) in enumerate(PATTERNS):
        group, keep = (value[0], long_enough(value[1])) if value else (0, None)
        base.append(_spans(text, pattern, k, keep, group))
    token_pattern = rf"[A-Za-z0-9+/_=-]{{{TOKEN_LENGTH},}}"
    return (
        docs.select("doc_id", "text")
        .withColumns({"_base": F.concat(*base), "_tokens": _spans(text, token_pattern, KINDS.index(RANDOM), is_random)})
        .withColumn("spans", _beside(F.col("_base"), F.col("_tokens")))
        .drop("_base", "_tokens")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )
