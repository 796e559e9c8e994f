"""Judge text quality by rules that vote, weighted by how reliable they prove.

Filters that demand every rule drop good texts for one odd trait.  Here each
rule votes good or bad, or abstains where it has nothing to say.  Nobody labels
texts: expectation-maximisation estimates how often each rule is right from how
the rules agree over the corpus, and gives every text a probability of being
good.

Measures and votes are built-in SQL expressions.  The votes of all documents
collapse into counts of vote patterns, a small table of bounded size, and the
estimation runs on those counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import SPACE, WORD, stored, text_or_empty

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
#: A text with fewer words, or a larger percentage of repeated words, is never kept.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_PROBABILITY = 0.5

#: The estimation starts from this share of good texts, and from rules that
#: seldom call a good text bad but each see only some of the ways to be bad.
PRIOR_GOOD = 0.8
PRIOR_ACCURACY = (0.95, 0.4)
#: Weight of that start in pseudo-documents, as a share of all, which keeps rules that rarely vote in place.
PRIOR_WEIGHT = 0.01


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of three that occur twice or more in the text.

    Windows are compared by hash and found by sorting, so long texts take
    n log n steps.  Windows with their positions are sorted only for texts that
    repeat some window.
    """
    n = F.size(words)
    hashes = F.transform(
        F.sequence(F.lit(0), F.greatest(n - WINDOW_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))),
    )

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda p: _let(
            F.array_sort(F.transform(
                F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])),
                lambda x: x["i"],
            )),
            # Each window covers its words up to the next repeated window.
            lambda starts: F.aggregate(
                F.transform(starts, lambda s, k: F.least(
                    F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW_WORDS))
                )),
                F.lit(0),
                lambda acc, x: acc + x,
            ),
        ))

    repeats = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(n >= WINDOW_WORDS, repeats).otherwise(0)


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times within one expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, for every whole ``text``; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in three-word windows found twice or more, and
    ``n_marks`` digits and ASCII punctuation.
    """
    text = text_or_empty("text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    def chars_outside(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(text) - chars_outside(f"[{SYMBOLS}]+"),
        "n_capitals": F.length(text) - chars_outside("[A-Z]+"),
        "n_marks": F.length(text) - chars_outside(r"[\x21-\x40\x5B-\x60\x7B-\x7E]+"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    return docs.select("doc_id", "text", words.alias("_words"), lines.alias("_lines")).select(
        "doc_id", *(value.cast("bigint").alias(name) for name, value in measures.items())
    )


def _vote(bad: Column, good: Column) -> Column:
    """0 for bad, 1 for good, 2 to abstain."""
    return F.when(bad, 0).when(good, 1).otherwise(2)


def votes() -> dict[str, Column]:
    """The rules over the columns of ``measure``; every rule abstains on a text without words."""
    words = F.col("n_words")

    def share(part: str, whole: Column) -> Column:
        return F.col(part) / F.nullif(whole, F.lit(0))

    mean_word = share("word_chars", words)
    symbols, marks = share("n_symbols", words), share("n_marks", F.col("word_chars"))
    capitals, repeats = share("n_capitals", F.col("word_chars")), share("n_repeat_words", words)
    lines = share("n_dup_lines", F.col("n_lines"))
    return {
        "length": _vote(words < MIN_WORDS, words >= 2 * MIN_WORDS),
        "word_length": _vote((mean_word < 3) | (mean_word > 10), mean_word.between(4, 8)),
        "symbols": _vote(symbols > 0.1, symbols < 0.02),
        "marks": _vote(marks > 0.2, marks < 0.1),
        "capitals": _vote(capitals > 0.3, capitals < 0.1),
        "repeats": _vote(repeats > 0.2, repeats < 0.05),
        "lines": F.when(F.col("n_lines") >= 5, _vote(lines > 0.3, lines < 0.1)).otherwise(2),
    }


def estimate(patterns: Mapping[Sequence[int], int], rounds: int = 500) -> tuple[float, list[tuple[float, float]]]:
    """Share of good texts, and each rule's accuracy on good and on bad texts.

    ``patterns`` counts the documents with each combination of votes.  Accuracy
    is the probability of the right vote, given that the rule votes.  The start
    values act as a weak prior and keep good from changing places with bad.  A
    rule may prove useless but not inverted: it calls a bad text bad at least
    as often as a good one.
    """
    total = sum(patterns.values())
    rules = len(next(iter(patterns), ()))
    good, accuracy = PRIOR_GOOD, [PRIOR_ACCURACY] * rules
    weight = max(1.0, PRIOR_WEIGHT * total)
    for _ in range(rounds if total else 0):
        right = [[weight * a for a in PRIOR_ACCURACY] for _ in range(rules)]
        cast = [[weight] * 2 for _ in range(rules)]
        n_good = weight * PRIOR_GOOD
        for pattern, n in patterns.items():
            p = posterior(pattern, good, accuracy)
            n_good += n * p
            for k, vote in enumerate(pattern):
                if vote != 2:
                    cast[k][0] += n * p
                    cast[k][1] += n * (1 - p)
                    right[k][1 - vote] += n * (p if vote else 1 - p)
        before = good, accuracy
        good = n_good / (total + weight)
        accuracy = [(r[0] / c[0], max(r[1] / c[1], 1 - r[0] / c[0])) for r, c in zip(right, cast, strict=True)]
        change = max(abs(a - b) for new, old in zip(accuracy, before[1], strict=True) for a, b in zip(new, old, strict=True))
        if max(change, abs(good - before[0])) < 1e-9:
            break
    return good, accuracy


def posterior(pattern: Sequence[int], good: float, accuracy: Sequence[tuple[float, float]]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(good) - math.log1p(-good)
    for vote, (on_good, on_bad) in zip(pattern, accuracy, strict=True):
        if vote == 1:
            odds += math.log(on_good) - math.log(max(1 - on_bad, 1e-9))
        elif vote == 0:
            odds += math.log(max(1 - on_good, 1e-9)) - math.log(on_bad)
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def judge(docs: DataFrame, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The measures of every document with ``p_good``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with too few words or too much repetition; they
    are never kept.  Of the others those with ``p_good`` of at least
    ``keep_probability`` are.  A null or empty text has no words and fails.
    Repeated rows are judged alike; an empty table gives no rows; other columns
    are ignored.
    """
    rules = votes()
    code = F.concat(*(vote.cast("string") for vote in rules.values()))
    measured = stored(measure(docs).withColumn("votes", code), "quality")
    patterns = {tuple(map(int, r["votes"])): r["count"] for r in measured.groupBy("votes").count().collect()}
    model = estimate(patterns)
    table = {"".join(map(str, p)): posterior(p, *model) for p in patterns}
    # One entry per vote pattern, at most 3 to the number of rules.
    lookup = docs.sparkSession.createDataFrame(list(table.items()), "votes string, p_good double")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        measured.join(F.broadcast(lookup), "votes")
        .drop("votes")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("p_good") >= keep_probability))
    )
