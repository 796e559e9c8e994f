"""Identify the language of a text with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the strongest
response of each filter in a window feeds a softmax over the languages.  The
network is trained with numpy on windows of labelled documents.  A text is
scored by all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import text_or_empty

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16
#: Most labelled documents, in expectation, that training sees, and windows taken from each.
TRAINING_DOCUMENTS = 8_000
#: Documents, in expectation, that a language gives at least if it has them, however many languages there are.
LEAST_DOCUMENTS = 30
WINDOWS_PER_DOCUMENT = 3
STEPS = 800
BATCH = 128
UNKNOWN = "und"

_CHUNK = 64


class ByteNetwork:
    """Convolution, maximum over each window, and softmax.

    A filter of width w holds a weight for each of w places and 256 bytes, so
    its response is a sum of table entries.
    """

    def __init__(self, languages: Sequence[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = list(languages)
        self.tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        self.dense = rng.normal(0, 0.1, (n, len(self.languages))).astype(np.float32)
        self.bias = np.zeros(len(self.languages), dtype=np.float32)

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = np.maximum(features, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = 0.05, seed: int = 0) -> None:
        """Gradient descent with per-weight step sizes on rows of ``WINDOW`` bytes.

        Only the strongest place of each filter gets a gradient, so a step
        touches few table entries.
        """
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.dense, self.bias]
        squares = [np.full_like(w, 1e-6) for w in weights]
        for _ in range(steps):
            rows = rng.integers(0, len(windows), BATCH)
            x, features, peaks = windows[rows], [], []
            for table in self.tables:
                places = WINDOW - len(table) + 1
                response = sum(part[x[:, k : k + places]] for k, part in enumerate(table))
                peaks.append(response.argmax(axis=1))
                features.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
            joined = np.concatenate(features, axis=1)
            error = self._probabilities(joined)
            error[np.arange(BATCH), labels[rows]] -= 1
            error /= BATCH
            back = (error @ self.dense.T) * (joined > 0)
            gradients = []
            for number, table in enumerate(self.tables):
                gradient = np.zeros_like(table)
                part = back[:, number * FILTERS : (number + 1) * FILTERS]
                for k in range(len(table)):
                    seen = np.take_along_axis(x, peaks[number] + k, axis=1)
                    np.add.at(gradient[k], (seen, np.arange(FILTERS)[None, :]), part)
                gradients.append(gradient)
            gradients += [np.maximum(joined, 0).T @ error, error.sum(axis=0)]
            for weight, square, gradient in zip(weights, squares, gradients, strict=True):
                square += gradient * gradient
                weight -= rate * gradient / np.sqrt(square)

    def scorer(self) -> WindowScorer:
        return WindowScorer(self)


class WindowScorer:
    """A trained network with its tables merged for pairs of bytes, which halves the lookups."""

    def __init__(self, network: ByteNetwork) -> None:
        self.network = network
        self.parts = []
        for table in network.tables:
            parts = []
            for k in range(0, len(table), 2):
                second = table[k + 1] if k + 1 < len(table) else np.zeros_like(table[k])
                parts.append((k, (table[k][:, None] + second[None, :]).reshape(-1, FILTERS)))
            self.parts.append((len(table), parts))

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each row of ``WINDOW`` bytes."""
        out = []
        for at in range(0, len(windows), _CHUNK):
            x = windows[at : at + _CHUNK].astype(np.int32)
            pairs = np.zeros_like(x)
            pairs[:, :-1] = x[:, :-1] * 256 + x[:, 1:]
            pairs[:, -1] = x[:, -1] * 256
            features = []
            for width, parts in self.parts:
                places = WINDOW - width + 1
                response = None
                for k, table in parts:
                    part = np.take(table, pairs[:, k : k + places], axis=0)
                    response = part if response is None else np.add(response, part, out=response)
                features.append(response.max(axis=1))
            out.append(self.network._probabilities(np.concatenate(features, axis=1)))
        return np.concatenate(out)


def as_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into rows of ``WINDOW`` bytes, the last one padded, and count the rows of each."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), counts


def even_quota(counts: Sequence[int], total: int) -> float:
    """Most that each group may give so that all together give ``total``; smaller groups give all they have."""
    left = float(total)
    for k, n in enumerate(sorted(counts)):
        if n * (len(counts) - k) > left:
            return left / (len(counts) - k)
        left -= n
    return float(max(counts, default=0))


def train(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Learn the languages of ``labelled``, which has ``doc_id``, ``text`` and ``lang``.

    Training sees about ``max_documents`` documents, chosen by a hash, and a
    few windows at hashed places of each, so its memory is bounded.  Languages
    share that number evenly and small ones give all their documents, so a rare
    language is learned however many documents the others have.  Rows without
    text or language teach nothing.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    quota = max(LEAST_DOCUMENTS, even_quota(list(counts.values()), max_documents))
    shares = labelled.sparkSession.createDataFrame(
        [(lang, min(1.0, quota / n)) for lang, n in counts.items()], "lang string, share double"
    )

    def hashed(*keys: Column | str) -> Column:
        return F.xxhash64(F.lit("training"), *keys)

    data, size = F.encode("text", "UTF-8"), F.octet_length("text")
    windows = F.transform(
        F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOCUMENT)),
        lambda k: F.substring(data, F.pmod(hashed("doc_id", k), F.greatest(size - WINDOW, F.lit(0)) + 1).cast("int") + 1, WINDOW),
    )
    rows = (
        usable.join(F.broadcast(shares), "lang")  # one row for each language
        .filter(F.pmod(hashed("doc_id", "text"), F.lit(1 << 52)) < F.col("share") * (1 << 52))
        .select("lang", "doc_id", F.explode(windows).alias("window"))
        .orderBy("doc_id", "lang", "window")
        .toPandas()
    )
    network = ByteNetwork(sorted(rows["lang"].unique()))
    if len(rows):
        windows, _ = as_windows([bytes(w) for w in rows["window"]])
        network.fit(windows, np.searchsorted(network.languages, rows["lang"].to_numpy(dtype=str)))
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every whole ``text``.

    The score is the mean probability of the predicted language over the
    windows of the text.  A null text, a text without letters, and any text
    under a network that knows no language give ``und`` with score 0.
    Repeated rows give repeated results; other columns are ignored.
    """

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = network.scorer()
        for texts in parts:
            readable = texts.notna().to_numpy() & bool(network.languages)
            langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if readable.any():
                windows, counts = as_windows([t.encode("utf-8", "replace") for t in texts[readable]])
                starts = np.cumsum(counts) - counts
                means = np.add.reduceat(scorer(windows), starts, axis=0, dtype=np.float64) / counts[:, None]
                best = means.argmax(axis=1)
                langs[readable] = np.array(network.languages, dtype=object)[best]
                scores[readable] = np.clip(means[np.arange(len(best)), best], 0.0, 1.0)
            yield pd.DataFrame({"lang": langs, "score": scores})

    language = F.pandas_udf(predict, "struct<lang:string,score:double>")
    letters = F.when(F.regexp_like(text_or_empty("text"), F.lit(r"\p{L}")), F.col("text"))
    return docs.select("doc_id", language(letters).alias("p")).select(
        "doc_id", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )
