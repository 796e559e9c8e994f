"""Fill-in-the-middle, packing and resampling against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridewise.llm import fill_middle, jobs, packing, resampling

#: Made-up texts: line ends of all kinds, marks, wide characters, repeats, nothing at all.
TEXTS = [
    None, "", "\n", "\n\n\n", "one", "one\n", "one\ntwo", "a\r\nb\r\n\rc\n", "é\n\U0001f600\n x\n", "has <P> in it\n",
    "<", "<S\n>", "<M\n<P\n>S>", "same\ntext\n", "same\ntext\n", "  \t\n \x00\x0b\n",
    "The QUICK brown fox\njumps over 12 lazy dogs; Ünder the ß-bridge.\n" * 30,
]


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory) -> str:
    """A folder of tables with every odd text, twice under one id, and columns with names that results use too."""
    rng = random.Random(5)
    made = ["\n".join(" ".join(rng.choices("alpha beta GAMMA delta 7 é".split(), k=rng.randint(0, 9))) for _ in range(rng.randint(0, 9))) for _ in range(200)]
    rows = [(k, t, "x", k, "rank") for k, t in enumerate(TEXTS + made)]
    rows += [rows[-1], (None, "no id\nat all\n" * 9, None, None, None), (None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("odd-docs"))
    spark.createDataFrame(rows, "doc_id long, text string, form string, n long, _row string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "alpha beta 7 GAMMA"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_middle(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    out = f"<P>{p}<S>{s}<M>{m}" if form == "psm" else f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), form, len(p), len(m), sha(out), sha(text)


def test_middle_filling_equals_the_plain_version(spark, odd_docs, sf001):
    for folder in (odd_docs, sf001):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        got = Counter(map(tuple, jobs.middle_filling(spark, folder).collect()))
        assert got == Counter(plain_middle(*d) for d in docs)
    nothing = spark.read.parquet(f"{odd_docs}/documents.parquet").limit(0)
    assert fill_middle.fill_in_middle(nothing).count() == 0


def test_middle_filling_rates_and_slices(spark, odd_docs, monkeypatch):
    docs = spark.read.parquet(f"{odd_docs}/documents.parquet")
    forms = fill_middle.fill_in_middle(docs, rearranged_percent=50, suffix_first_percent=0).groupBy("form").count().collect()
    assert {r["form"] for r in forms} == {"plain", "psm"}
    batch = docs.select("text").toArrow().combine_chunks().to_batches()[0]
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", 40)
    parts = list(fill_middle.text_slices(batch, "text", 40))
    assert len(parts) > 10 and [x for p in parts for x in p["text"].to_pylist()] == batch["text"].to_pylist()


def check_packing(pieces, docs, tokenizer, capacity: int) -> int:
    """Every token once and in place, gapless sequences, no padding; returns the number of cut documents."""
    expected = [(d, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for d, t in docs]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == capacity or (end < capacity and end & (end - 1) == 0)
    once = Counter(d for d, _ in expected)
    for d, ids in expected:
        if once[d] == 1:
            parts = sorted(by_doc[d], key=lambda part: part[0])
            assert [i for _, part, _ in parts for i in part] == ids
            assert [s for s, _, _ in parts] == [sum(len(x) for _, x, _ in parts[:k]) for k in range(len(parts))]
            assert {n for _, _, n in parts} == {len(ids)}
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in expected)
    return sum(len(parts) > 1 for parts in by_doc.values())


def test_packing_keeps_every_token(spark, odd_docs, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for folder, capacity in ((odd_docs, 2048), (odd_docs, 64), (sf001, 2048)):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        packed = packing.pack_documents(docs, path, capacity).collect()
        check_packing(packed, docs.select("doc_id", "text").collect(), tokenizer, capacity)
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packing_columns_and_sequences(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(spark.read.parquet(f"{odd_docs}/documents.parquet").coalesce(1), path, 256)
    rows, joined = pieces.collect(), {r.sequence_id: r.ids for r in packing.join_sequences(pieces).collect()}
    for r in rows:
        assert bytes(joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]) == bytes(r.ids)
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_docs}/documents.parquet").collect() if r.doc_id is not None}
    for r in jobs.packed_pieces(spark, odd_docs).collect():
        if r.doc_id is not None:
            ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_differencing_balances_windows():
    rng = random.Random(3)
    # The classic two-way example: differencing leaves 2 between the two sums.
    at = packing.difference([8, 7, 6, 5, 4], 2)
    assert sorted(np.bincount(at, weights=[8, 7, 6, 5, 4]).tolist()) == [14, 16]
    for k in (1, 3, 40):
        sizes = [rng.randint(1, 900) for _ in range(12 * k)]
        at = packing.difference(sizes, k)
        sums = np.bincount(at, weights=sizes, minlength=k)
        assert len(at) == len(sizes) and sums.sum() == sum(sizes)
        assert sums.max() - sums.min() <= 0.05 * sums.mean()
    assert len(packing.difference([], 3)) == 0


def test_windows_rise_until_all_fit():
    def pieces(sizes):
        return [packing.Piece(k, np.zeros(n, np.uint32), 0, n) for k, n in enumerate(sizes)]

    windows = packing.equal_windows(pieces([60] * 10), 100)  # 600 tokens, but no two fit together
    assert len(windows) == 10 and all(packing.tokens_in(w) == 60 for w in windows)
    full, rest = packing.pack(pieces([60] * 10 + [100, 250]), 100)
    assert all(packing.tokens_in(w) == 100 for w in full) and packing.tokens_in(rest) == 50 and len(full) == 9


def plain_resample(docs, target, percent=5, min_words=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = [(d, *features(t)) for d, t in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for d, n_words, f in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in f)
        h = int(sha(f"42:{'' if d is None else d}")[:8], 16)
        rows.append((d, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = order[: percent * len(order) // 100]
    return Counter([(r[0], *r[2:], k + 1) for k, r in enumerate(drawn)]) + (Counter((r[0], *r[2:], None) for r in rows) - Counter((r[0], *r[2:], None) for r in drawn))


def test_resampling_equals_the_plain_version(spark, odd_docs, sf001):
    for folder in (odd_docs, sf001):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        assert Counter(map(tuple, jobs.benchmark_like(spark, folder).collect())) == plain_resample(docs, target)
    empty = spark.read.parquet(f"{odd_docs}/documents.parquet").limit(0)
    assert resampling.resample(empty, empty).count() == 0


def test_ranks_with_ties_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_SAMPLES", 2)
    rng = random.Random(1)
    rows = [(rng.randint(0, 50), rng.choice([None, *range(-3, 4)])) for _ in range(3000)] + [(7, 3)] * 1500  # a third is one row
    table = spark.createDataFrame(rows, "doc_id long, score long").repartition(9).withColumn("other", F.lit("kept"))
    order = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0]))
    for wanted in (0, 1, 1000, len(order), 10**6):
        got = resampling.rank_highest(table, wanted, segments=5).collect()
        ranked = sorted((r.rank, r.doc_id, r.score) for r in got if r["rank"] is not None)
        assert ranked == [(k + 1, *r) for k, r in enumerate(order[:wanted])]
        assert Counter((r.doc_id, r.score) for r in got) == Counter(rows) and {r.other for r in got} == {"kept"}
