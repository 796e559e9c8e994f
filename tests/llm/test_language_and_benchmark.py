"""Language identification on held-out texts, benchmark search, and the pipeline."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from ridewise.llm import decontaminate, jobs, language_id


def test_held_out_accuracy(spark, sf001):
    got = jobs.document_languages(spark, sf001)
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = got.join(truth, "doc_id").filter("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_without_labels(spark):
    docs = spark.createDataFrame([(1, "la casa de la", "es"), (2, None, "es"), (3, "12 !?", None), (4, "", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert got[1] == ("es", 1.0) and got[2] == got[3] == got[4] == ("und", 0.0)
    untaught = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, untaught).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    assert language_id.even_quota([5, 1000, 2000], 105) == 50 and language_id.even_quota([5, 7], 100) == 7
    rows = [(k, f"the house by the river {k}", "en") for k in range(6000)]
    rows += [(None, f"la casa del otro lado {k}", "es") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train(docs, max_documents=60)
    assert network.languages == ["en", "es"]
    got = language_id.identify(docs.filter("lang = 'es'"), network).collect()
    assert [r.lang_pred for r in got] == ["es"] * 6


def plain_edits(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(500):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 120)))
        assert decontaminate.best_match(pattern, text)[0] == plain_edits(pattern, text)


def test_items_are_found_with_edits(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8)))
    items = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(30)]

    def edited(text: str, n: int) -> str:
        for _ in range(n):
            k = rng.randrange(len(text))
            text = text[:k] + rng.choice(["", "z", text[k] + "z"]) + text[k + 1 :]
        return text

    docs, planted = [], set()
    for k in range(200):
        text = " ".join(word() for _ in range(150))
        if k % 2:
            item = rng.randrange(len(items))
            text = f"{text}\n{edited(items[item], len(items[item]) // 20).upper()}\t {text}"
            planted.add((k, item))
        docs.append((k, text, 0))
    docs += [(900, None, 0), (901, "", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "thee")], "item_id long, text string")
    for block in (decontaminate.BLOCK_CHARS, 2_000):
        found = decontaminate.find_benchmark_items(table, bench, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == planted and len(found) == len(planted)
    assert decontaminate.find_benchmark_items(table, bench.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark, caplog):
    texts = ["Quiz: Who  are\nyou?", "who are young people", "who are young, who are you", "who were you", "what is 2+2? four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "who are you"), (2, "What is 2+2?"), (3, "who"), (4, " "), (None, "who are you")],
                                  "item_id long, text string")
    found = {tuple(r) for r in decontaminate.find_benchmark_items(docs, bench).collect()}
    single = {(0, 3, 6, 9, 0), (1, 3, 0, 3, 0), (2, 3, 0, 3, 0), (3, 3, 0, 3, 0)}
    assert found == {(0, 1, 6, 17, 0), (2, 1, 15, 26, 0), (4, 2, 0, 12, 0)} | single
    assert "2 benchmark items are not searched" in caplog.text


def test_search_equals_brute_force_at_every_length():
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=n * 2)).split())
    for length in (*range(12, 48), 90, 400):
        items = [(k, text(length)[:length]) for k in range(6)]
        finder = decontaminate.ItemFinder(items)
        for _ in range(6):
            body = list(rng.choice(items)[1])
            for _ in range(rng.randint(0, length // 20 + 1)):
                body[rng.randrange(len(body))] = rng.choice("xyz")
            whole = f"{text(20)} {''.join(body)} {text(20)}"
            expected = {k for k, item in items if plain_edits(item, whole) <= len(item) // 20}
            assert {hit[0] for hit in finder.find(whole)} == expected


def test_pipeline_stages_on_odd_rows(spark, sf001):
    text = "the committee met to discuss the plan for the new bridge over the river "
    rows = [(k, text + f"part {k} " * 30, "en", f"s{k % 3}", 9) for k in range(40)]
    rows += [(100, rows[0][1], "en", None, 9), (101, None, None, None, None), (102, "", "en", "s1", 0),
             (103, "!!", "de", "s1", 2), (5, rows[5][1], "en", "s2", 9), (None, "some text without id", "en", "s1", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, sf001)
            assert out.columns[:5] == docs.columns
            out.count()
    kept = corpus_pipeline.recognised_languages(spark, docs, sf001)
    assert {101, 102, 103}.isdisjoint(r.doc_id for r in kept.collect())
    single = [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, sf001).collect()]
    assert 0 in single and 100 not in single
