"""Source targets, pivotal rounding and minimax shards."""

from __future__ import annotations

import itertools
import random

import pytest

from ridewise.llm import mixing, sharding


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if part[s] > most * sizes[s]}
        if not over:
            return target | part
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(3)
    rows = [(k, f"s{min(int(rng.expovariate(0.4)), 8)}", rng.randint(0, 60) ** 2) for k in range(12_000)]
    rows += [(20_000 + k, None, 10) for k in range(30)] + [(30_000, "empty", 0), (30_001, "Ä", 700)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_mix_meets_targets(sized):
    rows = mixing.mix(sized, mixing.source_targets(sized)).collect()
    assert len(rows) == 12_032 and {r.copies for r in rows} <= {0, 1, 2}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    expected = plain_targets(sizes)
    for source, words in taken.items():
        assert target[source] == pytest.approx(expected[source])
        assert abs(words - target[source]) <= 700 / 2 + 1
    again = mixing.mix(sized.repartition(5), mixing.source_targets(sized)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}


def test_mix_odd_tables(spark):
    docs = spark.createDataFrame(
        [(1, None, None, 5), (1, None, None, 5), (None, "a", "x y z", 5), (2, "a", "x", 5)],
        "doc_id long, source string, text string, size int",
    )
    assert mixing.mix_sources(docs).count() == 4
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain_minimax(sizes: list[int], shards: int) -> int:
    best = sum(sizes)
    for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1):
        edges = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in itertools.pairwise(edges)))
    return best


def test_cuts_are_minimax():
    rng = random.Random(2)
    for _ in range(150):
        sizes = [rng.choice([0, 1, 5, rng.randint(0, 40)]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        edges = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
        assert len(edges) == shards + 1 and edges == sorted(edges)
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise(edges)) == plain_minimax(sizes, shards)


def test_shards_keep_equal_texts_and_are_even(spark):
    rng = random.Random(4)
    rows = [(k, "é" * rng.randint(0, 300), 1) for k in range(5000)]
    rows += [(9000 + k, "copy " * 20, 1) for k in range(400)] + [(9999, None, 1), (9998, "", 1), (9998, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    got = sharding.assign_shards(docs).collect()
    assert len(got) == len(rows)
    shard_of, slots, sizes = {}, {}, {}
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
    assert set(sizes) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.2 * min(sizes.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_largest_shard_is_the_smallest_possible(spark):
    rng = random.Random(8)
    texts = [f"{k} " + "x" * int(rng.paretovariate(0.9) * 10 % 4000) for k in range(700)]
    rows = [(k, t) for k, t in enumerate(texts + texts[:90] + [texts[5]] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hashed = docs.selectExpr("xxhash64(text) as h", "octet_length(text) + 1 as size").groupBy("h").sum("size").collect()
    ordered = [size for _, size in sorted(tuple(r) for r in hashed)]
    for shards, cell_bits in ((3, 1), (7, 4), (7, 16)):
        got = sharding.assign_shards(docs, shards, cell_bits).groupBy("shard").sum("size").collect()
        # Fill shards greedily under every capacity, from the smallest that could do.
        capacity = max(*ordered, -(-sum(ordered) // shards))
        while True:
            used, room = 0, 0
            for size in ordered:
                if size > room:
                    used, room = used + 1, capacity
                room -= size
            if used <= shards:
                break
            capacity += 1
        assert max(size for _, size in got) == capacity
