"""Near-duplicate groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from ridewise.llm import simhash
from ridewise.llm.components import connected_components


def plain_simhash(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(rows: dict[int, int]) -> dict[int, int]:
    group = {d: d for d in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if (rows[a] ^ rows[b] & (1 << 64) - 1).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_fingerprints_always_share_a_key():
    rng = random.Random(5)
    a = [rng.getrandbits(64) - (1 << 63) for _ in range(400)]
    b = [x ^ sum(1 << k for k in rng.sample(range(63), rng.randint(0, 3))) for x in a]
    for x, y in ((a, b), (b, a)):
        many, few = simhash._keys(np.array(x), True), simhash._keys(np.array(y), False)
        assert all(set(p) & set(q) for p, q in zip(many, few, strict=True))
        assert max(map(len, many)) <= 72 and max(map(len, few)) <= 12


def test_unrelated_fingerprints_hardly_ever_share_a_key():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(1 << 63), (1 << 63) - 1, (2, 20_000))
    few = {k for keys in simhash._keys(b, False) for k in keys.tolist()}
    met = sum(k in few for keys in simhash._keys(a, True) for k in keys.tolist())
    assert met < 60  # of 400 million pairs


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(60)]
    long = " ".join(rng.choices(words, k=900))
    texts += [long + f" end{k}" for k in range(12)] + [long.upper(), long.replace(" ", "\n\t"), "É é", "é É"]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n")]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {d: plain_simhash(t) for d, t in rows}
    groups = plain_groups(prints)
    assert got == {d: (prints[d], groups[d]) for d, _ in rows}
    assert len({groups[d] for d in range(60, 72)}) < 12 and groups[902] == groups[900]


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (None, "q r s")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(8, 40)] + [(40, 39), (9, 9), (None, 3)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 41)}
