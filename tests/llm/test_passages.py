"""Benchmark passages, toxic segments and exact copies against plain loops, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter

import numpy as np

from quarry.llm import exact, queries, toxicity

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_query_matches_brute_force(spark, tmp_path):
    draw = np.random.default_rng(4)
    items = [" ".join(f"b{x}" for x in draw.integers(0, 60, draw.integers(1, 50))) for _ in range(25)]
    items += ["same prompt for all of these questions " * 2 + f"number {i} of many, answer it now" for i in range(6)]
    items += [items[0], None, "...", "Ünï b1"]
    texts = [None, "", "b1", "ünï B1", items[-5] * 3]
    for i in range(120):
        parts = [" ".join(f"b{x}" for x in draw.integers(0, 60, draw.integers(0, 90)))]
        if i % 3:
            words = (items[draw.integers(0, 31)]).split()
            cut = draw.integers(0, max(1, len(words) - 12))
            parts.insert(draw.integers(0, 2), "\n".join(words[cut : cut + draw.integers(8, 40)]).upper())
        texts.append(" ".join(parts))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in queries.benchmark_contamination(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        words, hit, found, longest = words_of(text), set(), set(), 0
        for k, item in enumerate(map(words_of, items)):
            size = min(13, len(item))
            windows = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in windows:
                    found.add(str(k))
                    hit.update(range(a, a + size))
                    longest = max([longest, *(n for b in range(len(item)) for n in range(size, len(item) - b + 1) if words[a : a + n] == item[b : b + n])])
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.longest_match) == (len(words), len(hit), len(found), longest)
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_segments_equal_the_definition_and_take_linear_time():
    def slow(scores):
        """The best segment, then the same to its left and right."""
        total = np.append(0, np.cumsum(scores))
        best = max(((total[b] - total[a], -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return slow(scores[:a]) + [(best[0], a, b)] + [(s, x + b, y + b) for s, x, y in slow(scores[b:])]

    draw = np.random.default_rng(1)
    for _ in range(200):
        scores = draw.integers(-4, 5, 25) + draw.random(25) / 1000
        got = toxicity.segments(scores, np.flatnonzero(scores > 0))
        assert [x[1:] for x in got] == [x[1:] for x in slow(scores)]

    def seconds(n):
        scores = np.tile([1.0, -1.5], n)[::-1].copy()
        scores[::2] -= np.linspace(0, 0.1, n)
        began = time.process_time()
        toxicity.segments(scores, np.flatnonzero(scores > 0))
        return time.process_time() - began
    assert min(seconds(200_000) for _ in range(3)) < 4 * min(seconds(100_000) for _ in range(3)) < 4


def test_exact_copies_move_suspects_only(spark):
    rows = [(i, f"text {i % 900}" if i % 3 else "common") for i in range(3000)] + [(None, "common"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    sizes = Counter(t or "" for _, t in rows)
    got = exact.exact_copies(docs, owners=5).collect()
    assert Counter((r.doc_id, r.group_size) for r in got) == Counter((i, sizes[t or ""]) for i, t in rows)
    assert sum(r.kept for r in got) == len(sizes)
    texts = spark.range(20_000).selectExpr("id AS doc_id", "concat('t', id) AS text", "xxhash64(id) AS row")
    suspects = texts.filter("doc_id % 100 = 0").select("row")
    assert sorted(r.doc_id for r in exact._pick(texts, suspects).collect()) == list(range(0, 20_000, 100))
