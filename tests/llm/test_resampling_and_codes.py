"""Importance resampling, vector codes and byte-pair ids against plain loops, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from quarry.llm import bytepairs, importance, queries, vectors

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [
    None, "", " ", "a", "Don't  stop\n\n\nnow 12abc", "ünï-CODE ÄB ǅ K", "  lead and trail  ", "x" * 30_000, " " * 25_000,
    "end" + " " * 25_000, " " * 25_000 + "start", "\t" * 12_000 + "\nnext" + "　" * 15_000 + "z", "word 'tis, 'll123 " * 20_000,
    "漢字かな交じり文" * 20_000, "<|endoftext|> stays text", "a\x1cb\x85c d",
]


def table(spark, folder, **frames):
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def resampled(docs, benchmark, lengths=(1, 1), percent=10):
    def grams(text):
        words = WORD.findall(lower(text))
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000
                for n in range(lengths[0], lengths[1] + 1) for i in range(len(words) - n + 1)]
    s, t = (Counter(b for text in texts for b in grams(text)) for texts in ([x for _, x in docs], benchmark))
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in s}
    rows = []
    for i, text in docs:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in grams(text))
        rows.append((i, len(grams(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = [r for r, (_, text) in zip(rows, docs, strict=True) if len(WORD.findall(lower(text))) >= 20]
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return Counter((*r, rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("lengths", [(1, 1), (1, 3), (2, 2)])
def test_importance_resampling(spark, lengths):
    draw = np.random.default_rng(3)
    docs = [(i, " ".join(f"W{x}" for x in draw.integers(0, 300, draw.integers(1, 80)))) for i in range(300)]
    docs += [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, docs[0][1]), (2000, docs[5][1]), (2001, docs[5][1])]
    bench = [docs[7][1], None, "", "w1 w2, w3"]
    got = importance.resample(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(5),
        spark.createDataFrame([(t, 1) for t in bench], "text string, n_words int"), percent=20, shortest=lengths[0], longest=lengths[1])
    rows = got.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert Counter(map(tuple, rows)) == resampled(docs, bench, lengths, 20)


def coded(rows, parts=16, n_entries=64, rounds=2):
    """rows: (vec_id, vector, label), vectors as lists."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = np.split(np.array([v for _, v, _ in kept]), parts, axis=1)
    books = [x[:n_entries].copy() for x in cut]

    def assign():
        far = [((x[:, None] - b[None]) ** 2).sum(2) for x, b in zip(cut, books, strict=True)]
        return [f.argmin(1) for f in far], sum(f.min(1) for f in far)
    for _ in range(rounds):
        index, _ = assign()
        for x, b, k in zip(cut, books, index, strict=True):
            for entry in set(k.tolist()):
                b[entry] = x[k == entry].sum(0) // (k == entry).sum()
    index, error = assign()
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error.tolist(), strict=True):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {(i, "".join(f"{k[n]:02x}" for k in index), int(error[n]), by_label[label], digest) for n, (i, _, label) in enumerate(kept)}


@pytest.mark.parametrize("n", [900, 40])
def test_vector_codes(spark, tmp_path, n):
    draw = np.random.default_rng(n)
    centres = draw.normal(0, 0.3, (12, 32))
    rows = [(i, (centres[i % 12] + draw.normal(0, 0.05, 32)).astype(np.float32).tolist(), i % 12 or None) for i in range(3, n)]
    rows += [(n + i, rows[0][1], 4) for i in range(30)]
    odd = [(0, None, 1), (1, [None] * 32, 1), (2, [math.nan] * 32, 1), (5000, [math.inf] * 32, 1), (5001, [], 1)]
    df = spark.createDataFrame([(*r, 9) for r in rows + odd], "vec_id long, embedding array<float>, label int, error int").repartition(4)
    folder = table(spark, tmp_path, embeddings=df)
    assert {tuple(r) for r in queries.vector_codes(spark, folder).collect()} == coded(rows)


def test_no_vectors_no_codes(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    assert queries.vector_codes(spark, table(spark, tmp_path, embeddings=df)).count() == 0


def test_bounds_never_hide_the_nearest_entry():
    draw = np.random.default_rng(8)
    for size in (1, 3, 100, 1 << 26):
        parts, entries = draw.integers(-size, size + 1, (500, 3)), draw.integers(-size, size + 1, (20, 3))
        pivots = vectors.spread(entries, 4)
        to_pivots = np.sqrt(vectors.distances(parts, pivots)).astype(np.float32)
        index, best = vectors.nearest(parts, to_pivots, entries, pivots)
        far = vectors.distances(parts, entries)
        assert (index == far.argmin(1)).all() and (best == far.min(1)).all()


def plain_encoding(ranks):
    return tiktoken.Encoding("plain", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_pair_ids_and_back(spark, tmp_path):
    folder = table(spark, tmp_path, documents=spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string"))
    plain = plain_encoding(bytepairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    got = {r.doc_id: tuple(r)[1:] for r in queries.byte_pair_round_trip(spark, folder).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = plain.encode_ordinary(text or "")
        assert got[i] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                          hashlib.sha256((text or "").encode()).hexdigest())


def test_any_cut_leaves_the_matches_as_they_are():
    draw = np.random.default_rng(2)
    signs = [" ", "  ", "\n", "'s", "'", "a", "Bc", "é", "漢", "7", "٣", ".", "!?", "　", "\x1c", "\x85", "_", "`"]
    split = bytepairs.regex.compile(bytepairs.PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
    for _ in range(300):
        text = "".join(draw.choice(signs, 60))
        parts = [p for p, _ in bytepairs.stretches(text, 3)]
        assert "".join(parts) == text and len(parts) > 1
        assert [m for p in parts for m in split.findall(p)] == split.findall(text)


def test_a_million_blanks(spark):
    codec = bytepairs.Codec(bytepairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    text = "before" + " " * 1_000_000 + "after"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_new_operators_on_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = table(spark, tmp_path, documents=docs, benchmark=docs.withColumnRenamed("doc_id", "item_id"),
                   embeddings=spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    for query in (queries.resembling_documents, queries.vector_codes, queries.byte_pair_round_trip):
        assert query(spark, folder).count() == 0
