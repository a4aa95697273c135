"""The similarity join against all pairs compared one by one, on texts made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import similar


def grams(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def links_of(texts):
    sets = [grams(t) for t in texts]
    return {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if i < j and a and b and len(a & b) >= 0.8 * len(a | b)}


def classes_of(n, links):
    group = list(range(n))
    for i, j in sorted(links):
        old, new = max(group[i], group[j]), min(group[i], group[j])
        group = [new if g == old else g for g in group]
    return group


def chain(n, step=4, size=80):
    """Texts that each resemble the next two, but not those further on."""
    words = [f"w{x}" for x in np.random.default_rng(1).integers(0, 10**9, n * step + size)]
    return [" ".join(words[i * step : i * step + size]) for i in range(n)]


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(6)
    out = chain(150)
    for _ in range(40):
        first = [f"v{x}" for x in draw.integers(0, 10**6, 120)]
        for _ in range(5):
            near = list(first)
            for at in draw.integers(0, 120, draw.integers(0, 5)):
                near[at] = "changed"
            out.append(" ".join(near))
    return [*out, out[0], out[160].upper(), "", "one two"]


def test_links_and_classes_match_all_pairs(spark, texts):
    want = links_of(texts)
    got = similar.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    found = sum(r.n_links for r in got) / 2
    assert 0.99 * len(want) <= found <= len(want)
    if found == len(want):
        assert [r.class_id for r in sorted(got)] == classes_of(len(texts), want)


def test_both_ways_of_comparing_find_the_same_links(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = sorted(similar.similar_documents(docs).collect())
    monkeypatch.setattr(similar, "BLOCK_DOCS", 7)
    assert sorted(similar.similar_documents(docs).collect()) == plain


def test_a_chain_costs_what_its_neighbours_cost(spark):
    def compared(n):
        """Pairs of texts in the blocks that a chain of n texts is compared in."""
        docs = similar._with_row(spark.createDataFrame(list(enumerate(chain(n))), "doc_id long, text string"))
        sizes = []
        places = similar._places

        def counting(members, shared):
            out = places(members, shared)
            sizes.extend(r["count"] for r in out.selectExpr("explode(places.group) AS g").groupBy("g").count().collect())
            return out
        similar._places = counting
        try:
            assert similar._matches(docs, 5, 0.8, similar.RECALL, 100).count() == n
        finally:
            similar._places = places
        return sum(s * s for s in sizes)
    assert compared(3000) < 2.5 * compared(1500)
