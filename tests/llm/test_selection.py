"""The stored pipeline, the mixture and the placement over small tables made up for these tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from quarry.llm import mixing, queries, shards
from tests.llm.test_corpus import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_pipeline_stage_drops_what_it_should(spark, tmp_path, monkeypatch):
    texts = {i: prose(i, 120) for i in range(600)}
    toxic, copied, leaked = range(0, 600, 5), range(1, 600, 50), range(2, 600, 40)
    for i in toxic:
        texts[i] = [*texts[i][:60], "grumblefex", *texts[i][60:]]  # an invented word stands for a toxic one
    for i in copied:  # near copies of the document before the last
        texts[i + 2] = [*texts[i][:118], "other", "end"]
    items = [(f"item{i}", " ".join(prose(9000 + i, 30))) for i in leaked]
    for i, (_, item) in zip(leaked, items):
        texts[i] = [*texts[i][:50], *item.upper().split(), *texts[i][50:]]
    gone = [set(toxic), {i + 2 for i in copied} | set(copied), set(leaked)]
    rows = [(i, " ".join(t), "en" if i % 3 else "de", f"src{i % 4}", None) for i, t in texts.items()]
    table(spark, tmp_path, "documents", rows, COLUMNS)
    table(spark, tmp_path, "labels", [(i, 1, int(i in gone[0])) for i in range(400)], "doc_id long, quality int, toxic int")
    table(spark, tmp_path, "benchmark", items, "item_id string, text string")
    monkeypatch.setattr(corpus_pipeline, "fresh_dir", lambda *_: f"{tmp_path}/out")
    final = corpus_pipeline.run(spark, str(tmp_path))

    kept = [set(texts)]
    for name, _ in corpus_pipeline.STAGES:
        stored = spark.read.parquet(f"{tmp_path}/out/{name}")
        ids = [r.doc_id for r in stored.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= kept[-1]
        assert stored.columns == [c.split()[0] for c in COLUMNS.split(", ")] + ["shard"] * (name == "sharding")
        kept.append(set(ids))
    assert kept[0] - kept[1] == gone[0]
    pairs = [{i, i + 2} & kept[1] for i in copied]
    assert all(len(pair & kept[2]) == 1 for pair in pairs) and kept[1] - kept[2] <= gone[1]
    assert kept[2] - kept[3] == gone[2] & kept[2]
    assert 0.8 * len(kept[3]) < len(kept[4]) < len(kept[3]) and kept[5] == kept[4]
    assert {r.shard for r in final.collect()} <= set(queries.SHARD_NAMES)


def test_mixture_query_meets_each_leafs_budget(spark, tmp_path):
    """Every leaf gives whole epochs and a part of one more, as close to its budget as its documents allow."""
    rows = [(i, "w " * (1 + i * 7 % 90), ["en", "de", "fr", None][i % 7 % 4], f"src{i % 3 and i % 5}", 0) for i in range(3000)]
    table(spark, tmp_path, "documents", rows, COLUMNS)
    got = queries.weighted_mixture(spark, str(tmp_path)).collect()
    size, leaf, supply = {}, {}, Counter()
    for i, text, lang, source, _ in rows:
        size[i], leaf[i] = len(text.split()), ("crawl" if source == "src0" else "curated", lang or "", source)
        supply[leaf[i]] += size[i]
    budgets = mixing.leaf_budgets({k: 3.0 * n for k, n in supply.items()}, float(sum(supply.values())), queries.MIX_WEIGHTS)
    assert sum(budgets.values()) == pytest.approx(sum(supply.values()))
    times, words = Counter(r.doc_id for r in got), Counter()
    by_leaf = defaultdict(set)
    for i, k in leaf.items():
        words[k] += size[i] * times[i]
        by_leaf[k].add(times[i])
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got) and max(times.values()) <= 3
    for k, budget in budgets.items():
        assert budget - 91 <= words[k] <= budget + 1
        assert max(by_leaf[k]) - min(by_leaf[k]) <= 1


def test_placement_query_is_even_whatever_the_source(spark, tmp_path):
    rows = [(i, "same text", "en", "src0" if i % 3 else f"src{i}", 0) for i in range(64_000)]
    table(spark, tmp_path, "documents", rows, COLUMNS)
    got = {r.doc_id: r.shard for r in queries.shard_placement(spark, str(tmp_path)).collect()}
    counts = Counter(got.values())
    assert len(got) == 64_000 and set(counts) == set(queries.SHARD_NAMES)
    assert 800 < min(counts.values()) and max(counts.values()) < 1200
    fewer = shards.place(spark.read.parquet(f"{tmp_path}/documents.parquet"), queries.SHARD_NAMES[:-1]).collect()
    moved = sum(got[r.doc_id] != r.shard for r in fewer) - counts[queries.SHARD_NAMES[-1]]
    assert moved < 64_000 * 0.05  # beyond the documents of the shard that left
