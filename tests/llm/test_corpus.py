"""Corpus operators against plain restatements of their rules, on small rows made up for these tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from quarry.llm import contamination, exact, identifiers, lines, mixing, shards, similar, substrings, tokens, toxicity
from quarry.llm.components import components
from quarry.llm.cuckoo import CuckooFilter
from quarry.llm.skew import join_counted

SCHEMA = "doc_id long, text string, row int, shard string"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def rows():
    long = " ".join(prose(1, 400))
    near = " ".join([*prose(1, 400)[:390], *prose(2, 10)])
    passage = " ".join(prose(3, 40))
    return [
        (1, long), (2, long), (3, near), (4, f"{' '.join(prose(4, 60))}\n{passage}"), (5, f"{passage}\nshort"),
        (6, None), (7, ""), (None, long), (8, "a"), (8, "a"), (9, f"Ünïcode {passage.upper()}\n\n"), (10, "x " * 3000),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 0, "old") for i, t in rows], SCHEMA)


def test_exact_copies(docs, rows):
    size = Counter(t or "" for _, t in rows)
    got = exact.exact_copies(docs, owners=3).collect()
    assert Counter((r.doc_id, r.group_size) for r in got) == Counter((i, size[t or ""]) for i, t in rows)
    assert sum(r.kept for r in got) == len(size)
    assert {r.keep_id for r in got if r.group_size == 3} == {2}


def test_a_very_common_text_is_sent_once_a_batch(spark):
    rows = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "if(id % 3 = 0, 'common', concat('text ', id)) AS text")
    sent = rows.selectExpr("xxhash64(text) AS print", "doc_id AS row").mapInArrow(exact._send(4), exact._SENT).collect()
    assert sum(len(exact.decode(bytes(r.code))) for r in sent) == 2001
    assert sum(len(r.rows) for r in sent) == 8 * 3000
    got = exact.exact_copies(rows, owners=4).collect()
    assert Counter((r.group_size, r.kept) for r in got) == {(1000, False): 999, (1000, True): 1, (1, True): 2000}


@pytest.mark.parametrize("values", [[5], [0, 0, 2**64 - 1], list(range(0, 10**6, 997))])
def test_fingerprint_code_round_trip(values):
    values = np.array(values, np.uint64)
    assert (exact.decode(exact.encode(values)) == values).all()


def test_cuckoo_filter_forgets_what_is_deleted():
    hashes = np.random.default_rng(5).integers(0, 2**64, 5000, dtype=np.uint64)
    held = CuckooFilter.of(hashes)
    assert held.contains(hashes).all()
    held.delete(hashes[:2500])
    assert held.contains(hashes[2500:]).all() and held.contains(hashes[:2500]).mean() < 0.01


def test_repeated_lines_can_be_undone(spark):
    line = "a line that several documents share"
    docs = spark.createDataFrame([(i, f"{line} \nown text of document {i}") for i in range(1, 5)], "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in lines.drop_repeated_lines(docs).collect()}
    assert got[1] == (2, 1, "own text of document 1") and got[4] == (2, 0, f"{line} \nown text of document 4")
    held = lines.references(docs)
    before = lines.repeated_lines(held)
    after = lines.repeated_lines(lines.delete_references(held, docs.filter("doc_id > 2")))
    assert (before.count(), after.count()) == (1, 0)
    key = np.array([before.first().key], np.int64).view(np.uint64)
    filters = lines.update_filters(lines.build_filters(before), before, after).collect()
    assert not any(CuckooFilter.from_bytes(r.filter).contains(key).any() for r in filters)


def test_repeated_passages(docs, rows):
    words = [(t or "").split() for _, t in rows]
    seen = Counter(tuple(w[a : a + 35]) for w in words for a in range(len(w) - 34))
    want = []
    for (i, _), w in zip(rows, words, strict=True):
        gone = {a + k for a in range(len(w) - 34) if seen[tuple(w[a : a + 35])] > 1 for k in range(35)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert Counter(map(tuple, substrings.drop_repeated_passages(docs).collect())) == Counter(want)


def test_benchmark_matches(spark, docs):
    passage = " ".join(prose(3, 40))
    bench = spark.createDataFrame([("b", f"before {passage[:120]}"), ("a", passage), ("c", None), ("d", "!!")], "item_id string, text string")
    got = {r.doc_id: r for r in contamination.benchmark_matches(docs, bench).collect()}
    assert (got[5].n_words, got[5].n_hit, got[5].items, got[5].longest, got[5].longest_item) == (41, 40, ["a", "b"], 40, "a")
    assert got[1].n_hit == got[6].n_words == 0
    kept = contamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and {4, 5, 9}.isdisjoint(r.doc_id for r in kept.collect())


def test_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    items = [(f"i{n}", " ".join(prose(50 + n, 15))) for n in range(8)]
    # Each item covers 3% of the first text's words.
    texts = [" ".join([items[0][1], *prose(90, 380), *[x for _, t in items[1:] for x in t.split()]]), items[3][1], "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(contamination.benchmark_matches(docs, bench).collect())
    monkeypatch.setattr(contamination, "MAX_BENCHMARK_BYTES", 200)
    assert sorted(contamination.benchmark_matches(docs, bench).collect()) == whole
    assert whole[0].n_hit == 120 and len(whole[0]["items"]) == 8
    assert sorted(r.doc_id for r in contamination.remove_contaminated(docs, bench).collect()) == [2, 3]


def test_suffix_array_orders_suffixes():
    words = np.random.default_rng(3).integers(0, 3, 200)
    order = contamination.suffix_array(words, 200)
    assert order.tolist() == sorted(range(200), key=lambda i: words[i:].tolist())


def test_components_of_chains_stars_and_random_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(-7, -7), (-5, 200), (200, -5)]
    edges += [tuple(x) for x in np.random.default_rng(8).integers(300, 500, (90, 2)).tolist()]
    label = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(label) and {r.node: r.label for r in got} == label


def test_join_is_whole_when_many_keys_are_equally_common(spark):
    def stir(batches):  # another order each time that the rows are computed
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    counted = spark.range(3000).selectExpr("id AS key", "4L AS n").mapInArrow(stir, "key long, n long")
    rows = spark.range(12000).selectExpr("id % 3000 AS key", "id AS row")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert join_counted(rows, counted, ["key"], "row").count() == 12000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_similar_documents(docs):
    got = [(r.doc_id, r.class_id, r.n_links) for r in similar.similar_documents(docs).collect()]
    assert sorted(x for x in got if x[1] == 1 and x[0]) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert got.count((8, 8, 1)) == 2 and (6, 6, 0) in got and (10, 10, 0) in got
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 10]  # 9 is nearly 5


def test_token_counts_equal_the_tokenizer(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    odd = ["  two  spaces ", "▁ mark", "日本語 <s>\x00", "a" * 3000]
    texts = [*rows, *enumerate(odd, 100)]
    frame = docs.sparkSession.createDataFrame(texts, "doc_id long, text string")
    got = Counter((r.doc_id, r.n_tokens) for r in tokens.token_counts(frame, path).collect())
    assert got == Counter((i, len(model.encode(t or ""))) for i, t in texts)


def test_placement_is_even_and_stable(docs):
    names = [f"s{i}" for i in range(10)]
    slots = Counter(shards.fill_slots(names, 1009))
    assert max(slots.values()) - min(slots.values()) <= 1
    old, new = shards.fill_slots(names, 1009), shards.fill_slots(names[:-1], 1009)
    assert sum(a != b for a, b in zip(old, new, strict=True) if a != 9) < 200
    placed = shards.place(docs, names)
    assert placed.columns == docs.columns and placed.count() == docs.count()


def test_shortages_go_to_siblings_first(docs):
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 100.0}
    assert mixing.leaf_budgets(supply, 100.0, {}) == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50})
    assert mixing.leaf_budgets(supply, 100.0, {("b",): 0.0}).get(("b", "x")) is None
    from pyspark.sql import functions as F
    assert mixing.mix(docs, [F.col("shard")], {}).count() == docs.count()
    half = mixing.mix(docs, [F.col("shard")], {}, share=0.5).select("doc.*")
    assert 0 < half.count() < docs.count() and half.columns == docs.columns


def test_mixture_by_token_counts(spark):
    from pyspark.sql import functions as F
    rows = [(i, "日本語の文章" if i % 2 else "six words in a short text", 6, "ja" if i % 2 else "en") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, lang string")
    mixed = mixing.mix(docs, [F.col("lang")], {}, share=0.5, tokens=F.col("n_tokens"))
    assert Counter(r.lang for r in mixed.select("doc.lang").collect()) == {"ja": 50, "en": 50}


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for toxic ones.
    texts = [(i, " ".join([*prose(i, 80), *(["grumblefex"] * (i % 4 == 0)), *prose(i + 9999, 20)])) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i].score >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    span = scored[300].passages[0]
    assert "grumblefex" in dict(texts)[300][span.start : span.end]
    assert toxicity.remove_toxic(docs, model).count() == 302
    assert toxicity.learn(docs, labels.limit(0)).score([], 10) < 0.1


def test_identifiers_by_form_and_context(spark):
    # All identifiers here are made up.
    texts = [f"please reach agent anna{i}@mail.example.com today" for i in range(12)]
    texts += ["please reach agent zx-99-1234 today", "1.2.3.999 and 10.0.0.1", "card 4111 1111 1111 1111, call +1 (555) 010-9999", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.seed) for s in r.spans] for r in identifiers.find_identifiers(docs).collect()}
    assert got[0] == [("email", "anna0@mail.example.com", True)]
    assert got[12] == [("email", "zx-99-1234", False)]
    assert got[13] == [("ip", "10.0.0.1", True)]
    assert got[14] == [("card", "4111 1111 1111 1111", True), ("phone", "+1 (555) 010-9999", True)] and got[15] == []


def test_identifiers_in_groups_and_without_digits(spark):
    # All identifiers here are made up.
    texts = [f"please call me at +44 20 7946 0{i:03d} tonight" for i in range(12)]
    texts += [f"you can write to <anna{x}@mail.example.com> any time" for x in "abcdefghijkl"]
    texts += [f"we like to talk {x}" for x in ("me", "them")]
    texts += ["please call me at 0171 234 5678 tonight", "10.0.0.1 (0171) 234 5679", "you can write to jane(at)example any time"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.seed) for s in r.spans] for r in identifiers.find_identifiers(docs).collect()}
    assert got[26] == [("phone", "0171 234 5678", False)]
    assert got[27] == [("ip", "10.0.0.1", True)]
    assert got[28] == [("email", "jane(at)example", False)]
    assert got[24] == got[25] == [] and all(len(got[i]) == 1 for i in range(24))


def test_ordinary_words_are_no_identifiers(spark):
    # All identifiers here are made up.
    texts = [f"just write to anna{x}@mail.example.com" for x in "abcd"] + [f"just write to {x}" for x in ("me", "them", "us")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [len(r.spans) for r in identifiers.find_identifiers(docs).orderBy("doc_id").collect()] == [1, 1, 1, 1, 0, 0, 0]


def test_identifiers_at_the_end_of_a_long_chain(spark):
    # All identifiers here are made up.  Each step's patterns hold all strings of the step before and one new one.
    names = "abcdefghijkl"
    steps = [[f"anna{x}@mail.example.com" for x in names]] + [[f"{x}{s}-1234" for x in names] for s in "uvwxyz"]
    texts = [f"step{s} form{x} {value}" for s, old, new in zip("uvwxyz", steps, steps[1:], strict=False)
             for x, own in zip(names, new, strict=True) for value in [*old, own]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert identifiers.find_identifiers(docs).filter("size(spans) = 0").count() == 0


def test_empty_tables(docs, spark):
    none, bench = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert exact.exact_copies(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert substrings.drop_repeated_passages(none).count() == 0
    assert similar.similar_documents(none).count() == 0
    assert identifiers.find_identifiers(none).count() == 0
    assert contamination.benchmark_matches(docs, bench).filter("n_hit > 0").count() == 0
    assert shards.place(none, ["a"]).count() == 0
