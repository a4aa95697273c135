"""Tokenisation and word counts."""

from __future__ import annotations

from quarry.operators import text


def lines_df(spark, values, path="text/000/notes-00000.txt"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)],
                                 "file_path string, line_no bigint, value string")


def test_word_count_separators(spark):
    df = lines_df(spark, [" a  b\ta", "", "A a,\fb"])
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == {"a": 2, "b": 2, "A": 1, "a,": 1}


def test_only_five_separators_split(spark):
    df = lines_df(spark, ["x\u000by z w\r\nq"])
    got = sorted(r.word for r in text.word_count(df).collect())
    assert got == ["q", "x\u000by", "z w"]


def test_no_normalisation_and_case_folding(spark):
    df = lines_df(spark, ["café café Café CAFÉ"])
    wc = {r.word: r.n for r in text.word_count(df).collect()}
    assert len(wc) == 4
    folded = {r.word: r.n for r in text.case_folded_word_count(df).collect()}
    assert folded == {"café": 3, "café": 1}


def test_top_words_keeps_ties(spark):
    df = lines_df(spark, ["a a a b b c c d"])
    got = {r.word: (r.n, r.rank) for r in text.top_words(df, k=2).collect()}
    assert got == {"a": (3, 1), "b": (2, 2), "c": (2, 2)}


def test_counts_by_file_and_document_frequency(spark):
    df = lines_df(spark, ["a b", "a"], "f1").unionByName(lines_df(spark, ["a c"], "f2"))
    by_file = {(r.file_path, r.word): r.n for r in text.word_count_by_file(df).collect()}
    assert by_file == {("f1", "a"): 2, ("f1", "b"): 1, ("f2", "a"): 1, ("f2", "c"): 1}
    df_ = {r.word: r.n_files for r in text.word_document_frequency(df).collect()}
    assert df_ == {"a": 2, "b": 1, "c": 1}


def test_approx_distinct_words_within_bound(spark, sf001):
    from quarry.sources.tables import read_table
    lines = read_table(spark, sf001, "text_lines")
    exact = text.word_count(lines).count()
    approx = text.approx_distinct_words(lines).first().n_words_approx
    assert abs(approx - exact) <= 0.05 * exact


def test_case_folding_ignores_the_final_sigma(spark):
    rows = spark.createDataFrame([("ΟΔΟΣ οδοσ",)], "value string")
    assert [tuple(r) for r in text.case_folded_word_count(rows).collect()] == [("οδοσ", 2)]
