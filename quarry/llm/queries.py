"""The corpus operators applied to whole tables: each query takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    bytepairs, contamination, exact, identifiers, importance, lines, mixing, shards, similar, substrings, tokens, toxicity, vectors,
)
from quarry.sources.tables import read_table

SHARD_NAMES = [f"shard-{i:03d}" for i in range(64)]

#: The mixture's tree is domain, language, source; a domain is the crawl or the curated sources.
CRAWL_SOURCES = ["src0"]
MIX_WEIGHTS = {
    ("crawl",): 0.25, ("curated",): 0.75,
    ("crawl", "en"): 0.5, ("crawl", "de"): 0.2, ("crawl", "fr"): 0.15, ("crawl", "es"): 0.15,
    ("curated", "en"): 0.55, ("curated", "de"): 0.15, ("curated", "fr"): 0.15, ("curated", "es"): 0.15,
}


def mix_levels() -> list:
    domain = F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").otherwise("curated")
    return [domain, F.col("lang"), F.col("source")]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = contamination.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.col("longest").alias("longest_match"), "longest_item", "longest_at",
    )


def similar_document_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many documents resemble it."""
    return similar.similar_documents(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur twice."""
    out = substrings.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that three or more documents share, kept only in the largest doc_id."""
    out = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1
    model = toxicity.learn(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "passages")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return shards.place(read_table(spark, data_dir, "documents"), SHARD_NAMES).select("doc_id", "lang", "source", "shard")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_counts(read_table(spark, data_dir, "documents"), model)


def personal_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document, and strings used like them."""
    found = identifiers.find_identifiers(read_table(spark, data_dir, "documents"))
    seeds = F.filter("spans", lambda x: x.seed)
    kinds = F.transform(seeds, lambda x: x.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in identifiers.KINDS]
    return found.select("doc_id", *counts, F.sha2(identifiers.spans_text(seeds), 256).alias("base_sha256"),
                        identifiers.spans_text(F.col("spans")).alias("spans"))


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that make up the target mixture, rare languages repeated for up to three epochs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixing.mix(docs, mix_levels(), MIX_WEIGHTS, share=1.0, epochs=3, seed=20)
    return mixed.select("doc.doc_id", F.col("leaf")[0].alias("domain"), "doc.lang", "doc.source", "epoch")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each group of identical documents stays."""
    return exact.exact_copies(read_table(spark, data_dir, "documents"))


def resembling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and the tenth that is drawn for it."""
    drawn = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with the error of each and of its label."""
    coded, books = vectors.compress(read_table(spark, data_dir, "embeddings"))
    code = F.concat_ws("", F.transform("codes", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))))
    return vectors.label_errors(coded.select("vec_id", "label", code.alias("code"), "error").checkpoint()).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document under the 50,000-token byte vocabulary in TOKENIZER_DIR, and back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = bytepairs.decode(bytepairs.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
