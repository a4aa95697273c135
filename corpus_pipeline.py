"""From raw documents to sharded training data, one stored stage after another.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the
last adds the shard of each.  ``run`` writes every stage's result as Parquet
under the checkpoint folder and reads it back for the next, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import contamination, mixing, shards, similar, toxicity
from quarry.llm.queries import MIX_WEIGHTS, SHARD_NAMES, mix_levels
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

#: Share of the words that the mixture keeps, each document at most once.
MIX_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learnt from the labels table doesn't reject."""
    return toxicity.remove_toxic(docs, toxicity.learn(docs, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word sequences."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark table's items."""
    return contamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A selection whose words follow the target weights as far as the supply allows."""
    return mixing.mix(docs, mix_levels(), MIX_WEIGHTS, share=MIX_SHARE).select("doc.*")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with the shard it belongs to."""
    return shards.place(docs, SHARD_NAMES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
