"""Stable placement of documents on shards through a filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table: it starts at an offset and steps by a skip, both hashed from its name.
Shards take turns claiming the next free slot they prefer until none is left.
Every shard so gets an even share of slots, and when one shard joins or leaves
few slots of the others change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime; the lookup table has this many short rows whatever the corpus holds.
TABLE_SIZE = 65_537


def fill_slots(names: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot.  ``size`` is prime and at least the number of shards."""
    if not names or len(names) > size or len(set(names)) < len(names):
        raise ValueError("between one and `size` distinct shard names are needed")
    digests = [hashlib.sha256(x.encode()).digest() for x in names]
    at = [int.from_bytes(x[:8], "big") % size for x in digests]
    skip = [int.from_bytes(x[8:16], "big") % (size - 1) + 1 for x in digests]
    slots, free = [-1] * size, size
    while True:
        for shard in range(len(names)):
            while slots[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            slots[at[shard]] = shard
            free -= 1
            if not free:
                return slots


def slot_table(spark: SparkSession, names: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of slot and shard name."""
    return spark.createDataFrame([(i, names[x]) for i, x in enumerate(fill_slots(names, size))], "slot long, shard string")


def place(docs: DataFrame, names: list[str], column: str = "shard", size: int = TABLE_SIZE) -> DataFrame:
    """Add each document's shard name as ``column``, replacing one of that name.

    The slot comes from a hash of doc_id, or of the text where doc_id is null, so
    repeated rows share a shard and no source, language or group of copies crowds
    one.  All other columns and rows stay as they are.
    """
    table = slot_table(docs.sparkSession, names, size)
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    kept = [c for c in docs.columns if c.lower() != column.lower()]
    placed = docs.select(F.struct(*kept).alias("doc"), F.pmod(key, F.lit(size)).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc.*", F.col("shard").alias(column))


def write_shards(placed: DataFrame, path: str, column: str = "shard", files_per_shard: int = 1) -> None:
    """Write one folder per shard under a new path; raise ``files_per_shard`` as shards outgrow a task."""
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files_per_shard))
    placed.repartition(F.col(column), part).write.partitionBy(column).parquet(path)
