"""Selecting documents that resemble a target collection, by importance resampling.

Texts are reduced to hashed counts of their word n-grams.  A document weighs more
the likelier its n-grams are in the target than in the whole collection; adding
Gumbel noise to the weights and taking the highest draws a sample without
replacement in which every document's chance follows its weight.

N-grams come from one scan per length: separators are collapsed to single
spaces, and an overlapped search between word boundaries then emits every span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.session import checkpoint_root

BUCKETS = 10_000
#: A-Z in lower case, a-z, digits and non-ASCII bytes as they are, all else a space.
_WORDS = bytes(c if flat.ALNUM[c] else 0x20 for c in flat.LOWER)


def spans(length: int) -> regex.Pattern:
    """Matches ``length`` words joined by single spaces, from word boundary to word boundary."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (length - 1))


def scan(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every n-gram."""
    words = text.translate(_WORDS).split()
    line = b" ".join(words)
    found = [np.fromiter(map(crc32, map(itemgetter(0), p.finditer(line, overlapped=True))), np.uint32) for p in patterns]
    return len(words), (np.concatenate(found) % np.uint32(buckets)).astype(np.uint32)


def features(docs: DataFrame, shortest: int = 1, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the ``buckets`` of all n-grams, four bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [spans(n) for n in range(shortest, longest + 1)]
        for batch in batches:
            for i, j, data, offsets in flat.blocks(batch.column("text")):
                raw = data.tobytes()
                rows = [scan(raw[a:b], patterns, buckets) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(i, j - i), pa.array([n for n, _ in rows], pa.int64()),
                    pa.array([len(x) for _, x in rows], pa.int64()), pa.array([x.tobytes() for _, x in rows], pa.binary()),
                ], ["doc_id", "n_words", "n_features", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, buckets binary")


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams each bucket holds; tasks add up their own, so ``buckets`` numbers a task are moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for one in batch.column("buckets"):
                total += np.bincount(np.frombuffer(one.as_buffer(), np.uint32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in found.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(found: DataFrame, gain: np.ndarray) -> DataFrame:
    gain = found.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gain.value[np.frombuffer(x.as_buffer(), np.uint32)].sum()) for x in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and doc_id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _number(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, their place in ``order`` over all of them.

    Ranges of the order are sorted apart and stored with each row's place in its
    range; the sizes of the ranges, one number each, then give the ranges' offsets.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), place.alias("place")).checkpoint()
    sizes = dict(ranges.groupBy("range").count().collect())
    before, starts = 0, []
    for part in sorted(sizes):
        starts.append((part, before))
        before += sizes[part]
    starts = rows.sparkSession.createDataFrame(starts, "range int, start long")
    return ranges.join(F.broadcast(starts), "range").withColumn("rank", F.col("start") + F.col("place") + 1).drop(
        "range", "place", "start")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 1, longest: int = 1,
    buckets: int = BUCKETS, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    Returns doc_id, n_words, n_features, weight, score (the weight with noise) and
    rank, one row per input row.  Drawn documents are ranked from 1 by descending
    score, ties by doc_id; the others' rank is null.  Documents of fewer than
    ``least_words`` words are weighed but never drawn.  A null text has no words and
    a null doc_id comes last among equals.  Only the columns doc_id and text are
    read, and of ``target`` only text.  All texts count, on both sides.
    """
    checkpoint_root(docs.sparkSession)
    found = features(docs, shortest, longest, buckets).checkpoint()
    wanted = features(target.select(F.lit(0).alias("doc_id"), "text"), shortest, longest, buckets)
    weighed = _weigh(found, gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets)))
    scored = weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    long_enough = F.col("n_words") >= least_words
    drawn = found.filter(long_enough).count() * percent // 100
    ranked = _number(scored.filter(long_enough), [F.desc("score"), F.asc_nulls_last("doc_id")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long")))
