"""Exact de-duplication of documents by exchanging compressed fingerprints.

Every input partition sorts the 64-bit fingerprints of its texts and sends each
owner (a range of the fingerprint space) its share as one Golomb-Rice coded
block, each fingerprint once with a mark if several rows have it.  Owners answer with bitmaps that mark fingerprints seen more than once
anywhere.  Every scan task then picks its suspects out with a bitmap of their row
hashes, and only their texts are moved and grouped, which settles equality byte
for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.skew import join_counted

#: Bits of the suspects' bitmap: 64 for each of them, and never more than 2 ** 30, which is 128 MB.
BITS_EACH, MOST_BITS = 64, 30
#: Bits in one of Spark's bitmaps.
_WORD = 15


def encode(values: np.ndarray) -> bytes:
    """Golomb-Rice code of ascending unsigned 64-bit values, quotients and remainders kept apart."""
    steps = np.diff(values)
    width = int(np.log2(max(1.0, steps.astype(float).mean()))) if len(steps) else 0
    ends = np.cumsum((steps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = ((steps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    head = np.array([len(values), width, values[0], len(unary)], np.uint64)
    return head.tobytes() + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The values that ``encode`` was given."""
    n, width, first, size = (int(x) for x in np.frombuffer(code[:32], np.uint64))
    cut = 32 + (size + 7) // 8
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code[32:cut], np.uint8), count=size))
    steps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) if n > 1 else np.zeros(0, np.uint64)
    rest = np.unpackbits(np.frombuffer(code[cut:], np.uint8), count=(n - 1) * width).reshape(n - 1, width)
    steps = (steps << np.uint64(width)) + (rest.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return np.cumsum(np.concatenate([np.array([first], np.uint64), steps]), dtype=np.uint64)


def _bits(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)


_SENT = "sender long, owner int, code binary, again binary, rows binary, first binary"


def _send(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId() << 32
        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            rows = batch.column("row").to_numpy(zero_copy_only=False)
            order = np.argsort(prints)
            prints, rows = prints[order], rows[order]
            owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)
            names, at = np.unique(owner, return_index=True)
            parts = list(zip(at, [*at[1:], len(prints)], strict=True))
            first = np.append(True, prints[1:] != prints[:-1])[: len(prints)]
            again = ~np.append(first[1:], True)[: len(prints)]  # the next row has the same fingerprint
            yield pa.RecordBatch.from_pydict({
                "sender": pa.array([sender] * len(names), pa.int64()), "owner": pa.array(names),
                "code": pa.array([encode(prints[a:b][first[a:b]]) for a, b in parts], pa.binary()),
                "again": pa.array([np.packbits(again[a:b][first[a:b]]).tobytes() for a, b in parts], pa.binary()),
                "rows": pa.array([rows[a:b].tobytes() for a, b in parts], pa.binary()),
                "first": pa.array([np.packbits(first[a:b]).tobytes() for a, b in parts], pa.binary()),
            })
            sender += 1
    return send


def _answer(sent: pa.Table) -> pa.Table:
    """Mark, for each sender, the fingerprints that more than one row has."""
    codes = [decode(x) for x in sent.column("code").to_pylist()]
    again = [x[_bits(y, len(x))] for x, y in zip(codes, sent.column("again").to_pylist(), strict=True)]
    every = np.sort(np.concatenate(codes + again))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    marks = [np.isin(x, twice) for x in codes]
    told = np.flatnonzero([x.any() for x in marks])
    return pa.table({
        "sender": sent.column("sender").take(told), "owner": sent.column("owner").take(told),
        "marks": pa.array([np.packbits(marks[i]).tobytes() for i in told], pa.binary()),
    })


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, first, marks in zip(*(batch.column(x).to_pylist() for x in ("rows", "first", "marks")), strict=True):
            rows = np.frombuffer(rows, np.int64)
            place = np.cumsum(_bits(first, len(rows))) - 1
            marked = _bits(marks, int(place[-1]) + 1)[place]
            yield pa.RecordBatch.from_pydict({"row": pa.array(rows[marked])})


def _pick(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """The ``texts`` whose row is among the ``suspects``.

    A broadcast bitmap of bounded size first rules out nearly all others where they
    are read, so they are never shuffled.  With far more suspects than it has room
    for it rules out fewer, at no loss.
    """
    width = min(MOST_BITS, max(_WORD, (BITS_EACH * suspects.count()).bit_length()))
    place = F.shiftrightunsigned("row", 64 - width)
    word, bit = F.shiftright(place, _WORD), place.bitwiseAND((1 << _WORD) - 1)
    bitmaps = suspects.groupBy(word.alias("word")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1
    return texts.withColumn("word", word).join(F.broadcast(bitmaps), "word").filter(held).drop("word", "bits").join(suspects, "row")


def exact_copies(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Group identical texts; one row per input row, dropped ones included.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size,
    kept and text_sha256.  A null text counts as an empty one.  A null doc_id
    ranks below every other.  Of fully repeated rows one is kept.  Columns
    beyond doc_id and text are not read.  ``owners`` defaults to the session's
    number of shuffle partitions, so an owner's share shrinks as a cluster grows.
    """
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    sent = texts.select(F.xxhash64("text").alias("print"), "row").mapInArrow(_send(owners), _SENT).checkpoint()
    marks = sent.select("sender", "owner", "code", "again").groupBy("owner").applyInArrow(
        _answer, "sender long, owner int, marks binary")
    suspects = sent.select("sender", "owner", "rows", "first").join(marks, ["sender", "owner"]).select(
        "rows", "first", "marks").mapInArrow(_suspects, "row long").distinct().checkpoint()
    groups = (
        _pick(texts, suspects).groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "n")
    )
    same = Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id")
    rows = texts.select("doc_id", "row", F.sha2("text", 256).alias("text_sha256")).withColumn("nth", F.row_number().over(same))
    alone = F.col("n").isNull()
    return join_counted(rows, groups.checkpoint(), ["text_sha256"], "row", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1))).alias("kept"),
        "text_sha256",
    )
