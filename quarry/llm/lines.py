"""Reversible removal of lines that many documents share.

An exact reference table holds one row per document and line key.  Keys with
enough references are *repeated*; sharded cuckoo filters hold their hashes, so
most lines are known to be unique without a look at the exact table.  References
stream past the filter of their shard, so no task holds more than one filter.  Adding or
deleting documents changes reference rows, and the keys that cross the limit
are inserted into or deleted from their shard's filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.llm.cuckoo import CuckooFilter
from quarry.llm.skew import join_counted

MIN_CHARS = 20
MIN_DOCS = 3
#: The least number of filters, and the keys that one holds at most on average.
SHARDS, SHARD_KEYS = 64, 1 << 20


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every line's start and end, its key's start and end, and each row's first line.  An empty text is one line."""
    breaks = np.flatnonzero(data == 0x0A)
    row = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, np.concatenate([np.arange(len(offsets) - 1), row])))
    starts = starts[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(offsets) - 1) + 1)])
    ends = np.append(starts[1:], 0) - 1
    ends[first[1:] - 1] = offsets[1:]
    solid = np.flatnonzero(~flat.SPACE[data])
    if not len(solid):
        return starts, ends, starts, starts, first
    left, right = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = right > left
    key_start = np.where(some, solid[np.minimum(left, len(solid) - 1)], starts)
    return starts, ends, key_start, np.where(some, solid[right - 1] + 1, starts), first


def _keys(data: np.ndarray, key_start: np.ndarray, key_end: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    folded = flat.LOWER[data]
    return tuple(flat.hash_spans(folded, key_start[lines], key_end[lines], lane) for lane in (0, 1))


def _long_lines(data: np.ndarray, key_start: np.ndarray, key_end: np.ndarray, min_chars: int) -> np.ndarray:
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    return np.flatnonzero(chars[key_end] - chars[key_start] >= min_chars)


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each document and distinct line key of at least ``min_chars`` characters.

    A key is the line without white space at its ends, A-Z folded, as two
    independent 64-bit hashes.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in flat.blocks(batch.column("text")):
                _, _, a, b, first = _lines(data, offsets)
                lines = _long_lines(data, a, b, min_chars)
                one, two = _keys(data, a, b, lines)
                row = np.searchsorted(first, lines, "right") - 1
                order = np.lexsort((two, one, row))
                one, two, row = one[order], two[order], row[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
                at = pa.array(row[new] + i)
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(one[new].view(np.int64)), "check": pa.array(two[new].view(np.int64)),
                    "doc_id": batch.column("doc_id").take(at), "row": batch.column("row").take(at),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_row(docs).mapInArrow(find, f"key long, check long, doc_id {kind}, row long")


def add_references(held: DataFrame, added: DataFrame) -> DataFrame:
    """The reference table after documents have been added."""
    return held.unionByName(added)


def delete_references(held: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The reference table after the documents in ``doc_ids`` have been deleted."""
    return held.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")


def repeated_lines(held: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Keys with at least ``min_docs`` references, their number n, and the largest doc_id, which keeps the line."""
    counts = held.groupBy("key", "check").agg(F.count("*").alias("n"), F.max("doc_id").alias("holder"))
    return counts.filter(F.col("n") >= min_docs)


def _hashes(table: pa.Table) -> np.ndarray:
    return table.column("key").to_numpy().view(np.uint64)


def _shard(shards: int) -> Column:
    """A key's shard, one of a power of two, from its second hash."""
    return F.col("check").bitwiseAND(shards - 1).cast("int").alias("shard")


def build_filters(repeated: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One cuckoo filter per shard of the repeated keys: shard, filter."""

    def build(group: pa.Table) -> pa.Table:
        return pa.table({"shard": group.column("shard")[:1], "filter": pa.array([CuckooFilter.of(_hashes(group)).to_bytes()], pa.binary())})

    return repeated.select(_shard(shards), "key").groupBy("shard").applyInArrow(build, "shard int, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Filters of the repeated keys ``after`` a change, from those of the keys ``before``.

    Only keys that became or ceased to be repeated are inserted or deleted.  A
    shard that has grown too full is built anew from its keys.
    """
    keys = ["key", "check"]
    came, went = after.join(before, keys, "left_anti"), before.join(after, keys, "left_anti")
    changes = came.select(_shard(shards), "key", F.lit(True).alias("come")).unionByName(
        went.select(_shard(shards), "key", F.lit(False).alias("come")))

    def change(old: pa.Table, new: pa.Table) -> pa.Table:
        shard = (old if len(old) else new).column("shard")[:1]
        part = CuckooFilter.from_bytes(old.column("filter")[0].as_py()) if len(old) else CuckooFilter.of(np.zeros(0, np.uint64))
        come = new.column("come").to_numpy().astype(bool)
        part.delete(_hashes(new)[~come])
        full = not part.insert(_hashes(new)[come])
        return pa.table({"shard": shard, "filter": pa.array([None if full else part.to_bytes()], pa.binary())})

    changed = filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, "shard int, filter binary")
    rebuilt = build_filters(after, shards).withColumnRenamed("filter", "anew")
    full = changed.filter("filter IS NULL").select("shard").join(rebuilt, "shard").select("shard", F.col("anew").alias("filter"))
    return changed.filter("filter IS NOT NULL").unionByName(full)


def filtered(held: DataFrame, repeated: DataFrame) -> DataFrame:
    """The references in ``held`` whose keys the filters of the ``repeated`` keys may hold.

    Each shard's references are sorted behind its filter and tested as they pass.  A
    shard with many of them, for a very common line, is spread over several
    tasks in proportion, with a copy of the filter for each.
    """
    total = repeated.agg(F.count("*").alias("keys"), F.sum("n").alias("n")).first()
    shards = max(SHARDS, 1 << (total["keys"] // SHARD_KEYS).bit_length())
    load = repeated.groupBy(_shard(shards)).agg((1 + F.sum("n") * shards / (total.n or 1)).cast("int").alias("parts"))
    own = F.pmod("row", "parts").cast("int")
    passing = held.withColumn("shard", _shard(shards)).join(load, "shard").select(
        "shard", own.alias("part"), F.lit(None).cast("binary").alias("filter"), F.struct(*held.columns).alias("line"), "key")
    filters = build_filters(repeated, shards).join(load, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "filter")
    rows = filters.unionByName(passing, allowMissingColumns=True).repartition("shard", "part").sortWithinPartitions(
        "shard", "part", F.col("filter").isNull())

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            sent = np.flatnonzero(batch.column("filter").is_valid())
            hashes = batch.column("key").fill_null(0).to_numpy().view(np.uint64)
            maybe = np.zeros(len(batch), bool)
            for low, high in zip([-1, *sent], [*sent, len(batch)], strict=True):
                if low >= 0:
                    current = CuckooFilter.from_bytes(batch.column("filter")[int(low)].as_py())
                if high > low + 1:
                    maybe[low + 1 : high] = current.contains(hashes[low + 1 : high])
            yield pa.RecordBatch.from_arrays([batch.column("line").filter(pa.array(maybe))], ["line"])

    kind = rows.schema["line"].dataType.simpleString()
    return rows.select("filter", "line", "key").mapInArrow(test, f"line {kind}").select("line.*")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines that ``min_docs`` or more documents share from all but the largest doc_id holding them.

    Returns doc_id, n_lines (before), n_dropped and text (the other lines joined
    by a newline), one row per input row.  A null text is one empty line.
    Repeated rows count as documents of their own and keep or lose a line
    together; a null doc_id ranks below every other.
    """
    held = references(docs, min_chars).checkpoint()
    repeated = repeated_lines(held, min_docs).checkpoint()
    drops = (
        join_counted(filtered(held, repeated), repeated, ["key", "check"], "row")
        .filter(~F.col("doc_id").eqNullSafe(F.col("holder")))
        .select("row", "key", "check").distinct()
        .groupBy("row").agg(F.collect_list("key").alias("keys"), F.collect_list("check").alias("checks"))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, checks = batch.column("keys"), batch.column("checks")
            for i, j, data, offsets in flat.blocks(batch.column("text")):
                starts, ends, a, b, first = _lines(data, offsets)
                raw, texts, dropped = data.tobytes(), [], []
                for n in range(j - i):
                    low, high = first[n], first[n + 1]
                    gone = np.zeros(high - low, bool)
                    if keys[i + n].is_valid:
                        base = offsets[n]
                        own, mine = data[base : offsets[n + 1]], slice(low, high)
                        lines = _long_lines(own, a[mine] - base, b[mine] - base, min_chars)
                        one, two = _keys(own, a[mine] - base, b[mine] - base, lines)
                        lost = set(zip(keys[i + n].values.to_pylist(), checks[i + n].values.to_pylist(), strict=True))
                        found = zip(one.view(np.int64).tolist(), two.view(np.int64).tolist(), strict=True)
                        gone[lines] = [x in lost for x in found]
                    dropped.append(int(gone.sum()))
                    stay = np.flatnonzero(~gone) + low
                    texts.append(b"\n".join(raw[s:e] for s, e in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True))
                                 if dropped[-1] else raw[offsets[n] : offsets[n + 1]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[i:j], "n_lines": pa.array(np.diff(first), pa.int64()),
                    "n_dropped": pa.array(dropped, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_row(docs).join(drops, "row", "left").select("doc_id", "text", "keys", "checks").mapInArrow(
        rewrite, f"doc_id {kind}, n_lines long, n_dropped long, text string")
