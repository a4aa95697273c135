"""Compressing vectors to short codes by product quantisation, in exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook for that position.  Nearest entries are found with
LAESA pivots.  The distance of every part to a few fixed pivots is computed once and
stored.  By the triangle inequality, an entry is at least as far from a part as
their distances to any pivot differ.  Entries are therefore tried in the order of
that bound, and no more once it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import lookup_join
from quarry.session import checkpoint_root

#: Integers beyond this count as this, so that squared distances stay exact.
_LARGEST = 1 << 28
#: Vectors compared at a time in a task.
_BLOCK = 4096


@dataclass
class Codebooks:
    """``entries[part, entry]`` and ``pivots[part, pivot]`` are integer vectors of a part's width."""

    entries: np.ndarray
    pivots: np.ndarray

    def sha256(self) -> str:
        """Digest of all entries' components by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(2)


def spread(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the points, each the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(distances(points, points[chosen]).min(1).argmax()))
    return points[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry; the lower index of equals.

    ``to_pivots`` holds the parts' distances to the pivots.  Bounds are lowered by
    more than their rounding error, so no entry is left out that could be as near.
    """
    between = np.sqrt(distances(pivots, entries))
    bound = np.zeros((len(parts), len(entries)), np.float32)
    for p, row in enumerate(between.astype(np.float32)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - row), out=bound)
    bound -= np.float32(1e-6) * (to_pivots.max(1, initial=0)[:, None] + np.float32(between.max(initial=0))) + np.float32(1e-3)
    order = np.argsort(bound, 1)
    bound = np.take_along_axis(bound, order, 1)
    index = order[:, 0].copy()
    best = ((parts - entries[index]) ** 2).sum(1)
    open_rows = np.arange(len(parts))
    for k in range(1, len(entries)):
        open_rows = open_rows[bound[open_rows, k] <= np.sqrt(best[open_rows])]
        if not len(open_rows):
            break
        entry = order[open_rows, k]
        d = ((parts[open_rows] - entries[entry]) ** 2).sum(1)
        better = (d < best[open_rows]) | ((d == best[open_rows]) & (entry < index[open_rows]))
        rows = open_rows[better]
        index[rows], best[rows] = entry[better], d[better]
    return index, best


def _rows(batch: pa.RecordBatch, column: str, *shape: int) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), *shape)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), _BLOCK):
            yield batch.slice(i, _BLOCK)


def _assign(block: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts (row, part, component), and index and squared distance of the nearest entry (row, part)."""
    n_parts, _, width = books.entries.shape
    parts = _rows(block, "vector", n_parts, width).astype(np.int64)
    to_pivots = _rows(block, "to_pivots", n_parts, books.pivots.shape[1])
    found = [nearest(parts[:, p], to_pivots[:, p], books.entries[p], books.pivots[p]) for p in range(n_parts)]
    return parts, np.stack([i for i, _ in found], 1), np.stack([d for _, d in found], 1)


def _with_pivots(vectors: DataFrame, books: Codebooks) -> DataFrame:
    pivots = vectors.sparkSession.sparkContext.broadcast(books.pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_pivots, width = pivots.value.shape
        for block in _blocks(batches):
            parts = _rows(block, "vector", n_parts, width).astype(np.int64)
            far = np.stack([np.sqrt(distances(parts[:, p], pivots.value[p])) for p in range(n_parts)], 1).astype(np.float32)
            at = np.arange(len(block) + 1, dtype=np.int32) * (n_parts * n_pivots)
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(far.ravel()))], [*block.schema.names, "to_pivots"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{kinds}, to_pivots array<float>")


def _improve(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace each entry by the mean of the parts nearest to it, rounded down; unused entries stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = shared.value.entries.shape
        total = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for block in _blocks(batches):
            parts, index, _ = _assign(block, shared.value)
            slot = (index + np.arange(n_parts) * n_entries).ravel()
            total[:, width] += np.bincount(slot, minlength=len(total))
            np.add.at(total[:, :width], slot, parts.reshape(-1, width))
        used = np.flatnonzero(total[:, width])
        at = np.arange(len(used) + 1, dtype=np.int32) * (width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.ListArray.from_arrays(pa.array(at), pa.array(total[used].ravel()))], ["slot", "sums"])

    width = books.entries.shape[2]
    sums = vectors.select("vector", "to_pivots").mapInArrow(run, "slot long, sums array<long>").groupBy("slot").agg(
        *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    entries = books.entries.copy()
    for slot, *row, n in sums.collect():  # one row per entry
        entries[divmod(slot, entries.shape[1])] = [x // n for x in row]
    return Codebooks(entries, books.pivots)


def compress(
    embeddings: DataFrame, vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2,
    scale: int = 256, pivots: int = 3,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks that they refer to.

    The first result has the columns of ``embeddings`` except ``vector``, then
    ``codes`` (one entry number per part) and ``error`` (the squared distance between
    the vector and what its codes stand for); they replace columns of those names.  Components are multiplied by ``scale``
    and rounded down.  Codebooks start as the vectors of the smallest vec_ids and
    improve for ``rounds`` rounds over all vectors.

    Left out are null vectors, vectors with null or non-finite components, and
    those of another length than the first.  Fewer vectors than ``entries`` make smaller
    codebooks; without any, there are no codes.  Among equal vec_ids the smaller
    vector is first; null vec_ids come last.  Components beyond a million count as a million.
    """
    checkpoint_root(embeddings.sparkSession)
    ok = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(
        F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    kept = [F.col(c) for c in embeddings.columns if c not in (vector, "codes", "error")]
    rows = embeddings.filter(F.coalesce(ok, F.lit(False))).select(F.struct(*kept).alias("row"), whole.alias("vector"))
    first = rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector").limit(1).collect()
    size = len(first[0].vector) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    rows = rows.filter(F.size("vector") == size)
    start = rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector").limit(entries).select("vector").collect()
    start = np.array([r.vector for r in start], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    books = Codebooks(start, np.stack([spread(x, pivots) for x in start]) if start.size else start)
    if start.size:
        rows = _with_pivots(rows, books).checkpoint()
        for _ in range(rounds):
            books = _improve(rows, books)
    else:
        rows = rows.withColumn("to_pivots", F.lit(None).cast("array<float>"))
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            _, index, distance = _assign(block, shared.value)
            at = np.arange(len(block) + 1, dtype=np.int32) * parts
            codes = pa.ListArray.from_arrays(pa.array(at), pa.array(index.astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([block.column("row"), codes, pa.array(distance.sum(1))], ["row", "codes", "error"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, codes array<int>, error long").select("row.*", "codes", "error"), books


def label_errors(coded: DataFrame, label: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the sum of ``error`` over the rows of the same label; nulls are one label."""
    keys = {"no_label": F.col(label).isNull(), "same_label": F.coalesce(F.col(label).cast("string"), F.lit(""))}
    marked = coded.withColumns(keys)
    totals = marked.groupBy(*keys).agg(F.sum("error").alias("label_error"))
    return lookup_join(marked, totals, list(keys)).drop(*keys)
