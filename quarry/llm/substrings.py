"""Removal of passages that occur more than once anywhere in a corpus.

Windows are compared at growing lengths, each twice the last, and only windows
whose part was repeated at one length are looked at again at the next.  At the
short lengths a window is stood for by the part with the smallest hash: equal
windows hold the same such part at the same place, so no repeated window is
lost, and neighbouring windows mostly share theirs, which leaves about one part
in ten words to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.llm.skew import join_counted

WINDOW = 35
_SHORTEST = 18


def lengths(window: int) -> list[int]:
    """Lengths to compare, each at most twice the one before, the last being the window's own."""
    out = [window]
    while out[0] > _SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest of each ``width`` consecutive hashes."""
    at, done = np.arange(len(hashes)), 1
    while done < width:
        step = min(done, width - done)
        a, b = at[:-step], at[step:]
        at = np.where(hashes[b] < hashes[a], b, a)
        done += step
    return at


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    starts, ends, first = flat.spans(~flat.SPACE[data], offsets)
    return starts, ends, first, flat.hash_spans(data, starts, ends)


def _parts(words: np.ndarray, first: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each window that lies in one text, where the part that stands for it starts, and all parts' hashes."""
    starts = np.flatnonzero(flat.window_rows(first, window))
    hashes = flat.hash_windows(words, length)
    return starts, _smallest(hashes, window - length + 1)[starts] if len(starts) else starts, hashes


def _held(hashes: np.ndarray, rows: np.ndarray, repeated: pa.Array) -> np.ndarray:
    """Whether each hash is among its own row's repeated ones."""
    sizes = np.array([len(x) if x.is_valid else 0 for x in repeated])
    if not sizes.sum():
        return np.zeros(len(hashes), bool)
    known = repeated.flatten().to_numpy().view(np.uint64)
    # Rows are told apart by mixing their number into the hash.
    tag = flat.mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))
    return np.isin(hashes ^ tag[rows], known ^ np.repeat(tag, sizes))


def _candidates(docs: DataFrame, window: int, length: int, before: int | None) -> DataFrame:
    """Parts of ``length`` words to compare: hash, row and how often the row has it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in flat.blocks(batch.column("text")):
                _, _, first, words = _words(data, offsets)
                starts, parts, hashes = _parts(words, first, window, length)
                if before:
                    old_starts, old, old_hashes = _parts(words, first, window, before)
                    rows = np.searchsorted(first, old_starts, "right") - 1
                    parts = parts[_held(old_hashes[old], rows, batch.column("repeated")[i:j])]
                parts = np.unique(parts)
                rows, found = np.searchsorted(first, parts, "right") - 1, hashes[parts]
                order = np.lexsort((found, rows))
                rows, found = rows[order], found[order]
                new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))[: len(rows)])
                yield pa.RecordBatch.from_pydict({
                    "hash": pa.array(found[new].view(np.int64)), "row": batch.column("row").take(pa.array(rows[new] + i)),
                    "times": pa.array(np.diff(np.append(new, len(rows))), pa.int64()),
                })

    return docs.mapInArrow(find, "hash long, row long, times long")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    A window is repeated when the same word sequence also starts anywhere else,
    in another document or in its own.  Returns doc_id, n_words, n_removed and
    text (the words kept, joined by one space), one row per input row.  Words are
    runs without white space; null and empty texts have none.  Repeated rows
    repeat each other's windows.  Columns beyond doc_id and text are not read.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    *shorter, last = lengths(window)
    state, before = texts, None
    for length in shorter:  # the few repeated parts are stored, so a later length doesn't search for them again
        parts = _candidates(state, window, length, before)
        repeated = parts.groupBy("hash").agg(F.sum("times").alias("n")).filter("n > 1").checkpoint()
        found = join_counted(parts.select("hash", "row"), repeated, ["hash"], "row")
        found = found.groupBy("row").agg(F.collect_list("hash").alias("repeated")).checkpoint()
        state, before = texts.join(found, "row"), length
    # Whole windows of copied texts are many: both joins with the texts share one shuffle of them, and the adaptive
    # skew join splits windows that very many texts hold.
    parts = _candidates(state, window, last, before)
    repeated = parts.groupBy("hash").agg(F.sum("times").alias("n")).filter("n > 1").select("hash")
    found = parts.select("hash", "row").join(repeated, "hash").groupBy("row").agg(F.collect_list("hash").alias("repeated"))
    state = texts.join(found, "row", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in flat.blocks(batch.column("text")):
                starts, ends, first, words = _words(data, offsets)
                at, _, hashes = _parts(words, first, window, window)
                rows = np.searchsorted(first, at, "right") - 1
                at = at[_held(hashes[at], rows, batch.column("repeated")[i:j])]
                edges = np.zeros(len(words) + 1, np.int64)
                edges[at] += 1
                np.subtract.at(edges, at + window, 1)
                gone = np.cumsum(edges)[:-1] > 0
                raw, kept = data.tobytes(), []
                for n in range(j - i):
                    stay = np.flatnonzero(~gone[first[n] : first[n + 1]]) + first[n]
                    kept.append(b" ".join([raw[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[i:j], "n_words": pa.array(np.diff(first), pa.int64()),
                    "n_removed": pa.array(flat.row_sums(gone, first)), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return state.select("doc_id", "text", "repeated").mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, text string")
