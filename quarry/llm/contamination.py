"""Finding benchmark passages in a training corpus with suffix arrays.

Tasks cut the documents into shards of a few megabytes and build a suffix array
over each shard's words.  Every suffix of every benchmark item is looked up by
binary search, word by word, to the end of its longest match.  Suffixes that begin
alike are searched as one until they part, so a prompt that many items share
costs no more than one that a single item has.  Only runs of words that the
benchmark knows, long enough to hold a match, enter the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat

WINDOW = 13
#: A document is contaminated when benchmark passages cover at least one in so many of its words.
ONE_IN = 20
#: Text of the benchmark that a task holds at a time; a larger benchmark is searched in parts of about this size.
MAX_BENCHMARK_BYTES = 64 << 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = flat.spans(flat.ALNUM[data], offsets)
    return flat.hash_spans(flat.LOWER[data], starts, ends), first


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in the order of their first ``depth`` words or more, by doubling the sorted length."""
    rank, done = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while done < depth and len(words) and rank.max() + 1 < len(words):
        after = np.zeros(len(words), np.int64)
        after[:-done] = rank[done:] + 1
        key = rank * (len(words) + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(False, np.diff(key[order]) != 0))
        done *= 2
    return order


class Passages:
    """The benchmark's words as numbers, a zero behind each item, and its suffixes that can match in the order of their words."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int) -> None:
        words, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in flat.blocks(pa.array(texts, pa.string())):
            own, at = _words(data, offsets)
            first.append(at[1:] + sum(map(len, words)))
            words.append(own)
        first = np.concatenate(first)
        self.ids = ids
        self.known, numbers = np.unique(np.concatenate(words), return_inverse=True)
        self.numbers = np.insert(numbers.astype(np.int64) + 1, first[1:], 0)
        sizes = np.diff(first)
        item = np.repeat(np.arange(len(sizes)), sizes)
        left = first[1:][item] - np.arange(len(item))
        need = np.minimum(window, sizes)[item]
        at = np.arange(len(item)) + item
        place = np.zeros(len(self.numbers), np.int64)
        place[suffix_array(self.numbers, int(sizes.max(initial=0)))] = np.arange(len(place))
        keep = np.flatnonzero(left >= need)
        keep = keep[np.argsort(place[at[keep]])]
        self.at, self.item, self.left, self.need = at[keep], item[keep], left[keep], need[keep]


def _bound(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in every range at once, by the word at ``depth``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        word = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]
        right = open_ & ((word <= target) if after else (word < target))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _within(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges from ``low`` to ``high``, and the range that each is from."""
    width = high - low
    owner = np.repeat(np.arange(len(low)), width)
    return np.arange(len(owner)) + (low - np.cumsum(width) + width)[owner], owner


@dataclass
class Matches:
    """Where passages stand: word positions, their sizes and groups; the items of each group; the longest match at each position.

    Every group of passages with the same words is listed once for a position, however many items hold it.
    """

    at: np.ndarray
    size: np.ndarray
    group: np.ndarray
    items: list[np.ndarray]
    longest: np.ndarray
    longest_item: np.ndarray


def search(words: np.ndarray, first: np.ndarray, test: Passages) -> Matches:
    """Look up all benchmark suffixes in the texts that ``first`` marks within ``words``."""
    longest, longest_item = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    at, size, group_of, items = [], [], [], []
    if len(test.at) and len(words):
        slot = np.minimum(np.searchsorted(test.known, words), len(test.known) - 1)
        numbers = np.where(test.known[slot] == words, slot + 1, 0)
        starts, ends, _ = flat.spans(numbers > 0, first)
        long = ends - starts >= test.need.min()
        starts, sizes = starts[long], (ends - starts)[long] + 1  # with a separator behind each run
        place, _ = _within(starts, starts + sizes)
        shard = numbers[np.minimum(place, len(numbers) - 1)]
        shard[np.cumsum(sizes) - 1] = 0
        order = suffix_array(shard, int(test.left.max()))
        live = np.arange(len(test.at)) if len(order) else np.zeros(0, np.int64)
        group, low, high, depth = np.zeros(len(live), np.int64), np.array([0]), np.array([len(order)]), 0
        while len(live):
            word = test.numbers[test.at[live] + depth]
            new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))
            head = np.flatnonzero(new)
            old = group[head]
            a = _bound(shard, order, low[old], high[old], depth, word[head], after=False)
            b = _bound(shard, order, a, high[old], depth, word[head], after=True)
            depth += 1
            held = a < b
            group = np.cumsum(new) - 1
            live, group = live[held[group]], (np.cumsum(held) - 1)[group[held[group]]]
            low, high = a[held], b[held]
            done = np.flatnonzero(test.need[live] == depth)
            which, begin = np.unique(group[done], return_index=True)
            found, owner = _within(low[which], high[which])
            at.append(place[order[found]])
            size.append(np.full(len(found), depth))
            group_of.append(owner + len(items))
            items += np.split(test.item[live[done]], begin[1:]) if len(which) else []
            ripe = np.flatnonzero(test.need[live] <= depth)
            which, begin = np.unique(group[ripe], return_index=True)
            found, owner = _within(low[which], high[which])
            longest[place[order[found]]] = depth
            longest_item[place[order[found]]] = test.item[live[ripe[begin[owner]]]]
            stay = test.left[live] > depth
            live, group = live[stay], group[stay]
    at, size, group_of = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (at, size, group_of))
    return Matches(at, size, group_of, items, longest, longest_item)


def _items_of_rows(row: np.ndarray, found: Matches) -> Iterator[tuple[int, np.ndarray]]:
    """Texts and the items found in them; groups with the same items are taken once for a text."""
    same: dict[bytes, int] = {}
    alike = np.array([same.setdefault(np.unique(x).tobytes(), len(same)) for x in found.items], np.int64)
    sets = [np.frombuffer(x, np.int64) for x in same]
    for pair in np.unique(row * max(1, len(sets)) + alike[found.group]).tolist() if len(row) else []:
        yield pair // len(sets), sets[pair % len(sets)]


def _measure(batch: pa.RecordBatch, parts: list[Broadcast]) -> list[dict]:
    """What all parts of the benchmark find in each text; one part at a time is held in memory."""
    found = [{"n_words": 0, "n_hit": 0, "items": set(), "longest": 0, "longest_item": None, "longest_at": None} for _ in range(len(batch))]
    covered: dict[int, np.ndarray] = {}
    for part in parts:
        tests = part.value
        for i, j, data, offsets in flat.blocks(batch.column("text")):
            words, first = _words(data, offsets)
            match = search(words, first, tests)
            edges = np.bincount(match.at, minlength=len(words) + 1) - np.bincount(match.at + match.size, minlength=len(words) + 1)
            covered[i] = (np.cumsum(edges)[:-1] > 0) | covered.get(i, False)
            for row, items in _items_of_rows(np.searchsorted(first, match.at, "right") - 1, match):
                found[i + row]["items"].update(tests.ids[x] for x in items.tolist())
            at = np.flatnonzero(match.longest)
            row = np.searchsorted(first, at, "right") - 1
            best = np.lexsort((at, -match.longest[at], row))
            for k in best[np.unique(row[best], return_index=True)[1]]:
                one, size, start = found[i + row[k]], int(match.longest[at[k]]), int(at[k] - first[row[k]])
                if size > one["longest"] or size == one["longest"] and start < one["longest_at"]:
                    one |= {"longest": size, "longest_item": tests.ids[match.longest_item[at[k]]], "longest_at": start}
            for n, (size, hits) in enumerate(zip(np.diff(first).tolist(), flat.row_sums(covered[i], first).tolist(), strict=True), i):
                found[n] |= {"n_words": size, "n_hit": hits}
        if len(parts) > 1:
            del tests
            vars(part).pop("_value", None)  # the worker's copy, which is read from disk again when needed
    return [x | {"items": sorted(x["items"])} for x in found]


def _passages(docs: DataFrame, benchmark: DataFrame, window: int) -> list[Broadcast]:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, sent = -(-size // MAX_BENCHMARK_BYTES) or 1, []
    for n in range(parts):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == n) if parts > 1 else benchmark
        rows = part.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text").collect()
        sent.append(docs.sparkSession.sparkContext.broadcast(Passages([x[0] for x in rows], [x[1] for x in rows], window)))
    return sent


def _contaminated(row: dict, one_in: int) -> bool:
    return row["n_hit"] > 0 and one_in * row["n_hit"] >= row["n_words"]


_FOUND = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("longest", pa.int64()), ("longest_item", pa.string()), ("longest_at", pa.int64())])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Measure how much of each document consists of benchmark passages.

    Any ``window`` consecutive words of an item, or a whole shorter item, is a
    passage.  Returns doc_id, n_words, n_hit (words that passages cover), items
    (ids of the items found, sorted as strings), and the longest verbatim match:
    its words (longest), item and word position.  One row per input row.  Words
    are letters and digits with A-Z folded; null texts have none.  An item
    without words matches nothing, and a null item_id is written ``null``.
    """
    tests = _passages(docs, benchmark, window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist(_measure(batch, tests), _FOUND)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], ["doc_id", *_FOUND.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, n_hit long, items array<string>, longest long, longest_item string, longest_at long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = ONE_IN) -> DataFrame:
    """The documents whose words benchmark passages cover to less than one in ``one_in``, all columns as they were."""
    tests = _passages(docs, benchmark, window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not _contaminated(x, one_in) for x in _measure(batch, tests)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
