"""Similarity join of documents on their sets of word n-grams.

MinHash signatures are cut into bands; documents that agree on a whole band are
candidates.  Texts with equal n-gram sets are joined as one.  Candidates are then
compared on their full sets, in blocks of bounded size, so what is returned is
exact for every pair the bands bring together.

Near copies of one text share most bands.  Such a group is compared once as a
whole, not band by band.  A group that hangs together only through chains is
compared within its bands.  Each group takes the way with fewer comparisons, so
their number never exceeds that of the pairs in common bands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import flat
from quarry.llm.components import components, stored
from quarry.llm.skew import join_counted

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
HASHES = 100
#: One block of a large candidate group holds about so many n-grams and documents.
BLOCK_NGRAMS, BLOCK_DOCS = 1_000_000, 1000


def banding(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band that find pairs of ``similarity`` with probability ``recall``.

    Of the layouts within ``hashes`` the one with the most rows wins, as it
    brings the fewest dissimilar pairs together.
    """
    found = (1, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            found = (bands, rows)
    return found


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text in ascending order, and each text's first.

    A text of fewer words, but not none, has one n-gram: all of them.
    """
    starts, ends, first = flat.spans(flat.ALNUM[data], offsets)
    words = flat.hash_spans(flat.LOWER[data], starts, ends)
    at = np.flatnonzero(flat.window_rows(first, size))
    grams, row = flat.hash_windows(words, size)[at], np.searchsorted(first, at, "right") - 1
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    tiny = [flat.hash_windows(words[first[r] : first[r + 1]], int(count[r]))[0] for r in short]
    grams, row = np.append(grams, np.array(tiny, np.uint64)), np.append(row, short)
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.append(True, (row[1:] != row[:-1]) | (grams[1:] != grams[:-1]))[: len(row)]
    return grams[new], np.searchsorted(row[new], np.arange(len(offsets)))


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """A number that stands for each text's n-gram set (node), its size and its band hashes; texts without words are left out."""
    factors = np.random.default_rng(11).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, offsets in flat.blocks(batch.column("text"), 2 << 20):
                grams, first = _sets(data, offsets, size)
                some = np.flatnonzero(np.diff(first))
                if not len(some):
                    continue
                at = first[some]
                node = flat.mix(np.add.reduceat(flat.mix(grams), at) + np.diff(first)[some].astype(np.uint64))
                keys = np.zeros((len(some), bands), np.uint64)
                for n, factor in enumerate(factors):
                    least = np.minimum.reduceat(grams * factor, at)
                    keys[:, n // rows] = flat.mix(keys[:, n // rows] + least + np.uint64(n + 1))
                flat_keys = pa.array(keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").take(pa.array(some + i)), "doc_id": batch.column("doc_id").take(pa.array(some + i)),
                    "node": pa.array(node.view(np.int64)), "grams": pa.array(np.diff(first)[some], pa.int64()),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * bands, pa.int32()), flat_keys),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"row long, doc_id {kind}, node long, grams long, bands array<long>")


def _matrix(owner: np.ndarray, column: np.ndarray, size: int, low: int, width: int) -> np.ndarray:
    part = slice(*np.searchsorted(column, [low, low + width]))
    out = np.zeros((size, width), np.float32)
    out[owner[part], column[part] - low] = 1
    return out


def _compare(similarity: float):
    def compare(group: pa.Table) -> pa.Table:
        """Compare all sets of a block, or those of its two parts with each other: links and the smallest connected node for each.

        In a band's block a pair counts only if this is the first band that both are in.
        """
        group = group.sort_by("node")
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group.column("set").to_pylist()]
        part, sizes = group.column("part").to_numpy(), np.array([len(x) for x in sets])
        n = len(node)
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        owner, order = np.repeat(np.arange(n), sizes), np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        often = np.bincount(column)[column] > 1
        owner, column = owner[often], np.unique(column[often], return_inverse=True)[1]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(column.max()) + 1 if len(column) else 0, 2048):
            own = _matrix(owner, column, n, low, 2048)
            common += own @ own.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(linked, False)
        if group.column("i")[0] != group.column("j")[0]:
            linked &= part[:, None] != part
        if (band := group.column("band")[0].as_py()) >= 0:
            places = group.column("places").combine_chunks()
            held = np.repeat(node[:, None], 1 + max(places.flatten().field("band").to_pylist()), 1)
            held[np.repeat(np.arange(n), places.value_lengths()), places.flatten().field("band")] = places.flatten().field("group")
            a, b = np.nonzero(linked)
            elsewhere = (held[a] == held[b]).argmax(1) != band
            linked[a[elsewhere], b[elsewhere]] = False
        links, root = linked @ copies, np.arange(n)
        while True:
            least = np.minimum(root, np.where(linked, root, n).min(1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pa.table({"node": node, "root": node[root], "links": links.astype(np.int64)})
    return compare


def _places(members: DataFrame, shared: DataFrame) -> DataFrame:
    """``members`` with ``places``, the groups that each is compared in and its part of each group.

    Members that hang together form one group (band -1) if all pairs among them are
    no more than those in their common bands; otherwise each common band is a group.
    """
    bands = shared.filter("node = b").join(members, "node").groupBy("label").agg(
        F.sum(F.col("n").cast("double") * F.col("n")).alias("in_bands"))
    sizes = members.groupBy("label").agg(F.count("*").alias("n")).join(bands, "label")
    sizes = sizes.select("label", "n", (F.col("n").cast("double") * F.col("n") <= F.col("in_bands")).alias("whole"))
    members = join_counted(members, sizes, ["label"], "node").select("node", "row", "copies", "grams", "label", "whole")
    together = members.filter("whole").select(F.col("label").alias("group"), F.lit(-1).alias("band"), "node", "grams")
    apart = shared.join(members.filter("NOT whole"), "node").select("group", "band", "node", "grams")
    grouped = stored(together.unionByName(apart))
    parts = grouped.groupBy("group", "band").agg(F.count("*").alias("n"), F.greatest(
        F.ceil(F.sum("grams") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_DOCS)).cast("int").alias("in_parts"))
    part = F.pmod(F.xxhash64("node"), "in_parts").cast("int")
    place = F.struct("group", "band", part.alias("part"), F.col("in_parts").alias("parts"))
    places = join_counted(grouped, parts, ["group", "band"], "node").groupBy("node").agg(F.collect_list(place).alias("places"))
    return members.select("node", "row", "copies").join(places, "node")


def _matches(docs: DataFrame, words: int, similarity: float, recall: float, hashes: int) -> DataFrame:
    """row, doc_id, label of the group (a node) and n_links of every text with words."""
    bands, rows = banding(similarity, recall, hashes)
    signed = _signatures(docs, words, bands, rows).checkpoint()
    nodes = signed.groupBy("node").agg(F.count("*").alias("copies"), F.min("row").alias("row"), F.max("grams").alias("grams"))
    keys = signed.select("node", F.posexplode("bands").alias("band", "group")).distinct()
    hubs = keys.groupBy("group").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    shared = stored(join_counted(keys, hubs, ["group"], "node"))
    near = components(shared.select(F.col("node").alias("a"), "b"))
    places = _places(stored(nodes.join(near, "node")), shared)

    def take_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in flat.blocks(batch.column("text")):
                grams, first = _sets(data, offsets, words)
                raw = [grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                rest = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays(
                    [*(rest.column(c) for c in ("node", "copies", "places")), pa.array(raw, pa.binary())],
                    ["node", "copies", "places", "set"])

    kind = places.schema["places"].dataType.simpleString()
    sets = docs.select("row", "text").join(places, "row").dropDuplicates(["node"]).select(
        "node", "copies", "places", "text").mapInArrow(take_sets, f"node long, copies long, places {kind}, set binary")
    blocks = sets.withColumn("place", F.explode("places")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("place.parts") - 1))).select(
        "place.group", "place.band", F.least("place.part", "other").alias("i"), F.greatest("place.part", "other").alias("j"),
        "place.part", "node", "copies", F.when(F.col("place.band") >= 0, F.col("places")).alias("places"), "set")
    compared = stored(blocks.groupBy("group", "band", "i", "j").applyInArrow(
        _compare(similarity), "node long, root long, links long"))
    joined = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        signed.select("row", "doc_id", "node").join(nodes.select("node", "copies"), "node")
        .join(links, "node", "left").join(joined, "node", "left")
        .select("row", "doc_id", F.coalesce("label", "node").alias("label"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def similar_documents(
    docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES,
) -> DataFrame:
    """Join documents whose sets of ``words``-grams have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: doc_id, class_id (the smallest doc_id among
    documents that links connect, null when none of them has an id) and n_links
    (how many other documents are similar to this one, copies included).  Words
    are letters and digits with A-Z folded.  A text of fewer words is one n-gram;
    a text without words, or null, is similar to nothing.  Repeated rows are
    copies of each other.  Columns beyond doc_id and text are not read.
    """
    rows = _with_row(docs)
    matches = stored(_matches(rows, words, similarity, recall, hashes))
    classes = matches.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    own = join_counted(matches, classes.filter("n > 1"), ["label"], "row", "left")
    linked = own.select("doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "n_links")
    silent = rows.join(matches.select("row").distinct(), "row", "left_anti").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.unionByName(silent)


def keep_one_of_each(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Drop all but one document of every group that ``similar_documents`` connects; columns stay as they were.

    The smallest doc_id stays, a null one only when the group has no other.  Of
    repeated rows one stays.  Texts without words all stay.
    """
    matches = stored(_matches(_with_row(docs), words, similarity, RECALL, HASHES))
    best = matches.groupBy("label").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("row"), F.count("*").alias("n")).filter("n > 1")
    grouped = join_counted(matches, best.select("label", "n"), ["label"], "row").select("row").distinct()
    verdicts = grouped.join(best.select("row", F.lit(True).alias("stays")), "row", "left").select(
        "row", F.coalesce("stays", F.lit(False)).alias("stays"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(verdicts, "row", "left")
    nth = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    rows = rows.filter("stays IS NULL OR stays").withColumn("nth", nth)
    return rows.filter("stays IS NULL OR nth = 1").select("doc.*")
