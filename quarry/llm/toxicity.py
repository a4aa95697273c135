"""Toxic passages as maximum-scoring segments of token log-odds.

Labelled documents give each word and word beginning its log-odds of standing in
a toxic text, smoothed by a Dirichlet prior that follows its frequency in the
whole corpus.  A linear scan then finds every maximal segment of a text whose
summed score no extension improves.  Segments of clean texts calibrate how
likely such a score is by chance, which turns a document's segments into one
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import flat

#: Labelled documents that train the model, chosen by a hash of doc_id.
MAX_LABELLED = 40_000
#: Bytes of a word's beginning that count as features beside the word itself.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
#: Pseudo-words of the prior, and the cost of a neutral word.
PRIOR, DRIFT = 500.0, 1.0
#: Standard errors by which a feature must lean to toxic texts to be used, and those taken off its weight.
LEAD, CAUTION = 3.0, 2.0
THRESHOLD = 0.7


@dataclass
class Toxicity:
    """Feature weights (hashes ascending), tail parameters of chance segments and the final logistic curve."""

    features: np.ndarray
    weights: np.ndarray
    decay: float = 1.0
    rate: float = 1e-6
    intercept: float = 0.0
    slope: float = 1.0

    def evidence(self, segments: list[float], words: int) -> float:
        """Sum of how far each segment lies beyond what a text of this length has by chance."""
        chance = np.log(max(self.rate * words, 1e-12))
        return float(sum(max(0.0, self.decay * x - chance) for x in segments))

    def score(self, segments: list[float], words: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(self.evidence(segments, words)), -30, 30))))


def _vocabulary(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word starts, ends, each text's first word, every word's number, and the features of each distinct word."""
    starts, ends, first = flat.spans(flat.ALNUM[data], offsets)
    folded = flat.LOWER[data]
    _, where, number = np.unique(flat.hash_spans(folded, starts, ends), return_index=True, return_inverse=True)
    order = np.argsort(where)
    a, b = starts[where[order]], ends[where[order]]
    features = np.zeros((len(where), len(BEGINNINGS) + 1), np.uint64)
    features[order, 0] = flat.hash_spans(folded, a, b)
    for n, size in enumerate(BEGINNINGS, 1):
        long = b - a > size
        features[order[long], n] = flat.mix(flat.hash_spans(folded, a[long], a[long] + size) + np.uint64(n))
    return starts, ends, first, number, features


def _find(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Index of each feature among ``known``, or its length."""
    if not len(known):
        return np.zeros(features.shape, np.int64)
    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return np.where(known[at] == features, at, len(known))


def segments(scores: np.ndarray, positive: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, end word) in one pass over the positive words.

    Each segment holds the sums before and behind it, its words, and a link to the
    last earlier one with a lower sum before it.  All between the two begin higher,
    so a search that is past the one can go on at the other, and takes linear time in all.
    """
    total = np.append(0.0, np.cumsum(scores)).tolist()
    found: list[tuple[float, float, int, int, int]] = []
    for at in positive.tolist():
        low, high, begin = total[at], total[at + 1], at
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= high:
                found.append((low, high, begin, at + 1, k))
                break
            low, _, begin, _, link = found[k]
            del found[k:]
            k = link
    return [(high - low, a, b) for low, high, a, b, _ in found]


def _scan(batch: pa.RecordBatch, model: Toxicity) -> Iterator[tuple[int, list[tuple[float, int, int]]]]:
    """Words and passages (score, start and end in characters) of each text."""
    weights = np.append(model.weights, 0.0)
    for i, j, data, offsets in flat.blocks(batch.column("text")):
        starts, ends, first, number, features = _vocabulary(data, offsets)
        scores = weights[_find(model.features, features)].max(1)[number] - DRIFT if len(number) else np.zeros(0)
        positive = np.flatnonzero(scores > 0)
        cuts = np.searchsorted(positive, first)
        for n in range(j - i):
            low, high = first[n], first[n + 1]
            own = positive[cuts[n] : cuts[n + 1]] - low
            found = segments(scores[low:high], own) if len(own) else []
            if found:
                lead = np.append(0, np.cumsum((data[offsets[n] : offsets[n + 1]] & 0xC0) != 0x80))
                found = [(s, int(lead[starts[low + a] - offsets[n]]), int(lead[ends[low + b - 1] - offsets[n]])) for s, a, b in found]
            yield int(high - low), found


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
        for i, j, data, offsets in flat.blocks(batch.column("text")):
            _, _, first, number, features = _vocabulary(data, offsets)
            row = np.repeat(np.arange(i, j), np.diff(first))
            row, number = np.divmod(np.unique(row * max(1, len(features)) + number), max(1, len(features)))  # once per text
            bad = toxic[row]
            counts = [np.bincount(number[x], minlength=len(features)) for x in (bad, ~bad)]
            every, at = np.unique(features, return_inverse=True)
            at = at.ravel()
            toxic_n, clean_n = (np.bincount(at, np.repeat(x, features.shape[1]), len(every)).astype(np.int64) for x in counts)
            every, toxic_n, clean_n = (x[every != 0] for x in (every, toxic_n, clean_n))
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(np.append(every, np.uint64(0)).view(np.int64)),
                "toxic": pa.array(np.append(toxic_n, bad.sum())), "clean": pa.array(np.append(clean_n, (~bad).sum())),
            })


def _frequencies(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each known feature occurs in all documents, and the number of all words behind them."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value) + 1, np.int64)
        for batch in batches:
            for _, _, data, offsets in flat.blocks(batch.column("text")):
                _, _, _, number, features = _vocabulary(data, offsets)
                times = np.repeat(np.bincount(number, minlength=len(features)), features.shape[1])
                found = np.bincount(_find(sent.value, features).ravel(), times, len(total)).astype(np.int64)
                total[:-1] += found[:-1]
                total[-1] += len(number)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(some), "n": pa.array(total[some])})

    out = np.zeros(len(known) + 1)
    for row in docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        out[row.feature] = row.n
    return out


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method with a slight pull to zero."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Toxicity:
    """Fit the model to ``labels`` (doc_id, toxic) over ``docs``.

    At most ``max_labelled`` labelled documents are used; word frequencies come
    from all documents.  The model's size follows the vocabulary of that bounded
    number of toxic texts.  Rows without an id or a label are left out; a document
    labelled both ways counts as toxic.  Without any toxic example every text
    gets a low score.
    """
    picked = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    counts = known.mapInArrow(_count_labelled, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
    whole = counts.filter("feature = 0").select(F.col("toxic").alias("all_toxic"), F.col("clean").alias("all_clean"))
    lead = counts.filter("feature != 0 AND toxic >= 3").crossJoin(F.broadcast(whole)).withColumn(
        "lead", (F.log(t / (F.col("all_toxic") + 1)) - F.log(c / (F.col("all_clean") + 1))) / F.sqrt(1 / t + 1 / c))
    rows = lead.filter(F.col("lead") > LEAD).collect()
    if not rows:
        return Toxicity(np.zeros(0, np.uint64), np.zeros(0), intercept=-3.0)
    names = np.array([r.feature for r in rows], np.int64).view(np.uint64)
    order = np.argsort(names)
    names, toxic, clean = names[order], *(np.array([r[k] for r in rows], float)[order] for k in ("toxic", "clean"))
    frequency = _frequencies(docs, names)
    prior = np.maximum(0.5, PRIOR * frequency[:-1] / max(frequency[-1], 1))
    bad, good = toxic + prior, clean + prior
    odds = np.log(bad / (rows[0].all_toxic + PRIOR - bad)) - np.log(good / (rows[0].all_clean + PRIOR - good))
    weights = odds - CAUTION * np.sqrt(1 / bad + 1 / good)
    model = Toxicity(names[weights > DRIFT], weights[weights > DRIFT])
    _calibrate(known, model)
    return model


def _calibrate(known: DataFrame, model: Toxicity) -> None:
    """Fit the tail of chance segments on clean texts, then the curve from evidence to probability."""
    sent = known.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scan(batch, sent.value))
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic"), "words": pa.array([n for n, _ in found], pa.int64()),
                "segments": pa.array([[s for s, _, _ in x] for _, x in found], pa.list_(pa.float64())),
            })

    rows = known.mapInArrow(scan, "toxic int, words long, segments array<double>").collect()
    chance = np.array([s for r in rows if not r.toxic for s in r.segments])
    words = max(1, sum(r.words for r in rows if not r.toxic))
    if len(chance) >= 10:
        model.decay = float(1 / max(chance.mean(), 0.05))
    model.rate = max(len(chance), 0.5) / words
    x = np.log1p([model.evidence(r.segments, r.words) for r in rows])
    model.intercept, model.slope = _logistic(x, np.array([r.toxic > 0 for r in rows], float))


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """Probability that each document is toxic, and its passages.

    Returns doc_id, score and passages (start and end in characters, end
    exclusive, and score), one row per input row.  Null and empty texts get the
    score of a text without toxic words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    passages = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scan(batch, sent.value))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "score": pa.array([sent.value.score([s for s, _, _ in x], n) for n, x in found], pa.float64()),
                "passages": pa.array([[{"start": a, "end": b, "score": s} for s, a, b in x] for _, x in found], passages),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, score double, passages array<struct<start: long, end: long, score: double>>")


def remove_toxic(docs: DataFrame, model: Toxicity, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, all columns as they were."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [sent.value.score([s for s, _, _ in x], n) < threshold for n, x in _scan(batch, sent.value)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
