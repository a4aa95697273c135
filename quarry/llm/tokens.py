"""Token counts under a byte-pair vocabulary, without producing token ids.

A word starts as single characters in a linked list.  A heap holds the adjacent
pairs that the vocabulary can merge; the pair of lowest rank is merged first,
the leftmost of equals.  The count is the number of initial symbols less the
number of merges.  No piece of such a vocabulary continues past a space, so
texts are cut before each run of spaces and every distinct word of a batch is
merged once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.llm import flat

#: Words whose counts a worker keeps between batches.
CACHED_WORDS = 500_000


def piece_ranks(model_file: str) -> dict[str, float]:
    """Merge rank of every ordinary piece of a sentencepiece BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i).replace("▁", " "): -model.get_score(i) for i in ids}


def count_word(word: str, ranks: dict[str, float]) -> int:
    """Tokens of one word; a character outside the vocabulary is one token per UTF-8 byte."""
    symbols = list(word)
    n = len(symbols)
    count = sum(1 if s in ranks else len(s.encode()) for s in symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
            continue  # one of its sides has been merged since
        symbols[i], symbols[j] = pair, ""
        after[i] = k = after[j]
        count -= 1
        if k < n:
            before[k] = i
            if (new := pair + symbols[k]) in ranks:
                heapq.heappush(heap, (ranks[new], i, new))
        if (h := before[i]) >= 0 and (new := symbols[h] + pair) in ranks:
            heapq.heappush(heap, (ranks[new], h, new))
    return count


def _count(texts: pa.Array, ranks: dict[str, float], seen: dict[bytes, int]) -> np.ndarray:
    """Tokens of each text, its spaces marked as the model marks them, one put in front."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "▁", " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    out = np.zeros(len(texts), np.int64)
    for i, j, data, offsets in flat.blocks(texts):
        if not len(data):
            continue
        start = data == 0x20
        start[1:] &= data[:-1] != 0x20
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))
        _, where, word = np.unique(flat.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        raw, counts = data.tobytes(), np.zeros(len(where), np.int64)
        for k, (a, b) in enumerate(zip(starts[where].tolist(), ends[where].tolist(), strict=True)):
            key = raw[a:b]
            n = seen.get(key)
            if n is None:
                n = count_word(key.decode("utf-8", "replace"), ranks)
                if len(key) < 100:
                    if len(seen) >= CACHED_WORDS:
                        seen.clear()
                    seen[key] = n
            counts[k] = n
        out[i:j] = flat.row_sums(counts[word], np.searchsorted(starts, offsets))
    return out


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text as a sentencepiece BPE model would split it.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens), one row per input row.  Null and empty texts have no tokens.  No
    begin, end or other special token is added, and their names inside a text
    are ordinary text.  The vocabulary travels with the job; its size is fixed
    by the model, and only the calling process reads the file.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(piece_ranks(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            text = batch.column("text")
            tokens = _count(text, ranks.value, seen)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()),
                "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
