"""Byte-level BPE token ids of whole texts, and the bytes that ids stand for.

The tiktoken library does the encoding, from a local file of ranks.  Long texts
are cut first, where a match of the split pattern must end in any case, so ids
are those of the uncut text and the library never scans more than a stretch of
bounded length.  Only a very long run of one kind of character stays in one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from quarry.llm import flat

#: The split pattern that the rank files belong to; each of its matches is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match ends wherever white space begins, and where a letter or digit is followed by ASCII of another kind.
_SAFE = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])")
#: Characters after which a long text is cut at the next safe place.
STRETCH = 100_000
#: White space of this length is encoded without the pattern, whose look-ahead would step back through all of it.
_GAP = regex.compile(r"\p{White_Space}{10000,}+")


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The ranks in a file of lines ``base64-token rank``; only the calling process reads it."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def stretches(text: str, longest: int = STRETCH) -> Iterator[tuple[str, bool]]:
    """Consecutive parts of ``text`` that can be encoded apart; True marks white space that is one match."""
    at = 0
    for gap in [*_GAP.finditer(text), None]:
        end = gap.start() if gap else len(text)
        while end - at > longest and (cut := _SAFE.search(text, at + longest, end)):
            yield text[at : cut.start()], False
            at = cut.start()
        if end > at:
            yield text[at:end], False
        if gap:
            # The last blank before a word belongs to the word.
            at = gap.end() - (gap.end() < len(text))
            yield text[gap.start() : at], True


class Codec:
    """Encodes and decodes with one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= 10_000:
            return self._words.encode_ordinary(text)
        ids = []
        for part, one_match in stretches(text):
            ids += (self._whole if one_match else self._words).encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self._words.decode_bytes(ids)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text, one row per input row.

    Null and empty texts have no ids.  Names of special tokens inside a text are
    ordinary text.  Columns beyond doc_id and text are not read.  The ranks, a file
    of fixed size, travel with the job.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            for i, j, data, offsets in flat.blocks(batch.column("text")):
                raw = data.tobytes()
                ids = [codec.encode(raw[a:b].decode("utf-8", "replace")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat_ids = np.concatenate([np.array(x, np.int32) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat_ids))],
                    ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of every row of ids.

    Bytes, since a run of ids may end within a character.  Null ids decode to no
    bytes.  An id without a rank is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = [codec.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")
