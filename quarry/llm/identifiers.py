"""Personal identifiers in texts: known forms, and others found through their context.

E-mail and IP addresses, payment cards and phone numbers are found by form.
These seeds vote for the lexical patterns they stand in (two words before; one
before and one after).  Patterns that mostly hold identifiers vote in turn for
the unknown number-like strings found in them, and those strengthen further
patterns in the next round.  Number-like strings may be written in groups, like
national phone numbers.  Any other string counts as an e-mail address where a
pattern stands around it that mostly holds those, which finds disguised ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.skew import join_counted

KINDS = ("email", "ip", "card", "phone")
#: Confidence that a pattern or string must reach; known strings a pattern needs.
CONFIDENCE, SUPPORT = 0.8, 3
#: Powers of two: bits that mark the trusted patterns, and the words before what they hold.
PATTERN_BITS, WORD_BITS = 27, 23
#: Voting ends when no string is new and no score has risen by more than this.
SETTLED = 0.01

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NUMBER_LIKE = re.compile(r"(?<!\S)(?=[^\s0-9]*[0-9])\S{6,}")
_GROUPS = re.compile(r"(?<!\w)\(?[A-Z]*[0-9]+(?:(?:\.|[ ()/-]{1,3})[0-9]+)+(?!\w)")
_STRING = re.compile(r"\S+")
_EDGE = ".,;:!?()[]{}<>\"'|*#$%&"


def _luhn(digits: str) -> bool:
    doubled = [int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x * 2 - 9 * (x > 4) for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def known_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every identifier of a known form, by kind and then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def _unknown(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[None, int, int]]:
    """Strings of six or more characters, three of them digits, outside the known identifiers.

    Groups of digits with spaces between them are one string; a long group is also a string of its own.
    """
    if not _DIGIT.search(text):
        return
    taken, free = sorted((a, b) for _, a, b in known), 0
    for a, b in [*taken, (len(text), len(text))]:
        for m in _GROUPS.finditer(text, free, a):
            if " " in m.group() and len(m.group()) >= 6 and len(_DIGIT.findall(m.group())) >= 3:
                yield None, *m.span()
        free = max(free, b)
    for m in _NUMBER_LIKE.finditer(text):
        word = m.group()
        start = m.start() + len(word) - len(word.lstrip(_EDGE))
        end = m.end() - len(word) + len(word.rstrip(_EDGE))
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if end - start >= 6 and len(_DIGIT.findall(word)) >= 3 and not (taken and taken[0][0] < end):
            yield None, start, end


def _tidy(text: str) -> list[str]:
    """The words as patterns have them; those of punctuation only are empty."""
    return [x.strip(_EDGE) for x in _DIGIT.sub("0", text.lower()).split()]


def _patterns(before: list[str], after: list[str]) -> list[str]:
    return ([" ".join(before) + " _"] if len(before) == 2 else []) + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _before(text: str, end: int) -> list[str]:
    """The last two words before ``end``, whole ones however long."""
    size = 100
    while True:
        start = max(0, end - size)
        words = text[start:end].split(None, 1)
        # A word that begins before the stretch is left for a longer one.
        part = text[start:end] if not start else words[1] if len(words) > 1 else ""
        found = [x for x in _tidy(part) if x][-2:]
        if not start or len(found) == 2:
            return found
        size *= 4


def _after(text: str, start: int) -> list[str]:
    """The first word from ``start`` on."""
    for m in _STRING.finditer(text, start):
        if word := _tidy(m.group())[0]:
            return [word]
    return []


def _contexts(text: str, start: int, end: int) -> list[str]:
    return _patterns(_before(text, start), _after(text, end))


class Marks:
    """A set of strings as marked bits: it has every string given, and a few others."""

    def __init__(self, bits: bytes) -> None:
        self.bits, self.mask = bits, 8 * len(bits) - 1

    @classmethod
    def of(cls, strings: DataFrame, width: int) -> Marks:
        """Marks of the first column; 2 ** ``width`` bits reach the driver, whatever the number of strings."""
        place = F.crc32(F.col(strings.columns[0]).cast("binary")).bitwiseAND((1 << width) - 1)
        rows = strings.groupBy(F.shiftright(place, 15).alias("word")).agg(
            F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits"))
        bits = bytearray(1 << (width - 3))
        for row in rows.toLocalIterator():
            bits[row.word << 12 : (row.word + 1) << 12] = row.bits
        return cls(bytes(bits))

    def __contains__(self, string: str) -> bool:
        at = crc32(string.encode()) & self.mask
        return self.bits[at >> 3] >> (at & 7) & 1 == 1


def _held(text: str, patterns: Marks, last: Marks) -> Iterator[tuple[str, int, int]]:
    """Pattern, start and end of every string in one of the patterns that is neither known nor number-like.

    ``last`` has the words that stand right before the string in any of the patterns.
    """
    words = _tidy(text)
    at = [i for i, x in enumerate(words) if x]
    found = [(p, at[n]) for n in range(1, len(at)) if words[at[n - 1]] in last
             for p in _patterns([words[i] for i in at[max(0, n - 2) : n]], [words[i] for i in at[n + 1 : n + 2]]) if p in patterns]
    if not found:
        return
    known, places = known_identifiers(text), [m.span() for m in _STRING.finditer(text)]
    taken = bytearray(len(text))
    for _, a, b in [*known, *_unknown(text, known)]:
        taken[a:b] = b"x" * (b - a)
    for pattern, i in found:
        start, end = places[i]
        if not any(taken[start:end]):
            word = text[start:end]
            yield pattern, start + len(word) - len(word.lstrip(_EDGE)), end - len(word) + len(word.rstrip(_EDGE))


_MENTION = "struct<kind: string, start: long, end: long, value: string, contexts: array<string>>"
_MENTIONS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("value", pa.string()), ("contexts", pa.list_(pa.string()))]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mentions = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            known = known_identifiers(text)
            mentions.append([
                {"kind": k, "start": a, "end": b, "value": text[a:b].lower(), "contexts": _contexts(text, a, b)}
                for k, a, b in [*known, *_unknown(text, known)]])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "row": batch.column("row"), "mentions": pa.array(mentions, _MENTIONS)})


def _discover(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score the graph of patterns and strings: value, kind of every unknown string found, and the patterns trusted."""
    edges = mentions.select(
        F.xxhash64("m.value").alias("value"), F.col("m.kind").alias("kind"), F.explode("m.contexts").alias("pattern"),
    ).withColumn("pattern", F.xxhash64("pattern")).groupBy("value", "pattern").agg(F.max("kind").alias("kind")).checkpoint()
    seeds = edges.filter("kind IS NOT NULL").select("pattern", "value", "kind", F.lit(1.0).alias("score"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    unknown, votes, rise = edges.filter("kind IS NULL").select("value", "pattern"), seeds, 1.0
    found = unknown.limit(0).select("value", F.lit("").alias("kind"), F.lit(0.0).alias("score"))
    while rise > SETTLED:
        patterns = votes.groupBy("pattern", "kind").agg(F.sum("score").alias("score"), F.count("*").alias("support"))
        patterns = patterns.filter(F.col("support") >= SUPPORT).join(sizes, "pattern").withColumn("score", F.col("score") / F.col("n"))
        patterns = patterns.filter(F.col("score") >= CONFIDENCE).select("pattern", "kind", "score", "n")
        reached = join_counted(unknown, patterns, ["pattern"], "value").select("value", "kind", "score", F.lit(0.0).alias("before"))
        # What was found stays found, so the scores only rise and voting ends.
        reached = reached.unionByName(found.select("value", "kind", "score", F.col("score").alias("before")))
        found = reached.groupBy("value").agg(
            F.max(F.struct("score", "kind")).alias("best"), F.count("*").alias("n"), F.max("before").alias("before"))
        found = found.select("value", "best.kind", "best.score", "n", "before").checkpoint()
        rise = found.agg(F.max(F.col("score") - F.col("before"))).first()[0] or 0.0
        votes = seeds.unionByName(join_counted(unknown, found, ["value"], "pattern").select("pattern", "value", "kind", "score"))
    return found.select("value", F.col("kind").alias("guess"), "n"), patterns


def _disguised(rows: DataFrame, mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Strings of any form in patterns of e-mail addresses: row, guess, start, end.

    All different strings that a pattern holds count towards its confidence here,
    so one that holds many ordinary words finds nothing; the few words among very
    many addresses are found with them.  Tasks get marks of bounded size for the
    patterns; a join with the patterns themselves settles what the marks let through.
    """
    texts = mentions.select("row", F.explode("m.contexts").alias("text")).withColumn("pattern", F.xxhash64("text"))
    trusted = join_counted(texts, patterns.filter("kind = 'email'"), ["pattern"], "row").groupBy("text").agg(
        F.first("score").alias("score"), F.first("n").alias("n")).checkpoint()
    words = F.split("text", " ")
    last = trusted.select(F.when(words[1] == "_", words[0]).otherwise(words[1]))
    sent = rows.sparkSession.sparkContext.broadcast((Marks.of(trusted, PATTERN_BITS), Marks.of(last, WORD_BITS)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, pattern, a, b, text[a:b].lower())
                     for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True)
                     for pattern, a, b in _held(text or "", *sent.value)]
            yield pa.RecordBatch.from_pylist([dict(zip(_HELD.names, x, strict=True)) for x in found], _HELD)

    strings = rows.select("row", "text").mapInArrow(find, "row long, text string, start long, end long, value string").checkpoint()
    others = strings.groupBy("text").agg(F.countDistinct("value").alias("others"))
    sure = trusted.join(others, "text").filter(F.col("score") * F.col("n") >= CONFIDENCE * (F.col("n") + F.col("others")))
    sure = sure.select("text", (F.col("n") + F.col("others")).alias("n"))
    return join_counted(strings, sure, ["text"], "row").select("row", F.lit("email").alias("guess"), "start", "end").distinct()


_HELD = pa.schema([("row", pa.int64()), ("text", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Find personal identifiers in every text.

    Returns doc_id and spans, an array of kind, start, end (in characters, end
    exclusive) and seed (True when found by form, False when by context), by kind
    in the order of KINDS and then by start; one row per input row.  Null texts
    have none.  Repeated rows get equal spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = rows.mapInArrow(_find, f"doc_id {kind}, row long, mentions array<{_MENTION}>").checkpoint()
    mentions = found.select("row", F.explode("mentions").alias("m"))
    guesses, patterns = _discover(mentions)
    unknown = mentions.filter("m.kind IS NULL").select("row", F.xxhash64("m.value").alias("value"), "m.start", "m.end").distinct()
    added = join_counted(unknown, guesses, ["value"], "row").select("row", "guess", "start", "end")
    added = added.unionByName(_disguised(rows, mentions, patterns))
    # Of a string in groups and a part of it, the whole string stays.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    added = added.withColumn("upto", F.max("end").over(earlier)).filter("upto IS NULL OR upto <= start").groupBy("row").agg(
        F.collect_list(_span(F.col("guess"), F.col("start"), F.col("end"), seed=False)).alias("added"))
    seeds = F.transform(F.filter("mentions", lambda m: m.kind.isNotNull()), lambda m: _span(m.kind, m.start, m.end, seed=True))
    return found.join(added, "row", "left").select(
        "doc_id", F.array_sort(F.concat(seeds, F.coalesce("added", F.array().cast(_SPANS)))).alias("spans"))


_SPANS = "array<struct<place: int, start: bigint, end: bigint, kind: string, seed: boolean>>"


def _span(kind: Column, start: Column, end: Column, seed: bool) -> Column:
    """A span that sorts by the place of its kind and then by start."""
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind).cast("int")
    return F.struct(place.alias("place"), start.alias("start"), end.alias("end"), kind.alias("kind"), F.lit(seed).alias("seed"))


def spans_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))))
