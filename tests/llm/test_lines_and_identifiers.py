"""Repeated lines and personal identifiers against plain loops, on texts and identifiers made up for these tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import identifiers, lines, queries

SPACE = " \t\n\x0b\x0c\r"


def stored(spark, folder, texts, parts=3):
    spark.createDataFrame(texts, "doc_id long, text string").repartition(parts).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


@pytest.mark.parametrize("shard_keys", [1 << 20, 2])
def test_repeated_lines_query_matches_brute_force(spark, tmp_path, monkeypatch, shard_keys):
    monkeypatch.setattr(lines, "SHARD_KEYS", shard_keys)
    draw = np.random.default_rng(9)
    pool = [f"Shared line of text number {i} é" + "\t" * (i % 2) for i in range(150)] + ["too short", "", "x" * 19, "y" * 20, "é" * 20]
    common = "A line that a third of all documents hold"
    texts = [(0, None), (1, ""), (2, "\n\n")]
    for i in range(3, 300):
        rows = [str(draw.choice(pool)) for _ in range(draw.integers(0, 9))] + [f"own line of document {i}"]
        rows += [common.upper() if i % 2 else f"  {common}\r"] * (i % 3 == 0)
        draw.shuffle(rows)
        texts.append((i, "\n".join(rows)))
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: tuple(r)[1:] for r in queries.repeated_line_removal(spark, stored(spark, tmp_path, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        before = (text or "").split("\n")
        stay = [x for x in before if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert got[i] == (len(before), len(before) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(d := re.sub("[^0-9]", "", x)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def test_identifiers_of_known_form_match_brute_force(spark, tmp_path):
    draw = np.random.default_rng(12)
    bits = ["a@b.c", "@", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "+44 (20) 7946-0123", "+1",
            " ", "x", "é", "-", "%", "12", "0", "\n", "a.b@c-d.e.f", "漢"]
    texts = [(0, None), (1, "")] + [(i, "".join(draw.choice(bits, draw.integers(1, 14)))) for i in range(2, 1500)]
    got = {r.doc_id: r for r in queries.personal_identifiers(spark, stored(spark, tmp_path, texts)).collect()}
    for i, text in texts:
        spans = [(k, m.start(), m.end()) for k, (form, ok) in FORMS.items() for m in re.finditer(form, text or "") if ok(m[0])]
        assert [got[i][f"n_{k}"] for k in FORMS] == [sum(s[0] == k for s in spans) for k in FORMS]
        written = [":".join(map(str, s)) for s in spans]
        assert got[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(got[i].spans.split(","))


def test_planted_identifiers_of_unknown_form_are_found(spark):
    draw = np.random.default_rng(3)
    word = [f"w{x}" for x in range(400)]
    opening = ["reach me under", "billing contact is", "her direct line:", "send it straight to", "x" * 150 + " account of"]
    texts, hidden = [], {}
    for i in range(600):
        said = " ".join(draw.choice(word, 30))
        lead = opening[i % 5]
        if i % 6 == 0:
            hidden[i] = [f"k{i}-77-{i}9", f"user{i}(at)mail", f"0{171 + i} 555 {i:04d}"][i // 6 % 3]
        known = f"+49 30 {100000 + i}" if i % 5 == 2 else f"person{i}@mail.example"
        texts.append(f"{said} {lead} {hidden.get(i, known)} {said}")
    got = identifiers.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans if not s.seed} for r in got}
    possible = {i: x for i, x in hidden.items() if not (i % 5 == 2 and "(at)" in x)}  # numbers stand there, not addresses
    assert sum(x in found[i] for i, x in possible.items()) >= 0.9 * len(possible)
    assert sum(len(x) for i, x in found.items() if i not in hidden) == 0
