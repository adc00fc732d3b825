"""Personal data: known forms against the plain patterns, and numbers found by
the words around them.  All addresses and numbers are made up for the tests."""

import hashlib
import os
import random
import re

from tillstream.llm import queries
from tillstream.llm.personal_data import KINDS, find_personal_data, known_forms, luhn

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they stand, with their checks."""
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            checksum = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            right = {
                "email": lambda: True,
                "ip": lambda: all(int(part) <= 255 for part in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and checksum % 10 == 0,
                "phone": lambda: 10 <= len(digits) <= 15,
            }
            if right[kind]():
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_known_forms_equal_the_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "B", ".", "@", "@b.c", "1", "25", "0", " ", "-", "+", "+1 ", "(555)", "1.2.3.4", "4111 1111 1111 1111", "é", "_", "\n"], k=rng.randint(1, 14)))
        assert [(s, k, e) for s, k, e in plain(text)] == [(len(text.encode()[:s].decode()), k, len(text.encode()[:e].decode())) for s, k, e in known_forms(text.encode())], text
    assert luhn(b"4111111111111111") and not luhn(b"4111111111111112")


def test_long_runs_take_time_in_proportion():
    for part in ("a", "1", "1.", "a@", "@a", "+1", "+1 ", "1 ", "a.", "1@"):
        known_forms((part * 300_000).encode())


def test_patterns_find_numbers_without_a_known_form(spark):
    texts = [f"Für Fragen call me at +1 (555) 010-{i:04d} before noon" for i in range(1000, 1030)]
    texts += [f"invoice number {i * 7919} was paid" for i in range(1000, 1030)]
    texts += ["é call me at 555-010-7788 or call me at 5550107789.", "invoice number 5550107790 was paid", "the code 5550107791 is free", None, "", texts[0]]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)] + [(None, texts[0], 0, 0)], "doc_id int, text string, row int, value int")
    rows = find_personal_data(docs).collect()
    found = {r["doc_id"]: [(KINDS[s["kind"]], (texts[r["doc_id"]] or "")[s["start"] : s["end"]], s["known"]) for s in r["spans"]] for r in rows if r["doc_id"] is not None}
    assert len(rows) == len(texts) + 1
    assert found[0] == found[65] == [("phone", "+1 (555) 010-1000", True)]
    assert found[60] == [("phone", "555-010-7788", False), ("phone", "5550107789", False)]
    assert not any(found[i] for i in [*range(30, 60), 61, 62, 63, 64])
    assert find_personal_data(docs.limit(0)).count() == 0


def test_query_gives_counts_and_digests(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.find_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain(texts[row["doc_id"]])
        joined = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in want)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in want) for i in range(4)]
        assert set(filter(None, joined.split(","))) <= set(row["spans"].split(","))
