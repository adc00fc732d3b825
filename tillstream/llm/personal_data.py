"""Personal data in texts: addresses and numbers of a known form, and others
that stand in the same places."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.decontamination import PLAIN
from tillstream.llm.text import mix, slices, word_bounds, word_hashes
from tillstream.session import materialize

KINDS = ("email", "ip", "card", "phone")
UNSEEN = -1
LOCAL_PART = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+")
IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(rb"[0-9]++(?:[ ()./-]{1,2}+[0-9]++)*+")
DIGIT_OR_AT = re.compile(rb"[0-9@]")
NOT_DIGIT = bytes(b for b in range(256) if not 48 <= b <= 57)
MENTION = "array<struct<start:long,kind:int,end:long,value:long,patterns:array<long>>>"


def luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [2 * (d - 48) for d in digits[-2::-2]]
    return (sum(d - 48 for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _addresses(text: bytes) -> Iterator[tuple[int, int, bool]]:
    """Addresses, and whether the host has a dot."""
    floor = 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < host.start():
            dotted = b"." in host[0]
            floor = host.end() if dotted else floor
            yield start, host.end(), dotted


def known_forms(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of what has a known form, each kind on its
    own.  Time grows with the text's length, whatever it holds."""
    found = [(start, 0, end) for start, end, dotted in _addresses(text) if dotted]
    for m in IP.finditer(text):
        if all(len(part.lstrip(b"0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(b".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].translate(None, NOT_DIGIT)
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(m[0].translate(None, NOT_DIGIT)) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def other_forms(text: bytes, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Numbers of 7 to 19 digits and addresses without a dot that touch nothing
    in ``known``."""
    found, at = [], 0
    local = [(start, end) for start, end, dotted in _addresses(text) if not dotted]
    for start, _, end in [*known, (len(text), 0, len(text))]:
        for m in NUMBER.finditer(text, at, max(at, start)):
            around = text[max(m.start() - 1, 0) : m.start()] + text[m.end() : m.end() + 1]
            if 7 <= len(m[0].translate(None, NOT_DIGIT)) <= 19 and not any(b == 64 or b >= 128 or chr(b).isalnum() for b in around):
                found.append((m.start(), UNSEEN, m.end()))
        while local and local[0][0] < start:
            a, b = local.pop(0)
            if a >= at and b <= start:
                found.append((a, UNSEEN, b))
        at = max(at, end)
    return sorted(found)


def mentions(data: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
    """For each text its (start, kind, end, value, patterns), places in code
    points.  The value is a hash of what is named, however it is written.  The
    patterns are hashes of the word before, the two words before and the word
    after, each with whether an address or a number stands there."""
    raw, doc, spans = data.tobytes(), [], []
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if DIGIT_OR_AT.search(raw, a, b):
            text = raw[a:b]
            known = known_forms(text)
            every = known + other_forms(text, known)
            spans += [(a + start, kind, a + end) for start, kind, end in every]
            doc += [i] * len(every)
    out: list[list[tuple]] = [[] for _ in offsets[1:]]
    if not doc:
        return out
    owner, (begin, kind, end) = np.array(doc), np.array(spans).T
    plain = PLAIN[data]
    starts, ends, first = word_bounds(plain, offsets)
    starts, ends = np.append(starts, len(data)), np.append(ends, len(data))
    before, after = np.searchsorted(ends[:-1], begin, "right"), np.searchsorted(starts[:-1], end)
    places = np.array([before - 1, before - 2, after])
    there = (places >= first[owner]) & (places < first[owner + 1])
    places = np.where(there, places, len(starts) - 1)
    words = word_hashes(plain, starts[places.ravel()], ends[places.ravel()], 31).reshape(3, -1)
    address = [b"@" in raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
    role = np.array(address, np.uint64) + np.uint64(1)
    patterns = np.array([mix(words[0] + role), mix(mix(words[0] + role) + words[1]), mix(words[2] - role)]).view(np.int64)
    there[1] &= there[0]
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    base = points[offsets[owner]]
    for i, (where, a, b, is_address) in enumerate(zip(doc, begin.tolist(), end.tolist(), address)):
        value = raw[a:b].lower() if is_address else raw[a:b].translate(None, NOT_DIGIT)
        value = xxhash.xxh64_intdigest(value) - 2**63
        out[where].append((int(points[a] - base[i]), int(kind[i]), int(points[b] - base[i]), value, patterns[there[:, i], i].tolist()))
    return out


def score_values(edges: DataFrame, rounds: int, sure: float) -> DataFrame:
    """(value, kind, score) of unseen values found through their patterns.

    ``edges`` (pattern, value, kind) is a graph with one row for each value that
    stands in a pattern.  A pattern's confidence in a kind is the summed score of
    its values of that kind over their number plus one; values of a known form
    score 1.  An unseen value takes the kind and confidence of its best pattern,
    if that is ``sure`` at least, and supports its other patterns in the next
    round.
    """
    scores = edges.sparkSession.createDataFrame([], "value long, found int, score double")
    for _ in range(rounds):
        held = edges.join(scores, "value", "left").select("pattern", F.when(F.col("kind") == UNSEEN, F.col("found")).otherwise(F.col("kind")).alias("kind"), F.when(F.col("kind") == UNSEEN, F.col("score")).otherwise(1.0).alias("score"))
        support = [F.struct((F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)) / (F.count("*") + 1)).alias("score"), F.lit(k).alias("found")) for k in range(len(KINDS))]
        patterns = held.groupBy("pattern").agg(F.greatest(*support).alias("best")).where(F.col("best.score") >= sure)
        best = edges.where(F.col("kind") == UNSEEN).join(patterns, "pattern").groupBy("value").agg(F.max("best").alias("best"))
        scores = materialize(best.select("value", "best.found", "best.score"))
    return scores


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = 3, sure: float = 0.75) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: array of ``start``, ``kind``
    (a place in ``KINDS``), ``end`` and ``known``, by start and kind, in code
    points with the end exclusive.

    E-mail and IP addresses, card numbers with a right check digit and phone
    numbers with a country code are known by their form alone.  The words around
    them become patterns, and patterns that nearly always hold one kind find
    further numbers and addresses, such as a phone number without a country code
    after the words that other phone numbers follow (``known`` is false).  What
    has no such place stays out.

    Null and empty texts give an empty array, repeated rows a row each, and null
    ids are kept; other columns are not read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "kind", "end", "value", "patterns")
        fields = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64()), ("patterns", pa.list_(pa.int64()))])
        for rows, data, offsets in slices(batches):
            found = [[dict(zip(names, m)) for m in of_text] for of_text in mentions(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.list_(fields))], ["doc_id", "mentions"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = materialize(texts.mapInArrow(of_batches, f"doc_id {kind}, mentions {MENTION}").withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    edges = materialize(each.select("value", "kind", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    unseen = each.where(F.col("kind") == UNSEEN).drop("kind").join(score_values(edges, rounds, sure), "value")
    added = unseen.groupBy("row").agg(F.collect_list(F.struct("start", F.col("found").alias("kind"), "end", F.lit(False).alias("known"))).alias("added"))
    known = F.transform(F.filter("mentions", lambda m: m["kind"] != UNSEEN), lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"), F.lit(True).alias("known")))
    spans = F.when(F.col("added").isNull(), known).otherwise(F.array_sort(F.concat(known, "added")))
    return found.join(added, "row", "left").select("doc_id", spans.alias("spans"))
