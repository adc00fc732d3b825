"""Words that are one typing slip away from a much commoner word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = 3
MOST_IN_BUCKET = 2048
CELLS = 1 << 22


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, letters: str = LETTERS) -> DataFrame:
    """(word, n) of every maximal run of ``letters`` in the whole texts that has
    at least ``shortest`` code points and occurs ``least`` times or more.  Only
    A to Z are lower-cased.  Null and empty texts hold no words."""
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _buckets(words: DataFrame, most: int) -> DataFrame:
    """A row for each bucket a word is in: ``bucket``, ``longer`` (the length of
    the longer word of its pairs), ``low`` and ``high`` (where these differ)."""
    part = F.sequence(F.lit(0), F.lit(PARTS - 1))
    longer = F.array(F.char_length("word"), F.char_length("word") + 1)
    places = words.select("word", "n", F.explode(longer).alias("longer")).select("*", F.explode(part).alias("part"))
    places = places.withColumn("low", F.expr(f"longer * part div {PARTS}").cast("int")).withColumn("high", F.expr(f"longer * (part + 1) div {PARTS}").cast("int")).where("low < high")

    def keyed(rows: DataFrame) -> DataFrame:
        rest = F.col("longer") - F.col("high")
        outside = F.xxhash64("longer", "low", "high", F.expr("substring(word, 1, low)"), F.when(rest > 0, F.expr("right(word, longer - high)")).otherwise(""))
        return rows.select(outside.alias("bucket"), "longer", "low", "high", "word", "n")

    rows = keyed(places)
    full = rows.groupBy("bucket").count().where(F.col("count") > most).select("bucket")
    # Words that agree on all but one place are no more than there are letters.
    place = F.explode(F.sequence("low", F.col("high") - 1)).alias("place")
    finer = rows.join(full, "bucket", "left_semi").select("word", "n", "longer", place).select("word", "n", "longer", F.col("place").alias("low"), (F.col("place") + 1).alias("high"))
    return rows.join(full, "bucket", "left_anti").union(keyed(finer))


def _common(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many code points rows ``i`` of one matrix and ``j`` of another share
    from the first column on."""
    same, live = np.zeros(len(i), np.int64), np.arange(len(i))
    for column in range(left.shape[1]):
        live = live[left[i[live], column] == right[j[live], column]]
        same[live] += 1
        if not len(live):
            break
    return same


def _matrix(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def single_edits(words: list[str], bucket: np.ndarray, longer: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one bucket that differ by one inserted, deleted or replaced code
    point.  All rows are for pairs whose longer word has ``longer`` code points,
    and come ordered by bucket.

    Blocks of words are compared with one another as padded matrices of code
    points.  A pair is one edit apart when its common prefix and common suffix
    together reach the longer length minus one.  It counts only in the bucket
    whose places hold the end of its prefix, so each pair is found once.
    """
    size = np.array([len(w) for w in words])
    ends = np.searchsorted(bucket, bucket, "right")
    step = max(1, min(2048, CELLS // longer))
    left, right = [], []
    for a in range(0, len(words), step):
        b = a
        while b < len(words) and (b == a or bucket[b] == bucket[min(a + step, len(words)) - 1]):
            rows, others = words[a : a + step], words[b : b + step]
            first = np.maximum(np.arange(a, a + len(rows)) + 1, b)
            count = np.maximum(np.minimum(ends[a : a + len(rows)], b + len(others)) - first, 0)
            i = np.repeat(np.arange(len(rows)), count)
            j = np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count) + first[i] - b
            alike = (np.maximum(size[i + a], size[j + b]) == longer) & (low[i + a] == low[j + b]) & (high[i + a] == high[j + b])
            i, j = i[alike], j[alike]
            if len(i):
                prefix = np.minimum(_common(_matrix(rows, longer), _matrix(others, longer), i, j), longer - 1)
                here = (prefix >= low[i + a]) & (prefix < high[i + a])
                i, j, prefix = i[here], j[here], prefix[here]
                suffix = _common(_matrix([w[::-1] for w in rows], longer), _matrix([w[::-1] for w in others], longer), i, j)
                near = prefix + suffix >= longer - 1
                left.append(i[near] + a)
                right.append(j[near] + b)
            b += step
    return np.concatenate([np.zeros(0, np.int64), *left]), np.concatenate([np.zeros(0, np.int64), *right])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair, from rows ordered by length and
    bucket."""

    def of_rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
        longer = table.column("longer").to_numpy()
        for at in np.flatnonzero(np.diff(longer, prepend=-1)).tolist():
            some = table.slice(at, int(np.searchsorted(longer, longer[at], "right")) - at)
            bucket, low, high = (some.column(c).to_numpy() for c in ("bucket", "low", "high"))
            word, n = some.column("word").combine_chunks(), some.column("n").combine_chunks()
            i, j = single_edits(word.to_pylist(), bucket, int(longer[at]), low, high)
            one, other = pa.array(np.concatenate((i, j))), pa.array(np.concatenate((j, i)))
            yield pa.RecordBatch.from_arrays([word.take(one), word.take(other), n.take(other)], ["word", "near", "near_n"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        # The last bucket may go on in the next batch.
        last = (table.column("longer").to_numpy() == table.column("longer")[-1].as_py()) & (table.column("bucket").to_numpy() == table.column("bucket")[-1].as_py()) if len(table) else np.zeros(0, bool)
        cut = int(np.argmax(last)) if len(last) else 0
        yield from of_rows(table.slice(0, cut))
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield from of_rows(rest)


def _last_forms(links: DataFrame) -> DataFrame:
    """(word, root) for links (word, root) to another word: the end of each
    chain of links.  Every pass doubles the length of the chains followed."""
    links = materialize(links)
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, times: int = 10, most_in_bucket: int = MOST_IN_BUCKET) -> DataFrame:
    """For each word of (word, n), the common word it is probably meant to be.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced code point.  ``form`` is the near word of largest ``n`` (ties: the
    smallest in code-point order) if that is at least ``times`` the word's own,
    else null; ``root`` is where following forms ends, the word itself if it has
    none.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    Rows without a word or count are left out and repeated words count as one
    with their counts added; other columns are not read.

    One edit lies in one of ``PARTS`` parts of the longer word, and what stands
    before and after that part is equal in both, so words are dealt into buckets
    by it.  Buckets of more than ``most_in_bucket`` words are dealt out again by
    the single place that differs, which leaves no more words in one than there
    are letters.
    """
    words = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(words)
    rows = _buckets(words, most_in_bucket).repartition("bucket").sortWithinPartitions("longer", "bucket")
    pairs = rows.mapInArrow(_compare, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = F.col("best.n") <= -times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    )
    found = materialize(found)
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
