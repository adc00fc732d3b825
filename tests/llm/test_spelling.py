"""Spelling variants against all pairs compared one by one."""

import random

from tillstream.llm.spelling import count_words, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(words: dict[str, int], times: int) -> dict[str, tuple]:
    out = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        out[word] = (best if best and words[best] >= times * n else None, len(near))
    rows = {}
    for word, (form, near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows[word] = (form, root, words[word], near, words[form] if form else None)
    return rows


def test_equals_all_pairs_with_ties_chains_and_full_buckets(spark):
    rng = random.Random(5)
    # Made-up words of few letters, so that many are near one another in several ways.
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 9))): rng.choice([1, 2, 3, 30, 40, 500, 5000]) for _ in range(900)}
    words |= {"a" * 3000: 100, "a" * 2999 + "b": 3, "ab" * 1500: 1, "": 7, "𝄞aaaa": 2, "aaaa": 1}
    rows = [(w, n, 0) for w, n in words.items()] + [(None, 5, 0), ("aab", None, 0)]
    table = spark.createDataFrame(rows, "word string, n long, root int")
    for most in (2048, 8):
        found = {r["word"]: tuple(r)[1:] for r in group_variants(table, times=10, most_in_bucket=most).collect()}
        assert found == expected(words, 10)


def test_words_of_whole_texts(spark):
    rows = [("Étable, ÉTABLE table-Table x2y", 1), (None, 1), ("", 1), ("tableÉtable 语言 " + "q" * 50000, 1)]
    docs = spark.createDataFrame(rows, "text string, word int")
    often = {("Étable", 2), ("table", 2)}
    assert {tuple(r) for r in count_words(docs, shortest=5, least=2).collect()} == often
    assert {tuple(r) for r in count_words(docs, shortest=5, least=1).collect()} == often | {("tableÉtable", 1), ("q" * 50000, 1)}
    assert group_variants(count_words(docs.limit(0))).count() == 0
