"""Operators on documents, against brute force over small made-up texts: odd
rows, copies, and columns whose names the operators use themselves."""

import base64
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm import byte_bpe, decontamination, line_dedup, quality, sharding, simhash, substring_dedup, token_counts

SCHEMA = "doc_id long, text string, id long, block int, shard string, key string, n_lines int"
RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("aeioustrnmlk"), 5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


PASSAGE = prose(30, 1)
TEXTS = [
    None, "", " \t\n", "one", "It's 'll  x\n\n y\r\n", "É 🙂 <|endoftext|> 12½", "a " * 3000, "x" * 5000,
    prose(80, 2), prose(80, 2), prose(80, 2).upper(), prose(40, 3) + " " + PASSAGE, PASSAGE + "\n" + prose(50, 4), PASSAGE + " " + PASSAGE,
    *[f"Subscribe now!\n{prose(12, 10 + i)}\n  SUBSCRIBE NOW! \r" for i in range(12)],
]  # made up for these tests
ROWS = [(i, t, 7, 1, "s", "k", 3) for i, t in enumerate(TEXTS)] + [(3, "one", 7, 1, "s", "k", 3), (None, PASSAGE, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_passages(docs, empty):
    seen, want = {}, Counter()
    for doc_id, text, *_ in sorted(set((-1 if r[0] is None else r[0], r[1]) for r in ROWS), key=lambda r: r[0]):
        kept = [True] * len(w := words(text))
        for i in range(len(w) - 19):
            if seen.setdefault(tuple(w[i : i + 20]), (doc_id, i)) != (doc_id, i):
                kept[i : i + 20] = [False] * 20
        want[None if doc_id < 0 else doc_id, " ".join(x for x, k in zip(w, kept) if k), len(w), kept.count(False)] += 2 if doc_id == 3 else 1
    found = substring_dedup.remove_repeated_passages(docs, cell_bits=20)
    assert Counter(map(tuple, found.collect())) == want
    assert substring_dedup.remove_repeated_passages(empty, cell_bits=20).count() == 0


def test_byte_bpe_ids_and_round_trip(docs, empty):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter((r[0], tuple(known.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in ROWS)
    for found in (byte_bpe.decode(byte_bpe.encode(docs, path), path), byte_bpe.encode_and_decode(docs, path)):
        assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.bytes)) for r in found.collect()) == want
    assert byte_bpe.decode(byte_bpe.encode(empty, path), path).count() == 0


def test_token_counts(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    want = Counter((r[0], len((r[1] or "").encode()), len(known.encode(r[1] or "", add_special_tokens=False).ids)) for r in ROWS)
    assert Counter(map(tuple, token_counts.token_counts(docs, path).collect())) == want
    assert token_counts.token_counts(empty, path).count() == 0


def test_shards_are_exact_gapless_and_stable(docs, empty):
    found = sharding.shuffle_into_shards(docs, "doc_id", 5, seed=1)
    rows = found.collect()
    assert set(found.columns) == {*SCHEMA.replace(",", "").split()[::2], "slot"}
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(r[:2] for r in ROWS)
    assert sharding.shuffle_into_shards(empty, "doc_id", 5).count() == 0


def test_every_shard_gets_its_share_of_each_block():
    drawn = np.array([sharding.shard_counts([50, 30, 21], 4, seed) for seed in range(400)])
    assert (drawn.sum(2) == [50, 30, 21]).all() and (drawn.sum(1) == [26, 25, 25, 25]).all()
    assert np.abs(drawn.mean(0)[0] - 50 * np.array([26, 25, 25, 25]) / 101).max() < 0.6


def test_draws_follow_the_hypergeometric_law_at_any_size():
    rng = np.random.default_rng(1)
    for good, bad, sample in ((7, 5, 6), (1, 40, 3), (3, 0, 2), (0, 4, 4), (5, 5, 0), (5, 3, 8)):
        drawn = Counter(sharding.hypergeometric(rng, good, bad, sample) for _ in range(4000))
        chance = {x: math.comb(good, x) * math.comb(bad, sample - x) / math.comb(good + bad, sample) for x in range(sample + 1)}
        assert all(abs(drawn[x] / 4000 - p) < 0.04 and (p or not drawn[x]) for x, p in chance.items())
    good, bad, sample = 3 * 10**9, 10**11, 10**7
    drawn = np.array([sharding.hypergeometric(rng, good, bad, sample) for _ in range(2000)])
    share = good / (good + bad)
    spread = (sample * share * (1 - share)) ** 0.5
    assert abs(drawn.mean() - sample * share) < 5 * spread / 2000**0.5 and 0.9 < drawn.std() / spread < 1.1
    counts = np.array(sharding.shard_counts([2 * 10**9, 10**9 + 1], 3, 0))
    assert counts.sum(1).tolist() == [2 * 10**9, 10**9 + 1] and sorted(counts.sum(0).tolist()) == [10**9, 10**9, 10**9 + 1]


def test_near_duplicates(docs, empty):
    def fingerprint(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(r[0], r[1]): fingerprint(r[1]) for r in ROWS}
    groups = {p: p for p in prints.values()}
    for _ in groups:
        for a in groups:
            for b in groups:
                if (a ^ b).bit_count() <= 3:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    low = {}
    for (doc_id, _), p in prints.items():
        low[groups[p]] = min(low.get(groups[p], 10**9), 10**9 if doc_id is None else doc_id)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    for r in found:
        p = r.fingerprint % 2**64
        assert p in groups and (r.component_id if r.component_id is not None else 10**9) == low[groups[p]]
    assert simhash.near_duplicates(empty).count() == 0


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_IN_BUCKET", 4)
    rows = spark.createDataFrame([(i, prose(400, 50) + f" {i}") for i in range(30)], "doc_id long, text string")
    found = simhash.near_duplicates(rows).collect()
    values = np.array([r.fingerprint for r in found]).view(np.uint64)
    root = simhash.local_roots(30, *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 3))
    assert len({r.component_id for r in found}) == len(set(root.tolist()))


def test_common_lines_and_their_return(spark, docs, empty):
    index = line_dedup.empty_index(spark, min_docs=10).add(docs)
    found = {r.doc_id: r for r in line_dedup.remove_common_lines(docs, index).collect()}
    assert (found[14].text, found[14].n_lines, found[14].n_dropped) == (prose(12, 10), 3, 2)
    assert (found[0].text, found[1].text, found[2].text, found[0].n_lines) == ("", "", " \t\n", 1)
    assert found[14].key == "k" and found[14].id == 7
    # Without three of the twelve documents the line is no longer common; with them again it is.
    some = docs.where("doc_id between 14 and 16")
    fewer = index.remove(some)
    assert line_dedup.remove_common_lines(docs, fewer).agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.remove_common_lines(docs, fewer.add(some)).agg(F.sum("n_dropped")).first()[0] == 24
    assert line_dedup.remove_common_lines(empty, index).count() == 0


def test_lines_meet_the_filter_of_their_shard(spark):
    """More common lines than one filter takes, entered in two steps."""
    common = [f"shared {i}" for i in range(3 * line_dedup.SHARD_KEYS)]
    rows = [(i, "\n".join([*common[: len(common) // (1 + i % 2)], *(f"own {i} {j}" for j in range(500))])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.empty_index(spark, min_docs=6).add(docs.where("doc_id < 3")).add(docs.where("doc_id >= 3"))
    assert index.shards > 3
    for r in line_dedup.remove_common_lines(docs, index).collect():
        assert r.text.split("\n") == [f"own {r.doc_id} {j}" for j in range(500)]
    first = {r.doc_id: r.n_dropped for r in line_dedup.remove_common_lines(docs, index, keep_first=True).collect()}
    assert first[0] == 0 and first[1] == len(common) // 2 and first[2] == len(common)


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(0).integers(0, 2**64, (line_dedup.SHARD_KEYS, 2), np.uint64)
    found = line_dedup.CuckooFilter()
    found.add(keys)
    assert found.holds(keys).all()
    found.remove(keys[:len(keys) // 2])
    found = line_dedup.CuckooFilter(found.to_bytes())
    assert found.holds(keys[len(keys) // 2:]).all() and found.holds(keys[:len(keys) // 2]).mean() < 0.01


def test_benchmark_leaks(spark, docs, empty):
    item = prose(40, 99).split()
    reworded = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [prose(33, 60) + " " + " ".join(item) + prose(20, 61), prose(5, 62) + " " + " ".join(reworded).upper() + ".", prose(300, 63), " ".join(item[:10])]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, prose(25, 98))], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.common for r in decontamination.find_leaks(rows, items).collect()}
    assert set(found) == {(100, 1), (101, 1)} and found[100, 1] > 0.97 > found[101, 1] > 0.8
    assert decontamination.find_leaks(empty, items).count() == decontamination.find_leaks(rows, items.limit(0)).count() == 0


def test_benchmark_leaks_with_a_new_opening_or_many_changed_words(spark):
    # Made up for this test: items whose first 23 of 59 words are replaced, and items with 20 to 30% of the words changed.
    items = [prose(59, 1000 + i).split() for i in range(120)]
    rng, texts = np.random.default_rng(8), []
    for i, item in enumerate(items):
        changed = range(23) if i < 40 else rng.choice(59, rng.integers(12, 18), replace=False).tolist()
        text = [f"new{i}x{at}" if at in changed else word for at, word in enumerate(item)]
        texts.append((i, prose(20 + i % 8, 2000 + i) + " " + " ".join(text) + " " + prose(30, 3000 + i)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert {(i, i) for i in range(40)} <= pairs and all(a == b for a, b in pairs)
    assert len(pairs) >= 40 + 0.95 * 80


def test_quality_ranks_held_out_texts(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.train(read("documents"), read("labels").where(~held_out))
    scored = quality.score_documents(read("documents"), model).join(read("labels").where(held_out), "doc_id")
    right = scored.select(((F.col("score") >= quality.ACCEPTED) == (F.col("quality") == 1)).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95


def test_quality_learns_from_every_label(spark):
    # Made up for this test: junk texts, all among the ids of largest hash.
    ids = [r.id for r in spark.range(20_200).orderBy(F.xxhash64("id")).collect()]
    texts = [(i, prose(12, at % 90) if at < 20_050 else f"## {at} ## %% {at} #####") for at, i in enumerate(ids)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = quality.train(docs, docs.select("doc_id", (~F.col("text").startswith("#")).cast("int").alias("quality")))
    rejected = quality.score_documents(docs, model).where(F.col("score") < quality.ACCEPTED)
    assert {r.doc_id for r in rejected.collect()} == set(ids[20_050:])


def test_quality_of_odd_texts_and_without_labels(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(docs, none)
    found = quality.score_documents(docs, model).collect()
    assert len(found) == len(ROWS) and {r.score >= quality.ACCEPTED for r in found if r.doc_id in (0, 1, 2)} == {False}
    assert all(r.score >= quality.ACCEPTED for r in found if r.doc_id not in (0, 1, 2))
    assert quality.score_documents(empty, model).count() == 0


def test_quality_depends_on_the_text_alone(spark):
    rows = [(i, prose(1 + i % 60, i)) for i in range(300)] + [(300, "one"), (301, None), (302, " ")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.train(table, labels)
    backwards = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3)
    scores = [{r.doc_id: r.score for r in quality.score_documents(t, model).collect()} for t in (table, backwards)]
    assert scores[0] == scores[1] and len(scores[0]) == len(rows) and scores[0][301] == scores[0][302] == 0


def test_short_benchmark_items_at_every_place(spark):
    items = [prose(n, 500 + n) for n in range(1, 16)]
    texts = [prose(9 + at, 700 + n) + " " + item + " " + prose(at % 3, 800) for n, item in enumerate(items) for at in range(8)]
    texts += [item.rsplit(" ", 1)[0] for item in items[5:7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    held = lambda text, item: f" {item.lower()} " in f" {text.lower()} "
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if held(text, item)}
    assert len(want) >= 120 and {(r.doc_id, r.item_id) for r in found if r.item_id < 14} == {(d, i) for d, i in want if i < 14}
    assert {(d, i) for d, i in want if i == 14} <= {(r.doc_id, r.item_id) for r in found}


def test_reworded_items_are_found_when_the_latent_space_is_fitted_on_a_sample(spark):
    items = [prose(50, 4000 + i).split() for i in range(100)]
    rng = np.random.default_rng(4)
    texts = [" ".join(f"other{at}" if rng.random() < 0.2 else w for at, w in enumerate(item)) for item in items]
    docs = spark.createDataFrame([(i, prose(20, 5000 + i) + " " + t) for i, t in enumerate(texts)] + [(i, prose(80, i)) for i in range(10_000, 11_000)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert all(a == b for a, b in pairs) and len(pairs) >= 0.9 * len(items)


def test_latent_space_of_leaks_is_fitted_on_every_text(spark):
    texts = [f"a{i} b{i} " * 4 for i in range(4_100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fitted = []
    whole = decontamination.latent_basis

    def seen(texts, *rest):
        fitted.append(texts.distinct().count())
        return whole(texts, *rest)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "latent_basis", seen)
        decontamination.find_leaks(docs, docs.limit(3).withColumnRenamed("doc_id", "item_id")).collect()
    assert fitted == [len(texts)]


def test_latent_space_of_leaks_spans_the_leading_directions(spark):
    texts = [prose(16 + i % 30, 7000 + i) for i in range(200)]
    data = "".join(texts).encode()
    words, first = decontamination.plain_words(np.frombuffer(data, np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    terms = np.unique(decontamination.feature_of(words))[::2]
    column = np.full(1 << decontamination.FEATURE_BITS, -1)
    column[terms] = np.arange(len(terms))
    weight = np.linspace(1, 2, len(column)).astype(np.float32)
    starts, _ = decontamination.passage_starts(first)
    passages = decontamination.project(words, starts, weight, column, np.eye(len(terms), dtype=np.float32))
    basis = decontamination.latent_basis(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), weight, column, len(terms))
    assert np.allclose(passages @ basis @ basis.T, passages, atol=0.01)
    squares = np.sort(((passages @ basis) ** 2).sum(axis=0))[::-1]
    assert np.allclose(squares, np.linalg.svd(passages)[1][: len(squares)] ** 2, rtol=1e-3, atol=0.01)
