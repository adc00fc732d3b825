from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_views
from tests.helpers import bag
from tillstream.functions.text import split_words
from tillstream.operators.counting import heavy_hitters
from tillstream.plans import table_jobs
from tillstream.plans.words import approx_distinct_words, heavy_hitter_words, line_and_word_estimate, word_count


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_word_count_golden(spark):
    got = counts(word_count(lines_df(spark, ["Go go go , stop. Go !"])))
    assert got == {"Go": 2, "go": 2, ",": 1, "stop.": 1, "!": 1}


def test_word_count_keeps_case_punctuation_and_repeats(spark):
    got = counts(word_count(lines_df(spark, ["Spark is fun, I like Spark!", "I like Spark Streaming.", "I like Spark Streaming."])))
    assert got["Spark"] == 3 and got["Spark!"] == 1 and got["Streaming."] == 2 and got["I"] == 2 + 1
    assert "Streaming" not in got and "fun," in got


def test_word_count_schema(spark):
    df = word_count(lines_df(spark, ["a b"]))
    assert df.schema["word"].dataType.simpleString() == "string"
    assert df.schema["count"].dataType.simpleString() == "bigint"
    assert df.schema["count"].nullable is False


def test_tokens_edge_cases(spark):
    got = counts(word_count(lines_df(spark, [" a  b ", "", None, "x\ty\r", "café café"])))
    # one leading, one doubled, one trailing space: three empty tokens; the
    # empty line adds one more; the null line adds nothing.
    assert got[""] == 4
    assert got["a"] == 1 and got["b"] == 1
    assert got["x\ty\r"] == 1
    assert got["café"] == 1 and got["café"] == 1
    assert sum(got.values()) == 5 + 1 + 1 + 2


def test_split_is_literal(spark):
    df = lines_df(spark, ["a.b c"])
    assert df.select(split_words("value")).first()[0] == ["a.b", "c"]


def test_word_count_matches_sql(spark, sf001):
    got = bag(table_jobs.count_words(spark, sf001).collect())
    want = bag(duck_views(sf001).sql(table_jobs.WORD_COUNT_SQL).fetchall())
    assert got == want


def test_word_count_total_equals_tokens(spark, odd):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    total = word_count(lines).agg(F.sum("count")).first()[0]
    tokens = lines.select(F.sum(F.size(split_words("value")))).first()[0]
    assert total == tokens


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_three_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{path}/text_lines.parquet")
    exact = word_count(lines).count()
    estimate = approx_distinct_words(lines).first()["distinct_words"]
    assert abs(estimate - exact) <= 0.03 * exact


def test_approx_distinct_ignores_partitioning_and_repeats(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    a = approx_distinct_words(lines.repartition(1)).first()[0]
    b = approx_distinct_words(lines.repartition(13)).first()[0]
    c = approx_distinct_words(lines.union(lines).repartition(5)).first()[0]
    assert a == b == c


def test_lines_are_counted_beside_the_word_estimate(spark):
    # Empty words count as one distinct word; null lines as lines only.
    assert tuple(line_and_word_estimate(lines_df(spark, ["a b", None, "", "a  a"])).first()) == (4, 3)
    assert tuple(line_and_word_estimate(lines_df(spark, ["a"]).limit(0)).first()) == (0, 0)


def brute_force_heavy(values, share):
    c = Counter(t for v in values if v is not None for t in v.split(" "))
    n = sum(c.values())
    return {w: k for w, k in c.items() if k >= share * n}, n


def test_heavy_hitters_against_brute_force(spark):
    # One word makes up a third of all tokens; a long tail of rare words.
    values = ["hot " * 5 + f"w{i} w{i % 7} x{i % 50}" for i in range(3000)] + [None, "", "  "]
    want, _ = brute_force_heavy(values, 0.01)
    got = {r["word"]: r["count_estimate"] for r in heavy_hitter_words(lines_df(spark, values), share=0.01).collect()}
    assert got == want


def test_heavy_hitters_on_text_lines(spark, sf001):
    values = [r[0] for r in spark.read.parquet(f"{sf001}/text_lines.parquet").select("value").collect()]
    want, n = brute_force_heavy(values, 0.001)
    got = {r["word"]: r["count_estimate"] for r in table_jobs.find_heavy_hitter_words(spark, sf001).collect()}
    assert set(want) <= set(got)
    for word, estimate in got.items():
        exact = Counter(t for v in values if v is not None for t in v.split(" "))[word]
        assert exact >= 0.9 * 0.001 * n
        assert abs(estimate - exact) <= 0.0001 * n


def test_heavy_hitters_find_a_word_exactly_at_the_share(spark):
    # 100 of 1,000 tokens are "edge"; the rest are all different; 50 partitions.
    lines = spark.range(1000).selectExpr("if(id % 10 = 0, 'edge', cast(id as string)) as value").repartition(50)
    assert [tuple(r) for r in heavy_hitters(lines, share=0.1).collect()] == [("edge", 100)]
    assert heavy_hitters(lines, share=0.101).collect() == []
