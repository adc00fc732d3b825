"""The corpus pipeline from end to end."""

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, odd):
    docs = whole = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).cache()
        assert kept.columns == whole.columns and 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = kept


def test_an_empty_table_passes_through(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.count() == 0


def test_one_whole_copy_of_a_text_with_many_copies_remains(spark, odd):
    # Made up for this test: twenty copies of a text, and a line that stands under other texts as well.
    text = "\n".join(f"The {n} boat left the harbour early and came back {n} days later with fish for the market." for n in ("first", "second", "third", "fourth"))
    texts = [(i, text) for i in range(120, 100, -1)] + [(i, f"Story {i} tells of {i * 7} sheep on hill {i * 13}.\nRead more stories here") for i in range(200, 212)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts], "doc_id long, text string, n_chars long").repartition(3)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, odd).cache()
    found = {r.doc_id: r.text for r in docs.collect()}
    assert {i: t for i, t in found.items() if i < 200} == {101: text}
    assert [i for i, t in found.items() if "Read more" in t] == [200]


def test_null_and_repeated_ids(spark, odd):
    copy = "A text of the harbour that stands here more than once, with enough words to be told apart from others."
    rows = [(None, copy), (None, "Sheep on the hill look up when the first boat of the morning comes in from the sea."), (3, copy), (7, copy), (7, "Nobody else wrote of the old mill by the river, where the wheel has stood still for years."), (9, copy)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, odd)
    assert sorted(tuple(r) for r in kept.collect() if r.doc_id) == sorted([rows[2], rows[3], rows[4]])
    assert kept.where("doc_id is null").count() == 2
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, odd).count() == len(rows)
    assert corpus_pipeline.drop_common_lines(spark, docs, odd).count() == len(rows)
