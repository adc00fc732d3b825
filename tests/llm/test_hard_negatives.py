"""Hard negatives against brute force, and exact packed products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstream.llm.hard_negatives import hard_negatives, packed_products


@pytest.mark.parametrize("most", [1, 255, 30_000, 2**24, 2**27])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    anchors, candidates = (rng.integers(-most, most + 1, (n, 33)) for n in (7, 10))
    assert (packed_products(anchors, candidates) == anchors @ candidates.T).all()
    assert (packed_products(0 * anchors, candidates) == 0).all() and (packed_products(anchors, 0 * candidates) == 0).all()
    assert packed_products(anchors, np.full((3, 33), most)).tolist() == (anchors @ np.full((33, 3), most)).tolist()


def test_sums_beyond_64_bits_are_refused():
    with pytest.raises(ValueError):
        packed_products(np.full((1, 4), 2**31), np.full((1, 4), 2**31))


def brute_force(rows, is_anchor, positives, negatives):
    out = []
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted(((-int(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_equals_brute_force_in_one_block_or_many(spark):
    rng = np.random.default_rng(1)
    # Few directions, so that equal scores and copies of vectors abound.
    rows = [(i, rng.integers(-3, 9, 4).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(400 + i, [5, 5, 5, 5], i % 2) for i in range(60)]
    odd = [(None, [1, 1, 1, 1], 1), (900, None, 1), (905, [1, None, 1, 1], 1), (910, [1, 1, 1, 1], None), (915, [1, 1], 1), (920, [], 0), rows[0], rows[5]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, vector array<int>, label int, block int")
    want = brute_force(rows, lambda i: i % 5 == 0, 5, 3)
    assert len(want) > 500
    for size in (10_000, 70):
        found = hard_negatives(table, F.col("vec_id") % 5 == 0, anchor_rows=size, candidate_rows=size)
        assert sorted(tuple(r) for r in found.collect()) == want
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    named = table.withColumn("label", F.concat(F.lit("kind"), "label"))
    assert sorted(tuple(r) for r in hard_negatives(named, F.col("vec_id") % 5 == 0).collect()) == want
