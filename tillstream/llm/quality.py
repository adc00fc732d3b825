"""A quality score for texts, learned from pairs of a better and a worse one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.text import SPACE, mix, slices, word_bounds, word_hashes
from tillstream.session import materialize

ACCEPTED = 0.7
BYTE = np.arange(256)
UPPER = (BYTE >= 65) & (BYTE <= 90)
LETTER = UPPER | (BYTE >= 97) & (BYTE <= 122) | (BYTE >= 128)
DIGIT = (BYTE >= 48) & (BYTE <= 57)
STOP = np.isin(BYTE, [ord(c) for c in ".,;:?'\"-()"])
CLASSES = np.array([UPPER, LETTER, DIGIT, STOP, SPACE, ~(LETTER | DIGIT | STOP | SPACE) & (BYTE > 32)])
N_FEATURES = 13
# Texts compared with each other in one group, how many of them are of the rarer kind at least, and pairs for each text.
GROUP, LEAST, PAIRS_EACH = 5000, 100, 20


def _repeats(first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the share of its values that are distinct, and the share of
    the most frequent one."""
    n, docs = np.diff(first), len(first) - 1
    keys = np.sort((np.repeat(np.arange(docs, dtype=np.uint64), n) << np.uint64(40)) | (hashes[first[0] : first[-1]] >> np.uint64(24)))
    new = np.flatnonzero(np.diff(keys, prepend=np.uint64(2**64 - 1)))
    doc = (keys[new] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(docs)
    np.maximum.at(most, doc, np.diff(np.append(new, len(keys))))
    return np.bincount(doc, minlength=docs) / np.maximum(n, 1), most / np.maximum(n, 1)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of kinds of characters, word lengths, and how
    much of it repeats.  Nothing depends on the language or on a word list."""
    starts, ends, first = word_bounds(data, offsets)
    size, n = np.maximum(np.diff(offsets), 1), np.diff(first)
    shares = np.array([np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets]) for kind in CLASSES]) / size
    last = np.concatenate(([0], np.cumsum(CLASSES[5][data[ends - 1]])))
    length, at = np.concatenate(([0], np.cumsum(ends - starts))), np.concatenate(([0], np.cumsum((ends - starts) ** 2)))
    mean = np.diff(length[first]) / np.maximum(n, 1)
    hashes = word_hashes(data, starts, ends, 11)
    distinct, most = _repeats(first, hashes)
    # Pairs of neighbouring words; a text's first word has none before it.
    later = np.ones(len(hashes), bool)
    later[first[:-1][n > 0]] = False
    pairs = mix(hashes + np.roll(hashes, 1) * np.uint64(3))[later]
    pair_distinct, pair_most = _repeats(np.concatenate(([0], np.cumsum(np.maximum(n - 1, 0)))), pairs)
    return np.column_stack([
        shares[0] / np.maximum(shares[1], 1e-6), *shares[1:],
        np.diff(last[first]) / np.maximum(n, 1), mean, np.sqrt(np.maximum(np.diff(at[first]) / np.maximum(n, 1) - mean**2, 0)),
        distinct, most, pair_distinct, pair_most,
    ])


@dataclass(frozen=True)
class QualityModel:
    """Bradley-Terry scores: the odds that one text beats another are
    ``exp(score - other score)``."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def expand(self, raw: np.ndarray) -> np.ndarray:
        z = np.clip((raw - self.center) / self.scale, -6, 6)
        return np.hstack([z, z**2 / 6])

    def margin(self, raw: np.ndarray) -> np.ndarray:
        """Added up column by column: a matrix product may round a text's sum
        differently beside other texts."""
        return sum(column * weight for column, weight in zip(self.expand(raw).T, self.weights))

    def score(self, raw: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the threshold lies at ``ACCEPTED``."""
        margin = self.margin(raw) - self.threshold + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def pair_sums(raw: np.ndarray, good: np.ndarray, model: QualityModel) -> np.ndarray:
    """Slope and curvature of the logistic loss over pairs of a good and a bad
    text, and the number of pairs, as one array.  Every text is in
    ``PAIRS_EACH`` pairs at least."""
    order = np.lexsort(raw.T)
    x, good = model.expand(raw[order]), good[order]
    rng = np.random.default_rng(0)
    better, worse = rng.permutation(np.flatnonzero(good)), rng.permutation(np.flatnonzero(~good))
    if not len(better) or not len(worse):
        return np.zeros(2 * N_FEATURES * (2 * N_FEATURES + 1) + 1)
    few_good, n, total = len(better) < len(worse), max(len(better), len(worse)), 0
    for shift in range(PAIRS_EACH):
        # The smaller side turns against the other, so a text meets a new one each time while there are enough.
        difference = x[np.resize(np.roll(better, shift * few_good), n)] - x[np.resize(np.roll(worse, shift * (not few_good)), n)]
        p = 1 / (1 + np.exp(-np.clip(difference @ model.weights, -500, 500)))
        total = total + np.concatenate((difference.T @ (1 - p), ((difference * (p * (1 - p))[:, None]).T @ difference).ravel(), [n]))
    return total


def _packed(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """The rows (id, good, features) in groups that hold texts of both kinds, one
    group a row.  The rarer kind's texts are put into several groups where there
    are too few of them for all."""
    groups = -(-max(n_good, n_bad) // GROUP)
    copies = min(groups, -(-groups * LEAST // min(n_good, n_bad)))
    each = F.when(F.col("good") == int(n_good <= n_bad), copies).otherwise(1)
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), each - 1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id") + F.col("copy"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        raw = table.column("features").combine_chunks().flatten().to_numpy()
        return pa.table({"good": pa.array([table.column("good").to_numpy().astype(np.int8).tobytes()], pa.binary()), "raw": pa.array([raw.tobytes()], pa.binary())})

    return dealt.select("part", "good", "features").groupBy("part").applyInArrow(pack, "good binary, raw binary")


def _summed(packed: DataFrame, model: QualityModel) -> np.ndarray:
    """``pair_sums`` over all groups, added up by the executors."""

    def of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * N_FEATURES * (2 * N_FEATURES + 1) + 1)
        for batch in batches:
            for good, raw in zip(batch.column("good"), batch.column("raw")):
                total += pair_sums(np.frombuffer(raw.as_buffer()).reshape(-1, N_FEATURES), np.frombuffer(good.as_buffer(), np.int8) == 1, model)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = packed.mapInArrow(of_groups, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(sums, key=lambda r: r["at"])])


def fit(rows: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Learn weights from all rows (id, good, features) by logistic loss on the
    feature differences of pairs of a good and a bad text (Newton steps).  The
    threshold is the score quantile at the share of bad texts.  Without texts of
    both kinds nothing can be learned, and the model accepts every text."""
    each = [F.col("features")[i] for i in range(N_FEATURES)]
    n, n_good, *moments = rows.agg(F.count(F.lit(1)), F.count_if(F.col("good") == 1), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if n_good in (0, n):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES), -1.0)
    model = QualityModel(np.array(moments[:N_FEATURES]), np.array(moments[N_FEATURES:]) + 1e-6, np.zeros(2 * N_FEATURES), 0.0)
    packed, size = materialize(_packed(rows, n_good, n - n_good)), 2 * N_FEATURES
    for _ in range(30):
        total = _summed(packed, model)
        slope = total[:size] / total[-1] - penalty * model.weights
        curve = total[size:-1].reshape(size, size) / total[-1] + penalty * np.eye(size)
        step = np.linalg.solve(curve, slope)
        model = replace(model, weights=model.weights + step)
        if np.abs(step).max() < 1e-6:
            break

    @F.arrow_udf("double")
    def margin(features: pa.Array) -> pa.Array:
        return pa.array(model.margin(features.flatten().to_numpy().reshape(-1, N_FEATURES)))

    # Midway between the two scores around the quantile.
    at = (n - 1) * (1 - n_good / n)
    around = [(np.floor(at) + 0.5) / n, (np.ceil(at) + 0.5) / n]
    scores = rows.select(margin("features").alias("score")).agg(F.percentile_approx("score", [float(a) for a in around], 100_000)).first()[0]
    return replace(model, threshold=sum(scores) / 2)


def _with_features(docs: DataFrame, others: str) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            found = pa.FixedSizeListArray.from_arrays(pa.array(features(data, offsets).ravel()), N_FEATURES).cast(pa.list_(pa.float64()))
            rest = [c for c in rows.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in rest], found], [*rest, "features"])

    return docs.mapInArrow(of_batches, f"{others}, features array<double>")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on every labelled document; labels other than 0 and 1 and null ids
    are left out."""
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("good")).where("good in (0, 1) and id is not null")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    # Joined by features, not by texts, which are far larger.
    found = _with_features(texts, f"id {texts.schema['id'].dataType.simpleString()}").join(chosen, "id")
    return fit(materialize(found.select("id", "good", "features")))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a whole text, ``ACCEPTED`` or more for a good one; 0 for a
    null text or one without words.  It depends on nothing but the text."""

    @F.arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for _, data, offsets in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            empty = np.diff(word_bounds(data, offsets)[2]) == 0
            scores.append(np.where(empty, 0.0, model.score(features(data, offsets))))
        return pa.array(np.concatenate(scores))

    return of_texts(text.cast("string"))


def score_documents(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every document.  Repeated rows each give a row; other
    columns are not read."""
    return docs.select(F.col(doc_id).alias("doc_id"), quality_score(F.col(text), model).alias("score"))
